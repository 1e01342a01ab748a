"""Jobs on the servers' scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from snapdrift.control.tables import open_fleet
from snapdrift.functions.columns import or_zero, null_if_empty_array
