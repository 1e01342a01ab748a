"""Entry points for the scheduled jobs.

The jobs share state under `out_dir`: the snapshot, the stored tree, runs and log rows. `night`
identifies a nightly run, usually by date: reuse it to resume an interrupted run, or pass a new
value to start the next one. If it is omitted, the last run is resumed if it was interrupted;
otherwise the next run starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdrift.control.queries import apply_configuration
from snapdrift.control.targets import DRIFT_CHECK
from snapdrift.operators.documents import compute_file_hashes
from snapdrift.plans import reconfiguring
from snapdrift.plans.state import State
from snapdrift.snapshot.deliveries import SCOPE_KEY
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.tree import ManagedTree
from snapdrift.sources.warehouse import Warehouse
