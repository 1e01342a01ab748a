"""Jobs that generate T-SQL from catalogs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number

from snapdrift.catalog import layout, model
from snapdrift.catalog.model import COLUMN_KEY, OBJECT_KEY
from snapdrift.configdata.policy import get_config_tables
from snapdrift.control.tables import open_fleet
from snapdrift.functions.names import qualified
from snapdrift.functions.paths import path_key
from snapdrift.operators.joins import join_skewed
from snapdrift.sources.fleet import Fleet
from snapdrift.sources.warehouse import Warehouse


def _tables(fleet: Fleet) -> DataFrame:
    return model.get_user_objects(fleet.sys_objects, model.TABLE, model.TABLE_TYPE)


def _position(*order_by: str) -> Column:
    return (
        row_number()
        .over(Window.partitionBy(*OBJECT_KEY).orderBy(*order_by))
        .alias("position")
    )
