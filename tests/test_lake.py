"""Test cataloging and exporting data lake tables."""

import json
import math
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from snapdrift.sources import text_files

# The PINs are fake.
EDGE_CASE_ROWS = {
    "id": [3, 1, 1, None, 2, 4],
    "text.value": ["", 'a\r\n"b"\\', 'a\r\n"b"\\', "\ufeff\u2028😀\x00", "NULL", None],
    "ratio": [math.nan, -0.0, -0.0, 0.0, -math.inf, 5e-324],
    "at": [
        datetime(2025, 3, 30, 2, 30, 0, 1),
        None,
        None,
        datetime(1, 1, 1),
        None,
        None,
    ],
    "items": [[], [None, 0.1], [None, 0.1], None, [math.nan], [math.nan]],
    "exact": [Decimal("1E-9"), None, None, None, Decimal(0), None],
    "data": [b"", b"\xff", b"\xff", None, None, None],
    "pin": ["pin-1", "pin-2", "pin-2", None, "pin-3", "pin-4"],
}


@pytest.fixture
def lake(tmp_path) -> str:
    pq.write_table(pa.table(EDGE_CASE_ROWS), tmp_path / "odd.parquet")
    return str(tmp_path)


def read_exported_text(warehouse, table_name: str) -> str:
    version_dir = Path(warehouse.table(table_name).versions()[-1].path)
    return b"".join(map(Path.read_bytes, sorted(version_dir.glob("part-*")))).decode()


# These synthetic lines are intentionally malformed.
@pytest.mark.parametrize("line", ["1", "1\t2\t3", "1\tx"])
def test_parse_tsv_line_rejects_malformed_input(spark, line):
    schema = spark.range(1).selectExpr("id AS a", "id AS b").schema
    lines_df = spark.createDataFrame([(line,)], "line string")
    with pytest.raises(Exception, match="one fitting value"):
        lines_df.select(*text_files.parse_tsv_line("line", schema)).collect()
