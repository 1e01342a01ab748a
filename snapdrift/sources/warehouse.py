"""Versioned storage for job output.

Storage is append-only: nothing is overwritten or deleted. Every write goes to a new version
directory, `<table>/v000007-<tag>`, which is committed once Spark writes its `_SUCCESS` marker.
Writes are therefore atomic for readers, and an interrupted job can safely be rerun.
Concurrent writers to the same table are not supported.
"""

import re
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    when,
)
from pyspark.sql.types import StructType

from snapdrift.operators.joins import bloom_anti_join, join_few
from snapdrift.operators.ordering import sort_evenly
from snapdrift.sources import folders
from snapdrift.sources.scratch import PARQUET_CODEC, scratch_path

_VERSION_NAME = re.compile(r"v(\d+)(?:-(.+))?")
_TAG = re.compile(r"[\w.-]+")
_MERGED_TAG = re.compile(r"merged-from-(\d+)-tier-(\d+)")

MERGE_FAN_IN = 8
# Maximum number of scope keys to broadcast when reading or writing a table.
MAX_BROADCAST_KEYS = 500_000
# Rows with this column set to true are appended to their scope instead of overwriting it.
IS_ADDITION = "_is_addition"


class Version(NamedTuple):
    """A single version directory of a table."""

    number: int
    tag: str | None
    path: str


def writer_with_success_marker(df: DataFrame) -> DataFrameWriter:
    """Return a writer that emits a `_SUCCESS` marker even if the cluster disables them."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")


class VersionedTable:
    """A table of immutable versions. A tag identifies a version's nightly run or micro-batch.

    With `sole_writer` set, the directory is listed once and the listing is cached.
    """

    def __init__(self, spark: SparkSession, path: str, sole_writer: bool = False):
        self.spark = spark
        self.path = path
        self._sole_writer = sole_writer
        self._listed: list[Version] | None = None
        self._schema: StructType | None = None
        self._complete: set[str] = set()

    def _started(self) -> list[Version]:
        if self._listed is None or not self._sole_writer:
            names = folders.list_folder(self.spark, self.path)
            versions = [
                Version(int(match[1]), match[2], f"{self.path}/{match[0]}")
                for match in map(_VERSION_NAME.fullmatch, names)
                if match
            ]
            self._listed = sorted(versions, key=lambda version: version.number)
        return self._listed

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        all_versions = self._started()
        pending_paths = {version.path for version in all_versions} - self._complete
        self._complete |= {
            p for p in pending_paths if folders.exists(self.spark, f"{p}/_SUCCESS")
        }
        return [version for version in all_versions if version.path in self._complete]

    def find(self, tag: str) -> Version | None:
        """Return the latest committed version with the given tag, if any."""
        return next(
            (version for version in reversed(self.versions()) if version.tag == tag),
            None,
        )

    def next_version(self, tag: str | None = None) -> Version:
        """Return the next unused version, numbered after any committed or uncommitted ones."""
        if tag is not None and not _TAG.fullmatch(tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '.', '_' and '-': {tag!r}"
            )
        number = max((version.number for version in self._started()), default=0) + 1
        return Version(
            number, tag, f"{self.path}/v{number:06d}" + (f"-{tag}" if tag else "")
        )

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read the given versions into a single DataFrame."""
        if not versions:
            raise FileNotFoundError(f"{self.path} has no complete version.")
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        df = reader.parquet(*(version.path for version in versions))
        self._schema = df.schema
        return df

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.read_versions(self.versions()[-1:])

    def read_or(self, default_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the latest version, or return `default_fn()` if none has been committed."""
        return self.read() if self.versions() else default_fn()

    def read_all(self) -> DataFrame:
        """Read the union of all versions, for append-only tables such as logs."""
        return self.read_versions(self.versions())

    def write(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Write a new version and return it as read back from storage."""
        version = self.next_version(tag)
        self._started().append(version)
        writer_with_success_marker(df).parquet(version.path, compression=PARQUET_CODEC)
        self._schema = df.schema
        return self.read_versions([version])

    def write_once(
        self, tag: str | None, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the version with this tag, building and writing it unless already committed.

        Without a tag the write is not idempotent and always creates a new version.
        """
        version = self.find(tag) if tag else None
        return self.read_versions([version]) if version else self.write(build_fn(), tag)


class _CompactingTable(ABC):
    """A table of small incremental writes that are periodically compacted to keep reads cheap.

    Tiered compaction merges `MERGE_FAN_IN` versions of one tier into a version of the next tier
    that supersedes them. This keeps both read and write amplification logarithmic.
    """

    def __init__(self, version_log: VersionedTable):
        self._log = version_log

    def _live_versions(self, as_of: int | None = None) -> list[Version]:
        live_versions: list[Version] = []
        for version in self._log.versions():
            if as_of is None or version.number <= as_of:
                if match := _MERGED_TAG.fullmatch(version.tag or ""):
                    live_versions = [
                        v for v in live_versions if v.number < int(match[1])
                    ]
                live_versions.append(version)
        return live_versions

    def n_versions(self) -> int:
        """Return the number of live versions that a read has to combine."""
        return len(self._live_versions())

    def version_number(self) -> int:
        """Return the latest version number, or 0 if nothing has been written."""
        return max((version.number for version in self._log.versions()), default=0)

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return self._log.find(tag) is not None

    @abstractmethod
    def _merged(self, versions: Sequence[Version], has_older: bool) -> DataFrame:
        """Return the rows of the compacted version that supersedes `versions`."""

    def compact(self) -> None:
        """Compact the latest versions while their tier has at least `MERGE_FAN_IN` of them."""

        def get_tier(version: Version) -> int:
            match = _MERGED_TAG.fullmatch(version.tag or "")
            return int(match[2]) if match else 0

        while live := self._live_versions():
            to_merge = [
                version for version in live if get_tier(version) == get_tier(live[-1])
            ]
            if len(to_merge) < MERGE_FAN_IN:
                return
            to_merge = live[live.index(to_merge[0]) :]
            tag = f"merged-from-{to_merge[0].number}-tier-{get_tier(live[-1]) + 1}"
            self._log.write(
                self._merged(to_merge, has_older=len(to_merge) < len(live)), tag
            )


class ScopedTable(_CompactingTable):
    """A merge-on-read table whose writes overwrite whole scopes (rows sharing a scope key).

    Write cost depends only on the scopes being overwritten. Reads take each scope from the latest
    version that overwrote it, plus any rows appended since, without shuffling those rows.
    """

    def __init__(self, version_log: VersionedTable, scope: Sequence[str]):
        super().__init__(version_log)
        self._scope = list(scope)
        self._n_outdated: dict[tuple[Version, ...], int] = {}

    def replace(
        self, df: DataFrame, scopes: DataFrame | None = None, tag: str | None = None
    ) -> DataFrame:
        """Overwrite the scopes in `df`, delete any other `scopes`, and return the written rows.

        Rows flagged with `IS_ADDITION` are appended and do not overwrite their scope.
        """
        entries = df.withColumn("_is_row", lit(True))
        if scopes is not None and self._log.versions():
            tombstones = scopes.select(*self._scope, lit(False).alias("_is_row"))
            entries = entries.unionByName(tombstones, allowMissingColumns=True)
        is_append = (
            col(IS_ADDITION).eqNullSafe(True)
            if IS_ADDITION in df.columns
            else lit(False)
        )
        version_col = lit(self._log.next_version().number)
        written_df = self._log.write(
            entries.withColumns({IS_ADDITION: is_append, "_version": version_col}), tag
        )
        self.compact()
        return self._rows(written_df)

    def replace_all(self, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with `df` and return the written rows."""
        return self.replace(df, tag="merged-from-0-tier-0")

    def read(
        self, scopes: DataFrame | None = None, as_of: int | None = None
    ) -> DataFrame:
        """Read the given distinct `scopes` (default: all), optionally as of a version number."""
        entries = self._newest(self._live_versions(as_of))
        if scopes is not None:
            scope_keys = scopes.select(*self._scope)
            entries = join_few(entries, scope_keys, self._scope).select(
                *entries.columns
            )
        return self._rows(entries)

    def _newest(self, versions: Sequence[Version]) -> DataFrame:
        """Return the current entries, using the keys of later, small writes to drop stale ones."""
        entries = self._log.read_versions(versions)
        if len(versions) == 1:
            return entries
        base_version = lit(versions[0].number)
        write_version = explode(array_append(collect_set("_version"), base_version))
        last_overwrite = F.max(when(~col(IS_ADDITION), col("_version")))
        stale_keys = (
            self._log.read_versions(versions[1:])
            .groupBy(*self._scope)
            .agg(write_version.alias("_write"), last_overwrite.alias("_replaced"))
            .filter("_write < _replaced")
            .drop("_replaced")
        )
        if tuple(versions) not in self._n_outdated:
            self._n_outdated[tuple(versions)] = stale_keys.count()
        keyed_df = entries.withColumn("_write", greatest("_version", base_version))
        if self._n_outdated[tuple(versions)] > MAX_BROADCAST_KEYS:
            return bloom_anti_join(keyed_df, stale_keys, stale_keys.columns).select(
                entries.columns
            )
        return keyed_df.join(broadcast(stale_keys), stale_keys.columns, "anti").select(
            entries.columns
        )

    def _merged(self, versions: Sequence[Version], has_older: bool) -> DataFrame:
        # Retain tombstones while older versions may still contain rows for the deleted scopes.
        return self._newest(versions).filter(col("_is_row") | lit(has_older))

    @staticmethod
    def _rows(entries: DataFrame) -> DataFrame:
        return entries.filter("_is_row").drop("_is_row", IS_ADDITION, "_version")


class History(_CompactingTable):
    """An append-only table optimized for reading recent rows.

    `sort_col` increases over time. Compacted versions are sorted by it so that readers can skip
    old rows using Parquet min/max statistics.
    """

    def __init__(self, version_log: VersionedTable, sort_col: str):
        super().__init__(version_log)
        self._clock = sort_col

    def append(self, tag: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Append rows unless this tag is already committed, and return the tag's rows."""
        self.compact()
        return self._log.write_once(tag, build_fn)

    def read(self) -> DataFrame:
        """Read all rows."""
        return self._log.read_versions(self._live_versions())

    def read_from(self, bounds_df: DataFrame) -> DataFrame:
        """Read the rows whose sort column is at least its minimum value in `bounds_df`."""
        return self.read().filter(
            col(self._clock) >= bounds_df.agg(F.min(self._clock)).scalar()
        )

    def _merged(self, versions: Sequence[Version], has_older: bool) -> DataFrame:
        return sort_evenly(self._log.read_versions(versions), [self._clock])


class Warehouse:
    """The tables stored under `root`, which defaults to a new scratch directory for one run."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, sole_writer: bool = False
    ):
        self.spark = spark
        self._root = root
        self._sole_writer = sole_writer
        self._tables: dict[str, VersionedTable] = {}
        self._lock = threading.Lock()

    @property
    def root(self) -> str:
        """The root directory, resolved lazily so that read-only jobs need no scratch space."""
        with self._lock:
            self._root = self._root or scratch_path(self.spark, "output")
        return self._root.rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether the named table has a committed version."""
        return bool(self._root and self.table(name).versions())

    def table(self, name: str) -> VersionedTable:
        """Return the named table, which does not have to exist yet."""
        table = VersionedTable(self.spark, f"{self.root}/{name}", self._sole_writer)
        return self._tables.setdefault(name, table)

    def scoped_table(self, name: str, scope: Sequence[str]) -> ScopedTable:
        """Return the named table as a `ScopedTable` keyed by the non-null `scope` columns."""
        return ScopedTable(self.table(name), scope)

    def history(self, name: str, sort_col: str) -> History:
        """Return the named table as an `History`, appended roughly in `sort_col` order."""
        return History(self.table(name), sort_col)

    def new_folder(self, name: str) -> str:
        """Return the next version's path for non-Parquet output, such as text or a model."""
        return self.table(name).next_version().path
