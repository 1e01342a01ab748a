"""List, read and write directory trees of many small files on executors.

Spark's file sources generate their own file names, and skip empty files and names that start with
`_` or `.`. A stored tree needs exact names and all of those files, so this module uses Arrow's file
systems instead. A file is identified by its `root` URI and its relative `file_path`.
"""

import hashlib
import io
import os
import posixpath
import re
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat,
    explode,
    forall,
    lit,
    max_by,
    octet_length,
    split,
    when,
)

from snapdrift.functions.columns import collect_ordered_list
from snapdrift.functions.paths import ancestors
from snapdrift.functions.text import BOM, text_if, strip_bom
from snapdrift.functions.workers import register_pickle_by_value
from snapdrift.operators import documents
from snapdrift.operators.joins import bloom_anti_join, join_skewed, union_all
from snapdrift.session import get_shuffle_partitions
from snapdrift.sources.folders import exists, to_qualified_uri
from snapdrift.sources.scratch import materialize

register_pickle_by_value(__name__)

MAX_PATH_BYTES = 1_000
MAX_SEGMENT_BYTES = 200

# A listing task stops recursing after this many entries and defers the rest to the next pass.
LISTING_BUDGET = 20_000
_BATCH_BYTES = 32 << 20
_TEMP_FILE_MARKER = ".snapdrift-unfinished"
_FILE_SCHEMA = "root string, file_path string"


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and the path within it for a URI from `to_qualified_uri`."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def repartition_evenly(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows evenly, for work that scales with row count rather than data size."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *columns)


def _repartition_by_path(files: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort files by path, so each directory is visited once, by few tasks."""
    path_cols = ["root", "file_path"]
    partitioned = files.repartitionByRange(
        get_shuffle_partitions(files.sparkSession), *path_cols
    )
    return partitioned.sortWithinPartitions(*path_cols, *order)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)


def resolve_roots(roots: DataFrame, min_length: int) -> DataFrame:
    """Resolve each distinct `given_root` to a `root` URI and a `root_exists` flag.

    Drops roots that are not an absolute path or URI reachable from executors, that point to a file,
    or whose path is shorter than `min_length` characters.
    """
    default_fs_uri = to_qualified_uri(roots.sparkSession, "/").removesuffix("/")

    def resolve_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for [given_root] in _iter_rows(batches):
            is_absolute_path = re.match("/[^/]", given_root)
            uri = (
                default_fs_uri + quote(posixpath.normpath(given_root))
                if is_absolute_path
                else given_root.rstrip("/")
            )
            try:
                file_system, path = open_file_system(uri)
                entry = file_system.get_file_info(path)
            except (pa.ArrowException, OSError):
                continue
            if (
                len(posixpath.normpath(path)) >= min_length
                and uri[0] != "/"
                and not entry.is_file
            ):
                row = [given_root], [uri], [entry.type == fs.FileType.Directory]
                yield pa.record_batch(list(row), ["given_root", "root", "root_exists"])

    distinct_roots = repartition_evenly(
        roots.select("given_root").distinct(), "given_root"
    )
    return distinct_roots.mapInArrow(
        resolve_partition, "given_root string, root string, root_exists boolean"
    )


def is_storable_path() -> Column:
    """Return whether `file_path` is a valid file system path that stays within its root."""

    def is_valid_segment(segment: Column) -> Column:
        return ~segment.isin("", ".", "..") & (
            octet_length(segment) <= MAX_SEGMENT_BYTES
        )

    return (
        (octet_length("file_path") <= MAX_PATH_BYTES)
        & ~col("file_path").rlike(r"\p{Cc}")
        & forall(split("file_path", "/"), is_valid_segment)
    )


def filter_storable_files(files: DataFrame) -> DataFrame:
    """Drop files whose paths are invalid, escape the root or collide with a directory."""
    folders = files.select(
        explode(ancestors("file_path")).alias("file_path")
    ).distinct()
    collisions = materialize(
        join_skewed(folders, files.select("file_path"), "file_path", "left_semi")
    )
    valid_files = files.filter(is_storable_path())
    return (
        valid_files
        if collisions.isEmpty()
        else bloom_anti_join(valid_files, collisions, ["file_path"])
    )


def _run_on_executors(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        func(batches)
        return iter(())

    df.mapInArrow(process_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()


def _group_by_folder(
    rows: Iterator[tuple],
) -> Iterator[tuple[fs.FileSystem, str, Iterator[tuple]]]:
    """Group consecutive rows by directory, yielding its file system, its full path and the rows.

    Raises `PermissionError` if a local directory resolves outside its root.
    """
    get_file_system = cache(open_file_system)

    @lru_cache(maxsize=MAX_PATH_BYTES)
    def is_direct_path(base: str, folder: str) -> bool:
        parent, _, name = folder.rpartition("/")
        return not folder or (
            name != ".."
            and is_direct_path(base, parent)
            and not os.path.islink(f"{base}/{folder}")
        )

    for (root, folder), folder_rows in groupby(
        rows, key=lambda row: (row[0], row[1].rpartition("/")[0])
    ):
        file_system, base = get_file_system(root)
        folder_path = f"{base}/{folder}" if folder else base
        if file_system.type_name == "local" and not is_direct_path(base, folder):
            if not Path(folder_path).resolve().is_relative_to(Path(base).resolve()):
                raise PermissionError(f"{folder} leads out of {base}.")
        yield file_system, folder_path, folder_rows


def write_files(files: DataFrame) -> None:
    """Create or overwrite files with storable paths, given whole or as possibly duplicated parts.

    Each file is written under a temporary name and then renamed, so a failed or re-executed task
    never leaves a partial file. A directory symlink that points outside the root fails the job.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        temp_name = f".{uuid.uuid4().hex}{_TEMP_FILE_MARKER}"
        for file_system, folder, rows in _group_by_folder(_iter_rows(batches)):
            file_system.create_dir(folder)
            temp_path = f"{folder}/{temp_name}"
            for path, parts in groupby(rows, key=itemgetter(1)):
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    for _, duplicates in groupby(parts, key=itemgetter(2)):
                        stream.write(next(duplicates)[-1])
                file_system.move(temp_path, f"{folder}/{posixpath.basename(path)}")

    parts = files if "part_no" in files.columns else documents.as_single_part(files)
    rows = parts.select("root", "file_path", "part_no", col("content").cast("binary"))
    _run_on_executors(_repartition_by_path(rows, "part_no"), write_partition)


def _remove_if_empty(file_system: fs.FileSystem, folder: str) -> bool:
    """Delete a directory if empty and return whether it is gone. Tolerates concurrent deletes."""
    try:
        entries = file_system.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        if any(not entry.path.endswith(_TEMP_FILE_MARKER) for entry in entries):
            return False
        file_system.delete_dir(folder)
    except OSError:
        if file_system.get_file_info(folder).type != fs.FileType.NotFound:
            raise
    return True


def create_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = open_file_system(to_qualified_uri(spark, folder))
    file_system.create_dir(path)


class ManagedTree:
    """A tree written by this run to a new directory. Files are only deleted from such trees."""

    def __init__(self, files: DataFrame, folder: str):
        spark = files.sparkSession
        if exists(spark, folder):
            raise FileExistsError(f"{folder} already exists.")
        self.root = f"{folder}/tree"
        create_folder(spark, self.root)
        write_files(
            filter_storable_files(files).withColumn(
                "root", lit(to_qualified_uri(spark, self.root))
            )
        )
        file_system, base = open_file_system(to_qualified_uri(spark, folder))
        file_system.open_output_stream(f"{base}/_SUCCESS").close()

    def remove(self, files_to_delete: DataFrame) -> None:
        """Delete the files with the given `file_path` values and any directories left empty."""
        uri = to_qualified_uri(files_to_delete.sparkSession, self.root)

        def delete_files(batches: Iterator[pa.RecordBatch]) -> None:
            file_system, base = open_file_system(uri)
            folders_by_depth = defaultdict(set)
            for _, folder, rows in _group_by_folder(_iter_rows(batches)):
                folders_by_depth[folder.count("/")].add(folder)
                for _, path in rows:
                    if file_system.get_file_info(f"{base}/{path}").is_file:
                        file_system.delete_file(f"{base}/{path}")
            for depth in range(max(folders_by_depth, default=0), base.count("/"), -1):
                for folder in folders_by_depth[depth]:
                    if _remove_if_empty(file_system, folder):
                        folders_by_depth[depth - 1].add(posixpath.dirname(folder))

        is_within_root = ~arrays_overlap(split("file_path", "/"), lit(["", ".", ".."]))
        files = files_to_delete.filter(is_within_root).select(
            lit(uri).alias("root"), "file_path"
        )
        _run_on_executors(_repartition_by_path(files), delete_files)


def write_tree(files: DataFrame, folder: str) -> str:
    """Write the storable files, whole or in parts, under a new directory; return the tree's root."""
    return ManagedTree(files, folder).root


def _list_recursive(file_system: fs.FileSystem, paths: list[str]) -> list[fs.FileInfo]:
    """List paths breadth-first up to `LISTING_BUDGET`, returning files and unvisited entries."""
    pending = deque(file_system.get_file_info(paths))
    files = []
    n_visited = 0
    while pending and (
        n_visited < len(paths) or n_visited + len(pending) <= LISTING_BUDGET
    ):
        entry = pending.popleft()
        n_visited += 1
        if entry.type == fs.FileType.Directory:
            pending.extend(file_system.get_file_info(fs.FileSelector(entry.path)))
        elif entry.is_file and not entry.path.endswith(_TEMP_FILE_MARKER):
            files.append(entry)
    return [*files, *pending]


def list_trees(starts: DataFrame) -> DataFrame:
    """Return `root`, `file_path` and `n_bytes` for every file at or below the given paths, if any.

    Directories are listed in distributed passes, so no single task has to walk an entire tree.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path_fields = {"root": pa.string(), "file_path": pa.string()}
        schema = pa.schema(
            {**path_fields, "n_bytes": pa.int64(), "is_folder": pa.bool_()}
        )
        for batch in batches:
            for root, root_rows in groupby(
                sorted(_iter_rows([batch])), key=itemgetter(0)
            ):
                file_system, base = open_file_system(root)
                file_infos = _list_recursive(
                    file_system, [f"{base}/{path}".rstrip("/") for _, path in root_rows]
                )
                relative_paths = [
                    entry.path.removeprefix(f"{base}/") for entry in file_infos
                ]
                is_folder = [not entry.is_file for entry in file_infos]
                sizes = [entry.size for entry in file_infos]
                yield pa.record_batch(
                    [[root] * len(file_infos), relative_paths, sizes, is_folder], schema
                )

    pending = starts.select("root", "file_path")
    listings = []
    while True:
        entries = pending.mapInArrow(
            list_partition, f"{_FILE_SCHEMA}, n_bytes bigint, is_folder boolean"
        )
        listing = materialize(entries)
        listings.append(listing)
        if listing.filter("is_folder").isEmpty():
            return union_all(listings).filter(~col("is_folder")).drop("is_folder")
        pending = repartition_evenly(
            listing.filter("is_folder").select(pending.columns), "root", "file_path"
        )


def list_tree(
    spark: SparkSession, root: str, start: list[str] | None = None
) -> DataFrame:
    """Like `list_trees`, for one root that must exist, optionally limited to its `start` paths."""
    if not exists(spark, root):
        raise FileNotFoundError(f"{root} does not exist.")
    start_cols = {
        "root": lit(to_qualified_uri(spark, root)),
        "file_path": explode(lit(start or [""])),
    }
    return list_trees(spark.range(1, numPartitions=1).withColumns(start_cols))


def _iter_line_chunks(stream: pa.NativeFile, n_lines: int | None) -> Iterator[bytes]:
    """Yield byte chunks of `n_lines` lines with any line ending; an empty file yields one chunk."""
    if n_lines is None or stream.size() <= n_lines:
        yield stream.read()
        return
    # Latin-1 maps every byte to one character, so decoding and re-encoding is lossless.
    lines = io.TextIOWrapper(io.BufferedReader(stream, 1 << 20), "latin-1", newline="")
    while chunk := "".join(islice(lines, n_lines)):
        yield chunk.encode("latin-1")


def _read_file_parts(listing: DataFrame, n_lines: int | None) -> DataFrame:
    def iter_parts(files: Iterator[tuple]) -> Iterator[tuple]:
        get_file_system = cache(open_file_system)
        for root, path in files:
            (file_system, base), digest = get_file_system(root), hashlib.sha256()
            with file_system.open_input_file(f"{base}/{path}") as stream:
                for part_no, data in enumerate(_iter_line_chunks(stream, n_lines)):
                    digest.update(data)
                    yield root, path, part_no, digest.hexdigest(), data

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows)), column_names)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in iter_parts(_iter_rows(batches)):
            rows.append(row)
            buffered_bytes += len(row[-1]) + MAX_PATH_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield to_record_batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    column_names = ["root", "file_path", "part_no", "hash_so_far", "content"]
    return (
        _repartition_by_path(listing.select("root", "file_path"))
        .mapInArrow(
            read_partition,
            f"{_FILE_SCHEMA}, part_no bigint, hash_so_far string, content binary",
        )
        .withColumn("part_no", col("part_no").cast("int"))
        .withColumn("content", col("content").cast("string"))
    )


def read_parts(listing: DataFrame) -> DataFrame:
    """Read the listed files byte for byte as `documents` parts, to avoid loading whole files.

    Each part includes its `part_hashes` and `hash_so_far`, the running SHA-256 of the file's bytes
    through the end of that part.
    """
    # Only a file's first character can be a BOM, so prepend a dummy for later parts to strip.
    hash_input = concat(text_if(col("part_no") > 0, BOM), "content")
    parts = _read_file_parts(listing, documents.PART_LINES)
    return parts.withColumn("part_hashes", documents.part_hashes(hash_input))


def read_digests(listing: DataFrame, include_content: Column) -> DataFrame:
    """Return each listed file's `text_hash`, raw-byte `file_hash` and, optionally, `content`.

    Only files large enough to have multiple parts are aggregated; the rest are hashed map-side.
    `content` is empty unless the file's `root` and `file_path` satisfy `include_content`.
    """
    is_small = col("n_bytes") <= documents.PART_LINES
    content = when(include_content, col("content")).otherwise("")
    small_file_digests = _read_file_parts(
        listing.filter(is_small), n_lines=None
    ).select(
        "root",
        "file_path",
        documents.part_hashes("content").alias("text_hash"),
        col("hash_so_far").alias("file_hash"),
        content.alias("content"),
    )
    return small_file_digests.unionByName(
        read_parts(listing.filter(~is_small))
        .withColumn("content", content)
        .groupBy("root", "file_path")
        .agg(
            array_join(collect_ordered_list("part_hashes", ["part_no"]), "").alias(
                "text_hash"
            ),
            max_by("hash_so_far", "part_no").alias("file_hash"),
            array_join(collect_ordered_list("content", ["part_no"]), "").alias(
                "content"
            ),
        )
    )


def read_artifact_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under `root` as `file_path`, `n_bytes`, `has_bom` and BOM-free `content`."""
    return _read_file_parts(list_tree(spark, root), n_lines=None).select(
        "file_path",
        octet_length("content").cast("bigint").alias("n_bytes"),
        col("content").startswith(BOM).alias("has_bom"),
        strip_bom("content").alias("content"),
    )
