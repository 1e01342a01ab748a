"""Test versioned tables, scratch storage, text files and file trees."""

import hashlib
import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import concat, desc, lit

from snapdrift.operators import documents
from snapdrift.sources import scratch, text_files, tree
from snapdrift.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_as_dict


def test_failed_write_preserves_previous_version(spark, warehouse):
    table = warehouse.table("numbers")
    table.write(spark.range(2))
    failing_df = spark.range(9).selectExpr("if(id < 8, id, raise_error('stop')) AS id")
    with pytest.raises(Exception, match="stop"):
        table.write(failing_df, "night")

    reopened_table = Warehouse(spark, warehouse.root).table("numbers")
    assert_rows_equal(reopened_table.read(), [(0,), (1,)])
    assert_rows_equal(
        reopened_table.write_once("night", lambda: spark.range(5, 6)), [(5,)]
    )
    assert_rows_equal(reopened_table.write_once("night", pytest.fail), [(5,)])
    assert_rows_equal(reopened_table.read_all(), [(0,), (1,), (5,)])


def test_write_rejects_path_traversal_in_tag(spark, warehouse):
    with pytest.raises(ValueError, match="tag"):
        warehouse.table("numbers").write(spark.range(1), "x/../../y")


def test_replace_overwrites_entire_scopes_even_with_no_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("snapdrift.sources.warehouse.MERGE_FAN_IN", 3)

    def create_df(*rows):
        return spark.createDataFrame(list(rows), "value int, scope string").coalesce(1)

    table = warehouse.scoped_table("scoped", ["scope"])
    table.replace(
        create_df((1, "kept"), (2, "changed"), (3, "changed"), (4, "emptied"))
    )
    table.replace(
        create_df((5, "changed"), (6, "new")), scopes=create_df((0, "emptied"))
    )
    expected = [(1, "kept"), (5, "changed"), (6, "new")]
    assert_rows_equal(table.read(), expected)
    table.replace(create_df())
    assert table.n_versions() == 1
    assert_rows_equal(table.read(), expected)

    table.replace(create_df(), scopes=create_df((0, "new")))
    table.replace(create_df((7, "changed")))
    table.replace(create_df((8, "emptied")))
    assert table.n_versions() == 2
    assert_rows_equal(table.read(), [(1, "kept"), (7, "changed"), (8, "emptied")])
    assert_rows_equal(table.read(as_of=2), expected)
    table.replace_all(create_df((9, "only")))
    assert_rows_equal(table.read(), [(9, "only")])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    path = scratch.scratch_path(
        mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "step"
    )
    assert path.startswith("hdfs:///shared/snapdrift-app/step-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_cluster_session({}), "step")


def test_scratch_cleanup_removes_only_intermediate_results(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_shared_folder", lambda session: str(tmp_path))
    existing_df = scratch.materialize(spark.range(3))

    def build():
        inner_df = scratch.materialize_and_cleanup(
            spark, lambda: scratch.materialize(existing_df).filter("id > 0")
        )
        return scratch.materialize(inner_df).filter("id < 2")

    assert_rows_equal(scratch.materialize_and_cleanup(spark, build), [(1,)])
    with pytest.raises(InterruptedError), scratch.passing_scratch(spark):
        scratch.materialize(existing_df)
        raise InterruptedError
    assert existing_df.count() == 3
    assert len(list(tmp_path.glob("*/*"))) == 2


def test_text_files_preserve_line_order_when_sorted_by_name(
    spark, tmp_path, many_partitions, configure
):
    folder = tmp_path / "lines"
    lines_df = spark.range(500).withColumn("line", concat(lit("ü"), "id"))
    text_files.write_lines(
        lines_df, "line", str(folder), [desc("id")], lines_per_file=30
    )

    files = sorted(folder.glob("part-*"))
    assert len(files) > 16
    expected = [f"ü{number}" for number in reversed(range(500))]
    assert (
        b"".join(map(Path.read_bytes, files))
        == ("\r\n".join(expected) + "\r\n").encode()
    )
    configure({"spark.sql.files.maxPartitionBytes": "150"})
    assert_rows_equal(
        text_files.read_numbered_lines(spark, str(folder)), enumerate(expected, start=1)
    )


def test_tree_round_trips_special_names_and_skips_invalid_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree, "LISTING_BUDGET", 3)
    names = [
        "_a/.b",
        "x/A.sql",
        "x/a.sql",
        "x/y/z/50% #1 [ü]*{a,b}.gz",
        "c:\\d",
        "_SUCCESS",
        "%41",
    ]
    valid_files = {name: f"{name}\r\n\n" for name in names} | {
        "empty": "",
        "bom": "\ufeff\ufeffx",
    }
    invalid_paths = [
        "../up",
        "/root",
        "x",
        "x/y",
        "a//b",
        "a/./b",
        "a/",
        "",
        "t\tab",
        "ü" * 101,
    ]
    rows = [
        *valid_files.items(),
        *((name, "refused") for name in [*invalid_paths, "a/" * 500 + "b"]),
    ]
    folder = tmp_path / "out dir%20ü"
    input_df = spark.createDataFrame(rows, "file_path string, content string")

    root = tree.write_tree(input_df, str(folder))

    files_df = tree.read_artifact_tree(spark, root)
    assert collect_as_dict(files_df, "file_path", "content") == valid_files | {
        "bom": "\ufeffx"
    }
    assert_rows_equal(
        files_df.filter("has_bom").select("file_path", "n_bytes"), [("bom", 7)]
    )
    written_paths = {path for path in tmp_path.rglob("*") if path.is_file()}
    assert written_paths == {Path(root, name) for name in valid_files} | {
        folder / "_SUCCESS"
    }
    with pytest.raises(FileExistsError):
        tree.write_tree(files_df, str(folder))


def test_read_parts_matches_whole_file_content_and_hashes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(documents, "PART_LINES", 2)
    texts = [
        "",
        "a",
        "a\nb\n",
        "\ufeffé\r\n\r\n\ufeffb\rc\r\n\x85\x0c\n\nend",
        "\n" * 5,
    ]
    files_df = spark.createDataFrame(
        list(zip("abcde", texts)), "file_path string, content string"
    )

    parts_df = tree.read_parts(
        tree.list_tree(spark, tree.write_tree(files_df, f"{tmp_path}/files"))
    )

    rows = sorted(parts_df.collect(), key=lambda row: row.part_no)
    for file_row in documents.with_part_hashes(files_df).collect():
        file_parts = [row for row in rows if row.file_path == file_row.file_path]
        assert "".join(row.content for row in file_parts) == file_row.content
        assert [row.part_hashes for row in file_parts] == re.findall(
            ".{64}", file_row.part_hashes
        )
        assert (
            file_parts[-1].hash_so_far
            == hashlib.sha256(file_row.content.encode()).hexdigest()
        )
