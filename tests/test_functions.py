"""Test column expressions against pure Python reference implementations."""

import itertools
import json
import random
import re
import struct
from datetime import date

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from snapdrift.functions import names, paths
from snapdrift.functions.json import is_json_object
from snapdrift.operators import documents
from snapdrift.snapshot.manifest import listed_folders
from tests.support import assert_rows_equal, collect_as_dict


def apply_to_texts(spark, function, texts) -> dict:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return collect_as_dict(df.withColumn("result", function("text")), "text", "result")


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (names.quoted, {"a]b": "[a]]b]", "": "[]", None: None}),
        (names.safe, {'a\\/:*?"<>|b ü': "a_________b ü"}),
        (names.name_list, {" [A] ,, b,[ ],a": ["a", "b", "a"], "": [], None: []}),
        (paths.ancestors, {"a/b/c": ["a", "a/b"], "a//b": ["a", "a/"], "a": None}),
        (paths.leading_folder, {"a/b/c/d": "a/b", "a/b/": "a/b", "a/b": None}),
        (paths.directory, {"a/b/😀.sql": "a/b/", "x": ""}),
        (
            paths.has_export_extension,
            {"a.jsonl": True, "a.sqlx": False, "a.sql\n": False},
        ),
        (
            listed_folders,
            {
                "\ufeffA/B\r\t c//d/e/ \n": ["a/b", "c/d/e"],
                "# a/b\n/a/b\n\\a/b\nR:a/b\nsolo/\na/../b\n../a\na/..": [],
                "a/..b\nÜ:/x": ["a/..b", "ü:/x"],
            },
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_name_and_path_functions(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


def matches_like_pattern(pattern: str, name: str) -> bool:
    if not pattern:
        return not name
    head, rest = pattern[0], pattern[1:]
    if head == "%":
        return any(
            matches_like_pattern(rest, name[start:]) for start in range(len(name) + 1)
        )
    if not name:
        return False
    if head != "[":
        return head in ("_", name[0]) and matches_like_pattern(rest, name[1:])
    char_class, closed, rest = rest.partition("]")
    ranges = re.findall(r"(?s).-.|.", char_class.removeprefix("^"))
    in_class = any(char_range[0] <= name[0] <= char_range[-1] for char_range in ranges)
    return (
        bool(closed and ranges)
        and in_class != char_class.startswith("^")
        and matches_like_pattern(rest, name[1:])
    )


def test_is_json_object_accepts_only_a_single_valid_object(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parses_as_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text, parse_constant=reject_constant), dict)
        except ValueError:
            return False

    # Includes intentionally malformed JSON.
    values = ["{}", ' {"a":[1,{"b":null}]}', '{"a":1,"a":2}', '{"_seal":{}}']
    values += ["[{}]", "1", '"x"', "{"]
    values += [
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        "{a:1}",
        '{"a":"\t"}',
        '{"a":"\\x"}',
    ]
    texts = map(
        "".join,
        itertools.product(values, ["", " \t", " x", "]", "}", ",{}", "{}", "//"]),
    )
    results = apply_to_texts(spark, is_json_object, texts)
    assert results == {text: parses_as_object(text) for text in results}


def test_whole_file_hash_matches_concatenated_part_hashes(spark, monkeypatch):
    monkeypatch.setattr(documents, "PART_LINES", 3)
    lines = [
        (size, n + 1, f"line {n}" * (n % 2))
        for size in range(1, 9)
        for n in range(size)
    ]
    lines_df = spark.createDataFrame(lines, "file int, line_no int, line string")
    parts_df = documents.assemble_parts(lines_df, ["file"])
    part_hashes_df = parts_df.withColumn("hash", documents.part_hashes("content"))
    file_hashes_df = documents.concat_parts(parts_df, ["file"]).select(
        "file", documents.part_hashes("content")
    )
    assert_rows_equal(
        documents.concat_parts(part_hashes_df, ["file"], "hash"), file_hashes_df
    )
    assert file_hashes_df.drop("file").distinct().count() == 8


def test_part_hashes_detect_change_at_end_of_long_file(spark):
    texts = ["x\n" * 25_000 + suffix for suffix in ("a", "b", "a\n")]
    hashes = set(apply_to_texts(spark, documents.part_hashes, texts).values())
    assert [len(digest) for digest in hashes] == [3 * 64] * 3


def lcs_length(old: list[str], new: list[str]) -> int:
    row = [0] * (len(new) + 1)
    for old_line in old:
        prev_row, row = row, [0]
        for index, new_line in enumerate(new):
            row.append(
                prev_row[index] + 1
                if old_line == new_line
                else max(prev_row[index + 1], row[-1])
            )
    return row[-1]


def apply_hunks(old: list[str], hunks: str) -> list[str]:
    new, old_pos = [], 0
    for line in hunks.split("\n")[:-1]:
        if header := re.fullmatch(r"@@ -(\d+),(\d+) \+(\d+),(\d+) @@", line):
            start = int(header[1]) - (header[2] != "0")
            assert start >= old_pos
            new, old_pos = new + old[old_pos:start], start
            assert int(header[3]) - (header[4] != "0") == len(new)
            continue
        if line[0] != "+":
            assert old[old_pos] == line[1:]
            old_pos += 1
        if line[0] != "-":
            new.append(line[1:])
    return new + old[old_pos:]


LINE_LISTS = st.lists(
    st.sampled_from(["", "a", "a", "a", "b", "c", "-", "@@"]), min_size=1, max_size=40
)
