import random
from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit

from snapdrift.llm.line_dedup import (
    get_line_occurrences,
    remove_boilerplate_lines,
    find_boilerplate_lines,
)
from tests.llm.corpus import in_order, table
from tests.support import assert_rows_equal


def test_removes_lines_by_distinct_site_count_not_occurrence_count(spark):
    rows = [
        (1, "menu\nfirst\n\nlocal\nmenu", "a"),
        (2, "  menu\r\n\nlocal\nMenu", "b"),
        (3, "menu", None),
        (4, "local\n\nlocal", "a"),
        (4, "local\n\nlocal", "a"),
        (5, None, "c"),
        (6, "", "d"),
        (None, "own\nmenu\n", "a"),
    ]
    cleaned = remove_boilerplate_lines(table(spark, rows), min_sites=3)
    assert in_order(cleaned.select("doc_id", "text", "n_lines", "removed_lines")) == [
        (None, "own\n", 3, [1]),
        (1, "first\n\nlocal", 5, [0, 4]),
        (2, "\nlocal\nMenu", 4, [0]),
        (3, "", 1, [0]),
        (4, "local\n\nlocal", 3, []),
        (4, "local\n\nlocal", 3, []),
        (5, None, 0, []),
        (6, "", 1, []),
    ]


def test_boilerplate_removal_matches_reference_on_random_texts(spark):
    rng = random.Random(5)
    sites_by_line = defaultdict(set)
    lines = [
        "",
        " ",
        *(f"{pad}line {i}{pad}" for i in range(150) for pad in ("", "\t")),
    ]
    rows = [
        (
            doc_id,
            "\n".join(rng.choices(lines, k=doc_id % 9)),
            rng.choice([None, *"aaaaabcdefgh"]),
        )
        for doc_id in range(300)
    ]
    for _, text, site in rows:
        for line in filter(None, map(str.strip, text.split("\n"))):
            sites_by_line[line].add(site)
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line in text.split("\n")
                if len(sites_by_line[line.strip()]) < 5
            ),
        )
        for doc_id, text, _ in rows
    ]
    assert {4, 5} <= set(map(len, sites_by_line.values()))
    assert_rows_equal(
        remove_boilerplate_lines(table(spark, rows)).select("doc_id", "text"), expected
    )


def test_site_counts_near_threshold_are_exact(spark):
    site_counts = [10, *range(1_990, 2_010), 6_000]
    lines = F.filter(lit(site_counts), lambda n_sites: col("id") < n_sites).cast(
        "array<string>"
    )
    docs = spark.range(6_000).select(array_join(lines, "\n").alias("text"), "id")
    boilerplate = find_boilerplate_lines(
        get_line_occurrences(docs, "id"), min_sites=2_000, sketch_bits=8
    ).collect()
    assert sorted(row.n_sites for row in boilerplate if row.is_exact) == list(
        range(2_000, 2_010)
    )
    [estimate] = [row.n_sites for row in boilerplate if not row.is_exact]
    assert 4_500 < estimate < 7_500


def test_cleans_very_long_text_without_truncation(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    rows = [(1, "\nfooter\n".join(unique_lines) + "\nfooter", "a"), (2, "footer", "b")]
    cleaned = in_order(remove_boilerplate_lines(table(spark, rows), min_sites=2))
    assert [row.text for row in cleaned] == ["\n".join(unique_lines), ""]
