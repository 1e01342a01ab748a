"""Remove boilerplate lines, defined as lines that occur on many distinct sites.

Raw frequency is a poor signal, since one site may repeat a line on a million pages, so lines are
judged by their distinct site count. The count is estimated with a HyperLogLog sketch per line.
Spark merges the sketches before and after the shuffle, so even a very common line costs only a few
kilobytes per task. Lines with an estimate close to the threshold are then counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    col,
    collect_set,
    count_distinct,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from snapdrift.functions.columns import entries
from snapdrift.llm.rows import pack_rows, text_key, unpack_rows
from snapdrift.operators.joins import bloom_left_join, join_few
from snapdrift.sources.scratch import materialize

# Estimates within this many standard errors of the threshold are verified with an exact count.
ERROR_MARGIN_SIGMAS = 8

_ASCII_SPACE = " \t\x0b\x0c\r"


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def get_line_occurrences(docs: DataFrame, site: str = "source") -> DataFrame:
    """Return one row per non-blank line, with `text_key`, `line_no`, `line_key` and `site_key`.

    Lines are compared after trimming leading and trailing whitespace.
    """
    site_key = xxhash64(col(site).isNull(), site)
    return (
        docs.select(text_key().alias("text_key"), site_key.alias("site_key"), "text")
        .select(
            "text_key",
            "site_key",
            posexplode(_split_lines("text")).alias("line_no", "line"),
        )
        .withColumn("line", btrim("line", lit(_ASCII_SPACE)))
        .filter(col("line") != "")
        .select("text_key", "line_no", text_key("line").alias("line_key"), "site_key")
    )


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return `line_key`, `n_sites` and `is_exact` for lines found on at least `min_sites` sites."""
    margin = 1 + min_sites * ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(1 << sketch_bits)
    estimate = hll_sketch_estimate(hll_sketch_agg("site_key", sketch_bits))
    candidates = materialize(
        occurrences.groupBy("line_key")
        .agg(estimate.alias("n_sites"))
        .filter(col("n_sites") >= min_sites - margin)
    )
    is_confident = col("n_sites") > min_sites + margin
    exact_counts = (
        join_few(
            occurrences,
            candidates.filter(~is_confident).select("line_key"),
            ["line_key"],
        )
        .groupBy("line_key")
        .agg(count_distinct("site_key").alias("n_sites"))
        .filter(col("n_sites") >= min_sites)
    )
    return (
        candidates.filter(is_confident)
        .withColumn("is_exact", lit(False))
        .unionByName(exact_counts.withColumn("is_exact", lit(True)))
    )


def remove_boilerplate_lines(
    docs: DataFrame, site: str = "source", min_sites: int = 5, sketch_bits: int = 12
) -> DataFrame:
    """Remove lines from `text` that occur under at least `min_sites` distinct values of `site`.

    Adds `n_lines` (the original line count) and `removed_lines` (zero-based line indices),
    overwriting existing columns with those names. Blank lines and line order are preserved. A text
    becomes empty if all its lines are removed; a null text stays null and has zero lines. A null
    site counts as one site, and duplicate rows do not increase the site count. Long texts are never
    truncated, and empty input gives empty output. Texts with no lines to remove bypass the shuffle.
    """
    occurrences = materialize(get_line_occurrences(docs, site))
    boilerplate = materialize(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )
    removals = materialize(
        join_few(
            occurrences.drop("site_key"), boilerplate.select("line_key"), ["line_key"]
        )
        .groupBy("text_key")
        .agg(sort_array(collect_set("line_no")).alias("removed"))
    )
    text = col("row.text").cast("string")
    joined = bloom_left_join(
        pack_rows(docs, text_key=text_key()), removals, ["text_key"]
    )
    rows = joined.withColumns(
        {"lines": entries(_split_lines(text)), "removed": entries("removed")}
    )
    kept_indices = array_except(sequence(lit(0), size("lines") - 1), "removed")
    cleaned = array_join(transform(kept_indices, lambda i: get("lines", i)), "\n")
    return unpack_rows(
        rows,
        text=when(size("removed") > 0, cleaned).otherwise(text),
        n_lines=size("lines").cast("long"),
        removed_lines=col("removed"),
    )
