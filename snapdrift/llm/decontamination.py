"""Benchmark decontamination: use the positional index to find documents with benchmark passages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    lit,
    sort_array,
    struct,
)

from snapdrift.functions.columns import entries, or_zero
from snapdrift.llm.phrase_index import (
    index_terms,
    get_indexed_documents,
    search_phrases,
    write_phrase_index,
)
from snapdrift.llm.rows import pack_rows, text_key, unpack_rows
from snapdrift.operators.joins import bloom_anti_join, join_skewed
from snapdrift.sources.scratch import materialize, materialize_and_cleanup, scratch_path


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark n-grams cover at least `min_percent` of its words.

    An n-gram is `window_words` consecutive words of a benchmark item, or the whole item if shorter.
    A match may be interrupted by up to `slop` other words, which also count as covered.
    """

    window_words: int = 13
    min_percent: int = 5
    slop: int = 0

    def __post_init__(self):
        if self.window_words < 1 or self.slop < 0:
            raise ValueError("A window needs a word, and slop cannot be negative.")


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new = max_end - greatest(acc["reach"], span["start"])
        return struct(max_end.alias("reach"), (acc["n"] + n_new).alias("n"))

    initial = struct(lit(0).alias("reach"), lit(0).alias("n"))
    return aggregate(sorted_spans, initial, merge_span)["n"].cast("long")


def find_contamination_in_index(
    index: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Like `find_contamination`, but use a prebuilt index that can be reused across benchmarks."""
    terms = index_terms(col("text").cast("string"))
    phrases = items.select(col("item_id").alias("query_id"), terms.alias("terms"))
    matches = search_phrases(index, phrases, rule.slop, rule.window_words)
    spans = sort_array(flatten(collect_set("spans")))
    # Avoid array_distinct: it is quadratic on structs, and a text may have a span at every word.
    distinct_spans = F.filter(
        "spans", lambda span, i: ~span.eqNullSafe(get("spans", i - 1))
    )
    hits = (
        matches.groupBy("text_key")
        .agg(
            spans.alias("spans"), sort_array(collect_set("query_id")).alias("item_ids")
        )
        .withColumn("spans", distinct_spans)
        .withColumn("n_hit", _count_covered_words(col("spans")))
    )
    n_hit = or_zero("n_hit")
    return join_skewed(get_indexed_documents(index), hits, "text_key", "left").select(
        "doc_id",
        "text_key",
        "n_words",
        n_hit.alias("n_hit"),
        entries("spans").alias("spans"),
        entries("item_ids").alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= rule.min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Index the documents and search for every n-gram of the benchmark `items` (`item_id`, `text`).

    Returns one row per row of `docs`: `doc_id`, `text_key`, `n_words`, the matched `spans`, the
    number of words they cover (`n_hit`), the matching `item_ids`, and a `contaminated` flag. The
    threshold is inclusive. Null and empty texts, in either input, have no words and never match.
    An item with a null id counts toward `n_hit` but is omitted from `item_ids`. Texts are never
    truncated, other columns are ignored, and an empty table returns no rows.
    """
    spark = docs.sparkSession

    def index_and_search() -> DataFrame:
        index = write_phrase_index(docs, scratch_path(spark, "phrase-index"))
        return find_contamination_in_index(index, items, rule)

    return materialize_and_cleanup(spark, index_and_search)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, leaving the input columns unchanged."""
    contaminated = find_contamination(docs, items, rule).filter("contaminated")
    contaminated_keys = materialize(contaminated.select("text_key").distinct())
    return unpack_rows(
        bloom_anti_join(
            pack_rows(docs, text_key=text_key()), contaminated_keys, ["text_key"]
        )
    )
