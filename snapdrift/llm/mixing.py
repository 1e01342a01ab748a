"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Each document gets a sampling rate such that every source yields its target word count while the
result stays as close as possible to the original corpus:

    minimize    sum(rate * log(rate) - rate + 1)
    subject to  sum(rate * size) = target for each source, and rate <= max_copies

The solution is `rate = min(exp(tilt * size), max_copies)`, with one Lagrange multiplier `tilt` per
source. The tilts are found by Newton's method on the convex dual, with one aggregation per
iteration. The mix changes as few documents as possible, so the rates of long documents change most.

Only scalars are collected to the driver, so the number of sources is not limited.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    exp,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    min_by,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from snapdrift.functions.columns import evaluate_once, is_true, or_zero
from snapdrift.llm.rows import pack_rows, unpack_rows
from snapdrift.operators.joins import join_skewed
from snapdrift.operators.ordering import aggregate_preceding, number_rows
from snapdrift.sources.scratch import materialize

TOLERANCE = 1e-6
MAX_ITER = 100
# At this tilt, the rate underflows to 0 even for a one-word document.
_ZERO_RATE_TILT = -800.0

WeightFn = Callable[[DataFrame], DataFrame]


def word_count(text: str = "text") -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null counts as 0."""
    return or_zero(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def cyclic_weights(cycle: Sequence[float]) -> WeightFn:
    """Return a function that assigns weights round-robin to sources sorted by name, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [col("source").asc_nulls_last()])
        cycle_index = ((col("row_no") - 1) % len(cycle)).cast("int")
        return numbered.withColumn(
            "weight", get(lit([*map(float, cycle)]), cycle_index)
        )

    return add_weights


def weights_from_table(weights: DataFrame) -> WeightFn:
    """Return a function that looks up each `source`'s `weight` in `weights`, defaulting to 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        totals = weights.groupBy(col("source").alias("name")).agg(
            F.sum("weight").alias("weight")
        )
        joined = sources.join(totals, col("source").eqNullSafe(col("name")), "left")
        return joined.withColumn(
            "weight", greatest(col("weight").cast("double"), lit(0.0))
        )

    return add_weights


def _group() -> Column:
    """Wrap `source` in a struct for use as a null-safe join key."""
    return struct(col("source").alias("source"))


def _compute_capped_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Allocate the total size by weight, redistributing any excess over a source's cap."""
    cap = max_copies * col("source_size")
    weight = col("weight")
    budget, uncapped_weight = 0, 1.0
    while True:
        is_capped = cap * uncapped_weight <= weight * budget
        new_budget, new_weight = sources.agg(
            F.sum(col("source_size") - when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not new_weight or new_budget * uncapped_weight <= budget * new_weight:
            target = least(cap.cast("double"), weight * budget / uncapped_weight)
            return sources.select("group", "source_size", target.alias("target"))
        budget, uncapped_weight = new_budget, new_weight


def _rate(max_copies: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_copies)))


def _solve_tilts(
    size_counts: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's `tilt`, given document counts by source and size in `size_counts`.

    The gradient of the dual is the expected size minus the target, and its Hessian is diagonal.
    Newton steps use the log of the expected size, which is nearly linear. The cap makes that
    function non-smooth, so a step that leaves the bracketing interval falls back to bisection.
    """
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    max_tilt = math.log(max_copies) + 1
    initial_tilt = (
        when(target == 0, _ZERO_RATE_TILT)
        .when(target >= max_copies * col("source_size"), max_tilt)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lit(_ZERO_RATE_TILT), "high": lit(max_tilt)}
    )

    n_words = col("n_docs") * col("size") * _rate(max_copies)
    derivative = when(tilt * col("size") <= math.log(max_copies), n_words * col("size"))
    converged = F.abs(expected - target) <= TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + try_divide(
        log(try_divide(target, expected)) * expected, "hessian"
    )
    next_tilt = (
        when(converged, tilt)
        .when((low < newton_tilt) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )
    state_columns = state.columns
    for _ in range(MAX_ITER):
        state = materialize(
            size_counts.join(state, "group")
            .groupBy(*state_columns)
            .agg(F.sum(n_words).alias("expected"), F.sum(derivative).alias("hessian"))
            .withColumns(
                {"solved": converged, "tilt": next_tilt, "low": low, "high": high}
            )
        )
        if state.filter(~col("solved")).isEmpty():
            # Round to single precision to drop low-order bits that depend on summation order.
            return state.select(
                *targets.columns, tilt.cast("float").cast("double").alias("tilt")
            )
    raise ArithmeticError(f"The tilts did not converge in {MAX_ITER} steps.")


def _pareto_priority(rate: Column, seed: int) -> Column:
    """Return the Pareto sampling key, or null for an integer rate. Lower keys round up first."""
    hashed = xxhash64("doc_id", "size", lit(seed))
    uniform = (shiftrightunsigned(hashed, 12) + 0.5) / (1 << 52)
    fraction = rate - floor(rate)
    return log(uniform / (1 - uniform)) - log(fraction / (1 - fraction))


def _round_rates(
    docs: DataFrame,
    size_counts: DataFrame,
    tilts: DataFrame,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Add each source's priority `cutoff` for rounding up, and one `top_up` priority beyond it.

    Rates are rounded up in priority order while the source stays within its target. The document
    that best fits the remaining gap is also rounded up if that moves the source closer to target.
    """
    rate, size = _rate(max_copies), col("size")
    shortfalls = (
        size_counts.join(tilts, "group")
        .groupBy("group")
        .agg(
            (F.max("target") - F.sum(col("n_docs") * size * floor(rate))).alias(
                "missing"
            )
        )
    )
    candidates = (
        join_skewed(docs, tilts, "group")
        .select("group", "size", _pareto_priority(rate, seed).alias("priority"))
        .filter(col("priority").isNotNull())
        .groupBy("group", "priority")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = aggregate_preceding(
        candidates, ["priority"], ["group"], "size", F.sum, "ahead"
    )
    within_target = or_zero("ahead") + size <= col("missing")
    cutoffs = materialize(
        join_skewed(cumulative, shortfalls, "group")
        .groupBy("group")
        .agg(
            F.max(when(within_target, col("priority"))).alias("cutoff"),
            (F.max("missing") - F.sum(when(within_target, size).otherwise(0))).alias(
                "gap"
            ),
        )
    )
    best_fit_priority = min_by("priority", struct(F.abs(size - col("gap")), "priority"))
    top_ups = (
        join_skewed(cumulative, cutoffs, "group")
        .filter(~is_true(col("priority") <= col("cutoff")) & (size < 2 * col("gap")))
        .groupBy("group")
        .agg(best_fit_priority.alias("top_up"))
    )
    return tilts.join(cutoffs.drop("gap"), "group", "left").join(
        top_ups, "group", "left"
    )


def plan_mix(
    doc_sizes: DataFrame, weight_fn: WeightFn, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Return one row per source with the parameters that determine its documents' copy counts.

    `doc_sizes` must have `doc_id`, `source` and `size` columns, and is scanned several times.
    """
    docs = doc_sizes.select(_group().alias("group"), "doc_id", _size().alias("size"))
    size_counts = materialize(
        docs.groupBy("group", "size").agg(count("*").alias("n_docs"))
    )
    n_words = col("n_docs") * col("size")
    sources = size_counts.groupBy("group").agg(F.sum(n_words).alias("source_size"))
    weighted = materialize(weight_fn(sources.withColumn("source", col("group.source"))))
    tilts = _solve_tilts(
        size_counts, _compute_capped_targets(weighted, max_copies), max_copies
    )
    return materialize(_round_rates(docs, size_counts, tilts, max_copies, seed))


def _size() -> Column:
    return greatest(col("size").cast("long"), lit(0))


def _apply_plan(
    rows: DataFrame, plan: DataFrame, max_copies: int, seed: int
) -> DataFrame:
    rate = _rate(max_copies)
    priority = _pareto_priority(rate, seed)
    rounds_up = is_true((priority <= col("cutoff")) | (priority == col("top_up")))
    copies = floor(rate) + rounds_up.cast("long")
    return join_skewed(rows, plan, "group").withColumns(
        {"rate": rate, "copies": copies}
    )


def assign_copies(
    doc_sizes: DataFrame, weight_fn: WeightFn, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Add `source_size`, `target`, `rate` and `copies` to rows of `doc_id`, `source` and `size`.

    The total size is allocated across sources by the weights from `weight_fn`, capped at
    `max_copies` times each source's size. Each source ends up within half a document's size of its
    target, and results are deterministic. A null source is treated like any other. A row with null
    or zero size gets one copy and does not count toward the target. Rows equal in all three columns
    are rounded together as one document. Documents are never split, however long. Existing columns
    with the output names are overwritten, and empty input gives empty output.
    """
    plan = plan_mix(doc_sizes, weight_fn, max_copies, seed)
    rows = pack_rows(doc_sizes, group=_group(), doc_id=col("doc_id"), size=_size())
    new_columns = {
        name: col(name) for name in ("source_size", "target", "rate", "copies")
    }
    return unpack_rows(_apply_plan(rows, plan, max_copies, seed), **new_columns)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` (word count), so words are counted only once."""
    return materialize(docs.select("doc_id", "source", word_count().alias("size")))


def resample_documents(
    docs: DataFrame, weight_fn: WeightFn, max_copies: int = 3, seed: int = 0
) -> DataFrame:
    """Repeat each row, unchanged, by the copy count `assign_copies` gives for its word count.

    Copies keep their `doc_id`. Each row joins only to its source's row in the plan, so texts are
    not shuffled as long as the plan is small enough for Spark to broadcast.
    """
    plan = plan_mix(compute_document_sizes(docs), weight_fn, max_copies, seed)
    rows = pack_rows(
        docs, group=_group(), doc_id=col("doc_id"), size=evaluate_once(word_count())
    )
    explode_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_rows(
        _apply_plan(rows, plan, max_copies, seed).select("row", explode_copies)
    )
