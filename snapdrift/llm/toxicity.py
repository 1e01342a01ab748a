"""Toxic passage detection using high-scoring segments, as in local sequence alignment.

1. Each term is scored by its log-odds of coming from a toxic text, under a Dirichlet prior. A term
   is a word or, as a fallback for rare spellings, its stem. All uninformative words share one
   slightly negative score.
2. A single pass over a text finds all of its maximal-scoring segments, regardless of text length.
3. The best segment score among `n` clean words follows an extreme-value distribution:
   `P(best >= x) = 1 - exp(-rate * n * exp(-decay * x))`. This gives each segment a p-value.
4. Significant segments are reported as passages. Their total surprisal is the evidence, which
   logistic regression maps to a probability.

The distribution and the regression are both fitted on out-of-fold scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from snapdrift.llm.batches import (
    segment_ids,
    cache_per_worker,
    make_text_udf,
    slice_texts,
    with_struct_fields,
)
from snapdrift.llm.segments import maximal_segments
from snapdrift.llm.words import (
    LETTERS_AND_DIGITS,
    Words,
    build_shingle_sets,
    split_words,
)
from snapdrift.operators.joins import join_skewed
from snapdrift.sources.scratch import materialize

N_FOLDS = 5
STEM_CHARS = 5
PROBE_SHINGLES = 15

_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "passages": pa.list_(
            pa.struct(
                {
                    "start": pa.int64(),
                    "end": pa.int64(),
                    "log_odds": pa.float64(),
                    "p_value": pa.float64(),
                }
            )
        ),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on labelled rows.

    At most `max_examples` rows per label are used, sampled by id hash. The prior gives each term
    `prior_count` pseudo-counts, split between the labels in proportion to their sizes. A term is
    selected if its likelihood ratio statistic is at least `min_statistic` and it is at least
    `min_odds` times as frequent in toxic texts. All selected terms are kept. Since they are
    broadcast to every executor, fitting fails if there are more than `max_terms`.
    """

    max_examples: int = 25_000
    max_terms: int = 100_000
    prior_count: float = 1.0
    min_statistic: float = 20.0
    min_odds: float = 10.0
    max_p_value: float = 0.1


@dataclass(frozen=True)
class Lexicon:
    """The selected terms and their log-odds. The last log-odds value covers all other words."""

    terms: pa.Array
    log_odds: np.ndarray

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Return the maximal-scoring segments of each text."""
        by_word, by_stem = (
            pc.index_in(terms, self.terms)
            for terms in _words_and_stems(_lowercase_vocabulary(words))
        )
        term_idx = pc.coalesce(by_word, by_stem).fill_null(len(self.terms)).to_numpy()
        return map(
            maximal_segments,
            np.split(self.log_odds[term_idx][words.ids], words.bounds[1:-1]),
        )


@dataclass(frozen=True)
class Calibration:
    """Parameters of the clean-text extreme-value distribution and the logistic regression."""

    rate: float
    decay: float
    max_p_value: float
    intercept: float = 0.0
    slope: float = 0.0

    def surprise(self, log_odds: float, n_words: int) -> float:
        """Return a segment's surprisal (negative log p-value), or 0 if it is not significant."""
        log_expected = math.log(self.rate * n_words) - self.decay * log_odds
        if log_expected < -30:
            return -log_expected
        p_value = -math.expm1(-math.exp(log_expected))
        return -math.log(p_value) if p_value <= self.max_p_value else 0.0

    def probability(self, evidence: float) -> float:
        """Return the probability that a text is toxic, given its total surprisal."""
        return float(_sigmoid(self.intercept + self.slope * math.log1p(evidence)))


@dataclass(frozen=True)
class ToxicityModel:
    """The fitted model returned by `fit_toxicity`."""

    lexicon: Lexicon
    calibration: Calibration


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2


def _split(texts: pa.Array) -> Words:
    return split_words(texts, LETTERS_AND_DIGITS, fold_case=True)


def _lowercase_vocabulary(words: Words) -> pa.Array:
    return pc.utf8_lower(words.vocabulary).cast(pa.string())


def _words_and_stems(vocab: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Return the words and their stems. Stems end in a dash, so they never collide with words."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(vocab, 0, STEM_CHARS), "", "-"
    )
    return vocab, stems


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        valid_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (False, True)
    )
    texts = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    return texts.join(broadcast(clean.union(toxic)), "doc_id").drop("doc_id")


def _with_weights_and_folds(texts: DataFrame) -> DataFrame:
    """Add `weight` and `fold` columns so that near-duplicates count as one text and share a fold.

    Otherwise every rare word in a heavily duplicated toxic text would look toxic. A text's
    duplicate count is estimated as the median document frequency of a few of its shingles, which
    is robust to small edits and boilerplate lines.
    """

    def min_shingle_hashes(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(_split(batch), 5)
        return pa.array(
            [hashes[:PROBE_SHINGLES].view(np.int64) for hashes in shingle_sets]
        )

    probes = make_text_udf(min_shingle_hashes, pa.list_(pa.int64()))("text")
    texts = materialize(
        texts.withColumns({"number": monotonically_increasing_id(), "probes": probes})
    )
    text_probes = texts.select("number", explode("probes").alias("probe"))
    n_copies = element_at(sort_array("held.count"), ceil(size("held") / 2).cast("int"))
    typical_probes = F.filter(
        "held", lambda x: x["count"].between(n_copies / 2, n_copies * 2)
    )
    assignments = (
        join_skewed(text_probes, text_probes.groupBy("probe").count(), "probe")
        .groupBy("number")
        .agg(collect_list(struct("probe", "count")).alias("held"))
        .select(
            "number",
            (1 / n_copies).alias("weight"),
            pmod(array_min(typical_probes)["probe"], lit(N_FOLDS)).alias("fold"),
        )
    )
    return texts.join(materialize(assignments), "number", "left").fillna(
        {"weight": 1.0, "fold": 0}
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial weighted document frequencies per term and `cell` (a fold and label pair).

    A text counts once per word regardless of repeats, and toward a stem once per distinct word.
    A few texts that each use several inflections of an insult are thus enough to learn its stem.
    """
    for batch in batches:
        for rows in slice_texts(batch["text"]):
            sub_batch = batch[rows]
            words = _split(sub_batch["text"])
            vocab = pc.dictionary_encode(_lowercase_vocabulary(words))
            cells = (
                2 * sub_batch["fold"].to_numpy()
                + sub_batch["toxic"].cast(pa.int8()).to_numpy()
            )
            text_word_keys = (
                segment_ids(words.counts) << 32 | vocab.indices.to_numpy()[words.ids]
            )
            text_idx, word_idx = np.divmod(
                pc.unique(text_word_keys).to_numpy(), 1 << 32
            )
            sums = np.bincount(
                word_idx * 2 * N_FOLDS + cells[text_idx],
                sub_batch["weight"].to_numpy()[text_idx],
            )
            nonzero_bins = np.flatnonzero(sums)
            word_idx, cell = np.divmod(nonzero_bins, 2 * N_FOLDS)
            for terms in _words_and_stems(vocab.dictionary.take(word_idx)):
                columns = [terms, cell, sums[nonzero_bins].astype(float)]
                yield pa.record_batch(columns, ["term", "cell", "weight"])


def _likelihood_ratio(clean: Column, toxic: Column, toxic_share: float) -> Column:
    """Return the G-test statistic for a term being equally frequent under both labels."""
    total = clean + toxic
    summands = (
        when(count > 0, count * log(count / (total * share))).otherwise(0.0)
        for count, share in ((clean, 1 - toxic_share), (toxic, toxic_share))
    )
    return 2 * sum(summands)


def _build_lexicon(
    counts: DataFrame, totals: dict, folds: list[int], config: TrainingConfig
) -> Lexicon:
    """Build a lexicon from the term counts of the given folds."""
    cells_by_label = [
        [f"cell_{2 * fold + label}" for fold in folds] for label in (0, 1)
    ]
    n_clean, n_toxic = (
        sum(totals[name] or 0.0 for name in cells) for cells in cells_by_label
    )
    if not n_clean or not n_toxic:
        return Lexicon(pa.array([], pa.string()), np.zeros(1))
    clean, toxic = (F.round(sum(map(col, cells)), 6) for cells in cells_by_label)
    toxic_share = n_toxic / (n_clean + n_toxic)
    clean_freq = (clean + config.prior_count * (1 - toxic_share)) / n_clean
    toxic_freq = (toxic + config.prior_count * toxic_share) / n_toxic
    statistic = _likelihood_ratio(clean, toxic, toxic_share)
    selected = (
        counts.filter(toxic_freq >= config.min_odds * clean_freq)
        .filter(statistic >= config.min_statistic)
        .orderBy(statistic.desc(), "term")
        .select("term", clean_freq.alias("in_clean"), toxic_freq.alias("in_toxic"))
        .limit(config.max_terms + 1)
        .toArrow()
    )
    if len(selected) > config.max_terms:
        raise ValueError(f"Over {config.max_terms} terms qualify; raise max_terms.")
    frequencies = (selected[name].to_numpy() for name in ("in_clean", "in_toxic"))
    clean_probs, toxic_probs = (
        np.append(freq, max(1 - freq.sum(), 1e-3)) for freq in frequencies
    )
    return Lexicon(
        selected["term"].combine_chunks(), np.log(toxic_probs / clean_probs).round(6)
    )


def _score_segments_out_of_fold(
    examples: DataFrame, lexicons: list[Lexicon]
) -> DataFrame:
    """Return each example's label, weight, `n_words` and out-of-fold segment `scores`."""
    lexicons_bc = examples.sparkSession.sparkContext.broadcast(
        [vars(lex) for lex in lexicons]
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon_fields in enumerate(lexicons_bc.value):
                held_out = batch.filter(pc.equal(batch["fold"], fold))
                for rows in slice_texts(held_out["text"]):
                    words = _split(held_out["text"][rows])
                    segments_by_text = Lexicon(**lexicon_fields).segments(words)
                    scores = [
                        [score for *_, score in segments]
                        for segments in segments_by_text
                    ]
                    yield (
                        held_out[rows]
                        .select(["toxic", "weight"])
                        .append_column("n_words", pa.array(words.counts))
                        .append_column(
                            "scores", pa.array(scores, pa.list_(pa.float64()))
                        )
                    )

    schema = "toxic boolean, weight double, n_words long, scores array<double>"
    return examples.mapInArrow(score_partition, schema)


def _calibrate(scored: DataFrame, config: TrainingConfig) -> Calibration:
    """Fit the null distribution on clean examples and the logistic regression on all examples."""
    grouped = scored.groupBy("toxic", "n_words", "scores").agg(
        F.sum("weight").alias("weight")
    )
    # The row count can exceed the label count only if different texts share an id.
    hash_ordered = grouped.orderBy(xxhash64("toxic", "n_words", "scores"))
    rows = hash_ordered.limit(2 * config.max_examples).collect()

    # Null model: segments occur at a fixed rate per word, with exponential scores. One pseudo-count
    # of score 1 keeps the decay at 1, its value for true log-odds, when no segments are observed.
    clean_rows = [row for row in rows if not row.toxic]
    n_segments = 1 + sum(row.weight * len(row.scores) for row in clean_rows)
    null_model = Calibration(
        rate=n_segments / (1 + sum(row.weight * row.n_words for row in clean_rows)),
        decay=n_segments
        / (1 + sum(row.weight * sum(row.scores) for row in clean_rows)),
        max_p_value=config.max_p_value,
    )

    evidence = [
        sum(null_model.surprise(score, row.n_words) for score in row.scores)
        for row in rows
    ]
    features = np.column_stack([np.ones(len(rows)), np.log1p(evidence)])
    labels, weights = (
        np.array([row[name] for row in rows], float) for name in ("toxic", "weight")
    )
    # Weak L2 regularization toward a clean-by-default prior keeps the fit finite and well defined.
    prior, l2 = np.array([-2.0, 2.0]), 0.1
    coef = prior
    for _ in range(50):
        predicted = _sigmoid(features @ coef)
        gradient = features.T @ (weights * (predicted - labels)) + l2 * (coef - prior)
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + l2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coef = coef - step / max(1.0, np.abs(step).max())
    return replace(null_model, intercept=float(coef[0]), slope=max(float(coef[1]), 0.0))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the texts whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    Null labels and ids are ignored, and an id with both labels is treated as toxic. If either label
    has no examples, as with empty input, the lexicon is empty and all texts get the same score.
    """
    examples = _with_weights_and_folds(
        _sample_labelled_texts(docs, labels, config.max_examples)
    )
    cell_sums = [
        F.sum(when(col("cell") == cell, col("weight")).otherwise(0.0)).alias(
            f"cell_{cell}"
        )
        for cell in range(2 * N_FOLDS)
    ]
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, cell long, weight double"
    )
    counts = materialize(partial_counts.groupBy("term").agg(*cell_sums))
    totals = counts.agg(
        *(F.round(F.sum(name), 3).alias(name) for name in counts.columns[1:])
    )
    totals = totals.first().asDict()
    # The last lexicon holds out a nonexistent fold, so it is trained on all examples.
    *fold_lexicons, lexicon = (
        _build_lexicon(
            counts,
            totals,
            [fold for fold in range(N_FOLDS) if fold != held_out],
            config,
        )
        for held_out in range(N_FOLDS + 1)
    )
    scored = _score_segments_out_of_fold(examples, fold_lexicons)
    return ToxicityModel(lexicon, _calibrate(scored, config))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add each text's toxicity `score` (0 to 1) and all of its significant `passages`.

    A passage has a `start` and exclusive `end` in code points, its `log_odds` and its `p_value`.
    The score depends only on the text, so duplicate rows score the same. A text that is null, empty
    or has no passages gets the minimum score. Existing columns with the same names are replaced.
    Texts are never truncated, and empty input produces empty output.
    """
    calibration = model.calibration
    get_lexicon = cache_per_worker(
        docs.sparkSession, vars(model.lexicon), lambda fields: Lexicon(**fields)
    )

    def score_text(words: Words, text_idx: int, segments: list) -> tuple[float, list]:
        n_words = int(words.bounds[text_idx + 1] - words.bounds[text_idx])
        scored = [
            (*segment, calibration.surprise(segment[2], n_words))
            for segment in segments
        ]
        significant = [segment for segment in scored if segment[3] > 0]
        if not significant:
            return calibration.probability(0.0), []
        spans = words.character_spans(
            text_idx, np.array([segment[:2] for segment in significant])
        )
        passages = [
            (*span, log_odds, math.exp(-surprisal))
            for span, (*_, log_odds, surprisal) in zip(spans.tolist(), significant)
        ]
        return (
            calibration.probability(sum(segment[3] for segment in significant)),
            passages,
        )

    def scan_for_toxicity(texts: pa.Array) -> pa.Array:
        words = _split(texts)
        indexed_segments = enumerate(get_lexicon().segments(words))
        return pa.array(
            [score_text(words, *item) for item in indexed_segments], _RESULT_TYPE
        )

    return with_struct_fields(
        docs, make_text_udf(scan_for_toxicity, _RESULT_TYPE)("text"), _RESULT_TYPE
    )
