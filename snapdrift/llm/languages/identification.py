"""Train a language identification model on labelled texts and apply it to documents.

Training counts the n-grams of all labelled texts on the executors and aggregates them in one small
shuffle. Inference is a single pass over the texts, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snapdrift.llm.batches import (
    BATCH_BYTES,
    SLICE_BYTES,
    lengths_to_offsets,
    list_array,
    segment_ids,
    cache_per_worker,
    struct_array,
    make_text_udf,
    slice_texts,
    configure_arrow_batch_size,
    with_struct_fields,
)
from snapdrift.llm.languages.mixture import (
    Evidence,
    main_language_confidence,
    select_languages,
)
from snapdrift.llm.languages.ngrams import NGramConfig, encode_words
from snapdrift.llm.words import LETTERS, split_words

UNDETERMINED = "und"
# The model is copied to every executor. With the default n-gram config this allows 255 languages.
MAX_MODEL_BYTES = 256 << 20
# Longer runs of letters, as in scripts without spaces, are weighted as several words.
LETTERS_PER_WORD = 12
# Score words in batches of this size, as their n-grams take far more memory than the words do.
SCORING_BATCH_BYTES = 1 << 17

_SHARES_TYPE = pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()}))
_RESULT_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "languages": _SHARES_TYPE}
)


@dataclass(frozen=True)
class LanguageModel:
    """Hashed n-gram `counts`, with one row for each of the sorted `languages`."""

    languages: list[str]
    counts: np.ndarray
    ngrams: NGramConfig = NGramConfig()

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as Parquet, with one row per language."""
        offsets = np.arange(len(self.languages) + 1) * self.counts.shape[1]
        languages = pa.array(self.languages, pa.string())
        counts = list_array(offsets, self.counts.ravel())
        model_df = spark.createDataFrame(
            pa.table({"lang": languages, "counts": counts})
        )
        config_columns = {
            name: lit(value) for name, value in asdict(self.ngrams).items()
        }
        model_df.withColumns(config_columns).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by `save`."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        config_rows = table.drop_columns(["lang", "counts"]).to_pylist()
        ngrams = NGramConfig(**config_rows[0]) if config_rows else NGramConfig()
        counts = (
            pc.list_flatten(table["counts"])
            .to_numpy()
            .reshape(-1, ngrams.n_buckets + 1)
        )
        return cls(table["lang"].to_pylist(), counts, ngrams)


@dataclass(frozen=True)
class MixtureConfig:
    """Settings that control how readily a text is classified as multilingual.

    Each additional language must raise the log-likelihood by `penalty`, and by more in a long text.
    `borrowed` is the fraction of words that any language is expected to borrow from the others,
    which limits the influence of a single name or loanword.
    """

    penalty: float = 8.0
    borrowed: float = 0.002


def fit_language_model(
    examples: DataFrame, ngrams: NGramConfig = NGramConfig()
) -> LanguageModel:
    """Fit a model on `text` labelled with `lang`, without sampling or truncation.

    Rows with a null language are ignored, and duplicate rows are counted each time. A language
    whose texts contain no letters is omitted, and empty input gives a model with no languages.
    Raises ValueError before reading any text if there are so many languages that the model would
    exceed `MAX_MODEL_BYTES`.
    """
    columns = (col(name).cast("string") for name in ("lang", "text"))
    labelled = (
        examples.select(*columns).filter(col("lang").isNotNull()).fillna("", "text")
    )
    max_languages = MAX_MODEL_BYTES // (4 * (ngrams.n_buckets + 1))
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"There are over {max_languages} languages; use fewer bucket_bits."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for row_slice in slice_texts(texts, BATCH_BYTES):
                    words = split_words(texts[row_slice], LETTERS, fold_case=True)
                    totals[lang] += ngrams.count(
                        encode_words(words.vocabulary), np.bincount(words.ids)
                    )
        for lang, lang_counts in totals.items():
            [nonzero] = np.nonzero(lang_counts)
            yield pa.record_batch(
                {
                    "cell": languages.index(lang) * len(lang_counts) + nonzero,
                    "n": lang_counts[nonzero],
                }
            )

    configure_arrow_batch_size(examples.sparkSession)
    sparse_counts = (
        labelled.mapInArrow(count_ngrams, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(languages), ngrams.n_buckets + 1), np.float32)
    counts.flat[sparse_counts[0].to_numpy()] = sparse_counts[1].to_numpy()
    has_counts = counts.any(axis=1)
    return LanguageModel(
        list(compress(languages, has_counts)), counts[has_counts], ngrams
    )


def _word_weights(n_letters: np.ndarray) -> np.ndarray:
    return np.maximum(n_letters / LETTERS_PER_WORD, 1).astype(np.float32)


@dataclass(frozen=True)
class _LanguageIdentifier:
    model: LanguageModel
    mixing: MixtureConfig

    def _rate(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's relative likelihood per language, and its letter count."""
        likelihoods = np.empty((len(self.model.languages), len(vocabulary)), np.float32)
        n_letters = np.empty(len(vocabulary), np.int64)
        for word_slice in slice_texts(vocabulary, SCORING_BATCH_BYTES):
            encoded = encode_words(vocabulary[word_slice])
            n_letters[word_slice] = encoded.n_letters
            log_likelihoods = self.model.ngrams.log_likelihoods(
                encoded, self.model.counts
            )
            log_likelihoods /= _word_weights(encoded.n_letters)
            relative = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            mean = sum(relative) / len(relative)
            likelihoods[:, word_slice] = relative + np.float32(self.mixing.borrowed) * (
                mean - relative
            )
        return likelihoods, n_letters

    def _evidence(self, texts: pa.Array) -> tuple[Evidence, np.ndarray]:
        """Return evidence for each text's distinct words with letters, and a mask of texts with any."""
        words = split_words(texts, LETTERS, fold_case=True)
        likelihoods, n_letters = self._rate(words.vocabulary)
        doc_word_keys = (segment_ids(words.counts) << 32 | words.ids)[
            (n_letters > 0)[words.ids]
        ]
        # First-occurrence order keeps a text's floating-point sums independent of its batch.
        key_counts = pc.value_counts(pa.array(doc_word_keys))
        distinct_keys, word_counts = (
            key_counts.field(name).to_numpy() for name in ("values", "counts")
        )
        word_ids = distinct_keys & 0xFFFFFFFF
        lengths = np.bincount(distinct_keys >> 32, minlength=len(texts))
        weights = _word_weights(n_letters)[word_ids] * word_counts.astype(np.float32)
        return (
            Evidence(likelihoods.take(word_ids, 1), weights, lengths[lengths > 0]),
            lengths > 0,
        )

    def identify(self, texts: pa.Array) -> pa.Array:
        labels = pa.array([*self.model.languages, UNDETERMINED])
        shares = np.zeros((len(texts), len(labels)))
        scores = np.zeros(len(texts))
        if self.model.languages:
            evidence, has_words = self._evidence(texts)
            log_prior = np.log(self.model.counts[:, -1])
            fitted_shares = select_languages(evidence, log_prior, self.mixing.penalty)
            shares[has_words, :-1] = fitted_shares.T
            scores[has_words] = fitted_shares.max(axis=0) * main_language_confidence(
                evidence, fitted_shares, log_prior
            )
        ranking = np.argsort(-shares, axis=1, kind="stable")
        sorted_shares = np.take_along_axis(shares, ranking, axis=1)
        lang_shares = struct_array(
            lang=labels.take(ranking[sorted_shares > 0]),
            share=sorted_shares[sorted_shares > 0],
        )
        return struct_array(
            lang_pred=labels.take(
                np.where(sorted_shares[:, 0] > 0, ranking[:, 0], len(labels) - 1)
            ),
            score=scores,
            languages=list_array(
                lengths_to_offsets((sorted_shares > 0).sum(axis=1)), lang_shares
            ),
        )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    mixture_config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Add each text's `languages`, as `lang` and `share` of its words, in descending share order.

    `lang_pred` is the top language, with ties broken by the smallest name. `score` is its share
    times the probability that those words are in that language rather than another. A null text or
    one without letters gets no languages, the prediction `und` and the score 0, as does every text
    if the model has no languages. Only `text` is read, so duplicate texts get identical results.
    Texts are never truncated, and a repeated word is scored once and weighted by its count. Empty
    input gives empty output.
    """
    ngram_params = asdict(model.ngrams)
    get_identifier = cache_per_worker(
        docs.sparkSession,
        (model.languages, model.counts),
        lambda fields: _LanguageIdentifier(
            LanguageModel(*fields, NGramConfig(**ngram_params)), mixture_config
        ),
    )
    # A slice's memory use grows with the number of languages times the distinct words per text.
    slice_bytes = 4 * SLICE_BYTES // max(len(model.languages), 4)

    def identify(texts: pa.Array) -> pa.Array:
        slices = slice_texts(texts, slice_bytes)
        return pa.concat_arrays(
            [get_identifier().identify(texts[row_slice]) for row_slice in slices]
        )

    return with_struct_fields(
        docs, make_text_udf(identify, _RESULT_TYPE)("text"), _RESULT_TYPE
    )
