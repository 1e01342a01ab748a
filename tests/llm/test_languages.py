"""Tests for language identification, using synthetic languages built from syllable lists."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, when

from snapdrift.llm import queries
from snapdrift.llm.languages import identification, ngrams
from snapdrift.llm.languages.identification import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from snapdrift.llm.languages.mixture import (
    Evidence,
    fit_mixture_weights,
    select_languages,
)
from snapdrift.llm.languages.ngrams import NGramConfig, encode_words
from tests.llm.corpus import documents, in_order, add_conflicting_columns
from tests.support import assert_rows_equal

SYLLABLES = {
    "north": "sk ald or ing ved ø ken stra".split(),
    "south": "la mi o ne ta ri zo pe".split(),
    "west": "or ing th ea wh ta ken ou".split(),
    "cyrillic": "ка ро ни ще ду вы".split(),
    "unspaced": list("山川草木花鳥風月"),
}
EXAMPLE_SCHEMA = "lang string, text string"


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(f"{language}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )
    return ("" if language == "unspaced" else " ").join(words)


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [
        (name, generate_text(name, 150, seed))
        for name in SYLLABLES
        for seed in range(1, 9)
    ]
    rows += [
        (None, generate_text("north", 50)),
        ("north", None),
        ("silent", "12 + 30"),
        rows[0],
    ]
    return fit_language_model(
        add_conflicting_columns(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    )


def test_word_likelihoods_match_reference_smoothed_ngram_model():
    train_words = generate_text("north", 300).split()
    test_words = ["skald", "Øken", "zebra", "or’ing", "k"]
    config = NGramConfig(order=4, bucket_bits=22)
    counts = Counter()
    for word in train_words:
        padded = f" {word} "
        for end in range(2, len(padded) + 1):
            counts.update(
                padded[end - n : end] for n in range(min(end, config.order) + 1)
            )

    def log_likelihood(word: str) -> float:
        padded, total = f" {word} ", 0
        for i in range(1, len(padded)):
            probability = 1 / ngrams.ALPHABET_SIZE
            for n in range(min(i, config.order - 1) + 1):
                ngram_count = counts[padded[i - n : i + 1]]
                context_count = counts[padded[i - n : i]]
                weight = config.concentration
                probability = (ngram_count + weight * probability) / (
                    context_count + weight
                )
            total += math.log(probability)
        return total

    count_table = config.count(
        encode_words(pa.array(train_words)), np.ones(len(train_words), int)
    ).astype(np.float32)
    expected = [
        sum(map(log_likelihood, re.findall(r"\w+", word.lower())))
        for word in test_words
    ]
    actual = config.log_likelihoods(
        encode_words(pa.array(test_words)), count_table[None]
    )
    assert actual[0] == pytest.approx(expected, rel=1e-4)


def test_mixture_weights_and_language_selection_match_grid_search():
    rng = np.random.default_rng(1)
    penalty = 4.0
    lengths = np.arange(1, 120, 3)
    is_second_lang = rng.random(lengths.sum()) < np.repeat(
        rng.choice([0, 0.05, 0.4, 1], 40), lengths
    )
    likelihoods = np.exp(
        rng.normal(4 * np.array([~is_second_lang, is_second_lang]), 1)
    ).astype(np.float32)
    evidence = Evidence(likelihoods, np.ones(lengths.sum(), np.float32), lengths)
    weights, log_likelihoods = fit_mixture_weights(
        evidence, np.full((2, len(lengths)), 0.5)
    )
    selected = select_languages(evidence, np.zeros(2), penalty)

    grid = np.linspace(0, 1, 1001)[:, None]
    for doc, (first, second) in enumerate(
        np.split(likelihoods, np.cumsum(lengths)[:-1], axis=1)
    ):
        grid_scores = np.log((1 - grid) * first + grid * second).sum(axis=1)
        assert log_likelihoods[doc] == pytest.approx(grid_scores.max(), abs=0.05)
        assert weights[1, doc] == pytest.approx(grid[grid_scores.argmax(), 0], abs=0.02)
        grid_scores[1:-1] -= penalty + math.log(lengths[doc]) / 2
        assert selected[1, doc] == pytest.approx(
            grid[grid_scores.argmax(), 0], abs=0.02
        )
    assert set((selected > 0).sum(axis=0)) == {1, 2}


def test_identifies_languages_and_shares_in_mixed_texts(spark, model):
    mixtures = [
        {"north": 200},
        {"west": 140, "north": 60},
        {"south": 100, "cyrillic": 60, "west": 40},
        {"south": 30_000, "north": 20_000},
    ]
    texts = [
        " ".join(generate_text(*part) for part in reversed(mixture.items()))
        for mixture in mixtures
    ]
    for row, mixture in zip(
        in_order(identify_languages(documents(spark, texts), model)), mixtures
    ):
        assert [entry.lang for entry in row.languages] == list(mixture)
        shares = [n_words / sum(mixture.values()) for n_words in mixture.values()]
        assert [entry.share for entry in row.languages] == pytest.approx(
            shares, abs=0.03
        )
        assert (row.lang_pred, row.score) == pytest.approx(row.languages[0])


def test_per_language_memory_scales_with_distinct_words(model):
    names = [f"{name}{copy}" for copy in range(20) for name in model.languages]
    large_model = LanguageModel(names, np.tile(model.counts, (20, 1)))
    identifier = identification._LanguageIdentifier(
        large_model, identification.MixtureConfig()
    )
    n_words = 400_000
    texts = pa.array(
        [
            f"{generate_text('south', 150)} {generate_text('north', 50)} "
            * (n_words // 200)
        ]
    )

    tracemalloc.start()
    [result] = identifier.identify(texts).to_pylist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()

    shares = {entry["lang"]: entry["share"] for entry in result["languages"]}
    assert shares == pytest.approx({"south0": 0.75, "north0": 0.25}, abs=0.02)
    assert peak_bytes < 4 * n_words * len(names) / 5


def test_ignores_loanwords_and_detects_unspaced_scripts(spark, model):
    texts = [
        f"{generate_text('south', 80)} КАРО",
        f"{generate_text('unspaced', 200)} {generate_text('west', 4)}",
        "Oring",
    ]
    loanword, unspaced, ambiguous = in_order(
        identify_languages(documents(spark, texts), model)
    )
    assert loanword.languages == [("south", 1.0)]
    assert unspaced.lang_pred == "unspaced"
    assert ambiguous.lang_pred in {"north", "west"} and 0.3 < ambiguous.score < 0.95


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == sorted(SYLLABLES)
    texts = [None, "", " \n", "12 + 30 = 42", "— \U0001f600 … ² ́"]
    result = identify_languages(documents(spark, texts), model)
    assert_rows_equal(
        result.select("lang_pred", "score", "languages"),
        [("und", 0.0, [])] * len(texts),
    )
    unknown_script = identify_languages(documents(spark, ["7 Ω"]), model).first()
    assert unknown_script.lang_pred in SYLLABLES and 0 < unknown_script.score <= 1


def test_results_are_independent_of_partitioning(spark, model):
    texts = [
        f"{generate_text('west', n, n)} {generate_text('north', 40 - n, n)}"
        for n in range(40)
    ] + [None]
    docs = documents(spark, texts)
    assert_rows_equal(*(identify_languages(docs.repartition(n), model) for n in (1, 7)))


def test_ties_break_by_name_and_empty_model_returns_undetermined(spark):
    tied_examples = spark.createDataFrame(
        [("b", "same words"), ("a", "same words")], EXAMPLE_SCHEMA
    )
    docs = documents(spark, ["words"])
    for examples, expected in [
        (tied_examples, ("a", 0.5)),
        (tied_examples.limit(0), ("und", 0.0)),
    ]:
        result = identify_languages(docs, fit_language_model(examples))
        assert result.select("lang_pred", "score").first() == expected


def test_too_many_languages_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(identification, "MAX_MODEL_BYTES", 3 << 20)
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(
            spark.createDataFrame([(name, "text") for name in "abc"], EXAMPLE_SCHEMA)
        )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded = LanguageModel.load(spark, f"{tmp_path}/model")
    assert (loaded.languages, loaded.ngrams) == (model.languages, model.ngrams)
    assert np.array_equal(loaded.counts, model.counts)


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    result = queries.document_languages(spark, sample_dir)
    held_out_docs = result.join(docs, "doc_id").filter("held_out AND text IS NOT NULL")
    assert (
        held_out_docs.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        > 0.99
    )
    assert result.filter("NOT score BETWEEN 0 AND 1").isEmpty()

    corrupted_lang = when(col("held_out"), "wrong").otherwise(col("lang"))
    mislabeled_docs = docs.join(
        result.select("doc_id", "held_out"), "doc_id"
    ).withColumn("lang", corrupted_lang)
    mislabeled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(queries.document_languages(spark, str(tmp_path)), result)
