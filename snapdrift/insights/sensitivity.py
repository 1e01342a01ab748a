"""Sensitive column detection, using a classifier trained on labelled columns."""

from functools import partial

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    lit,
    pmod,
    size,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from snapdrift.catalog import model
from snapdrift.catalog.model import COLUMN_KEY, OBJECT_KEY
from snapdrift.functions.text import format_template
from snapdrift.insights import classifier
from snapdrift.insights.search import words
from snapdrift.operators.joins import union_all
from snapdrift.session import run_concurrently
from snapdrift.sources.scratch import materialize

N_FOLDS = 3
N_FEATURES = 1 << 14
REG_PARAM = 0.02
MAX_ITER = 15

_UNLABELLED = -1
_INPUT_COLUMNS = ["column_name", "type_family", "is_generated"]


def _feature_tokens() -> Column:
    """Build feature tokens from the name's unigrams and bigrams, the type and the generated flag.

    The last word of the name gets its own token because it indicates the kind of value.
    """
    name_words = words("column_name")
    last_word = try_element_at(name_words, lit(-1))
    bigrams = zip_with(
        name_words,
        F.slice(name_words, 2, size(name_words)),
        lambda word, next_word: format_template("{} {}", word, next_word),
    )
    categorical_tokens = array(
        format_template("last={}", last_word),
        format_template("type={}", "type_family"),
        format_template("generated={}", col("is_generated").cast("string")),
    )
    return array_compact(concat(name_words, bigrams, categorical_tokens))


def score_columns(objects: DataFrame, columns: DataFrame, model_path: str) -> DataFrame:
    """Return each user table column with its `score`, the probability that it is sensitive.

    Labelled columns get out-of-fold scores from cross-validation grouped by database, so their
    scores show how the model generalizes to new databases. Unlabelled columns are scored by a
    model trained on all labels, which is saved to `model_path`. Columns with identical features
    are aggregated into one weighted row for training, and are scored once.
    """
    label = col("is_sensitive")
    fold = when(label.isNull(), _UNLABELLED).otherwise(
        pmod(xxhash64("db_id"), lit(N_FOLDS))
    )
    is_generated = (
        col("identity_info").isNotNull()
        | col("computed_info").isNotNull()
        | (col("period_kind") != 0)
    )
    type_family = when(col("type_schema").isNull(), col("type_name")).otherwise("alias")
    features = columns.join(
        model.get_user_objects(objects, model.TABLE), OBJECT_KEY, "left_semi"
    ).select(
        *COLUMN_KEY,
        "column_name",
        label,
        type_family.alias("type_family"),
        is_generated.alias("is_generated"),
        fold.alias("fold"),
    )
    samples = materialize(
        features.groupBy(*_INPUT_COLUMNS, "fold", label.alias("label"))
        .agg(count("*").alias("weight"))
        .withColumn("clues", _feature_tokens())
    )

    def score_fold(test_fold: int) -> DataFrame:
        train_df = samples.filter(~col("fold").isin(test_fold, _UNLABELLED))
        hashing_tf = HashingTF(
            inputCol="clues", outputCol="features", numFeatures=N_FEATURES
        )
        fold_model = classifier.fit(train_df, hashing_tf, REG_PARAM, MAX_ITER)
        if test_fold == _UNLABELLED:
            fold_model = classifier.save_and_reload(fold_model, model_path)
        test_df = (
            samples.filter(col("fold") == test_fold)
            .select(*_INPUT_COLUMNS, "fold", "clues")
            .distinct()
        )
        return classifier.with_score(test_df, fold_model).drop("clues")

    fold_tasks = (
        partial(score_fold, fold_id) for fold_id in (_UNLABELLED, *range(N_FOLDS))
    )
    scores = materialize(union_all(run_concurrently(columns.sparkSession, *fold_tasks)))
    return features.join(scores, [*_INPUT_COLUMNS, "fold"]).select(
        *COLUMN_KEY, label, "score"
    )
