"""Logistic regression training, scoring and evaluation shared by the two ML jobs."""

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, try_divide, when

MIN_EXAMPLES_PER_CLASS = 5
PRIOR = 0.1
SCORE_BINS = 10_000


def fit(
    examples: DataFrame, featurizer: Transformer, reg_param: float, max_iter: int
) -> PipelineModel:
    """Fit a logistic regression that predicts the boolean `label` from the featurizer's `features`.

    `weight` is the number of identical examples that a row represents. If either class has too few
    examples, fall back to a baseline model that gives every row the score `PRIOR`.
    """
    class_counts = dict(examples.groupBy("label").sum("weight").collect())
    if (
        min(class_counts.get(True, 0), class_counts.get(False, 0))
        < MIN_EXAMPLES_PER_CLASS
    ):
        baseline = SQLTransformer(
            statement=f"SELECT *, {PRIOR}D AS score FROM __THIS__"
        )
        return PipelineModel([baseline])
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, maxIter=max_iter
    )
    train_df = featurizer.transform(
        examples.withColumn("label", col("label").cast("double"))
    )
    return PipelineModel([featurizer, estimator.fit(train_df)])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Save and reload the model, so that scoring uses the persisted version."""
    model.save(path)
    return PipelineModel.load(path)


def with_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add a `score` column with the predicted probability of the positive class."""
    scored = model.transform(df)
    if "score" not in scored.columns:
        scored = scored.withColumn("score", vector_to_array(col("probability"))[1])
    return scored.select(*df.columns, "score")


def quality(scored: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the ROC AUC, plus precision and recall at a threshold of 0.5.

    Scores are first aggregated into `SCORE_BINS` bins, which bounds the number of rows to sort.
    """
    positives = col("positives")
    negatives = col("negatives")
    is_predicted_positive = col("bin") >= SCORE_BINS / 2
    true_positives = F.sum(when(is_predicted_positive, positives).otherwise(0))
    negatives_below = F.sum(negatives).over(Window.orderBy("bin")) - negatives / 2
    return (
        scored.groupBy(floor(col("score") * SCORE_BINS).alias("bin"))
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn("wins", positives * negatives_below)
        .agg(
            F.sum(positives).alias("n_positive"),
            F.sum(negatives).alias("n_negative"),
            try_divide(
                try_divide(F.sum("wins"), F.sum(positives)), F.sum(negatives)
            ).alias("area_under_roc"),
            try_divide(
                true_positives,
                F.sum(when(is_predicted_positive, positives + negatives)),
            ).alias("precision"),
            try_divide(true_positives, F.sum(positives)).alias("recall"),
        )
    )
