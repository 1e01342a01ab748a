"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the full output of the previous one. Every stage except the last returns rows
of `documents` with their columns unchanged, including any extra columns. Empty input produces empty
output. No stage truncates text: each document is kept or dropped as a whole, regardless of length.
"""

from pyspark.sql import DataFrame, SparkSession
from snapdrift.llm.decontamination import drop_contaminated
from snapdrift.llm.jaccard_join import drop_near_duplicates
from snapdrift.llm.mixing import cyclic_weights, resample_documents
from snapdrift.llm.quality import drop_low_quality
from snapdrift.llm.queries import SOURCE_WEIGHTS, read_table, store_token_ids
from snapdrift.sources.scratch import materialize, materialize_and_cleanup


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is repetitive, null, empty or shorter than ten words."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest id in each cluster.

    Documents are linked when they share 80% of their five-word shingles. Duplicate rows collapse
    to one. Documents with no words never match and are all kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap `benchmark` by 5% or more. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) so word counts per source match the weights 5, 2, 1, ...

    Upsampled rows keep their doc_id. Null is treated as a separate source, and documents with no
    words are kept exactly once.
    """
    return resample_documents(docs, cyclic_weights(SOURCE_WEIGHTS))


def token_output(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every row to a token store and return each row's location, length and checksum.

    Upsampled copies are written too. Null or empty text is stored as just the EOS token id.
    """
    return store_token_ids(docs, out_dir)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def _run_stages(spark: SparkSession, stages: list, sf_dir: str) -> DataFrame:
    """Apply `stages` in order, cleaning up each stage's input once its output is materialized."""
    if not stages:
        return read_table(spark, sf_dir, "documents")
    *upstream, (_, stage) = stages
    return materialize_and_cleanup(
        spark, lambda: stage(spark, _run_stages(spark, upstream, sf_dir), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the full pipeline on `documents`, materializing each stage's output as Parquet.

    The token store is written to `out_dir`, which must not exist yet, or to a scratch directory
    by default.
    """
    *cleaning_stages, (_, output_stage) = STAGES
    return materialize(
        output_stage(
            spark, _run_stages(spark, cleaning_stages, sf_dir), sf_dir, out_dir
        )
    )
