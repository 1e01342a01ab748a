"""Corpus jobs. Each applies one operator to a full table and reports results for every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from snapdrift.llm import pieces
from snapdrift.llm.decontamination import find_contamination
from snapdrift.llm.divergence import audit_sources
from snapdrift.llm.infilling import InfillingConfig, fill_in_middle, restore_text
from snapdrift.llm.jaccard_join import find_near_duplicate_groups
from snapdrift.llm.languages.identification import (
    fit_language_model,
    identify_languages,
)
from snapdrift.llm.line_dedup import remove_boilerplate_lines
from snapdrift.llm.mixing import assign_copies, cyclic_weights, compute_document_sizes
from snapdrift.llm.pages.extraction import Extractor, extract_main_text, fit_extractor
from snapdrift.llm.pages.layouts import generate_synthetic_pages
from snapdrift.llm.parity_sketches import SimilarityRule
from snapdrift.llm.quality import judge_quality
from snapdrift.llm.secret_scan import PATTERN_KINDS, scan_for_secrets
from snapdrift.llm.token_counts import count_tokens
from snapdrift.llm.token_store import read_token_store, write_token_store
from snapdrift.llm.tokenizing import get_tokenizer_path
from snapdrift.llm.toxicity import fit_toxicity, score_toxicity
from snapdrift.sources.fleet import table_path
from snapdrift.sources.scratch import scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").cast("long").alias("n_passages"),
    )


def page_texts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract the main text of every web page.

    `model_dir` is the path to a saved `Extractor`. If omitted, one is trained on synthetic pages.
    """
    model = (
        Extractor.load(spark, model_dir)
        if model_dir
        else fit_extractor(generate_synthetic_pages(spark))
    )
    return extract_main_text(read_table(spark, data_dir, "pages"), model).select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def store_token_ids(
    docs: DataFrame, out_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, then read back each document's offset, token count and checksum."""
    spark = docs.sparkSession
    store_dir = out_dir or scratch_path(spark, "token-store")
    write_token_store(
        docs, store_dir, get_tokenizer_path("word_bpe_49k.json", tokenizer_dir), END_ID
    )
    return read_token_store(spark, store_dir, as_bytes=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize every document into compressed binary files and summarize the stored tokens."""
    return store_token_ids(
        read_table(spark, data_dir, "documents"), out_dir, tokenizer_dir
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix with cyclic source weights 5, 2, 1."""
    sizes_df = compute_document_sizes(read_table(spark, data_dir, "documents"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return assign_copies(sizes_df, cyclic_weights(SOURCE_WEIGHTS)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 13-gram from the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of credentials in each document without exposing their values."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda x: x.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda x: ~x.confirmed)
    return scan_for_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents linked by 90% Jaccard similarity on three-word shingles."""
    rule = SimilarityRule(shingle_words=3, min_percent=90)
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"), rule)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 512,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over `max_tokens`."""
    docs = read_table(spark, data_dir, "documents")
    return count_tokens(
        docs, get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_limit"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in five or more sources from every document."""
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    cleaned_df = remove_boilerplate_lines(read_table(spark, data_dir, "documents"))
    return cleaned_df.select("doc_id", "n_lines", n_removed, "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality filter."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "repeat_chars",
        "longest_repeat",
    )


def infilled_texts(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Apply the fill-in-the-middle transform to every document and report round-trip checksums."""
    config = InfillingConfig(seed)
    restored_df = restore_text(
        fill_in_middle(read_table(spark, data_dir, "documents"), config), config
    )
    return restored_df.select(
        "doc_id",
        col("text_chars").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        pieces.sha256(col("pieces"), col("text"), config.sentinels).alias(
            "output_sha256"
        ),
        pieces.sha256(col("restored_pieces"), col("output")).alias("restored_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most divergent sources and most characteristic terms per source and language."""
    return audit_sources(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the languages of every document, holding out 25% of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        size("languages").cast("long").alias("n_languages"),
    )


JOBS = (
    page_texts,
    document_languages,
    texts_without_boilerplate,
    quality_verdicts,
    toxicity_scores,
    secret_spans,
    similar_documents,
    benchmark_overlap,
    source_divergence,
    source_mix,
    infilled_texts,
    token_counts,
    token_ids,
)
