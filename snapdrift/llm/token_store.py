"""Binary storage for token ids, with random access to any document in one small read.

Each document is stored as a separate Zstandard frame. All frames share one dictionary, trained on
serialized id arrays, so that short documents also compress well. Directory layout:

    data/*.bin    `MAGIC`, the dictionary's SHA-256, then frames in ascending doc_id order
    index/        per document: doc_id, shard_no, offset, n_bytes, n_tokens, tokens_before
    shards/       per file: shard_no, file, dictionary_sha256, start (global token offset)
    dictionary/   one row: dictionary, is_trained, dictionary_sha256, id_bytes, end_id; written last

A frame contains little-endian unsigned ids of `id_bytes` bytes each. Every task attempt writes its
own file, and only files referenced by the index, which Spark commits, are part of the store.
"""

import hashlib
import logging
import os
import uuid
from collections.abc import Iterator
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer, pre_tokenizers

from snapdrift.functions.columns import or_zero
from snapdrift.llm.batches import (
    lengths_to_offsets,
    list_array,
    cache_per_worker,
    slice_by_size,
    struct_array,
    make_text_udf,
)
from snapdrift.llm.tokenizing import WordCache, read_tokenizer, split_chunks
from snapdrift.operators.ordering import aggregate_preceding, sort_evenly
from snapdrift.session import get_shuffle_partitions
from snapdrift.sources.folders import exists, to_qualified_uri
from snapdrift.sources.scratch import materialize, passing_scratch
from snapdrift.sources.tree import open_file_system

logger = logging.getLogger(__name__)

MAGIC = b"TOKZSTD1"
SAMPLE_CHARS = 2_048
READ_TOKENS = 1 << 20
LINE_WORDS = 64

_FRAME_TYPE = pa.struct({"frame": pa.binary(), "n_tokens": pa.int64()})
_PROBE_TEXT = "It's 12.5%, isn't it?  Yes:\n\n\tcaf\u00e9, (na\u00efve) U.S.A.\u00a0 end.\r\n \"x\"+y. "


def _word_ends(tokenizer: Tokenizer) -> list[int]:
    """Return the end-of-word token ids, or an empty list unless every byte has such a token."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocab = tokenizer.get_vocab()
    if suffix and all(
        byte + suffix in vocab for byte in pre_tokenizers.ByteLevel.alphabet()
    ):
        return [token_id for token, token_id in vocab.items() if token.endswith(suffix)]
    return []


class TokenIdEncoder:
    """Encodes texts as serialized token ids, appending the end id to each text.

    Encodings are cached per word, unless a probe text shows that the tokenizer's ids for a word
    depend on its context.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_bytes = 2 if max_id < 1 << 16 else 4
        self._id_type = np.dtype(f"<u{self.id_bytes}")
        self._end = end_id.to_bytes(self.id_bytes, "little")
        self._word_ends = _word_ends(self._tokenizer)
        self._known = WordCache(self._in_lines if self._word_ends else self._each_alone)
        specials = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = [
            _PROBE_TEXT + "".join(f"a{special}, {special} b" for special in specials)
        ]
        self._splits_at_words = self._by_words(pa.array(probe)) == self._each_alone(
            probe
        )

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = chain.from_iterable(encoding.ids for encoding in encodings)
        return np.fromiter(ids, self._id_type), lengths_to_offsets(
            list(map(len, encodings))
        )

    def _cut(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        data = ids.tobytes()
        return [
            data[start:end]
            for start, end in pairwise((offsets * self.id_bytes).tolist())
        ]

    def _each_alone(self, texts: list[str]) -> list[bytes]:
        return self._cut(*self._encode(texts))

    def _in_lines(self, chunks: list[str]) -> list[bytes]:
        """Encode alphabetic words in concatenated lines, then split at the end-of-word tokens.

        Equivalent to `_each_alone`, but twice as fast. Every word yields at least one end-of-word
        token, so if the token and word counts match, each word has exactly one.
        """
        is_word = [chunk[0] == " " and chunk[1:].isalpha() for chunk in chunks]
        words = list(compress(chunks, is_word))
        starts = range(0, len(words), LINE_WORDS)
        ids, _ = self._encode(["".join(words[i : i + LINE_WORDS]) for i in starts])
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(ends) != len(words):
            return self._each_alone(chunks)
        word_ids = iter(self._cut(ids, np.append(0, ends)))
        other_ids = iter(
            self._each_alone(
                [chunk for chunk, flag in zip(chunks, is_word) if not flag]
            )
        )
        return [next(word_ids if flag else other_ids) for flag in is_word]

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        chunks = split_chunks(texts)
        encoded = pa.array(self._known.look_up(chunks.distinct), pa.binary()).take(
            chunks.ids
        )
        return pc.binary_join(list_array(chunks.bounds, encoded), b"").to_pylist()

    def serialize(self, texts: pa.Array) -> list[bytes]:
        """Serialize each text's token ids, followed by the end id, as little-endian integers."""
        if self._splits_at_words:
            return [ids + self._end for ids in self._by_words(texts)]
        return [ids + self._end for ids in self._each_alone(texts.to_pylist())]


def _train_dictionary(
    docs: DataFrame, encoder: TokenIdEncoder, n_samples: int, size: int
) -> bytes:
    """Train a dictionary on hash-sampled text slices; return empty bytes if there are too few."""
    starts = sequence(lit(1), length("text"), lit(SAMPLE_CHARS))
    sample_key = pmod(xxhash64("row_hash", "start"), lit(1 << 52)) / (1 << 52)
    slices = (
        docs.filter(col("text") != "")
        .withColumn("row_hash", xxhash64("doc_id", "text"))
        .withColumn("start", explode(starts))
        .filter(sample_key < 4 * n_samples / max(docs.count(), 1))
        .select(
            sample_key.alias("draw"),
            substring("text", "start", SAMPLE_CHARS).alias("text"),
        )
    )
    texts = [row.text for row in slices.orderBy("draw").take(n_samples)]
    samples = encoder.serialize(pa.array(texts, pa.string()).unique())
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=6).as_bytes()
    except zstandard.ZstdError as error:
        logger.warning(
            "%d samples train no dictionary, so none is used: %s", len(samples), error
        )
        return b""


def _write_shards(frames: DataFrame, uri: str, header: bytes) -> DataFrame:
    """Write one shard file per partition and return an index entry for each frame."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_system, folder = open_file_system(uri)
        file_system.create_dir(f"{folder}/data")
        shard_no = TaskContext.get().partitionId()
        file = f"data/{shard_no:06d}-{uuid.uuid4().hex}.bin"
        offsets, tokens_before = [len(header)], [0]
        with file_system.open_output_stream(
            f"{folder}/{file}", buffer_size=1 << 20
        ) as out:
            out.write(header)
            for batch in chain([first_batch], batches):
                out.writelines(batch["frame"].to_pylist())
                n_bytes = pc.binary_length(batch["frame"]).cast(pa.int64())
                offsets = offsets[-1] + lengths_to_offsets(n_bytes.to_numpy())
                tokens_before = tokens_before[-1] + lengths_to_offsets(
                    batch["n_tokens"].to_numpy()
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "shard_no": pa.repeat(shard_no, len(batch)),
                        "file": pa.repeat(file, len(batch)),
                        "offset": offsets[:-1],
                        "n_bytes": n_bytes,
                        "n_tokens": batch["n_tokens"],
                        "tokens_before": tokens_before[:-1],
                    }
                )

    fields = "shard_no long, file string, offset long, n_bytes long, n_tokens long"
    return frames.mapInArrow(
        write_partition, _schema_with_doc_id(frames, f"{fields}, tokens_before long")
    )


def _write_index(entries: DataFrame, folder: str, dictionary_hash: Column) -> None:
    entries.drop("file").write.parquet(f"{folder}/index")
    shards = entries.groupBy("shard_no", "file").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    aggregate_preceding(shards, ["shard_no"], [], "n_tokens", F.sum, "start").select(
        "shard_no", "file", dictionary_hash, or_zero("start").alias("start")
    ).write.parquet(f"{folder}/shards")


def _schema_with_doc_id(df: DataFrame, fields: str) -> StructType:
    return StructType([df.schema["doc_id"], *StructType.fromDDL(fields)])


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 64 << 10,
    dictionary_samples: int = 2_000,
    compression_level: int = 3,
) -> None:
    """Tokenize each text, append `end_id`, and write a token store. `folder` must not exist.

    A null or empty text is stored as just the end id. Rows with a duplicate doc_id are all stored,
    contiguously and in deterministic order; null ids sort first. Columns other than `doc_id` and
    `text` are ignored, and empty input produces an empty store. Texts are never truncated, and
    only compressed frames are shuffled.

    The dictionary is trained on the ids of at most `dictionary_samples` slices of `SAMPLE_CHARS`
    characters, sampled from any position in any text. If the corpus is too small to train on, a
    warning is logged and the store has an empty dictionary, with `is_trained` set to false.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists.")
    docs = docs.select("doc_id", col("text").cast("string"))
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = TokenIdEncoder(tokenizer_json, end_id)
    id_bytes = encoder.id_bytes
    dictionary = _train_dictionary(docs, encoder, dictionary_samples, dictionary_bytes)
    digest = hashlib.sha256(dictionary)
    get_encoder = cache_per_worker(
        spark, tokenizer_json, lambda spec: TokenIdEncoder(spec, end_id)
    )

    def encode_and_compress(texts: pa.Array) -> pa.Array:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            compression_level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        serialized = get_encoder().serialize(texts)
        return struct_array(
            frame=pa.array(map(compressor.compress, serialized)),
            n_tokens=pa.array([len(ids) // id_bytes for ids in serialized]),
        )

    encoded = make_text_udf(encode_and_compress, _FRAME_TYPE)("text").alias("encoded")
    dictionary_hash = lit(digest.hexdigest()).alias("dictionary_sha256")
    with passing_scratch(spark):
        # Range partitioning reads its input twice, so materialize it to avoid encoding twice.
        frames = materialize(
            docs.select("doc_id", encoded).select("doc_id", "encoded.*")
        )
        sorted_frames = sort_evenly(frames, ["doc_id", xxhash64("frame")])
        entries = _write_shards(
            sorted_frames, to_qualified_uri(spark, folder), MAGIC + digest.digest()
        )
        _write_index(materialize(entries), folder, dictionary_hash)
    spark.range(1, numPartitions=1).select(
        lit(dictionary).alias("dictionary"),
        lit(bool(dictionary)).alias("is_trained"),
        dictionary_hash,
        lit(id_bytes).alias("id_bytes"),
        lit(end_id).alias("end_id"),
    ).write.parquet(f"{folder}/dictionary")


def _group_adjacent_entries(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index entries into size-bounded groups whose frames are contiguous in one file."""
    shard_no, offset, n_bytes = (
        batch[key].to_numpy() for key in ("shard_no", "offset", "n_bytes")
    )
    gaps = (
        np.flatnonzero((np.diff(shard_no) != 0) | (np.diff(offset) != n_bytes[:-1])) + 1
    )
    for start, end in pairwise([0, *gaps.tolist(), len(batch)]):
        adjacent = batch[start:end]
        for rows in slice_by_size(adjacent["n_tokens"].to_numpy(), READ_TOKENS):
            yield adjacent[rows]


def read_token_store(
    spark: SparkSession,
    folder: str,
    where: Column | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read a token store as `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `where` filters on `doc_id`, and only matching frames are read. `ids` is an array, or packed
    little-endian unsigned 32-bit integers if `as_bytes` is set. The read fails on a corrupt frame
    or on a file written with a different dictionary.
    """
    metadata = spark.read.parquet(f"{folder}/dictionary").first()
    dictionary = bytes(metadata.dictionary)
    id_bytes = metadata.id_bytes
    uri = to_qualified_uri(spark, folder)
    header = MAGIC + hashlib.sha256(dictionary).digest()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = open_file_system(uri)
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for entries in chain.from_iterable(map(_group_adjacent_entries, batches)):
            file, offsets = entries["file"][0].as_py(), lengths_to_offsets(
                entries["n_bytes"].to_numpy()
            )
            with file_system.open_input_file(f"{root}/{file}") as shard:
                if shard.read(len(header)) != header:
                    raise ValueError(
                        f"{file} was not written with this store's dictionary."
                    )
                data = shard.read_at(offsets[-1], entries["offset"][0].as_py())
            documents = [
                decompressor.decompress(data[start:end])
                for start, end in pairwise(offsets)
            ]
            n_tokens = np.array([len(ids) // id_bytes for ids in documents], np.int64)
            ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}").astype("<i4")
            if as_bytes:
                ids_column = pa.array(
                    ids[a:b].tobytes()
                    for a, b in pairwise(lengths_to_offsets(n_tokens))
                )
            else:
                ids_column = list_array(lengths_to_offsets(n_tokens), ids)
            yield pa.record_batch(
                [entries["doc_id"], entries["start"], n_tokens, ids_column],
                ["doc_id", "start", "n_tokens", "ids"],
            )

    index = spark.read.parquet(f"{folder}/index")
    selected = (index if where is None else index.filter(where)).join(
        spark.read.parquet(f"{folder}/shards").drop("dictionary_sha256"), "shard_no"
    )
    # Index entries are far smaller than their documents, so these partitions must not be coalesced.
    partitioned = sort_evenly(
        selected, ["shard_no", "offset"], get_shuffle_partitions(spark)
    )
    fields = f"start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    return partitioned.withColumn(
        "start", col("start") + col("tokens_before")
    ).mapInArrow(read_partition, _schema_with_doc_id(index, fields))
