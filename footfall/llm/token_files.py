"""On-disk storage of token ids, compressed per document to allow random access.

Short documents compress poorly on their own, so all share a Zstandard dictionary trained on serialised id arrays.
A dataset is a directory containing:

- `dictionary.zstd`: the compression dictionary.
- `segments/`: Parquet files in ascending `doc_id` order, used as containers because Spark commits them safely on
  any file system. A row holds the concatenated Zstandard `frames` of consecutive documents, the SHA-256 of their
  dictionary, and their index: `doc_ids`, `byte_offsets` into the frames, and `token_offsets` within the shard.
  A frame holds one document's token ids as little-endian unsigned integers.
- `manifest.json`: the integer width, end-of-document token id, hashes, and shard offsets. It is written last, so a
  dataset without it is incomplete.
"""

import hashlib
import itertools
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.files import HadoopDirectory
from footfall.llm.batches import (
    slice_by_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    rebatch_by_text_bytes,
    get_text_array,
)
from footfall.llm.ordering import document_order
from footfall.llm.vocabulary import Vocabulary, encoder_for
from footfall.session import SHUFFLE_CLEANUP_SETTINGS, configured

DICTIONARY = "dictionary.zstd"
MANIFEST = "manifest.json"
SEGMENTS = "segments"
SEGMENT_BYTES = 128 << 10
# Longer texts gain little from a dictionary, so they are excluded from training.
TRAINING_TEXT_BYTES = 8 << 10

_SEGMENT_SCHEMA = """shard int, first_doc_id long, last_doc_id long, dictionary_sha256 string,
    doc_ids array<long>, token_offsets array<long>, byte_offsets array<long>, frames binary"""


@dataclass(frozen=True)
class Manifest:
    dtype: str
    end_id: int
    tokenizer_sha256: str
    dictionary_sha256: str
    n_documents: int
    # The global token offset of each shard, followed by the total token count.
    shard_starts: list[int]


@dataclass(frozen=True)
class _Serialiser:
    vocabulary: Vocabulary
    dtype: str
    end_id: int

    def __call__(self, texts: pa.StringArray) -> list[bytes]:
        ids = encoder_for(self.vocabulary).encode(texts)
        values = ids.values.to_numpy().astype(self.dtype)
        eos = np.array([self.end_id], self.dtype).tobytes()
        return [
            values[start:stop].tobytes() + eos
            for start, stop in itertools.pairwise(ids.offsets.to_pylist())
        ]


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | os.PathLike,
    end_id: int,
    training_documents: int = 2_000,
    dictionary_bytes: int = 112 << 10,
    level: int = 3,
) -> Manifest:
    """Encode every text, append `end_id`, and write a new dataset at `path`. Never overwrites an existing dataset.

    The dictionary is trained on at most `training_documents` short documents, sampled by hash; the sample
    affects only file size. The texts are shuffled once, to range-partition them by `doc_id`.

    A null text is treated as empty and stored as just `end_id`. All rows are stored, including duplicates.
    Rows with equal ids are ordered by a hash of their text, and null ids sort last. Other columns are ignored.
    Each text becomes one frame regardless of length, and empty input produces a dataset with no documents.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.load(tokenizer)
    dtype = "<u2" if max(encoder_for(vocabulary).n_ids - 1, end_id) < 2**16 else "<u4"
    serialise = _Serialiser(vocabulary, dtype, end_id)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    dictionary = _train_dictionary(
        docs, serialise, training_documents, dictionary_bytes, level
    )
    digest = hashlib.sha256(dictionary).hexdigest()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        n_written = 0
        for batch in rebatch_by_text_bytes(batches):
            arrays = serialise(get_text_array(batch))
            frames = [compressor.compress(ids) for ids in arrays]
            token_offsets = (
                n_written
                + lengths_to_offsets([len(ids) for ids in arrays])
                // np.dtype(dtype).itemsize
            )
            n_written = token_offsets[-1]
            for rows in slice_by_bytes(pa.array(frames), SEGMENT_BYTES):
                yield _build_segment(
                    batch[rows],
                    digest,
                    token_offsets[rows.start : rows.stop + 1],
                    frames[rows],
                )

    order = document_order().values()
    ordered = (
        docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("shard", F.spark_partition_id())
    )
    with configured(spark, SHUFFLE_CLEANUP_SETTINGS):
        map_batches(ordered, compress, _SEGMENT_SCHEMA).write.parquet(
            f"{path}/{SEGMENTS}", compression="none"
        )

    n_documents, shard_starts = _shard_totals(_read_segments(spark, path))
    manifest = Manifest(
        dtype, end_id, vocabulary.sha256, digest, n_documents, shard_starts
    )
    directory = HadoopDirectory(spark, path)
    directory.publish_bytes(DICTIONARY, dictionary)
    directory.publish_text(MANIFEST, json.dumps(asdict(manifest)))
    return manifest


def read_token_files(
    spark: SparkSession, path: str, doc_id: int | None = None
) -> DataFrame:
    """Read stored documents as (doc_id, start, n_tokens, ids, ids_crc32), optionally filtered by `doc_id`.

    `start` is the document's global token offset. `ids_crc32` is computed over the ids as little-endian 32-bit
    integers, regardless of their stored width. A lookup skips files whose id range excludes `doc_id` and
    decompresses only the matching frames. A dictionary hash mismatch raises an error.
    """
    directory = HadoopDirectory(spark, path)
    manifest = Manifest(**json.loads(directory.read_text(MANIFEST)))
    dictionary = directory.read_bytes(DICTIONARY)
    if hashlib.sha256(dictionary).hexdigest() != manifest.dictionary_sha256:
        raise ValueError(
            f"{path}/{DICTIONARY} is not the dictionary that the manifest names"
        )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for segment in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            if segment["dictionary_sha256"] != manifest.dictionary_sha256:
                raise ValueError(
                    f"{path} holds a segment that was written with another dictionary"
                )
            matches = [
                index
                for index, stored_id in enumerate(segment["doc_ids"])
                if doc_id in (None, stored_id)
            ]
            byte_offsets = segment["byte_offsets"]
            frames = (
                segment["frames"][byte_offsets[index] : byte_offsets[index + 1]]
                for index in matches
            )
            arrays = [
                np.frombuffer(decompressor.decompress(frame), manifest.dtype).astype(
                    "<i4"
                )
                for frame in frames
            ]
            lengths = np.array([len(ids) for ids in arrays])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(segment["doc_ids"], pa.int64()).take(matches),
                    "start": manifest.shard_starts[segment["shard"]]
                    + np.take(segment["token_offsets"], matches),
                    "n_tokens": lengths,
                    "ids": to_list_array(
                        np.concatenate(arrays), lengths_to_offsets(lengths)
                    ),
                    "ids_crc32": [zlib.crc32(ids) for ids in arrays],
                }
            )

    segments = _read_segments(spark, path)
    if doc_id is not None:
        in_range = (F.col("first_doc_id") <= doc_id) & (F.col("last_doc_id") >= doc_id)
        segments = segments.filter(in_range & F.array_contains("doc_ids", doc_id))
    return map_batches(
        segments,
        decompress,
        "doc_id long, start long, n_tokens long, ids array<int>, ids_crc32 long",
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{path}/{SEGMENTS}")


def _build_segment(
    docs: pa.RecordBatch, digest: str, token_offsets: np.ndarray, frames: list[bytes]
) -> pa.RecordBatch:
    id_range = pc.min_max(docs["doc_id"])
    return pa.record_batch(
        {
            "shard": docs["shard"][:1],
            "first_doc_id": pa.repeat(id_range["min"], 1),
            "last_doc_id": pa.repeat(id_range["max"], 1),
            "dictionary_sha256": [digest],
            "doc_ids": to_list_array(docs["doc_id"], np.array([0, len(docs)])),
            "token_offsets": [token_offsets],
            "byte_offsets": [lengths_to_offsets([len(frame) for frame in frames])],
            "frames": [b"".join(frames)],
        }
    )


def _train_dictionary(
    docs: DataFrame, serialise: _Serialiser, max_docs: int, size: int, level: int
) -> bytes:
    doc_hash = F.xxhash64("doc_id", "text")
    short_docs = docs.filter(F.octet_length("text") <= TRAINING_TEXT_BYTES)
    sampled = (
        short_docs.filter(F.pmod(doc_hash, F.lit(max(1, docs.count()))) < max_docs)
        .orderBy(doc_hash)
        .limit(max_docs)
    )
    samples = serialise(get_text_array(sampled.toArrow()))
    size = min(size, sum(map(len, samples)) // 10)
    try:
        return zstandard.train_dictionary(
            size, samples, k=200, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on. Fall back to a raw content dictionary, which Zstandard also accepts.
        return b"".join(samples)[:size]


def _shard_totals(segments: DataFrame) -> tuple[int, list[int]]:
    """Return the document count and shard token offsets, collecting one row per shard from the written index."""
    shards = (
        segments.groupBy("shard")
        .agg(F.sum(F.size("doc_ids")), F.max(F.element_at("token_offsets", -1)))
        .collect()
    )
    token_counts = np.zeros(
        max((shard + 1 for shard, _, _ in shards), default=0), np.int64
    )
    for shard, _, n_tokens in shards:
        token_counts[shard] = n_tokens
    return (
        sum(n_documents for _, n_documents, _ in shards),
        lengths_to_offsets(token_counts).tolist(),
    )
