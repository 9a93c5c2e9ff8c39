"""Per-document token counts, for sizing a corpus and finding texts that overflow a context window."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    BATCH_BYTES,
    slice_by_bytes,
    lengths_to_offsets,
    prepare_workers,
)
from footfall.llm.vocabulary import Encoder, Vocabulary, encoder_for, split_safely


def count_tokens(
    docs: DataFrame, tokenizer: str | os.PathLike, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` to `docs`, matching the tokenizer library's count for each full text.

    No shuffle is needed. The UDF receives only texts and returns only counts. It encodes about `batch_bytes` at a
    time, regardless of row size: long texts are split at safe boundaries and the counts of their parts are summed.
    A text is encoded whole if it has no safe boundary or the tokenizer is not known to support splitting.

    No special tokens are added; special token strings inside a text follow the library's default handling.
    A null text is treated as empty. All rows, including duplicates, and all other columns are preserved;
    existing `n_bytes` and `n_tokens` columns are overwritten. Empty input returns an empty DataFrame.
    """
    vocabulary = Vocabulary.load(tokenizer)
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(vocabulary)
        return (
            pa.array(_count(encoder, texts.cast(pa.string()), batch_bytes))
            for texts in batches
        )

    text = F.coalesce("text", F.lit(""))
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text).cast("long"),
            "n_tokens": count_tokens_udf(text),
        }
    )


def _count(encoder: Encoder, texts: pa.StringArray, batch_bytes: int) -> np.ndarray:
    parts, offsets = (
        split_safely(texts, batch_bytes // 16)
        if encoder.separable
        else (texts, np.arange(len(texts) + 1))
    )
    counts = np.zeros(len(parts), np.int64)
    for batch in slice_by_bytes(parts, batch_bytes):
        counts[batch] = encoder.count(parts[batch])
        pa.default_memory_pool().release_unused()
    return np.diff(lengths_to_offsets(counts)[offsets])
