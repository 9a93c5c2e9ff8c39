"""SentencePiece encoding and decoding, with each piece's byte span in the original text.

Spans allow labels on the raw text, such as PII annotations or loss masks, to be mapped
to tokens even when normalisation changes the text's length.
"""

import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from footfall.llm.batches import to_list_array, prepare_workers, with_text_columns
from footfall.llm.character_map import SPACE_MARK, Normaliser
from footfall.llm.vocabulary import Encoder, Vocabulary

# Alignment, ids and spans take about twenty times the memory of the text.
_BATCH_BYTES = 1 << 20
# SentencePiece is fast, so caching only the most frequent words is enough.
_WORD_CACHE_SIZE = 250_000


def encode_pieces(
    docs: DataFrame, model_path: str | os.PathLike, round_trip: bool = False
) -> DataFrame:
    """Tokenize each text with SentencePiece, adding `ids`, `span_starts` and `span_ends` to `docs`.

    Piece i covers bytes [span_starts[i], span_ends[i]) of the UTF-8 text. When one source character produces
    several pieces, the last gets the span and the others get an empty span at its start. Spaces inserted by the
    model also get an empty span. `round_trip` also adds `decoded`, the text SentencePiece decodes from the ids.

    No BOS or EOS ids are added, sampling is disabled, and no shuffle is needed. Null text is treated as empty and
    has no pieces. All rows and input columns are preserved, except that output columns replace any of the same name.
    Texts are never truncated, and empty input produces an empty result.
    """
    vocabulary = Vocabulary.load(model_path)

    def encode(texts: pa.StringArray) -> list[pa.Array]:
        codec = _get_codec(vocabulary)
        ids, starts, ends = codec.encode(texts)
        return (
            [ids, starts, ends, codec.decode(ids)]
            if round_trip
            else [ids, starts, ends]
        )

    schema = "ids array<int>, span_starts array<int>, span_ends array<int>"
    return with_text_columns(
        docs,
        encode,
        f"{schema}, decoded string" if round_trip else schema,
        _BATCH_BYTES,
    )


def decode_pieces(df: DataFrame, model_path: str | os.PathLike) -> DataFrame:
    """Decode `ids` into a `decoded` column. Null ids are skipped, and a null array decodes to an empty string."""
    vocabulary = Vocabulary.load(model_path)
    prepare_workers(df.sparkSession)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_get_codec(vocabulary).decode, batches)

    return df.withColumn(
        "decoded",
        decode(F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")),
    )


class _Codec:
    """Normalises text, tokenizes it with SentencePiece, and aligns the pieces to the original byte offsets."""

    def __init__(self, content: bytes):
        model = ModelProto.FromString(content)
        self._normaliser = Normaliser(model)
        self._library = SentencePieceProcessor(model_proto=content)

        spec = model.normalizer_spec
        (
            spec.precompiled_charsmap,
            spec.add_dummy_prefix,
            spec.remove_extra_whitespaces,
        ) = (b"", False, False)
        self._cutter = SentencePieceProcessor(model_proto=model.SerializeToString())
        pieces = [piece.piece for piece in model.pieces]
        can_split_words = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and SPACE_MARK in pieces
            and not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces)
        )
        tokenize = partial(self._cutter.encode, num_threads=1)
        self._encoder = Encoder(
            tokenize, len(pieces), can_split_words, capacity=_WORD_CACHE_SIZE
        )
        self._widths = np.where(
            [piece.type == piece.BYTE for piece in model.pieces], 1, _widths(pieces)
        )

    def encode(
        self, texts: pa.StringArray
    ) -> tuple[pa.ListArray, pa.ListArray, pa.ListArray]:
        normalised, alignments = zip(
            *map(self._normaliser.normalise, texts.cast(pa.binary()).to_pylist())
        )
        ids = self._encoder.encode(pa.array(normalised, pa.string()))
        offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy()
        starts, ends = np.empty((2, len(flat_ids)), np.int32)
        is_unknown = flat_ids == self._cutter.unk_id()
        for text, alignment, row_slice in zip(
            normalised, alignments, map(slice, offsets, offsets[1:])
        ):
            # Unknown pieces have no fixed width, so re-encode as strings to find the text they cover.
            if is_unknown[row_slice].any():
                widths = _widths(self._cutter.encode(text.decode(), out_type=str))
            else:
                widths = self._widths[flat_ids[row_slice]]
            piece_ends = np.cumsum(widths)
            starts[row_slice], ends[row_slice] = (
                alignment[piece_ends - widths],
                alignment[piece_ends],
            )
        return ids, to_list_array(starts, offsets), to_list_array(ends, offsets)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        return pa.array(
            [self._library.decode(row.values.to_numpy().tolist()) or "" for row in ids],
            pa.string(),
        )


def _widths(pieces: list[str]) -> np.ndarray:
    """Return each piece's byte length in the normalised text."""
    return np.array([len(piece.replace(SPACE_MARK, " ").encode()) for piece in pieces])


@lru_cache(maxsize=1)
def _get_codec(vocabulary: Vocabulary) -> _Codec:
    return _Codec(vocabulary.content)
