"""Substring deduplication using a count-min sketch of sliding word windows.

Documents are hash-partitioned into *blocks* of a few megabytes. The sketch is partitioned into *shards* by window
hash, so it scales with the corpus without being collected or broadcast.

1. Each block builds a sketch of its own windows. The shards merge these sketches and return the candidate
   duplicates to each block. The sketch never underestimates a count, so there are no false negatives.
2. Only the candidate windows are grouped by fingerprint, to find the first occurrence of each.
3. Each block removes the words covered by later occurrences.

A unique window costs four bytes of shuffle, packed into one row per block and shard. Each block's sketch holds
at most two entries per window, regardless of how often the window occurs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.llm.batches import (
    BATCH_BYTES,
    choose_group_count,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    pack_by_address,
    run_start_mask,
    rebatch_by_text_bytes,
    get_text_array,
    flatten_lists,
)
from footfall.llm.ordering import document_order
from footfall.llm.words import (
    filter_words,
    split_words,
    window_hashes,
    window_starts,
    word_hashes,
)

# One odd multiplier per row of the sketch.
_ROW_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_CELLS_PER_WINDOW = 4
_BLOCKS_PER_SHARD = 3

_CODES_SCHEMA = "address long, code array<int>, sender long"
_CANDIDATES_SCHEMA = """address long, code array<int>, check array<long>, place array<long>, start array<int>,
    settled array<boolean>, sender long"""
_CLEANED_SCHEMA = """doc_id long, n_words long, n_removed long, text string,
    removed array<struct<first_word: long, n_words: long>>, copies long"""


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, block_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Remove duplicate passages from each document and return (doc_id, n_words, n_removed, text, removed).

    A word is removed if it is part of a sequence of `window` words that also starts earlier, either in a document
    with a smaller id or in the same document. Matching uses the original input. Each word is removed with its
    trailing whitespace, and the rest of the text is unchanged. `removed` lists the removed word spans. Windows are
    considered equal if their shard and 96 additional hash bits match.

    A null text has no words and stays null. Rows with the same id and text count as one document and share its result.
    Different texts with the same id are ordered by hash, and null ids sort last. Other columns are ignored.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    processor = _BlockProcessor(
        window, choose_group_count(spark, n_bytes, _BLOCKS_PER_SHARD * block_bytes)
    )
    # The texts are shuffled once, and all three passes reuse the result.
    blocks = (
        map_batches(docs, _count_copies, "doc_id long, text string, copies long")
        .withColumns(document_order())
        .withColumn("variant", F.xxhash64("place", "variant"))
        .withColumn(
            "address",
            _block_id(
                F.col("variant"), choose_group_count(spark, n_bytes, block_bytes)
            ),
        )
        .repartition("address")
    )
    sketches = _group_by_address(blocks).applyInArrow(
        lambda block: processor.sketch(block), _CODES_SCHEMA
    )
    candidate_codes = _group_by_address(sketches).applyInArrow(
        _merge_sketches, _CODES_SCHEMA
    )
    candidates = (
        _group_by_address(blocks)
        .cogroup(_group_by_address(candidate_codes))
        .applyInArrow(
            lambda block, codes: processor.candidates(block, codes), _CANDIDATES_SCHEMA
        )
    )
    duplicates = _group_by_address(candidates).applyInArrow(
        _find_duplicate_windows, "address long, start array<int>"
    )
    cleaned = (
        _group_by_address(blocks)
        .cogroup(_group_by_address(duplicates))
        .applyInArrow(
            lambda block, starts: processor.cut(block, starts), _CLEANED_SCHEMA
        )
    )
    return cleaned.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).drop(
        "copies", "copy"
    )


def _block_id(variant: Column, n_blocks: int) -> Column:
    """Map a hash to a block id monotonically, so texts with the same id keep their hash order across blocks."""
    return F.shiftright((F.shiftright(variant, 32) + (1 << 31)) * n_blocks, 32)


def _group_by_address(df: DataFrame) -> GroupedData:
    # toDF assigns new attribute ids. Without them, Spark rejects the cogroup as an ambiguous self-join.
    return df.toDF(*df.columns).groupBy("address")


def _count_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches):
        counts = (
            pa.table(batch)
            .group_by(["doc_id", "text"], use_threads=False)
            .aggregate([([], "count_all")])
        )
        yield from counts.rename_columns({"count_all": "copies"}).to_batches()


def _with_sender(messages: pa.RecordBatch, group: pa.Table) -> pa.Table:
    return pa.table(messages).append_column(
        "sender", pa.repeat(group["address"][0], len(messages))
    )


def _sender_per_code(messages: pa.Table) -> np.ndarray:
    return np.repeat(
        messages["sender"].to_numpy(), pc.list_value_length(messages["code"]).to_numpy()
    )


def _sorted_distinct_documents(block: pa.Table) -> pa.Table:
    """Sort and deduplicate the block's documents, so word indices are consistent across passes."""
    block = block.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    dedup_keys = block["doc_id"].is_null(), block["place"], block["variant"]
    group_starts = np.flatnonzero(
        run_start_mask(*(column.to_numpy() for column in dedup_keys))
    )
    copies = np.add.reduceat(block["copies"].to_numpy(), group_starts)
    return (
        block.take(group_starts)
        .drop_columns("copies")
        .append_column("copies", pa.array(copies))
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block operations for the three deduplication passes."""

    window: int
    n_shards: int

    def _windows(
        self, block: pa.Table, lanes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's hashes, start and document index. The first hash packs a shard id and a 32-bit code."""
        words, offsets = split_words(get_text_array(block))
        starts, doc_indices = window_starts(offsets, self.window)
        hashes = window_hashes(word_hashes(words, lanes), self.window).take(
            starts, axis=1
        )
        hashes[0] %= np.uint64(self.n_shards << 32)
        return hashes.view(np.int64), starts, doc_indices

    def sketch(self, block: pa.Table) -> pa.Table:
        """Build the block's sparse sketch. Each code maps to one cell per sketch row, and counts are capped at two."""
        keys = np.sort(self._windows(_sorted_distinct_documents(block), lanes=1)[0][0])
        keys = np.delete(keys, np.flatnonzero(keys[2:] == keys[:-2]))
        return _with_sender(
            pack_by_address(keys >> 32, code=keys.astype(np.int32)), block
        )

    def candidates(self, block: pa.Table, codes: pa.Table) -> pa.Table:
        block = _sorted_distinct_documents(block)
        (keys, checks), starts, doc_indices = self._windows(block, lanes=2)
        candidate_keys = _sender_per_code(codes) << 32 | flatten_lists(
            codes["code"]
        ).astype(np.uint32)
        matches = pc.indices_nonzero(
            pc.is_in(keys, pa.array(candidate_keys))
        ).to_numpy()
        keys = keys[matches]
        checks = checks[matches]
        starts = starts[matches]
        doc_indices = doc_indices[matches]

        # Duplicates within the block are resolved here. Shards only forward them, so any shard can be used.
        order = np.lexsort((checks, keys))
        is_local_duplicate = np.empty(len(keys), bool)
        is_local_duplicate[order] = ~run_start_mask(keys[order], checks[order])
        messages = pack_by_address(
            np.where(
                is_local_duplicate,
                block["address"][0].as_py() % self.n_shards,
                keys >> 32,
            ),
            code=np.where(is_local_duplicate, 0, keys).astype(np.int32),
            check=np.where(is_local_duplicate, 0, checks),
            place=np.where(
                is_local_duplicate, 0, block["place"].to_numpy()[doc_indices]
            ),
            start=starts.astype(np.int32),
            settled=is_local_duplicate,
        )
        return _with_sender(messages, block)

    def cut(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _sorted_distinct_documents(block)
        texts = get_text_array(block)
        words, offsets = split_words(texts)
        starts = flatten_lists(duplicates["start"])
        window_ends = np.zeros(len(words), np.int64)
        window_ends[starts] = starts + self.window
        keep = np.maximum.accumulate(window_ends) <= np.arange(len(words))
        kept_offsets = lengths_to_offsets(keep)[offsets]

        doc_indices = np.repeat(np.arange(len(block)), np.diff(offsets))
        run_starts = np.flatnonzero(run_start_mask(doc_indices, keep))
        span_starts = run_starts[~keep[run_starts]]
        lengths = np.diff(run_starts, append=len(words))[~keep[run_starts]]
        spans = pa.StructArray.from_arrays(
            [span_starts - offsets[doc_indices[span_starts]], lengths],
            ["first_word", "n_words"],
        )
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_words": np.diff(offsets),
                "n_removed": np.diff(offsets - kept_offsets),
                "text": pc.if_else(
                    block["text"].is_valid(), filter_words(texts, keep), None
                ),
                "removed": to_list_array(spans, np.searchsorted(span_starts, offsets)),
                "copies": block["copies"],
            }
        )


def _merge_sketches(sketches: pa.Table) -> pa.Table:
    """Merge the block sketches for one shard and return codes with an estimated count above one to their blocks."""
    codes = flatten_lists(sketches["code"])
    bits = (_CELLS_PER_WINDOW * len(codes)).bit_length()
    is_candidate = np.ones(len(codes), bool)
    for multiplier in _ROW_MULTIPLIERS:
        cells = (codes.astype(np.uint64) * multiplier >> np.uint64(64 - bits)).astype(
            np.intp
        )
        counters = np.zeros(1 << bits, np.int32)
        np.add.at(counters, cells, np.int32(1))
        is_candidate &= counters[cells] > 1
    return _with_sender(
        pack_by_address(
            _sender_per_code(sketches)[is_candidate], code=codes[is_candidate]
        ),
        sketches,
    )


def _find_duplicate_windows(candidates: pa.Table) -> pa.Table:
    """Return every occurrence of a window except the first, grouped by source block."""
    code, check, place, start, is_local_duplicate = (
        flatten_lists(candidates[name])
        for name in ("code", "check", "place", "start", "settled")
    )
    sender = _sender_per_code(candidates)
    order = np.lexsort((sender, place, code, check))
    duplicate_indices = np.sort(
        order[is_local_duplicate[order] | ~run_start_mask(check[order], code[order])]
    )
    return pa.table(
        pack_by_address(sender[duplicate_indices], start=start[duplicate_indices])
    )
