"""Mix corpus sources to target weights using only DataFrame functions.

Each source's words are packed into fixed-length blocks. The output is a sequence of slots, grouped into shards.
Slot counts per source are sampled for each shard, each source's slots are mapped to its blocks by a pseudorandom
permutation (one per epoch), and the blocks are joined by index. Only document sizes are shuffled, not texts.
No task holds all documents of a source or all sources, so sources can be as fine-grained as individual websites.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.ordering import (
    fingerprint,
    hash_bucket,
    with_range_bucket,
    with_prefix_sum,
    with_prefix_sums,
)
from footfall.llm.words import WHITESPACE_PATTERN, WORD_PATTERN
from footfall.session import ScratchSpace, materialize

Weights = Mapping[str | None, float] | Sequence[float]

_SHUFFLE_ROUNDS = 48
_WEIGHT_BITS = 32
# The order in which sources are exhausted as the number of words per unit of weight increases.
_EXHAUSTION_ORDER = ["full_level", "source_no"]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan that assigns ranges of document words to output slots.

    `packed` has one row per document: doc_id, source, size, source_size, target, and its word `offset` within
    its source. `passages` lists the contents of each slot: shard, slot, epoch, doc_id, first_word and n_words.
    """

    packed: DataFrame
    passages: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source) per document.

        `taken` is the number of words sampled, including repeats across epochs.
        """
        doc_keys = ["source_no", "offset", "size"]
        sampled_counts = self.passages.groupBy(*doc_keys).agg(
            F.sum("n_words").alias("taken")
        )
        usage = self.packed.join(sampled_counts, doc_keys, "left").fillna({"taken": 0})
        return usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled `docs` with all their columns, one row per document and epoch that uses it.

        If an epoch uses only part of a document, the text is reduced to those words and their trailing whitespace.
        Rows with the same id, source and text all take their other columns from one of the duplicates.
        """
        word_ranges = F.sort_array(
            F.collect_list(F.struct("first_word", "n_words"))
        ).alias("parts")
        epoch_usage = self.passages.groupBy("key", "offset", "epoch").agg(
            word_ranges, (F.sum("n_words") == F.max("size")).alias("whole")
        )
        text = F.when(F.col("whole"), F.col("row.text")).otherwise(
            F.array_join(_excerpts(), "")
        )
        sampled = self._keyed(docs).join(epoch_usage, "key")
        return sampled.select(F.col("row").withField("text", text).alias("row")).select(
            "row.*"
        )

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return (shard, slot, source, passages) for each slot of the mix.

        Shard and slot give the training order, and `passages` lists the (doc_id, text) packed into the slot.
        """
        parts = F.collect_list(
            F.struct("first_word", "n_words", "shard", "slot", "offset")
        ).alias("parts")
        sampled = self._keyed(docs.select("doc_id", "source", "text")).join(
            self.passages.groupBy("key").agg(parts), "key"
        )
        sorted_passages = F.sort_array(
            F.collect_list(F.struct("part.offset", "doc_id", "text"))
        )
        return (
            sampled.select(
                "row.doc_id",
                "row.source",
                F.inline(F.arrays_zip("parts", _excerpts())).alias("part", "text"),
            )
            .groupBy("part.shard", "part.slot", "source")
            .agg(
                F.transform(
                    sorted_passages, lambda passage: passage.dropFields("offset")
                ).alias("passages")
            )
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            _key(self.seed).alias("key"), F.struct("*").alias("row")
        ).dropDuplicates(["key"])


def _excerpts() -> Column:
    """Extract the text of each word range in a row's `parts`."""

    def extract_ranges(words: Column) -> Column:
        slices = F.transform(
            "parts",
            lambda part: F.slice(words, part["first_word"] + 1, part["n_words"]),
        )
        return F.transform(slices, lambda word_slice: F.array_join(word_slice, ""))

    # Wrap the words in a one-element array so the text is split once rather than once per part.
    return F.transform(
        F.array(
            F.regexp_extract_all(
                "row.text", F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            )
        ),
        extract_ranges,
    )[0]


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the total word count of `docs`, allocated to sources by `weights`.

    `weights` is either a mapping from source to weight (default 0) or a sequence assigned round-robin to the
    sources in code point order, nulls last. Each target is capped at `max_epochs` times the source's size, and the
    excess is redistributed to the other sources by weight. Each source contributes exactly its target, rounded to a
    whole word, sampled without replacement within each epoch. The result is deterministic for a given input and
    `seed`, regardless of partitioning.

    Null is treated as a regular source. Texts that are null or have no words have size 0 and are never sampled.
    Every row counts as a document, including duplicates and rows with a null id. Other columns are ignored.
    Long texts span as many blocks as needed, and empty input produces an empty mix.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(
            docs.select(
                "doc_id", "source", _key(seed).alias("key"), word_count.alias("size")
            )
        )
        targets = _allocate_targets(
            _weighted_sources(doc_sizes, weights, scratch), share, max_epochs, scratch
        )
        sources = scratch.keep(_with_quotas(targets, block_words))
        packed = materialize(_pack_documents(doc_sizes, sources))
        slot_counts = scratch.keep(_draw_counts(sources, shard_blocks, seed))
        slots = _choose_blocks(slot_counts, sources, block_words, seed)
        return MixPlan(
            packed, materialize(_fill_slots(slots, packed, block_words)), seed
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 .. size - 1 determined by `key`.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which needs no lookup table and supports any size.
    """

    def swap_or_not(value: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - value, size)
        return F.when(
            F.xxhash64(key, round_no, F.greatest(value, partner)) < 0, partner
        ).otherwise(value)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def _key(seed: int) -> Column:
    """Return a seeded row fingerprint, used as the join key and as the sort key for packing."""
    return fingerprint(F.lit(seed), "doc_id", F.isnull("source"), "source", "text")


def _integer_weight(weights: Weights) -> Column:
    """Return each source's weight, scaled to an integer so that sums do not depend on summation order."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0 or not any(values):
        raise ValueError("weights must not be negative, and one must be positive")
    shift = _WEIGHT_BITS - math.frexp(max(values))[1]
    scaled = [
        F.lit(math.ceil(math.ldexp(value, shift))).cast("long") for value in values
    ]
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in zip(weights, scaled)
        )
        return F.coalesce(*cases, F.lit(0))
    return F.array(*scaled)[(F.col("source_no") % len(values)).cast("int")]


def _weighted_sources(
    doc_sizes: DataFrame, weights: Weights, scratch: ScratchSpace
) -> DataFrame:
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sort_cols = ["unnamed", "source"]
    bucketed = scratch.keep(
        with_range_bucket(sources.withColumn("unnamed", F.isnull("source")), *sort_cols)
    )
    return with_prefix_sum(bucketed, "source_no", F.lit(1), sort_cols).withColumn(
        "weight", _integer_weight(weights)
    )


def _allocate_targets(
    sources: DataFrame, share: float, max_epochs: int, scratch: ScratchSpace
) -> DataFrame:
    """Allocate word targets by weighted water-filling, in one pass over the sources in exhaustion order.

    Assuming all preceding sources are exhausted, the remaining ones get `level` words per unit of weight. This level
    increases while the assumption holds and decreases afterwards, so its maximum is the correct level.
    """
    max_words = max_epochs * F.col("source_size")
    full_level = F.coalesce(F.try_divide(max_words, "weight"), F.lit(math.inf))
    sources = scratch.keep(
        with_range_bucket(
            sources.withColumn("full_level", full_level), *_EXHAUSTION_ORDER
        )
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    prefix_sums = with_prefix_sums(
        sources, {"words_spent": max_words, "weight_spent": "weight"}, _EXHAUSTION_ORDER
    )
    candidate_level = F.try_divide(
        share * total_words - F.col("words_spent"), total_weight - F.col("weight_spent")
    )
    level = prefix_sums.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.withColumn(
        "target", F.least(max_words.cast("double"), level * F.col("weight"))
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's `n_blocks`, its `words` and `n_slots` quotas, and its sampling offset `first_ticket`."""
    full_epoch_slots = "words div source_size * n_blocks"
    partial_epoch_slots = f"(words % source_size + {block_words - 1}) div {block_words}"
    quotas = (
        sources.withColumn("words", F.round("target").cast("long"))
        .withColumn(
            "n_blocks", F.expr(f"(source_size + {block_words - 1}) div {block_words}")
        )
        .withColumn(
            "n_slots",
            F.expr(f"if(words > 0, {full_epoch_slots} + {partial_epoch_slots}, 0)"),
        )
    )
    return with_prefix_sum(quotas, "first_ticket", "n_slots", _EXHAUSTION_ORDER)


def _pack_documents(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    source_lookup = sources.select(
        F.col("source").alias("name"), "source_no", "source_size", "target"
    )
    docs = doc_sizes.join(
        source_lookup, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")
    docs = docs.withColumn("bucket", hash_bucket(F.col("key.high"), doc_sizes.count()))
    return with_prefix_sum(docs, "offset", "size", order=["key"], keys=["source_no"])


def _draw_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Randomly assign each shard's slots to sources, returning (shard, source_no, count, slots).

    The counts are multinomial, conditioned on each source's total: independent draws would miss the targets and
    could exceed the epoch limit. Each source owns a range of `n_slots` consecutive `ticket` values, and the slots
    sample these values without replacement.
    """
    n_slots = sources.agg(F.sum("n_slots")).first()[0] or 0
    bin_size = math.isqrt(n_slots) + 1
    bins = F.expr(
        f"explode(sequence(first_ticket div {bin_size}, (first_ticket + n_slots - 1) div {bin_size}))"
    )
    binned_sources = sources.filter("n_slots > 0").withColumn("bundle", bins)
    return (
        sources.sparkSession.range(n_slots)
        .toDF("slot")
        .withColumn(
            "ticket", permute_index(F.col("slot"), F.lit(max(n_slots, 1)), F.lit(seed))
        )
        .withColumn("bundle", F.expr(f"ticket div {bin_size}"))
        .join(binned_sources, "bundle")
        .filter("ticket BETWEEN first_ticket AND first_ticket + n_slots - 1")
        .groupBy(F.expr(f"slot div {shard_blocks}").alias("shard"), "source_no")
        .agg(
            F.count("*").alias("count"),
            F.sort_array(F.collect_list("slot")).alias("slots"),
        )
    )


def _choose_blocks(
    slot_counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Assign a block to each slot, returning (shard, slot, source_no, epoch, block, length).

    Only a source's last block and last slot can be partial.
    """
    slot_counts = slot_counts.withColumn("bucket", F.expr("shard div 1024"))
    # The partial block stays last in every epoch, so the number of words before each slot is known.
    n_full_blocks = F.expr(f"source_size div {block_words}")
    permuted_block = permute_index(
        F.col("turn"), n_full_blocks, F.xxhash64(F.lit(seed), "source_no", "epoch")
    )
    remaining_words = (
        F.col("words")
        - F.col("epoch") * F.col("source_size")
        - F.col("turn") * block_words
    )
    # The rows are small but the permutation is expensive, so AQE must not coalesce these partitions by size.
    n_partitions = int(
        slot_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        with_prefix_sum(
            slot_counts, "drawn_before", "count", order=["shard"], keys=["source_no"]
        )
        .join(sources, "source_no")
        .repartition(n_partitions, "shard", "source_no")
        .select("*", F.posexplode("slots").alias("within", "slot"))
        .selectExpr(
            "*",
            "(drawn_before + within) div n_blocks AS epoch",
            "(drawn_before + within) % n_blocks AS turn",
        )
        .select(
            *("shard", "slot", "source_no", "epoch"),
            F.when(F.col("turn") < n_full_blocks, permuted_block)
            .otherwise(F.col("turn"))
            .alias("block"),
            F.least(remaining_words, F.lit(block_words)).alias("length"),
        )
    )


def _fill_slots(slots: DataFrame, packed: DataFrame, block_words: int) -> DataFrame:
    """Join each slot to the documents that overlap its block."""
    overlapping_blocks = F.expr(
        f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
    )
    block_start = F.col("block") * block_words
    start = F.greatest("offset", block_start)
    stop = F.least(F.col("offset") + F.col("size"), block_start + F.col("length"))
    return (
        packed.filter("size > 0")
        .withColumn("block", overlapping_blocks)
        .join(slots, ["source_no", "block"])
        .filter(stop > start)
        .select(
            *("shard", "slot", "epoch", "doc_id"),
            (start - F.col("offset")).cast("int").alias("first_word"),
            (stop - start).cast("int").alias("n_words"),
            *("source_no", "offset", "size", "key"),
        )
    )
