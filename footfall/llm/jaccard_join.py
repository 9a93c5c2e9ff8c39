"""Exact clustering of near-duplicate documents by Jaccard similarity of word shingles, using a token-group matrix.

A *token* is the 64-bit hash of a shingle. Exact duplicates of a text are treated as a single set throughout.

1. Prune sets with too many unshared tokens to reach the threshold. This eliminates most of a corpus.
2. For each remaining set, select as partners the most representative sets containing its rarest tokens. Sets with
   the same top partner are similar, and are partitioned into groups of bounded size.
3. The matrix stores each group's token union (Li, Yu and Koudas, 2021). A set's overlap with the union is an upper
   bound on its overlap with any member, so only sets whose bound reaches the threshold are verified against a group.
   All links are found this way. A task returns one link and a count per set, never all pairs.
4. The first pass queries each group with its members and their partners, which connects most of every cluster.
   The second pass regroups the sets by cluster and compares groups wherever a link could still merge two clusters.

Every step either safely prunes a pair or verifies it, so the clusters match those of an all-pairs comparison.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import (
    choose_group_count,
    map_batches,
    pack_by_address,
    run_start_mask,
    rebatch_by_text_bytes,
    get_text_array,
    flatten_lists,
    with_text_columns,
)
from footfall.llm.classes import (
    find_component_roots,
    with_component,
    with_component_min,
)
from footfall.llm.ordering import fingerprint
from footfall.llm.words import shingle_sets
from footfall.operators.graph import connected_components
from footfall.session import ScratchSpace, materialize

# Bytes of input text per shard when counting unshared tokens.
_SHARD_TEXT_BYTES = 16 << 20
# Shingling takes about thirty times the memory of the text.
_BATCH_BYTES = 2 << 20
# Candidate partners per set in the first pass. The second pass finds any links that the first misses.
_TYPICAL_PARTNERS = 2
_GROUP_SETS, _GROUP_TOKENS = 512, 1 << 17
_COLUMNS_AT_ONCE = 4096


def similar_documents(
    docs: DataFrame, percent: int = 75, width: int = 5, count_links: bool = False
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of `docs`, plus `n_links` if `count_links` is set.

    Each document is represented by its set of `width`-word shingles, with A-Z lowercased; a shorter document is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `percent` %.
    `component_id` is the smallest id in the document's connected component. `n_links` is the number of other rows
    it is directly linked to. Counting links also verifies groups already known to be connected, which takes time
    quadratic in the number of distinct texts in a cluster. Exact duplicates add no cost.

    A text that is null or has no words has no links. Every row counts as a document, even with a duplicate id,
    and `component_id` is null only if all ids in the cluster are null. Other columns are ignored.
    Texts are never truncated, and empty input produces empty output.
    """
    clusters = _cluster_documents(docs, percent, width, count_links)
    return clusters.withColumn("least", F.col("least.doc_id")).withColumnRenamed(
        "least", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each `similar_documents` cluster, preserving all columns.

    Ties resolve to the same text on every run. All documents without words are kept.
    """
    clusters = _cluster_documents(docs, percent, width)
    canonical_ids = materialize(
        clusters.select(F.col("least").alias("identity")).distinct()
    )
    rows = docs.select(
        _identity(F.col("doc_id"), fingerprint("text")).alias("identity"),
        F.struct("*").alias("row"),
    )
    return (
        rows.dropDuplicates(["identity"])
        .join(canonical_ids, "identity", "left_semi")
        .select("row.*")
    )


def _identity(doc_id: Column, key: Column) -> Column:
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.cast("long").alias("doc_id"),
        key.alias("key"),
    )


def _cluster_documents(
    docs: DataFrame, percent: int, width: int, count_links: bool = False
) -> DataFrame:
    """Return (doc_id, n_shingles, least) and optionally n_links. `least` is the cluster's smallest identity."""
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = docs.select(
        F.col("doc_id").cast("long"), "text", fingerprint("text").alias("key")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        members = scratch.keep(
            texts.select("doc_id", "key", F.octet_length("text").alias("n_bytes"))
        )
        distinct_keys = scratch.keep(
            members.groupBy("key").agg(F.min("doc_id").alias("doc_id"))
        )
        n_bytes = members.agg(F.sum("n_bytes")).first()[0] or 0
        isolated = scratch.keep(
            _find_isolated_sets(texts, distinct_keys, n_bytes, percent, width)
        )

        deduplicated = texts.groupBy("key").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        candidates = deduplicated.join(isolated, "key", "left_anti")
        shingled = with_text_columns(
            candidates,
            lambda batch: [shingle_sets(batch, width)],
            "tokens array<long>",
            _BATCH_BYTES,
        )
        node = F.monotonically_increasing_id().alias("node")
        size = F.size("tokens").cast("long").alias("size")
        sets = scratch.keep(shingled.select(node, "key", "copies", size, "tokens"))
        join = _JaccardJoin(sets, percent, scratch)
        links = join.counted_links() if count_links else join.connecting_links()

        identity = _identity(F.col("doc_id"), F.col("key"))
        nodes = (
            sets.drop("tokens").join(distinct_keys, "key").withColumn("first", identity)
        )
        linked = with_component_min(nodes, links, "first", scratch).select(
            "key", "size", "least"
        )
        clusters = linked.union(isolated.select("key", "size", identity))
        min_identity = (
            F.when(F.col("size") > 0, F.col("least")).otherwise(identity).alias("least")
        )
        columns = ["doc_id", F.col("size").alias("n_shingles"), min_identity]
        if count_links:
            clusters = scratch.keep(
                clusters.join(_link_counts(members, sets, links), "key")
            )
            columns.append(
                F.when(F.col("size") > 0, F.col("n_links"))
                .otherwise(0)
                .alias("n_links")
            )
        return materialize(members.join(clusters, "key").select(columns))


def _link_counts(members: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return (key, n_links), counting a text's exact duplicates and all copies of the texts it is linked to."""
    exact = members.groupBy("key").agg((F.count("*") - 1).alias("n_links"))
    similar = (
        links.groupBy(F.col("source").alias("node"))
        .agg(F.sum("n_links").alias("n_links"))
        .join(sets, "node")
    )
    return (
        exact.union(similar.select(exact.columns))
        .groupBy("key")
        .agg(F.sum("n_links").alias("n_links"))
    )


def _find_isolated_sets(
    texts: DataFrame, distinct_keys: DataFrame, n_bytes: int, percent: int, width: int
) -> DataFrame:
    """Return (key, doc_id, size) for distinct texts proven to share less than `percent` % of their tokens.

    A lower bound on the unshared token count is sufficient, so only part of the hash range is shuffled.
    Texts that cannot be pruned, including because of hash collisions, continue to the exact steps.
    """
    n_shards = choose_group_count(texts.sparkSession, n_bytes, _SHARD_TEXT_BYTES)
    hash_cutoff = math.ceil(256 * 1.75 * (101 - percent) / 100)

    def shard_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_bytes(batches, _BATCH_BYTES):
            batch = batch.take(
                np.unique(
                    get_text_array(batch).dictionary_encode().indices, return_index=True
                )[1]
            )
            sets = shingle_sets(get_text_array(batch), width)
            sampled = np.flatnonzero(sets.values.to_numpy() & 0xFF < hash_cutoff)
            tokens = sets.values.to_numpy()[sampled]
            row = sets.value_parent_indices().to_numpy()[sampled]
            # Emit each token once per batch. Size 0 marks a token that is already known to be shared.
            order = np.argsort(tokens)
            run_starts = np.flatnonzero(run_start_mask(tokens[order]))
            doc_freq = np.zeros(len(tokens), np.int64)
            doc_freq[order[run_starts]] = np.diff(run_starts, append=len(tokens))
            tokens = tokens[doc_freq > 0]
            row = row[doc_freq > 0]
            is_unique = doc_freq[doc_freq > 0] == 1
            yield pack_by_address(
                (tokens >> 40) % n_shards,
                code=(tokens >> 8).astype(np.int32),
                owner=batch["owner"].to_numpy()[row] * is_unique,
                size=sets.value_lengths().to_numpy()[row] * is_unique,
            )

    def count_unshared(shard: pa.Table) -> pa.Table:
        code, owner, size = (
            flatten_lists(shard[name]) for name in ("code", "owner", "size")
        )
        order = np.argsort(code)
        run_starts = np.flatnonzero(run_start_mask(code[order]))
        has_one_owner = np.minimum.reduceat(
            owner[order], run_starts
        ) == np.maximum.reduceat(owner[order], run_starts)
        unshared = order[run_starts[has_one_owner]]
        unshared = unshared[size[unshared] > 0]
        counts = _sum_unshared_tokens(
            owner[unshared], size[unshared], np.ones(len(unshared), np.int32)
        )
        columns = {name: counts[name].to_numpy() for name in counts.column_names}
        return pa.table(pack_by_address(columns["owner"] % n_shards, **columns))

    def merge_counts(shard: pa.Table) -> pa.Table:
        return _sum_unshared_tokens(
            *(flatten_lists(shard[name]) for name in ("owner", "size", "unshared"))
        )

    keyed_texts = texts.select(F.col("key.high").alias("owner"), "text")
    isolated = (
        map_batches(
            keyed_texts,
            shard_tokens,
            "address long, code array<int>, owner array<long>, size array<int>",
        )
        .groupBy("address")
        .applyInArrow(
            count_unshared,
            "address long, owner array<long>, size array<int>, unshared array<int>",
        )
        .groupBy("address")
        .applyInArrow(merge_counts, "owner long, size int, unshared int")
        .select("owner", F.col("size").cast("long"), "unshared")
        .filter(100 * (F.col("size") - F.col("unshared")) < percent * F.col("size"))
    )
    owners = distinct_keys.withColumn("owner", F.col("key.high"))
    collision_free = owners.withColumn(
        "texts", F.count("*").over(Window.partitionBy("owner"))
    ).filter("texts = 1")
    return collision_free.join(isolated, "owner").select("key", "doc_id", "size")


def _sum_unshared_tokens(
    owner: np.ndarray, size: np.ndarray, unshared: np.ndarray
) -> pa.Table:
    rows = pa.table({"owner": owner, "size": size, "unshared": unshared})
    sums = rows.group_by(["owner", "size"], use_threads=False).aggregate(
        [("unshared", "sum")]
    )
    return sums.rename_columns({"unshared_sum": "unshared"}).cast(rows.schema)


def _with_other_prefix(df: DataFrame, *join_keys: str) -> DataFrame:
    return df.toDF(
        *(name if name in join_keys else f"other_{name}" for name in df.columns)
    )


def _meets_jaccard_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, percent: int
) -> Column | np.ndarray:
    return 100 * overlap >= percent * (size_sum - overlap)


def _passes_size_filter() -> Column:
    return (F.col("size") <= F.col("other_reach")) & (
        F.col("other_size") <= F.col("reach")
    )


def _dominant_clusters(cells: DataFrame) -> DataFrame:
    """Return (token, crowd), where `crowd` is the cluster that has the token in the most groups (at least two)."""
    group_counts = (
        cells.filter("class IS NOT NULL")
        .groupBy("token", "class")
        .count()
        .filter("count > 1")
    )
    return group_counts.groupBy("token").agg(
        F.max(F.struct("count", "class"))["class"].alias("crowd")
    )


def _meetings(cells: DataFrame, crowds: DataFrame) -> DataFrame:
    """Self-join `cells` (token, group, class, size, reach) on token, skipping pairs within its dominant cluster.

    That cluster is already connected. The join key excludes its internal pairs, so its cost is linear in its size.
    """
    cells = cells.join(crowds, "token", "left").withColumn(
        "inside", F.expr("(class = crowd) IS TRUE")
    )
    join_flags = F.expr("if(inside OR crowd IS NULL, array(false), array(false, true))")
    other_cells = _with_other_prefix(
        cells.withColumn("inside", F.explode(join_flags)), "token", "inside"
    )
    # The smaller set of a linked pair always has reach >= size.
    return cells.filter("reach >= size").join(other_cells, ["token", "inside"])


class _JaccardJoin:
    """Jaccard similarity self-join over `sets` (node, copies, size, tokens).

    Both sides of a join are materialized so that Spark can split partitions skewed by frequent tokens or popular sets.
    """

    def __init__(self, sets: DataFrame, percent: int, scratch: ScratchSpace):
        self._sets = sets.select("node", "copies", "size", "tokens")
        self._percent = percent
        self._keep = scratch.keep

    def connecting_links(self) -> DataFrame:
        """Return enough (source, target) links to connect every cluster."""
        prefix_tokens, components, assignments = self._grouped()
        return components.toDF("source", "target").union(
            self._searched(prefix_tokens, assignments).drop("n_links")
        )

    def counted_links(self) -> DataFrame:
        """Return (source, target, n_links) connecting every cluster. Each source's counts sum to its total links."""
        prefix_tokens, _, assignments = self._grouped()
        return self._keep(
            self._searched(
                prefix_tokens, assignments.withColumn("class", F.lit(None).cast("long"))
            )
        )

    def _grouped(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        prefix_tokens = self._keep(self._leading_tokens())
        partners = self._keep(self._typical_partners(prefix_tokens))
        components = connected_components(self._first_links(partners))
        return (
            prefix_tokens,
            components,
            self._keep(self._partition(partners, components)),
        )

    def _searched(self, prefix_tokens: DataFrame, assignments: DataFrame) -> DataFrame:
        """Search the matrix for all links except those within one assigned `class`. A null class skips nothing."""
        group_pairs = self._keep(
            self._contacts(prefix_tokens.join(assignments, "node"))
        )
        return self._opened(group_pairs, self._matrix(assignments, group_pairs))

    def _leading_tokens(self) -> DataFrame:
        """Return (token, node, size, reach) for prefix tokens: those that can be the rarest shared with a partner.

        The overlap is then at most the number of the set's tokens from that one on, and `reach` is the largest
        partner size for which that overlap meets the threshold.
        """
        tokens = self._sets.select("node", "size", F.explode("tokens").alias("token"))
        shared_tokens = self._keep(tokens.groupBy("token").count().filter("count > 1"))
        frequency_window = Window.partitionBy("node").orderBy(
            F.desc("count"), F.desc("token")
        )
        return (
            tokens.join(shared_tokens, "token")
            .withColumn("rest", F.row_number().over(frequency_window).cast("long"))
            .filter(100 * F.col("rest") >= self._percent * F.col("size"))
            .selectExpr(
                "token",
                "node",
                "size",
                f"rest * {100 + self._percent} div {self._percent} - size AS reach",
            )
        )

    def _typical_partners(self, prefix_tokens: DataFrame) -> DataFrame:
        """Return each set's top partners. Each prefix token votes for its set with the largest `reach - size`."""
        margin = F.struct(
            (F.col("reach") - F.col("size")).alias("margin"), "node", "size", "reach"
        )
        representatives = (
            prefix_tokens.groupBy("token")
            .agg(F.max(margin).alias("holder"))
            .select("token", "holder.*")
        )
        votes = (
            prefix_tokens.join(
                _with_other_prefix(self._keep(representatives), "token"), "token"
            )
            .filter((F.col("node") != F.col("other_node")) & _passes_size_filter())
            .groupBy("node", "size", "other_node")
            .count()
        )
        partner_rank = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "other_node")
        )
        return votes.withColumn("preference", partner_rank).filter(
            F.col("preference") <= _TYPICAL_PARTNERS
        )

    def _first_links(self, partners: DataFrame) -> DataFrame:
        """Group the sets by their top partner, and query each group with its members and their partners."""
        assignments = self._in_groups(
            partners.filter("preference = 1"), ["other_node"]
        ).select("node", "group")
        roles = (
            partners.join(assignments, "node")
            .selectExpr(
                "group", "stack(2, node, true, other_node, false) AS (node, is_member)"
            )
            .groupBy("group", "node")
            .agg(F.bool_or("is_member").alias("is_member"))
        )
        members, non_members = (
            F.collect_list(F.when(F.col("is_member") == role, _member_struct()))
            for role in (True, False)
        )
        groups = self._sets.join(self._keep(roles), "node").groupBy("group")
        groups = groups.agg(members.alias("members"), non_members.alias("visitors"))
        return _find_tile_links(
            groups.select(F.concat("visitors", "members"), "members", _token_union()),
            self._percent,
        )

    def _in_groups(self, nodes: DataFrame, key_columns: list[str]) -> DataFrame:
        """Add `group`, splitting sets with the same `key_columns` into groups of bounded size. Groups sort by size."""
        n_parts = F.ceil(
            F.greatest(F.count("*") / _GROUP_SETS, F.sum("size") / _GROUP_TOKENS)
        )
        splits = nodes.groupBy(key_columns).agg(
            n_parts.alias("parts"), F.ceil(F.sum("size") / n_parts).alias("bulk")
        )
        group = F.struct(
            "bulk",
            F.xxhash64(*key_columns, F.pmod(F.hash("node"), "parts")).alias("name"),
        )
        return nodes.join(self._keep(splits), key_columns).withColumn("group", group)

    def _partition(self, partners: DataFrame, components: DataFrame) -> DataFrame:
        """Return (node, class, group), where `class` is the connected component found so far.

        Sets are grouped by their top partner's cluster and by whether they belong to that cluster themselves.
        """
        top_partners = partners.filter("preference = 1").selectExpr(
            "node AS chooser", "other_node AS node"
        )
        partner_clusters = with_component(
            top_partners, components, "chosen"
        ).selectExpr("chooser AS node", "chosen")
        nodes = with_component(self._sets.drop("tokens"), components, "class").join(
            partner_clusters, "node", "left"
        )
        nodes = nodes.withColumn("chosen", F.coalesce("chosen", "class")).withColumn(
            "own", F.expr("chosen = class")
        )
        return self._in_groups(nodes, ["chosen", "own"]).select(
            "node", "class", "group"
        )

    def _contacts(self, prefix_tokens: DataFrame) -> DataFrame:
        """Return candidate pairs (group, other_group), smaller first, where a prefix token could link two clusters."""
        single_cluster = F.when(F.min("class") == F.max("class"), F.min("class")).alias(
            "class"
        )
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        cells = self._keep(
            prefix_tokens.groupBy("token", "group").agg(single_cluster, *size_bounds)
        )
        return (
            _meetings(cells, self._keep(_dominant_clusters(cells)))
            .filter(F.expr("(class = other_class) IS NOT TRUE") & _passes_size_filter())
            .select(F.least("group", "other_group"), F.greatest("group", "other_group"))
            .toDF("group", "other_group")
            .distinct()
        )

    def _matrix(self, assignments: DataFrame, group_pairs: DataFrame) -> DataFrame:
        """Return (group, members, smallest, union) for every group that appears in a candidate pair."""
        candidate_groups = group_pairs.select(
            F.explode(F.array("group", "other_group")).alias("group")
        ).distinct()
        return self._keep(
            self._sets.join(assignments.join(candidate_groups, "group"), "node")
            .groupBy("group")
            .agg(
                F.collect_list(_member_struct()).alias("members"),
                F.min("size").alias("smallest"),
            )
            .withColumn("union", _token_union())
        )

    def _opened(self, group_pairs: DataFrame, matrix: DataFrame) -> DataFrame:
        """Prune group pairs by the overlap of their unions, then find links by querying with the smaller group."""
        percent = self._percent
        overlap = F.size(F.array_intersect("other_union", "union")).cast("long")
        tiles = (
            group_pairs.join(matrix, "group")
            .join(_with_other_prefix(matrix), "other_group")
            .filter(
                _meets_jaccard_threshold(
                    overlap, F.col("smallest") + F.col("other_smallest"), percent
                )
            )
            .select("members", "other_members", "other_union")
        )
        return _find_tile_links(tiles, percent)


def _member_struct() -> Column:
    return F.struct("node", "copies", "tokens")


def _token_union() -> Column:
    return F.sort_array(F.array_distinct(F.flatten("members.tokens")))


def _find_tile_links(tiles: DataFrame, percent: int) -> DataFrame:
    """Return (source, target, n_links) from rows of query sets, a group's members and its token union."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            links = [
                _verify_group(*(cell.values for cell in tile), percent)
                for tile in zip(*batch.columns)
            ]
            yield pa.concat_batches(links)

    return map_batches(
        tiles.toDF("queries", "members", "union"),
        verify_tiles,
        "source long, target long, n_links long",
    )


def _verify_group(
    queries: pa.StructArray, members: pa.StructArray, union: pa.Array, percent: int
) -> pa.RecordBatch:
    """Prune queries by their overlap with the group's union, then compute exact overlaps with every member."""
    query_sizes, query_row, query_column = _locate_in_union(queries, union)
    member_sizes, member_row, member_column = _locate_in_union(members, union)
    nodes, copies = (
        np.concatenate([queries.field(name), members.field(name)])
        for name in ("node", "copies")
    )
    # A query may also be a member. Exclude from its bound the tokens that only it contributed to the union.
    token_owner = np.zeros(len(union), np.int64)
    token_owner[member_column] = nodes[len(queries) + member_row]
    is_shared = (np.bincount(member_column)[query_column] > 1) | (
        token_owner[query_column] != nodes[query_row]
    )
    query_row = query_row[is_shared]
    query_column = query_column[is_shared]
    bounds = np.bincount(query_row, minlength=len(queries))
    is_candidate = _meets_jaccard_threshold(
        bounds, query_sizes + np.maximum(bounds, member_sizes.min()), percent
    )[query_row]
    query_row = query_row[is_candidate]
    query_column = query_column[is_candidate]

    overlaps = np.zeros((len(queries), len(members)), np.int64)
    active_columns = np.flatnonzero(np.bincount(query_column))
    for columns in np.split(
        active_columns, range(_COLUMNS_AT_ONCE, len(active_columns), _COLUMNS_AT_ONCE)
    ):
        # Tokens outside this chunk map to an extra last column, which is excluded from the product.
        slot = np.full(len(union), len(columns))
        slot[columns] = np.arange(len(columns))
        left, right = (
            np.zeros((len(side), len(columns) + 1), np.float32)
            for side in (queries, members)
        )
        left[query_row, slot[query_column]] = right[member_row, slot[member_column]] = 1
        overlaps += (left[:, :-1] @ right[:, :-1].T).astype(np.int64)

    src, dst = np.nonzero(
        _meets_jaccard_threshold(overlaps, query_sizes[:, None] + member_sizes, percent)
    )
    n_links = np.zeros_like(copies)
    dst = len(queries) + dst
    # Querying a group with all its own members yields self-pairs and every pair twice, so deduplicate.
    keep_mask = (nodes[src] < nodes[dst]) | ~np.isin(nodes, nodes[len(queries) :])[src]
    src, dst = src[keep_mask], dst[keep_mask]
    np.add.at(n_links, np.append(src, dst), copies[np.append(dst, src)])
    return pa.record_batch(
        {
            "source": nodes,
            "target": find_component_roots(nodes, src, dst),
            "n_links": n_links,
        }
    ).filter(n_links > 0)


def _locate_in_union(
    sets: pa.StructArray, union: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sizes of `sets`, plus the set index and union index of each token found in `union`."""
    tokens = sets.field("tokens")
    sizes = tokens.value_lengths().to_numpy().astype(np.int64)
    indices = pc.index_in(tokens.flatten(), union)
    return (
        sizes,
        np.repeat(np.arange(len(sets)), sizes)[np.asarray(indices.is_valid())],
        indices.drop_null().to_numpy(),
    )
