"""Generalised suffix array and longest common prefix (LCP) construction by prefix doubling with the DataFrame API.

A suffix is identified by its `sequence` and its length in symbols, `remaining`. Its `rank` is the number of
smaller suffixes, so sorting by rank gives the suffix array, and equal suffixes share a rank.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.ordering import with_prefix_sum
from footfall.session import ScratchSpace

# The rank of the empty suffix.
_END_SENTINEL = -1


def build_suffix_array(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute (sequence, remaining, rank, lcp) from (sequence, remaining, rank) ranked by first symbol only.

    `lcp` is the length of the prefix shared with the next smaller suffix. Each iteration doubles the prefix length
    used for ranking (Manber and Myers, 1993). A sequence is excluded from later iterations once all its ranks are
    final (Dementiev et al., 2008), so the last iterations only process the few sequences with long repeats.
    """
    ranks_per_bucket = math.isqrt(suffixes.count()) + 1
    ranked = suffixes.select("sequence", "remaining", "rank", F.lit(True).alias("tied"))
    finished, levels, span, has_ties = [], {}, 1, True
    while has_ties:
        paired = scratch.keep(_with_partner_rank(ranked, span))
        levels[span] = scratch.keep(_refine_ranks(paired, span, ranks_per_bucket))
        finished.append(paired.filter(~F.col("active")))
        ranked = (
            paired.filter("active")
            .drop("tied")
            .join(levels[span], ["rank", "partner"], "left")
            .selectExpr(
                "sequence",
                "remaining",
                "coalesce(refined, rank) AS rank",
                "coalesce(tied, false) AS tied",
            )
        )
        has_ties = not levels[span].filter("tied").isEmpty()
        span *= 2
    ranks = reduce(
        DataFrame.union,
        (df.select("sequence", "remaining", "rank") for df in [*finished, ranked]),
    )
    return ranks.join(_compute_lcp(levels, scratch), "rank", "left").fillna({"lcp": 0})


def _with_partner_rank(ranked: DataFrame, span: int) -> DataFrame:
    """Add the rank of the suffix `span` symbols ahead, and flag sequences that still have a tied suffix."""
    sequence_window = Window.partitionBy("sequence").orderBy(F.desc("remaining"))
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partner_rank = F.coalesce(
        F.lead("rank", span).over(sequence_window), F.lit(_END_SENTINEL)
    )
    return ranked.withColumns(
        {"partner": partner_rank, "active": F.bool_or("tied").over(unbounded_window)}
    )


def _refine_ranks(paired: DataFrame, span: int, ranks_per_bucket: int) -> DataFrame:
    """Re-rank ties by `2 * span` symbols, returning (rank, partner, count, refined, tied) per distinct rank pair."""
    pairs = (
        paired.filter("tied")
        .groupBy("rank", "partner")
        .agg(F.count("*").alias("count"), F.max("remaining").alias("longest"))
        .withColumn("bucket", F.expr(f"partner div {ranks_per_bucket}"))
    )
    return with_prefix_sum(
        pairs, "smaller", "count", order=["partner"], keys=["rank"]
    ).selectExpr(
        "rank",
        "partner",
        "count",
        "rank + smaller AS refined",
        f"count > 1 AND longest > {2 * span} AS tied",
    )


def _compute_lcp(levels: dict[int, DataFrame], scratch: ScratchSpace) -> DataFrame:
    """Return (rank, lcp) for ranks that share at least their first symbol with the preceding rank.

    For adjacent suffixes whose tie was broken at a given span, the LCP is that span plus the LCP of their second
    halves. The latter is computed from the shorter spans, splitting `below` and `above` into halves at each level.
    """
    partial_lcp = None
    for span, level in sorted(levels.items(), reverse=True):
        predecessors = level.selectExpr(
            "rank", "refined + count AS refined", "partner AS below"
        )
        adjacent = level.join(predecessors, ["rank", "refined"]).selectExpr(
            "refined AS rank", f"{span}L AS lcp", "below", "partner AS above"
        )
        partial_lcp = scratch.keep(
            (
                adjacent
                if partial_lcp is None
                else adjacent.union(_refine_lcp(partial_lcp, level, span))
            ),
            partial_lcp,
        )
    return partial_lcp.select("rank", "lcp")


def _refine_lcp(pairs: DataFrame, level: DataFrame, span: int) -> DataFrame:
    sides = ("below", "above")
    for side in sides:
        halves = level.select("refined", "rank", "partner").toDF(
            side, f"{side}_head", f"{side}_tail"
        )
        pairs = pairs.join(halves, side, "left").withColumn(
            f"{side}_head", F.coalesce(f"{side}_head", side)
        )
    heads_match = F.col("below_head") == F.col("above_head")
    return pairs.select(
        "rank",
        (F.col("lcp") + F.when(heads_match, span).otherwise(0)).alias("lcp"),
        *(
            F.when(heads_match, F.col(f"{side}_tail"))
            .otherwise(F.col(f"{side}_head"))
            .alias(side)
            for side in sides
        ),
    )
