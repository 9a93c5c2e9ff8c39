"""Deduplicate repeated runs of lines, such as menus, licences and quoted email, using only DataFrame functions.

Documents are encoded as sequences of line ids. In their suffix array, all occurrences of a run form a contiguous
interval whose longest common prefixes (LCP) are at least the run's length. Each interval's first occurrence is kept.
Texts are shuffled only once, to apply the result; frequent lines are pre-aggregated before every shuffle.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.ordering import (
    document_order,
    fingerprint,
    hash_bucket,
    with_prefix_sum,
)
from footfall.llm.suffix_array import build_suffix_array
from footfall.session import ScratchSpace, materialize

_DOCUMENT_KEYS = ["place", "variant"]
_ADDED_COLUMNS = ("n_lines", "n_removed_lines", "removed_runs")


def has_content(text: Column) -> Column:
    """Return whether `text` contains any character other than ASCII whitespace."""
    return text.rlike(r"[^\x20\x09-\x0D]")


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 2, long_line: int = 200, frequent_line: int = 10
) -> DataFrame:
    """Remove duplicate runs of lines from `text`, and add `n_lines`, `n_removed_lines` and `removed_runs`.

    A line is removed if it is in a run of `min_lines` lines that also starts earlier: in a document with a smaller
    id, or earlier in the same one. A shorter duplicate run, even a single line, is also removed in full if it contains
    a line of at least `long_line` characters, or one that occurs at least `frequent_line` times in the corpus. This
    removes headers and footers of any length, while rare repeats of a short line are kept as coincidental.
    Lines are split on line feeds and compared by a 128-bit hash. Blank lines are ignored when matching and removed
    only from inside a run. `removed_runs` lists the maximal removed runs by zero-based line number.

    A null text stays null and has no lines; a text with every line removed becomes empty. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered by hash, and null
    ids sort last. Other columns are preserved, except those named like the new ones. Texts are searched in full
    regardless of length, and empty input produces empty output.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    keys = [column.alias(name) for name, column in document_order().items()]
    with ScratchSpace(docs.sparkSession) as scratch:
        lines = scratch.keep(_explode_lines(docs.select(*keys, "text"), long_line))
        suffixes = scratch.keep(
            _candidate_suffixes(lines, min_lines, frequent_line, scratch)
        )
        ranked_suffixes = suffixes.drop("rank").join(
            build_suffix_array(suffixes, scratch), ["sequence", "remaining"]
        )
        runs = scratch.keep(_candidate_runs(ranked_suffixes))
        removals = materialize(
            _merge_runs(
                _find_duplicate_runs(runs, math.isqrt(suffixes.count()) + 1, scratch)
            )
        )
    keyed_docs = docs.drop(*_ADDED_COLUMNS).select(*keys, F.struct("*").alias("row"))
    # The removals grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    return _remove_runs(
        keyed_docs.join(removals.hint("shuffle_hash"), _DOCUMENT_KEYS, "left")
    )


def _explode_lines(docs: DataFrame, long_line: int) -> DataFrame:
    """Return one row per non-blank line, with its `position` among them, original line `number` and `long` flag."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        is_long = F.length(line) >= long_line
        fields = (
            line_number.alias("number"),
            fingerprint(line).alias("line"),
            is_long.alias("long"),
        )
        return F.when(has_content(line), F.struct(*fields))

    return (
        docs.select(
            *_DOCUMENT_KEYS,
            F.array_compact(
                F.transform(F.split("text", "\n"), build_line_struct)
            ).alias("lines"),
        )
        .dropDuplicates(_DOCUMENT_KEYS)
        .select(*_DOCUMENT_KEYS, F.posexplode("lines").alias("position", "described"))
        .select(
            *_DOCUMENT_KEYS,
            "position",
            "described.*",
            F.monotonically_increasing_id().alias("serial"),
        )
    )


def _candidate_suffixes(
    lines: DataFrame, min_lines: int, frequent_line: int, scratch: ScratchSpace
) -> DataFrame:
    """Return a suffix for each occurrence of a repeated line, ranked by its first line.

    A duplicate run cannot span a unique line, so unique lines terminate a sequence, as does the end of a document.
    `ahead` holds the line numbers of a suffix's first `min_lines` lines (at least two, so that blank lines inside
    a run are covered). `needed` is the minimum number of those lines that counts as a run.
    """
    counts = lines.groupBy("line").count().filter("count > 1")
    counts = counts.withColumn("bucket", hash_bucket(F.col("line.high"), lines.count()))
    line_ids = scratch.keep(with_prefix_sum(counts, "rank", "count", order=["line"]))
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("position")
    sequence_window = Window.partitionBy(*_DOCUMENT_KEYS, "skipped")
    n_skipped = F.col("position") - F.row_number().over(doc_window)

    def build_lookahead(name: str) -> Column:
        return F.array(
            name,
            *(
                F.lead(name, offset).over(doc_window)
                for offset in range(1, max(min_lines, 2))
            ),
        )

    min_run_length = F.least(
        F.nullifzero(F.array_position("alone", True)), F.lit(min_lines)
    )
    return (
        lines.join(line_ids, "line")
        .withColumn("alone", F.col("long") | (F.col("count") >= frequent_line))
        .withColumns(
            {
                "skipped": n_skipped,
                "ahead": build_lookahead("number"),
                "alone": build_lookahead("alone"),
            }
        )
        .select(
            *_DOCUMENT_KEYS,
            *("number", "ahead", min_run_length.alias("needed"), "rank"),
            F.min("serial").over(sequence_window).alias("sequence"),
            (F.max("position").over(sequence_window) - F.col("position") + 1).alias(
                "remaining"
            ),
        )
    )


def _candidate_runs(ranked_suffixes: DataFrame) -> DataFrame:
    """Return the runs starting each suffix, with `length` and `last` line. Overlapping runs cover longer ones."""
    return (
        ranked_suffixes.select("*", F.posexplode("ahead").alias("offset", "last"))
        .withColumn("length", F.col("offset") + 1)
        .filter(F.col("length").between(F.col("needed"), F.col("remaining")))
        .select(*_DOCUMENT_KEYS, "number", "last", "length", "rank", "lcp")
    )


def _find_duplicate_runs(
    runs: DataFrame, ranks_per_bucket: int, scratch: ScratchSpace
) -> DataFrame:
    """Return all but the first occurrence in each LCP interval. A new interval starts wherever `lcp < length`."""
    ranks = runs.selectExpr(
        "length",
        "rank",
        "int(lcp < length) AS opens",
        f"rank div {ranks_per_bucket} AS bucket",
    )
    prefix_sums = with_prefix_sum(
        ranks.distinct(), "opened", "opens", order=["rank"], keys=["length"]
    )
    intervals = scratch.keep(
        prefix_sums.selectExpr("length", "rank", "opened + opens AS run_id")
    )
    runs = runs.join(intervals, ["length", "rank"])
    start = F.struct(*_DOCUMENT_KEYS, "number")
    first_occurrences = scratch.keep(
        runs.groupBy("length", "run_id").agg(F.min(start).alias("first"))
    )
    return runs.join(first_occurrences, ["length", "run_id"]).filter(
        start > F.col("first")
    )


def _merge_runs(duplicate_runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent duplicate runs within each document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("number")
    prev_max_end = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicate_runs.withColumn(
            "apart",
            F.coalesce(F.col("number") > prev_max_end + 1, F.lit(True)).cast("int"),
        )
        .withColumn("run", F.sum("apart").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "run")
        .agg(
            F.struct(
                F.min("number").alias("first_line"), F.max("last").alias("last_line")
            ).alias("lines")
        )
        .groupBy(*_DOCUMENT_KEYS)
        .agg(F.sort_array(F.collect_list("lines")).alias("removed_runs"))
    )


def _remove_runs(df: DataFrame) -> DataFrame:
    runs = F.col("removed_runs")
    starts = F.concat(
        F.array(F.lit(0)), F.transform(runs["last_line"], lambda last: last + 1)
    )
    stops = F.concat(runs["first_line"], F.array(F.size("lines")))
    retained_lines = F.flatten(
        F.zip_with(
            starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
        )
    )
    text = F.when(runs.isNull(), F.col("row.text")).otherwise(
        F.array_join(retained_lines, "\n")
    )
    n_removed = F.aggregate(
        runs, F.lit(0), lambda acc, run: acc + run["last_line"] - run["first_line"] + 1
    )
    return (
        df.withColumn("lines", F.split("row.text", "\n"))
        .select(
            F.col("row").withField("text", text).alias("row"),
            F.coalesce(F.array_size("lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(n_removed, F.lit(0)).cast("long").alias("n_removed_lines"),
            F.coalesce(runs, F.array()).alias("removed_runs"),
        )
        .select("row.*", *_ADDED_COLUMNS)
    )
