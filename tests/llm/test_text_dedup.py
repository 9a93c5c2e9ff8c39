"""Test line, substring and near-duplicate removal against brute-force implementations."""

import itertools
import os
import random
import string

import pytest

from corpus_pipeline import cut_repeated_lines
from footfall.llm import jaccard_join
from footfall.llm.jaccard_join import drop_near_duplicates, similar_documents
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.llm.suffix_array import build_suffix_array
from footfall.session import ScratchSpace
from tests.llm.brute_force import (
    classes_by_brute_force,
    lines_by_brute_force,
    compute_links_brute_force,
    passages_by_brute_force,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)


def edited(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_document_rows(rng: random.Random, texts: list) -> list[tuple]:
    """Assign random IDs to the texts, then append one duplicate row and one duplicate text with a null ID."""
    rows = list(zip(rng.sample(range(-5, 3 * len(texts)), len(texts)), texts))
    return [*rows, rows[0], (None, texts[1])]


def test_suffix_array_and_lcp_match_brute_force(spark, many_partitions):
    rng = random.Random(3)
    sequences = [
        rng.choices([0, 1], [5, 1], k=rng.randint(1, 40)) for _ in range(25)
    ] + [[0] * 37, [2], [2], [0, 2]]
    suffixes = {
        (i, len(s) - start): s[start:]
        for i, s in enumerate(sequences)
        for start in range(len(s))
    }
    sorted_suffixes = sorted(suffixes.values())
    initial_ranks = [
        (*key, sum(other[0] < suffix[0] for other in sorted_suffixes))
        for key, suffix in suffixes.items()
    ]
    expected = []
    for key, suffix in suffixes.items():
        rank = sorted_suffixes.index(suffix)
        expected.append(
            (
                *key,
                rank,
                (
                    len(os.path.commonprefix([suffix, sorted_suffixes[rank - 1]]))
                    if rank
                    else 0
                ),
            )
        )
    with ScratchSpace(spark) as scratch:
        result_df = build_suffix_array(
            table(spark, initial_ranks, "sequence long, remaining int, rank long"),
            scratch,
        )
        assert collect_sorted_rows(
            result_df, "sequence", "remaining", "rank", "lcp"
        ) == sorted(expected)


def test_line_dedup_keeps_first_occurrence_of_repeated_runs(spark):
    rows = [
        (2, "own\nmenu\n\nabout\nhelp\nmiddle\nhelp\nmenu\nabout"),
        (1, "menu\nabout\nhelp"),
        (3, "menu\nabout"),
    ]
    deduped_df = remove_repeated_lines(
        add_conflicting_columns(
            documents(spark, rows), "place", "row", "lines", "n_lines"
        )
    )
    assert collect_sorted_rows(
        deduped_df, "doc_id", "text", "n_lines", "removed_runs", "row"
    ) == [
        (1, "menu\nabout\nhelp", 3, [], "clash"),
        (2, "own\nmiddle\nhelp", 9, [(1, 4), (7, 8)], "clash"),
        (3, "", 2, [(0, 1)], "clash"),
    ]


@pytest.mark.parametrize("min_lines", [2, 5])
def test_line_dedup_removes_entire_run_containing_long_line(spark, min_lines):
    long_line = "x" * 200
    rows = [
        (1, f"top\n{long_line}\nend"),
        (2, f"top\n{long_line}\nend"),
        (3, f"end\n{long_line}\ntop"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows), min_lines)
    assert collect_sorted_rows(deduped_df, "doc_id", "text", "removed_runs") == [
        (*rows[0], []),
        (2, "", [(0, 2)]),
        (3, "end\ntop", [(1, 1)]),
    ]


def test_pipeline_drops_duplicate_ending_in_long_then_short_line(spark):
    text = f"top\n{'x' * 200}\nend"
    docs = documents(spark, [(1, text), (2, text)]).selectExpr(
        "*", "'en' AS lang", "'web' AS source", "0L AS n_chars"
    )
    assert collect_sorted_rows(
        cut_repeated_lines(spark, docs, ""), "doc_id", "text"
    ) == [(1, text)]


def test_line_dedup_removes_frequent_repeats_and_keeps_infrequent_repeats(spark):
    bodies = [f"first {doc_id}\nYes.\nlast {doc_id}" for doc_id in range(9)] + ["own"]
    rows = [(doc_id, f"Home\n{body}") for doc_id, body in enumerate(bodies)]
    deduped_df = remove_repeated_lines(documents(spark, [rows[0], *rows]))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        rows[0],
        rows[0],
        *enumerate(bodies[1:], 1),
    ]


# No line in line_pool reaches 10,000 occurrences, only "a" reaches 200, and all of them reach 10.
@pytest.mark.parametrize(
    ("min_lines", "frequent_line"),
    [(1, 10_000), (2, 10_000), (5, 10_000), (5, 200), (2, 10)],
)
def test_line_dedup_matches_brute_force(spark, min_lines, frequent_line):
    rng = random.Random(min_lines)
    line_pool = ["a", "a", "a", "b", "b ", "c\r", "", " ", "a long line of its own"]
    texts = [
        "\n".join(
            rng.choices([*line_pool, generate_text(rng, 2)], k=rng.randint(1, 30))
        )
        for _ in range(60)
    ]
    rows = make_document_rows(
        rng,
        [*texts, *texts[:5], "\n".join("a" * 100), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
    )
    deduped_df = remove_repeated_lines(
        documents(spark, rows), min_lines, long_line=20, frequent_line=frequent_line
    )
    expected = lines_by_brute_force(rows, min_lines, 20, frequent_line)
    assert (
        collect_sorted_rows(deduped_df, "doc_id", "text", "n_lines", "n_removed_lines")
        == expected
    )


def test_substring_dedup_removes_later_occurrences(spark):
    rows = [
        (2, "x a b c y\n\nb  c d"),
        (1, "a b c d"),
        (3, "z z z z z"),
        (4, " A\tb\n\nc\n"),
    ]
    deduped_df = remove_repeated_passages(
        add_conflicting_columns(documents(spark, rows), "address", "copies"), window=3
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, 4, 0, "a b c d", []),
        (2, 8, 6, "x y\n\n", [(1, 3), (5, 3)]),
        (3, 5, 4, "z ", [(1, 4)]),
        (4, 3, 0, " A\tb\n\nc\n", []),
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(20, 1 << 22), (20, 2000), (7, 2000), (1, 50_000)]
)
def test_substring_dedup_matches_brute_force(
    spark, many_partitions, window, block_bytes
):
    rng = random.Random(window)
    passages = [generate_text(rng, length) for length in (19, 20, 21, 60)]
    texts = [
        " ".join(
            rng.choice([*passages, generate_text(rng, 9)])
            for _ in range(rng.randint(1, 5))
        )
        for _ in range(80)
    ]
    long_text = generate_text(rng, 20_000)
    rows = make_document_rows(
        rng,
        [
            *texts,
            *[passages[3]] * 40,
            long_text,
            edited(rng, long_text, 300),
            "w " * 500,
            *EDGE_CASE_TEXTS,
        ],
    )
    deduped_df = remove_repeated_passages(documents(spark, rows), window, block_bytes)
    assert collect_sorted_rows(deduped_df.drop("removed")) == passages_by_brute_force(
        rows, window
    )


def test_substring_dedup_shuffles_texts_once(spark):
    deduped_df = remove_repeated_passages(
        documents(spark, [(1, "a b c"), (2, "a b c")]), window=2
    )
    deduped_df.collect()
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert final_plan.count("ReusedExchange") == 2


def test_identical_rows_are_treated_as_one_document(spark):
    docs = documents(spark, [(7, "a\nb\nc")] * 5)
    assert (
        collect_sorted_rows(remove_repeated_lines(docs), "text") == [("a\nb\nc",)] * 5
    )
    assert (
        collect_sorted_rows(remove_repeated_passages(docs, window=2), "text")
        == [("a\nb\nc",)] * 5
    )


def test_shared_content_is_deduplicated_across_texts_with_same_id(spark):
    docs = documents(spark, [(7, "a\nb\nleft"), (7, "a\nb\nright")])
    assert collect_sorted_rows(remove_repeated_lines(docs), "n_removed_lines") == [
        (0,),
        (2,),
    ]
    assert collect_sorted_rows(
        remove_repeated_passages(docs, window=2), "n_removed"
    ) == [(0,), (2,)]


def test_order_of_texts_with_same_id_is_independent_of_block_size(spark):
    rng = random.Random(4)
    passages = [generate_text(rng, 5) for _ in range(40)]
    docs = documents(
        spark,
        [
            (7, f"own{index} {' '.join(rng.sample(passages, 3))}")
            for index in range(100)
        ],
    )
    single_block, multi_block = (
        collect_sorted_rows(remove_repeated_passages(docs, 5, block_bytes))
        for block_bytes in (1 << 30, 500)
    )
    assert single_block == multi_block


def test_similarity_threshold_is_inclusive_and_clustering_is_transitive(spark):
    words = [f"w{index}" for index in range(200)]
    shingle_counts = {1: 100, 2: 75, 3: 57, 4: 42}
    rows = [
        (doc_id, " ".join(words[: size + 4])) for doc_id, size in shingle_counts.items()
    ]
    rows += [
        (5, "Short  Text"),
        (6, "short\ntext"),
        (7, "É"),
        (8, "é"),
        (9, ""),
        (10, ""),
        (11, None),
        (12, None),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, rows[0]]), "key", "identity", "row"
    )
    actual = {
        doc_id: (size, component)
        for doc_id, size, component in similar_documents(docs).collect()
    }
    assert [actual[doc_id] for doc_id in range(1, 7)] == [
        (100, 1),
        (75, 1),
        (57, 1),
        (42, 4),
        (1, 5),
        (1, 5),
    ]
    assert [actual[doc_id] for doc_id in range(7, 13)] == [
        (1, 7),
        (1, 8),
        (0, 9),
        (0, 10),
        (0, 11),
        (0, 12),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        1,
        4,
        5,
        7,
        8,
        9,
        10,
        11,
        12,
    ]


def test_components_match_brute_force_with_dense_clusters_and_shared_passages(
    spark, many_partitions
):
    rng = random.Random(5)
    base = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, _: edited(rng, text, 2),
            initial=generate_text(rng, 90),
        )
    )
    texts = [
        *(edited(rng, base, rng.randint(1, 5)) for _ in range(150)),
        *(f"{generate_text(rng, rng.randint(4, 22))} {passage}" for _ in range(100)),
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(50)),
        *[generate_text(rng, 30)] * 100,
        *(
            *edit_chain,
            long_text,
            edited(rng, long_text, 400),
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
    ]
    rows = make_document_rows(rng, texts)
    assert collect_sorted_rows(
        similar_documents(documents(spark, rows))
    ) == classes_by_brute_force(rows)


@pytest.mark.parametrize(
    ("percent", "width", "partners"), [(75, 1, 2), (60, 2, 1), (70, 1, 0), (100, 1, 2)]
)
def test_matrix_comparison_finds_links_missed_by_grouping(
    spark, monkeypatch, percent, width, partners
):
    monkeypatch.setattr("footfall.llm.jaccard_join._TYPICAL_PARTNERS", partners)
    rng = random.Random(percent)
    alphabet = string.ascii_lowercase[: 22 if width == 1 else 5]
    rows = make_document_rows(
        rng, [" ".join(rng.choices(alphabet, k=rng.randint(1, 16))) for _ in range(300)]
    )
    expected = classes_by_brute_force(rows, percent, width)
    assert 20 < len({component for _, _, component in expected}) < 300
    assert (
        collect_sorted_rows(similar_documents(documents(spark, rows), percent, width))
        == expected
    )


@pytest.mark.parametrize("group_sets", [512, 40])
def test_finds_all_links_in_cluster_just_below_threshold(
    spark, monkeypatch, group_sets
):
    monkeypatch.setattr("footfall.llm.jaccard_join._GROUP_SETS", group_sets)
    rng = random.Random(8)
    base = generate_text(rng, 200)
    rows = make_document_rows(rng, [edited(rng, base, 5) for _ in range(600)])
    expected = classes_by_brute_force(rows)
    assert 100 < len({component for _, _, component in expected}) < 590
    assert collect_sorted_rows(similar_documents(documents(spark, rows))) == expected


def test_groups_in_same_component_are_not_compared(spark, monkeypatch):
    pair_counts = []
    original_fn = jaccard_join._meetings
    monkeypatch.setattr(jaccard_join, "_GROUP_SETS", 5)
    monkeypatch.setattr(
        jaccard_join,
        "_meetings",
        lambda *args: pair_counts.append(original_fn(*args).count())
        or original_fn(*args),
    )
    base = generate_text(random.Random(9), 100)
    docs = documents(spark, [(doc_id, f"{base} own{doc_id}") for doc_id in range(400)])
    assert collect_sorted_rows(similar_documents(docs), "component_id") == [(0,)] * 400
    assert pair_counts == [0]


@pytest.mark.parametrize("group_sets", [512, 25])
def test_link_counts_match_brute_force(spark, monkeypatch, group_sets):
    monkeypatch.setattr("footfall.llm.jaccard_join._GROUP_SETS", group_sets)
    rng = random.Random(group_sets)
    base = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    near_duplicates = [edited(rng, base, rng.randint(1, 5)) for _ in range(200)]
    texts = [
        *(
            *near_duplicates,
            *rng.choices(near_duplicates, k=60),
            *[generate_text(rng, 30)] * 40,
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
        ),
        *(f"{generate_text(rng, rng.randint(4, 22))} {passage}" for _ in range(80)),
    ]
    rows = make_document_rows(rng, texts)
    docs = add_conflicting_columns(documents(spark, rows), "n_links", "copies")
    assert collect_sorted_rows(
        similar_documents(docs, count_links=True)
    ) == compute_links_brute_force(rows)


def test_empty_tables(spark):
    assert similar_documents(documents(spark, []), count_links=True).collect() == []
    for operator in (
        remove_repeated_lines,
        remove_repeated_passages,
        similar_documents,
    ):
        assert operator(documents(spark, [])).collect() == []
