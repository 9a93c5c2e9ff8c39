import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.llm.mixing import mix_sources, permute_index
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (total - sum(capped.values())) / (sum(uncapped.values()) or 1)
        if not (
            over_cap := {
                s: 3 * sizes[s]
                for s, weight in uncapped.items()
                if weight * scale > 3 * sizes[s]
            }
        ):
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    sources = rng.choices(
        ["big", "Z", "a", "é", "tiny", None], [40, 8, 20, 15, 1, 10], k=300
    )
    generated = [
        (doc_id, generate_text(rng, rng.randint(1, 90)), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [(400 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *generated,
        *edge_cases,
        generated[0],
        generated[0],
        (None, "no id", "Z"),
        (500, generate_text(rng, 9000), "big"),
        (501, None, "hollow"),
    ]


def test_permute_index_is_bijective_and_varies_by_key(spark):
    indexes = (
        spark.range(1, 70)
        .toDF("size")
        .selectExpr("size", "explode(sequence(0, size - 1)) AS index")
    )
    permuted_cols = [
        permute_index(F.col("index"), F.col("size"), F.lit(key)).alias(f"by_{key}")
        for key in (1, 2)
    ]
    actual = indexes.select("*", *permuted_cols).collect()
    assert sorted((row.size, row.by_1) for row in actual) == sorted(
        (row.size, row["index"]) for row in actual
    )
    assert (
        sum(row.by_1 in (row.by_2, row["index"]) for row in actual) < len(actual) / 10
    )


def test_sampled_word_counts_match_source_targets(spark, rows, many_partitions):
    docs = add_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA), "size", "key", "row", "parts"
    )
    mix = mix_sources(docs, (5, 2, 1), block_words=32, shard_blocks=50)
    usage = mix.usage().collect()
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(
        (k, len(split_words(t))) for k, t, _ in rows
    )

    sizes, sampled_counts = Counter(), Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    source_order = ["Z", "a", "big", "hollow", "tiny", "é", None]
    targets = compute_expected_targets(
        sizes, dict(zip(source_order, [5, 2, 1] * 3)), sizes.total()
    )
    assert targets["tiny"] == 3 * sizes["tiny"]
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        epochs = sampled_counts[row.source] // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size

    mixed_df = mix.apply(docs)
    texts_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert mixed_df.columns == docs.columns
    output_counts = Counter()
    for row in mixed_df.collect():
        original_words = iter(split_words(texts_by_id[row.doc_id]))
        assert all(word in original_words for word in split_words(row.text))
        output_counts[row.doc_id] += len(split_words(row.text))
    assert output_counts == sum(
        (Counter({row.doc_id: row.taken}) for row in usage), Counter()
    )


def test_targets_are_correct_when_sources_span_partitions(spark, many_partitions):
    rng = random.Random(7)
    sizes = {
        f"site{number:04}": int(rng.paretovariate(0.9)) % 500 for number in range(1500)
    }
    docs = table(
        spark,
        [
            (doc_id, "w " * size, name)
            for doc_id, (name, size) in enumerate(sizes.items())
        ],
        DOCUMENT_SCHEMA,
    )
    weights = [0.7, 0.2, 0.1, 0]
    targets = compute_expected_targets(
        sizes, dict(zip(sizes, itertools.cycle(weights))), sum(sizes.values())
    )
    assert 100 < sum(targets[name] == 3 * size for name, size in sizes.items()) < 1125
    usage = mix_sources(docs, weights, block_words=16).usage().collect()
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert all(abs(row.taken - row.target) <= 0.5 for row in usage)


def test_slots_are_full_and_shard_counts_have_multinomial_variance(spark):
    texts = (
        " ".join(f"{doc_id}.{word}" for word in range(100)) for doc_id in range(400)
    )
    docs = table(
        spark,
        [(doc_id, text, "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    mix = mix_sources(docs, {"a": 3, "b": 1}, block_words=8, shard_blocks=25)
    slots = mix.blocks(docs).collect()
    words = [
        [word for passage in row.passages for word in split_words(passage.text)]
        for row in sorted(slots)
    ]
    assert sorted(row.slot for row in slots) == list(range(5000)) and set(
        map(len, words)
    ) == {8}
    assert Counter(Counter(word for block in words for word in block).values()) == {
        1: 20_000,
        2: 10_000,
    }
    counts = Counter(row.shard for row in slots if row.source == "a").values()
    assert statistics.mean(counts) == 25 * 0.75
    assert statistics.variance(counts) == pytest.approx(25 * 0.75 * 0.25, rel=0.3)


def test_mix_depends_on_seed_but_not_partitioning(spark, rows):
    def sample_passages(docs, seed):
        mix = mix_sources(
            docs, {"big": 1, None: 1, "absent": 9}, share=0.2, block_words=32, seed=seed
        )
        return collect_sorted_rows(
            mix.passages, "slot", "doc_id", "first_word", "n_words"
        )

    baseline = sample_passages(table(spark, rows, DOCUMENT_SCHEMA), seed=1)
    assert baseline == sample_passages(
        table(spark, rows[::-1], DOCUMENT_SCHEMA).repartition(7), seed=1
    )
    assert baseline != sample_passages(table(spark, rows, DOCUMENT_SCHEMA), seed=2)
    assert {doc_id for _, doc_id, _, _ in baseline} <= {
        doc_id for doc_id, _, source in rows if source in ("big", None)
    }


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, " ", None)]])
def test_input_without_words_produces_empty_mix(spark, rows):
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    mix = mix_sources(docs, (5, 2, 1))
    assert collect_sorted_rows(mix.usage(), "doc_id", "size", "target", "taken") == [
        (doc_id, 0, 0.0, 0) for doc_id, _, _ in rows
    ]
    assert mix.apply(docs).collect() == []
