"""Test the predefined queries and the corpus pipeline on the test datasets."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm import queries, queries_sql
from footfall.llm.vocabulary import tokenizer_path
from footfall.session import materialize
from tests.llm.brute_force import classes_by_brute_force, lines_by_brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(data) -> pd.DataFrame:
    return pd.read_parquet(f"{data}/documents.parquet").sort_values("doc_id")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["jaccard_classes", "embedding_dedup", "substring_dedup", "top_inner_products"],
)
def test_query_matches_reference_sql(spark, data, name):
    assert_matches_sql(
        getattr(queries, name)(spark, data), data, getattr(queries_sql, name.upper())
    )


def test_token_counts(spark, data, docs):
    lengths = map(
        len,
        Tokenizer.from_file(str(tokenizer_path("byte_bpe_50k.json"))).encode_batch(
            list(docs.text)
        ),
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for doc_id, text, n in zip(docs.doc_id, docs.text, lengths)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, data)) == expected


def test_piece_round_trip(spark, data, docs):
    processor = SentencePieceProcessor(
        model_file=str(tokenizer_path(queries.PIECE_MODEL))
    )
    assert collect_sorted_rows(queries.piece_round_trip(spark, data)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
            len(text.encode()),
        )
        for doc_id, text, ids in zip(
            docs.doc_id, docs.text, processor.encode(list(docs.text))
        )
    ]


def test_token_file_round_trip(spark, data, docs):
    encodings = Tokenizer.from_file(
        str(tokenizer_path("word_bpe_49k.json"))
    ).encode_batch(list(docs.text))
    arrays = [np.array([*encoding.ids, 1], "<u4") for encoding in encodings]
    expected = zip(
        docs.doc_id,
        np.cumsum([0, *map(len, arrays)]),
        map(len, arrays),
        map(zlib.crc32, arrays),
    )
    assert collect_sorted_rows(queries.token_file_round_trip(spark, data)) == list(
        expected
    )


def test_language_id_on_held_out_documents(spark, data, docs, tmp_path):
    held_out = docs.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2)
    docs.assign(lang=docs.lang.mask(held_out, "decoy")).to_parquet(
        tmp_path / "documents.parquet"
    )
    predictions = (
        queries.languages(spark, str(tmp_path))
        .toPandas()
        .sort_values("doc_id")
        .set_index(docs.index)
    )
    assert (predictions.held_out == held_out).all() and predictions.score.between(
        0, 1
    ).all()
    assert set(predictions.lang_pred) == set(docs.lang)
    assert (predictions.lang_pred == docs.lang)[held_out].mean() >= 0.98


def test_line_dedup(spark, data, docs):
    actual = collect_sorted_rows(queries.line_dedup(spark, data).drop("removed_runs"))
    assert actual == lines_by_brute_force(
        list(zip(docs.doc_id, docs.text)), min_lines=2, long_line=200
    )


def test_source_mix(spark, data, docs):
    usage = queries.source_mix(spark, data).toPandas().sort_values("doc_id")
    assert usage["size"].tolist() == [len(split_words(text)) for text in docs.text]
    sources = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    weights = np.resize([5, 2, 1], len(sources))
    assert np.allclose(sources.target, usage["size"].sum() * weights / weights.sum())
    assert ((sources.taken - sources.target).abs() <= 0.5).all() and (
        usage.taken <= 3 * usage["size"]
    ).all()


def test_each_pipeline_stage_processes_regular_and_edge_case_rows(spark, test_data):
    data = str(test_data / "sf0.001")
    rng = random.Random(7)
    base_df = queries.read_documents(spark, data)
    long_line = " ".join(
        rng.sample(
            split_words(
                " ".join(row.text for row in base_df.where("lang = 'en'").take(9))
            ),
            300,
        )
    )
    edge_cases = [
        (1000 + i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, generate_text(rng, 50, "жзиклм")])
    ]
    edge_cases += [(2000, long_line, "en", None, 0)] * 2 + [
        (None, f"{long_line} more", None, "src0", None)
    ]
    docs = base_df.union(table(spark, edge_cases, DOCUMENT_SCHEMA))
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == base_df.dtypes
        docs = materialize(
            stage(
                spark,
                add_conflicting_columns(docs, "score", "row", "key", "ids", "n_lines"),
                data,
            )
        )
        results[name] = collect_sorted_rows(docs, "doc_id", "text")

    retained_ids = {doc_id for doc_id, _ in results["language_id"]}
    assert len(retained_ids & set(range(200))) >= 198 and retained_ids.isdisjoint(
        {1000, 1001, 1000 + len(EDGE_CASE_TEXTS)}
    )
    deduped_rows = lines_by_brute_force(
        results["language_id"], min_lines=2, long_line=200
    )
    assert (
        results["line_dedup"]
        == [(doc_id, text) for doc_id, text, _, _ in deduped_rows if split_words(text)]
        != results["language_id"]
    )
    component_ids = {
        component for _, _, component in classes_by_brute_force(results["line_dedup"])
    }
    assert [doc_id for doc_id, _ in results["jaccard_join"]] == sorted(
        component_ids
    ) and 2000 in component_ids
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in results[name])
        for name in ("jaccard_join", "source_mix")
    )
    assert (
        abs(words_before - words_after) <= 11
        and results["source_mix"] != results["jaccard_join"]
    )
    assert results["sentencepiece"] == results["source_mix"]
    assert docs.where("doc_id < 1000 AND NOT (lossless AND n_tokens > 0)").isEmpty()


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, [], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
