"""Test token counts, SentencePiece encoding and token files against the reference tokenizer libraries."""

import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Tokenizer

from footfall.llm.batches import slice_by_bytes, rebatch_by_text_bytes
from footfall.llm.character_map import Normaliser
from footfall.llm.pieces import decode_pieces, encode_pieces
from footfall.llm.token_counts import count_tokens
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.vocabulary import (
    Vocabulary,
    encoder_for,
    split_safely,
    tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    sort_rows,
    generate_text,
    collect_sorted_rows,
    table,
    add_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
TEXTS = [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 30_000)]
ROWS = [*enumerate(TEXTS), (4, "word"), (4, "same id, other text"), (None, "no id")]

FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x00\x1c\x85\xa0 　́​'sStdaB1.,é▁語🙂ﬁ´ｶﾞΣ",
    "<|endoftext|>",
    "<sep>",
]
tricky_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def load_reference_encoder(name):
    path = str(tokenizer_path(name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def build_sentencepiece_model(variant: str) -> ModelProto:
    """Load the base model, applying SentencePiece's built-in NFKC rules and other options if named in `variant`."""
    model = ModelProto.FromString(tokenizer_path(PIECES).read_bytes())
    if "nfkc" in variant:
        rules = sentencepiece.SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
        model.normalizer_spec.precompiled_charsmap = ModelProto.FromString(
            rules
        ).normalizer_spec.precompiled_charsmap
    model.normalizer_spec.remove_extra_whitespaces = "squeezed" in variant
    model.trainer_spec.treat_whitespace_as_suffix = "suffix" in variant
    if "symbols" in variant:
        for symbol in ("<sep>", "ﬁ1"):
            model.pieces.add(piece=symbol, type=ModelProto.SentencePiece.USER_DEFINED)
    if "unknowns" in variant:
        model.trainer_spec.byte_fallback = False
        for piece in model.pieces:
            piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    return model


VARIANTS = [
    "plain",
    "nfkc",
    "nfkc squeezed",
    "nfkc squeezed symbols unknowns",
    "nfkc squeezed suffix",
]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * 4, None, "b" * 6, "c" * 30, "d", "e"])
    assert list(slice_by_bytes(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 6)]
    batches = rebatch_by_text_bytes(pa.table({"text": texts}).to_batches(2), 10)
    assert [batch["text"] for batch in batches] == [texts[:3], texts[3:4], texts[4:]]


def test_texts_are_split_before_spaces_that_follow_a_word():
    parts, offsets = split_safely(
        pa.array(["skipped", "one two  three", "", "a\n b  c"])[1:]
    )
    assert parts.to_pylist() == ["one", " two", "  three", "a\n b  c"]
    assert offsets.tolist() == [0, 3, 3, 4]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_per_word_encoding_matches_full_text_encoding(name):
    encoder = encoder_for(Vocabulary.load(tokenizer_path(name)))
    reference_encode = load_reference_encoder(name)
    assert encoder.separable

    @settings(max_examples=400, deadline=None, database=None)
    @given(st.lists(tricky_texts, max_size=4))
    def check(texts):
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == [
            reference_encode(text) for text in texts
        ]

    check()


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    encoder = encoder_for(Vocabulary.load(tokenizer_path(BYTE_BPE)))
    reference_encode = load_reference_encoder(BYTE_BPE)
    monkeypatch.setattr(encoder, "capacity", 20)
    for seed in range(20):
        text = generate_text(random.Random(seed), 15, "ab")
        assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECES])
def test_token_counts_match_reference_tokenizer(spark, name):
    reference_encode = load_reference_encoder(name)
    docs = add_conflicting_columns(
        documents(spark, ROWS), "n_tokens", "n_bytes", "note"
    )
    counts_df = count_tokens(docs, tokenizer_path(name), batch_bytes=4096)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")), "clash")
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(
        counts_df, "doc_id", "n_bytes", "n_tokens", "note"
    ) == sort_rows(expected)


def test_unrecognised_tokenizers_encode_full_texts_without_truncation(spark, tmp_path):
    config = json.loads(tokenizer_path(BYTE_BPE).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    reference_tokenizer = Tokenizer.from_str(json.dumps(config))
    config["truncation"] = {
        "max_length": 2,
        "stride": 0,
        "strategy": "LongestFirst",
        "direction": "Right",
    }
    (path := tmp_path / "unsplit.json").write_text(json.dumps(config))
    assert not encoder_for(Vocabulary.load(path)).separable
    counts_df = count_tokens(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), path, batch_bytes=16
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (i, len(reference_tokenizer.encode(t or "")))
        for i, t in enumerate(EDGE_CASE_TEXTS)
    ]


@pytest.mark.parametrize("variant", VARIANTS)
def test_normalisation_and_alignment_match_sentencepiece(variant):
    model = build_sentencepiece_model(variant)
    normaliser = Normaliser(model)
    processor = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    )

    @settings(max_examples=500, deadline=None, database=None)
    @given(tricky_texts)
    def check(text):
        expected, expected_offsets = processor.normalize(
            text.encode(), with_offsets=True
        )
        normalised, offsets = normaliser.normalise(text.encode())
        assert normalised.replace(b" ", "▁".encode()) == expected
        if expected:
            assert np.repeat(
                offsets, [3 if byte == 0x20 else 1 for byte in normalised] + [1]
            ).tolist() == list(expected_offsets)

    check()


@pytest.mark.parametrize("variant", VARIANTS)
def test_pieces_spans_and_decoding_match_sentencepiece(spark, tmp_path, variant):
    (path := tmp_path / "variant.model").write_bytes(
        build_sentencepiece_model(variant).SerializeToString()
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(path))
    encoded = encode_pieces(
        add_conflicting_columns(documents(spark, ROWS), "ids", "decoded"),
        path,
        round_trip=True,
    ).collect()
    assert sort_rows((row.doc_id, row.text) for row in encoded) == sort_rows(ROWS)
    for row in encoded:
        pieces = processor.encode((row.text or "").encode(), out_type="proto").pieces
        assert list(zip(row.ids, row.span_starts, row.span_ends)) == [
            (p.id, p.begin, p.end) for p in pieces
        ]
        assert row.decoded == (processor.decode(row.ids) or "")


def test_spans_are_byte_offsets_into_original_text(spark, tmp_path):
    (path := tmp_path / "nfkc.model").write_bytes(
        build_sentencepiece_model("nfkc squeezed").SerializeToString()
    )
    text = "  ｔｈｅ   ﬁrst "
    (row,) = encode_pieces(
        documents(spark, [(1, text)]), path, round_trip=True
    ).collect()
    assert row.decoded == "the first"
    assert [
        text.encode()[start:end].decode()
        for start, end in zip(row.span_starts, row.span_ends)
    ] == ["ｔｈｅ", "   ﬁrst"]


def test_decodes_stored_token_ids(spark):
    ids = load_reference_encoder(PIECES)("héllo  wörld\n🙂")
    ids_df = table(
        spark,
        [(1, ids), (2, None), (3, []), (4, [None, *ids])],
        "doc_id long, ids array<long>",
    )
    decoded = collect_sorted_rows(
        decode_pieces(ids_df, tokenizer_path(PIECES)), "doc_id", "decoded"
    )
    assert decoded == [
        (1, "héllo  wörld\n🙂"),
        (2, ""),
        (3, ""),
        (4, "héllo  wörld\n🙂"),
    ]


def test_token_files_round_trip_in_id_order(spark, tmp_path, many_partitions):
    rng = random.Random(2)
    reference_encode = load_reference_encoder(WORD_BPE)
    phrases = [generate_text(rng, 8) for _ in range(40)]
    rows = [
        *ROWS,
        *((doc_id, " ".join(rng.sample(phrases, 3))) for doc_id in range(100, 700)),
    ]
    path = str(tmp_path / "tokens")
    manifest = write_token_files(
        add_conflicting_columns(documents(spark, rows), "shard"),
        path,
        tokenizer_path(WORD_BPE),
        1,
    )

    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(
        (k, [*reference_encode(t or ""), 1]) for k, t in rows
    )
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in sort_rows(rows)]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(row.n_tokens for row in stored[:-1])]
    ).tolist()
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in stored)
    assert (manifest.n_documents, manifest.shard_starts[-1]) == (
        len(rows),
        sum(row.n_tokens for row in stored),
    )
    assert len(manifest.shard_starts) > 2

    assert read_token_files(spark, path, doc_id=345).collect() == [
        row for row in stored if row.doc_id == 345
    ]
    assert read_token_files(spark, path, doc_id=50).isEmpty()

    compressed_sizes = {
        doc_id: size
        for segment in pq.read_table(f"{path}/segments").to_pylist()
        for doc_id, size in zip(segment["doc_ids"], np.diff(segment["byte_offsets"]))
    }
    short_docs = [row for row in stored if (row.doc_id or 0) >= 100]
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(row.ids, "<u2").tobytes()))
        for row in short_docs
    )
    assert (
        sum(compressed_sizes[row.doc_id] for row in short_docs)
        < size_without_dictionary / 2
    )


def test_token_files_reject_overwrite_and_mismatched_dictionary(spark, tmp_path):
    path = tmp_path / "tokens"
    docs = documents(spark, [(1, "one short text")])
    write_token_files(docs, str(path), tokenizer_path(WORD_BPE), end_id=70_000)
    assert read_token_files(spark, str(path)).first().ids[-1] == 70_000
    with pytest.raises(Exception, match="already exists"):
        write_token_files(docs, str(path), tokenizer_path(WORD_BPE), end_id=1)
    (other_path := tmp_path / "other").mkdir()
    (other_path / "manifest.json").write_text((path / "manifest.json").read_text())
    (other_path / "dictionary.zstd").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="not the dictionary"):
        read_token_files(spark, str(other_path))


def test_empty_tables(spark, tmp_path):
    docs = documents(spark, [])
    assert count_tokens(docs, tokenizer_path(BYTE_BPE)).collect() == []
    assert encode_pieces(docs, tokenizer_path(PIECES), round_trip=True).collect() == []
    assert (
        write_token_files(
            docs, str(tmp_path / "tokens"), tokenizer_path(WORD_BPE), 1
        ).n_documents
        == 0
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
