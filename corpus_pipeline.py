"""Turn raw documents into training tokens: language filtering, deduplication, source mixing and tokenization.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the `documents` schema with an up-to-date `n_chars`; any other columns are dropped. Every stage returns an empty
table for empty input. Texts are never truncated. Nulls, ties and duplicate rows are handled as documented by the
operator that each stage calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.jaccard_join import drop_near_duplicates
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.line_dedup import has_content, remove_repeated_lines
from footfall.llm.mixing import mix_sources
from footfall.llm.pieces import encode_pieces
from footfall.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_documents
from footfall.llm.vocabulary import tokenizer_path
from footfall.session import ScratchSpace, build_session, materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and keep documents mostly in a known language.

    Drops texts that are null, contain no letters, or are too short or too mixed to classify. A null label alone
    does not drop a document, but if no document is labelled, no language is known and the result is empty.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    scored_docs = identify_languages(docs, train_language_model(docs))
    return scored_docs.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first occurrence. Drop a document only if this removes all its content."""
    deduplicated = remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduplicated.filter(
            (F.col("n_removed_lines") == 0) | has_content(F.col("text"))
        )
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight. Copies keep their id; documents with no words are dropped."""
    docs = docs.select(DOCUMENT_COLUMNS)
    return _recompute_n_chars(mix_sources(docs, SOURCE_WEIGHTS).apply(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding token ids, their byte spans and a flag for whether decoding is lossless."""
    encoded = encode_pieces(
        docs.select(DOCUMENT_COLUMNS), tokenizer_path(PIECE_MODEL), round_trip=True
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.withColumns(
        {"n_tokens": F.size("ids").cast("long"), "lossless": lossless}
    ).drop("decoded")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    ).select(DOCUMENT_COLUMNS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("jaccard_join", keep_one_per_class),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    with ScratchSpace(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.keep(stage(spark, docs, sf_dir), replacing=docs)
        return materialize(STAGES[-1][1](spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents.parquet of a data folder into training tokens."
    )
    parser.add_argument("data")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data).write.parquet(arguments.output)
