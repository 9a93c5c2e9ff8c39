"""Predefined queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.embedding_dedup import find_duplicate_vectors
from footfall.llm.jaccard_join import similar_documents
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.line_dedup import remove_repeated_lines
from footfall.llm.mixing import mix_sources
from footfall.llm.pieces import encode_pieces
from footfall.llm.pivot_search import build_index, quantise, top_k
from footfall.llm.substring_dedup import remove_repeated_passages
from footfall.llm.token_counts import count_tokens
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.vocabulary import tokenizer_path
from footfall.llm.words import WHITESPACE_PATTERN
from footfall.session import new_scratch_path

CONTEXT_TOKENS = 512
PIECE_MODEL = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed a 512-token context window."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    counts = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language mixture. The 25% marked `held_out` are excluded from training."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, hashes of its ids and decoded text, and byte span length."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    span_bytes = F.try_element_at("span_ends", F.lit(-1)) - F.try_element_at(
        "span_starts", F.lit(1)
    )
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL), round_trip=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(span_bytes, F.lit(0)).cast("long").alias("n_spanned_bytes"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line sequences and long or frequent lines, keeping first occurrences, and report removed lines."""
    return remove_repeated_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard similarity threshold of 0.75."""
    return similar_documents(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document when source weights 5, 2 and 1 are assigned round-robin."""
    return mix_sources(read_documents(spark, data_dir), SOURCE_WEIGHTS).usage()


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity 0.98, returning link counts, clusters and keep flags."""
    return find_duplicate_vectors(read_embeddings(spark, data_dir))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word sequence, and hash the remaining words."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    remaining_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"{WHITESPACE_PATTERN}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector id, return the five other vectors with the highest inner product after quantisation."""
    vectors = quantise(read_embeddings(spark, data_dir))
    return top_k(build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read back each document's position, length and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir),
        path,
        tokenizer_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, path).drop("ids")
