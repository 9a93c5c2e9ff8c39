"""Small test corpora and helpers. All texts are synthetic, including the edge cases."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  \t\n\r\x0b\x0c ",
    "word",
    " leading and trailing  ",
    "It's  two   spaces\n\n and they'll\tdiffer \n",
    "no  break  em　 wide\u0085 next᠎ old \x1c sep",
    "Ünïcödé é ́ ΟΔΟΣ İ ß ﬁ Ｆｕｌｌ ㍿ ｶﾞ ´",
    "没有空格的句子。 日本語 テキスト 한국어 🙂🙂 \U0010ffff",
    "a <|endoftext|> b  <|endoftext|><|startoftext|> <s> </s> <unk> <0x0A>",
    "the mark ▁ itself▁▁ and zero \x00 byte � ▁",
    "1234567890 3.14 $$$ ### !!!",
    "x" * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def table(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    """Create a three-partition DataFrame via Arrow, so that reading it needs no Python worker."""
    schema = spark.createDataFrame([], ddl).limit(0).toArrow().schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, list(rows), "doc_id long, text string")


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or internal columns."""
    return df.withColumns({name: F.lit("clash") for name in names})


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
