"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba de ki lo mu na pe ri so tu vé wa xi yo zü an en in on un".split()
_STOPWORDS = "the of and to in a is it".split()

# Texts that tend to break tokenizers, splitters and offset calculations.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two words",
    "\n ",
    "a  b\n\n c  d　 e \n f ",
    "ÀÉ àé İ 😀 字字 it's 12 345 <|endoftext|> \x00\x1c end",
    "x" * 5000,
    "again " * 3000,
]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random words, about a quarter of which are stopwords."""
    return [
        (
            rng.choice(_STOPWORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    ]


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words, grouped into sentences and paragraphs."""
    words = iter(generate_words(rng, num_words))
    sentences = []
    while sentence := " ".join(islice(words, rng.randint(5, 18))):
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
    return "".join(sentences).strip()


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from the rows and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return make_df(spark, rows, "doc_id long, text string")
