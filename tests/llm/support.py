"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row identity unit size digest possible kept words lines outline serial owner node root length rank score
    spans copies fingerprint replacements mention kind value host segment _slot _cell""".split()

_SYLLABLES = "ba be do du ka ki lo lu ma me no ra ri sa so ta te vi".split()


def prose(seed: int, words: int = 80) -> str:
    """Generate clean synthetic text that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "with"])
            if index % 4 == 0
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for index in range(words)
    )


def generate_edge_case_texts(count: int = 200) -> list[str]:
    """Mix fake secret fragments with characters that Python, Java and Arrow may split, case-fold or count differently."""
    separators = [
        " ",
        " ",
        "  ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\x0c",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "﻿",
    ]
    characters = ["a", "b", "B", "é", "É", "İ", "ſ", "K", "😀", "￿", "\U0010ffff"]
    fragments = [
        "<|endoftext|>",
        "'s",
        "toKen=",
        "paſſword:",
        "api_key':'",
        "AKIA",
        "ABCDEFGH12345678",
        "0123abcd",
    ]
    rng = random.Random(5)
    return [
        "".join(
            rng.choices(
                separators + characters + fragments, k=rng.choice([1, 2, 3, 9, 40, 300])
            )
        )
        for _ in range(count)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_dataframe(spark, DOCUMENTS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name in ``CONFLICTING_COLUMN_NAMES``, plus a non-comparable map column."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
        | {"odd name": F.expr("map('a', 1)")}
    )


LONG_TEXT = prose(99, 60_000)

# Covers nulls in every column, empty, blank and very long texts, a duplicate row, and one id with two texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, LONG_TEXT, "b"),
    (5, prose(5), "b"),
    (5, prose(5), "b"),
    (6, prose(6), None),
    (6, prose(7), None),
    (None, prose(8), "a"),
    (None, None, None),
    (-1, prose(6), "a"),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame from ``EDGE_CASE_ROWS`` with the conflicting columns added."""
    return with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)
    )
