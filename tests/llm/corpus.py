"""Builders for small test corpora. All texts, including junk and edge cases, are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from hopyard.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    "a",
    "a ",
    " a",
    "  two  spaces  ",
    " " * 41 + "deep indent",
    "tab\tvertical\x0bfeed\x0creturn\r\nend",
    "no\xa0break\xa0 and  wide　 spaces\x85 next  line",
    "▁marks▁ ▁ ▁▁ inside",
    "<s> </s> <unk> <0x41> x <|endoftext|> y<|endoftext|>",
    "it's we'll 'd ' s",
    "né à Zürich, é ́x ΑΒΓ İ",
    "語語語 日本語の文 한국어 🍺🍺 \U0010fffd � ﻿ x",
    "\x00 nul \x1f \x7f end",
    "1234567890 3.14 ==================== ...... !!??",
    "a" * 300,
]


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns to test for name collisions with a job's internal columns."""
    return df.withColumns({name: lit("clutter") for name in names})


def generate_words(draw: random.Random, count: int) -> list[str]:
    syllables = [
        "ba",
        "den",
        "ri",
        "ol",
        "thu",
        "mé",
        "ka",
        "st",
        "ing",
        "lo",
        "an",
        "ver",
    ]
    return [
        "".join(draw.choices(syllables, k=draw.randint(1, 4))) for _ in range(count)
    ]


def prose(draw: random.Random, lines: int, words: int = 30) -> str:
    sentences = (
        " ".join(generate_words(draw, words)).capitalize() + "." for _ in range(lines)
    )
    return "\n".join(sentences)


def generate_random_texts(count: int, seed: int = 0) -> list[str]:
    """Generate random strings over small alphabets, so tokenizer merges often overlap and tie."""
    rng = random.Random(seed)
    alphabets = ["ab ", "thein r", " \n\t▁x", "=-*/ .", "é語🍺\xa0 s'", "0aA_"]
    lengths = (rng.randrange(60) for _ in range(count))
    return ["".join(rng.choices(rng.choice(alphabets), k=length)) for length in lengths]


def generate_long_texts() -> list[str]:
    """Generate two long texts, one with spaces and one without."""
    words = generate_words(random.Random(1), 40_000)
    return [" ".join(words), "".join(words[:8_000])]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
