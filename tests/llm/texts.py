"""Synthetic test texts, including deliberate edge cases, and related helpers."""

import os
import random
import re
import string
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmline.llm.tokenizer import DEFAULT_FILE, Encoder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two Words",
    "ÉCOLE İ K ß",
    "a\u00a0b\u2028c\x85d\x00e",
    "😀 😀 𝒳 \ufeff",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu po ri su ti vo wy zu gri sto pli".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


@cache
def encoder(filename: str, factory=Encoder):
    return factory(
        Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")
    )


def get_reference_token_ids(
    text: str | None, filename: str = DEFAULT_FILE
) -> list[int]:
    """Return the reference token IDs from the `tokenizers` library."""
    return (
        encoder(filename, Tokenizer.from_str)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})
