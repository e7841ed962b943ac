"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trailhouse.sources.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "ONE",
    "one two",
    "Ünï çödé 漢字 😀 no\xa0break here \x00 nul",
    "line\nline\n\n \nline\r\nline",
    "a " * 400,
    "x" * 3_000,
    "ab" * 70,
    "é" * 120,
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu é ß".split()
    separators = [" "] * 14 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    sources: Sequence[str | None] | None = None,
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame. Each id defaults to the text's index."""
    records = zip(
        ids or range(len(texts)), texts, sources or ["web"] * len(texts), strict=True
    )
    return create_local_df(
        spark,
        [
            (doc_id, text, "xx", source, len(text or ""))
            for doc_id, text, source in records
        ],
        DOCUMENTS_SCHEMA,
    )


def write_table(df: DataFrame, folder: Path, name: str) -> None:
    """Write a DataFrame to ``<name>.parquet`` in the dataset folder."""
    pq.write_table(df.toArrow(), folder / f"{name}.parquet")
