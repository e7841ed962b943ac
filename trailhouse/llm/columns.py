"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    xxhash64,
)

# Words are delimited by ASCII whitespace only.
BLANK = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def empty_if_null(text_col: str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(col(text_col), lit(""))


def extract_words(text_col: str) -> Column:
    """Split a text column into an array of words."""
    return regexp_extract_all(empty_if_null(text_col), lit(WORD_PATTERN), 0)


def word_count(text_col: str) -> Column:
    """Count the words in a text column."""
    return regexp_count(empty_if_null(text_col), lit(WORD_PATTERN)).cast("long")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different content.

    Keys sort by ``doc_id``, nulls last.
    """
    content_hash = xxhash64(*content_cols, *(isnull(name) for name in content_cols))
    return struct(
        isnull("doc_id").alias("is_null"), "doc_id", content_hash.alias("variant")
    )
