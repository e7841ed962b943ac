"""Byte-level BPE encoding and decoding of documents. Token ids match tiktoken's for ordinary text.

Neither operation needs a shuffle. The vocabulary, whose size does not depend on the corpus, is read on the
driver and broadcast, and each worker shares one cache of merged slices across all its tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from trailhouse.llm.byte_pairs import BytePairTokenizer
from trailhouse.llm.columns import empty_if_null
from trailhouse.llm.tasks import with_batch_columns


def encode_documents(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Tokenize ``docs``, replacing ``text`` with ``token_ids`` and ``token_offsets``, each token's byte offset.

    A null or empty text has no tokens. Special token names are encoded as ordinary text, and invalid UTF-8
    bytes are read as U+FFFD.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        BytePairTokenizer.from_file(ranks_file)
    )
    text = make_valid_utf8(empty_if_null("text"))
    schema = "token_ids array<int>, token_offsets array<int>"
    return with_batch_columns(
        docs,
        text,
        lambda texts: tokenizer.value.encode(texts),
        schema,
        docs.drop("text").columns,
    )


def decode_documents(
    docs: DataFrame, ranks_file: str, *, keep_ids: bool = False
) -> DataFrame:
    """Decode ``token_ids`` into the binary column ``decoded``, dropping the ids unless ``keep_ids`` is set.

    A null list is treated as empty. A null or out-of-vocabulary id fails the job, as it indicates the wrong
    ranks file.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        BytePairTokenizer.from_file(ranks_file)
    )
    keep_cols = (docs if keep_ids else docs.drop("token_ids")).columns
    return with_batch_columns(
        docs,
        col("token_ids"),
        lambda ids: tokenizer.value.decode(ids),
        "decoded binary",
        keep_cols,
    )
