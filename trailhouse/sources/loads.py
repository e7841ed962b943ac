"""Load ids: the idempotency keys that tables use to detect batches they have already loaded."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, xxhash64

from trailhouse.functions.expressions import quoted

_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


def validate_load_id(load_id: str) -> str:
    """Check that ``load_id`` is safe to use as a file name, and return it."""
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"A load id must match {_LOAD_ID_PATTERN.pattern}, unlike {load_id!r}."
        )
    return load_id


def content_load_id(rows: DataFrame) -> str:
    """Compute a load id from the row count and a checksum, independent of row order and file layout.

    This requires a full scan, so prefer an existing batch id when one is available.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    columns = [col(quoted(name)) for name in rows.columns]
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20,0)")
    count, checksum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}-{int(checksum or 0) % 2**64:016x}"


def split_into_loads(
    rows: DataFrame, key_column: str, num_loads: int = 3
) -> dict[str, DataFrame]:
    """Split ``rows`` into batches by the hash of ``key_column``. Each row belongs to exactly one batch."""
    bucket = pmod(xxhash64(key_column), lit(num_loads))
    return {f"part-{index}": rows.filter(bucket == index) for index in range(num_loads)}
