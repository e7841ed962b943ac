"""Skew-tolerant joins from a large DataFrame, which may contain hot keys, to a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from trailhouse.functions.expressions import quoted
from trailhouse.session import (
    SHUFFLE_PARTITIONS,
    checkpoint_df,
    checkpoint_with_metrics,
)

BROADCAST_LIMIT = "spark.trailhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

_HOT_KEY = "_hot_key"
_SALT = "_salt"
_SALTS = "_salts"
_FIELD_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class Lookup:
    """A checkpointed lookup table with few rows per key, and its estimated size."""

    rows: DataFrame
    size_in_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> Lookup:
        """Checkpoint ``df`` and estimate its size in a single pass."""
        checkpointed, metrics = checkpoint_with_metrics(
            df, size=estimate_size_bytes(df)
        )
        return cls(checkpointed, metrics["size"])

    def join_to(
        self,
        df: DataFrame,
        on: Sequence[str],
        how: str = "left",
        hot_keys: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``df`` to the lookup with an inner, left, left semi or left anti join.

        A lookup within ``spark.trailhouse.broadcastBytes`` is broadcast, which avoids shuffling ``df``.
        Otherwise the hot keys of ``df`` are salted. Detecting them takes an extra pass, which callers that
        join the same DataFrame repeatedly can skip by passing the result of ``find_hot_keys`` as ``hot_keys``.
        """
        if self.size_in_bytes <= int(
            df.sparkSession.conf.get(BROADCAST_LIMIT, str(DEFAULT_BROADCAST_BYTES))
        ):
            return df.join(broadcast(self.rows), list(on), how)
        return _salted_join(
            df,
            self.rows,
            on,
            how,
            find_hot_keys(df, on) if hot_keys is None else hot_keys,
        )

    def renamed(self, *names: str) -> Lookup:
        """Return the lookup with its columns renamed."""
        return Lookup(self.rows.toDF(*names), self.size_in_bytes)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Estimate the size of ``lookup`` and join ``df`` to it; see ``Lookup.join_to``."""
    return Lookup.of(lookup).join_to(df, on, how)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the approximate in-memory size of ``df``."""
    row_size = lit(_FIELD_OVERHEAD_BYTES * len(df.columns)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size += coalesce(octet_length(quoted(field.name)), lit(0))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            row_size += coalesce(octet_length(to_json(quoted(field.name))), lit(0))
    return coalesce(F.sum(row_size), lit(0))


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that would fill more than half an average shuffle partition.

    The number of hot keys is at most twice the partition count, so the result is safe to broadcast.
    """
    key_counts = df.groupBy(xxhash64(*on).alias(_HOT_KEY)).count()
    rows_per_salt = key_counts.agg(F.sum("count")).scalar() / (
        2 * _get_shuffle_partitions(df)
    )
    num_salts = least(ceil(col("count") / rows_per_salt), "count")
    return checkpoint_df(
        key_counts.select(_HOT_KEY, num_salts.alias(_SALTS)).filter(col(_SALTS) > 1)
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **sum_columns: str
) -> DataFrame:
    """Add one column per keyword argument, summing the given column over all rows with the same non-null keys.

    Unlike a window function, this keeps a large group distributed across tasks.
    """
    salted = df.withColumn(_SALT, _row_salt(df, _get_shuffle_partitions(df)))
    subtotals = salted.groupBy(*keys, _SALT).agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    totals = subtotals.withColumns(
        {name: F.sum(name).over(Window.partitionBy(*keys)) for name in sum_columns}
    )
    return salted.join(totals, [*keys, _SALT]).drop(_SALT)


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, hot_keys: DataFrame
) -> DataFrame:
    """Join with ``hot_keys`` salted, replicating the lookup rows for those keys only."""
    num_salts = coalesce(_SALTS, lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(hot_keys), xxhash64(*on) == col(_HOT_KEY), "left"
        )
        return with_salt_counts.withColumn(_SALT, salt).drop(_HOT_KEY, _SALTS)

    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1))).hint(
        "merge"
    )
    return (
        add_salt(df, _row_salt(df, num_salts))
        .join(replicated_lookup, [*on, _SALT], how)
        .drop(_SALT)
    )


def _row_salt(df: DataFrame, num_salts: Column | int) -> Column:
    """Derive a deterministic salt from the row's content, so task retries send each row to the same partition."""
    hashable_columns = (
        quoted(name) for name, dtype in df.dtypes if "map<" not in dtype
    )
    return pmod(xxhash64(*hashable_columns), lit(num_salts))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
