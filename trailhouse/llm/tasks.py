"""Helpers for running this package's Arrow functions in Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

import trailhouse
from trailhouse.functions.expressions import quoted
from trailhouse.session import new_staging_dir
from trailhouse.sources.files import Location

# Intermediate arrays use tens of bytes per byte of text, so Spark's default batches are far too large.
BATCH_BYTES = 2 * 2**20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_app_ids: set[str] = set()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext.applicationId not in _prepared_app_ids:
            archive = (
                Location(spark, new_staging_dir(spark, "library"))
                / "trailhouse-tasks.zip"
            )
            archive.write_bytes(_zip_library())
            spark.sparkContext.addPyFile(archive.qualified())
            _prepared_app_ids.add(spark.sparkContext.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence[Any]], schema: str
) -> DataFrame:
    """Map each size-limited Arrow batch of ``df`` to the columns of ``schema``.

    The output columns must have equal length, which may differ from that of the input batch.
    """
    return _map_in_arrow(df, func, StructType.fromDDL(schema))


def with_batch_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Sequence[Any]],
    schema: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols`` followed by the columns of ``schema``, which ``func`` computes from batches of ``source``.

    A computed column replaces a passthrough column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    keep_cols = [
        name for name in keep_cols if name.lower() not in computed_schema.names
    ]
    input_df = df.select(
        source.alias("source"),
        *(col(quoted(name)).alias(f"_{i}") for i, name in enumerate(keep_cols)),
    )
    output_schema = StructType([*input_df.schema.fields[1:], *computed_schema.fields])
    output_df = _map_in_arrow(
        input_df,
        lambda batch: [*batch.columns[1:], *func(batch["source"])],
        output_schema,
    )
    return output_df.toDF(*keep_cols, *computed_schema.names)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group of ``df`` as an Arrow table. The grouping keys must keep every group small."""

    def apply_to_group(group: pa.Table) -> pa.Table:
        return func(group)

    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(apply_to_group, schema)


def _map_in_arrow(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence[Any]], schema: StructType
) -> DataFrame:
    names = schema.names

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(list(func(batch)), names=names)

    prepare_workers(df.sparkSession)
    return df.mapInArrow(apply_to_batches, schema)


def _zip_library() -> bytes:
    package_dir = Path(trailhouse.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
