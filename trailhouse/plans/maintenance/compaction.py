"""Compact the small files written by loads into fewer, sorted files per day partition."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lag, pmod, xxhash64

from trailhouse.functions.expressions import literal_map
from trailhouse.sources.day_table import EVENT_DAY, DayPartitionedTable, distinct_days
from trailhouse.sources.files import VersionedJsonFile

TARGET_FILE_BYTES = 128 * 2**20


@dataclass(frozen=True)
class DayFiles:
    """File statistics for one day partition. ``signature`` changes whenever a file is added or removed."""

    count: int
    size: int
    signature: int

    def needed(self, target_file_bytes: int) -> int:
        """Return the number of files needed at the target size, capped at the current file count."""
        return min(self.count, ceil(self.size / target_file_bytes))


def compact(
    table: DayPartitionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[date, tuple[int, int]]:
    """Rewrite partitions with too many files or an unsorted file, and return file counts before and after.

    The signatures of compact partitions are persisted, so later runs scan only partitions that have changed.
    """
    state_file = VersionedJsonFile(table.location / "_compacted")
    signatures = state_file.read() or {}
    stats_before = summarize_files_by_day(table)
    changed = {
        day: stats
        for day, stats in stats_before.items()
        if signatures.get(day.isoformat()) != stats.signature
    }
    fragmented_days = {
        day
        for day, stats in changed.items()
        if stats.count > stats.needed(target_file_bytes)
    }
    days_to_compact = fragmented_days | _find_unsorted_days(
        table, changed.keys() - fragmented_days
    )

    stats_after = stats_before
    if days_to_compact:
        file_counts = {
            day: stats_before[day].needed(target_file_bytes)
            for day in sorted(days_to_compact)
        }
        table.replace_days(
            _repartition_by_output_file(table, file_counts),
            days_to_compact,
            rebalance=False,
        )
        stats_after = summarize_files_by_day(table)
    if changed:
        state_file.write(
            {day.isoformat(): stats.signature for day, stats in stats_after.items()}
        )
    return {
        day: (stats_before[day].count, stats_after[day].count) for day in stats_before
    }


def summarize_files_by_day(table: DayPartitionedTable) -> dict[date, DayFiles]:
    """Aggregate the file listing by day in Spark, without opening any files."""
    stats_df = (
        table.data_files()
        .groupBy(EVENT_DAY)
        .agg(F.count("*"), F.sum("length"), bit_xor(xxhash64("path")))
    )
    return {day: DayFiles(*stats) for day, *stats in stats_df.collect()}


def _find_unsorted_days(
    table: DayPartitionedTable, days: Collection[date]
) -> set[date]:
    if not days:
        return set()
    df = table.read_stored(days).select(
        EVENT_DAY, table.time_column, "_metadata.file_path", "_metadata.row_index"
    )
    previous_time = lag(table.time_column).over(
        Window.partitionBy("file_path").orderBy("row_index")
    )
    flagged = df.withColumn("is_out_of_order", col(table.time_column) < previous_time)
    return set(distinct_days(flagged.filter("is_out_of_order")))


def _repartition_by_output_file(
    table: DayPartitionedTable, file_counts: Mapping[date, int]
) -> DataFrame:
    """Hash-partition each day's rows by timestamp so that traffic spikes do not skew output file sizes."""
    day = col(EVENT_DAY)
    offsets = dict(zip(file_counts, accumulate(file_counts.values(), initial=0)))
    partition_id = literal_map(offsets)[day] + pmod(
        F.hash(table.time_column), literal_map(file_counts)[day]
    )
    return table.read_stored(file_counts).repartitionById(
        sum(file_counts.values()), partition_id
    )
