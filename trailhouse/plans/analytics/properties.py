"""Reports on the custom properties present in the events table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count_distinct,
    desc,
    explode,
    get,
    getbit,
    length,
    lit,
    posexplode,
    sequence,
    when,
)

from trailhouse.functions.expressions import quoted
from trailhouse.operators.ranking import top_n_per_group
from trailhouse.schemas import ensure_properties, get_property_columns
from trailhouse.session import checkpoint_df
from trailhouse.sources.frames import create_local_df

# A type is suggested if at least this percentage of a property's non-empty values match it.
TYPE_COVERAGE_PERCENT = 95

INTEGER_PATTERN = r"\A-?\d+\z"
DECIMAL_PATTERN = r"\A-?\d+\.\d+\z"


def profile_properties(events: DataFrame) -> DataFrame:
    """Profile each property column: non-null count, value statistics and a suggested data type."""
    value = col("property_value")

    def count_matching(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts = {
        "filled": F.sum("count"),
        "empty_values": count_matching(value == ""),
        "distinct_values": F.count("*"),
        "integers": count_matching(value.rlike(INTEGER_PATTERN)),
        "decimals": count_matching(value.rlike(DECIMAL_PATTERN)),
        "booleans": count_matching(value.isin("true", "false")),
    }
    profiles = (
        property_values(events)
        .groupBy("property", value)
        .count()
        .groupBy("property")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(length(value)).alias("max_length"),
        )
    )

    def meets_threshold(matches: Column) -> Column:
        return (matches > 0) & (
            100 * matches
            >= TYPE_COVERAGE_PERCENT * (col("filled") - col("empty_values"))
        )

    suggested_type = (
        when(meets_threshold(col("booleans")), "boolean")
        .when(meets_threshold(col("integers")), "integer")
        .when(meets_threshold(col("integers") + col("decimals")), "decimal")
        .otherwise("string")
    )
    names = create_local_df(
        events.sparkSession,
        [(key,) for key in get_property_columns(events)],
        "property string",
    )
    return (
        names.join(profiles, "property", "left")
        .fillna(0, list(counts))
        .withColumn("suggested_type", suggested_type)
    )


def top_property_values(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent values per event type and property, with each value's share of its group."""
    group_keys = ["event_type", "property"]
    counts = checkpoint_df(
        property_values(events, "event_type", "user_id")
        .groupBy(*group_keys, "property_value")
        .agg(F.count("*").alias("events"), count_distinct("user_id").alias("users"))
    )
    top = top_n_per_group(
        counts, group_keys, [desc("events"), asc("property_value")], limit, "value_rank"
    ).alias("top")
    totals = (
        counts.groupBy(*group_keys).agg(F.sum("events").alias("total")).alias("totals")
    )
    join_condition = [
        col(f"top.{name}").eqNullSafe(col(f"totals.{name}")) for name in group_keys
    ]
    return top.join(totals, join_condition).select(
        "top.event_type",
        "top.property",
        "value_rank",
        "property_value",
        "events",
        "users",
        (col("events") / col("total")).alias("share"),
    )


def segment_cube(
    events: DataFrame, dimensions: Sequence[str] = ("event_type", "host", "plan")
) -> DataFrame:
    """Count events and users for every subset of the dimensions.

    ``grouping_level`` is a bitmask of the rolled-up dimensions, with the first as the most significant bit.
    Spark's ``cube`` would shuffle every user once per grouping set. Instead, each user's few dimension
    combinations are colocated by repartitioning on user, then rolled up within the partition.
    """
    level = col("grouping_level")
    masked_dimensions = [
        when(getbit(level, lit(bit)) == 0, col(quoted(name))).alias(name)
        for bit, name in zip(reversed(range(len(dimensions))), dimensions)
    ]
    return (
        ensure_properties(events, *dimensions)
        .groupBy(*map(quoted, dimensions), col("user_id").alias("_user"))
        .agg(F.count("*").alias("_events"))
        .repartition("_user")
        .withColumn(
            "grouping_level", explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
        )
        .groupBy(level, *masked_dimensions, "_user")
        .agg(F.sum("_events").alias("_events"))
        .groupBy(level, *map(quoted, dimensions))
        .agg(F.sum("_events").alias("events"), F.count("_user").alias("users"))
    )


def property_values(events: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each event's non-null properties into ``property`` (the original key) and ``property_value`` rows."""
    columns_by_key = get_property_columns(events)
    values = array(*map(quoted, columns_by_key.values())).cast("array<string>")
    exploded = events.select(
        *id_cols, posexplode(values).alias("place", "property_value")
    ).dropna(subset="property_value")
    names = lit(list(columns_by_key)).cast("array<string>")
    return exploded.select(
        *id_cols, get(names, col("place")).alias("property"), "property_value"
    )
