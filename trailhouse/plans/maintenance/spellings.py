"""Repair an events table in which a property is split across columns whose keys differ only by case."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    get,
    inline,
    lit,
    size,
    struct,
)
from pyspark.sql.types import StructType

from trailhouse import schemas
from trailhouse.functions.expressions import quoted
from trailhouse.plans.analytics.properties import property_values
from trailhouse.session import run_concurrently
from trailhouse.sources.frames import create_local_df
from trailhouse.sources.warehouse import Warehouse

MERGE_LOAD_ID = "merged-spellings"
CONFLICTS_TABLE = "property_conflicts"

_DISCARDED_VALUE_SCHEMA = schemas.build_schema(
    property=schemas.TEXT, spelling=schemas.TEXT, value=schemas.TEXT
)
_CONFLICTS_SCHEMA = StructType([*schemas.EVENTS, *_DISCARDED_VALUE_SCHEMA])
_MERGE_CANDIDATES_TYPE = "array<struct<property: string, offers: array<struct<spelling: string, value: string>>>>"


def merge_case_variants(events: DataFrame, target: Warehouse) -> DataFrame:
    """Write events to a new warehouse with one column per property, and return merge statistics for each.

    Keys that differ only by ASCII case are merged. Variants are ranked by value count: the most populated one
    becomes the canonical name, and each row takes its first non-null value in rank order. Discarded values that
    differ from the selected one are written to ``property_conflicts``. Idempotent, even after an interrupted run.
    """
    if set(target.events.load_ids()) - {MERGE_LOAD_ID}:
        raise FileExistsError(f"{target.path} holds other events already.")
    columns = {
        key: col(quoted(name))
        for key, name in schemas.get_property_columns(events).items()
    }
    value_counts = dict(property_values(events).groupBy("property").count().collect())
    case_variants = defaultdict(list)
    for key in sorted(columns, key=lambda key: (-value_counts.get(key, 0), key)):
        case_variants[key.encode().lower()].append(key)

    def build_candidates(keys: list[str]) -> Column:
        values = array(
            *(
                struct(lit(key).alias("spelling"), columns[key].alias("value"))
                for key in keys
            )
        )
        return struct(
            lit(keys[0]),
            F.filter(values, lambda candidate: candidate["value"].isNotNull()),
        )

    merged_columns = (
        coalesce(*map(columns.get, keys)).alias(
            f"_{index}", metadata={schemas.ORIGINAL_KEY_METADATA: keys[0]}
        )
        for index, keys in enumerate(case_variants.values())
    )
    candidates = array(
        *(build_candidates(keys) for keys in case_variants.values() if len(keys) > 1)
    ).cast(_MERGE_CANDIDATES_TYPE)
    selected = get("offers", 0)
    candidates_df = events.select(*schemas.EVENTS.names, inline(candidates)).withColumn(
        "losers",
        F.filter("offers", lambda candidate: candidate["value"] != selected["value"]),
    )
    conflicts_df = candidates_df.select(
        *schemas.EVENTS.names, "property", inline("losers")
    )
    run_concurrently(
        target.spark,
        lambda: target.events.append_columns(
            events.select(*schemas.EVENTS.names, *merged_columns), MERGE_LOAD_ID
        ),
        lambda: target.derived_table(
            CONFLICTS_TABLE, _CONFLICTS_SCHEMA, "event_time"
        ).append(conflicts_df, MERGE_LOAD_ID),
    )

    variant_counts = [(keys[0], len(keys)) for keys in case_variants.values()]
    value_stats = property_values(target.events.read()).groupBy("property")
    value_stats = value_stats.agg(
        count("*").alias("filled"),
        count_distinct("property_value").alias("distinct_values"),
    )
    merge_stats = candidates_df.groupBy("property").agg(
        count_if(selected["spelling"] != col("property")).alias("moved"),
        count_if(size("losers") > 0).alias("conflicts"),
    )
    report = create_local_df(
        target.spark, variant_counts, "property string, spellings int"
    )
    return (
        report.join(value_stats, "property", "left")
        .join(merge_stats, "property", "left")
        .fillna(0)
    )
