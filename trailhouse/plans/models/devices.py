"""Probabilistic cross-device matching for ids that never signed in.

A device is an id that is never the target of an identify. Each unlinked device is scored against every device that
shares an IP address with it, using pairwise features, and is linked to its best match if the score is high enough.
Devices at an address are grouped into blocks by user agent, most visited site section or most active time of day;
sharing a smaller block is stronger evidence. Devices that did sign in are compared the same way and provide the
training labels.

The number of pairs is quadratic in the devices per address, so offices and mobile carriers produce too many to
materialize as rows. Spark partitions the devices into tiles of bounded size, and each task compares a tile's devices
as arrays. It emits only the best match per device, or the aggregates needed for training.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    array_position,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from trailhouse.functions.expressions import null_if_empty
from trailhouse.functions.times import DAY, to_micros, time_bucket_index
from trailhouse.functions.web import browser_name, is_bot_user_agent, device_kind
from trailhouse.operators.components import connected_components
from trailhouse.operators.joins import lookup_join, with_group_totals
from trailhouse.operators.ranking import top_n_per_group
from trailhouse.plans.identity.links import filter_id_changes
from trailhouse.plans.identity.persons import resolve_persons
from trailhouse.plans.models.classifier import (
    Classifier,
    fit_weights,
    report_metrics,
    evaluate_scores,
)
from trailhouse.plans.models.device_tiles import (
    TRAITS,
    best_matches,
    examples,
    score_levels,
    training_sums,
)
from trailhouse.session import SHUFFLE_PARTITIONS, cached, checkpoint_df

# Bin counts for the device profile histograms: time of day and hashed site section.
DAY_PARTS = 8
SECTION_BUCKETS = 16

# Approximate number of devices on each side of a tile. A tile covers part of one address or many small addresses.
DEVICES_PER_TILE = 4096

# Addresses with at most this many devices are small enough to enumerate the pairs that also share another address.
SMALL_CROWD = 32

# Maximum number of labeled pairs to train on as rows. Above this, training uses per-tile aggregates.
PAIRS_AS_ROWS = 20_000

# One in this many known persons is held out from training for evaluation.
HOLDOUT_MODULUS = 5

# Feature names and their values for a certain match; 0 means no evidence. The model falls back on
# these values when few devices have signed in.
CERTAIN_MATCH_FEATURES = {
    "address_privacy": 1.0,
    "block_privacy": 1.0,
    "log_shared_addresses": 0.0,
    "same_agent": 0.0,
    "same_browser": 0.0,
    "same_kind": 0.0,
    "similar_hours": 1.0,
    "similar_sections": 1.0,
    "nearness_in_time": 0.0,
}

_HISTOGRAM_BINS = {"hours": DAY_PARTS, "sections": SECTION_BUCKETS}
_DEVICE_ADDRESS_KEYS = ["user_id", "ip_address"]
_PAIR_KEYS = ["user_id", "matched_user_id"]
_TILE_KEYS = ["_addresses", "_row", "_column"]
_FEATURES_SCHEMA = ", ".join(f"{name} double" for name in CERTAIN_MATCH_FEATURES)
_MATCHES_SCHEMA = f"user_id string, crowd long, matched_user_id string, matched_person_id string, shared_addresses long, {_FEATURES_SCHEMA}"


def match_unlinked_devices(
    events: DataFrame, identifies: DataFrame, output: str, min_score: float = 0.5
) -> DataFrame:
    """Return the best match, with its score and evidence, for each unlinked id that shares an IP address.

    If the score is above ``min_score``, ``proposed_person_id`` is the smallest id in the connected component
    of matched devices and their known persons; otherwise it is null. The model is saved to ``output/model``,
    and its holdout metrics to ``output/quality.json``.
    """
    known_ids = checkpoint_df(_resolve_known_ids(identifies))
    browsing_events = events.filter(col("user_id") != "").select(
        "user_id", "event_time", "ip_address", "user_agent", "host", "path"
    )
    device_addresses = _with_shared_address_info(
        _build_device_address_features(
            _find_shared_address_devices(browsing_events, known_ids), browsing_events
        )
    )
    labeled = device_addresses.filter(isnotnull("person_id"))
    unlinked = device_addresses.filter(isnull("person_id"))
    model, weights = _train_match_model(labeled, output)
    scored = model.score(
        _apply_tile_step(
            _replicate_to_tiles(unlinked, device_addresses),
            best_matches,
            weights,
            _MATCHES_SCHEMA,
        ),
        "match_score",
    ).select(
        "user_id",
        "matched_user_id",
        "match_score",
        "shared_addresses",
        col("crowd").alias("devices_at_address"),
        col("same_agent").cast("boolean"),
        coalesce("matched_person_id", "matched_user_id").alias("anchor"),
    )
    top_matches = checkpoint_df(
        top_n_per_group(
            scored,
            ["user_id"],
            [desc("match_score"), asc("matched_user_id")],
            1,
            "place",
        )
    )
    is_match = col("match_score") > min_score
    components = connected_components(
        top_matches.filter(is_match).select("user_id", "anchor")
    )
    proposals = components.select(
        col("node").alias("user_id"), col("component").alias("proposed_person_id")
    )
    return top_matches.drop("anchor", "place").join(proposals, "user_id", "left")


def _train_match_model(
    labeled: DataFrame, output: str
) -> tuple[Classifier, np.ndarray]:
    """Train, save and evaluate the model on labeled device pairs that share an address; return it and its weights."""
    is_holdout = pmod(xxhash64("person_id"), lit(HOLDOUT_MODULUS)) == 0
    features = list(CERTAIN_MATCH_FEATURES)
    device_count = col("count")
    [pair_count] = (
        labeled.groupBy("ip_address")
        .count()
        .agg(F.sum(device_count * (device_count - 1)))
        .first()
    )
    with cached(_replicate_to_tiles(labeled.filter(~is_holdout), labeled)) as tiles:
        if (pair_count or 0) <= PAIRS_AS_ROWS:
            training_pairs = _apply_tile_step(
                tiles, examples, None, f"same_person boolean, {_FEATURES_SCHEMA}"
            )
            model = Classifier.fit(
                training_pairs, features, "same_person", CERTAIN_MATCH_FEATURES
            )
            weights = model.weights()
        else:
            compute_sums = partial(
                _apply_tile_step, tiles, training_sums, schema="cell long, total double"
            )
            weights = fit_weights(compute_sums, features, CERTAIN_MATCH_FEATURES)
            model = Classifier.of_weights(features, weights)
    model.save(f"{output}/model")
    score_levels_schema = "same_person boolean, level long, pairs long, total double"
    holdout_scores = (
        _apply_tile_step(
            _replicate_to_tiles(labeled.filter(is_holdout), labeled),
            score_levels,
            weights,
            score_levels_schema,
        )
        .groupBy("same_person", "level")
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum("total") / F.sum("pairs")).alias("match_score"),
        )
    )
    with cached(holdout_scores):
        report_metrics(
            labeled.sparkSession,
            output,
            evaluate_scores(holdout_scores, "same_person", "match_score", "pairs"),
        )
    return model, weights


def _resolve_known_ids(identifies: DataFrame) -> DataFrame:
    """Map each linked id to its person and flag the ids that are accounts rather than devices."""
    changes = filter_id_changes(identifies)
    accounts = changes.select(
        col("new_user_id").alias("user_id"), lit(True).alias("is_account")
    ).distinct()
    return (
        resolve_persons(changes)
        .select("user_id", "person_id")
        .join(accounts, "user_id", "left")
    )


def _find_shared_address_devices(events: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return one row per device and shared address, with ``person_id`` if known and the device count as ``crowd``."""
    user_addresses = (
        events.filter(col("ip_address") != "")
        .groupBy("user_id", "ip_address")
        .agg(F.max("user_agent").alias("user_agent"), lit(1).alias("devices"))
        .filter(~is_bot_user_agent(col("user_agent")))
    )
    device_addresses = checkpoint_df(
        lookup_join(user_addresses, known_ids, ["user_id"]).filter(
            col("is_account").isNull()
        )
    )
    shared = with_group_totals(
        device_addresses, ["ip_address"], crowd="devices"
    ).filter(col("crowd") > 1)
    return checkpoint_df(shared.select("user_id", "person_id", "ip_address", "crowd"))


def _build_device_address_features(
    device_addresses: DataFrame, events: DataFrame
) -> DataFrame:
    """Add each device's profile and traits, and the number of devices at the address that share each trait."""
    profiles = _build_device_profiles(
        lookup_join(
            events,
            device_addresses.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )
    )
    hour, section = (
        array_position(name, array_max(name)).cast("string") for name in _HISTOGRAM_BINS
    )
    top_bins = {
        "hour": hour,
        "section": section,
        "hour_and_section": concat_ws(" ", hour, section),
    }
    enriched = lookup_join(
        device_addresses, profiles.withColumns(top_bins), ["user_id"]
    )
    traits = enriched.unpivot(
        _DEVICE_ADDRESS_KEYS, list(TRAITS), "trait", "value"
    ).withColumn("devices", lit(1))
    blocks = with_group_totals(traits, ["ip_address", "trait", "value"], size="devices")
    block_sizes = (
        F.max(when(col("trait") == name, col("size"))).alias(f"with_{name}")
        for name in TRAITS
    )
    return checkpoint_df(
        enriched.join(
            blocks.groupBy(*_DEVICE_ADDRESS_KEYS).agg(*block_sizes),
            _DEVICE_ADDRESS_KEYS,
        )
    )


def _with_shared_address_info(seats: DataFrame) -> DataFrame:
    """Add the columns needed to count a device pair's shared addresses within a tile.

    ``seats`` has one row per device and address. ``companions`` holds the count for pairs that share a small address
    and at least one other. Any other pair can only overlap further at large addresses, listed in ``other_crowds``.
    """
    device_addresses = seats.select(
        *_DEVICE_ADDRESS_KEYS, "crowd", lit(1).alias("seats")
    )
    multi_address_devices = checkpoint_df(
        with_group_totals(device_addresses, ["user_id"], addresses="seats").filter(
            col("addresses") > 1
        )
    )
    is_small = col("crowd") <= SMALL_CROWD
    large_address_devices = multi_address_devices.filter(~is_small).select(
        *_DEVICE_ADDRESS_KEYS
    )
    address_list = collect_list("ip_address").over(Window.partitionBy("user_id"))
    other_large_addresses = large_address_devices.withColumn(
        "other_crowds", array_except(address_list, array("ip_address"))
    )
    colocated_devices = _find_colocated_devices(
        multi_address_devices.filter(is_small).select(
            *_DEVICE_ADDRESS_KEYS, "addresses"
        ),
        large_address_devices,
    )
    return checkpoint_df(
        seats.join(other_large_addresses, _DEVICE_ADDRESS_KEYS, "left").join(
            colocated_devices, _DEVICE_ADDRESS_KEYS, "left"
        )
    )


def _find_colocated_devices(
    small_address_devices: DataFrame, large_address_devices: DataFrame
) -> DataFrame:
    """For each device and address, list the devices there that share multiple addresses with it, at least one small."""
    candidates = small_address_devices.toDF(
        "matched_user_id", "ip_address", "matched_addresses"
    )
    # Expand each pair from the device with fewer addresses, since a placeholder id appears at almost every address.
    has_fewer_addresses = struct("addresses", "user_id") < struct(
        "matched_addresses", "matched_user_id"
    )
    small_address_pairs = (
        small_address_devices.join(candidates, "ip_address")
        .filter(has_fewer_addresses)
        .select(*_PAIR_KEYS, "ip_address")
    )
    join_keys = ["matched_user_id", "ip_address"]
    candidate_addresses = (
        small_address_pairs.select(*_PAIR_KEYS)
        .distinct()
        .join(large_address_devices, "user_id")
    )
    pair_addresses = small_address_pairs.unionByName(
        candidate_addresses.join(
            large_address_devices.toDF(*join_keys), join_keys, "left_semi"
        )
    )
    symmetric_pairs = (
        struct(col(left_key).alias("user_id"), col(right_key).alias("matched_user_id"))
        for left_key, right_key in (_PAIR_KEYS, reversed(_PAIR_KEYS))
    )
    return (
        pair_addresses.withColumn(
            "shared_addresses", count("*").over(Window.partitionBy(*_PAIR_KEYS))
        )
        .filter(col("shared_addresses") > 1)
        .select(inline(array(*symmetric_pairs)), "ip_address", "shared_addresses")
        .groupBy(*_DEVICE_ADDRESS_KEYS)
        .agg(
            collect_list(struct("matched_user_id", "shared_addresses")).alias(
                "companions"
            )
        )
    )


def _replicate_to_tiles(seats: DataFrame, candidates: DataFrame) -> DataFrame:
    """Replicate both sides so each row of ``seats`` shares exactly one tile with each candidate at its address."""
    num_bands = F.ceil(col("crowd") / DEVICES_PER_TILE)
    address_hash = xxhash64("ip_address")
    num_buckets = max(1, ceil(candidates.count() / DEVICES_PER_TILE))
    address_bucket = (
        when(num_bands > 1, address_hash)
        .otherwise(pmod(address_hash, lit(num_buckets)))
        .alias("_addresses")
    )
    device_band = pmod(xxhash64("user_id"), num_bands)
    all_bands = explode(sequence(lit(0), num_bands - 1))
    row_side = seats.select(
        "*",
        lit(False).alias("is_other"),
        address_bucket,
        device_band.alias("_row"),
        all_bands.alias("_column"),
    )
    column_side = candidates.select(
        "*",
        lit(True).alias("is_other"),
        address_bucket,
        all_bands.alias("_row"),
        device_band.alias("_column"),
    )
    # Repartition explicitly: few rows produce many pairs, so sizing by input would put all tiles in one task.
    return row_side.unionByName(column_side).repartition(
        int(seats.sparkSession.conf.get(SHUFFLE_PARTITIONS)), *_TILE_KEYS
    )


def _apply_tile_step(
    tiles: DataFrame,
    step: Callable[..., pa.Table],
    weights: np.ndarray | None,
    schema: str,
) -> DataFrame:
    """Apply a ``device_tiles`` function to each tile as a grouped Arrow UDF."""
    features = list(CERTAIN_MATCH_FEATURES)
    return tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: step(tile, features, weights), schema
    )


def _build_device_profiles(events: DataFrame) -> DataFrame:
    def histogram(bucket_col: str, num_buckets: int) -> Column:
        return array(
            *(
                avg((col(bucket_col) == index).cast("int"))
                for index in range(num_buckets)
            )
        )

    section_hash = xxhash64("host", substring_index("path", "/", 3))
    bucketed = events.withColumns(
        {
            "_part": pmod(
                time_bucket_index("event_time", DAY / DAY_PARTS), lit(DAY_PARTS)
            ),
            "_section": pmod(section_hash, lit(SECTION_BUCKETS)),
        }
    )
    profiles = bucketed.groupBy("user_id").agg(
        (unix_micros(F.min("event_time")) / to_micros(DAY)).alias("first_day"),
        F.max(null_if_empty(col("user_agent"))).alias("agent"),
        histogram("_part", DAY_PARTS).alias("hours"),
        histogram("_section", SECTION_BUCKETS).alias("sections"),
    )
    return profiles.withColumns(
        {"browser": browser_name(col("agent")), "kind": device_kind(col("agent"))}
    )
