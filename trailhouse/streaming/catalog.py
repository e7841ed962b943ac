"""Registry of streaming jobs that can be run by name."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from trailhouse import schemas
from trailhouse.sources.warehouse import Warehouse
from trailhouse.streaming.checkouts import AbandonedCheckouts
from trailhouse.streaming.counters import (
    ActiveUsers,
    ErrorAlerts,
    EventCounts,
    IdentityMap,
    PropertyCatalog,
)
from trailhouse.streaming.ingest import (
    CollectorStream,
    LoaderStream,
    RecordDeduplicator,
)
from trailhouse.streaming.jobs import StreamJob
from trailhouse.streaming.pre_login import PreLoginEvents
from trailhouse.streaming.visits import UserVisits


class StreamJobSpec(NamedTuple):
    """A job's factory, the schemas of its input streams, and the function that merges those streams."""

    create: Callable[[SparkSession, str], StreamJob]
    inputs: Sequence[StructType]
    merge: Callable[..., DataFrame] = lambda stream: stream


STREAM_JOBS = {
    "collector": StreamJobSpec(CollectorStream, [schemas.REQUESTS]),
    "resend_filter": StreamJobSpec(RecordDeduplicator, [schemas.RECORDS]),
    "loader": StreamJobSpec(
        lambda spark, path: LoaderStream(Warehouse(spark, path)), [schemas.RECORDS]
    ),
    "property_catalog": StreamJobSpec(PropertyCatalog, [schemas.RECORDS]),
    "error_alerts": StreamJobSpec(ErrorAlerts, [schemas.GATEWAY_LOG]),
    "event_counts": StreamJobSpec(EventCounts, [schemas.EVENTS]),
    "active_users": StreamJobSpec(ActiveUsers, [schemas.EVENTS]),
    "user_visits": StreamJobSpec(UserVisits, [schemas.EVENTS]),
    "abandoned_checkouts": StreamJobSpec(AbandonedCheckouts, [schemas.EVENTS]),
    "identity_map": StreamJobSpec(IdentityMap, [schemas.IDENTIFIES]),
    "pre_login_events": StreamJobSpec(
        PreLoginEvents, [schemas.EVENTS, schemas.IDENTIFIES], PreLoginEvents.merged
    ),
}
