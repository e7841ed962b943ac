"""Convert a browser activity log into the /track and /identify calls the browsers would have sent.

A client-side tracker stores the current ids in cookies and processes one action at a time. This job
resolves the effective ids for the whole log in one batch by forward-filling from each browser's earlier rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    create_map,
    explode,
    lit,
    lower,
    map_concat,
    map_filter,
    map_from_entries,
    map_keys,
    pmod,
    row_number,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from trailhouse import schemas
from trailhouse.functions.expressions import (
    literal_map,
    null_if_empty,
    with_columns_evaluated_once,
)
from trailhouse.functions.json_text import (
    STRING_MAP_TYPE,
    parse_object,
    string_map,
    drop_map_keys,
)
from trailhouse.functions.times import format_iso_time
from trailhouse.functions.web import cookie_value, page_host, page_path
from trailhouse.operators.joins import lookup_join
from trailhouse.operators.ordering import Ordering
from trailhouse.plans.ingest.collect import IDENTIFY_ROUTE, TRACK_ROUTE
from trailhouse.session import checkpoint_df, checkpoint_with_metrics, run_concurrently
from trailhouse.sources.batch_log import BatchLog
from trailhouse.sources.loads import content_load_id

USER_COOKIE = "userId"
SESSION_COOKIE = "sessionId"

# If a custom event uses any of these property names, the entire event is rejected.
RESERVED_KEYS = (
    "event_type",
    "properties",
    "user_id",
    "session_id",
    "path",
    "client_event_time",
)

# Maps each automatically tracked action to its event type.
AUTOMATIC_EVENTS = {
    "load": schemas.PAGEVIEW,
    "popstate": schemas.PAGEVIEW,
    "hashchange": schemas.PAGEVIEW,
    "submit": schemas.FORM_SUBMITTED,
    "focus": schemas.FORM_FOCUSED,
    "blur": schemas.FORM_BLURRED,
}

# Generated ids have up to nine base-36 digits.
GENERATED_ID_SPACE = 36**9

# The request schema plus the source of each id: "cookie", "identify" or "minted" (generated).
CALLS_SCHEMA = StructType(
    [
        *schemas.REQUESTS,
        *schemas.build_schema(user_source=schemas.TEXT, session_source=schemas.TEXT),
    ]
)
REJECTED_ACTIVITY_SCHEMA = StructType(
    [
        *schemas.ACTIVITY,
        *schemas.build_schema(reason=schemas.TEXT, reserved_keys=schemas.TEXT),
    ]
)


class Capture:
    """Capture job that writes collector requests to ``calls`` and quarantines rejected rows in ``refused``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.calls = BatchLog(spark, f"{path}/calls", CALLS_SCHEMA)
        self.refused = BatchLog(
            spark, f"{path}/quarantine/activity", REJECTED_ACTIVITY_SCHEMA
        )

    def run(self, activity: DataFrame, load_id: str | None = None) -> str:
        """Process an activity log idempotently and return its load id."""
        load_id = load_id or content_load_id(activity)
        run_concurrently(
            activity.sparkSession,
            partial(self.calls.append, build_capture_requests(activity), load_id),
            partial(self.refused.append, get_rejected_activity(activity), load_id),
        )
        return load_id


def build_capture_requests(activity: DataFrame) -> DataFrame:
    """Build a POST request with a flat JSON body for each tracked action that is not rejected."""
    is_identify = col("action") == "identify"
    tracked = with_visitor_ids(activity).filter(
        col("action").isin(*AUTOMATIC_EVENTS, "track", "identify")
    )
    accepted = with_page_context(with_properties(tracked).filter(~has_reserved_key()))
    return accepted.select(
        col("seq").alias("request_id"),
        col("client_time").alias("received_at"),
        lit("POST").alias("method"),
        when(is_identify, IDENTIFY_ROUTE).otherwise(TRACK_ROUTE).alias("route"),
        to_json(when(is_identify, _identify_body()).otherwise(_track_body())).alias(
            "body"
        ),
        lit(None).cast("string").alias("source_ip"),
        concat(substring_index("url", "://", 1), lit("://"), "host").alias("origin"),
        when(is_identify, col("prev_user_source"))
        .otherwise(col("user_source"))
        .alias("user_source"),
        "session_source",
    )


def get_rejected_activity(activity: DataFrame) -> DataFrame:
    """Return the original rows of custom events that use reserved property names, with the offending keys."""
    rejected = with_properties(activity.filter(col("action") == "track")).filter(
        has_reserved_key()
    )
    offending_keys = array_intersect(
        lit(sorted(RESERVED_KEYS)), map_keys("property_values")
    )
    return rejected.select(
        *schemas.ACTIVITY.names,
        lit("reserved_property").alias("reason"),
        array_join(offending_keys, ",").alias("reserved_keys"),
    )


def with_visitor_ids(activity: DataFrame) -> DataFrame:
    """Add ``user_id``, ``session_id`` and ``prev_user_id``, each with a ``*_source`` column.

    A page load sets the ids from its cookies, and an identify call sets a new user id. Until then, the
    browser uses generated ids. ``prev_user_id`` is the user id in effect before the current row.
    """

    def tag_with_source(value: Column, source: str) -> Column:
        return when(
            value.isNotNull(), struct(value.alias("id"), lit(source).alias("source"))
        )

    cookies = when(col("action") == "load", col("cookie"))
    signed_in_id = when(col("action") == "identify", null_if_empty(col("new_user_id")))
    df = activity.withColumns(
        {
            "own_user": coalesce(
                tag_with_source(cookie_value(cookies, USER_COOKIE), "cookie"),
                tag_with_source(signed_in_id, "identify"),
            ),
            "own_session": tag_with_source(
                cookie_value(cookies, SESSION_COOKIE), "cookie"
            ),
        }
    )
    df = Ordering.by_time(["browser_id"], "client_time", "seq").with_earlier_values(
        df, earlier_user=col("own_user"), earlier_session=col("own_session")
    )

    df = _with_rehash_attempts(df, activity)
    numeric_ids = (
        _generate_numeric_id(lit(parity), col("_attempts")[parity]) for parity in (0, 1)
    )
    generated_user, generated_session = (
        tag_with_source(lower(conv(n.cast("string"), 10, 36)), "minted")
        for n in numeric_ids
    )
    effective_ids = {
        "prev_user": coalesce("earlier_user", generated_user),
        "user": coalesce("own_user", "earlier_user", generated_user),
        "session": coalesce("own_session", "earlier_session", generated_session),
    }
    id_columns = (
        value[field].alias(f"{name}_{field}")
        for name, value in effective_ids.items()
        for field in ("id", "source")
    )
    return df.select(*activity.columns, *id_columns)


def with_page_context(activity: DataFrame) -> DataFrame:
    """Add ``client_event_time`` as an ISO 8601 string, plus the page's ``host`` and ``path``."""
    url = col("url")
    return activity.withColumns(
        {
            "client_event_time": format_iso_time("client_time"),
            "host": page_host(url),
            "path": page_path(url),
        }
    )


def with_properties(activity: DataFrame) -> DataFrame:
    """Add ``property_values``, a string map of custom event properties that is empty for other rows."""
    parsed = when(col("action") == "track", parse_object(col("properties")))
    return with_columns_evaluated_once(
        activity, property_values=coalesce(parsed, create_map().cast(STRING_MAP_TYPE))
    )


def has_reserved_key() -> Column:
    """Check whether ``property_values`` (added by ``with_properties``) contains a reserved key."""
    return arrays_overlap(map_keys("property_values"), lit(list(RESERVED_KEYS)))


def automatic_event_type() -> Column:
    """Return the event type for a page or form action, or null for other actions."""
    return literal_map(AUTOMATIC_EVENTS)[col("action")]


def _generate_numeric_id(parity: Column, attempt: Column) -> Column:
    """Hash ``browser_id`` into an id that is deterministic across reruns. User ids are even; session ids are odd."""
    return (
        pmod(xxhash64("browser_id", parity, attempt), lit(GENERATED_ID_SPACE // 2)) * 2
        + parity
    )


def _with_rehash_attempts(df: DataFrame, activity: DataFrame) -> DataFrame:
    """Add ``_attempts``, mapping parity to the rehash count needed for a unique id, or null if never rehashed.

    On a hash collision, the browser with the fewest attempts keeps the id. Ties go to the smallest ``browser_id``.
    """
    parity = col("parity")
    attempt = col("attempt")
    browsers = activity.select("browser_id").distinct()
    initial_attempts = browsers.select(
        "*",
        explode(lit([0, 1])).alias("parity"),
        lit(None).cast("int").alias("attempt"),
    )
    id_window = Window.partitionBy(_generate_numeric_id(parity, attempt)).orderBy(
        attempt, "browser_id"
    )
    candidates, rehashed = initial_attempts, None
    while True:
        collisions = candidates.withColumn(
            "place", row_number().over(id_window)
        ).filter(col("place") > 1)
        collisions = collisions.select(
            "browser_id", parity, (zeroifnull(attempt) + 1).alias("attempt")
        )
        collisions, metrics = checkpoint_with_metrics(collisions, clashes=count("*"))
        if not metrics["clashes"]:
            break
        rehashed = collisions if rehashed is None else rehashed.union(collisions)
        rehashed = checkpoint_df(
            rehashed.groupBy("browser_id", parity).agg(F.max(attempt).alias("attempt"))
        )
        candidates = lookup_join(
            initial_attempts.drop("attempt"), rehashed, ["browser_id", "parity"]
        )
    if rehashed is None:
        return df.withColumn("_attempts", lit(None).cast("map<int, int>"))
    attempts_by_parity = map_from_entries(collect_list(struct(parity, attempt))).alias(
        "_attempts"
    )
    return lookup_join(
        df, rehashed.groupBy("browser_id").agg(attempts_by_parity), ["browser_id"]
    )


def _track_body() -> Column:
    """Build the /track body: standard fields, then properties, which can override host, user_agent and referrer."""
    properties = col("property_values")
    is_pageview = automatic_event_type() == schemas.PAGEVIEW
    standard_fields = string_map(
        event_type=coalesce(automatic_event_type(), "event_type"),
        user_id=col("user_id"),
        user_agent=coalesce(properties["user_agent"], "user_agent"),
        session_id=col("session_id"),
        client_event_time=col("client_event_time"),
        path=col("path"),
        host=coalesce(properties["host"], "host"),
    )
    referrer = string_map(
        referrer=when(is_pageview, col("referrer")).otherwise(properties["referrer"])
    )
    return map_concat(
        standard_fields,
        map_filter(referrer, lambda _, value: value.isNotNull()),
        drop_map_keys(properties, ("host", "user_agent", "referrer")),
    )


def _identify_body() -> Column:
    keys = (
        "prev_user_id",
        "new_user_id",
        "session_id",
        "client_event_time",
        "path",
        "host",
    )
    return string_map(**{key: col(key) for key in keys})
