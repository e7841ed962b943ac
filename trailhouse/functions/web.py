"""Column expressions for parsing cookies, URLs, referrers and user agents."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    substr,
    substring_index,
    translate,
    when,
)

from trailhouse.functions.expressions import null_if_empty

# Logged URLs contain characters, such as "{" and "|", that Spark's parse_url rejects.
_HTTP_URL_PATTERN = r"\Ahttps?://(?:[^/?#@]*+@)*+([^/?#]*)([^?#]*)"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def cookie_value(cookies: Column, name: str) -> Column:
    """Extract the value of the first cookie named exactly ``name``, or null if it is empty or missing."""
    return null_if_empty(
        regexp_extract(cookies, rf"(?:\A|;)\s*{re.escape(name)}=((?:[^;]*[^;\s])?)", 1)
    )


def page_host(url: Column) -> Column:
    """Extract the host of an HTTP(S) URL, including the port. Return null for other URLs."""
    return when(_is_http_url(url), regexp_extract(url, _HTTP_URL_PATTERN, 1))


def page_path(url: Column) -> Column:
    """Extract the path of an HTTP(S) URL without query or fragment ("/" if empty). Return null for other URLs."""
    path = regexp_extract(url, _HTTP_URL_PATTERN, 2)
    return when(_is_http_url(url), concat(lit("/"), substr(path, lit(2))))


def referring_site(referrer: Column) -> Column:
    """Extract the lowercased hostname after the first "://", without the port, or null if missing."""
    return ascii_lower(null_if_empty(regexp_extract(referrer, r"://([^/?#:]*)", 1)))


def browser_name(user_agent: Column) -> Column:
    """Extract the first product name from a user agent."""
    return substring_index(null_if_empty(user_agent), "/", 1)


def browser_major_version(user_agent: Column) -> Column:
    """Extract the digits immediately after the first "/" in a user agent, or null if there are none."""
    return null_if_empty(regexp_extract(user_agent, r"\A[^/]*/(\d+)", 1))


def is_bot_user_agent(user_agent: Column) -> Column:
    """Check whether a user agent contains "bot" or "crawler", ignoring case."""
    return coalesce(user_agent.rlike("(?i)bot|crawler"), lit(False))


def device_kind(user_agent: Column) -> Column:
    """Classify a user agent as bot, tablet, mobile, desktop or unknown."""
    return (
        when(null_if_empty(user_agent).isNull(), "unknown")
        .when(is_bot_user_agent(user_agent), "bot")
        .when(user_agent.rlike("(?i)tablet"), "tablet")
        .when(user_agent.rlike("(?i)mobile"), "mobile")
        .otherwise("desktop")
    )


def _is_http_url(url: Column) -> Column:
    return url.startswith("https://") | url.startswith("http://")
