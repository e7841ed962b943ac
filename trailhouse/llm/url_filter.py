"""Allow and block rules for URLs, applied through Bloom filter cascades instead of a join.

A rule's key is its host followed by its path. A URL has one candidate key for each of its parent domains
and each path length that occurs in a rule, and the candidates of all URLs are the universe over which the
cascade is exact. Pages are then evaluated without a shuffle, so even a host with a third of the crawl causes
no skew. A rule list too large for one cascade is hash-partitioned into several, which are applied in sequence.
Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from trailhouse.functions.expressions import let
from trailhouse.llm.bloom_cascade import (
    BUDGET_BYTES_PER_KEY,
    MAX_CASCADE_BYTES,
    BloomCascade,
)
from trailhouse.llm.columns import empty_if_null
from trailhouse.session import checkpoint_df

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = ALLOW,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url``, its best matching ``rule``, and the ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path follows up
    to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has a ``host``, a ``path`` that is empty or starts with ``/``, and a ``verdict``. A rule matches its host
    and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence, then the one
    with the longer host; for duplicate keys, block overrides allow. Rules without a host are ignored, and a null
    path is treated as empty. An unmatched URL gets a null rule and the default verdict, ``unlisted``.

    ``max_bytes`` limits the size of each cascade. It determines the number of passes but does not affect the result.
    """
    rules = rules.filter(col("host") != "").select(
        _ascii_lower(col("host")).alias("host"),
        empty_if_null("path").alias("path"),
        "verdict",
    )
    size_aggs = collect_set(size(_host_labels())), collect_set(length("path"))
    num_rules, depths, lengths = rules.agg(count("*"), *size_aggs).first()
    candidates = _candidate_keys(depths, lengths)
    num_shards = max(1, math.ceil(num_rules * BUDGET_BYTES_PER_KEY / max_bytes))
    parsed = pages.withColumns(
        {
            "host": _ascii_lower(
                regexp_extract(empty_if_null("url"), _HOST_AND_PATH_PATTERN, 1)
            ),
            "path": regexp_extract(empty_if_null("url"), _HOST_AND_PATH_PATTERN, 2),
        }
    )

    keys = rules.select(concat("host", "path").alias("key"), "verdict")

    def match_shard(shard: int) -> Column:
        def in_shard(key: Column) -> Column:
            return pmod(xxhash64(key), lit(num_shards)) == shard

        return _best_matching_rule(
            parsed,
            F.filter(candidates, in_shard),
            keys.filter(in_shard(col("key"))),
            max_bytes,
        )

    evaluated = parsed.withColumn("rule", match_shard(0))
    for shard in range(1, num_shards):
        evaluated = checkpoint_df(evaluated).withColumn(
            "rule", greatest("rule", match_shard(shard))
        )
    return evaluated.withColumns(
        {"verdict": coalesce("rule.verdict", lit(unlisted)), "rule": col("rule.key")}
    )


def _best_matching_rule(
    pages: DataFrame, candidates: Column, keys: DataFrame, max_bytes: int
) -> Column:
    """Return the ``key`` and ``verdict`` of a page's best matching rule as a struct. Greater structs take precedence."""
    rule_cascade = BloomCascade.build(
        keys, pages.select(explode(candidates).alias("key")), max_bytes
    )
    block_cascade = BloomCascade.build(
        keys.filter(col("verdict") == BLOCK), keys, max_bytes
    )

    def to_ranked_rule(key: Column) -> Column:
        return struct(
            length(key).alias("length"),
            length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("key"),
            when(block_cascade.contains(key), BLOCK).otherwise(ALLOW).alias("verdict"),
        )

    return array_max(
        transform(
            F.filter(candidates, lambda key: rule_cascade.contains(key)), to_ranked_rule
        )
    )


def _candidate_keys(depths: list[int], lengths: list[int]) -> Column:
    """Return all rule keys that could match a URL, given the rules' host label counts and path lengths."""

    def filter_up_to(values: list[int], limit: Column) -> Column:
        return F.filter(
            lit(sorted(values)).cast("array<int>"), lambda value: value <= limit
        )

    def build_domains(labels: Column) -> Column:
        return transform(
            filter_up_to(depths, size(labels)),
            lambda n: array_join(F.slice(labels, -n, n), "."),
        )

    def keys(domain: Column) -> Column:
        return transform(
            filter_up_to(lengths, length("path")),
            lambda n: concat(domain, substring("path", 1, n)),
        )

    return flatten(transform(let(_host_labels(), build_domains), keys))


def _host_labels() -> Column:
    return split("host", r"\.")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
