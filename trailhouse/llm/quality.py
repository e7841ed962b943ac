"""Rule-based quality filtering at the document and host level.

The rules flag individual low-quality documents. If most of a host's documents fail, its remaining documents
are rejected too. Raw failure rates are unreliable for small hosts, where a single page can decide the result,
so they are shrunk towards a beta prior fitted across all hosts by the method of moments (Kleinman,
"Proportions with Extraneous Variance", 1973).

Text metrics are computed map-side with built-in functions. Only the counts are materialised, and only
per-host aggregates are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    var_samp,
    when,
)

from trailhouse.llm.columns import (
    WORD_PATTERN,
    document_key,
    empty_if_null,
    extract_words,
)
from trailhouse.operators.joins import lookup_join
from trailhouse.session import stage_as_parquet

SYMBOL_PATTERN = "[#*$%&|<>]"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
PRIOR_STRENGTH_RANGE = (2.0, 1_000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two are the base rules, which reject a document regardless of its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return ``doc_id``, quality metrics, rule results and the host failure rate for each row of ``docs``.

    - ``n_words``, ``word_chars``, ``n_symbols``: number of words, code points in those words, and symbols.
    - ``n_lines``, ``n_dup_lines``: number of lines containing a word, and how many duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by trigrams that occur more than once.
    - ``base_failed``: the document is too short or too repetitive.
    - ``rule_failed``: the document fails a base rule, or has too many symbols or duplicate lines.
    - ``host``, ``host_failure_rate``: the host and the posterior mean of its ``rule_failed`` rate.
    - ``kept``: the document passes the base rules and its host's failure rate is within the threshold.

    Null or empty texts have no words and fail. Null hosts are grouped as one host. Duplicate rows are each counted.
    """
    return _with_quality_verdicts(docs, rules, host_col).drop("key")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_quality`` marks as ``kept``, unchanged."""
    rejected_keys = (
        _with_quality_verdicts(docs, rules, host_col)
        .filter(~col("kept"))
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key("text", host_col).alias("key"), struct("*").alias("row")
    )
    return lookup_join(keyed_docs, rejected_keys, ["key"], "left_anti").select("row.*")


def host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Aggregate ``rule_failed`` by ``host`` into ``documents``, ``failures`` and a smoothed ``host_failure_rate``.

    The maximum prior strength is used when there is no evidence of overdispersion across hosts.
    """
    host_stats = rule_results.groupBy("host").agg(
        count("*").alias("documents"), count_if("rule_failed").alias("failures")
    )
    raw_rate = col("failures") / col("documents")
    mean = avg(raw_rate)
    mean_inverse_count = avg(1 / col("documents"))
    overdispersion = (
        try_divide(var_samp(raw_rate), mean * (1 - mean)) - mean_inverse_count
    )
    min_strength, max_strength = map(lit, PRIOR_STRENGTH_RANGE)
    strength = when(
        overdispersion > 0, try_divide(1 - mean_inverse_count, overdispersion) - 1
    ).otherwise(max_strength)
    prior = struct(
        mean.alias("mean"),
        greatest(min_strength, least(strength, max_strength)).alias("strength"),
    )

    smoothed_failures = col("failures") + col("prior.mean") * col("prior.strength")
    posterior_mean = smoothed_failures / (col("documents") + col("prior.strength"))
    with_prior = host_stats.withColumn("prior", host_stats.agg(prior).scalar())
    return with_prior.withColumn("host_failure_rate", posterior_mean).drop("prior")


def _with_quality_verdicts(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    # Wrap the host in a struct to make the join null-safe.
    texts = docs.select(
        "doc_id",
        document_key("text", host_col).alias("key"),
        struct(col(host_col).alias("name")).alias("host"),
        empty_if_null("text").alias("text"),
    )
    rule_results = _with_failure_flags(
        stage_as_parquet(_counts(texts), "rule-counts"), rules
    )
    with_host_rates = lookup_join(
        rule_results,
        host_failure_rates(rule_results).select("host", "host_failure_rate"),
        ["host"],
    )
    is_kept = ~col("base_failed") & (
        col("host_failure_rate") <= rules.max_host_failure_rate
    )
    return with_host_rates.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
        ),
        is_kept.alias("kept"),
        *(
            "n_lines",
            "rule_failed",
            col("host.name").alias("host"),
            "host_failure_rate",
            "key",
        ),
    )


def _counts(texts: DataFrame) -> DataFrame:
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    parsed = texts.withColumns({"words": extract_words("text"), "lines": lines})
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("windows")),
    }
    return parsed.withColumn("windows", _sorted_trigrams(col("words"))).select(
        "doc_id",
        "key",
        "host",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted in O(n log n) so that duplicates are adjacent."""
    num_trigrams = greatest(size(words) - 2, lit(0))
    shifted_words = (
        F.slice(words, start, num_trigrams).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    )
    return sort_array(
        arrays_zip(
            *shifted_words,
            F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams).alias("position"),
        )
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        current = trigrams[index]
        previous = trigrams[index - 1]
        return (
            (current.first == previous.first)
            & (current.second == previous.second)
            & (current.third == previous.third)
        )

    def get_word_positions(index: Column) -> Column:
        return array(
            *(
                trigrams[index - lag].position + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(sequence(lit(1), size(trigrams) - 1), equals_previous)
    return when(
        size(trigrams) > 1,
        size(array_distinct(flatten(transform(duplicate_indices, get_word_positions)))),
    ).otherwise(0)


def _with_failure_flags(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    def exceeds_percent(count_col: str, total_col: str, max_percent: int) -> Column:
        return 100 * col(count_col) > max_percent * col(total_col)

    base_failed = (col("n_words") < rules.min_words) | exceeds_percent(
        "n_repeat_words", "n_words", rules.max_repeat_percent
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", "n_words", rules.max_symbols_per_100_words)
        | exceeds_percent("n_dup_lines", "n_lines", rules.max_duplicate_line_percent)
    )
    return metrics.withColumns({"base_failed": base_failed, "rule_failed": rule_failed})
