from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql_spec, assert_same_rows
from tests.llm.corpora import write_table
from trailhouse.llm import queries
from trailhouse.llm.bloom_cascade import BloomCascade
from trailhouse.llm.url_filter import evaluate_url_rules
from trailhouse.sources.frames import create_local_df

# All URLs here are synthetic.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.org/es/",
        "://",
        "http://example.org",
        "http://org/",
        "http://a..org/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/X",
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://ÉX.com/de/",
    ),
    *(
        "http://example.org:80/es/",
        "http://example.org?/es/",
        "http://a.com/de#/",
        "http://a.com/de/?q=://b.org/",
    ),
    *(
        "http://example.org/en/1",
        "http://example.org/en/",
        f"http://{'a.' * 5_000}com/fr/{'b' * 50_000}",
    ),
]


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(60_000).select(
        "id", col("id").cast("string").alias("key")
    )
    is_member = col("id") % 30 == 0
    cascade = BloomCascade.build(universe_df.filter(is_member), universe_df)
    assert len(cascade.levels) >= 4
    assert sum(level.bits for level in cascade.levels) < 16 * 2_000
    assert universe_df.filter(cascade.contains(col("key")) != is_member).count() == 0
    with pytest.raises(ValueError, match="bytes"):
        BloomCascade.build(universe_df.filter(is_member), universe_df, max_bytes=100)


def test_generated_pages_match_sql_spec(spark, data_root):
    assert_matches_sql_spec(
        queries.url_verdicts(spark, f"{data_root}/sf0.01"),
        "url_verdicts",
        f"{data_root}/sf0.01",
    )


def test_edge_case_urls_match_sql_spec(spark, tmp_path):
    write_table(
        create_local_df(spark, enumerate(EDGE_CASE_URLS), "page_id long, url string"),
        tmp_path,
        "pages",
    )
    assert_matches_sql_spec(
        queries.url_verdicts(spark, str(tmp_path)), "url_verdicts", str(tmp_path)
    )


def test_breaks_rule_ties_without_join_in_plan(spark):
    rule_rows = [
        ("a.test", "/", "allow"),
        ("test", "/xy", "block"),
        ("b.test", None, "allow"),
        ("B.test", "", "block"),
    ]
    rules_df = create_local_df(
        spark,
        [*rule_rows, (None, "/", "allow")],
        "host string, path string, verdict string",
    )
    urls = ["http://a.test/xy", "http://b.test", "http://b.test", "http://c.test/"]
    result_df = evaluate_url_rules(
        create_local_df(spark, zip(urls, range(4)), "url string, Rule int"),
        rules_df,
        unlisted="block",
    )
    expected = [
        ("a.test/", "allow"),
        ("b.test", "block"),
        ("b.test", "block"),
        (None, "block"),
    ]
    assert_same_rows(result_df.select("rule", "verdict"), expected)
    assert "Join" not in result_df._jdf.queryExecution().analyzed().toString()


def test_verdicts_match_brute_force_when_rules_exceed_cascade_size_limit(spark):
    verdicts = {
        (f"h{n}.test", "/"): "allow" if n % 3 else "block" for n in range(0, 60, 2)
    }
    verdicts |= {("test", f"/pp{n}"): "block" if n % 2 else "allow" for n in range(30)}
    rule_rows = [(*key, verdict) for key, verdict in verdicts.items()]
    url_parts = [
        (f"h{n % 60}.test", f"/pp{n % 41}" if n % 7 else "/") for n in range(300)
    ]

    def brute_force_verdict(host: str, path: str) -> tuple[str, str, str | None, str]:
        matches = [
            rule
            for rule in verdicts
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        return (
            host,
            path,
            longest_match and "".join(longest_match),
            verdicts.get(longest_match, "allow"),
        )

    pages_df = create_local_df(
        spark, [(f"http://{host}{path}",) for host, path in url_parts], "url string"
    )
    result_df = evaluate_url_rules(
        pages_df,
        create_local_df(spark, rule_rows, "host string, path string, verdict string"),
        max_bytes=512,
    )
    assert_same_rows(
        result_df.drop("url"), [brute_force_verdict(*parts) for parts in url_parts]
    )
