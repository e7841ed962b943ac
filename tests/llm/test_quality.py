from __future__ import annotations

from tests.comparing import assert_matches_sql_spec, assert_same_rows, collect_dicts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, write_table
from trailhouse.llm import queries
from trailhouse.llm.quality import drop_low_quality, evaluate_quality


def test_quality_metrics_match_expected_counts(spark):
    texts = ["a b c d a b c", "x x x x", "#é <b>\n\n#é <b>\n \n#É <b>", None]
    counts_df = evaluate_quality(documents(spark, texts)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(
        counts_df,
        [
            (0, 7, 7, 0, 0, 6),
            (1, 4, 4, 0, 0, 4),
            (2, 6, 15, 9, 1, 0),
            (3, 0, 0, 0, 0, 0),
        ],
    )


def test_generated_documents_match_sql_spec(spark, data_root):
    assert_matches_sql_spec(
        queries.host_quality(spark, f"{data_root}/sf0.01"),
        "host_quality",
        f"{data_root}/sf0.01",
    )


def test_edge_case_documents_match_sql_spec(spark, tmp_path):
    half_repeated = generate_text(1, 25) * 2 + generate_text(2, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        generate_text(1, 26) * 2 + generate_text(2, 50),
        generate_text(3, 50_000),
    ]
    write_table(
        documents(spark, texts, [(None, "a", "b")[i % 3] for i in range(len(texts))]),
        tmp_path,
        "documents",
    )
    assert_matches_sql_spec(
        queries.host_quality(spark, str(tmp_path)), "host_quality", str(tmp_path)
    )


def test_high_failure_rate_drops_large_host_but_not_small_host(spark):
    counts_by_host = {
        "farm": (4, 36),
        "tiny": (1, 2),
        None: (20, 1),
        **{f"good{i}": (18, 2) for i in range(20)},
    }
    rows = [
        (text, host)
        for host, (n_passing, n_failing) in counts_by_host.items()
        for text in [generate_text(0, 60)] * n_passing + ["short"] * n_failing
    ]
    docs = documents(spark, *zip(*rows))
    passing_rows = [
        row for row in collect_dicts(evaluate_quality(docs)) if not row["base_failed"]
    ]
    assert {row["host"] for row in passing_rows if not row["kept"]} == {"farm"}
    assert_same_rows(
        drop_low_quality(docs).select("doc_id"),
        [(row["doc_id"],) for row in passing_rows if row["kept"]],
    )


def test_rows_with_duplicate_ids_are_evaluated_independently(spark):
    valid_text = generate_text(0, 60)
    filtered_df = drop_low_quality(
        documents(
            spark,
            [valid_text, valid_text, "short", valid_text, None],
            ids=[1, 1, 1, None, None],
        )
    )
    assert_same_rows(
        filtered_df.select("doc_id", "text"),
        [(1, valid_text), (1, valid_text), (None, valid_text)],
    )
