"""Tests for the corpus pipeline and for how all operators handle empty tables and extra columns."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, repeat

import corpus_pipeline
from tests.comparing import collect_dicts
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    write_table,
)
from trailhouse.llm import queries
from trailhouse.llm.tasks import BATCH_BYTES, map_batches
from trailhouse.session import stage_as_parquet
from trailhouse.sources.frames import create_empty_df, create_local_df

NATIVE_QUERIES = [queries.url_verdicts, queries.source_mix, queries.host_quality]
ALL_QUERIES = [
    *(
        queries.near_duplicates,
        queries.lattice_likelihood,
        queries.toxicity_scores,
        queries.repeated_passages,
    ),
    *(
        queries.token_round_trip,
        queries.nearest_vectors,
        queries.archive_round_trip,
        *NATIVE_QUERIES,
    ),
]
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
}
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "key row host size shard kept count node words score token_ids digest payload id vector _0 a.b".split()


def with_conflicting_columns(df):
    return df.withColumns({name: lit(f"my {name}") for name in CONFLICTING_COLUMNS})


def run_queries(spark, query_fns, folder):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, str(folder)).collect(), query_fns),
            )
        )


def test_each_stage_transforms_documents_and_preserves_extra_columns(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(12)]
    passage = generate_text(50, 60)
    texts = [
        *clean_texts,
        clean_texts[0],
        edited(clean_texts[1], 0, 1),
        *(generate_text(seed, 90) + passage for seed in (20, 21)),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [("a", None)[i % 2] for i in range(len(texts))])
    )
    input_columns, stage_outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = stage_as_parquet(stage(spark, docs, "unused"), name)
        stage_outputs[name] = sorted(collect_dicts(docs), key=lambda row: row["doc_id"])

    assert [row["doc_id"] for row in stage_outputs["quality_rules"]] == list(range(16))
    assert [row["doc_id"] for row in stage_outputs["near_duplicates"]] == [
        *range(12),
        14,
        15,
    ]
    deduplicated_texts = [row["text"] for row in stage_outputs["repeated_passages"]]
    assert (
        deduplicated_texts[:-1] == [*clean_texts, texts[14]]
        and deduplicated_texts[-1].split()[:89] == generate_text(21, 90).split()[:89]
    )
    assert (
        len(deduplicated_texts[-1])
        == stage_outputs["repeated_passages"][-1]["n_chars"]
        <= len(generate_text(21, 90))
    )

    words_before_mix, words_after_mix = (
        Counter(
            row["source"] for row in stage_outputs[name] for _ in row["text"].split()
        )
        for name in ("repeated_passages", "source_mix")
    )
    assert words_after_mix["a"] == pytest.approx(2 * words_before_mix["a"], abs=32)
    assert words_after_mix.total() == pytest.approx(
        1.5 * words_before_mix.total(), abs=64
    )
    assert all(
        row[name] == f"my {name}"
        for row in stage_outputs["source_mix"]
        for name in CONFLICTING_COLUMNS
    )
    assert len(stage_outputs["tokenize"]) == len(stage_outputs["source_mix"])
    assert all(
        row["round_trips"] and row["n_tokens"] > 0 for row in stage_outputs["tokenize"]
    )


def test_empty_tables_produce_empty_results(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        write_table(create_empty_df(spark, schema), tmp_path, name)
    assert not any(
        run_queries(spark, [corpus_pipeline.run, *ALL_QUERIES], tmp_path).values()
    )


def test_queries_handle_duplicate_null_rows_with_conflicting_columns(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        nulls = [None] * schema.count(",")
        df = create_local_df(spark, [(None, *nulls), (20, *nulls)] * 2, schema)
        write_table(with_conflicting_columns(df), tmp_path, name)
    row_counts = {
        query: len(rows)
        for query, rows in run_queries(spark, ALL_QUERIES, tmp_path).items()
    }
    assert row_counts == dict.fromkeys(ALL_QUERIES, 4) | {queries.nearest_vectors: 0}


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_queries_avoid_python_udfs_and_cross_joins(spark, data_root, query):
    plan = (
        query(spark, f"{data_root}/sf0.001")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_map_batches_limits_batch_size(spark):
    texts_df = spark.range(200, numPartitions=1).select(repeat(lit("x"), 100_000))
    batch_sizes = [
        size
        for [size] in map_batches(
            texts_df, lambda batch: [[batch.nbytes]], "size long"
        ).collect()
    ]
    assert sum(batch_sizes) >= 20_000_000 and max(batch_sizes) <= BATCH_BYTES + 200_000
