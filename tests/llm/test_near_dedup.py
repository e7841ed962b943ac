from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_sql_spec, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    edited,
    generate_text,
    split_words,
)
from trailhouse.llm import queries, tables
from trailhouse.llm.minhash import SimilarityConfig, c_minhash_signature
from trailhouse.llm.near_dedup import drop_near_duplicates, cluster_near_duplicates

STRICT_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)


def brute_force_clusters(
    texts: dict[int, str | None], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 100 * len(
            shingles_a & shingles_b
        ) >= similarity.min_percent * len(shingles_a | shingles_b):
            min_id, max_id = sorted((cluster_ids[id_a], cluster_ids[id_b]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            cluster_ids[doc_id],
            cluster_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_minhash_signatures_estimate_jaccard_similarity():
    elements = np.random.default_rng(0).integers(0, 2**64, 1_500, np.uint64)
    signature_a, signature_b = (
        c_minhash_signature(subset, 4_000, seed=0)
        for subset in (elements[:1_200], elements[300:])
    )
    assert (signature_a == signature_b).mean() == pytest.approx(900 / 1_500, abs=0.03)


def test_lsh_bands_meet_target_miss_rate():
    assert (
        1 - 0.85**STRICT_SIMILARITY.band_rows
    ) ** STRICT_SIMILARITY.bands <= STRICT_SIMILARITY.miss_rate
    assert SimilarityConfig(min_percent=100).bands == 1


@pytest.mark.parametrize("layout", [{}, {"block_shingles": 120}])
def test_clusters_match_brute_force(spark, layout):
    base_text = generate_text(0, 120)
    passage = generate_text(1, 100)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(edited(base_text, seed, 1 + seed % 5) for seed in range(30)),
        *(passage + generate_text(seed, seed) for seed in range(2, 30, 2)),
        *(numbered_words("chain", start, start + 100) for start in range(0, 140, 7)),
        *(
            numbered_words("on", 0, 22),
            numbered_words("on", 0, 19),
            numbered_words("under", 0, 102),
            numbered_words("under", 0, 86),
        ),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), STRICT_SIMILARITY, **layout
    )
    assert_same_rows(
        clusters_df, brute_force_clusters(dict(enumerate(texts)), STRICT_SIMILARITY)
    )


def test_generated_documents_match_brute_force(spark, data_root):
    texts = dict(
        tables.documents(spark, f"{data_root}/sf0.001")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        queries.near_duplicates(spark, f"{data_root}/sf0.001"),
        brute_force_clusters(texts, STRICT_SIMILARITY),
    )


def test_keeps_one_row_per_cluster_without_broadcast_joins(spark, without_broadcasts):
    text_a = generate_text(0, 200)
    text_b = generate_text(1, 200)
    text_c = generate_text(2, 200)
    texts = [text_a, text_a, edited(text_a, 0, 1), text_b, text_b, text_c, None, None]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts, ids=[1, 1, 2, None, 2, None, 3, 4])
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, text_a), (2, text_b), (None, text_c), (3, None), (4, None)],
    )


def test_generated_documents_match_sql_spec(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql_spec(
        queries.near_duplicates(spark, data_dir), "near_duplicates", data_dir
    )
