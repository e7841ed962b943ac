from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows, collect_dicts, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from trailhouse.llm.apportionment import apportion
from trailhouse.llm.mixing import MixConfig, mix_documents, plan_mix
from trailhouse.sources.frames import create_local_df

RECIPE = MixConfig(
    weights=(5, 2, 1), budget=1.5, max_epochs=2, block_words=8, shard_words=1_500
)


def reference_source_targets(sizes: dict, config: MixConfig) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: config.weights[i % len(config.weights)]
        for i, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget = config.budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            source: remaining_budget * weights[source] / uncapped_weight
            for source in sorted_sources
            if source not in capped
        }
        sources_over_cap = [
            source
            for source, share in shares.items()
            if share > config.max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return shares | capped
        capped |= {
            source: config.max_epochs * sizes[source] for source in sources_over_cap
        }


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, rng.randint(1, 150)) for seed in range(300)),
    ]
    sources = rng.choices(
        ["hot", "a", "B", "é", "😀", "～", None],
        [9, 1, 2, 3, 1, 4, 2],
        k=len(texts) - 2,
    )
    return documents(spark, texts, ["wordless"] * 2 + sources)


def test_apportionment_matches_sequential_sainte_lague(spark):
    rng, expected = random.Random(0), []
    for election in range(80):
        votes = [
            rng.choice([0, 1, 3, 3, 10, rng.randint(1, 5_000)])
            for _ in range(rng.randint(1, 12))
        ]
        total_seats, seats = rng.choice([0, 1, 2, 7, 300]), Counter()
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        expected += [
            (election, party, count, total_seats, seats[party])
            for party, count in enumerate(votes)
        ]
    votes_df = create_local_df(
        spark,
        [row[:4] for row in expected],
        "election int, party int, votes long, house long",
    )
    assert_same_rows(
        apportion(votes_df, "party", "votes", "house", within=["election"]), expected
    )


def test_plan_meets_source_targets_regardless_of_partitioning(corpus):
    plan_df = plan_mix(corpus, RECIPE)
    rows = collect_dicts(plan_df)
    sizes = Counter()
    sampled_words = Counter()
    for row in corpus.collect():
        sizes[row.source] += len(split_words(row.text))
    targets = reference_source_targets(sizes, RECIPE)
    for row in rows:
        sampled_words[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    shard_counts = Counter(
        source for source, _ in {(row["source"], row["shard"]) for row in rows}
    )
    assert len(rows) == corpus.count() and shard_counts["hot"] >= 5
    assert all(
        abs(sampled_words[source] - target) <= RECIPE.block_words * shard_counts[source]
        for source, target in targets.items()
    )
    assert_same_rows(
        plan_mix(corpus.repartition(3), RECIPE), [row.values() for row in rows]
    )


def test_mixed_word_counts_match_plan(corpus):
    word_counts = Counter()
    for row in mix_documents(corpus, RECIPE).collect():
        word_counts[row.doc_id] += len(split_words(row.text))
    assert word_counts == dict(
        collect_sorted_rows(
            plan_mix(corpus, RECIPE).filter("taken > 0").select("doc_id", "taken")
        )
    )


def test_named_weights_with_budget_exceeding_corpus_size(corpus):
    plan_df = plan_mix(corpus, MixConfig({"a": 1, None: 3}, budget=10, block_words=1))
    assert all(
        row["taken"] == row["size"] * (row["source"] in ("a", None))
        for row in collect_dicts(plan_df)
    )
