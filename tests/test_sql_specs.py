"""Tests that every query with a SQL spec returns the same result as that spec."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparing import assert_matches_sql_spec
from trailhouse.sql_specs import has_spec

MODULES = [
    *(
        f"trailhouse.plans.{name}.queries"
        for name in ("ingest", "access", "maintenance")
    ),
    *(
        f"trailhouse.plans.{name}.queries"
        for name in ("analytics", "identity", "operations")
    ),
    "trailhouse.plans.ingest.steps",
    "trailhouse.streaming.queries",
]
QUERIES = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(import_module(module), inspect.isfunction)
    if function.__module__ == module and has_spec(name)
}

# These queries join a large table to a lookup and switch to a salted join when the lookup is too large to broadcast.
QUERIES_WITH_LOOKUPS = [
    "erase_users",
    "paths_to_conversion",
    "clock_skew_by_session",
    "merge_new_identity_links",
]


def check(spark, name, data_dir):
    assert_matches_sql_spec(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, data_root):
    """Run the selected comparisons concurrently, since a single comparison leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "generated": f"{data_root}/sf0.001"}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (case["name"], case["dataset"]): pool.submit(
                check, spark, case["name"], data_dirs[case["dataset"]]
            )
            for case in cases
        }


@pytest.mark.parametrize("dataset", ["awkward", "generated"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(comparisons, name, dataset):
    comparisons[name, dataset].result()


@pytest.mark.parametrize("name", QUERIES_WITH_LOOKUPS)
def test_query_matches_sql_spec_with_salted_joins(
    spark, awkward_dir, without_broadcasts, name
):
    check(spark, name, awkward_dir)
