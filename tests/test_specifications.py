"""Tests for every registered query on sample, edge-case and empty data."""

import pytest

from feedgauge.registry import get_registered_queries
from feedgauge.session import run_in_parallel
from feedgauge.specifications import get_specification
from feedgauge.storage.workspace import checkpoint, stash
from tests.comparison import (
    assert_meets_specification,
    recorded_plans,
    find_disallowed_plan_nodes,
)

QUERIES_WITH_SPEC = [
    query for query in get_registered_queries().values() if get_specification(query)
]
QUERIES_WITHOUT_SPEC = [
    query
    for query in get_registered_queries().values()
    if query not in QUERIES_WITH_SPEC
]


@pytest.mark.parametrize("query", QUERIES_WITH_SPEC)
def test_result_matches_specification(stores, query):
    assert_meets_specification(query, stores)


@pytest.mark.parametrize("query", QUERIES_WITHOUT_SPEC)
def test_query_without_spec_handles_edge_case_and_empty_input(spark, stores, query):
    edge_case_result, empty_result = run_in_parallel(
        spark, lambda name: query(*stores[name]).toArrow(), ["awkward", "empty"]
    )
    assert edge_case_result.schema.types == empty_result.schema.types
    assert edge_case_result.num_rows > 0 and empty_result.num_rows == 0


@pytest.mark.parametrize("materialise", [checkpoint, stash])
def test_plan_check_detects_nodes_upstream_of_materialisation(spark, materialise):
    with recorded_plans() as plans:
        materialise(spark.range(2).crossJoin(spark.range(2).toDF("other"))).collect()
    assert find_disallowed_plan_nodes(plans) == ["NestedLoopJoin"]
