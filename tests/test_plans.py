"""Test the physical plan properties that report performance depends on at scale."""

from __future__ import annotations

import re

import pytest

from forecourt.queries import QUERIES


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain_query(name: str, session=spark, mode: str = "simple") -> str:
        QUERIES[name](session, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "name",
    ["segment_cube", "listing_top_words", "daily_city_inventory", "segment_run_counts"],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(name))
