"""Tests for physical query plans: scans, shuffles and operator placement."""

import re

import pytest

from tallyworks.cli import discover_queries
from tests.support import get_executed_plan, settings

AMOUNT_COLUMNS = {"category", "price_per_unit", "quantity", "total_spent"}


@pytest.fixture
def plan(foreign_spark, awkward):
    def get_query_plan(query_name: str) -> str:
        with settings(foreign_spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return get_executed_plan(
                discover_queries()[query_name](foreign_spark, awkward)
            )

    return get_query_plan


def test_filters_are_pushed_down_to_scan(plan):
    assert "StringStartsWith(file_path,data/sales_)" in plan("inbox_matching_files")
    assert "LessThan(user_info.registration_date," in plan("dormant_documents")


def test_window_group_limit_prunes_old_versions_before_shuffle(plan):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .* 2, Partial", plan("previous_version")
    )


def test_message_json_is_parsed_once(plan):
    assert plan("replication_lag").count("from_json(") == 1
