"""Parity tests for every query that has reference SQL, run on sample data and edge-case tables."""

import importlib

import pytest

from casemart.cli import QUERIES
from casemart.queries import loads, loads_sql, risk, risk_sql
from tests.support import assert_matches_sql


def get_reference_sql(query_name):
    return getattr(
        importlib.import_module(f"{QUERIES[query_name].__module__}_sql"),
        query_name.upper(),
        None,
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, tables, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, tables), get_reference_sql(name), tables
        )
        > 0
    )


def test_refreshed_flags_match_sql_and_include_evidence(spark, tables):
    flags_df = risk.refresh_flags(spark, tables)
    assert (
        assert_matches_sql(
            flags_df.drop("evidence", "scored_at"), risk_sql.FLAGGED_RULES, tables
        )
        > 0
    )
    assert flags_df.filter(
        "coalesce(size(json_object_keys(evidence)), 0) < 2 OR scored_at IS NULL"
    ).isEmpty()
    assert flags_df.select("scored_at").distinct().count() == 1


def test_dimension_matches_sql_and_has_unique_keys(spark, tables):
    dimension_df = loads.load_dimension(spark, tables)
    row_count = assert_matches_sql(
        dimension_df.drop("patient_key"), loads_sql.DIMENSION_MEMBERS, tables
    )
    assert dimension_df.select("patient_key").dropna().distinct().count() == row_count


@pytest.mark.parametrize("name", ["forecast_vs_actual", "active_cases", "scorecard"])
def test_published_view_is_readable_from_sql(spark, messy_dir, name):
    assert (
        QUERIES[name](spark, messy_dir).count()
        == spark.sql(f"SELECT * FROM {name}").count()
    )
