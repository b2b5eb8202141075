"""Check every query that has an exact result against its reference SQL."""

import pytest

from callgauge.catalog import QUERIES
from callgauge.definitions import load_sql_definitions
from callgauge.operators import ordering
from tests.compare import assert_same_rows, run_sql

DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_sql(spark, awkward_dir, name):
    expected = run_sql(DEFINITIONS[name], awkward_dir)
    assert expected.num_rows, "the tables must give the query something to find"
    assert_same_rows(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize("name", ["user_detail_history", "stream_version_fallbacks"])
@pytest.mark.parametrize("most_named", [1, 1000], ids=["every key", "some keys"])
def test_query_matches_reference_sql_with_hot_key_handling(
    spark, awkward_dir, monkeypatch, name, most_named
):
    monkeypatch.setattr(ordering, "_SAMPLED_FOR_SIZING", 0.05)
    monkeypatch.setattr(ordering, "_LARGEST_UNCUT", 0)
    monkeypatch.setattr(ordering, "_MOST_NAMED", most_named)
    assert_same_rows(
        QUERIES[name](spark, awkward_dir), run_sql(DEFINITIONS[name], awkward_dir)
    )


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
