"""Every query with a reference statement returns the same rows as it."""

from __future__ import annotations

import pytest

from reelstats.plans.reference_sql import BY_QUERY
from tests.compare import assert_same_rows, run_reference
from tests.lookup import find


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_query_matches_reference(spark, medium_dir, name):
    fn = find(name)
    assert fn is not None, name
    got = fn(spark, medium_dir)
    ref = run_reference(BY_QUERY[name], medium_dir)
    assert_same_rows(got, ref)


@pytest.mark.parametrize("name", ["clean_rating_log", "current_ratings", "clean_rows",
                                  "genre_columns", "title_year_parse", "user_daily_running",
                                  ])
def test_odd_rows_match_reference(spark, data_root, name):
    odd = f"{data_root}/odd"
    assert_same_rows(find(name)(spark, odd), run_reference(BY_QUERY[name], odd))
