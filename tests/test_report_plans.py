"""Corpus, catalogue, library, list and player jobs against DuckDB statements."""

from __future__ import annotations

import pytest

from churnlab.plans import reports as plans
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

NAMES = [
    "load_catalogue_csv", "planets_by_method", "planets_in_year_range", "top_discovery_year",
    "top_planets_by_stars", "grep_lines", "last_matching_lines", "hapax_count", "top_bigrams", "top_letters",
    "word_frequencies", "corpus_doc_stats", "patron_ages", "patrons_missing_age", "patrons_missing_email",
    "top_patron", "library_patron_report", "top_badge", "badge_year_extremes", "user_badge_summary",
    "value_counts", "sum_defined", "group_forall", "adjusted_balance", "every_other_match", "second_largest",
    "last_per_group", "dedupe_keep_first", "range_expand", "good_players", "good_players_avg",
    "passing_students", "passing_students_avg", "ordered_union",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, odd_dir, name, folder):
    tables = odd_dir if folder == "odd" else f"{data_root}/{folder}"
    job = getattr(plans, name)
    sql = getattr(plans, name.upper() + "_SQL")
    got = rows_of_spark(job(spark, tables))
    want = rows_of_duck(duck(tables), sql)
    assert want
    assert_same_rows(got, want)
