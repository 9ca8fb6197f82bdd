"""Composed reports against their DuckDB statements, on the small and the odd table sets."""

import pytest

from metrolens.plans import duckdb_sql as sql
from metrolens.plans import reports
from tests.compare import assert_same, duck_views

CASES = [
    (reports.relative_report, sql.RELATIVE_REPORT_SQL),
    (reports.absolute_report, sql.ABSOLUTE_REPORT_SQL),
    (reports.county_dashboard, sql.COUNTY_DASHBOARD_SQL),
    (reports.metro_scorecard, sql.METRO_SCORECARD_SQL),
    (reports.vintage_comparison, sql.VINTAGE_COMPARISON_SQL),
    (reports.boards_side_by_side, sql.BOARDS_SIDE_BY_SIDE_SQL),
]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, table_set, job, statement):
    folder = f"{data_root}/{table_set}"
    assert_same(job(spark, folder), duck_views(folder), statement)


def test_relative_report_has_74_metrics(spark, data_root):
    df = reports.relative_report(spark, f"{data_root}/sf0.001")
    assert len(df.columns) == 1 + len(reports.LABELS) + 74


def test_scorecard_has_17_fields(spark, data_root):
    assert len(reports.metro_scorecard(spark, f"{data_root}/sf0.001").columns) == 17


def test_vintage_comparison_rejects_bad_spec(spark, data_root):
    with pytest.raises(ValueError):
        reports.vintage_comparison(spark, f"{data_root}/sf0.001", spec={"bad": ["B25003_003E", "B25003_001E", "multiply"]})


def test_county_report_bundle_round_trip(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    paths = reports.write_county_reports(spark, folder, str(tmp_path / "bundle"))
    assert sorted(paths) == sorted(
        ["source", "relative", "absolute", "ranks", "composite", "employment", "watchlist", "dashboard"]
    )
    back = spark.read.parquet(paths["relative"])
    expected = reports.relative_report(spark, folder)
    assert back.count() == expected.count()
    assert sorted(back.columns) == sorted(expected.columns)
