"""Hand-computed cases for column functions and generic operators, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from metrolens.functions import (
    OWNERSHIP_LABELS,
    coerce_numeric,
    county_key,
    decode_codes,
    half_even_count,
    month_label_to_date,
    period_code_to_month,
    quarter_end_date,
    safe_ratio,
    split_measure_year,
    survey_value,
)
from metrolens.operators import (
    approx_quantile_edges,
    assign_buckets,
    calendar_change,
    exact_median,
    exact_quantile_edges,
    nth_latest_change,
    top_fraction_boards,
)
from metrolens.plans.geography import conform_crosswalk
from metrolens.plans.housing import multifamily_trend, rent_growth, rent_with_fallback
from metrolens.plans.survey import validate_ratio_spec, weighted_income_table


def test_column_functions(spark):
    df = spark.createDataFrame(
        [("01", "001", "npopchg_2015", "jan_95", "2020 Q1", "M03", "5", "-666666666", 1.0, 4.0)],
        "s string, c string, cell string, mon string, q string, p string, own string, v string, a double, b double",
    )
    measure, year = split_measure_year("cell")
    row = df.select(
        county_key("s", "c"),
        measure,
        year,
        month_label_to_date("mon"),
        month_label_to_date(F.lit("Jan-20")),
        quarter_end_date("q"),
        quarter_end_date(F.lit("2020  Q4")),
        quarter_end_date(F.lit("2020 Q5")),
        period_code_to_month("p"),
        period_code_to_month(F.lit("M13")),
        decode_codes("own", OWNERSHIP_LABELS),
        decode_codes(F.lit("0"), OWNERSHIP_LABELS),
        survey_value("v"),
        survey_value(F.lit("NaN")),
        survey_value(F.lit("12.5")),
        safe_ratio("a", "b"),
        safe_ratio("a", F.lit(0.0)),
        half_even_count(F.lit(25), 0.1),
        half_even_count(F.lit(35), 0.1),
        half_even_count(F.lit(4), 0.1),
    ).first()
    assert list(row) == [
        "01001", "npopchg_", 2015, dt.date(1995, 1, 1), dt.date(2020, 1, 1), dt.date(2020, 3, 31),
        dt.date(2020, 12, 31), None, "March", None, "Private", "0", None, None, 12.5, 0.25, None, 2, 4, 0,
    ]


def test_calendar_change_is_null_across_a_gap(spark):
    df = spark.createDataFrame([("a", 2010, 100), ("a", 2011, 110), ("a", 2012, 99), ("a", 2014, 120)], "k string, year int, x long")
    out = df.select("year", calendar_change("x", ["k"], "year").alias("g")).orderBy("year").collect()
    assert [r.g for r in out][0] is None and [r.g for r in out][3] is None
    assert out[1].g == pytest.approx(0.1) and out[2].g == pytest.approx(-0.1)


def test_deciles_of_one_to_eleven(spark):
    rows = [("m", float(v)) for v in range(1, 12)] + [("m", None)]
    df = spark.createDataFrame(rows, "metric string, value double")
    exact = assign_buckets(df, ["metric"], "value", exact=True)
    got = sorted((r.value if r.value is not None else 99, r.decile) for r in exact.collect())
    assert [d for _, d in got] == [0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 9, None]


def test_exact_edges_on_a_large_group_with_ties(spark):
    # Above the small-group size, so the approximate bracket pass is used; a third of the values tie.
    n = 120000
    df = spark.range(n).select(
        F.lit("m").alias("metric"), F.when(F.col("id") % 3 == 0, F.lit(0.0)).otherwise(F.col("id") * 1.0).alias("v")
    )
    edges = exact_quantile_edges(df, ["metric"], "v").first().edges
    values = sorted(0.0 if i % 3 == 0 else float(i) for i in range(n))
    for k, e in enumerate(edges, start=1):
        pos = k * (n - 1) / 10
        lo = int(pos)
        expected = values[lo] + (values[min(lo + 1, n - 1)] - values[lo]) * (pos - lo)
        assert e == pytest.approx(expected, rel=1e-12)


def test_approx_deciles_stay_within_one(spark):
    df = spark.range(5000).select(F.lit("m").alias("metric"), (F.col("id") * 7 % 1000).cast("double").alias("v"))
    exact = {r.id: r.decile for r in assign_buckets(df.withColumn("id", F.monotonically_increasing_id()), ["metric"], "v").collect()}
    approx_edges = approx_quantile_edges(df, ["metric"], "v").first().edges
    assert len(approx_edges) == 9 and approx_edges == sorted(approx_edges)
    assert max(exact.values()) == 9


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1,), (3,), (10,), (20,)], "p long")
    row = exact_median(df, "p").first()
    assert row["count"] == 4 and row["median"] == 6.5


def test_top_fraction_sizes_and_null_order(spark):
    for n, k in [(4, 0), (25, 2), (35, 4)]:
        rows = [("m", f"{i:05d}", None if i == 0 else float(i % 7)) for i in range(n)]
        df = spark.createDataFrame(rows, "metric string, key string, value double")
        boards = top_fraction_boards(df, "metric", "value", "key").collect()
        assert sum(r.direction == "top" for r in boards) == k
        assert sum(r.direction == "bottom" for r in boards) == k
    top = [r for r in boards if r.direction == "top"]
    assert [r.value for r in sorted(top, key=lambda r: r.position)] == [6.0, 6.0, 6.0, 6.0]
    assert [r.key for r in sorted(top, key=lambda r: r.position)] == ["00006", "00013", "00020", "00027"]


def test_nth_latest_change_counts_rows(spark):
    df = spark.createDataFrame([("a", 2000 + i, float(v)) for i, v in enumerate([100, 110, 120, 130, 140, 150])], "k string, year int, x double")
    row = nth_latest_change(df, ["k"], "year", "x", 4).first()
    assert row.year == 2005 and row.growth == pytest.approx(150 / 110 - 1)


def test_permit_trend_example(spark):
    months = [("c", dt.date(2020, m, 1), m) for m in range(1, 6)]
    df = spark.createDataFrame(months, "cbsa string, period date, units_5plus long")
    row = multifamily_trend(df, lookback=2).first()
    assert row.recent == 54 and row.history == 24 and row.months == 5
    assert multifamily_trend(df, lookback=5).first().history is None


def test_rent_growth_uses_calendar_months(spark):
    rows = [("m", "rent", dt.date(2019 + (i // 12), i % 12 + 1, 1), 100.0 + i) for i in range(14)]
    df = spark.createDataFrame(rows, "market_id string, metric string, date date, value double")
    row = rent_growth(df, 12).first()
    assert row.rent == 113 and row.growth == pytest.approx(113 / 101 - 1)


def test_rent_fallback_rules(spark):
    cmm = spark.createDataFrame(
        [("c1", "900", None), ("c2", "800", "801"), ("c3", "800", "802"), ("c4", "700", "701"), ("c5", "700", "702")],
        "county_fips string, cbsa_code string, division_code string",
    ).withColumn("cbsa_title", F.lit("t")).withColumn("area_type", F.lit("Metropolitan Statistical Area"))
    rents = spark.createDataFrame(
        [("900", dt.date(2020, 1, 1), 900.0), ("801", dt.date(2020, 1, 1), 1000.0), ("802", dt.date(2020, 2, 1), 1200.0),
         ("701", dt.date(2020, 1, 1), 1000.0)],
        "market_id string, date date, value double",
    ).withColumn("metric", F.lit("rent"))
    got = {r.cbsa: (r.rent, r.source) for r in rent_with_fallback(rents, cmm).collect()}
    assert got == {"900": (900.0, "metro"), "800": (1100.0, "divisions"), "700": (None, None)}


def test_weighted_income_example(spark):
    long = spark.createDataFrame(
        [("a", 2019, "B19013_001E", 50000.0), ("a", 2019, "B11001_001E", 100.0),
         ("b", 2019, "B19013_001E", 80000.0), ("b", 2019, "B11001_001E", 300.0)],
        "geo_id string, year int, variable string, value double",
    )
    cw = spark.createDataFrame([("a", "m"), ("b", "m")], "county_fips string, cbsa string")
    assert weighted_income_table(long, cw).first().income == pytest.approx(72500)


def test_ratio_spec_is_validated():
    validate_ratio_spec({"ok": ["A", "B", "divide"]})
    with pytest.raises(ValueError):
        validate_ratio_spec({"bad": ["A", "B", "multiply"]})
    with pytest.raises(ValueError):
        validate_ratio_spec({"empty": ["A", "", "divide"]})


def test_crosswalk_rejects_a_county_with_two_rows(spark):
    cmm = spark.createDataFrame(
        [("01001", "x", "01", "100", "t", None, None, "Metropolitan Statistical Area", "Central"),
         ("01001", "x", "01", "200", "t", None, None, "Metropolitan Statistical Area", "Central")],
        "county_fips string, county_name string, state_fips string, cbsa_code string, cbsa_title string, "
        "division_code string, division_title string, area_type string, central_outlying string",
    )
    states = spark.createDataFrame([("01", "S", "SS")], "state_fips string, state_name string, abbreviation string")
    with pytest.raises(Exception, match="two different crosswalk rows"):
        conform_crosswalk(cmm, states).collect()
    assert conform_crosswalk(cmm.limit(1).union(cmm.limit(1)), states).count() == 1


def _brute_force_boards(rows, fraction):
    """Plain-Python boards: per metric sort (nulls last, ties by key), keep round-half-even(n * fraction)."""
    out = set()
    by_metric = {}
    for metric, key, value in rows:
        by_metric.setdefault(metric, []).append((key, value))
    for metric, items in by_metric.items():
        k = round(len(items) * fraction)
        for direction, sign in (("top", -1), ("bottom", 1)):
            ordered = sorted(items, key=lambda kv: (kv[1] is None, sign * (kv[1] or 0.0), kv[0]))
            for pos, (key, value) in enumerate(ordered[:k], start=1):
                out.add((metric, direction, pos, key, value))
    return out


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_top_fraction_matches_brute_force_with_ties_nulls_and_hot_values(spark, partitions):
    import random

    rnd = random.Random(7)
    rows = []
    # A metric where a third of the values are one hot value, with ties and nulls.
    for i in range(900):
        v = 0.0 if i % 3 == 0 else (None if i % 11 == 0 else float(rnd.randint(-50, 50)))
        rows.append(("hot", f"k{i:04d}", v))
    # A metric that is mostly null, so the boards must be filled with nulls.
    for i in range(40):
        rows.append(("sparse", f"k{i:04d}", float(i) if i < 2 else None))
    # Tiny metrics: 4 candidates give empty boards, 25 give two rows.
    rows += [("tiny", f"k{i}", float(i)) for i in range(4)]
    rows += [("small", f"k{i:02d}", float(i % 5)) for i in range(25)]
    df = spark.createDataFrame(rows, "metric string, key string, value double")
    got = {
        (r.metric, r.direction, r.position, r.key, r.value)
        for r in top_fraction_boards(df, "metric", "value", "key", 0.10, partitions=partitions).collect()
    }
    assert got == _brute_force_boards(rows, 0.10)


def test_board_positions_hold_when_range_boundaries_are_sampled_coarsely(spark):
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, 1)
    try:
        df = spark.range(20_000).select(
            F.lit("m").alias("metric"), F.col("id").cast("string").alias("key"), F.xxhash64("id").cast("double").alias("value")
        )
        rows = top_fraction_boards(df, "metric", "value", "key", 0.05, ["top"], partitions=16).collect()
        values = sorted((r.value for r in df.collect()), reverse=True)[:1000]
    finally:
        spark.conf.unset(setting)
    assert [r.value for r in sorted(rows, key=lambda r: r.position)] == values
    assert sorted(r.position for r in rows) == list(range(1, 1001))


@pytest.mark.parametrize("n", [1, 2, 9, 14, 100, 1000, 200_000])
def test_quantile_edges_equal_interpolated_percentiles(spark, n):
    # A third of the values are equal.
    df = spark.range(n).select(F.lit("g").alias("g"), F.when(F.col("id") % 3 == 0, 7.0).otherwise(F.xxhash64("id") % 1000 / 7).alias("v"))
    edges = exact_quantile_edges(df, ["g"], "v").first().edges
    expected = df.agg(F.percentile("v", [k / 10 for k in range(1, 10)])).first()[0]
    assert edges == pytest.approx(expected)


@pytest.mark.parametrize("n", [2, 3, 5, 9, 10, 11, 14, 37, 63, 80, 99, 100])
def test_approximate_deciles_equal_exact_ones_in_small_groups(spark, n):
    df = spark.range(n).select(F.lit("g").alias("g"), (F.xxhash64("id") % 50 / 7).alias("v"))
    exact, near = (sorted(map(tuple, assign_buckets(df, ["g"], "v", exact=e).select("v", "decile").collect())) for e in (True, False))
    assert exact == near


def test_numbers_are_read_from_plain_decimal_text_only(spark):
    texts = ["12", " -3.5 ", "1e3", ".5", "12d", "1f", "NaN", "Infinity", "1,200", "", None, "1e999", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(coerce_numeric("t").alias("n"))
    assert [r.n for r in df.collect()] == [12.0, -3.5, 1000.0, 0.5] + [None] * 9


def test_industry_rows_and_aggregation_levels(spark):
    from metrolens.plans.employment import filter_aggregation_levels, industry_rows

    df = spark.createDataFrame(
        [("01001", "10", "70"), ("01001", "1012", "73"), ("01001", "31-33", "74"), ("01001", "1012", None)],
        "area_fips string, industry_code string, agglvl_code string",
    )
    assert sorted(r.industry_code for r in industry_rows(df).collect()) == ["1012", "1012", "31-33"]
    assert sorted(r.agglvl_code for r in filter_aggregation_levels(df, ["70", "74"]).collect()) == ["70", "74"]


def test_approx_buckets_on_a_large_group_match_away_from_edges(spark):
    # 200,000 values, far above the size where the approximate summary is exact.
    n = 200000
    df = spark.range(n).select(
        F.lit("m").alias("metric"), F.col("id"), ((F.col("id") * 7919) % 100003).cast("double").alias("v")
    )
    got = {r.id: r.decile for r in assign_buckets(df, ["metric"], "v", exact=False).collect()}
    values = sorted(float((i * 7919) % 100003) for i in range(n))
    positions = [k * (n - 1) / 10 for k in range(1, 10)]
    edges = []
    for p in positions:
        lo = int(p)
        edges.append(values[lo] + (values[min(lo + 1, n - 1)] - values[lo]) * (p - lo))
    first = {}
    last = {}
    for i, v in enumerate(values):
        first.setdefault(v, i)
        last[v] = i
    mismatches = 0
    for i in range(n):
        v = float((i * 7919) % 100003)
        exact = sum(v > e for e in edges)
        assert abs(got[i] - exact) <= 1
        if all(abs(p - e) > 0.01 * n for p in (first[v], last[v]) for e in positions):
            assert got[i] == exact
        mismatches += got[i] != exact
    assert mismatches < 0.02 * n


def test_checkpointed_keeps_rows_and_cuts_lineage(spark):
    from metrolens.workspace import checkpointed

    df = spark.range(100).withColumn("x", F.col("id") * 2)
    cp = checkpointed(df)
    assert sorted(tuple(r) for r in cp.collect()) == sorted(tuple(r) for r in df.collect())
    assert "Range" not in cp._jdf.queryExecution().optimizedPlan().toString()
