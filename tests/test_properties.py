"""Property checks of ranking, inversion and roll-up operators against plain-Python versions, on generated rows."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from metrolens.operators import assign_buckets, top_fraction_boards

# Few values, so ties are common; None stands for a missing metric value.
values = st.one_of(st.none(), st.sampled_from([-2.5, -1.0, 0.0, 0.0, 1.0, 3.0, 7.5, 100.0]), st.floats(-1e3, 1e3))
metric_rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values), min_size=1, max_size=80)

SETTINGS = settings(
    max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


def _edges(vals):
    present = sorted(v for v in vals if v is not None)
    if not present:
        return []
    return list(np.quantile(np.array(present), [k / 10 for k in range(1, 10)], method="linear"))


@SETTINGS
@given(metric_rows, st.sampled_from([1, 4]))
def test_exact_deciles_match_interpolated_edges(spark, rows, partitions):
    keyed = [(m, f"k{i:03d}", v) for i, (m, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "metric string, key string, value double").repartition(partitions)
    got = {r.key: r.decile for r in assign_buckets(df, ["metric"], "value").collect()}
    for metric in {m for m, _, _ in keyed}:
        items = [(k, v) for m, k, v in keyed if m == metric]
        edges = _edges([v for _, v in items])
        for k, v in items:
            if v is None:
                assert got[k] is None
                continue
            expected = sum(v > e for e in edges)
            # An edge computed in another order may differ in its last bit, so a value equal to an edge
            # may land on either side of it; elsewhere the decile is exact.
            on_edge = any(abs(v - e) <= 1e-9 * max(1.0, abs(e)) for e in edges)
            assert got[k] == expected or (on_edge and abs(got[k] - expected) <= 1)


@SETTINGS
@given(metric_rows)
def test_deciles_are_monotone_and_shared_by_ties(spark, rows):
    keyed = [(m, f"k{i:03d}", v) for i, (m, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "metric string, key string, value double")
    out = [(r.metric, r.value, r.decile) for r in assign_buckets(df, ["metric"], "value").collect()]
    for metric in {m for m, _, _ in out}:
        pairs = sorted((v, d) for m, v, d in out if m == metric and v is not None)
        assert all(d1 <= d2 for (_, d1), (_, d2) in zip(pairs, pairs[1:]))
        by_value = {}
        for v, d in pairs:
            by_value.setdefault(v, set()).add(d)
        assert all(len(ds) == 1 for ds in by_value.values())
        assert all(0 <= d <= 9 for _, d in pairs)
        assert all(d is None for m, v, d in out if m == metric and v is None)


@SETTINGS
@given(metric_rows, st.sampled_from([0.1, 0.25]), st.sampled_from([1, 5]))
def test_boards_do_not_depend_on_partitioning(spark, rows, fraction, partitions):
    keyed = [(m, f"k{i:03d}", v) for i, (m, v) in enumerate(rows)]
    df = spark.createDataFrame(keyed, "metric string, key string, value double")
    one = {tuple(r) for r in top_fraction_boards(df.repartition(1), "metric", "value", "key", fraction).collect()}
    many = {
        tuple(r)
        for r in top_fraction_boards(
            df.repartition(3), "metric", "value", "key", fraction, partitions=partitions
        ).collect()
    }
    assert one == many
    for metric in {m for m, _, _ in keyed}:
        n = sum(1 for m, _, _ in keyed if m == metric)
        assert sum(1 for r in one if r[0] == metric and r[3] == "top") == round(n * fraction)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 9)), min_size=1, max_size=30))
def test_inverting_twice_changes_nothing(spark, deciles):
    from pyspark.sql import functions as F

    from metrolens.operators import invert_rank

    df = spark.createDataFrame([(i, d) for i, d in enumerate(deciles)], "i int, decile int")
    back = df.select("i", invert_rank("decile").alias("decile")).select("i", invert_rank("decile").alias("decile"))
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.select("i", F.col("decile")).collect())


def test_metro_sums_equal_sums_of_mapped_counties(spark, data_root):
    from metrolens.plans.geography import load_crosswalk
    from metrolens.plans.population import MEASURES, county_panel, metro_panel
    from metrolens.sources import read_table

    folder = f"{data_root}/odd"
    pop = read_table(spark, folder, "population_estimates")
    cw = load_crosswalk(spark, folder, ["cbsa"])
    metro = {(r.cbsa, r.year): r for r in metro_panel(pop, cw).collect()}
    members = {r.county_fips: r.cbsa for r in cw.collect() if r.cbsa is not None}
    expected = {}
    for r in county_panel(pop).collect():
        cbsa = members.get(r.county_fips)
        if cbsa is None:
            continue
        acc = expected.setdefault((cbsa, r.year), {m: [] for m in MEASURES})
        for m in MEASURES:
            if r[m] is not None:
                acc[m].append(r[m])
    assert set(metro) == set(expected)
    for key, acc in expected.items():
        for m in MEASURES:
            assert metro[key][m] == (sum(acc[m]) if acc[m] else None)
            assert metro[key][f"{m}_counties"] == len(acc[m])


@pytest.mark.parametrize("partitions", [1, 7])
def test_county_summary_does_not_depend_on_partitioning(spark, data_root, partitions):
    from metrolens.plans.population import county_panel, county_summary
    from metrolens.sources import read_table

    panel = county_panel(read_table(spark, f"{data_root}/odd", "population_estimates"))
    base = {tuple(r) for r in county_summary(panel).collect()}
    shuffled = {tuple(r) for r in county_summary(panel.repartition(partitions)).collect()}
    assert shuffled == base
