"""Neighbours, growth types, price links, raking and bounds against brute force on small made-up tables."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from metrolens.operators import clusters, neighbours
from metrolens.plans import employment, likeness, raking


@pytest.mark.parametrize("cell", [7, 40, 2000])
def test_neighbours_are_exact_whatever_the_cells(spark, monkeypatch, cell):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell)
    random = np.random.default_rng(cell)
    points = np.round(random.standard_normal((150, 3)) * [1, 1, 4], 1)
    points[20:50] = points[3]
    names = [f"m{i:03}" for i in range(150)]
    table = spark.createDataFrame([(n, p.tolist()) for n, p in zip(names, points, strict=True)], "cbsa string, point array<double>").repartition(4)
    found = neighbours.nearest_neighbours(table, "cbsa", 5).toPandas().sort_values(["cbsa", "position"])
    assert len(found) == 150 * 5
    for name, rows in found.groupby("cbsa"):
        distances = np.sqrt(((points - points[names.index(name)]) ** 2).sum(axis=1))
        order = sorted((d, n) for d, n in zip(distances, names, strict=True) if n != name)[:5]
        assert rows["position"].tolist() == [1, 2, 3, 4, 5]
        assert rows["neighbour"].tolist() == [n for _, n in order]
        assert rows["distance"].tolist() == pytest.approx([d for d, _ in order])


def test_few_points_have_few_neighbours(spark):
    schema = "cbsa string, point array<double>"
    assert neighbours.nearest_neighbours(spark.createDataFrame([], schema), "cbsa", 5).collect() == []
    pair = neighbours.nearest_neighbours(spark.createDataFrame([("a", [0.0]), ("b", [2.0])], schema), "cbsa", 5).collect()
    assert sorted(map(tuple, pair)) == [("a", "b", 1, 2.0), ("b", "a", 1, 2.0)]


def test_groups_are_as_good_as_many_random_starts(spark):
    random = np.random.default_rng(1)
    points = np.vstack([random.normal(centre, 0.3, (30 + 10 * i, 4)) for i, centre in enumerate(random.normal(0, 2, (5, 4)))])
    rows = [(f"{i:04}", p.tolist()) for i, p in enumerate(points)]
    schema = "cbsa string, point array<double>"
    found = clusters.group_points(spark.createDataFrame(rows, schema).repartition(5), "cbsa", 5).toPandas().sort_values("cbsa")
    again = clusters.group_points(spark.createDataFrame(rows[::-1], schema).repartition(2), "cbsa", 5).toPandas().sort_values("cbsa")
    assert found["group"].tolist() == again["group"].tolist()
    sizes = found["group"].value_counts().sort_index()
    assert sizes.index.tolist() == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    means = np.stack([points[found["group"] == g].mean(axis=0) for g in range(1, 6)])
    assert found["distance"].to_numpy() == pytest.approx(np.linalg.norm(points - means[found["group"] - 1], axis=1), abs=1e-6)
    best = min(clusters._settle(points, points[random.choice(len(points), 5, replace=False)])[1] for _ in range(20))
    assert (found["distance"] ** 2).sum() <= 1.05 * best


def test_few_different_points_make_few_groups(spark):
    schema = "cbsa string, point array<double>"
    rows = spark.createDataFrame([("a", [0.0, 1.0]), ("b", [1.0, 0.0]), ("c", [1.0, 0.0])], schema)
    assert sorted(map(tuple, clusters.group_points(rows, "cbsa", 6).collect())) == [("a", 2, 0.0), ("b", 1, 0.0), ("c", 1, 0.0)]
    assert clusters.group_points(rows.where("false"), "cbsa", 6).collect() == []


@pytest.mark.parametrize("block", [4, 500])
def test_price_links_are_the_strongest(spark, monkeypatch, block):
    monkeypatch.setattr(likeness, "BLOCK_SERIES", block)
    random = np.random.default_rng(block)
    common = random.normal(0, 0.01, 60)
    prices = {}
    for i in range(14):
        growth = random.normal(0, 0.01, 60) + common * random.random()
        prices[f"s{i:02}"] = {m: v for m, v in enumerate(100 * np.cumprod(1 + growth)) if m >= i and random.random() > 0.05}
    prices["still"], prices["late"] = dict.fromkeys(range(60), 5.0), {m: m + 1.0 for m in range(40, 60)}
    rows = [(s, dt.date(2010 + m // 12, m % 12 + 1, 1), float(v)) for s, values in prices.items() for m, v in values.items()]
    found = likeness.price_tree(spark.createDataFrame(rows, "series_id string, date date, value double").repartition(4)).toPandas()
    wide = pd.DataFrame(prices).reindex(range(60))
    growth = wide / wide.shift(1) - 1
    links = []
    for i, a in enumerate(sorted(prices)):
        for b in sorted(prices)[i + 1 :]:
            both = growth[[a, b]].dropna()
            if len(both) >= 24 and both.std().min() > 1e-12:
                links.append((a, b, both.corr().iloc[0, 1], len(both)))
    # The forest grows by the strongest link between two of its trees.
    tree, expected = {s: {s} for s in prices}, set()
    for a, b, correlation, months in sorted(links, key=lambda link: -link[2]):
        if tree[a] is not tree[b]:
            tree[a] |= tree[b]
            for s in tree[b]:
                tree[s] = tree[a]
            expected.add((a, b, round(correlation, 9), months))
    assert len(found) == 13
    assert {(r.series_a, r.series_b, round(r.correlation, 9), r.months) for r in found.itertuples()} == expected


COUNTIES = "county_fips string, state string, cbsa string, population long"


def test_raked_counties_meet_both_totals(spark):
    random = np.random.default_rng(5)
    rows = [(f"{i:03}", f"s{i % 4}", None if i % 5 == 0 else f"m{i % 7}", int(random.integers(1000, 90_000))) for i in range(80)]
    truth = {r[0]: r[3] * random.uniform(0.8, 1.3) for r in rows}
    total = lambda at, name: sum(truth[r[0]] for r in rows if r[at] == name)
    metros = spark.createDataFrame([(m, total(2, m)) for m in ("m0", "m1", "m2", "m3", "m4", "m5")], "cbsa string, metro_total double")
    states = {s: total(1, s) for s in ("s0", "s1", "s2", "s3")}
    found = raking.rake_counties(spark.createDataFrame(rows, COUNTIES).repartition(3), metros, states).toPandas()
    assert len(found) == 80 and found["state_gap"].abs().max() < 0.1
    for state, own in found.groupby("state_fips"):
        assert own["raked_population"].sum() == pytest.approx(states[state], rel=1e-6)
    for metro, own in found.groupby("cbsa"):
        if metro != "m6":
            assert own["raked_population"].sum() == pytest.approx(total(2, metro), rel=1e-9)
    # Every county's factor is one of its metro times one of its state.
    factor = (found["raked_population"] / found["population"]).groupby([found["cbsa"].fillna("-"), found["state_fips"]])
    assert factor.agg(lambda f: f.max() / f.min()).max() == pytest.approx(1)
    ratio = np.log(factor.first().unstack())
    assert (ratio.sub(ratio["s0"], axis=0).std() < 1e-5).all()


def test_raking_with_contradicting_or_missing_totals(spark):
    rows = [("1", "a", "m", 100), ("2", "a", "m", 300), ("3", "b", None, 50), ("4", "c", "n", 0), ("5", "d", None, 7)]
    metros = spark.createDataFrame([("m", 800.0), ("n", 10.0)], "cbsa string, metro_total double")
    found = {r.county_fips: r for r in raking.rake_counties(spark.createDataFrame(rows, COUNTIES), metros, {"a": 1000.0, "b": 100.0, "c": 5.0, "d": None}).collect()}
    assert [found[i].raked_population for i in "12345"] == pytest.approx([200, 600, 100, 0, 7])
    assert [found[i].state_gap for i in "1345"] == [pytest.approx(200), pytest.approx(0), 5, None]


def plain_bounds(rows):
    """Bounds of one area and year by walking the tree. `rows` maps (owner, industry) to employment, None if suppressed."""
    group_of = {sector: group for group, sectors in employment.SECTORS.items() for sector in sectors}

    def parent(node):
        owner, industry = node
        above = [("0", "10")] if owner != "0" else []
        if industry != "10":
            above = [(owner, "10"), *above]
        if industry in group_of:
            above = [(owner, group_of[industry]), *above]
        return next((a for a in above if a in rows), None)

    below = {node: [n for n in rows if parent(n) == node] for node in rows}
    lower = lambda node: rows[node] if rows[node] is not None else sum(map(lower, below[node]))

    def upper(node):
        if rows[node] is not None:
            return rows[node]
        above = parent(node)
        top = None if above is None else upper(above)
        return None if top is None else top - sum(lower(n) for n in below[above] if n != node)

    return {node: (lower(node), upper(node)) for node in rows if rows[node] is None}


def test_bounds_of_suppressed_employment(spark):
    random = np.random.default_rng(9)
    nodes = [("0", "10"), *((owner, industry) for owner in "1235" for industry in ["10", *employment.SECTORS, *(s for group in employment.SECTORS.values() for s in group)])]
    rows, expected = [], {}
    for area in range(12):
        for year in (2017, 2018):
            present = [n for n in nodes if random.random() < 0.3 + 0.06 * area]
            tree = {n: None if random.random() < 0.5 else int(random.integers(0, 10_000)) for n in present}
            rows += [(f"a{area}", o, i, year, "0", "A", v is None, None if v is None else float(v)) for (o, i), v in tree.items()]
            expected |= {(f"a{area}", o, i, year): bounds for (o, i), bounds in plain_bounds(tree).items()}
    rows += [("a1", "0", "1011", 2018, "0", "A", True, None), ("a1", "5", "999", 2018, "0", "A", True, None), ("a1", "5", "10", 2018, "3", "A", True, None)]
    table = spark.createDataFrame(rows, "area_fips string, own_code string, industry_code string, year int, size_code string, qtr string, suppressed boolean, annual_avg_emplvl double")
    found = {tuple(r)[:4]: r for r in employment.bound_suppressed(table.repartition(4)).collect()}
    assert {key: (r.lower, r.upper) for key, r in found.items()} == expected
    assert all(r.conflict == (r.upper is not None and r.upper < r.lower) for r in found.values())


def test_employment_slices(spark, tmp_path):
    measures = [(m, 5) for m in employment.MEASURES]
    row = lambda area, size, year, qtr: dict([("area_fips", area), ("own_code", "0"), ("industry_code", "10"), ("agglvl_code", "70"), ("size_code", size), ("year", year), ("qtr", qtr), ("disclosure_code", "N"), *measures])
    rows = [row("C1999", "0", 2018, "A"), row("C1999", "0", 2018, "A"), row("C1999", "0", 2017, "A"), row("01001", "0", 2018, "1"), row("01001", "3", 2018, "1"), row("01003", "3", 2018, "A")]
    spark.createDataFrame(pd.DataFrame(rows)).write.parquet(str(tmp_path / "employment_annual.parquet"))
    pick = lambda **which: sorted((r.area_fips, r.size_code, r.year, r.qtr) for r in employment.employment_slice(spark, str(tmp_path), **which).collect())
    assert pick(area="c1999") == [("C1999", "0", 2018, "A")]
    assert pick(area="1001") == pick() == []
    assert pick(area="01001", quarter="1") == [("01001", "0", 2018, "1"), ("01001", "3", 2018, "1")]
    assert pick(size="3") == [("01001", "3", 2018, "1")]
    plan = employment.employment_slice(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "In(area_fips" in plan.split("PushedFilters")[1]


def test_yearly_files_are_appended_by_name(spark):
    first = spark.createDataFrame([("01001", 2016, 7, 70), ("01001", 2016, 7, 70)], "area_fips string, year long, annual_avg_emplvl long, taxable_annual_wages long")
    second = spark.createDataFrame([(8, 2017, 0.5, "01001")], "annual_avg_emplvl int, year int, lq_annual_avg_emplvl double, area_fips string")
    rows = employment.append_yearly_files([second, first]).select("area_fips", "year", "annual_avg_emplvl", "taxable_annual_wages", "lq_annual_avg_emplvl", "qtr").collect()
    assert sorted(map(tuple, rows)) == [("01001", 2016, 7, 70, None, None)] * 2 + [("01001", 2017, 8, None, 0.5, None)]
