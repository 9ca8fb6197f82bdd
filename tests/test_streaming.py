"""Incremental loads: arbitrary batching, replays, late old revisions and restarts give the batch result."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import pytest

from metrolens.plans.series import current_observations
from metrolens.plans.survey import survey_rows
from metrolens.sources import read_table
from metrolens.streaming import releases
from metrolens.streaming import load_series_stream, load_survey_stream, read_series_table, read_survey_table
from metrolens.streaming.upserts import merge_series_batch, merge_survey_batch
from tests.compare import _close, _norm, _sort_key


def _rows(df):
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_sort_key)


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all(_close(p, q) for p, q in zip(x, y)), (x, y)


def _land(table: pa.Table, folder: str, parts: int, seed: int) -> None:
    """Write the rows of ``table`` in shuffled order as ``parts`` flat Parquet files under ``folder``."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    shuffled = table.take(pa.array(order, type=pa.int64()))
    size = max(1, table.num_rows // parts + 1)
    for i in range(0, table.num_rows, size):
        pq.write_table(shuffled.slice(i, size), f"{folder}/part-{seed}-{i}.parquet")


def _arrow(data: str, name: str) -> pa.Table:
    return pq.read_table(f"{data}/{name}.parquet")


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_survey_stream_matches_batch(spark, data_root, tmp_path, table_set):
    data = f"{data_root}/{table_set}"
    payloads = read_table(spark, data, "survey_payloads")
    landing, target, progress = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "progress")
    raw = _arrow(data, "survey_payloads")
    even = pc.equal(pc.bit_wise_and(raw["fetch_id"], 1), 0)
    _land(raw.filter(even), landing, 3, seed=1)
    load_survey_stream(spark, landing, target, progress, max_files_per_trigger=1)
    # A restart picks up only the newly landed files; the whole table landed again is a replay.
    _land(raw.filter(pc.invert(even)), landing, 4, seed=2)
    _land(raw, landing, 2, seed=3)
    load_survey_stream(spark, landing, target, progress, max_files_per_trigger=2)
    _same(_rows(read_survey_table(spark, target)), _rows(survey_rows(payloads)))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_series_stream_matches_batch(spark, data_root, tmp_path, table_set):
    data = f"{data_root}/{table_set}"
    series = read_table(spark, data, "macro_series")
    landing, target, progress = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "progress")
    # Newest loads first, older revisions later: late old revisions must not win.
    raw = _arrow(data, "macro_series")
    recent = pc.greater_equal(raw["loaded_at"], pa.scalar(dt.datetime(2010, 1, 1), type=raw.schema.field("loaded_at").type))
    _land(raw.filter(recent), landing, 2, seed=4)
    load_series_stream(spark, landing, target, progress, max_files_per_trigger=1)
    _land(raw.filter(pc.invert(recent)), landing, 3, seed=5)
    load_series_stream(spark, landing, target, progress)
    _land(raw, landing, 1, seed=6)
    load_series_stream(spark, landing, target, progress)
    expected = current_observations(series).select("series_id", "date", "value", "loaded_at")
    _same(_rows(read_series_table(spark, target)), _rows(expected))


def test_an_empty_newest_fetch_replaces_an_older_one(spark, tmp_path):
    """Fetches made up for the test: the later one has no county."""
    body = '[["NAME","V","state","county"],["A, B","5","01","001"]]'
    rows = [(1, "V", 2015, dt.datetime(2020, 1, 1), body), (2, "V", 2015, dt.datetime(2020, 2, 1), "[]")]
    payloads = spark.createDataFrame(rows, "fetch_id long, variable string, year int, fetched_at timestamp, body string")
    target = str(tmp_path / "table")
    for fetch in (1, 2, 1):
        merge_survey_batch(payloads.where(f"fetch_id = {fetch}"), target)
    assert read_survey_table(spark, target).collect() == survey_rows(payloads).collect() == []


def test_a_stopped_series_batch_loses_nothing(spark, tmp_path):
    """Observations made up for the test; a batch stops after some of its files were written and is then replayed."""
    schema = "series_id string, date date, value double, loaded_at timestamp"
    first = spark.createDataFrame([("s", dt.date(2020, m, 1), float(m), dt.datetime(2020, 6, 1)) for m in range(1, 7)], schema)
    second = spark.createDataFrame([("s", dt.date(2020, m, 1), m + 0.5, dt.datetime(2020, 7, 1)) for m in range(5, 9)], schema)
    target = str(tmp_path / "table")
    merge_series_batch(first, target)
    merge_series_batch(second.where("month(date) < 7"), target)
    merge_series_batch(second, target)
    found = {r.date.month: r.value for r in read_series_table(spark, target).collect()}
    assert found == {1: 1, 2: 2, 3: 3, 4: 4, 5: 5.5, 6: 6.5, 7: 7.5, 8: 8.5}
    files = len(list(Path(target).glob("*.parquet")))
    assert files <= 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_overdue_releases_whatever_the_order(spark, data_root, tmp_path, table_set):
    from metrolens.plans.duckdb_sql import OVERDUE_RELEASES_SQL
    from tests.compare import assert_same, duck_views

    data = f"{data_root}/{table_set}"
    landing, target, progress = (str(tmp_path / name) for name in ("landing", "table", "progress"))
    raw = _arrow(data, "macro_series")
    catalog = read_table(spark, data, "series_catalog")
    some = pc.equal(pc.day(raw["date"]), 1)
    _land(raw.filter(some), landing, 3, seed=7)
    releases.watch_releases(spark, landing, catalog, target, progress, max_files_per_trigger=1)
    _land(raw.filter(pc.invert(some)), landing, 2, seed=8)
    releases.watch_releases(spark, landing, catalog, target, progress, max_files_per_trigger=1)
    assert_same(releases.read_overdue(spark, target), duck_views(data), OVERDUE_RELEASES_SQL)


def test_a_missing_release_is_reported_once_it_is_due(spark, tmp_path):
    """Loads made up for the test: a monthly series misses a release, which arrives late after all."""
    catalog = spark.createDataFrame([("s", "M"), ("d", "D")], "series_id string, frequency string")
    batches = [
        [("s", dt.date(2020, 3, 1), dt.datetime(2020, 3, 10))],
        [("d", dt.date(2020, 5, 1), dt.datetime(2020, 5, 1))],
        [("d", dt.date(2020, 5, 4), dt.datetime(2020, 5, 4))],
        [("s", dt.date(2020, 4, 1), dt.datetime(2020, 5, 5))],
        [("s", dt.date(2020, 4, 1), dt.datetime(2020, 4, 20))],
    ]
    seen = []
    for number, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, "series_id string, date date, loaded_at timestamp_ntz").selectExpr("*", "1.0 AS value")
        # A batch is replayed after a stop.
        for _ in range(1 + number % 2):
            releases.report_batch(batch, number, catalog, str(tmp_path))
        seen.append([(r.expected_date.month, r.arrived_at) for r in releases.read_overdue(spark, str(tmp_path)).where("series_id = 's'").collect()])
    assert seen == [[], [], [(4, None)], [(4, dt.datetime(2020, 5, 5))], []]
