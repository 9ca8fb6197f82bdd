"""Scans of landed files and small DataFrame helpers, checked on rows the tests build.

All file contents below are made up for the tests.
"""

import json

import pytest
from pyspark.sql import functions as F

from metrolens.functions import list_literal_items
from metrolens.operators import filter_complete_rows, normalize_names, project_columns, union_batches
from metrolens.sources import scan_business_patterns, scan_labor_series, select_by_catalog


def test_union_batches_keeps_duplicates_and_fills_missing_columns(spark):
    a = spark.createDataFrame([("01001", 1), ("01001", 1)], "county_fips string, x int")
    b = spark.createDataFrame([(2, "01003")], "y int, county_fips string")
    rows = sorted(union_batches([a, b]).collect(), key=lambda r: (r.county_fips, r.x or 0))
    assert [tuple(r) for r in rows] == [("01001", 1, None), ("01001", 1, None), ("01003", None, 2)]


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Area Fips` int, `own-code` int")
    assert normalize_names(df).columns == ["area_fips", "own_code"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a_b` int")
    with pytest.raises(ValueError):
        normalize_names(clash)


def test_project_columns_moves_labels_first(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], "a int, b int, c int, label int")
    assert project_columns(df, drop=["b"], first=["label"]).columns == ["label", "a", "c"]
    assert project_columns(df, keep=["c", "a"]).columns == ["c", "a"]


def test_filter_complete_rows(spark):
    df = spark.createDataFrame([("1", 5.0), ("2", None), (None, 1.0)], "k string, income double")
    assert [r.k for r in filter_complete_rows(df, ["k", "income"]).collect()] == ["1"]


def test_select_by_catalog_on_key_and_year(spark):
    rows = spark.createDataFrame(
        [("A", 2010, 1.0), ("A", 2011, 2.0), ("B", 2010, 3.0), ("C", 2010, 4.0)], "variable string, year int, v double"
    )
    catalog = spark.createDataFrame([("A",), ("B",), ("B",)], "variable string")
    got = sorted(tuple(r) for r in select_by_catalog(rows, catalog, ["variable"], years=[2010]).collect())
    assert got == [("A", 2010, 1.0), ("B", 2010, 3.0)]


def test_labor_series_flattening_matches_the_documents(spark, tmp_path):
    # Made-up series responses, one JSON document per file, with an unparsable value.
    docs = [
        {"Results": {"series": [
            {"seriesID": "LAUCN010010000000003", "data": [
                {"year": "2019", "period": "M12", "periodName": "December", "value": "2.9"},
                {"year": "2019", "period": "M11", "periodName": "November", "value": "-"},
            ]},
            {"seriesID": "LAUCN010030000000003", "data": [
                {"year": "2018", "period": "M01", "periodName": "January", "value": "4.1"},
            ]},
        ]}},
        {"Results": {"series": [{"seriesID": "CUUR0000SA0", "data": []}]}},
    ]
    for i, d in enumerate(docs):
        (tmp_path / f"part{i}.json").write_text(json.dumps(d, indent=2))
    got = sorted(tuple(r) for r in scan_labor_series(spark, str(tmp_path)).collect())
    expected = sorted(
        (s["seriesID"], int(p["year"]), p["period"], float(p["value"]) if p["value"] != "-" else None)
        for d in docs
        for s in d["Results"]["series"]
        for p in s["data"]
    )
    assert got == expected


def test_business_patterns_scan_types_counts_and_markers(spark, tmp_path):
    # A made-up two-row extract of the metro business-patterns layout.
    path = tmp_path / "cbp.txt"
    path.write_text(
        "MSA,NAICS,EMP_NF,EMP,QP1_NF,QP1,AP_NF,AP,EST,N<5,N5_9\n"
        '"01980","------","G",1200,"H",9000,"G",41000,75,40,N\n'
        '"01980","23----","J",0,"G",10,"G",50,3,N,1\n'
    )
    df = scan_business_patterns(spark, str(path))
    assert df.columns == ["msa", "naics", "emp_nf", "emp", "qp1_nf", "qp1", "ap_nf", "ap", "est", "n_lt5", "n5_9"]
    rows = sorted(df.collect(), key=lambda r: r.naics)
    assert rows[0].msa == "01980" and rows[0].emp == 1200 and rows[0].n5_9 is None and rows[0].n_lt5 == 40
    assert rows[1].n_lt5 is None and rows[1].emp_nf == "J"


def test_list_literal_items(spark):
    df = spark.createDataFrame([("['06037', '06059']",), ('["a"]',), ("not a list",)], "t string")
    got = [r.items for r in df.select(list_literal_items("t").alias("items")).collect()]
    assert got == [["06037", "06059"], ["a"], None]
    b = spark.createDataFrame([(bytearray(b"['x', 'y']"),)], "b binary")
    exploded = b.select(F.posexplode(list_literal_items("b", "UTF-8"))).collect()
    assert [(r.pos, r.col) for r in exploded] == [(0, "x"), (1, "y")]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_population_csv_round_trip(spark, data_root, tmp_path):
    from metrolens.sources import read_table, scan_population_csv

    table = read_table(spark, f"{data_root}/odd", "population_estimates")
    upper = table.select(*[table[c].alias(c.upper()) for c in table.columns])
    out = str(tmp_path / "population_csv")
    upper.write.option("header", True).csv(out)
    back = scan_population_csv(spark, out, encoding="UTF-8")
    assert back.columns == table.columns
    assert [f.dataType for f in back.schema] == [f.dataType for f in table.schema]
    assert _rows(back) == _rows(table)


def test_employment_csv_round_trip_and_slices(spark, data_root, tmp_path):
    from metrolens.sources import read_table, scan_employment_csv

    table = read_table(spark, f"{data_root}/odd", "employment_annual")
    out = str(tmp_path / "employment_csv")
    table.write.option("header", True).csv(out)
    back = scan_employment_csv(spark, out)
    assert back.schema == spark.createDataFrame([], back.schema).schema
    assert back.columns == table.columns
    assert _rows(back) == _rows(table)
    area = table.select("area_fips").first()[0]
    assert scan_employment_csv(spark, out, area=area.lower()).count() == table.where(table.area_fips == area).count()


def test_population_csv_reads_latin1_and_keeps_codes(spark, tmp_path):
    from metrolens.sources import scan_population_csv

    # A made-up two-county extract, encoded as the publisher does (Latin-1).
    text = (
        "SUMLEV,STATE,COUNTY,STNAME,CTYNAME,CENSUS2010POP,POPESTIMATE2019,NPOPCHG_2019\n"
        "050,01,001,Alabama,Do\u00f1a Ana County,,1200,-3\n"
        "040,01,000,Alabama,Alabama,100,,\n"
    )
    (tmp_path / "pop.csv").write_bytes(text.encode("latin-1"))
    rows = {r.county: r for r in scan_population_csv(spark, str(tmp_path / "pop.csv")).collect()}
    assert rows["001"].ctyname == "Do\u00f1a Ana County" and rows["001"].state == "01"
    assert rows["001"].census2010pop is None and rows["001"].popestimate2019 == 1200 and rows["001"].npopchg_2019 == -3
    assert rows["000"].sumlev == "040" and rows["000"].census2010pop == 100


def test_json_records_at_a_caller_supplied_path(spark, tmp_path):
    from metrolens.sources import scan_json_records

    # Made-up regional GDP responses: records sit under Results.Data.
    docs = [
        {"Results": {"Data": [{"GeoFips": "10180", "TimePeriod": "2018", "DataValue": "7,115"},
                              {"GeoFips": "10420", "TimePeriod": "2018", "DataValue": "(NA)"}]}},
        {"Results": {"Data": [{"GeoFips": "10180", "TimePeriod": "2019", "DataValue": "7,302"}]}},
    ]
    for i, d in enumerate(docs):
        (tmp_path / f"gdp{i}.json").write_text(json.dumps(d, indent=1))
    schema = "Results struct<Data: array<struct<GeoFips: string, TimePeriod: string, DataValue: string>>>"
    rows = scan_json_records(spark, str(tmp_path), schema, "Results.Data")
    assert rows.columns == ["GeoFips", "TimePeriod", "DataValue"]
    assert sorted(tuple(r) for r in rows.collect()) == sorted(
        (x["GeoFips"], x["TimePeriod"], x["DataValue"]) for d in docs for x in d["Results"]["Data"]
    )


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_table_and_typed_scan_round_trip(spark, data_root, tmp_path, fmt):
    from metrolens.plans.geography import load_crosswalk
    from metrolens.sources import scan_typed_table, write_table

    table = load_crosswalk(spark, f"{data_root}/odd")
    options = {"header": "true"} if fmt == "csv" else {}
    path = write_table(table, str(tmp_path / f"crosswalk_{fmt}"), fmt=fmt, **options)
    back = scan_typed_table(spark, path, table.schema, fmt=fmt, **options)
    assert back.schema == table.schema
    assert _rows(back) == _rows(table)


def test_partitioned_write_round_trip(spark, data_root, tmp_path):
    from metrolens.plans.population import county_panel
    from metrolens.sources import read_table, write_table

    panel = county_panel(read_table(spark, f"{data_root}/odd", "population_estimates"))
    path = write_table(panel, str(tmp_path / "panel"), partition_by=["year"])
    back = spark.read.schema(panel.schema).parquet(path).select(*panel.columns)
    assert _rows(back) == _rows(panel)
