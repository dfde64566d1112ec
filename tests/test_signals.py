"""Histories, supply signals and redeliveries on small tables made up for the tests, worked out by hand."""

import datetime as dt

import pytest

from medsupply.operators import history, signals, substances
from medsupply.plans import queries, redeliveries
from medsupply.plans.warehouse import warehouse
from medsupply.sources.feeds import MEASURES


def test_a_meaning_that_returns_begins_a_new_run(spark):
    files = ["map_old.xlsx", "map_20230101.xlsx", "map_20230201.xlsx", "map_20230301.xlsx"]
    codes = ["1", "1", "2", "1"]
    rows = [(f, "vmp ", "B1", c) for f, c in zip(files, codes)] + [(files[0], "AMP", "B2", "7"), (files[3], "AMP", "B2", "7")] * 2
    found = history.crosswalk_history(spark.createDataFrame(rows, "release_file string, level string, bnf_code string, snomed_code string"))
    assert {tuple(r) for r in found.collect()} == {
        ("B1", files[0], files[1], "1", "VMP", 2, False), ("B1", files[2], files[2], "2", "VMP", 1, False), ("B1", files[3], files[3], "1", "VMP", 1, True),
        ("B2", files[0], files[0], "7", "AMP", 1, False), ("B2", files[3], files[3], "7", "AMP", 1, True),
    }


def test_costs_grow_in_order_of_arrival(spark):
    files = spark.createDataFrame([(1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 2, 1)), (3, dt.datetime(2024, 3, 1))], "file_id long, delivered_at timestamp")
    rows = spark.createDataFrame([(1, "202401", "6"), (2, "202401", "3"), (2, "202401", "x"), (3, "202401", "-1"), (9, "202401", "5"), (1, "202402", "0")], "file_id long, YEAR_MONTH string, NIC string")
    found = history.revision_history(files, {"PCA": rows}).orderBy("YEAR_MONTH", "delivered_at", "file_id").collect()
    assert [(r["file_id"], r["rows_added"], float(r["cost_so_far"]), r["share_known"]) for r in found] == [(2, 2, 3, 3 / 8), (1, 1, 9, 9 / 8), (3, 1, 8, 1), (1, 1, 0, None)]


def test_suppliers_are_told_apart_by_name_only(spark):
    rows = [(" S", "202401", "b ltd ", "3"), ("S", "202401", "B LTD", "-1"), ("S", "202401", "A", "2"), ("S", "202401", "C", "-5"), ("S", "202401", " ", "9"), (None, "202401", "A", "9")]
    (row,) = signals.supplier_dependence(spark.createDataFrame(rows, "BNF_CHEMICAL_SUBSTANCE_CODE string, YEAR_MONTH string, SUPPLIER_NAME string, ITEMS string")).collect()
    assert tuple(row) == ("S", "202401", 2, "A", 0.5, 0.5)


def test_surges_are_measured_against_earlier_months(spark):
    rows = [("EPD", "A", "R", f"2024{m:02}", m) for m in range(1, 5)] + [("EPD", "B", None, "202402", 5), ("PCA", "C", "R", "202312", 5)]
    curated = spark.createDataFrame(rows, "dataset string, VMP_AMP string, REGION_CODE string, YEAR_MONTH string, ITEMS int")
    found = {(r["VMP_AMP"], r["month"].month): (float(r["items"]), r["usual"], r["surge"]) for r in signals.regional_demand_surges(curated, 2).collect()}
    rising, falling = pytest.approx(1.5 / 0.5**0.5), pytest.approx(-(0.5**0.5))
    assert found == {("A", 3): (3, 1.5, rising), ("A", 4): (4, 2.5, rising), ("B", 3): (0, 2.5, falling), ("B", 4): (0, 2.5, falling)}
    assert signals.regional_demand_surges(curated.limit(0)).count() == 0


def test_open_shortages_never_end(spark):
    # A: two months, then one that is open; B: one month, listed twice; C: three months, open.
    listed = [("A", "202312"), ("A", "202401"), ("A", "202404"), (" B", "202401 "), ("B", "202401"), ("C", "202402"), ("C", "202403"), ("C", "202404"), ("D", "2024"), ("", "202401")]
    episodes = signals.shortage_episodes(spark.createDataFrame(listed, "VMP string, YearMonth string"))
    assert {(r["VMP_AMP"], r["months"], r["is_open"]) for r in episodes.collect()} == {("A", 2, False), ("A", 1, True), ("B", 1, False), ("C", 3, True)}
    dimension = spark.createDataFrame([("A", "VMP", "1"), ("B", "VMP", "1"), ("C", "VMP", "1"), ("C", "AMP", "2")], "VMP_AMP string, VMP_AMP_TYPE string, BNF_CHAPTER string")
    found = signals.shortage_durations(episodes, dimension).orderBy("duration").collect()
    assert [tuple(r) for r in found] == [("1", 1, 4, 1, 0.75), ("1", 2, 2, 1, 0.375), ("1", 3, 1, 0, 0.375)]
    assert signals.shortage_durations(signals.shortage_episodes(spark.createDataFrame([], "VMP string, YearMonth string")), dimension).count() == 0


def test_substances_are_found_as_whole_words(spark):
    known = spark.createDataFrame([("1", "Sodium", "a"), ("2", "Sodium  chloride", "b"), ("3", "Iron", "c"), ("4", "sodium chloride", "d"), ("5", "Co-x (new)", "e"), ("6", None, "f")], "BNF_CHEMICAL_SUBSTANCE_CODE string, BNF_CHEMICAL_SUBSTANCE string, BNF_CHAPTER string")
    names = {"p": "SODIUM chloride 5% bags", "q": "Environ tablets", "r": " Sodium\tlactate", "s": "Gel co-X (new)/iron", "t": None, "u": "Iron2"}
    products = spark.createDataFrame([(*item, 1) for item in names.items()], "VMP_AMP string, product_name string, cost int")
    assert {r["VMP_AMP"]: r["BNF_CHEMICAL_SUBSTANCE_CODE"] for r in substances.place_by_name(products, known).collect()} == {"p": "2", "q": None, "r": "1", "s": "5", "t": None, "u": None}


def test_redeliveries_replace_what_was_held(spark, small_dir):
    w = warehouse(spark, small_dir)
    updated = queries.apply_redeliveries(spark, small_dir)
    assert updated.count() == updated.select(*redeliveries.DIMENSIONS, "feed").distinct().count()
    report = redeliveries.delivery_report(w).where("readable").fillna(0).toPandas()
    for feed in ("EPD", "PCA", "SCMD"):
        sums = {m: f"sum({m})" for m in MEASURES}
        now, before = (rows.selectExpr(*sums.values()).first() for rows in (updated.where(f"feed = '{feed}'"), w.interim(feed)))
        own = report[report["feed"] == feed]
        for i, m in enumerate(MEASURES):
            sent, held = (sum(float(v or 0) for v in own[f"{side}_{m}"]) for side in ("sent", "held"))
            assert float(now[i]) == pytest.approx(float(before[i]) - held + sent)
