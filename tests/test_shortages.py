"""Shortage reports and models on small tables made up for the tests."""

import datetime as dt

import pytest

from medsupply.operators import shortages

CASES = "VMP_AMP string, month date, " + ", ".join(f"{c} double" for c in shortages.RISK_FEATURES) + ", label double"


def _curated(spark, rows):
    columns = "dataset string, VMP_AMP string, YEAR_MONTH string, NIC decimal(38,6), ITEMS decimal(38,6), TOTAL_QUANTITY decimal(38,6), GenericShortage int"
    return spark.createDataFrame(rows, "d string, p string, m string, nic int, items int, units int, s int").selectExpr(
        "d dataset", "p VMP_AMP", "m YEAR_MONTH", "cast(nic as decimal(38,6)) NIC", "cast(items as decimal(38,6)) ITEMS", "cast(units as decimal(38,6)) TOTAL_QUANTITY", "s GenericShortage"
    ).to(spark.createDataFrame([], columns).schema)


def test_prices_listed_twice_do_not_multiply_costs(spark):
    curated = _curated(spark, [("PCA", "A", "202401", 10, 1, 10, 0), ("PCA", "A", "202402", 30, 1, 10, 1), ("PCA", "A", "202402", 30, 1, 10, 1), ("EPD", "A", "202402", 9, 9, 9, 1)])
    prices = spark.createDataFrame([(1, "202402 ", "A", "50"), (2, "202402", " A", "60"), (3, "202402", "A", "n/a")], "row_pos long, YearMonth string, VMP string, Price_Concession string")
    packs = spark.createDataFrame([(1, "A", "30"), (2, "A", "0"), (3, "A", None)], "row_pos long, VMP string, Pack_Quantity string")
    (row,) = shortages.concession_cost_impact(curated, prices, packs).collect()
    assert (row["concession_unit_cost"], row["usual_unit_cost"], float(row["quantity"]), row["extra_cost"]) == (2.0, 1.0, 20.0, 20.0)


def test_equal_profiles_share_a_group(spark):
    profiles = spark.createDataFrame([("A", 1.0, 0.0, 0.0), ("B", 1.0, 0.0, 0.0), ("C", 9.0, 2.0, 0.0)], "VMP_AMP string, log_cost double, variation double, shortage_share double")
    groups = {r["VMP_AMP"]: r["cluster"] for r in shortages.product_clusters(profiles).collect()}
    assert groups["A"] == groups["B"] != groups["C"]
    assert shortages.product_clusters(profiles.limit(0)).count() == 0


def test_cases_know_nothing_of_later_months(spark):
    rows = [("PCA", "A", f"2024{m:02}", 10 * m, m, m, int(m == 3)) for m in range(1, 7)]
    listed = spark.createDataFrame([("202403", "A"), (" 202405", "A ")], "YearMonth string, VMP string")
    full = {r["month"]: r for r in shortages.shortage_cases(_curated(spark, rows), listed).collect()}
    cut = {r["month"]: r for r in shortages.shortage_cases(_curated(spark, rows[:4]), listed).collect()}
    assert all(full[m] == cut[m] for m in cut)
    assert [full[dt.date(2024, m, 1)]["label"] for m in range(1, 7)] == [0, 1, 0, 1, 0, 0]


@pytest.mark.parametrize("months", [5, 20])
def test_risk_covers_the_last_labelled_months(spark, months):
    rows = [
        (f"P{p}", dt.date(2022 + m // 12, m % 12 + 1, 1), *[float(p < 5)] * len(shortages.RISK_FEATURES), float(p < 5)) for p in range(20) for m in range(months)
    ]
    found = shortages.shortage_risk(spark.createDataFrame(rows, CASES)).collect()
    assert len(found) == 20 * min(months - 1, 6)
    assert all(r["risk"] == pytest.approx(r["actual"]) for r in found)
