"""Approximate summaries stay within their stated error of a brute-force answer."""

import bisect

from pyspark.sql import functions as F

from medsupply.plans import queries
from medsupply.plans.warehouse import warehouse
from medsupply.sources.feeds import FACT_MEASURES


def test_quartiles_are_data_values_near_the_exact_rank(spark, small_dir):
    got = {(r["dataset"], r["measure"]): r for r in queries.approx_measure_quartiles(spark, small_dir).collect()}
    curated = warehouse(spark, small_dir).curated()
    for ds in ("EPD", "PCA", "SCMD"):
        rows = curated.where(F.col("dataset") == ds)
        for m in FACT_MEASURES:
            values = sorted(float(r[0]) for r in rows.select(m).collect() if r[0] is not None)
            n = len(values)
            r = got[(ds, m)]
            assert r["rows"] == n and r["min"] == values[0] and r["max"] == values[-1]
            for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
                assert q in values
                lo, hi = bisect.bisect_left(values, q), bisect.bisect_right(values, q) - 1
                target = p * (n - 1)
                assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_distinct_products_within_five_percent(spark, small_dir):
    got = {(r["dataset"], r["YEAR_MONTH"]): r for r in queries.approx_distinct_products(spark, small_dir).collect()}
    exact = (
        warehouse(spark, small_dir)
        .curated()
        .groupBy("dataset", "YEAR_MONTH")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("VMP_AMP").alias("products"))
        .collect()
    )
    assert len(exact) == len(got)
    for r in exact:
        a = got[(r["dataset"], r["YEAR_MONTH"])]
        assert a["rows"] == r["rows"]
        assert abs(a["products"] - r["products"]) <= 0.05 * r["products"]
