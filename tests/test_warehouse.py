"""Runs append to the ledger and leave one current copy of each table."""

import tempfile

from compare import diff

from medsupply.operators.harmonise import FACT_KEYS, mark_merged, reaggregate, split_mapped, translate_codes
from medsupply.sources.feeds import EPD, FACT_MEASURES, MEASURES


def test_facts_are_summed_with_few_months_in_each_task(spark):
    keys = [f"CAST(id % {40 if k == 'YEAR_MONTH' else 50} + 100 AS string) AS {k}" for k in FACT_KEYS]
    facts = reaggregate(spark.range(4000).selectExpr(*keys, *(f"CAST(1 AS decimal(38,6)) AS {m}" for m in FACT_MEASURES)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert facts.selectExpr("spark_partition_id()", "YEAR_MONTH").distinct().count() < 40 + tasks
        assert facts.count() == 200 and facts.agg({FACT_MEASURES[0]: "sum"}).first()[0] == 4000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_only_products_with_several_codes_are_summed_again(spark):
    codes = ["A", "B", "B ", "C", "D", "E"]
    places = [f"'x' AS {d}" for d in EPD.dims if d != "BNF_CODE"]
    interim = spark.createDataFrame([(c,) for c in codes], "BNF_CODE string").selectExpr(*places, "BNF_CODE", *(f"CAST(1 AS decimal(38,6)) AS {m}" for m in MEASURES))
    # B is spelled in two ways, C and D are one product, and F isn't used.
    rows = [("A", "1", "VMP", "r"), ("B", "2", "VMP", "r"), ("C", "3", "AMP", "r"), ("D", "3", "AMP", "r"), ("F", "1", "VMP", "r")]
    marked = mark_merged(spark.createDataFrame(rows, "BNF_CODE string, VMP_AMP string, VMP_AMP_TYPE string, release_file string"), interim)
    assert {r["BNF_CODE"]: r["merged"] for r in marked.collect()} == {"A": False, "B": True, "C": True, "D": True}
    mapped, quarantine = split_mapped(translate_codes(interim, marked))
    assert sorted((r["VMP_AMP"], int(r["NIC"])) for r in mapped.collect()) == [("1", 1), ("2", 2), ("3", 2)]
    assert [r["BNF_CODE"] for r in quarantine.collect()] == ["E"] and set(quarantine.columns) == set(interim.columns)
