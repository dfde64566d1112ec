"""Conservation laws of the pipeline on the delivered tables."""

from decimal import Decimal

from pyspark.sql import functions as F

from medsupply.functions import parse_measure
from medsupply.plans.warehouse import warehouse
from medsupply.sources.feeds import FACT_MEASURES, FEEDS, MEASURES


def _sums(df, cols):
    row = df.agg(*[F.sum(c).alias(c) for c in cols]).collect()[0]
    return {c: row[c] or Decimal(0) for c in cols}


def test_ingest_keeps_every_measure_total(spark, odd_dir):
    w = warehouse(spark, odd_dir)
    raw = w.raw("prescribing_rows")
    want = _sums(raw.select(*[parse_measure(m).alias(m) for m in MEASURES]), MEASURES)
    assert _sums(w.interim("EPD"), MEASURES) == want


def test_mapped_plus_quarantined_equals_input(spark, odd_dir):
    w = warehouse(spark, odd_dir)
    for feed in FEEDS:
        interim = _sums(w.interim(feed), FACT_MEASURES)
        mapped = _sums(w.harmonised(feed), FACT_MEASURES)
        quarantined = _sums(w.quarantine(feed), FACT_MEASURES)
        assert {m: mapped[m] + quarantined[m] for m in FACT_MEASURES} == interim, feed


def test_curation_step_counts_chain(spark, odd_dir):
    w = warehouse(spark, odd_dir)
    steps = w.curation_steps().collect()
    curated = {r["dataset"]: r["count"] for r in w.curated().groupBy("dataset").count().collect()}
    harmonised = {f: w.harmonised(f).count() for f in FEEDS}
    for ds in FEEDS:
        rows = sorted((r for r in steps if r["dataset"] == ds), key=lambda r: ["exclude", "remap", "keep_vmp", "flag", "purge"].index(r["step"]))
        assert rows[0]["rows_in"] == harmonised[ds]
        for a, b in zip(rows, rows[1:]):
            assert a["rows_out"] == b["rows_in"]
        assert rows[-1]["rows_out"] == curated.get(ds, 0)


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    from medsupply.plans import queries

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, queries.shortage_summary(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, queries.shortage_summary(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
