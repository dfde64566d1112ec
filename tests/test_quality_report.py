"""The quality report is one valid JSON document covering every curated table."""

import json
from decimal import Decimal

import pytest

from medsupply.operators import quality, value_counts
from medsupply.plans import queries
from medsupply.plans.warehouse import CURATED_SCHEMA, warehouse


def test_report_is_one_nested_document(spark, small_dir):
    rows = queries.quality_report(spark, small_dir).collect()
    assert len(rows) == 1
    doc = json.loads(rows[0]["report"])
    assert doc["run_id"] == rows[0]["run_id"]
    assert set(doc["tables"]) == {"EPD", "PCA", "SCMD"}
    for table in doc["tables"].values():
        assert {"summary", "missingness", "duplicates", "schema", "signs", "domains", "numeric_profile", "cardinality", "coherence", "key_coverage"} <= set(table)
        assert len(table["cardinality"]) == 13 and len(table["signs"]) == 5
    assert {"code_consistency", "dates", "curation_steps", "unmapped_impact"} <= set(doc["cross_table"])
    assert len(doc["cross_table"]["curation_steps"]) == 15


def test_value_counts_answer_like_the_checks_on_rows(spark, small_dir):
    odd = [("EPD", None, " ", "", None, None, "9", "vmp ", *[None] * 5, None), *[("EPD", "1", "2", "3", "4", "5", "9", "VMP", -1, 0, -2, 3, 4, 1)] * 2, ("X", *[None] * 13)]
    fields = [(None if v is None else v if isinstance(v, str) or i == 13 else Decimal(v)) for row in odd for i, v in enumerate(row)]
    rows = [tuple(fields[i : i + 14]) for i in range(0, len(fields), 14)]
    curated = warehouse(spark, small_dir).curated().unionByName(spark.createDataFrame(rows, CURATED_SCHEMA)).cache()
    counts = value_counts.value_counts(curated).cache()
    for name in ("table_summary", "missingness", "cardinality", "sign_check", "domain_check", "coherence_check", "numeric_profile"):
        expected, got = getattr(quality, name)(curated), getattr(value_counts, name)(counts)
        assert got.columns == expected.columns
        in_order = lambda df: sorted((tuple(r) for r in df.collect()), key=lambda r: repr(r[:2]))
        for one, two in zip(in_order(got), in_order(expected), strict=True):
            assert one == pytest.approx(two) if name == "numeric_profile" and None not in one else one == two, name


def test_the_report_reads_the_curated_table_at_most_four_times(spark, small_dir):
    w = warehouse(spark, small_dir)
    plan = queries.quality_report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    # Value counts, product keys and repeated keys are written before, with a scan each.
    files = [line for line in plan.splitlines() if "Relation" in line and "GenericShortage" in line]
    assert w.curated().columns[-1] == "GenericShortage" and len(files) + 3 <= 4


def test_repeats_are_counted_without_shuffling_the_other_rows(spark, tmp_path):
    keys = [f"CAST(id % 5000 AS string) AS {k}" if k == "VMP_AMP" else f"CAST(NULL AS string) AS {k}" for k in quality.FACT_KEYS]
    measures = [f"CAST(id DIV 5002 AS decimal(38,6)) AS {m}" for m in quality.FACT_MEASURES]
    # Keys 0 to 3 come twice, the first two of them with equal measures.
    spark.range(5004).selectExpr("'EPD' AS dataset", *keys, *measures, "0 AS GenericShortage").write.parquet(f"{tmp_path}/facts")
    facts = spark.read.parquet(f"{tmp_path}/facts")
    quality.key_repeats(facts).write.parquet(f"{tmp_path}/repeats")
    found = quality.duplicate_summary(facts, repeats=spark.read.parquet(f"{tmp_path}/repeats"))
    assert [tuple(r) for r in found.collect()] == [("EPD", 5004, 2, 4)]
    assert [tuple(r) for r in quality.duplicate_summary(facts).collect()] == [("EPD", 5004, 2, 4)]
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()
