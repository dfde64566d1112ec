"""Physical plans: pruning and pushdown reach the Parquet scan."""

from pyspark.sql import functions as F

from medsupply.plans.warehouse import warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_prunes_folders_of_the_curated_table(spark, small_dir):
    curated = warehouse(spark, small_dir).curated()
    plan = _plan(curated.where((F.col("dataset") == "EPD") & F.col("YEAR_MONTH").isin("202501", "202502")).select("ACTUAL_COST"))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "dataset" in partition_filters and "EPD" in partition_filters
    assert "YEAR_MONTH" in partition_filters and "202501" in partition_filters
    assert "ReadSchema: struct<ACTUAL_COST:decimal(38,6)>" in plan


def test_raw_scans_read_only_needed_columns(spark, small_dir):
    w = warehouse(spark, small_dir)
    plan = _plan(w.raw("dispensing_rows", ["DISPENSER_ACCOUNT_TYPE"]).groupBy("DISPENSER_ACCOUNT_TYPE").count())
    assert "ReadSchema: struct<DISPENSER_ACCOUNT_TYPE:string>" in plan


def test_lookups_are_broadcast_not_shuffled(spark, small_dir):
    from medsupply.operators import harmonise

    w = warehouse(spark, small_dir)
    w.crosswalk()
    plan = _plan(harmonise.translate_codes(w.interim("EPD"), w.lookup("crosswalk")))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
