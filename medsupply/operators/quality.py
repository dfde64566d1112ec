"""Data-quality checks over the curated feed tables.

Each check takes the curated facts (with a ``dataset`` column naming the
feed table) and returns one small DataFrame. Wide checks compute every
column in one aggregation and unpivot the small result. Samples of offending values
are ranked within their group and cut to the sample size before collecting,
so no group's values are ever gathered whole.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from medsupply.functions import is_missing_text, pct, strip_ws, valid_month
from medsupply.operators.harmonise import FACT_KEYS
from medsupply.sources.feeds import FACT_MEASURES

# Columns of a curated feed table, in order.
TABLE_COLUMNS = FACT_KEYS + FACT_MEASURES + ("GenericShortage",)

# Allowed values per checked column, compared as text.
ALLOWED_VALUES = {"VMP_AMP_TYPE": ("VMP",), "GenericShortage": ("0", "1")}


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _missing(df: DataFrame, c: str) -> Column:
    if isinstance(df.schema[c].dataType, StringType):
        return is_missing_text(c)
    return F.col(c).isNull()


def _sample(values: DataFrame, group: Sequence[str], value: str, k: int, alias: str) -> DataFrame:
    """Per group, the k smallest values as a sorted array (ranked, cut, then collected)."""
    w = Window.partitionBy(*group).orderBy(value)
    top = values.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(*group).agg(F.array_sort(F.collect_list(value)).alias(alias))


def _missing_counts(curated: DataFrame, columns: Sequence[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("rows")] + [F.count_if(_missing(curated, c)).alias(c) for c in columns]
    return curated.groupBy("dataset").agg(*aggs)


def table_summary(curated: DataFrame, columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """Per table: rows, column count and how many columns hold a missing value."""
    m = _missing_counts(curated, columns)
    with_missing = sum((F.col(c) > 0).cast("int") for c in columns)
    return m.select("dataset", "rows", F.lit(len(columns)).alias("columns"), with_missing.cast("int").alias("columns_with_missing"))


def missingness(curated: DataFrame, columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """Missing count and percentage (2 dp) per table and column; complete columns omitted."""
    m = _missing_counts(curated, columns)
    stacked = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("missing")) for c in columns])
    long = m.select("dataset", "rows", F.inline(stacked)).where(F.col("missing") > 0)
    return long.select("dataset", "column", "missing", pct(F.col("missing"), F.col("rows"), 2).alias("pct")).orderBy(
        F.col("missing").desc(), "column"
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64("dataset", *keys)


def key_repeats(curated: DataFrame, keys: Sequence[str] = FACT_KEYS) -> DataFrame:
    """``dataset, hash, n``: rows for each hash of a fact key that several rows share, and the others together under null."""
    counts = curated.groupBy("dataset", _key_hash(keys).alias("hash")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("dataset", F.when(F.col("n") > 1, F.col("hash")).alias("hash")).agg(F.sum("n").alias("n"))


def duplicate_summary(
    curated: DataFrame, keys: Sequence[str] = FACT_KEYS, columns: Sequence[str] = TABLE_COLUMNS, repeats: DataFrame | None = None
) -> DataFrame:
    """Surplus rows per table: whole-row repeats and fact-key repeats; nulls compare equal.

    Only rows whose key's hash repeats are compared in full. ``repeats`` has
    the result of :func:`key_repeats` if it is written already. Spark then
    broadcasts it if it is small, and doesn't shuffle the other facts.
    """
    repeats = key_repeats(curated, keys) if repeats is None else repeats
    shared = repeats.where("hash IS NOT NULL").select("hash")
    candidates = curated.withColumn("hash", _key_hash(keys)).join(shared, "hash", "left_semi")
    surplus = candidates.groupBy("dataset").agg(
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*columns))).alias("row_surplus"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))).alias("key_surplus"),
    )
    none = F.lit(0).cast("bigint")
    rows = repeats.select("dataset", F.col("n").alias("rows"), none.alias("row_surplus"), none.alias("key_surplus"))
    parts = rows.unionByName(surplus.select("dataset", none.alias("rows"), "row_surplus", "key_surplus"))
    return parts.groupBy("dataset").agg(*(F.sum(c).alias(c) for c in ("rows", "row_surplus", "key_surplus")))


def key_coverage(curated: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Share of each table's (code, level) keys found in the dimension, with a sample of misses."""
    keys = (
        curated.select("dataset", strip_ws("VMP_AMP").alias("code"), strip_ws("VMP_AMP_TYPE").alias("level"))
        .where(F.col("code").isNotNull())
        .distinct()
    )
    dim = (
        dimension.select(strip_ws("VMP_AMP").alias("code"), strip_ws("VMP_AMP_TYPE").alias("level"))
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    j = keys.join(dim, (keys["code"] == dim["code"]) & keys["level"].eqNullSafe(dim["level"]), "left").select(
        "dataset", keys["code"], F.col("_found").isNotNull().alias("matched")
    )
    counts = j.groupBy("dataset").agg(F.count(F.lit(1)).alias("keys"), F.count_if("matched").alias("matched"))
    miss = _sample(j.where(~F.col("matched")).select("dataset", "code").distinct(), ["dataset"], "code", k, "missing_sample")
    return counts.join(miss, "dataset", "left").select(
        "dataset",
        "keys",
        "matched",
        pct(F.col("matched"), F.col("keys"), 2).alias("matched_pct"),
        F.coalesce(F.col("missing_sample"), F.array().cast("array<string>")).alias("missing_sample"),
    )


def schema_check(curated: DataFrame, expected: Sequence[str] = TABLE_COLUMNS, tables: DataFrame | None = None) -> DataFrame:
    """Expected columns absent from each table and its column count per kind of type.

    ``tables`` has the names of the tables, if they are known without reading ``curated``.
    """
    table = curated.drop("dataset")
    missing = [c for c in expected if c not in table.columns]
    kinds = {"string": 0, "numeric": 0, "other": 0}
    for f in table.schema.fields:
        if isinstance(f.dataType, StringType):
            kinds["string"] += 1
        elif isinstance(f.dataType, NumericType):
            kinds["numeric"] += 1
        else:
            kinds["other"] += 1
    names = curated.select("dataset").distinct() if tables is None else tables
    return names.select(
        "dataset",
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        F.lit(kinds["string"]).alias("string_columns"),
        F.lit(kinds["numeric"]).alias("numeric_columns"),
        F.lit(kinds["other"]).alias("other_columns"),
    )


def date_check(tables: dict[str, DataFrame], column: str = "YEAR_MONTH", k: int = 5) -> DataFrame:
    """Share of month texts that parse as yyyyMM, per raw table, with up to k bad examples."""
    parts = []
    for name, df in tables.items():
        v = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull())
        counts = v.agg(F.count(F.lit(1)).alias("non_null"), F.count_if(valid_month("v")).alias("valid"))
        bad = (
            v.where(~valid_month("v"))
            .distinct()
            .orderBy("v")
            .limit(k)
            .agg(F.array_sort(F.collect_list("v")).alias("bad_examples"))
        )
        parts.append(
            counts.join(bad, how="left").select(
                F.lit(name).alias("table"),
                "non_null",
                "valid",
                pct(F.col("valid"), F.col("non_null"), 2).alias("valid_pct"),
                F.coalesce(F.col("bad_examples"), F.array().cast("array<string>")).alias("bad_examples"),
            )
        )
    return _union(parts)


def sign_check(curated: DataFrame, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    """Negative, zero and null counts of every measure per table."""
    aggs = []
    for m in measures:
        aggs += [
            F.count_if(F.col(m) < 0).alias(f"{m}__neg"),
            F.count_if(F.col(m) == 0).alias(f"{m}__zero"),
            F.count_if(F.col(m).isNull()).alias(f"{m}__null"),
        ]
    wide = curated.groupBy("dataset").agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__neg").alias("negative"),
                F.col(f"{m}__zero").alias("zero"),
                F.col(f"{m}__null").alias("nulls"),
            )
            for m in measures
        ]
    )
    return wide.select("dataset", F.inline(stacked))


def domain_check(curated: DataFrame, allowed: dict[str, Sequence[str]] = ALLOWED_VALUES) -> DataFrame:
    """Per table and checked column: distinct values, values outside the allowed set, and their rows."""
    parts = []
    for c, values in allowed.items():
        per_value = (
            curated.select("dataset", F.col(c).cast("string").alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("dataset", "value")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        unknown = ~F.col("value").isin(*values)
        parts.append(
            per_value.groupBy("dataset").agg(
                F.lit(c).alias("column"),
                F.count(F.lit(1)).alias("distinct_values"),
                F.array_sort(F.collect_list(F.when(unknown, F.col("value")))).alias("unknown_values"),
                F.coalesce(F.sum(F.when(unknown, F.col("n"))), F.lit(0)).cast("bigint").alias("unknown_rows"),
            )
        )
    return _union(parts)


def _long_measures(curated: DataFrame, measures: Sequence[str]) -> DataFrame:
    stacked = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v")) for m in measures])
    return curated.select("dataset", F.inline(stacked)).where(F.col("v").isNotNull())


def exact_quantiles(long: DataFrame, group: Sequence[str], probs: Sequence[float], value: str = "v", weight: Column | None = None) -> DataFrame:
    """Exact quantiles per group, interpolating linearly at position p(n − 1).

    A row counts ``weight`` times, once by default.

    No group is ever held in one task: distinct values are counted, range
    partitioned across the cluster and sorted; each range slice learns its
    offset within its group from a small table of slice totals, running
    counts inside a slice give every value its rank interval, and a
    broadcast of the (group × probability) targets picks the two values
    around each target rank.
    """
    group = list(group)
    counts = long.groupBy(*group, value).agg(F.sum(F.lit(1) if weight is None else weight).alias("_c"))
    slices = counts.sparkSession.sparkContext.defaultParallelism * 2
    # Checkpointed so that slice numbers stay fixed between the passes below.
    ranged = counts.repartitionByRange(slices, *group, value).withColumn("_slice", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_slice", *group).agg(F.sum("_c").alias("_t"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_slice", *group, F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_slice", *group).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.join(offsets, ["_slice", *group]).select(
        *group, value, "_c", (F.col("_off") + F.coalesce(F.sum("_c").over(within), F.lit(0))).alias("_start")
    )
    sizes = totals.groupBy(*group).agg(F.sum("_t").alias("n"))
    targets = sizes.select(
        *group, "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p")
    ).withColumn("_pos", F.col("p") * (F.col("n") - 1))
    targets = targets.withColumn("_lo", F.floor("_pos")).withColumn("_hi", F.ceil("_pos"))
    renamed = [f"_g{i}" for i in range(len(group))]
    t = targets.select(*[F.col(g).alias(r) for g, r in zip(group, renamed)], "p", "_pos", "_lo", "_hi")

    def hit(k: str) -> Column:
        return (F.col(k) >= F.col("_start")) & (F.col(k) < F.col("_start") + F.col("_c"))

    cond = F.col(group[0]) == F.col(renamed[0])
    for g, r in zip(group[1:], renamed[1:]):
        cond = cond & (F.col(g) == F.col(r))
    picked = ranked.join(t, cond & (hit("_lo") | hit("_hi"))).select(
        *group,
        "p",
        "_pos",
        F.when(hit("_lo"), F.col(value)).alias("_v_lo"),
        F.when(hit("_hi"), F.col(value)).alias("_v_hi"),
    )
    out = picked.groupBy(*group, "p").agg(F.max("_pos").alias("_pos"), F.max("_v_lo").alias("lo"), F.max("_v_hi").alias("hi"))
    return out.select(*group, "p", (F.col("lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("hi") - F.col("lo"))).alias("q"))


def numeric_profile(curated: DataFrame, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    """Exact five-number summary, 1.5 × IQR fences and outliers strictly outside them.

    Quantiles interpolate linearly at position p(n − 1); they are computed by
    :func:`exact_quantiles`, so no feed or measure is gathered into one task.
    """
    return profile(_long_measures(curated, measures).withColumn("n", F.lit(1)))


def profile(long: DataFrame) -> DataFrame:
    """The numeric profile of ``dataset, measure, v, n``, where ``n`` rows have the value ``v``."""
    extremes = long.groupBy("dataset", "measure").agg(
        F.sum("n").alias("n"), F.min("v").alias("min"), F.max("v").alias("max")
    )
    q = exact_quantiles(long, ["dataset", "measure"], [0.25, 0.5, 0.75], weight=F.col("n"))
    wide = q.groupBy("dataset", "measure").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    stats = extremes.join(wide, ["dataset", "measure"]).withColumn("iqr", F.col("q3") - F.col("q1"))
    stats = stats.withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr")).withColumn(
        "upper_fence", F.col("q3") + 1.5 * F.col("iqr")
    )
    # One row per feed and measure.
    fences = F.broadcast(stats.select("dataset", "measure", "lower_fence", "upper_fence"))
    out = long.join(fences, ["dataset", "measure"]).groupBy("dataset", "measure").agg(
        F.sum(F.when((F.col("v") < F.col("lower_fence")) | (F.col("v") > F.col("upper_fence")), F.col("n"))).alias("outliers")
    )
    return stats.join(out, ["dataset", "measure"], "left").select(
        "dataset",
        "measure",
        "min",
        "q1",
        "median",
        "q3",
        "max",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers"),
        pct(F.coalesce(F.col("outliers"), F.lit(0)), F.col("n"), 3).alias("outlier_pct"),
    )


def cardinality(curated: DataFrame, columns: Sequence[str] = TABLE_COLUMNS) -> DataFrame:
    """Distinct non-null values per table and column; constant when at most one."""
    counts = curated.groupBy("dataset").agg(*[F.count_distinct(c).alias(c) for c in columns])
    stacked = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("distinct_values")) for c in columns])
    return counts.select("dataset", F.inline(stacked)).withColumn("constant", F.col("distinct_values") <= 1)


def code_consistency(curated: DataFrame, dimension: DataFrame, k: int = 10) -> DataFrame:
    """Agreement between each table's product codes and the dimension's codes."""
    facts = curated.select("dataset", strip_ws("VMP_AMP").alias("code")).where(F.col("code").isNotNull()).distinct()
    dim = dimension.select(strip_ws("VMP_AMP").alias("code")).where(F.col("code").isNotNull()).distinct()
    dim_codes = dim.agg(F.count(F.lit(1)).alias("dim_codes"))
    j = facts.join(dim.withColumn("_in_dim", F.lit(True)), "code", "left").withColumn("common", F.col("_in_dim").isNotNull())
    counts = j.groupBy("dataset").agg(F.count(F.lit(1)).alias("fact_codes"), F.count_if("common").alias("common"))
    sample = _sample(j.where(~F.col("common")).select("dataset", "code"), ["dataset"], "code", k, "unmatched_sample")
    unmatched = F.col("fact_codes") - F.col("common")
    unmatched_pct = pct(unmatched, F.col("fact_codes"), 2)
    return (
        counts.join(F.broadcast(dim_codes), how="left")
        .join(sample, "dataset", "left")
        .select(
            "dataset",
            "fact_codes",
            "dim_codes",
            "common",
            unmatched.alias("unmatched"),
            unmatched_pct.alias("unmatched_pct"),
            F.bround(100.0 - unmatched_pct, 2).alias("consistency_pct"),
            F.coalesce(F.col("unmatched_sample"), F.array().cast("array<string>")).alias("unmatched_sample"),
        )
    )


def coherence_check(curated: DataFrame, measures: Sequence[str] = FACT_MEASURES) -> DataFrame:
    """Rows with a negative measure, and rows whose total quantity is below the per-item quantity."""
    negative = None
    for m in measures:
        cond = F.coalesce(F.col(m) < 0, F.lit(False))
        negative = cond if negative is None else negative | cond
    below = F.coalesce(F.col("TOTAL_QUANTITY") < F.col("QUANTITY"), F.lit(False))
    g = curated.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(negative).alias("negative_rows"), F.count_if(below).alias("below_quantity")
    )
    return g.select("dataset", "rows", "negative_rows", "below_quantity", pct(F.col("below_quantity"), F.col("rows"), 4).alias("below_pct"))


def quality_report(
    run_id: str, tables: DataFrame, per_table: dict[str, DataFrame], cross_table: dict[str, DataFrame]
) -> DataFrame:
    """One nested JSON document combining every check per table and across tables.

    Each check's small result is folded to a JSON array per table; the
    fragments are then assembled into one document: ``{"run_id": …,
    "tables": {table: {check: [...]}}, "cross_table": {check: [...]}}``.
    ``tables`` lists the tables (a ``dataset`` column); a check that found
    nothing for a table appears as an empty array.
    """
    grid = tables.select(
        F.col("dataset").alias("scope"), F.explode(F.array(*[F.lit(n) for n in per_table])).alias("check")
    )
    frags = []
    for name, df in per_table.items():
        cols = [c for c in df.columns if c != "dataset"]
        frags.append(
            df.groupBy("dataset")
            .agg(F.to_json(F.collect_list(F.struct(*cols))).alias("json"))
            .select(F.col("dataset").alias("scope"), F.lit(name).alias("check"), "json")
        )
    for name, df in cross_table.items():
        frags.append(
            df.agg(F.to_json(F.collect_list(F.struct(*df.columns))).alias("json")).select(
                F.lit(None).cast("string").alias("scope"), F.lit(name).alias("check"), "json"
            )
        )
    member = F.concat(F.lit('"'), F.col("check"), F.lit('":'), F.coalesce(F.col("json"), F.lit("[]")))
    table_frags = _union(frags[: len(per_table)])
    filled = grid.join(table_frags, ["scope", "check"], "left").select("scope", "check", "json")
    everything = _union([filled] + frags[len(per_table) :])
    per_scope = everything.groupBy("scope").agg(
        F.concat(F.lit("{"), F.concat_ws(",", F.array_sort(F.collect_list(member))), F.lit("}")).alias("json")
    )
    table_member = F.when(F.col("scope").isNotNull(), F.concat(F.lit('"'), F.col("scope"), F.lit('":'), F.col("json")))
    doc = per_scope.agg(
        F.concat(
            F.lit('{"run_id":' + json.dumps(run_id) + ',"tables":{'),
            F.concat_ws(",", F.array_sort(F.collect_list(table_member))),
            F.lit('},"cross_table":'),
            F.coalesce(F.max(F.when(F.col("scope").isNull(), F.col("json"))), F.lit("{}")),
            F.lit("}"),
        ).alias("report")
    )
    return doc.select(F.lit(run_id).alias("run_id"), "report")
