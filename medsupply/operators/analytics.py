"""Descriptive analytics over curated facts: totals, rankings and shortage figures.

Every function takes DataFrames and returns a DataFrame. Aggregations run as
partial plus final hash aggregates; rankings use ``orderBy().limit(k)``
(a distributed top-k) or a window partitioned by the ranking group over
already-aggregated rows. Month parameters are a handful of values, passed as
literals so month filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, clean_code, parse_month, pct, strip_ws
from medsupply.sources.feeds import FACT_MEASURES


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Count and percentage (1 dp, half to even) of each non-null value, largest first."""
    present = df.where(F.col(column).isNotNull())
    counts = present.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    # The total is one number, taken before the shares so no window gathers every value.
    total = present.count()
    return counts.select("value", "rows", pct(F.col("rows"), F.lit(total), 1).alias("pct")).orderBy(
        F.col("rows").desc(), F.col("value")
    )


def latest_months(curated: DataFrame, n: int = 3) -> DataFrame:
    """Per dataset, its n latest distinct non-null months as text, rank 1 the latest."""
    months = curated.where(F.col("YEAR_MONTH").isNotNull()).select("dataset", "YEAR_MONTH").distinct()
    w = Window.partitionBy("dataset").orderBy(F.col("YEAR_MONTH").desc())
    ranked = months.select("dataset", F.row_number().over(w).cast("int").alias("rank"), "YEAR_MONTH")
    return ranked.where(F.col("rank") <= n)


def last_months(curated: DataFrame, dataset: str = "EPD", n: int = 3) -> list[str]:
    """The n latest distinct months of one dataset, as a small parameter list."""
    rows = (
        curated.where((F.col("dataset") == dataset) & F.col("YEAR_MONTH").isNotNull())
        .select("YEAR_MONTH")
        .distinct()
        .orderBy(F.col("YEAR_MONTH").desc())
        .limit(n)
        .collect()
    )
    return [r["YEAR_MONTH"] for r in rows]


def monthly_totals(curated: DataFrame) -> DataFrame:
    """Monthly sums of the five measures per dataset and trimmed month text."""
    return (
        curated.withColumn("YEAR_MONTH", strip_ws("YEAR_MONTH"))
        .groupBy("dataset", "YEAR_MONTH")
        .agg(*[F.sum(m).cast(MEASURE_TYPE).alias(m) for m in FACT_MEASURES])
        .select("dataset", "YEAR_MONTH", parse_month("YEAR_MONTH").alias("month"), *FACT_MEASURES)
    )


def with_hierarchy(facts: DataFrame, hierarchy: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Left join hierarchy columns on the product code alone (one hierarchy row per code)."""
    return facts.join(hierarchy.select("VMP_AMP", *columns), "VMP_AMP", "left")


def cost_by_chapter(curated: DataFrame, hierarchy: DataFrame, month: str) -> DataFrame:
    """Prescribing cost per drug chapter in one month, highest first."""
    epd = curated.where((F.col("dataset") == "EPD") & (F.col("YEAR_MONTH") == month))
    j = with_hierarchy(epd, hierarchy, ["BNF_CHAPTER"]).where(F.col("BNF_CHAPTER").isNotNull())
    return (
        j.groupBy("BNF_CHAPTER")
        .agg(F.sum("ACTUAL_COST").cast(MEASURE_TYPE).alias("ACTUAL_COST"))
        .orderBy(F.col("ACTUAL_COST").desc(), F.col("BNF_CHAPTER"))
    )


def _ranked(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The top k rows in ``order`` with a 1-based rank (top-k first, then rank k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "*")


def chapter_drill_down(curated: DataFrame, hierarchy: DataFrame, month: str, k: int = 10) -> DataFrame:
    """Top k products by cost inside the costliest chapter of the month."""
    chapter = cost_by_chapter(curated, hierarchy, month).limit(1).select("BNF_CHAPTER")
    cols = ["BNF_CHAPTER", "BNF_PARAGRAPH", "BNF_SECTION", "BNF_PRESENTATION"]
    epd = curated.where((F.col("dataset") == "EPD") & (F.col("YEAR_MONTH") == month))
    j = with_hierarchy(epd, hierarchy, cols).join(F.broadcast(chapter), "BNF_CHAPTER", "left_semi")
    g = j.groupBy("VMP_AMP", "BNF_PARAGRAPH", "BNF_SECTION", "BNF_PRESENTATION").agg(
        F.sum("ACTUAL_COST").cast(MEASURE_TYPE).alias("ACTUAL_COST")
    )
    order = [F.col("ACTUAL_COST").desc(), F.col("VMP_AMP"), F.col("BNF_PRESENTATION")]
    return _ranked(g, order, k).select("rank", "VMP_AMP", "BNF_PARAGRAPH", "BNF_SECTION", "BNF_PRESENTATION", "ACTUAL_COST")


def _pooled(curated: DataFrame, months: Sequence[str], datasets: Sequence[str] = ("EPD", "SCMD")) -> DataFrame:
    return curated.where(F.col("dataset").isin(*datasets) & F.col("YEAR_MONTH").isin(*months))


def cost_by_region(curated: DataFrame, months: Sequence[str]) -> DataFrame:
    """Prescribing plus hospital cost per region over the given months, highest first."""
    rows = _pooled(curated, months).where(F.col("REGION_NAME").isNotNull())
    return (
        rows.groupBy("REGION_NAME")
        .agg(F.sum("ACTUAL_COST").cast(MEASURE_TYPE).alias("ACTUAL_COST"))
        .orderBy(F.col("ACTUAL_COST").desc(), F.col("REGION_NAME"))
    )


def shortage_rate_by_region(curated: DataFrame, months: Sequence[str]) -> DataFrame:
    """Share of pooled prescribing and hospital rows in shortage, per region (each row weighs the same)."""
    rows = _pooled(curated, months).where(F.col("REGION_NAME").isNotNull())
    return (
        rows.groupBy("REGION_NAME")
        .agg(F.count(F.lit(1)).alias("rows"), (F.avg("GenericShortage") * 100.0).alias("shortage_rate"))
        .orderBy(F.col("shortage_rate").desc(), F.col("REGION_NAME"))
    )


def shortage_summary(curated: DataFrame) -> DataFrame:
    """Per dataset: flagged rows, their share, distinct flagged products and their NIC."""
    flagged = F.col("GenericShortage") == 1
    return curated.groupBy("dataset").agg(
        F.count_if(flagged).alias("flagged_rows"),
        (F.count_if(flagged) * 100.0 / F.count(F.lit(1))).alias("flagged_pct"),
        F.count_distinct(F.when(flagged, F.col("VMP_AMP"))).alias("flagged_products"),
        F.coalesce(F.sum(F.when(flagged, F.col("NIC"))), F.lit(0).cast(MEASURE_TYPE)).cast(MEASURE_TYPE).alias("flagged_nic"),
    )


def product_shortages(curated: DataFrame) -> DataFrame:
    """Per dataset and product ever in shortage: flagged rows, flagged share and total NIC."""
    g = curated.where(F.col("VMP_AMP").isNotNull()).groupBy("dataset", "VMP_AMP").agg(
        F.sum("GenericShortage").cast("bigint").alias("shortage_rows"),
        F.bround(F.avg("GenericShortage"), 2).alias("shortage_share"),
        F.bround(F.sum("NIC"), 2).cast("decimal(38,2)").alias("total_nic"),
    )
    return g.where(F.col("shortage_rows") > 0)


def top_shortage_products(curated: DataFrame, dataset: str = "PCA", k: int = 20) -> DataFrame:
    """The k products of one dataset most often flagged, ranked."""
    p = product_shortages(curated).where(F.col("dataset") == dataset).drop("dataset")
    return _ranked(p, [F.col("shortage_rows").desc(), F.col("VMP_AMP")], k)


def shortage_cost_pivot(curated: DataFrame, k: int = 5) -> DataFrame:
    """Monthly dispensing NIC of the k most-flagged products, split into normal and shortage rows."""
    top = top_shortage_products(curated, "PCA", k).select("VMP_AMP")
    pca = curated.where(F.col("dataset") == "PCA").join(F.broadcast(top), "VMP_AMP", "left_semi")
    zero = F.lit(0).cast(MEASURE_TYPE)
    return pca.groupBy("VMP_AMP", "YEAR_MONTH").agg(
        F.coalesce(F.sum(F.when(F.col("GenericShortage") == 0, F.col("NIC"))), zero).cast(MEASURE_TYPE).alias("nic_normal"),
        F.coalesce(F.sum(F.when(F.col("GenericShortage") == 1, F.col("NIC"))), zero).cast(MEASURE_TYPE).alias("nic_shortage"),
    )


# Feed pairs compared by correlation: (name, (dataset, measure), (dataset, measure)).
CORRELATION_PAIRS = (
    ("epd_cost_pca_nic", ("EPD", "ACTUAL_COST"), ("PCA", "NIC")),
    ("epd_cost_scmd_cost", ("EPD", "ACTUAL_COST"), ("SCMD", "ACTUAL_COST")),
    ("epd_quantity_scmd_quantity", ("EPD", "TOTAL_QUANTITY"), ("SCMD", "TOTAL_QUANTITY")),
)


def pearson(a: Column, b: Column) -> Column:
    """Sample Pearson correlation; null for under two points or a constant side."""
    return F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))


def feed_correlation(curated: DataFrame) -> DataFrame:
    """Correlation between monthly national totals of related feeds over shared months.

    The monthly totals of all feeds are computed in one aggregation, one row
    per month, so aligning two series needs no join.
    """
    aggs = []
    for ds in ("EPD", "PCA", "SCMD"):
        aggs.append(F.count_if(F.col("dataset") == ds).alias(f"{ds}_rows"))
    needed = {side for _, a, b in CORRELATION_PAIRS for side in (a, b)}
    for ds, m in sorted(needed):
        aggs.append(F.sum(F.when(F.col("dataset") == ds, F.col(m))).cast("double").alias(f"{ds}_{m}"))
    monthly = curated.withColumn("YEAR_MONTH", strip_ws("YEAR_MONTH")).groupBy("YEAR_MONTH").agg(*aggs)
    parts = []
    for name, (da, ma), (db, mb) in CORRELATION_PAIRS:
        both = (F.col(f"{da}_rows") > 0) & (F.col(f"{db}_rows") > 0)
        a = F.when(both, F.col(f"{da}_{ma}"))
        b = F.when(both, F.col(f"{db}_{mb}"))
        parts.append(F.struct(F.lit(name).alias("pair"), F.count_if(both).alias("months"), pearson(a, b).alias("correlation")))
    return monthly.agg(F.array(*parts).alias("p")).select(F.inline("p"))


def top_icbs(curated: DataFrame, months: Sequence[str], k: int = 10) -> DataFrame:
    """Boards with the most hospital use over the months, ranked by quantity and by cost."""
    rows = curated.where(
        (F.col("dataset") == "SCMD") & F.col("YEAR_MONTH").isin(*months) & F.col("ICB_CODE").isNotNull()
    )
    g = rows.groupBy("ICB_CODE", "ICB_NAME").agg(
        F.sum("TOTAL_QUANTITY").cast(MEASURE_TYPE).alias("TOTAL_QUANTITY"),
        F.sum("ACTUAL_COST").cast(MEASURE_TYPE).alias("ACTUAL_COST"),
    )
    cols = ["rank", "ICB_CODE", "ICB_NAME", "TOTAL_QUANTITY", "ACTUAL_COST"]
    by_q = _ranked(g, [F.col("TOTAL_QUANTITY").desc(), F.col("ICB_CODE"), F.col("ICB_NAME")], k).select(*cols)
    by_c = _ranked(g, [F.col("ACTUAL_COST").desc(), F.col("ICB_CODE"), F.col("ICB_NAME")], k).select(*cols)
    return by_q.select(F.lit("quantity").alias("ranking"), *cols).unionByName(
        by_c.select(F.lit("cost").alias("ranking"), *cols)
    )


# Volume measure each feed is ranked by.
VOLUME_MEASURE = {"EPD": "QUANTITY", "SCMD": "TOTAL_QUANTITY", "PCA": "ITEMS"}


def top_chapters(curated: DataFrame, hierarchy: DataFrame, months: Sequence[str], k: int = 10) -> DataFrame:
    """Top k chapters per feed over the months, each feed by its own volume measure."""
    measure = None
    for ds, m in VOLUME_MEASURE.items():
        measure = F.when(F.col("dataset") == ds, F.col(m)) if measure is None else measure.when(F.col("dataset") == ds, F.col(m))
    rows = curated.where(F.col("YEAR_MONTH").isin(*months))
    j = with_hierarchy(rows, hierarchy, ["BNF_CHAPTER"]).where(F.col("BNF_CHAPTER").isNotNull())
    g = j.groupBy("dataset", "BNF_CHAPTER").agg(F.sum(measure).cast(MEASURE_TYPE).alias("value"))
    w = Window.partitionBy("dataset").orderBy(F.col("value").desc(), F.col("BNF_CHAPTER"))
    r = g.select("dataset", F.row_number().over(w).cast("int").alias("rank"), "BNF_CHAPTER", "value")
    return r.where(F.col("rank") <= k)


def top_shortage_presentations(curated: DataFrame, hierarchy: DataFrame, k: int = 10) -> DataFrame:
    """The k prescribed presentations with the most shortage-flagged rows."""
    rows = curated.where((F.col("dataset") == "EPD") & (F.col("GenericShortage") == 1))
    j = with_hierarchy(rows, hierarchy, ["BNF_PRESENTATION"]).where(F.col("BNF_PRESENTATION").isNotNull())
    g = j.groupBy("BNF_PRESENTATION").agg(F.count(F.lit(1)).alias("flagged_rows"))
    return _ranked(g, [F.col("flagged_rows").desc(), F.col("BNF_PRESENTATION")], k).select(
        "rank", "BNF_PRESENTATION", "flagged_rows"
    )


def shortage_timeline(curated: DataFrame, hierarchy: DataFrame, months: Sequence[str], k: int = 10) -> DataFrame:
    """Monthly cost and shortage flag of the k most-flagged presentations, gaps as 0.

    The grid is built by exploding the month list on each of the k
    presentations, so no cross join is needed.
    """
    names = top_shortage_presentations(curated, hierarchy, k).select("BNF_PRESENTATION")
    grid = names.select("BNF_PRESENTATION", F.explode(F.array(*[F.lit(m) for m in months])).alias("YEAR_MONTH"))
    rows = curated.where((F.col("dataset") == "EPD") & F.col("YEAR_MONTH").isin(*months))
    j = with_hierarchy(rows, hierarchy, ["BNF_PRESENTATION"]).join(F.broadcast(names), "BNF_PRESENTATION", "left_semi")
    g = j.groupBy("BNF_PRESENTATION", "YEAR_MONTH").agg(
        F.sum("ACTUAL_COST").cast(MEASURE_TYPE).alias("cost"), F.max("GenericShortage").alias("shortage")
    )
    out = grid.join(g, ["BNF_PRESENTATION", "YEAR_MONTH"], "left")
    return out.select(
        "BNF_PRESENTATION",
        "YEAR_MONTH",
        F.coalesce(F.col("cost"), F.lit(0).cast(MEASURE_TYPE)).cast(MEASURE_TYPE).alias("cost"),
        F.coalesce(F.col("shortage"), F.lit(0)).cast("int").alias("shortage"),
    )


def level_counts(harmonised: dict[str, DataFrame]) -> DataFrame:
    """Rows per product level in each harmonised feed (null level its own row)."""
    parts = [df.select(F.lit(name).alias("dataset"), "VMP_AMP_TYPE") for name, df in harmonised.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("VMP_AMP_TYPE").agg(
        *[F.count_if(F.col("dataset") == name).alias(name) for name in harmonised]
    )


def short_codes(harmonised: dict[str, DataFrame], successors: DataFrame, below: int = 11) -> DataFrame:
    """Distinct trimmed codes shorter than ``below`` across feeds, with feed count and listing."""
    parts = [df.select(F.lit(name).alias("dataset"), strip_ws("VMP_AMP").alias("VMP_AMP")) for name, df in harmonised.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    u = u.where(F.col("VMP_AMP").isNotNull() & (F.length("VMP_AMP") < below))
    g = u.groupBy("VMP_AMP").agg(F.count_distinct("dataset").cast("int").alias("feeds"))
    listed = successors.select(strip_ws("VMPPrev").alias("VMP_AMP")).distinct().withColumn("_listed", F.lit(True))
    return (
        g.join(listed, "VMP_AMP", "left")
        .select("VMP_AMP", "feeds", F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"))
        .orderBy("VMP_AMP")
    )


def mapping_progress(codes: DataFrame, resolved: DataFrame, releases: DataFrame) -> DataFrame:
    """Per crosswalk release, newest first: presentation codes it newly fills and the running rate.

    ``codes`` holds distinct trimmed presentation codes; ``resolved`` the
    newest filling release per cleaned code; ``releases`` the ranked release list.
    """
    c = codes.select(clean_code("BNF_CODE").alias("BNF_CODE")).join(
        resolved.select("BNF_CODE", "release_file"), "BNF_CODE", "left"
    )
    per = c.groupBy("release_file").agg(F.count(F.lit(1)).alias("filled"))
    total = codes.count()
    r = releases.select(F.col("rank_by_name").alias("release_rank"), "release_file").join(per, "release_file", "left")
    r = r.fillna(0, ["filled"])
    w = Window.orderBy("release_rank")
    cum = F.sum("filled").over(w)
    return r.select(
        F.col("release_rank").cast("int"),
        "release_file",
        (F.lit(total) - cum + F.col("filled")).cast("bigint").alias("missing_before"),
        F.col("filled").cast("bigint").alias("newly_filled"),
        cum.cast("bigint").alias("cumulative_filled"),
        F.try_divide(cum.cast("double"), F.lit(float(total))).alias("cumulative_share"),
    ).orderBy("release_rank")


def approx_measure_quartiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error within 1/accuracy of the count) and exact extremes.

    One aggregation over the wide rows computes every measure at once; the
    small result is then unpivoted.
    """
    aggs = []
    for m in FACT_MEASURES:
        v = F.col(m).cast("double")
        aggs += [
            F.count(v).alias(f"{m}__rows"),
            F.min(v).alias(f"{m}__min"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{m}__q"),
            F.max(v).alias(f"{m}__max"),
        ]
    wide = curated.groupBy("dataset").agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{m}__rows").alias("rows"),
                F.col(f"{m}__min").alias("min"),
                F.col(f"{m}__q")[0].alias("q1"),
                F.col(f"{m}__q")[1].alias("median"),
                F.col(f"{m}__q")[2].alias("q3"),
                F.col(f"{m}__max").alias("max"),
            )
            for m in FACT_MEASURES
        ]
    )
    return wide.select("dataset", F.inline(stacked))


def approx_distinct_products(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct products (HyperLogLog++) per dataset and month."""
    return curated.groupBy("dataset", "YEAR_MONTH").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("VMP_AMP", rsd).alias("products")
    )


def shortage_onsets(curated: DataFrame) -> DataFrame:
    """Per dataset and month: products flagged, newly in shortage, and continuing from last month.

    A product is new in shortage in month m when it is flagged in m and was
    not flagged in m − 1 (no rows that month count as not flagged). Flags are
    first reduced to one row per product and month, so the window runs over
    series bounded by the number of months.
    """
    flags = (
        curated.where(F.col("VMP_AMP").isNotNull())
        .withColumn("month", parse_month("YEAR_MONTH"))
        .where(F.col("month").isNotNull())
        .groupBy("dataset", "VMP_AMP", "month")
        .agg(F.max("GenericShortage").alias("flag"))
    )
    w = Window.partitionBy("dataset", "VMP_AMP").orderBy("month")
    prev_flagged = (F.lag("month").over(w) == F.add_months("month", -1)) & (F.lag("flag").over(w) == 1)
    marked = flags.withColumn("_prev", F.coalesce(prev_flagged, F.lit(False)))
    flagged = F.col("flag") == 1
    return marked.groupBy("dataset", "month").agg(
        F.count_if(flagged).alias("flagged_products"),
        F.count_if(flagged & ~F.col("_prev")).alias("new_in_shortage"),
        F.count_if(flagged & F.col("_prev")).alias("continuing"),
    ).select("dataset", F.date_format("month", "yyyyMM").alias("YEAR_MONTH"), "month", "flagged_products", "new_in_shortage", "continuing")


def regional_shortage_trend(curated: DataFrame, datasets: Sequence[str] = ("EPD", "SCMD")) -> DataFrame:
    """Monthly share of pooled prescribing and hospital rows in shortage, per region."""
    rows = curated.where(F.col("dataset").isin(*datasets) & F.col("REGION_NAME").isNotNull())
    return rows.groupBy("REGION_NAME", "YEAR_MONTH").agg(
        F.count(F.lit(1)).alias("rows"), (F.avg("GenericShortage") * 100.0).alias("shortage_rate")
    )
