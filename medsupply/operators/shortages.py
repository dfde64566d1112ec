"""What shortages cost, what replaces short products, and which products may run short next.

All functions start from dispensed facts: curated dispensing rows that carry a
product code. They are first summed by product and month, so everything after
that works on series whose length is the number of months.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, parse_measure, parse_month, strip_ws

CLUSTER_FEATURES = ("log_cost", "variation", "shortage_share")
CLUSTERS = 6

VALIDATION_MONTHS = 6
SEED = 42
RISK_FOREST = {"numTrees": 60, "maxDepth": 6, "minInstancesPerNode": 5, "bootstrap": False, "featureSubsetStrategy": "onethird"}
RISK_FEATURES = (
    "shortage_now", "short_3", "short_12", "since_short", "log_cost", "cost_trend", "items_trend", "price_trend", "calendar_month",
)


def dispensed(curated: DataFrame) -> DataFrame:
    """Dispensing rows with a product code."""
    return curated.where((F.col("dataset") == "PCA") & F.col("VMP_AMP").isNotNull())


def _latest_positive(rows: DataFrame, keys: dict[str, Column], value: str, name: str) -> DataFrame:
    """Per key, ``value`` as a number from the last row in which it is a positive one."""
    number = F.when(parse_measure(value, None) > 0, strip_ws(value).try_cast("double"))
    rows = rows.select(*[c.alias(k) for k, c in keys.items()], number.alias("number"), "row_pos").where(F.col("number").isNotNull())
    return rows.groupBy(*keys).agg(F.max_by("number", "row_pos").alias(name))


def concession_cost_impact(curated: DataFrame, concessions: DataFrame, pack_sizes: DataFrame) -> DataFrame:
    """Per product and month in shortage: the concession's unit cost against the usual one, times the quantity.

    The usual unit cost comes from the product's months without a shortage.
    Where a price, a pack size or the usual cost is unknown, what depends on it
    is null.
    """
    monthly = (
        dispensed(curated)
        .groupBy("VMP_AMP", strip_ws("YEAR_MONTH").alias("YEAR_MONTH"))
        .agg(F.sum("NIC").alias("nic"), F.sum("TOTAL_QUANTITY").cast(MEASURE_TYPE).alias("quantity"), F.max("GenericShortage").alias("short"))
    )
    usual = monthly.where("short = 0").groupBy("VMP_AMP").agg(F.sum("nic").cast("double").alias("nic"), F.sum("quantity").cast("double").alias("units"))
    usual = usual.select("VMP_AMP", F.when(F.col("units") > 0, F.col("nic") / F.col("units")).alias("usual_unit_cost"))
    prices = _latest_positive(concessions, {"VMP_AMP": strip_ws("VMP"), "YEAR_MONTH": strip_ws("YearMonth")}, "Price_Concession", "concession_price")
    packs = _latest_positive(pack_sizes, {"VMP_AMP": strip_ws("VMP")}, "Pack_Quantity", "pack_quantity")
    unit_cost = F.col("concession_price") / F.col("pack_quantity")
    return (
        monthly.where("short = 1")
        .join(prices, ["VMP_AMP", "YEAR_MONTH"], "left").join(packs, "VMP_AMP", "left").join(usual, "VMP_AMP", "left")
        .select(
            "VMP_AMP", "YEAR_MONTH", "concession_price", "pack_quantity", unit_cost.alias("concession_unit_cost"), "usual_unit_cost", "quantity",
            ((unit_cost - F.col("usual_unit_cost")) * F.col("quantity").cast("double")).alias("extra_cost"),
        )
    )


def shortage_substitution(curated: DataFrame, dimension: DataFrame) -> DataFrame:
    """How much more the other products of a substance are dispensed while one of them is short.

    One row for each product that was ever short and each other product of its
    substance. A product's months travel as one array, so the pairs are joined
    once and never multiplied by months.
    """
    facts = dispensed(curated)
    n_months = facts.select("YEAR_MONTH").distinct().count()
    substances = dimension.where("VMP_AMP_TYPE = 'VMP' AND BNF_CHEMICAL_SUBSTANCE_CODE IS NOT NULL").select(
        "VMP_AMP", F.col("BNF_CHEMICAL_SUBSTANCE_CODE").alias("substance_code")
    )
    monthly = facts.groupBy("VMP_AMP", "YEAR_MONTH").agg(F.sum("ITEMS").cast(MEASURE_TYPE).alias("items"), F.max("GenericShortage").alias("short"))
    products = monthly.groupBy("VMP_AMP").agg(
        F.collect_list(F.struct("YEAR_MONTH", "items")).alias("months"),
        F.collect_list(F.when(F.col("short") == 1, F.col("YEAR_MONTH"))).alias("short_months"),
        F.sum("items").cast(MEASURE_TYPE).alias("total"),
    ).join(substances, "VMP_AMP")
    short = products.where(F.size("short_months") > 0).select("substance_code", "VMP_AMP", "short_months")
    others = products.select("substance_code", F.col("VMP_AMP").alias("substitute"), "months", "total")
    meanwhile = F.aggregate(
        F.filter("months", lambda m: F.array_contains("short_months", m["YEAR_MONTH"])),
        F.lit(0).cast(MEASURE_TYPE), lambda total, m: (total + m["items"]).cast(MEASURE_TYPE),
    )
    pairs = short.join(others, "substance_code").where("VMP_AMP != substitute").withColumns(
        {"shortage_months": F.size("short_months").cast("long"), "meanwhile": meanwhile}
    )
    during = F.col("meanwhile").cast("double") / F.col("shortage_months")
    otherwise = F.try_divide((F.col("total") - F.col("meanwhile")).cast("double"), F.lit(n_months) - F.col("shortage_months"))
    return pairs.select(
        "VMP_AMP", "substitute", "substance_code", "shortage_months", during.alias("items_in_shortage"), otherwise.alias("items_otherwise"),
        (F.try_divide(during, otherwise) - 1).alias("uplift"),
    )


def product_profiles(curated: DataFrame) -> DataFrame:
    """Cost level, volatility and share of months in shortage of every dispensed product."""
    monthly = dispensed(curated).groupBy("VMP_AMP", "YEAR_MONTH").agg(F.sum("NIC").cast("double").alias("nic"), F.max("GenericShortage").alias("short"))
    mean = F.col("mean")
    return (
        monthly.groupBy("VMP_AMP")
        .agg(F.avg("nic").alias("mean"), F.stddev_samp("nic").alias("spread"), F.avg(F.col("short").cast("double")).alias("shortage_share"))
        .select(
            "VMP_AMP",
            F.when(mean > 0, F.log1p(mean)).otherwise(0.0).alias("log_cost"),
            F.when(mean > 0, F.coalesce(F.col("spread") / mean, F.lit(0.0))).otherwise(0.0).alias("variation"),
            "shortage_share",
        )
    )


def product_clusters(profiles: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """``profiles`` with the group of each product, by k-means over standardised features.

    ``profiles`` is read several times and should be a written table.
    """
    moments = profiles.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in CLUSTER_FEATURES for f in (F.avg, F.stddev_samp)]).first()
    if moments["avg_log_cost"] is None:
        return profiles.withColumn("cluster", F.lit(0))
    scaled = profiles
    for c in CLUSTER_FEATURES:
        spread = moments[f"stddev_samp_{c}"]
        scaled = scaled.withColumn(f"_{c}", (F.col(c) - moments[f"avg_{c}"]) / spread if spread else F.lit(0.0))
    points = VectorAssembler(inputCols=[f"_{c}" for c in CLUSTER_FEATURES], outputCol="_point").transform(scaled)
    # Run until the centres rest, so that every product is in the group whose mean is nearest.
    model = KMeans(k=k, seed=SEED, maxIter=300, tol=1e-8, featuresCol="_point", predictionCol="cluster").fit(points)
    return model.transform(points).select(*profiles.columns, "cluster")


def shortage_cases(curated: DataFrame, concessions: DataFrame) -> DataFrame:
    """One row per dispensed product and month, with features known by then and next month's shortage as ``label``."""
    month_number = F.year("month") * 12 + F.month("month")
    monthly = (
        dispensed(curated)
        .withColumn("month", parse_month("YEAR_MONTH"))
        .where(F.col("month").isNotNull())
        .groupBy("VMP_AMP", "month")
        .agg(
            *[F.sum(c).cast("double").alias(name) for c, name in (("NIC", "nic"), ("ITEMS", "items"), ("TOTAL_QUANTITY", "units"))],
            F.max("GenericShortage").cast("int").alias("shortage_now"),
        )
        .withColumn("number", month_number)
    )
    own = Window.partitionBy("VMP_AMP").orderBy("number")

    def past(n: int) -> WindowSpec:
        return own.rangeBetween(1 - n, 0)

    def recent(c: str) -> Column:
        return F.try_divide(F.avg(c).over(past(3)), F.avg(c).over(past(12)))

    price = F.try_divide(F.col("nic"), F.col("units"))
    last_short = F.max(F.when(F.col("shortage_now") == 1, F.col("number"))).over(own)
    cases = monthly.withColumns({
        "short_3": F.sum("shortage_now").over(past(3)),
        "short_12": F.sum("shortage_now").over(past(12)),
        "since_short": F.coalesce(F.col("number") - last_short, F.lit(99)),
        "log_cost": F.log1p(F.greatest("nic", F.lit(0.0))),
        "cost_trend": recent("nic"),
        "items_trend": recent("items"),
        "price_trend": F.try_divide(price, F.avg(price).over(past(12))),
        "calendar_month": F.month("month"),
    })
    listed = concessions.select(strip_ws("VMP").alias("VMP_AMP"), F.add_months(parse_month("YearMonth"), -1).alias("month")).distinct()
    return (
        cases.join(listed.withColumn("listed", F.lit(1.0)), ["VMP_AMP", "month"], "left")
        .select("VMP_AMP", "month", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RISK_FEATURES], F.coalesce("listed", F.lit(0.0)).alias("label"))
    )


def shortage_risk(cases: DataFrame) -> DataFrame:
    """Predicted probability of a shortage next month, for the last six months whose next month is known.

    A forest learns from all earlier months; with squared error over 0 and 1,
    its prediction is a share of cases. Without earlier months a product's
    present state is the prediction. ``cases`` should be a written table: it
    is read several times, and the order of its rows decides ties between splits.
    """
    months = sorted(r["month"] for r in cases.select("month").distinct().collect())[:-1]
    train = cases.where(F.col("month").isin(months[:-VALIDATION_MONTHS]))
    valid = cases.where(F.col("month").isin(months[-VALIDATION_MONTHS:]))
    if len(months) > VALIDATION_MONTHS:
        features = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features")
        model = RandomForestRegressor(predictionCol="risk", seed=SEED, **RISK_FOREST).fit(features.transform(train))
        valid = model.transform(features.transform(valid))
    else:
        valid = valid.withColumn("risk", F.col("shortage_now"))
    risk = F.least(F.greatest("risk", F.lit(0.0)), F.lit(1.0))
    return valid.select("VMP_AMP", "month", F.col("shortage_now").cast("int").alias("shortage_now"), risk.alias("risk"), F.col("label").cast("int").alias("actual"))
