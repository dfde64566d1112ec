"""Shards of nearly equal bytes that keep documents with like metadata together.

A k-d tree splits the corpus: each node is cut at the weighted median of the
dimension along which its documents spread most, until there are as many
leaves as shards. Medians come from mergeable quantile sketches and sums, one
aggregation of each kind for a level of the tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medsupply.llm.storage import saved

#: Quantiles of a node's documents between which its median in bytes is sought.
STEPS = 200
#: Dimensions are whole numbers below this; a hash of the row below 2 ** 31 orders equal values.
CELLS = 1 << 20


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; a null text has only the end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _positions(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Each dimension scaled to cells from 0 to ``CELLS - 1``; strings by their hash, nulls first."""
    kinds = dict(docs.dtypes)
    raw = {f"_d{i}": (F.pmod(F.xxhash64(c), F.lit(CELLS)) if kinds[c] == "string" else F.col(c)).cast("double") for i, c in enumerate(dimensions)}
    docs = docs.withColumns(raw)
    ends = docs.agg(*(f(c) for c in raw for f in (F.min, F.max))).first()
    scaled = {}
    for i, c in enumerate(raw):
        low, high = ends[2 * i] or 0.0, ends[2 * i + 1] or 0.0
        scaled[c] = F.coalesce(F.floor((F.col(c) - low) / max(high - low, 1e-9) * (CELLS - 1)), F.lit(0)).cast("long")
    return docs.withColumns(scaled)


def balanced_shards(docs: DataFrame, *, size_col: str, dimensions: list[str], levels: int = 4) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``2 ** levels - 1``) and ``slot`` (from 0 in each shard, without gaps).

    ``docs`` holds metadata and ``size_col``, not texts; it is written once, so
    that every row has a fixed place. Rows that agree in all dimensions are
    told apart by that place, so no shard grows with a frequent value, and
    repeated rows are sharded each for itself. Null values count as the
    smallest. An empty table gives no rows.
    """
    columns = docs.columns
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "shard-rows")
    spots = saved(_positions(rows, dimensions).withColumn("_tie", F.pmod(F.xxhash64("_row"), F.lit(1 << 31))), "shard-spots")
    names = [f"_d{i}" for i in range(len(dimensions))]
    node = F.lit(0)
    for _ in range(levels):
        # At most one row for each node comes to the driver, and one for each node and step.
        placed = spots.withColumn("_node", node)
        spread = placed.groupBy("_node").agg(*(F.stddev_pop(n).alias(n) for n in names)).collect()
        widest = {r["_node"]: max(names, key=lambda n: r[n] or 0.0) for r in spread}
        key = F.lit(None).cast("long")
        for at, name in widest.items():
            key = F.when(F.col("_node") == at, F.col(name) * (1 << 31) + F.col("_tie")).otherwise(key)
        placed = placed.withColumn("_key", key)
        steps = [i / STEPS for i in range(1, STEPS)]
        cuts = placed.groupBy("_node").agg(F.percentile_approx("_key", steps, 5 * STEPS).alias("cuts"))
        part = F.size(F.filter("cuts", lambda cut: cut < F.col("_key")))
        sums = placed.join(F.broadcast(cuts), "_node").groupBy("_node", part.alias("part")).agg(F.sum(size_col).alias("size"), F.max("_key").alias("last")).collect()
        go_right = F.lit(0)
        for at, name in widest.items():
            own = sorted((r["part"], r["size"], r["last"]) for r in sums if r["_node"] == at)
            half, before, cut = sum(size for _, size, _ in own) / 2, 0, -1
            for _, size, last in own:
                if before + size / 2 > half:
                    break
                before, cut = before + size, last
            go_right = F.when((node == at) & (F.col(name) * (1 << 31) + F.col("_tie") > cut), 1).when(node == at, 0).otherwise(go_right)
        spots = saved(spots.withColumn("_node", node * 2 + go_right), "shard-spots")
        node = F.col("_node")
    # Rows written together share the upper bits of their place; each such block numbers its own rows.
    spots = spots.withColumn("_block", F.shiftright("_row", 33))
    blocks = spots.groupBy("_node", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_node").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_node", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_node", "_block").orderBy("_row")) - 1
    return spots.join(blocks, ["_node", "_block"]).select(
        *(F.col(f"`{c}`") for c in columns), F.col("_node").cast("int").alias("shard"), (F.col("_before") + within).alias("slot")
    )
