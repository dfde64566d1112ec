"""Which column of a file holds known codes, told by its values alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.functions import strip_ws

#: Share of a file's rows that must hold a known code.
LEAST_SHARE = 0.6


def _code(value: Column) -> Column:
    return F.regexp_replace(strip_ws(value), r"\.0$", "")


def locate_code_columns(headers: DataFrame, rows: DataFrame, known: dict[str, DataFrame], least_share: float = LEAST_SHARE) -> DataFrame:
    """``file_id, code_kind, position, column_name, share`` for every file and kind of code.

    ``headers (file_id, header)`` has all files, ``rows (file_id, cells)`` their
    rows and ``known`` the codes of each kind, in their first column. A column's share is that of
    its file's rows with a known code in it. The column with the largest share
    is taken, the leftmost on ties, if it reaches ``least_share``; ``position``
    counts from 1. Codes and cells are trimmed and lose one ``.0`` at the end.
    Equal cells of a column are counted before they are compared.
    """
    parts = [codes.select(F.lit(kind).alias("code_kind"), _code(F.col(codes.columns[0])).alias("code")) for kind, codes in known.items()]
    codes = reduce(DataFrame.unionByName, parts).where("code != ''").distinct()
    cells = rows.select("file_id", F.posexplode("cells").alias("at", "cell")).select("file_id", "at", _code(F.col("cell")).alias("code"))
    counted = cells.where("code != ''").groupBy("file_id", "at", "code").agg(F.count("*").alias("n"))
    matched = counted.join(codes, "code").groupBy("file_id", "code_kind", "at").agg(F.sum("n").alias("n"))
    best = matched.groupBy("file_id", "code_kind").agg(F.max(F.struct("n", (-F.col("at")).alias("left"))).alias("best"))
    sizes = rows.groupBy("file_id").agg(F.count("*").alias("rows"))
    share = F.col("best.n") / F.col("rows")
    enough = lambda value: F.when(share >= least_share, value)
    return (
        headers.select("file_id", "header", F.explode(F.array(*map(F.lit, known))).alias("code_kind"))
        .join(best, ["file_id", "code_kind"], "left").join(sizes, "file_id", "left")
        .select(
            "file_id", "code_kind", enough(1 - F.col("best.left")).alias("position"),
            enough(F.get("header", -F.col("best.left"))).alias("column_name"), enough(share).alias("share"),
        )
    )
