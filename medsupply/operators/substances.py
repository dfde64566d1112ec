"""Placing products in the drug hierarchy by the substance that their name mentions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, parse_measure, strip_ws
from medsupply.operators.lookups import newest_details_rows

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def _plain(name: str) -> Column:
    """Lower-case text with single spaces and none around it."""
    return F.lower(F.regexp_replace(strip_ws(name), r"\s+", " "))


def hospital_products(hospital: DataFrame, missing: DataFrame) -> DataFrame:
    """``VMP_AMP, product_name, cost`` of hospital products on the list of codes that the hierarchy can't place.

    The name is the most frequent one, then the smallest as text.
    """
    wanted = missing.where("VMP_AMP_TYPE = 'VMP'").select("VMP_AMP").distinct()
    named = hospital.groupBy(strip_ws("VMP_SNOMED_CODE").alias("VMP_AMP"), F.col("VMP_PRODUCT_NAME").alias("name")).agg(
        F.count("*").alias("n"), F.sum(parse_measure("INDICATIVE_COST")).alias("cost")
    )
    order = F.when(strip_ws("name") != "", F.struct(-F.col("n"), F.col("name")))
    products = named.join(wanted, "VMP_AMP", "left_semi").groupBy("VMP_AMP")
    return products.agg(F.min_by("name", order).alias("product_name"), F.sum("cost").cast(MEASURE_TYPE).alias("cost"))


def named_substances(details: DataFrame) -> DataFrame:
    """Each substance of the newest details file, with the first name and chapter that it has there."""
    rows = newest_details_rows(details).where(strip_ws("BNF_CHEMICAL_SUBSTANCE_CODE") != "")
    first = (F.min_by(c, F.when(strip_ws(c) != "", F.col("row_pos"))).alias(c) for c in ("BNF_CHEMICAL_SUBSTANCE", "BNF_CHAPTER"))
    return rows.groupBy("BNF_CHEMICAL_SUBSTANCE_CODE").agg(*first)


def place_by_name(products: DataFrame, substances: DataFrame) -> DataFrame:
    """``products`` with the substance whose name stands in ``product_name`` as whole words.

    Of several, the longest name wins, then the smallest code. Products that
    name none stay, with nulls. Case and the amount of white space don't matter.
    """
    # A name that stands there as whole words shares its first word, which makes this an ordinary join.
    words = F.array_distinct(F.regexp_extract_all(_plain("product_name"), F.lit(f"{LETTER_OR_DIGIT}+"), F.lit(0)))
    mentions = products.select("VMP_AMP", _plain("product_name").alias("text"), F.explode(words).alias("word"))
    named = substances.withColumn("name", _plain("BNF_CHEMICAL_SUBSTANCE"))
    named = named.withColumn("word", F.regexp_extract("name", f"{LETTER_OR_DIGIT}+", 0))
    # Lower-case names can't hold the \E that ends the quoted part.
    whole = F.concat(F.lit(rf"(?<!{LETTER_OR_DIGIT})\Q"), F.col("name"), F.lit(rf"\E(?!{LETTER_OR_DIGIT})"))
    found = mentions.join(named, "word").where(F.regexp("text", whole))
    columns = ["BNF_CHEMICAL_SUBSTANCE_CODE", "BNF_CHEMICAL_SUBSTANCE", "BNF_CHAPTER"]
    best = found.groupBy("VMP_AMP").agg(F.min_by(F.struct(*columns), F.struct(-F.length("name"), F.col(columns[0]))).alias("best"))
    return products.join(best, "VMP_AMP", "left").select("VMP_AMP", "product_name", *(f"best.{c}" for c in columns), "cost")
