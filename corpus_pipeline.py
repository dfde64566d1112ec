"""Turn raw documents into packed training sequences, stage by stage.

Every stage is written before the next one reads it, so a lost executor only
repeats work of its own stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsupply.llm.decontamination import find_benchmark_passages
from medsupply.llm.near_duplicates import near_duplicates
from medsupply.llm.packing import pack_documents
from medsupply.llm.quality_rules import judged, measured
from medsupply.llm.queries import table
from medsupply.llm.storage import saved
from medsupply.llm.tokens import tokenizer_path
from medsupply.llm.toxicity import train_on, with_toxicity

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns of documents that the stages look at.
KNOWN = ("doc_id", "source", "text")


def whole_rows(stage: Stage) -> Stage:
    """Carry further columns of any name through a stage that drops rows, under names that clash with nothing."""

    @wraps(stage)
    def apply(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        plain = docs.toDF(*(c if c in KNOWN else f"further_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, plain, sf_dir).toDF(*docs.columns)

    return apply


@whole_rows
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, finds harmless."""
    model = train_on(docs, table(spark, sf_dir, "labels"))
    return with_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


@whole_rows
def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judged(saved(measured(docs), "quality")).where("kept").select(docs.columns)


@whole_rows
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; repeated rows go too."""
    kept = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").dropDuplicates(["doc_id", "text"])


@whole_rows
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return find_benchmark_passages(docs, table(spark, sf_dir, "benchmark")).where("NOT contaminated").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as token pieces in sequences of equal length."""
    return pack_documents(docs.select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_junk),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
