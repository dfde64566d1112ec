"""The operators applied to whole delivered tables.

Each function takes ``(spark, data_dir)``, the folder of ``<table>.parquet``,
and returns one row for each document, piece or length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medsupply.llm.decontamination import find_benchmark_passages
from medsupply.llm.filter_audit import failure_counts, order_effects
from medsupply.llm.language_model import score_texts
from medsupply.llm.licences import find_licences
from medsupply.llm.near_duplicates import near_duplicates
from medsupply.llm.packing import pack_documents
from medsupply.llm.quality_rules import judged, measured
from medsupply.llm.sharding import balanced_shards, text_bytes
from medsupply.llm.storage import saved
from medsupply.llm.token_files import read_token_files, write_token_files
from medsupply.llm.token_lengths import length_histogram, token_lengths
from medsupply.llm.tokens import tokenizer_path
from medsupply.llm.toxicity import train_on, with_toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are kept for judging the classifier."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles agree to 80 percent or more."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=2)


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or holds."""
    return find_licences(table(spark, data_dir, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_on(docs, table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids, read back from the token files written for them."""
    files = write_token_files(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), names_are_tokens=True)
    return read_token_files(files).withColumnRenamed("id", "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return judged(saved(measured(docs).drop("text"), "quality"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents by number of tokens, with what each context limit would keep of the corpus."""
    return length_histogram(token_lengths(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"), names_are_tokens=True).drop("ids")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes."""
    docs = table(spark, data_dir, "documents")
    text = F.col("text")
    sizes = docs.select("doc_id", "source", "lang", text_bytes(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"))
    shards = balanced_shards(sizes, size_col="size", dimensions=["source", "lang", "size", "doc_id"])
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes at every place in every order, per language."""
    return order_effects(failure_counts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels")))


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of the corpus."""
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(table(spark, data_dir, "documents"), ~unseen)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
