"""Writing stages, the run ledger and the list of current tables.

Every run writes to new folders, and lists are only appended to, so earlier
runs stay readable and nothing is ever removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


#: How CSV copies are written and read so that cells stay as they are.
EXACT_CSV = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: Rows in one CSV file. Cells may hold line breaks, so one task reads a whole file.
CSV_FILE_ROWS = 500_000


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write a stage as Parquet to a folder that doesn't exist yet."""
    df.write.partitionBy(*partition_by).parquet(path)


def read_stage(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written stage with its declared schema (no partition type inference)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV copy to a folder that doesn't exist yet; every cell is quoted and kept as it is."""
    df.write.options(**EXACT_CSV, quoteAll=True, emptyValue="", nullValue="", maxRecordsPerFile=CSV_FILE_ROWS).csv(path)


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every cell of a copy made by :func:`write_csv` as text, line breaks inside cells included."""
    return spark.read.options(**EXACT_CSV, multiLine=True, lineSep="\n", maxCharsPerColumn=-1).csv(path)


def append_ledger(ledger: DataFrame, folder: str) -> None:
    """Append ledger rows as JSON lines and as headed CSV; never rewrites old rows."""
    ledger.coalesce(1).write.mode("append").json(folder + "/json")
    ledger.coalesce(1).write.mode("append").option("header", True).csv(folder + "/csv")
