"""Feed specifications and conforming raw feed rows to the interim schema.

Each delivered file has its own header: regional columns were renamed in one
year, a dispensing column was added in another, and the hospital feed uses its
own names throughout. A :class:`FeedSpec` names the interim columns of a feed;
:data:`COLUMN_ALIASES` lists, for each interim column, the header names that
may supply it, in order of preference. Conforming picks the source column
from **each file's own header**, never from a column's position.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medsupply.functions import MEASURE_TYPE, parse_measure

# The six interim measures, in output order.
MEASURES = ("QUANTITY", "ITEMS", "TOTAL_QUANTITY", "ADQUSAGE", "NIC", "ACTUAL_COST")

# Measures kept after harmonisation (adjusted daily usage is dropped there).
FACT_MEASURES = ("QUANTITY", "ITEMS", "TOTAL_QUANTITY", "NIC", "ACTUAL_COST")

# Header names that supply an interim column, first match wins. Columns not
# listed are supplied by a header column of their own name.
COLUMN_ALIASES: dict[str, tuple[str, ...]] = {
    "REGION_NAME": ("REGION_NAME", "REGIONAL_OFFICE_NAME"),
    "REGION_CODE": ("REGION_CODE", "REGIONAL_OFFICE_CODE"),
    "BNF_CODE": ("BNF_CODE", "BNF_PRESENTATION_CODE"),
    "ODSCode": ("ODS_CODE",),
    "VMP_Code": ("VMP_SNOMED_CODE",),
    "TOTAL_QUANTITY": ("TOTAL_QUANTITY", "TOTAL_QUANITY_IN_VMP_UNIT"),
    "ACTUAL_COST": ("ACTUAL_COST", "INDICATIVE_COST"),
}


def aliases_of(column: str) -> tuple[str, ...]:
    return COLUMN_ALIASES.get(column, (column,))


@dataclass(frozen=True)
class FeedSpec:
    """One monthly feed: its raw table and the dimensions it is summed by."""

    name: str
    table: str
    dims: tuple[str, ...]

    @property
    def interim_columns(self) -> tuple[str, ...]:
        return self.dims + MEASURES

    @property
    def source_columns(self) -> tuple[str, ...]:
        """Every raw column that may supply an interim column."""
        seen: list[str] = []
        for c in self.interim_columns:
            for a in aliases_of(c):
                if a not in seen:
                    seen.append(a)
        return tuple(seen)


PRIMARY_DIMS = ("YEAR_MONTH", "REGION_NAME", "REGION_CODE", "ICB_NAME", "ICB_CODE", "BNF_CODE")

EPD = FeedSpec("EPD", "prescribing_rows", PRIMARY_DIMS)
PCA = FeedSpec("PCA", "dispensing_rows", PRIMARY_DIMS)
SCMD = FeedSpec("SCMD", "hospital_rows", ("YEAR_MONTH", "ODSCode", "VMP_Code"))

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (EPD, PCA, SCMD)}


def first_alias_index(header: Column, column: str) -> Column:
    """Index into ``aliases_of(column)`` of the first alias the header holds, else null."""
    branches = [F.when(F.array_contains(header, a), F.lit(i)) for i, a in enumerate(aliases_of(column))]
    return F.coalesce(*branches) if len(branches) > 1 else branches[0]


def file_layouts(files: DataFrame, spec: FeedSpec) -> DataFrame:
    """Per delivered file of the feed: which alias supplies each interim column.

    One row per file (the file catalog, not the data); it is broadcast after
    its row count is checked.
    """
    return files.filter(F.col("feed") == spec.name).select(
        "file_id",
        F.lit(True).alias("_known_file"),
        *[first_alias_index(F.col("header"), c).alias(f"_src_{i}") for i, c in enumerate(spec.interim_columns)],
    )


def _source_value(rows_cols: set[str], column: str, i: int) -> Column | None:
    """The raw value of an interim column, chosen by the file's header."""
    aliases = aliases_of(column)
    present = [(k, a) for k, a in enumerate(aliases) if a in rows_cols]
    if not present:
        return None
    src = F.col(f"_src_{i}")
    by_header = None
    for k, a in present:
        by_header = F.when(src == k, F.col(a)) if by_header is None else by_header.when(src == k, F.col(a))
    # Rows of a file missing from the catalog fall back to the aliases in order.
    fallback = F.coalesce(*[F.col(a) for _, a in present]) if len(present) > 1 else F.col(present[0][1])
    return F.when(F.col("_known_file").isNull(), fallback).otherwise(by_header)


def conform(rows: DataFrame, files: DataFrame, spec: FeedSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Raw feed rows → interim columns, typed.

    Dimensions keep their text exactly, null becoming ``''``; measures are
    parsed as decimals, unreadable or absent ones counting 0. Rows keep their
    own ``YEAR_MONTH``, so late rows land in their month. ``keep`` names raw
    columns that the result carries as well.
    """
    cols = set(rows.columns)
    read = dict.fromkeys(["file_id", *keep, *(c for c in spec.source_columns if c in cols)])
    layouts = file_layouts(files, spec)
    joined = rows.select(*read).join(layouts, "file_id", "left")
    out = [F.col(c) for c in keep]
    for i, c in enumerate(spec.interim_columns):
        value = _source_value(cols, c, i)
        if c in MEASURES:
            expr = parse_measure(value) if value is not None else F.lit(0).cast(MEASURE_TYPE)
        else:
            expr = F.coalesce(value, F.lit("")) if value is not None else F.lit("")
        out.append(expr.alias(c))
    return joined.select(*out)


def aggregate_feed(conformed: DataFrame, spec: FeedSpec) -> DataFrame:
    """Sum the six measures by the feed's dimensions (two-phase hash aggregate)."""
    return conformed.groupBy(*spec.dims).agg(*[F.sum(m).cast(MEASURE_TYPE).alias(m) for m in MEASURES])
