"""Reading the first sheet of many ``.xlsx`` workbooks in parallel.

Lookup releases (the crosswalk, superseded codes, price concessions) are
delivered as workbooks. Each workbook is read whole by Spark's ``binaryFile``
source and decoded on an executor inside ``mapInPandas``: an ``.xlsx`` file is
a zip of XML parts, and only the first sheet, its shared strings and the
workbook index are needed. Cell text is kept exactly as stored, so a product
code never passes through a number. Spreadsheet lock files (``~$``) are
skipped; a file that cannot be decoded yields one row carrying the error.
"""

from __future__ import annotations

import io
import re
import xml.etree.ElementTree as ET
import zipfile
from decimal import Decimal, InvalidOperation

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medsupply.functions import upper_form

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
CELL_REF = re.compile(r"([A-Z]+)(\d+)")

WORKBOOK_SCHEMA = "file_name string, modified_at timestamp, row_pos long, cells map<string,string>, error string"


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _digits(number: str | None) -> str | None:
    """A number cell as plain digits; long codes may be stored with an exponent."""
    try:
        return number and format(Decimal(number).normalize(), "f")
    except InvalidOperation:  # not a number after all, such as a formula's text
        return number


def first_sheet_rows(content: bytes) -> list[tuple[int, list[str | None]]]:
    """(sheet row number, cell texts by column) of the first sheet; skipped cells are None."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            root = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.findall("m:si", NS)]
        sheet_path = "xl/worksheets/sheet1.xml"
        if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
            wb = ET.fromstring(z.read("xl/workbook.xml"))
            first = wb.find("m:sheets/m:sheet", NS)
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            if first is not None:
                rid = first.get(f"{{{NS['r']}}}id")
                for rel in rels.findall("rel:Relationship", NS):
                    if rel.get("Id") == rid:
                        target = rel.get("Target").lstrip("/")
                        sheet_path = target if target.startswith("xl/") else "xl/" + target
        sheet = ET.fromstring(z.read(sheet_path))
    rows = []
    for place, row in enumerate(sheet.iter(f"{{{NS['m']}}}row"), start=1):
        values: dict[int, str | None] = {}
        for pos, cell in enumerate(row.findall("m:c", NS)):
            ref = cell.get("r")
            col = _column_index(CELL_REF.match(ref).group(1)) if ref else pos
            kind = cell.get("t")
            v = cell.find("m:v", NS)
            if kind == "s" and v is not None:
                values[col] = shared[int(v.text)]
            elif kind == "inlineStr":
                is_node = cell.find("m:is", NS)
                values[col] = _text(is_node) if is_node is not None else None
            elif v is not None:
                values[col] = _digits(v.text) if kind in (None, "n") else v.text
        width = max(values) + 1 if values else 0
        rows.append((int(row.get("r", place)), [values.get(i) for i in range(width)]))
    return rows


def _decode(batches):
    for pdf in batches:
        out = []
        for name, mtime, content in zip(pdf["file_name"], pdf["modified_at"], pdf["content"]):
            try:
                rows = first_sheet_rows(bytes(content))
            except Exception as e:  # a corrupt or non-xlsx file is reported, not fatal
                out.append({"file_name": name, "modified_at": mtime, "row_pos": None, "cells": None, "error": f"{type(e).__name__}: {e}"})
                continue
            if len(rows) < 2:
                out.append({"file_name": name, "modified_at": mtime, "row_pos": None, "cells": None, "error": "no rows below a header"})
                continue
            header = [h if h is not None else f"column_{i}" for i, h in enumerate(rows[0][1])]
            for pos, cells in rows[1:]:
                padded = cells + [None] * (len(header) - len(cells))
                out.append({"file_name": name, "modified_at": mtime, "row_pos": pos, "cells": dict(zip(header, padded)), "error": None})
        if out:
            yield pd.DataFrame(out, columns=["file_name", "modified_at", "row_pos", "cells", "error"])


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Rows of the first sheet of every workbook under ``path``, keyed by the header row.

    One row per sheet row below the header: file name, modification time,
    sheet row number (``row_pos``) and a map from header text to cell text.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(path)
        .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("modificationTime").alias("modified_at"), "content")
        .where(~F.col("file_name").startswith("~$"))
    )
    return files.mapInPandas(_decode, WORKBOOK_SCHEMA)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Like :func:`read_workbooks`, for files held in a table: ``file_name, modified_at, content``."""
    files = files.where(~F.col("file_name").startswith("~$"))
    # One stored block may hold many files; decoding costs more than moving them.
    return files.select("file_name", "modified_at", "content").repartition("file_name").mapInPandas(_decode, WORKBOOK_SCHEMA)


# Header names of the crosswalk columns in upper form, in order of preference.
LEVEL_HEADERS = ("VMP_VMPP_AMP_AMPP", "LEVEL", "VMP_LEVEL")
BNF_HEADERS = ("BNF_CODE", "BNF")
SNOMED_HEADERS = ("SNOMED_CODE", "SNOMED")


def _header(wanted: tuple[str, ...]) -> Column:
    """The header text of the first wanted name that a workbook has, else null."""

    def spelled(name: str) -> Column:
        return F.try_element_at(F.filter(F.map_keys("cells"), lambda header: upper_form(header) == name), F.lit(1))

    return F.coalesce(*map(spelled, wanted))


def crosswalk_rows(workbooks: DataFrame) -> DataFrame:
    """Crosswalk workbook rows in the shape of ``code_releases``; workbooks that lack a needed column are left out."""
    columns = {"level": LEVEL_HEADERS, "bnf_code": BNF_HEADERS, "snomed_code": SNOMED_HEADERS}
    found = workbooks.where(F.col("error").isNull()).withColumns({f"_{c}": _header(names) for c, names in columns.items()})
    found = found.dropna(subset=[f"_{c}" for c in columns])
    return found.select(F.col("file_name").alias("release_file"), "modified_at", "row_pos", *[F.try_element_at("cells", f"_{c}").alias(c) for c in columns])


def skipped_workbooks(workbooks: DataFrame) -> DataFrame:
    """``file_name, reason`` of decoded workbooks that give no crosswalk rows."""
    lacking = F.concat_ws(", ", *[F.when(_header(names).isNull(), F.lit(names[0])) for names in (LEVEL_HEADERS, BNF_HEADERS, SNOMED_HEADERS)])
    reason = F.coalesce("error", F.when(lacking != "", F.concat(F.lit("no column "), lacking)))
    return workbooks.select("file_name", reason.alias("reason")).where(F.col("reason").isNotNull()).distinct()
