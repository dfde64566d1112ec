"""Raw deliveries and workbooks held in tables; all file contents here are made up for the tests."""

import datetime as dt
import io
import zipfile

from medsupply.operators.lookups import resolve_crosswalk
from medsupply.sources.deliveries import delivered_rows, delivery_headers, redelivery_differences
from medsupply.sources.delimited import delimiter_of, named_rows, stored_pieces, whole_records
from medsupply.sources.feeds import FEEDS, aggregate_feed, conform
from medsupply.sources.workbooks import crosswalk_rows, decode_workbooks, skipped_workbooks

COLUMNS = ["YEAR_MONTH", "ODS_CODE", "VMP_SNOMED_CODE", "VMP_PRODUCT_NAME", "TOTAL_QUANITY_IN_VMP_UNIT", "INDICATIVE_COST"]
PLAIN = b"YEAR_MONTH,ODS_CODE,VMP_SNOMED_CODE,VMP_PRODUCT_NAME,INDICATIVE_COST\n202401,RA,11,\"tablets, 5mg\",1.5\n202401,RA,11,NA,2\n202401,,12,x,bad\n"
TURNED = (
    b"\xef\xbb\xbfINDICATIVE_COST|\"VMP_PRODUCT_NAME\"|YEAR_MONTH|VMP_SNOMED_CODE|ODS_CODE\r\n"
    b"1.5|\"tablets, 5mg\"|202401|11|RA\r\n2||202401|11|RA\r\nbad|x|202401|12|NULL\r\n"
)


def _deliveries(spark, contents):
    rows = [(i, "SCMD", f"scmd_{i}.csv", bytearray(c) if c is not None else None) for i, c in enumerate(contents)]
    return spark.createDataFrame(rows, "file_id long, feed string, file_name string, content binary")


def _read(files, columns):
    """Headers and rows of the files."""
    records = whole_records(stored_pieces(files))
    headers = delivery_headers(files, records, columns)
    return headers, delivered_rows(headers, records, columns)


def test_delimiters():
    assert delimiter_of('a;"x,y,z,w";b\n1,2,3,4,5') == ";"
    assert delimiter_of("a;b|c") == ","
    assert delimiter_of("") == ","
    assert delimiter_of('"line\nbreak"\tb\tc\n1,2,3,4') == "\t"


def test_form_of_a_file_does_not_change_its_sums(spark):
    results = []
    for content in (PLAIN, TURNED):
        files = _deliveries(spark, [content])
        headers, rows = _read(files, COLUMNS)
        interim = aggregate_feed(conform(rows, headers, FEEDS["SCMD"]), FEEDS["SCMD"])
        results.append({(r["ODSCode"], r["VMP_Code"]): float(r["ACTUAL_COST"]) for r in interim.collect()})
    assert results[0] == results[1] == {("RA", "11"): 3.5, ("", "12"): 0.0}


def test_unreadable_files_add_no_rows(spark):
    files = _deliveries(spark, [b"", None, b"<html>sorry, closed</html>", PLAIN])
    headers, rows = _read(files, COLUMNS)
    readable = {r["file_id"]: r["readable"] for r in headers.collect()}
    assert readable == {0: False, 1: False, 2: False, 3: True}
    assert {r["file_id"] for r in rows.collect()} == {3}


def test_rows_are_paired_one_to_one(spark):
    files = _deliveries(spark, [b"ODS_CODE,EXTRA\nRA,1\nRA,2\nRA,3\nNULL,4\nRB ,5\n", b""])
    held = spark.createDataFrame(
        [(0, "RA", "not compared"), (0, "", None), (0, "RB", None), (1, "RC", None), (7, "RA", None)], "file_id long, ODS_CODE string, VMP_PRODUCT_NAME string"
    )
    columns = ["ODS_CODE", "VMP_PRODUCT_NAME"]
    found = redelivery_differences(*_read(files, columns), held)
    assert {tuple(r) for r in found.select("file_id", "sent_rows", "held_rows", "only_sent", "only_held").collect()} == {(0, 5, 3, 3, 1), (1, 0, 1, 0, 1)}


def _workbook(rows):
    cells = "".join("<row>" + "".join(f"<c t='{kind}'><{tag}>{value}</{tag}></c>" for kind, tag, value in row) + "</row>" for row in rows)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet xmlns='http://schemas.openxmlformats.org/spreadsheetml/2006/main'><sheetData>{cells}</sheetData></worksheet>")
    return bytearray(out.getvalue())


def text(*values):
    return [("str", "v", v) for v in values]


def test_codes_resolve_from_workbooks(spark):
    files = [
        ("map_20240101.xlsx", _workbook([text("Level", "bnf code", "SNOMED"), text("VMP", "0101", "7"), text("VMP", "0102", "8")])),
        ("map_20240201.xlsx", _workbook([text("LEVEL", "BNF", "Snomed Code"), [*text("amp", "0101"), ("n", "v", "9.3210001E10")]])),
        ("map_20240301.xlsx", _workbook([text("LEVEL", "BNF"), text("VMP", "0101")])),
        ("map_20240401.xlsx", bytearray(b"cut short")),
        ("~$map_20240501.xlsx", bytearray(b"lock")),
    ]
    table = spark.createDataFrame([(n, dt.datetime(2024, 1, 1), c) for n, c in files], "file_name string, modified_at timestamp, content binary")
    decoded = decode_workbooks(table)
    found = {r["BNF_CODE"]: (r["VMP_AMP"], r["release_file"]) for r in resolve_crosswalk(crosswalk_rows(decoded)).collect()}
    assert found == {"0101": ("93210001000", "map_20240201.xlsx"), "0102": ("8", "map_20240101.xlsx")}
    skipped = {r["file_name"]: r["reason"] for r in skipped_workbooks(decoded).collect()}
    assert skipped.keys() == {"map_20240301.xlsx", "map_20240401.xlsx"} and skipped["map_20240301.xlsx"] == "no column SNOMED_CODE"


def test_headers_are_searched_once_per_file(spark):
    heads = spark.sql("SELECT * FROM VALUES (1L, array('a', 'b')), (2L, array('b')) AS t(file_id, header)")
    rows = named_rows(spark.createDataFrame([(1, ["x", "y"]), (2, ["z"])], "file_id long, cells array<string>"), heads, ["b", "a"])
    compared = redelivery_differences(heads, rows, rows)
    for table, search in ((rows, "array_position"), (compared, "array_contains")):
        # What depends on headers alone is worked out before any row is read.
        assert search not in table._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, rows.collect())) == [(1, "y", "x"), (2, "z", None)]
    assert sorted(map(tuple, compared.collect())) == [(1, 1, 1, 0, 0), (2, 1, 1, 0, 0)]
