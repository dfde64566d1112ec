"""Parsing delimited files in pieces against parsing them whole; all file contents are made up for the tests."""

import csv
import io
import os
import random
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from medsupply.operators.code_columns import locate_code_columns
from medsupply.sources.deliveries import delivered_rows, delivery_headers
from medsupply.sources.delimited import NULL_WORDS, cells, folder_files, folder_pieces, headers, stored_pieces, whole_records
from medsupply.sources.feeds import EPD, aggregate_feed, conform


def _file(seed, ending):
    draw = random.Random(seed)
    parts = ["a", "é", '"', "\n", "\r\n", ",", ";", " ", "NA", "long " * 9, ""]
    rows = [["".join(draw.choices(parts, k=draw.randrange(4))) for _ in range(draw.randrange(1, 5))] for _ in range(40)]
    out = io.StringIO(newline="")
    csv.writer(out, lineterminator=ending).writerows([["first", "second\nline", "x;y"], *rows])
    return out.getvalue()


def _expected(text):
    return [[None if cell in NULL_WORDS else cell for cell in row] for row in list(csv.reader(io.StringIO(text, newline="")))[1:] if row]


@pytest.mark.parametrize("piece_bytes", [1, 100])
def test_pieces_give_the_rows_of_whole_files(spark, piece_bytes):
    texts = [_file(1, "\n"), _file(2, "\r\n"), _file(3, "\n").rstrip("\n"), _file(4, "\r"), "only,header", "", "\n"]
    contents = [bytearray(b"\xef\xbb\xbf" * (i == 1) + text.encode()) for i, text in enumerate(texts)]
    files = spark.createDataFrame([*enumerate(contents), (99, None)], "file_id long, content binary")
    records = whole_records(stored_pieces(files, piece_bytes))
    found = {}
    for row in cells(records, headers(records)).collect():
        found.setdefault(row["file_id"], []).append(row["cells"])
    order = lambda rows: sorted(rows, key=repr)
    assert {k: order(v) for k, v in found.items()} == {i: order(_expected(text)) for i, text in enumerate(texts) if _expected(text)}
    assert {r["file_id"]: r["header"] for r in headers(records).collect()}[1] == ["first", "second\nline", "x;y"]


def test_many_tasks_share_one_file(spark):
    content = bytearray(b"a,b\n" + b"".join(b"%d,x\n" % i for i in range(20_000)))
    records = whole_records(stored_pieces(spark.createDataFrame([(1, content)], "file_id long, content binary"), 5000))
    assert records.selectExpr("spark_partition_id() AS task").distinct().count() > 1
    assert cells(records, headers(records)).count() == 20_000


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_folders_of_drifting_files_bind_by_name(spark):
    folder = tempfile.mkdtemp(prefix="feeds-")
    # An old header, a renamed region pair with a byte order mark and a semicolon
    # delimiter, a file of the same name whose columns come in another order, and a lock file.
    _write(folder + "/1", "epd 1.csv", "YEAR_MONTH,REGION_NAME,REGION_CODE,ICB_CODE,BNF_CODE,NIC\n202301,North,N1,Q1,0101,\"1.5\"\n")
    _write(folder + "/2", "epd_2.csv", "﻿YEAR_MONTH;REGIONAL_OFFICE_NAME;REGIONAL_OFFICE_CODE;ICB_CODE;BNF_CODE;NIC\r\n202402;South;S1;Q2;0102; 2.0 \r\n")
    _write(folder + "/2", "epd 1.csv", "NIC,BNF_CODE,ICB_CODE,REGION_CODE,REGION_NAME,YEAR_MONTH\nx,0103,Q3,W1,\"West,\r\nUpper\",202403")
    _write(folder + "/2", "~$epd_2.csv", "lock file\n")
    columns = ["YEAR_MONTH", "REGION_NAME", "REGION_CODE", "REGIONAL_OFFICE_NAME", "REGIONAL_OFFICE_CODE", "ICB_CODE", "BNF_CODE", "NIC"]
    for split_bytes in ("40b", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            records = whole_records(folder_pieces(spark, folder + "/*/*.csv", 10))
            heads = delivery_headers(folder_files(spark, folder + "/*/*.csv").withColumn("feed", lit("EPD")), records, columns)
            assert sorted(r["file_name"] for r in heads.collect()) == ["epd 1.csv", "epd 1.csv", "epd_2.csv"]
            rows = aggregate_feed(conform(delivered_rows(heads, records, columns), heads, EPD), EPD).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        got = {r["YEAR_MONTH"]: r for r in rows}
        assert len(rows) == 3
        assert got["202301"]["REGION_NAME"] == "North" and got["202301"]["NIC"] == Decimal("1.5")
        assert got["202402"]["REGION_NAME"] == "South" and got["202402"]["REGION_CODE"] == "S1" and got["202402"]["NIC"] == Decimal("2")
        assert got["202403"]["REGION_NAME"] == "West,\r\nUpper" and got["202403"]["BNF_CODE"] == "0103" and got["202403"]["NIC"] == 0


def test_code_columns_are_found_by_their_values(spark):
    rows = [(1, ["x", " 0101 ", "0101"]), (1, ["7.0", "0102.0", "0102"]), (1, ["y", None, "zz"]), (2, ["7", "q"]), (2, ["8"])]
    heads = [(1, ["a", "b", "c"]), (2, ["only"]), (3, [])]
    known = {"presentation": spark.createDataFrame([("0101",), ("0102 ",), ("0101",), (None,), ("",)], "c string"), "product": spark.createDataFrame([("7",), ("8.0",)], "c string")}
    found = locate_code_columns(spark.createDataFrame(heads, "file_id long, header array<string>"), spark.createDataFrame(rows, "file_id long, cells array<string>"), known)
    got = {(r["file_id"], r["code_kind"]): (r["position"], r["column_name"], r["share"]) for r in found.collect()}
    nothing = (None, None, None)
    assert got == {
        (1, "presentation"): (2, "b", pytest.approx(2 / 3)), (1, "product"): nothing, (2, "presentation"): nothing, (2, "product"): (1, "only", 1.0),
        (3, "presentation"): nothing, (3, "product"): nothing,
    }
