"""Files that were sent again as raw text: taking them in, and comparing them with the rows already held."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medsupply.operators import code_columns
from medsupply.plans.warehouse import FEED_ORDER, Warehouse
from medsupply.sources import deliveries, delimited
from medsupply.sources.feeds import FEEDS, MEASURES, aggregate_feed, conform

DIMENSIONS = ("YEAR_MONTH", "REGION_NAME", "REGION_CODE", "ICB_NAME", "ICB_CODE", "BNF_CODE", "ODSCode", "VMP_Code")


def _records(w: Warehouse) -> DataFrame:
    """The text of all raw files, cut between records so that many tasks can parse one file."""
    return w.written("deliveries/records", delimited.whole_records(delimited.stored_pieces(w.raw("text_deliveries"))))


def _decoded(w: Warehouse, feed: str) -> tuple[DataFrame, DataFrame]:
    """Headers and rows of a feed's raw files, parsed once in a run."""
    files = w.raw("text_deliveries").where(F.col("feed") == feed)
    columns = [c for c in w.feed_rows(feed).columns if c != "file_id"]
    headers = w.written(f"deliveries/headers/{feed}", deliveries.delivery_headers(files, _records(w), columns))
    return headers, w.written(f"deliveries/rows/{feed}", deliveries.delivered_rows(headers, _records(w), columns))


def delivery_report(w: Warehouse) -> DataFrame:
    """Every raw file with its readability, header changes, and row counts and totals beside those held."""
    parts = []
    for feed in FEED_ORDER:
        headers, rows = _decoded(w, feed)
        parts.append(deliveries.delivery_report(headers, rows, w.feed_rows(feed), w.files(), FEEDS[feed]))
    return w.written("deliveries/report", deliveries.stacked(parts))


def ingest_deliveries(w: Warehouse) -> DataFrame:
    """Interim sums of all feeds from their raw files; the report on the files is written first."""
    delivery_report(w)
    parts = []
    for feed in FEED_ORDER:
        headers, rows = _decoded(w, feed)
        parts.append(aggregate_feed(conform(rows, headers, FEEDS[feed]), FEEDS[feed]).withColumn("feed", F.lit(feed)))
    return w.written("deliveries/interim", deliveries.stacked(parts).select("feed", *DIMENSIONS, *MEASURES))


def apply_deliveries(w: Warehouse) -> DataFrame:
    """Interim sums of all feeds after each readable raw file has replaced the held rows of its ``file_id``.

    A file with a header but no rows leaves none. Unreadable files, listed in
    the report that is written first, replace nothing.
    """
    delivery_report(w)
    parts = []
    for feed in FEED_ORDER:
        headers, sent = _decoded(w, feed)
        held = w.feed_rows(feed).join(headers.where("readable").select("file_id"), "file_id", "left_anti")
        rows = conform(held, w.files(), FEEDS[feed]).unionByName(conform(sent, headers, FEEDS[feed]))
        parts.append(aggregate_feed(rows, FEEDS[feed]).withColumn("feed", F.lit(feed)))
    return w.written("deliveries/updated", deliveries.stacked(parts).select("feed", *DIMENSIONS, *MEASURES))


def compare_deliveries(w: Warehouse) -> DataFrame:
    """Per raw file: rows sent and held, and those that only one side has."""
    counts = ["sent_rows", "held_rows", "only_sent", "only_held"]
    parts = []
    for feed in FEED_ORDER:
        headers, rows = _decoded(w, feed)
        found = deliveries.redelivery_differences(headers, rows, w.feed_rows(feed))
        parts.append(headers.select("file_id", "feed", "readable").join(found, "file_id", "left").fillna(0, counts))
    return deliveries.stacked(parts).select("file_id", "feed", "readable", *counts)


def locate_codes(w: Warehouse) -> DataFrame:
    """Per raw file and kind of code, the column that holds such codes, whatever the header says."""
    found = delimited.headers(_records(w))
    known = {
        "presentation": w.raw("bnf_details", ["BNF_PRESENTATION_CODE"]),
        "product": w.raw("code_releases", ["snomed_code"]),
        "trust": w.raw("trust_codes", ["ORGANISATION_CODE"]),
    }
    files = w.raw("text_deliveries", ["file_id"]).join(found, "file_id", "left")
    return code_columns.locate_code_columns(files, delimited.cells(_records(w), found), known)
