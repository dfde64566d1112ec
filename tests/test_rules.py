"""Worked cases for the cleaning, lookup and curation rules, on rows built here."""

from decimal import Decimal

from medsupply.functions import clean_code, compact_form, lower_form, pad_code, parse_measure, upper_form
from medsupply.operators import curation, lookups
from medsupply.sources import catalog
from medsupply.sources.feeds import EPD, aggregate_feed, conform


def test_clean_code_strips_float_suffix_and_null_tokens(spark):
    df = spark.createDataFrame([(" 123.0 ",), ("1.00",), ("nan",), ("",), ("\t0042 ",), ("None",), (None,), ("5.0.0",)], "v string")
    got = [r[0] for r in df.select(clean_code("v")).collect()]
    assert got == ["123", "1.00", None, None, "0042", None, None, "5.0"]


def test_pad_code_never_truncates(spark):
    df = spark.createDataFrame([("123",), ("1234567890123456",)], "v string")
    assert [r[0] for r in df.select(pad_code("v")).collect()] == ["000000000000123", "1234567890123456"]


def test_header_normal_forms(spark):
    df = spark.createDataFrame([("VMP / VMPP/ AMP / AMPP",), ("__Odd  Name:(x)__",)], "v string")
    got = df.select(upper_form("v"), lower_form("v"), compact_form("v")).collect()
    assert tuple(got[0]) == ("VMP_VMPP_AMP_AMPP", "vmp_vmpp_amp_ampp", "vmpvmppampampp")
    assert tuple(got[1]) == ("ODD_NAME_X", "odd_name_x", "oddnamex")


def test_parse_measure_junk_counts_zero(spark):
    texts = [" 1.5 ", "x", "n/a", "-", "1,2", "#VALUE!", "nan", "", None, "-3", "12.0"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_measure("v")).collect()]
    assert got == [Decimal("1.5"), 0, 0, 0, 0, 0, 0, 0, 0, Decimal("-3"), Decimal("12")]


def test_conform_sums_same_keys_and_blanks_null_dimensions(spark):
    files = spark.createDataFrame([(1, "EPD", ["YEAR_MONTH", "REGION_NAME", "REGION_CODE", "ICB_CODE", "BNF_CODE", "NIC"])], "file_id long, feed string, header array<string>")
    rows = spark.createDataFrame(
        [(1, "202301", "R", "C", None, "B1", "1.5"), (1, "202301", "R", "C", None, "B1", "x")],
        "file_id long, YEAR_MONTH string, REGION_NAME string, REGION_CODE string, ICB_CODE string, BNF_CODE string, NIC string",
    )
    out = aggregate_feed(conform(rows, files, EPD), EPD).collect()
    assert len(out) == 1
    assert out[0]["ICB_CODE"] == "" and out[0]["ICB_NAME"] == ""
    assert out[0]["NIC"] == Decimal("1.5") and out[0]["QUANTITY"] == 0


def test_conform_takes_region_from_the_file_header(spark):
    files = spark.createDataFrame(
        [(1, "EPD", ["YEAR_MONTH", "REGION_NAME"]), (2, "EPD", ["YEAR_MONTH", "REGIONAL_OFFICE_NAME"])],
        "file_id long, feed string, header array<string>",
    )
    rows = spark.createDataFrame(
        [(1, "202301", "North", None), (2, "202405", None, "South"), (3, "202406", None, "West")],
        "file_id long, YEAR_MONTH string, REGION_NAME string, REGIONAL_OFFICE_NAME string",
    )
    got = {r["YEAR_MONTH"]: r["REGION_NAME"] for r in conform(rows, files, EPD).collect()}
    assert got == {"202301": "North", "202405": "South", "202406": "West"}


def _releases(spark, rows):
    return spark.createDataFrame(rows, "release_file string, row_pos long, level string, bnf_code string, snomed_code string")


def test_winner_prefers_vmp_then_smallest_code_text(spark):
    rel = _releases(spark, [("map_20240101.xlsx", 2, "AMP", "B", "1"), ("map_20240101.xlsx", 3, "VMP", "B", "9"),
                            ("map_20240101.xlsx", 4, " vmp ", "B", "10"), ("map_20240101.xlsx", 5, "VMPP", "B", "0")])
    got = lookups.resolve_crosswalk(rel).collect()
    assert [(r["VMP_AMP_TYPE"], r["VMP_AMP"]) for r in got] == [("VMP", "10")]


def test_newer_amp_beats_older_vmp_and_null_winner_is_skipped(spark):
    rel = _releases(spark, [
        ("map_20240601.xlsx", 2, "AMP", "A", "5"), ("map_20230101.xlsx", 2, "VMP", "A", "7"),
        ("map_20240601.xlsx", 3, "VMP", "B", None), ("map_20240601.xlsx", 4, "AMP", "B", "5"), ("map_20230101.xlsx", 3, "VMP", "B", "7"),
        ("map_legacy.xlsx", 2, "VMP", "C", "3"), ("map_20230101.xlsx", 4, "AMP", "C", "4"),
    ])
    got = {r["BNF_CODE"]: (r["VMP_AMP_TYPE"], r["VMP_AMP"], r["release_file"]) for r in lookups.resolve_crosswalk(rel).collect()}
    assert got["A"] == ("AMP", "5", "map_20240601.xlsx")
    assert got["B"] == ("VMP", "7", "map_20230101.xlsx")
    assert got["C"] == ("AMP", "4", "map_20230101.xlsx")


def test_trust_registers_main_first_blank_counts_as_found(spark):
    trusts = spark.createDataFrame(
        [("trust_register_main.csv", 2, "A", "X"), ("trust_register_main.csv", 3, "B", ""), ("trust_register_main.csv", 4, "A", "Q"),
         ("trust_register_extra.csv", 2, "A", "Y"), ("trust_register_extra.csv", 3, "B", "Y"), ("trust_register_extra.csv", 4, "C", "Z")],
        "source_file string, row_pos long, ORGANISATION_CODE string, HIGH_LEVEL_HEALTH_GEOGRAPHY string",
    )
    got = {r[0]: r[1] for r in lookups.trust_boards(trusts).collect()}
    assert got == {"A": "X", "B": "", "C": "Z"}


def _annotated(spark, facts, successors=(), concessions=(), unclassified=(), missing=()):
    f = spark.createDataFrame(
        [("EPD", ym, "R", "RC", "I", "IC", code, lvl, Decimal(1), Decimal(1), Decimal(1), Decimal(1), Decimal(1)) for ym, code, lvl in facts],
        "dataset string, YEAR_MONTH string, REGION_NAME string, REGION_CODE string, ICB_NAME string, ICB_CODE string, VMP_AMP string, VMP_AMP_TYPE string, "
        "QUANTITY decimal(38,6), ITEMS decimal(38,6), TOTAL_QUANTITY decimal(38,6), NIC decimal(38,6), ACTUAL_COST decimal(38,6)",
    )
    succ = spark.createDataFrame(list(successors) or [(0, "none", None)], "row_pos long, VMPPrev string, VMPNew string")
    conc = spark.createDataFrame(list(concessions) or [("000000", "none")], "YearMonth string, VMP string")
    unc = spark.createDataFrame([(c,) for c in unclassified] or [("none",)], "VMP_AMP string")
    miss = spark.createDataFrame([(c, "VMP") for c in missing] or [("none", "VMP")], "VMP_AMP string, VMP_AMP_TYPE string")
    return curation.annotate(f, miss, lookups.successor_map(succ), lookups.concession_pairs(conc), unc)


def test_remap_last_row_wins_one_hop_short_codes_only(spark):
    succ = [(2, "1", "2"), (3, "1", "3"), (4, "3", "4"), (5, "12345678901", "5"), (6, "7", " "), (7, "8 ", None)]
    ann = _annotated(spark, [("202301", "1", "VMP"), ("202301", "12345678901", "VMP"), ("202301", " 7", "VMP"), ("202301", "8", "VMP")], successors=succ)
    got = sorted(r["VMP_AMP"] for r in curation.curated_rows(ann).collect())
    assert got == ["12345678901", "3", "7", "8"]


def test_flag_never_multiplies_rows(spark):
    conc = [("202301", "A"), ("202301", "A"), (" 202301 ", "A ")]
    ann = _annotated(spark, [("202301", "A", "VMP"), ("202302", "A", "VMP")], concessions=conc)
    got = sorted((r["YEAR_MONTH"], r["GenericShortage"]) for r in curation.curated_rows(ann).collect())
    assert got == [("202301", 1), ("202302", 0)]


def test_purge_and_keep_vmp(spark):
    ann = _annotated(spark, [("202301", "A", "VMP"), ("202301", "B", "VMP"), ("202301", "C", "VMP"), ("202301", "D", "amp")], unclassified=["A"])
    assert sorted(r["VMP_AMP"] for r in curation.curated_rows(ann).collect()) == ["B", "C"]
    steps = {r["step"]: r for r in curation.step_counts(ann).where("dataset = 'EPD'").collect()}
    assert steps["keep_vmp"]["affected"] == 1 and steps["purge"]["affected"] == 1 and steps["purge"]["rows_out"] == 2


def test_period_range_from_names(spark):
    files = spark.createDataFrame(
        [("EPD", "EPD_202301.csv"), ("EPD", "EPD_202505.csv"), ("EPD", "notes.csv"), ("PCA", "notes.csv"), ("SCMD", "x_202313_202312.csv")],
        "feed string, file_name string",
    )
    got = {r[0]: (r[1], r[2]) for r in catalog.file_period_range(files).collect()}
    assert got == {"EPD": ("202301", "202505"), "PCA": ("000000", "000000"), "SCMD": ("202312", "202312")}


def test_header_audit_counts_renamed_columns_both_ways(spark):
    files = spark.createDataFrame(
        [(7, "SCMD", "scmd_202301.csv", ["YEAR_MONTH", "ODS_CODE", "VMP_SNOMED_CODE", "TOTAL_QUANITY_IN_VMP_UNIT", "INDICATIVE_COST"])],
        "file_id long, feed string, file_name string, header array<string>",
    )
    rows = spark.createDataFrame([(7,), (7,), (8,)], "file_id long")
    empty = spark.createDataFrame([], "file_id long")
    r = catalog.file_header_audit(files, {"EPD": empty, "PCA": empty, "SCMD": rows}).collect()[0]
    assert r["raw_row_count"] == 2
    assert r["columns_added"] == ["ODSCode", "VMP_Code", "QUANTITY", "ITEMS", "TOTAL_QUANTITY", "ADQUSAGE", "NIC", "ACTUAL_COST"]
    assert r["columns_dropped"] == ["ODS_CODE", "VMP_SNOMED_CODE", "TOTAL_QUANITY_IN_VMP_UNIT", "INDICATIVE_COST"]
