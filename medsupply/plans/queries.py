"""One function per query: ``(spark, data_dir) -> DataFrame``.

Every query reads the delivered tables in ``data_dir`` through the session's
:class:`~medsupply.plans.warehouse.Warehouse`, so the pipeline stages are
built once and shared by all queries of a session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medsupply.functions import clean_code, strip_ws
from medsupply.operators import analytics, harmonise, history, lookups, quality, shortages, signals, stationarity, substances, timeseries, value_counts
from medsupply.plans.forecasting import lab
from medsupply.plans.redeliveries import apply_deliveries, compare_deliveries, ingest_deliveries, locate_codes
from medsupply.plans.warehouse import FEED_ORDER, warehouse
from medsupply.session import shared_dir
from medsupply.sources import catalog, workbooks
from medsupply.streaming.prescribing import stream_deliveries

# How many latest months the recent-period reports cover.
RECENT_MONTHS = 3
# How many months the shortage timeline covers.
TIMELINE_MONTHS = 29


# -- ingest and the file catalog ----------------------------------------------------


def ingest_prescribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribing rows conformed and summed by month, region, board and presentation."""
    w = warehouse(spark, data_dir)
    w.ingest_all()
    return w.interim("EPD")


def ingest_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispensing rows of every header version conformed and summed like prescribing."""
    w = warehouse(spark, data_dir)
    w.ingest_all()
    return w.interim("PCA")


def ingest_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital medicines rows conformed and summed by month, trust and product."""
    w = warehouse(spark, data_dir)
    w.ingest_all()
    return w.interim("SCMD")


def run_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's ledger rows: period range, input rows and aggregated rows per feed."""
    return warehouse(spark, data_dir).ingest_all()


def prescribing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interim prescribing sums kept current by a stream that stops and resumes as files arrive."""
    return stream_deliveries(spark, data_dir, f"{shared_dir(spark)}/medsupply/stream-{uuid.uuid4().hex}")


def delimited_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interim sums of all feeds from files sent as raw delimited text, with a written report on every file."""
    return ingest_deliveries(warehouse(spark, data_dir))


def apply_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interim sums of all feeds, brought up to date with the files that were sent again as raw text."""
    return apply_deliveries(warehouse(spark, data_dir))


def redelivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the rows of each file that was sent again differ from those already held."""
    return compare_deliveries(warehouse(spark, data_dir))


def locate_code_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that hold presentation, product and trust codes in raw files whose headers can't be trusted."""
    return locate_codes(warehouse(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's national cost grew as files arrived."""
    w = warehouse(spark, data_dir)
    feeds = {f: w.feed_rows(f).select("file_id", "YEAR_MONTH", history.COST_COLUMNS[f]) for f in FEED_ORDER}
    return history.revision_history(w.files(), feeds)


def file_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period covered by each feed, read from its file names."""
    return catalog.file_period_range(warehouse(spark, data_dir).files())


def file_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: rows carried and interim columns added or dropped by its header."""
    w = warehouse(spark, data_dir)
    tables = {f: w.feed_rows(f).select("file_id") for f in FEED_ORDER}
    return catalog.file_header_audit(w.files(), tables)


def resolve_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file and interim column: the header column that supplies it."""
    return catalog.resolve_feed_columns(warehouse(spark, data_dir).files())


def header_normal_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every header name seen in delivered files, in the three normal forms."""
    return catalog.header_normal_forms(warehouse(spark, data_dir).files())


def release_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crosswalk releases ranked newest first by name date and by modification time."""
    return catalog.release_order(warehouse(spark, data_dir).raw("code_releases", ["release_file", "modified_at"]))


def clean_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned form of every distinct product code text in the crosswalk releases."""
    raw = warehouse(spark, data_dir).raw("code_releases", ["snomed_code"]).where(F.col("snomed_code").isNotNull())
    return raw.select(F.col("snomed_code").alias("raw")).distinct().select("raw", clean_code("raw").alias("clean"))


# -- harmonisation and the dimension ------------------------------------------------------


def resolved_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each presentation code resolved once to product code and level from the newest release."""
    return warehouse(spark, data_dir).crosswalk()


def crosswalk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which release to which each presentation code meant which product."""
    return history.crosswalk_history(warehouse(spark, data_dir).raw("code_releases", ["release_file", "level", "bnf_code", "snomed_code"]))


def place_hospital_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital products without a presentation code, placed in the hierarchy by the substance they name."""
    w = warehouse(spark, data_dir)
    products = substances.hospital_products(w.raw("hospital_rows", ["VMP_SNOMED_CODE", "VMP_PRODUCT_NAME", "INDICATIVE_COST"]), w.missing_codes())
    return substances.place_by_name(w.written("hospital_only", products), substances.named_substances(w.raw("bnf_details")))


def workbook_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each presentation code resolved from a folder of crosswalk workbooks; skipped ones are written with the reason."""
    w = warehouse(spark, data_dir)
    decoded = w.written("workbooks/rows", workbooks.decode_workbooks(w.raw("workbook_files")))
    w.written("workbooks/skipped", workbooks.skipped_workbooks(decoded))
    return lookups.resolve_crosswalk(workbooks.crosswalk_rows(decoded))


def harmonise_prescribing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribing sums translated to product codes and re-summed; unmapped rows quarantined."""
    return warehouse(spark, data_dir).harmonised("EPD")


def harmonise_dispensing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispensing sums translated to product codes and re-summed; unmapped rows quarantined."""
    return warehouse(spark, data_dir).harmonised("PCA")


def harmonise_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital sums placed in boards and regions and re-summed; unknown trusts quarantined."""
    return warehouse(spark, data_dir).harmonised("SCMD")


def mapping_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presentation codes each crosswalk release fills, newest first, with the running rate."""
    w = warehouse(spark, data_dir)
    codes = w.interim("EPD").select(strip_ws("BNF_CODE").alias("BNF_CODE")).distinct()
    releases = catalog.release_order(w.raw("code_releases", ["release_file", "modified_at"]))
    return analytics.mapping_progress(codes, w.crosswalk(), releases)


def level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per product level in each harmonised feed."""
    return analytics.level_counts(warehouse(spark, data_dir).harmonised_feeds())


def short_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old-style short product codes across the harmonised feeds, and whether a successor lists them."""
    w = warehouse(spark, data_dir)
    return analytics.short_codes(w.harmonised_feeds(), w.raw("code_successors", ["VMPPrev"]))


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension: every product code of the feeds with its presentation code and hierarchy."""
    return warehouse(spark, data_dir).dimension()


def unmapped_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows and codes per feed that dropping the unplaceable product codes would remove."""
    w = warehouse(spark, data_dir)
    return harmonise.unmapped_impact(w.harmonised_feeds(), w.missing_codes())


# -- curation and analytics ---------------------------------------------------------------


def curate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean fact table of all feeds with shortage flags."""
    return warehouse(spark, data_dir).curated()


def curation_step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, out and affected per feed and curation step."""
    return warehouse(spark, data_dir).curation_steps()


def _recent(spark: SparkSession, data_dir: str, n: int = RECENT_MONTHS) -> tuple[DataFrame, list[str]]:
    curated = warehouse(spark, data_dir).curated()
    return curated, analytics.last_months(curated, "EPD", n)


def shortage_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of prescribing and hospital rows in shortage per region, latest three months."""
    curated, months = _recent(spark, data_dir)
    return analytics.shortage_rate_by_region(curated, months)


def cost_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribing plus hospital cost per region over the latest three months."""
    curated, months = _recent(spark, data_dir)
    return analytics.cost_by_region(curated, months)


def value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of dispensing rows per dispenser account type."""
    rows = warehouse(spark, data_dir).raw("dispensing_rows", ["DISPENSER_ACCOUNT_TYPE"])
    return analytics.value_shares(rows, "DISPENSER_ACCOUNT_TYPE")


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly national totals of every measure per feed."""
    return analytics.monthly_totals(warehouse(spark, data_dir).curated())


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three latest months present in each curated feed."""
    return analytics.latest_months(warehouse(spark, data_dir).curated(), RECENT_MONTHS)


def cost_by_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prescribing cost per drug chapter in the latest prescribing month."""
    w = warehouse(spark, data_dir)
    curated, months = _recent(spark, data_dir, 1)
    return analytics.cost_by_chapter(curated, w.hierarchy(), months[0] if months else "")


def chapter_drill_down(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by cost in the costliest chapter of the latest prescribing month."""
    w = warehouse(spark, data_dir)
    curated, months = _recent(spark, data_dir, 1)
    return analytics.chapter_drill_down(curated, w.hierarchy(), months[0] if months else "")


def shortage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline shortage figures per feed."""
    return analytics.shortage_summary(warehouse(spark, data_dir).curated())


def product_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product ever in shortage: flagged rows, share and total cost."""
    return analytics.product_shortages(warehouse(spark, data_dir).curated())


def top_shortage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty dispensed products most often flagged in shortage."""
    return analytics.top_shortage_products(warehouse(spark, data_dir).curated(), "PCA", 20)


def shortage_cost_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly dispensing cost of the five most-flagged products, shortage versus normal rows."""
    return analytics.shortage_cost_pivot(warehouse(spark, data_dir).curated(), 5)


def feed_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation between monthly national totals of related feeds."""
    return analytics.feed_correlation(warehouse(spark, data_dir).curated())


def top_icbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boards with the most hospital medicines use over the latest three months."""
    curated, months = _recent(spark, data_dir)
    return analytics.top_icbs(curated, months, 10)


def top_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten drug chapters per feed over the latest three months."""
    w = warehouse(spark, data_dir)
    curated, months = _recent(spark, data_dir)
    return analytics.top_chapters(curated, w.hierarchy(), months, 10)


def top_shortage_presentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten prescribed presentations with the most shortage-flagged rows."""
    w = warehouse(spark, data_dir)
    return analytics.top_shortage_presentations(w.curated(), w.hierarchy(), 10)


def shortage_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cost and shortage flag of the ten most-flagged presentations, last 29 months."""
    w = warehouse(spark, data_dir)
    curated, months = _recent(spark, data_dir, TIMELINE_MONTHS)
    return analytics.shortage_timeline(curated, w.hierarchy(), months, 10)


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and exact extremes of every measure per feed."""
    return analytics.approx_measure_quartiles(warehouse(spark, data_dir).curated())


def approx_distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct products and exact rows per feed and month."""
    return analytics.approx_distinct_products(warehouse(spark, data_dir).curated())


# -- data quality ---------------------------------------------------------------------


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and columns with missing values of each curated feed table."""
    return quality.table_summary(warehouse(spark, data_dir).curated())


def missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of each curated feed table."""
    return quality.missingness(warehouse(spark, data_dir).curated())


def duplicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-row and fact-key repeats of each curated feed table."""
    w = warehouse(spark, data_dir)
    return quality.duplicate_summary(w.curated(), repeats=w.written("quality/repeats", quality.key_repeats(w.curated())))


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each feed's product keys found in the curated product dimension."""
    w = warehouse(spark, data_dir)
    return quality.key_coverage(w.curated(), w.curated_dimension())


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected columns missing from each curated feed table and its columns per type."""
    return quality.schema_check(warehouse(spark, data_dir).curated())


def date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw month texts that are a valid yyyyMM, per feed table."""
    w = warehouse(spark, data_dir)
    tables = {name: w.raw(name, ["YEAR_MONTH"]) for name in ("prescribing_rows", "dispensing_rows", "hospital_rows")}
    return quality.date_check(tables)


def sign_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative, zero and null counts of every measure per curated feed table."""
    return quality.sign_check(warehouse(spark, data_dir).curated())


def domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level and shortage-flag values outside their allowed sets."""
    return quality.domain_check(warehouse(spark, data_dir).curated())


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five-number summary and outlier fences of every measure per feed."""
    return quality.numeric_profile(warehouse(spark, data_dir).curated())


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per column of each curated feed table."""
    return quality.cardinality(warehouse(spark, data_dir).curated())


def code_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement between each feed's product codes and the product dimension."""
    w = warehouse(spark, data_dir)
    return quality.code_consistency(w.curated(), w.curated_dimension())


def coherence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with negative measures or total quantity below per-item quantity."""
    return quality.coherence_check(warehouse(spark, data_dir).curated())


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quality check of the run folded into one nested JSON document.

    The curated facts are read four times: for value counts, product keys, repeated keys and the rows that have them.
    """
    w = warehouse(spark, data_dir)
    c, dim = w.curated(), w.curated_dimension()
    counts = w.written("quality/value_counts", value_counts.value_counts(c))
    keys = w.written("quality/keys", c.select("dataset", "VMP_AMP", "VMP_AMP_TYPE").distinct())
    repeats = w.written("quality/repeats", quality.key_repeats(c))
    tables = keys.select("dataset").distinct()
    per_table = {
        "summary": value_counts.table_summary(counts),
        "missingness": value_counts.missingness(counts),
        "duplicates": quality.duplicate_summary(c, repeats=repeats),
        "schema": quality.schema_check(c, tables=tables),
        "signs": value_counts.sign_check(counts),
        "domains": value_counts.domain_check(counts),
        "numeric_profile": value_counts.numeric_profile(counts),
        "cardinality": value_counts.cardinality(counts),
        "coherence": value_counts.coherence_check(counts),
        "key_coverage": quality.key_coverage(keys, dim),
    }
    cross = {
        "code_consistency": quality.code_consistency(keys, dim),
        "dates": date_check(spark, data_dir),
        "curation_steps": w.curation_steps(),
        "unmapped_impact": harmonise.unmapped_impact(w.harmonised_feeds(), w.missing_codes()),
    }
    return quality.quality_report(w.run_id, tables, per_table, cross)


# -- product series --------------------------------------------------------------------


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.product_series(warehouse(spark, data_dir).curated())


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-point mean and standard deviation of every product cost series."""
    return timeseries.rolling_stats(_series(spark, data_dir))


def monthly_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-on-month change of every product cost series."""
    return timeseries.monthly_differences(_series(spark, data_dir))


def complete_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product cost series filled to a complete run of months."""
    return timeseries.complete_months(_series(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonal and residual parts of every product series with two years of months."""
    return timeseries.decompose(timeseries.complete_months(_series(spark, data_dir)))


def adf_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of every product cost series."""
    return stationarity.adf_stationarity(_series(spark, data_dir))


def kpss_stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPSS level-stationarity test of every product cost series."""
    return stationarity.kpss_stationarity(_series(spark, data_dir))


# -- forecasting -------------------------------------------------------------------------


def _lab(spark: SparkSession, data_dir: str):
    return lab(warehouse(spark, data_dir))


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag, window, trend and calendar features of the national series, labelled with next month."""
    return _lab(spark, data_dir).features().drop("_idx")


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 features per national series most correlated with next month's value."""
    return _lab(spark, data_dir).selection()


def forest_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest predictions of next month's national value on validation months."""
    return _lab(spark, data_dir).validation_predictions("forest")


def boosted_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree predictions of next month's national value on validation months."""
    return _lab(spark, data_dir).validation_predictions("boosting")


def model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation error of candidate settings per national series and model family."""
    return _lab(spark, data_dir).tuning()


def ensemble_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain and inverse-error weighted blends of the member forecasts."""
    return _lab(spark, data_dir).blends()


def forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of every model and blend per national series."""
    return _lab(spark, data_dir).scores()


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised impurity importance of each selected feature per model and series."""
    return _lab(spark, data_dir).importances()


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four future months of each national series with 95% bounds."""
    return _lab(spark, data_dir).horizon()


def product_forecast_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month cost forecast for every product series from one pooled forest."""
    return _lab(spark, data_dir).panel()


# -- shortage signals ----------------------------------------------------------------------


def shortage_onsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products flagged, newly in shortage and continuing, per feed and month."""
    return analytics.shortage_onsets(warehouse(spark, data_dir).curated())


def regional_shortage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly shortage rate of pooled prescribing and hospital rows per region."""
    return analytics.regional_shortage_trend(warehouse(spark, data_dir).curated())


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, unplaced codes or trusts, and cost held back in each feed's quarantine, per month."""
    w = warehouse(spark, data_dir)
    w.harmonised_feeds()
    quarantines = {f: w.quarantine(f) for f in FEED_ORDER}
    return harmonise.quarantine_summary(quarantines, {"EPD": "BNF_CODE", "PCA": "BNF_CODE", "SCMD": "ODSCode"})


def concession_cost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extra cost of each product and month in shortage, by concession price against usual unit cost."""
    w = warehouse(spark, data_dir)
    return shortages.concession_cost_impact(w.curated(), w.raw("price_concessions"), w.raw("pack_sizes"))


def shortage_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in items of every other product of a substance while one of them is short."""
    w = warehouse(spark, data_dir)
    return shortages.shortage_substitution(w.curated(), w.dimension())


def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispensed products grouped by cost level, volatility and shortage history."""
    w = warehouse(spark, data_dir)
    return shortages.product_clusters(w.written("product_profiles", shortages.product_profiles(w.curated())))


def shortage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted probability that a dispensed product is in shortage next month."""
    w = warehouse(spark, data_dir)
    cases = shortages.shortage_cases(w.curated(), w.raw("price_concessions"))
    return shortages.shortage_risk(w.written("shortage_cases", cases.repartition("VMP_AMP").sortWithinPartitions("VMP_AMP", "month")))


def supplier_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substances that hang on one or few suppliers, month by month."""
    columns = ["BNF_CHEMICAL_SUBSTANCE_CODE", "YEAR_MONTH", "SUPPLIER_NAME", "ITEMS"]
    return signals.supplier_dependence(warehouse(spark, data_dir).raw("dispensing_rows", columns))


def regional_demand_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where prescribing of a product departs from its usual level in a region."""
    return signals.regional_demand_surges(warehouse(spark, data_dir).curated())


def shortage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long shortages last in each drug chapter, counting those that haven't ended; the episodes are written first."""
    w = warehouse(spark, data_dir)
    episodes = w.written("shortage_episodes", signals.shortage_episodes(w.raw("price_concessions", ["YearMonth", "VMP"])))
    return signals.shortage_durations(episodes, w.dimension())
