"""The medicines warehouse: ingest, harmonise, build the dimension, curate.

A :class:`Warehouse` runs the stages for one folder of delivered tables. Each
stage is written once per run as Parquet under the session's shared folder
(``spark.checkpoint.dir``) and read back with its declared schema, which cuts
the lineage: a lost executor recomputes from the last written stage, never
from the raw feeds, and every analysis reads the curated table instead of
re-running the pipeline. Stages are built on first use and memoised. Every run
writes to a folder of its own and never removes what another run wrote.
"""

from __future__ import annotations

import threading
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from medsupply.functions import MEASURE_TYPE
from medsupply.operators import curation, harmonise, lookups
from medsupply.session import shared_dir
from medsupply.sources import catalog
from medsupply.sources.feeds import FEEDS, MEASURES, FeedSpec, aggregate_feed, conform
from medsupply.sources.sinks import append_ledger, read_stage, write_stage
from medsupply.sources.tables import read_table


def _schema(strings: Sequence[str], decimals: Sequence[str] = (), ints: Sequence[str] = ()) -> StructType:
    fields = [StructField(c, StringType()) for c in strings]
    fields += [StructField(c, MEASURE_TYPE) for c in decimals]
    fields += [StructField(c, IntegerType()) for c in ints]
    return StructType(fields)


def interim_schema(spec: FeedSpec) -> StructType:
    return _schema(spec.dims, MEASURES)


FACT_SCHEMA = _schema(harmonise.FACT_KEYS, harmonise.FACT_MEASURES)
CURATED_SCHEMA = StructType(
    [StructField("dataset", StringType())] + FACT_SCHEMA.fields + [StructField("GenericShortage", IntegerType())]
)
CROSSWALK_SCHEMA = _schema(("BNF_CODE", "VMP_AMP", "VMP_AMP_TYPE", "release_file"))
DIMENSION_SCHEMA = _schema(harmonise.DIMENSION_COLUMNS)
MISSING_SCHEMA = _schema(("VMP_AMP", "VMP_AMP_TYPE"))
LEDGER_SCHEMA = (
    "run_id string, dataset string, period_lo string, period_hi string, "
    "total_input_rows bigint, aggregated_rows bigint, parquet_output string"
)

FEED_ORDER = ("EPD", "PCA", "SCMD")


class Warehouse:
    """Stages of the medicines pipeline for one folder of delivered tables."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.out_dir = (out_dir or shared_dir(spark) + "/medsupply").rstrip("/")
        self.run_id = run_id or time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
        self.run_dir = f"{self.out_dir}/runs/{self.run_id}-{uuid.uuid4().hex[:8]}"
        self._frames: dict[str, DataFrame] = {}
        # Stages may be requested from several threads; each is built once under its own lock.
        self._locks: dict[str, threading.Lock] = {}
        self._locks_guard = threading.Lock()
        self._ledger: DataFrame | None = None

    # -- plumbing -----------------------------------------------------------------

    def raw(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, columns)

    def path(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}"

    def _stage(self, name: str, build: Callable[[], DataFrame], schema: StructType, partition_by: Sequence[str] = (), gathered: bool = False) -> DataFrame:
        with self._locks_guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._frames:
                df = build().select(*schema.fieldNames())
                if partition_by and not gathered:
                    # Adaptive rebalancing gathers each partition value's rows into well-sized files,
                    # splitting a large value across tasks instead of one task per value.
                    df = df.hint("rebalance", *partition_by)
                write_stage(df, self.path(name), partition_by)
                out = read_stage(self.spark, self.path(name), schema)
                # Partition folders cannot hold '', which the stages use for a blank key.
                for c in partition_by:
                    out = out.withColumn(c, F.coalesce(F.col(c), F.lit("")))
                self._frames[name] = out.select(*schema.fieldNames())
            return self._frames[name]

    def written(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` written once in this run and read back, for tables that are read several times."""
        return self._stage(name, lambda: rows, rows.schema)

    def lookup(self, name: str) -> DataFrame:
        """A written lookup stage; Spark broadcasts it if its files are small."""
        return self._frames[name]

    # -- ingest -------------------------------------------------------------------

    def files(self) -> DataFrame:
        return self.raw("feed_files", ["file_id", "feed", "file_name", "header", "delivered_at"])

    def feed_rows(self, feed: str) -> DataFrame:
        return self.raw(FEEDS[feed].table)

    def interim(self, feed: str) -> DataFrame:
        """Conformed feed summed by its dimensions, written partitioned by month."""
        spec = FEEDS[feed]
        files = self.files().select("file_id", "feed", "header")
        return self._stage(
            f"interim/{feed}",
            lambda: aggregate_feed(conform(self.feed_rows(feed), files, spec), spec),
            interim_schema(spec),
            partition_by=("YEAR_MONTH",),
        )

    def ingest_all(self) -> DataFrame:
        """Ingest every feed and append one ledger row per feed for this run."""
        if self._ledger is None:
            periods = {r["feed"]: (r["period_lo"], r["period_hi"]) for r in catalog.file_period_range(self.files()).collect()}
            # The feeds are independent jobs; submitting them together lets their stages overlap.
            with ThreadPoolExecutor(max_workers=len(FEED_ORDER)) as pool:
                interim = dict(zip(FEED_ORDER, pool.map(self.interim, FEED_ORDER)))
            entries = []
            for feed in FEED_ORDER:
                lo, hi = periods.get(feed, (catalog.NO_PERIOD, catalog.NO_PERIOD))
                # Both counts come from the files' footers.
                rows_in, rows_out = self.feed_rows(feed).count(), interim[feed].count()
                entries.append((self.run_id, feed, lo, hi, rows_in, rows_out, self.path(f"interim/{feed}")))
            ledger = self.spark.createDataFrame(entries, LEDGER_SCHEMA)
            append_ledger(ledger, f"{self.out_dir}/ledger")
            self._ledger = ledger
        return self._ledger

    # -- harmonise ----------------------------------------------------------------

    def crosswalk(self) -> DataFrame:
        """Each presentation code resolved once to its product code and level."""
        releases = self.raw("code_releases", ["release_file", "level", "bnf_code", "snomed_code"])
        return self._stage("crosswalk", lambda: lookups.resolve_crosswalk(releases), CROSSWALK_SCHEMA)

    def harmonised(self, feed: str) -> DataFrame:
        if f"harmonised/{feed}" not in self._frames:
            if feed == "SCMD":
                self._harmonise_hospital()
            else:
                self._harmonise_primary(feed)
        return self._frames[f"harmonised/{feed}"]

    def quarantine(self, feed: str) -> DataFrame:
        self.harmonised(feed)
        return self._frames[f"quarantine/{feed}"]

    def _split_stages(self, feed: str, source: DataFrame, split: Callable, q_schema: StructType) -> None:
        mapped, quarantine = split(source)
        self._stage(f"quarantine/{feed}", lambda: quarantine, q_schema)
        self._stage(f"harmonised/{feed}", lambda: mapped, FACT_SCHEMA)

    def _harmonise_primary(self, feed: str) -> None:
        self.crosswalk()
        codes = self.written(f"codes/{feed}", harmonise.mark_merged(self.lookup("crosswalk"), self.interim(feed)))
        translated = harmonise.translate_codes(self.interim(feed), codes)
        self._split_stages(feed, translated, harmonise.split_mapped, interim_schema(FEEDS[feed]))

    def trust_boards(self) -> DataFrame:
        trusts = self.raw("trust_codes", ["source_file", "row_pos", "ORGANISATION_CODE", "HIGH_LEVEL_HEALTH_GEOGRAPHY"])
        return self._stage("trust_boards", lambda: lookups.trust_boards(trusts), _schema(("ORGANISATION_CODE", "board")))

    def board_geography(self) -> DataFrame:
        return self._stage(
            "board_geography",
            lambda: lookups.board_geography(self.harmonised("EPD")),
            _schema(("ICB_CODE", "ICB_NAME", "REGION_NAME", "REGION_CODE")),
        )

    def _harmonise_hospital(self) -> None:
        self.trust_boards()
        self.board_geography()
        spec = FEEDS["SCMD"]
        placed = harmonise.place_trusts(self.interim("SCMD"), self.lookup("trust_boards"), self.lookup("board_geography"))
        self._split_stages(
            "SCMD", placed, lambda p: harmonise.split_hospital(p, spec.interim_columns), interim_schema(spec)
        )

    def harmonised_feeds(self) -> dict[str, DataFrame]:
        """All three harmonised feeds; prescribing and dispensing run concurrently, hospital after prescribing."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            list(pool.map(self.harmonised, ("EPD", "PCA")))
        return {f: self.harmonised(f) for f in FEED_ORDER}

    # -- product dimension -----------------------------------------------------------

    def _build_dimension(self) -> None:
        releases = self.raw("code_releases", ["release_file", "row_pos", "bnf_code", "snomed_code"])
        details = self.raw("bnf_details")
        codes = harmonise.product_codes(list(self.harmonised_feeds().values()))
        placed = harmonise.place_products(codes, lookups.product_presentations(releases), lookups.newest_details(details))
        placed = placed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._stage("dimension", lambda: harmonise.dimension_rows(placed), DIMENSION_SCHEMA)
            self._stage("missing_codes", lambda: harmonise.missing_rows(placed), MISSING_SCHEMA)
        finally:
            placed.unpersist()

    def dimension(self) -> DataFrame:
        """One row per (product code, level) used by the feeds, with its hierarchy."""
        if "dimension" not in self._frames:
            self._build_dimension()
        return self._frames["dimension"]

    def missing_codes(self) -> DataFrame:
        """(Product code, level) pairs without a presentation code or hierarchy row."""
        self.dimension()
        return self._frames["missing_codes"]

    def unclassified_codes(self) -> DataFrame:
        """Product codes of the dimension whose drug chapter is null."""
        return self.dimension().where(F.col("BNF_CHAPTER").isNull()).select("VMP_AMP").distinct()

    def curated_dimension(self) -> DataFrame:
        """The dimension without codes that have a null chapter."""
        return self.dimension().join(self.unclassified_codes(), "VMP_AMP", "left_anti")

    def hierarchy(self) -> DataFrame:
        """One hierarchy row per product code (the VMP row first), for joins on the code alone."""
        cols = [c for c in harmonise.DIMENSION_COLUMNS if c != "VMP_AMP"]

        def build() -> DataFrame:
            d = self.curated_dimension()
            order = F.struct((F.col("VMP_AMP_TYPE") != "VMP").alias("not_vmp"), F.col("VMP_AMP_TYPE"))
            first = d.groupBy("VMP_AMP").agg(F.min_by(F.struct(*cols), order).alias("h"))
            return first.select("VMP_AMP", "h.*")

        self._stage("hierarchy", build, DIMENSION_SCHEMA)
        return self.lookup("hierarchy")

    # -- curation -------------------------------------------------------------------

    def _curate(self) -> None:
        facts = curation.stack_feeds(self.harmonised_feeds())
        successors = lookups.successor_map(self.raw("code_successors", ["row_pos", "VMPPrev", "VMPNew"]))
        concessions = lookups.concession_pairs(self.raw("price_concessions", ["YearMonth", "VMP"]))
        self.missing_codes()
        missing = self.lookup("missing_codes")
        unclassified = self.unclassified_codes()
        # Annotating costs a few joins with small lookups, less than writing the facts once more.
        annotated = curation.annotate(facts, missing, successors, concessions, unclassified)
        steps = StructType.fromDDL("dataset string, step string, rows_in bigint, rows_out bigint, affected bigint, candidates bigint")
        self._stage("curation_steps", lambda: curation.step_counts(annotated), steps)
        # Reports over the latest months read only the folders of those months.
        # The harmonised files hold few months each, so no shuffle has to gather them.
        self._stage("curated", lambda: curation.curated_rows(annotated), CURATED_SCHEMA, partition_by=("dataset", "YEAR_MONTH"), gathered=True)

    def curated(self) -> DataFrame:
        """The clean fact table of all feeds, with a ``dataset`` column."""
        if "curated" not in self._frames:
            self._curate()
        return self._frames["curated"]

    def curation_steps(self) -> DataFrame:
        self.curated()
        return self._frames["curation_steps"]

    def curated_feed(self, feed: str) -> DataFrame:
        """One feed's clean table, without the ``dataset`` column."""
        return self.curated().where(F.col("dataset") == feed).drop("dataset")


_WAREHOUSES: dict[tuple[str, str], Warehouse] = {}


def warehouse(spark: SparkSession, data_dir: str, refresh: bool = False) -> Warehouse:
    """The session's warehouse for ``data_dir``: stages are built once per session.

    ``refresh`` starts a new run, which sees data delivered since the last one.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if refresh or key not in _WAREHOUSES:
        _WAREHOUSES[key] = Warehouse(spark, data_dir)
    return _WAREHOUSES[key]
