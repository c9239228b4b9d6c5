"""Streaming enrichment jobs backed by the site snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.operators.directory import (
    build_directory_entries,
    extend,
    extract_link_details,
    deduplicate_by_name,
    get_new_links,
)
from quotesieve.operators.fundamentals import (
    FUNDAMENTALS_SCHEMA,
    REPORT_SCHEMA,
    join_fundamentals,
    get_company_fundamentals,
)
from quotesieve.operators.joins import bloom_join
from quotesieve.operators.resolution import (
    COMPANY_KEYS,
    SiteSnapshot,
    get_distinct_companies,
)
from quotesieve.plans.directory import write_if_absent
from quotesieve.schemas import (
    ALERTS_SCHEMA,
    DIRECTORY_SCHEMA,
    LONG,
    PAGES_SCHEMA,
    record,
)
from quotesieve.session import checkpoint
from quotesieve.sources.partitioned import PartitionedTable
from quotesieve.streaming.job import StreamJob
from quotesieve.streaming.journal import Journal


class AlertReportStream(StreamJob):
    """Enriches incoming alerts and appends them to the daily report at ``<folder>/reports/run_date=<day>``.

    The site snapshot is static, so each company is looked up once and cached with the first batch that references it.
    """

    input_schema = ALERTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, site: SiteSnapshot):
        super().__init__(spark, folder)
        self._site = site
        self._companies = PartitionedTable(
            spark,
            f"{folder}/companies",
            record(*FUNDAMENTALS_SCHEMA, batch=LONG),
            ["batch"],
        )
        self._reports = Journal(
            spark,
            f"{folder}/reports",
            record(ALERTS_SCHEMA["run_date"], *REPORT_SCHEMA),
            "run_date",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        cached_companies = self._looked_up(batch).filter(F.col("batch") < batch_id)
        new_companies = checkpoint(
            get_distinct_companies(batch).join(
                cached_companies, COMPANY_KEYS, "left_anti"
            )
        )
        if not new_companies.isEmpty():
            self._companies.replace(
                get_company_fundamentals(new_companies, self._site).withColumn(
                    "batch", F.lit(batch_id)
                )
            )
        self._reports.record(
            join_fundamentals(batch, self._looked_up(batch).drop("batch")), batch_id
        )

    def _looked_up(self, alerts: DataFrame) -> DataFrame:
        """Bloom-filter the cached companies at the scan to those in ``alerts``. May include rare false positives."""
        return bloom_join(self._companies.read(), alerts.select(*COMPANY_KEYS))

    def result(self) -> DataFrame:
        return self._reports.read().drop("batch")


class DirectoryStream(StreamJob):
    """Adds the companies for new ``links`` to the directory as their pages arrive.

    ``initial_directory`` is static, so it and the new links are written once. Each batch writes its own entries
    to ``<folder>/added``. Entries are deduplicated by name on read, keeping the one with the smallest URL.
    """

    input_schema = PAGES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        links: DataFrame,
        initial_directory: DataFrame,
    ):
        super().__init__(spark, folder)
        self._starting = write_if_absent(initial_directory, f"{folder}/starting")
        new_links = (
            get_new_links(links, self._starting).select("name", "url").distinct()
        )
        self._unseen = write_if_absent(new_links, f"{folder}/unseen")
        self._added = PartitionedTable(
            spark, f"{folder}/added", record(*DIRECTORY_SCHEMA, batch=LONG), ["batch"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_entries = build_directory_entries(
            extract_link_details(bloom_join(self._unseen, batch.select("url")), batch)
        )
        self._added.replace(new_entries.withColumn("batch", F.lit(batch_id)))

    def result(self) -> DataFrame:
        return extend(self._starting, deduplicate_by_name(self._added.read()))
