"""Jobs that build, extend and export the company directory."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.markets import INDEX_URL
from quotesieve.operators.directory import (
    extract_index_links,
    build_directory_entries,
    extend,
    flatten,
    extract_link_details,
    deduplicate_by_name,
    get_new_links,
)
from quotesieve.operators.ordering import add_global_row_number
from quotesieve.schemas import DIRECTORY_SCHEMA
from quotesieve.session import write_table
from quotesieve.sources.directory import read_directory_csv, write_directory_csv
from quotesieve.sources.directory_json import read_directory_json
from quotesieve.sources.files import Location
from quotesieve.sources.snapshots import SnapshotTable

log = logging.getLogger(__name__)


class RefreshCounts(NamedTuple):
    """Counts of input links, companies added and total companies after a directory refresh."""

    n_links: int
    n_added: int
    n_companies: int


def write_if_absent(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` unless a previous run already completed the write, and return the saved data."""
    if (Location(df.sparkSession, path) / "_SUCCESS").exists():
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return write_table(df, path)


def refresh_directory(
    table: SnapshotTable,
    links: DataFrame,
    pages: DataFrame,
    staging_dir: str,
    existing: DataFrame | None = None,
) -> RefreshCounts:
    """Add the companies from new links to the ``existing`` directory and write it to ``table``, sorted by name.

    ``existing`` defaults to the contents of ``table``. A company whose page has no ISIN is skipped and retried on
    the next refresh. The extracted details are staged in ``staging_dir``: reuse the path to resume an interrupted
    refresh, and pass a new one for a new refresh.
    """
    existing = table.read() if existing is None else existing
    details = write_if_absent(
        extract_link_details(get_new_links(links, existing), pages),
        f"{staging_dir}/details",
    )
    # Filter again: on a resumed run, the staged details may already be in the directory.
    table.write(
        extend(
            existing, build_directory_entries(get_new_links(details, existing))
        ).orderBy("name")
    )
    counts = RefreshCounts(
        links.count(), *table.read().agg(F.count_if("added"), F.count("*")).first()
    )
    log.info("%d links added %d companies; the directory has %d", *counts)
    return counts


def crawl_directory(
    table: SnapshotTable,
    pages: DataFrame,
    staging_dir: str,
    index_url: str = INDEX_URL,
    existing: DataFrame | None = None,
) -> RefreshCounts:
    """Extract links from the cached index pages, stage them in ``staging_dir``, and refresh the directory from them."""
    links = write_if_absent(
        extract_index_links(pages, index_url), f"{staging_dir}/links"
    )
    return refresh_directory(table, links, pages, staging_dir, existing)


def export_directory(directory: DataFrame, path: str) -> DataFrame:
    """Write the directory as CSV sorted by name, and return it with row numbers and the common labels as columns."""
    numbered = add_global_row_number(directory, "name")
    write_directory_csv(numbered, path)
    return flatten(numbered)


def read_valid_json_entries(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Read the valid directory entries from JSON Lines. Invalid lines are quarantined as bytes, with the reason."""
    lines = read_directory_json(spark, path)
    invalid_lines = lines.filter("fault IS NOT NULL").select(
        "file", F.col("line").cast("binary"), "fault"
    )
    if n_invalid := write_table(invalid_lines, quarantine_path).count():
        log.warning(
            "%d lines of %s are no directory entries; see %s",
            n_invalid,
            path,
            quarantine_path,
        )
    return lines.filter("fault IS NULL").select(*DIRECTORY_SCHEMA.names)


def import_directory(spark: SparkSession, path: str, table: SnapshotTable) -> None:
    """Overwrite the directory from the CSV at ``path``, dropping rows without a name or URL and deduplicating by name."""
    _overwrite_directory(
        table, read_directory_csv(spark, path).dropna(subset=["name", "url"])
    )


def import_directory_json(
    spark: SparkSession, path: str, table: SnapshotTable, quarantine_path: str
) -> None:
    """Overwrite the directory with the valid JSON lines at ``path``, deduplicated by name."""
    _overwrite_directory(table, read_valid_json_entries(spark, path, quarantine_path))


def _overwrite_directory(table: SnapshotTable, entries: DataFrame) -> None:
    table.write(
        deduplicate_by_name(entries).withColumn("added", F.lit(False)).orderBy("name")
    )
