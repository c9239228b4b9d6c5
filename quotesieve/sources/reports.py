"""Report output: ``<root>/final/<yyyyMMdd>`` for daily reports, ``<root>/latest`` for on-demand reports."""

from pyspark.sql import DataFrame

from quotesieve.operators.fundamentals import NO_MATCH_TEXT, format_report, sort_report
from quotesieve.session import write_table
from quotesieve.sources.csv_files import write_csv

LATEST = "latest"
_KEEP_UNDERSCORE = ("market_cap", "date_str")


def report_folder(root: str, name: str) -> str:
    """Return the output folder for the named report."""
    return f"{root}/{LATEST}" if name == LATEST else f"{root}/final/{name}"


def _display_header(column: str) -> str:
    return (column if column in _KEEP_UNDERSCORE else column.replace("_", " ")).upper()


def write_report(
    report: DataFrame, root: str, name: str, no_match_text: str = NO_MATCH_TEXT
) -> DataFrame:
    """Overwrite the named report and return it as read back from storage.

    Writes Parquet to ``typed`` for downstream jobs, and human-readable CSV to ``display`` with matched companies first.
    """
    folder = report_folder(root, name)
    typed_df = write_table(report, f"{folder}/typed")
    display_df = format_report(sort_report(typed_df), no_match_text)
    write_csv(
        display_df.toDF(*map(_display_header, display_df.columns)), f"{folder}/display"
    )
    return typed_df
