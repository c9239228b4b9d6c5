"""Spreadsheet-compatible CSV I/O: a header row, doubled quotes, multiline fields and no whitespace trimming."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotesieve.sources.files import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The lower bits of monotonically_increasing_id, which hold the row index within a partition.
_ROW_IN_PARTITION_MASK = 2**33 - 1


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one CSV file per partition. Sort order is preserved across files, ordered by name."""
    df.write.options(**_CSV_OPTIONS).mode("overwrite").csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV as string columns, or with ``schema``, in which case a mismatched header is an error."""
    # With the default nullValue, a quoted empty string would be read as null, like a missing value.
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, nullValue="\0"
    ).csv(path, schema)


def write_wide_csv(df: DataFrame, headers: Sequence[str], path: str) -> None:
    """Like ``write_csv``, but takes a single string array column so the plan doesn't grow with the column count."""

    def escape_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(r'[",\r\n]|\A\z'), quoted).otherwise(value)

    buffer = io.StringIO()
    csv.writer(buffer).writerow(headers)
    spark = df.sparkSession
    header_line = F.lit(buffer.getvalue().removesuffix("\r\n"))
    is_first_row = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK) == 0
    )
    line = F.concat_ws(
        "\n",
        F.when(is_first_row, header_line),
        F.array_join(F.transform("cells", escape_field), ",", ""),
    )
    lines = (
        spark.range(1, numPartitions=1).select(header_line)
        if df.isEmpty()
        else df.toDF("cells").select(line)
    )
    lines.write.mode("overwrite").text(path)
    folder = Location(spark, path)
    for name in folder.names():
        if name.endswith(".txt"):
            (folder / name).move_to(folder / f"{name.removesuffix('.txt')}.csv")


def read_csv_or_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a table that may be maintained by hand: as CSV if the path ends in ``.csv``, otherwise as Parquet."""
    if path.rstrip("/").lower().endswith(".csv"):
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)
