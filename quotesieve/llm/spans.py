"""Spans ``(doc_id, start, end)`` of a text's UTF-8 bytes, counted from 0 and without the end, and cutting them out."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotesieve.functions.tasks import column_function
from quotesieve.llm.corpus import column, deduplicate_by_key, unique_column_name
from quotesieve.operators.joins import broadcast_if_small
from quotesieve.schemas import BINARY, STRING


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opening",
        F.when(F.col("start") > F.coalesce(prev_max_end, F.lit(-1)), F.col("start")),
    )
    forward_filled = marked.select(
        "doc_id", F.max("opening").over(doc_window).alias("start"), "end"
    )
    return forward_filled.groupBy("doc_id", "start").agg(F.max("end").alias("end"))


def with_spans(docs: DataFrame, spans: DataFrame, name: str = "spans") -> DataFrame:
    """Add each document's already merged ``spans`` as a sorted array column, which is empty if it has no spans."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name)
    )
    joined = docs.join(
        broadcast_if_small(spans_by_doc, spans.count()), "doc_id", "left"
    )
    return joined.select(
        *map(column, docs.columns), F.coalesce(name, F.array()).alias(name)
    )


def _slices_outside_spans(data: bytes, spans: list[dict]) -> list[bytes]:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(data)]
    return [data[start:end] for start, end in zip(starts, ends, strict=True)]


def bytes_outside_spans(text: Column, spans: Column) -> Column:
    """Return the raw bytes of ``text`` outside ``spans``. The result may not be valid UTF-8."""
    return column_function(
        lambda data, doc_spans: b"".join(_slices_outside_spans(data or b"", doc_spans)),
        BINARY,
    )(text.cast("binary"), spans)


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the text outside ``spans``. Partially covered characters are dropped, and nulls are preserved."""

    def strip_spans(data: bytes | None, doc_spans: list[dict]) -> str | None:
        return (
            None
            if data is None
            else "".join(
                part.decode(errors="ignore")
                for part in _slices_outside_spans(data, doc_spans)
            )
        )

    return column_function(strip_spans, STRING)(text.cast("binary"), spans)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the already merged ``spans`` from each document's ``text``, preserving all other columns."""
    spans_col = unique_column_name(docs, "spans")
    docs_with_spans = with_spans(deduplicate_by_key(docs), spans, spans_col)
    return docs_with_spans.withColumn(
        "text", text_outside_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)
