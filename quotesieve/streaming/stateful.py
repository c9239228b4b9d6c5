"""Streaming jobs backed by Spark's state store.

Spark's stateful operators shuffle rows without pre-aggregation, so a hot key overloads one task, and under a watermark
they silently drop late rows. Each job therefore runs two queries in lockstep. The *staging query* reads a batch of
incoming files, quarantines late rows and pre-aggregates the rest with ordinary aggregates. The *stateful query*
(``tracker``) reads the staged rows and maintains the state, which stays on the executors between batches and is
checkpointed incrementally.
"""

import logging
from abc import abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quotesieve.functions.logic import is_true
from quotesieve.schemas import BOOLEAN, LONG, TIMESTAMP, record
from quotesieve.session import create_literal_df, get_stateful_streaming_session
from quotesieve.sources.files import Location
from quotesieve.sources.partitioned import PartitionedTable
from quotesieve.streaming.job import StreamJob
from quotesieve.streaming.keyed_state import TIMER_TIMESCALE, Timescale, to_micros

log = logging.getLogger(__name__)

_POLL_INTERVAL = "200 milliseconds"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Batch ID reserved for advancing the event-time clock manually.
_MANUAL_BATCH_ID = -1


class StatefulJob(StreamJob):
    """A job that pre-aggregates each batch and stages it for a stateful query checkpointed at ``<folder>/state``."""

    def __init__(self, spark: SparkSession, folder: str, staged_schema: StructType):
        super().__init__(spark, folder)
        self._inbox = Location(spark, folder) / "admitted"
        self._admitted_schema = staged_schema
        self._admitted = PartitionedTable(
            spark, str(self._inbox), record(*staged_schema, batch=LONG), ["batch"]
        )
        self._handed_over: list[Location] = []

    @abstractmethod
    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to stage for the stateful query. Must be idempotent, as a restart may retry the batch."""

    @abstractmethod
    def tracker(self, staged_df: DataFrame) -> DataStreamWriter:
        """Build the stateful query, including its sink, over the stream of staged rows."""

    def consume(self, stream_df: DataFrame, interval: str | None = None) -> None:
        with self._tracking():
            super().consume(stream_df, interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._clear_inbox()
        # A batch retried after a restart may already be staged, and must not be counted twice.
        if not self._folder_of(batch_id).exists():
            self._hand_over(self.admit(batch_df, batch_id), batch_id)
        self._tracker.processAllAvailable()

    def has_state(self) -> bool:
        """Return whether the stateful query has committed at least one batch."""
        return any(
            name.isdigit()
            for name in (
                Location(self.spark, self.folder) / "state" / "commits"
            ).names()
        )

    def state(self, **options) -> DataFrame:
        """Read the checkpointed state. ``options`` are passed to Spark's ``statestore`` source."""
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(f"{self.folder}/state")
        )

    @contextmanager
    def _tracking(self) -> Iterator[None]:
        self._inbox.make_folder()
        # Processed staging folders may be deleted while the stateful query is listing new files.
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        reader = (
            get_stateful_streaming_session(self.spark)
            .readStream.schema(self._admitted_schema)
            .options(**options)
        )
        writer = self.tracker(reader.parquet(str(self._inbox))).option(
            "checkpointLocation", f"{self.folder}/state"
        )
        self._tracker = writer.trigger(processingTime=_POLL_INTERVAL).start()
        try:
            self._tracker.processAllAvailable()
            yield
            self._clear_inbox()
        finally:
            self._handed_over.clear()
            self._tracker.stop()

    def _folder_of(self, batch_id: int) -> Location:
        return self._inbox / f"batch={batch_id}"

    def _hand_over(self, df: DataFrame, batch_id: int) -> None:
        """Stage a batch. Spark moves the folder into place atomically, so the stateful query never sees a partial batch."""
        self._admitted.replace(df.withColumn("batch", F.lit(batch_id)), clustered=True)
        self._handed_over.append(self._folder_of(batch_id))

    def _clear_inbox(self) -> None:
        """Delete the batches staged by this run. Call only after both queries have committed them."""
        while self._handed_over:
            self._handed_over.pop().remove()


class WatermarkedJob(StatefulJob):
    """A stateful job that writes each result once, to ``<folder>/settled``, when no on-time row can change it.

    The *clock* is the maximum event time seen so far. A row is *late* if its event time is null or more than
    ``lateness`` behind the clock at the start of its batch. Late rows are written unchanged to ``<folder>/late`` and
    excluded from further processing.
    """

    # Schema of a pre-aggregated batch. Must include ``time``, the event time in epoch microseconds.
    reduced_schema: StructType
    result_schema: StructType
    timescale: Timescale = TIMER_TIMESCALE

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta, horizon: timedelta
    ):
        """``horizon`` is how far the watermark must advance past the last row for all results to be finalized."""
        if lateness < timedelta(0):
            raise ValueError(f"the allowed lateness must not be negative: {lateness}")
        super().__init__(spark, folder, record(*self.reduced_schema, is_tick=BOOLEAN))
        self._lateness = to_micros(lateness)
        self._horizon = to_micros(horizon)
        self._late = PartitionedTable(
            spark, f"{folder}/late", record(*self.input_schema, batch=LONG), ["batch"]
        )
        metrics_schema = record(batch=LONG, n_rows=LONG, n_late=LONG, clock=TIMESTAMP)
        self._batches = PartitionedTable(
            spark, f"{folder}/batches", metrics_schema, ["batch"]
        )
        self._settled = Location(spark, folder) / "settled"

    @abstractmethod
    def time(self) -> Column:
        """Return the event time of an input row, in epoch microseconds."""

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate the on-time rows of a batch to ``reduced_schema``."""

    @abstractmethod
    def settle(self, reduced_df: DataFrame) -> DataFrame:
        """Build the stream of final results from the pre-aggregated stream, which is watermarked on ``EVENT_TIME``."""

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        previous_clock = self._clock([_MANUAL_BATCH_ID, batch_id - 1])
        event_time = self.time()
        is_on_time = (
            event_time.isNotNull()
            if previous_clock is None
            else is_true(event_time >= previous_clock - self._lateness)
        )
        n_rows, n_late, max_event_time = batch_df.agg(
            F.count("*"), F.count_if(~is_on_time), F.max(event_time)
        ).first()
        clock = max(
            (
                micros
                for micros in (previous_clock, max_event_time)
                if micros is not None
            ),
            default=None,
        )
        self._note_batch(batch_id, n_rows, n_late, clock)
        if n_late:
            log.warning(
                "%d of %d rows came too late; see %s/late", n_late, n_rows, self.folder
            )
            self._late.replace(
                batch_df.filter(~is_on_time).withColumn("batch", F.lit(batch_id)),
                clustered=True,
            )
        reduced_df = self.reduce(batch_df.filter(is_on_time)).select(
            *self.reduced_schema.names, F.lit(False).alias("is_tick")
        )
        return reduced_df if clock is None else reduced_df.union(self._tick(clock))

    def tracker(self, staged_df: DataFrame) -> DataStreamWriter:
        watermarked_df = self.timescale.watermarked(
            staged_df, F.col("time"), self._lateness
        )
        # observe() blocks predicate pushdown, so heartbeat rows advance the watermark before they are filtered out.
        reduced_df = (
            watermarked_df.observe("admitted", F.count("*").alias("n_rows"))
            .filter("NOT is_tick")
            .drop("is_tick")
        )
        results_df = self.settle(reduced_df).select(*self.result_schema.names)
        return results_df.writeStream.format("parquet").option(
            "path", str(self._settled)
        )

    def advance(self, event_time: datetime) -> None:
        """Advance the clock as if a row had arrived with ``event_time``, and write finalized results. Call between runs."""
        self._move_clock(to_micros(event_time - _EPOCH))

    def finish(self) -> None:
        """Flush all pending results as if the input had ended. Call between runs.

        Any subsequent row that could have changed those results is treated as late.
        """
        clock = self._clock()
        flush_offset = self._lateness + self._horizon
        if clock is not None and flush_offset:
            self._move_clock(clock + flush_offset)

    def backfill(
        self, df: DataFrame, arrival_col: str, n_batches: int = 3
    ) -> DataFrame:
        """Replay a stored table through the job, then flush pending results."""
        super().backfill(df, arrival_col, n_batches)
        self.finish()
        return self.result()

    def result(self) -> DataFrame:
        if not self.has_state():
            return create_literal_df(self.spark, [], self.result_schema)
        return self.spark.read.schema(self.result_schema).parquet(str(self._settled))

    def late_rows(self) -> DataFrame:
        """Return the quarantined late rows, each with the ``batch`` it arrived in."""
        return self._late.read()

    def batches(self) -> DataFrame:
        """Return metrics per ``batch``: total rows (``n_rows``), late rows (``n_late``) and the resulting ``clock``."""
        return self._batches.read().filter(F.col("batch") != _MANUAL_BATCH_ID)

    def _clock(self, batch_ids: list[int] | None = None) -> int | None:
        """Return the clock after the given batches, defaulting to the latest batch."""
        metrics_df = self._batches.read(
            batch_ids or max(self._batches.partitions(), default=())
        )
        return max(
            (
                micros
                for (micros,) in metrics_df.select(F.unix_micros("clock"))
                .dropna()
                .collect()
            ),
            default=None,
        )

    def _move_clock(self, target_micros: int) -> None:
        previous_clock = self._clock([_MANUAL_BATCH_ID])
        clock = (
            target_micros
            if previous_clock is None
            else max(target_micros, previous_clock)
        )
        # Persist the clock first, so the staging query never accepts a row that the stateful query would drop.
        self._note_batch(_MANUAL_BATCH_ID, 0, 0, clock)
        with self._tracking():
            self._hand_over(self._tick(clock), _MANUAL_BATCH_ID)
            self._tracker.processAllAvailable()

    def _note_batch(
        self, batch_id: int, n_rows: int, n_late: int, clock: int | None
    ) -> None:
        schema = record(batch=LONG, n_rows=LONG, n_late=LONG, clock=LONG)
        metrics_df = create_literal_df(
            self.spark, [(batch_id, n_rows, n_late, clock)], schema
        )
        self._batches.replace(
            metrics_df.withColumn("clock", F.timestamp_micros("clock")), clustered=True
        )

    def _tick(self, clock: int) -> DataFrame:
        """Create a heartbeat row that only advances the watermark."""
        values = {"time": clock, "is_tick": True}
        return create_literal_df(
            self.spark,
            [tuple(map(values.get, self._admitted_schema.names))],
            self._admitted_schema,
        )
