"""Streaming jobs that monitor download attempts: sessionization and retry outcomes."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotesieve.markets import EXCHANGES, Exchange
from quotesieve.operators.day_files import SEGMENT_KEYS, add_fault_reason
from quotesieve.operators.intervals import BIN_KEYS, IntervalBins, bin_start
from quotesieve.schemas import (
    DAY_FILES_SCHEMA,
    BOOLEAN,
    LONG,
    STRING,
    TIMESTAMP,
    record,
)
from quotesieve.session import checkpoint
from quotesieve.streaming.keyed_state import (
    EVENT_TIME,
    EXACT_TIMESCALE,
    StateUpdate,
    apply_keyed_state,
    to_micros,
)
from quotesieve.streaming.stateful import WatermarkedJob

SESSION_GAP = timedelta(minutes=30)
RETRY_DEADLINE = timedelta(hours=1)
ALLOWED_LATENESS = timedelta(hours=1)

_ATTEMPT_KINDS = ("read", "not_found", "failed")
_RETRY_OUTCOMES = {
    "read": "recovered",
    "not_found": "not_found",
    "failed": "failed_again",
}
_NOT_RETRIED = "not_retried"
_FAILURE_KEYS = ["file_id", *SEGMENT_KEYS, "time"]
# The watermark advances in discrete ticks, and a stream-stream join delays it by a few more.
_SLACK = timedelta(seconds=10)


class _AttemptStream(WatermarkedJob):
    input_schema = DAY_FILES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_gap: timedelta,
        lateness: timedelta,
        exchanges: Sequence[Exchange],
    ):
        """``max_gap`` is the maximum time between two related attempts."""
        if max_gap <= timedelta(0):
            raise ValueError(f"the time between attempts must be positive: {max_gap}")
        super().__init__(spark, folder, lateness, horizon=max_gap + _SLACK)
        self._reach = to_micros(max_gap)
        self._exchanges = exchanges

    def time(self) -> Column:
        return F.unix_micros("fetched_at")

    def _judged(self, attempts: DataFrame) -> DataFrame:
        """Classify attempts by ``kind``, add their ``time`` and drop the file content."""
        error_kind = F.when(F.col("http_status") == 404, "not_found").otherwise(
            "failed"
        )
        kind = F.when(F.col("fault").isNull(), "read").otherwise(error_kind)
        validated = add_fault_reason(attempts, self._exchanges)
        return validated.select(
            "file_id", *SEGMENT_KEYS, self.time().alias("time"), kind.alias("kind")
        )


class DownloadSessionStream(_AttemptStream):
    """Groups each exchange's attempts into sessions, in which consecutive attempts are at most ``gap`` apart.

    An attempt is read, not found (status 404) or failed; a session with only failures is an ``outage``. A new attempt
    may merge two session windows. Each session is emitted and evicted from state once no attempt can extend it.
    """

    reduced_schema = record(
        exchange=STRING, time=LONG, **{f"n_{kind}": LONG for kind in _ATTEMPT_KINDS}
    )
    result_schema = record(
        exchange=STRING,
        first_at=TIMESTAMP,
        last_at=TIMESTAMP,
        **{f"n_{kind}": LONG for kind in _ATTEMPT_KINDS},
        outage=BOOLEAN,
    )
    timescale = EXACT_TIMESCALE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = SESSION_GAP,
        lateness: timedelta = ALLOWED_LATENESS,
        exchanges: Sequence[Exchange] = EXCHANGES,
    ):
        super().__init__(spark, folder, gap, lateness, exchanges)

    def reduce(self, rows: DataFrame) -> DataFrame:
        """Pre-aggregate each ``gap``-wide time bin to its first and last attempt, since a bin lies within one session.

        This limits each exchange's task to a few rows per hour, regardless of the number of attempts.
        """
        bins = self._judged(rows).groupBy(
            "exchange", bin_start(F.col("time"), self._reach)
        )
        counts = [
            F.count_if(F.col("kind") == kind).alias(f"n_{kind}")
            for kind in _ATTEMPT_KINDS
        ]
        totals = bins.agg(F.array(F.min("time"), F.max("time")).alias("ends"), *counts)
        endpoints = totals.select("*", F.posexplode("ends").alias("is_last", "time"))
        return endpoints.withColumns(
            {
                f"n_{kind}": F.col(f"n_{kind}") * F.col("is_last")
                for kind in _ATTEMPT_KINDS
            }
        )

    def settle(self, reduced: DataFrame) -> DataFrame:
        sessions = reduced.groupBy(
            "exchange", F.session_window(EVENT_TIME, f"{self._reach} microseconds")
        ).agg(
            F.timestamp_micros(F.min("time")).alias("first_at"),
            F.timestamp_micros(F.max("time")).alias("last_at"),
            *(F.sum(f"n_{kind}").alias(f"n_{kind}") for kind in _ATTEMPT_KINDS),
        )
        return sessions.withColumn(
            "outage", F.col("n_read") + F.col("n_not_found") == 0
        )


class _RetryOutcome(NamedTuple):
    """A candidate outcome for a failure: either a retry or deadline expiry. The first in sort order is selected."""

    due: int
    is_deadline: bool
    retry_id: int
    outcome: str


def _resolve_retry(rows: list[tuple], floor: int, deadline: int) -> StateUpdate:
    outcomes = sorted(map(_RetryOutcome._make, rows))
    if not outcomes[-1].is_deadline:
        # The failure was already emitted, and the join has since matched it to a later attempt.
        return StateUpdate()
    # Downstream of the join, the floor tracks the failures that can still be matched, so it lags by one deadline.
    wake_at = outcomes[0].due + 1 - deadline
    return (
        StateUpdate(settled=outcomes[:1])
        if wake_at <= floor
        else StateUpdate({outcomes[0], outcomes[-1]}, wake_at=wake_at)
    )


class DownloadRetryStream(_AttemptStream):
    """Matches each failed attempt to the next attempt for the same segment within ``deadline``, if any.

    Timestamp ties are broken by lowest ``file_id``, and several failures may match the same retry. The
    ``outcome`` is ``recovered``, ``not_found``, ``failed_again`` or ``not_retried``.

    Failures and attempts are matched by a stream-stream join bounded by the deadline, so either may arrive first and
    state is eventually evicted. An event-time timer emits each failure as soon as no earlier retry can arrive. A
    failure matches at most one attempt per batch, even if a segment is retried continuously.
    """

    # ``since`` is null for failures. Any other row is the batch's next attempt for failures in ``[since, time)``.
    reduced_schema = record(
        *(DAY_FILES_SCHEMA[name] for name in ("file_id", *SEGMENT_KEYS)),
        time=LONG,
        kind=STRING,
        since=LONG,
    )
    result_schema = record(
        *(DAY_FILES_SCHEMA[name] for name in ("file_id", *SEGMENT_KEYS, "fetched_at")),
        retry_id=LONG,
        retried_at=TIMESTAMP,
        outcome=STRING,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        deadline: timedelta = RETRY_DEADLINE,
        lateness: timedelta = ALLOWED_LATENESS,
        exchanges: Sequence[Exchange] = EXCHANGES,
    ):
        super().__init__(spark, folder, deadline, lateness, exchanges)
        self._bins = IntervalBins(
            sorted({max(self._reach // divisor, 1) for divisor in (1, 64, 4096)})
        )

    def reduce(self, rows: DataFrame) -> DataFrame:
        attempts = checkpoint(self._judged(rows))
        time = F.col("time")
        deduplicated = attempts.groupBy(*SEGMENT_KEYS, "time").agg(
            F.min(F.struct("file_id", "kind")).alias("first")
        )
        window = Window.partitionBy(
            *SEGMENT_KEYS, bin_start(time, self._reach)
        ).orderBy("time")
        since = F.coalesce(F.lag("time").over(window), time - self._reach)
        candidates = deduplicated.select(
            *SEGMENT_KEYS, "time", "first.*", since.alias("since")
        )
        return candidates.unionByName(
            attempts.filter("kind = 'failed'"), allowMissingColumns=True
        )

    def settle(self, reduced: DataFrame) -> DataFrame:
        time = F.col("time")
        failures = reduced.filter("since IS NULL")
        deadline_columns = [
            time + self._reach,
            F.lit(True),
            F.col("file_id"),
            F.lit(_NOT_RETRIED),
        ]
        deadlines = failures.select(
            *_FAILURE_KEYS,
            EVENT_TIME,
            *map(_alias, deadline_columns, _RetryOutcome._fields),
        )
        outcomes = self._retries(failures, reduced.filter("since IS NOT NULL")).union(
            deadlines
        )
        is_retried = ~F.col("is_deadline")
        return apply_keyed_state(
            outcomes, _FAILURE_KEYS, partial(_resolve_retry, deadline=self._reach)
        ).withColumns(
            {
                "fetched_at": F.timestamp_micros(time),
                "retry_id": F.when(is_retried, F.col("retry_id")),
                "retried_at": F.when(is_retried, F.timestamp_micros("due")),
            }
        )

    def _retries(self, failures: DataFrame, candidates: DataFrame) -> DataFrame:
        """Join the two streams, producing one ``_RetryOutcome`` row per failure and candidate retry."""
        binned_failures = self._bins.of_points(failures, F.col("time")).alias("failure")
        binned_candidates = self._bins.of_intervals(
            candidates, F.col("since"), F.col("time") - 1
        ).alias("retry")
        conditions = [
            F.col(f"failure.{name}") == F.col(f"retry.{name}")
            for name in (*SEGMENT_KEYS, *BIN_KEYS)
        ]
        conditions.append(
            F.expr("failure.time >= retry.since AND failure.time < retry.time")
        )
        # Implied by the conditions above, but Spark needs an explicit event-time range to evict state on both sides.
        max_gap = f"INTERVAL {self.timescale.steps(self._reach)} MILLISECONDS"
        conditions.append(F.expr(f"retry.{EVENT_TIME} >= failure.{EVENT_TIME}"))
        conditions.append(
            F.expr(f"retry.{EVENT_TIME} <= failure.{EVENT_TIME} + {max_gap}")
        )

        outcome = F.coalesce(
            *(
                F.when(F.col("retry.kind") == kind, name)
                for kind, name in _RETRY_OUTCOMES.items()
            )
        )
        outcome_columns = [
            F.col("retry.time"),
            F.lit(False),
            F.col("retry.file_id"),
            outcome,
        ]
        failure_columns = [f"failure.{name}" for name in (*_FAILURE_KEYS, EVENT_TIME)]
        return binned_failures.join(binned_candidates, conditions).select(
            *failure_columns, *map(_alias, outcome_columns, _RetryOutcome._fields)
        )


def _alias(value: Column, name: str) -> Column:
    return value.alias(name)
