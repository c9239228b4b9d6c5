"""Per-key state in Spark's state store, with event-time timers that fire when the watermark passes them."""

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

import quotesieve
from quotesieve.schemas import record

# Pickle helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(quotesieve)

# The column on which a stream's watermark is defined.
EVENT_TIME = "event_time"
DAY_MICROS = 86_400_000_000
_ORIGIN_MICROS = -2000 * 366 * DAY_MICROS


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


@dataclass(frozen=True)
class Timescale:
    """Maps epoch microseconds to the event time used by Spark's watermark.

    The watermark starts at 1970 and would drop older rows, so event time is measured from an origin before year 1. It
    is also divided by ``slowdown`` when it has to fit the pandas timestamp range, which ends in 2262.
    """

    slowdown: int

    def event_time(self, time: Column) -> Column:
        return F.timestamp_micros(
            F.call_function("div", time - _ORIGIN_MICROS, F.lit(self.slowdown))
        )

    def steps(self, duration: int) -> int:
        """Convert a duration to watermark ticks (milliseconds of event time), rounding up."""
        return -(-duration // (1000 * self.slowdown))

    def watermarked(self, df: DataFrame, time: Column, lateness: int) -> DataFrame:
        """Add a watermarked ``EVENT_TIME``. The delay has one extra tick, as Spark drops rows equal to the watermark."""
        delay = f"{self.steps(lateness) + 1} milliseconds"
        return df.withColumn(EVENT_TIME, self.event_time(time)).withWatermark(
            EVENT_TIME, delay
        )

    def floor(self, watermark: int) -> int:
        """Return the earliest row time that is still accepted at ``watermark``."""
        return _ORIGIN_MICROS + (watermark + 1) * 1000 * self.slowdown

    def timer(self, floor: int) -> int:
        """Return the timeout timestamp that fires as soon as the earliest accepted time reaches ``floor``."""
        return self.steps(floor - _ORIGIN_MICROS) - 2


EXACT_TIMESCALE = Timescale(slowdown=1)
# On this scale, one watermark tick is one second.
TIMER_TIMESCALE = Timescale(slowdown=1000)


class StateUpdate(NamedTuple):
    """A key's rows to retain in state, its finalized rows to emit, and the floor at which its timer should fire."""

    kept: Collection[tuple] = ()
    settled: Collection[tuple] = ()
    wake_at: int | None = None


def apply_keyed_state(
    df: DataFrame, keys: Sequence[str], update_fn: Callable[..., StateUpdate]
) -> DataFrame:
    """Apply ``update_fn`` per key and return the stream of rows it emits. Keys that retain no rows are evicted.

    ``update_fn`` receives a key's retained and new rows as tuples of the non-key columns, so pre-aggregate the input.
    If the stream is watermarked on ``TIMER_TIMESCALE``, it also receives the floor (the earliest row time still
    accepted), and is called again when the floor reaches ``wake_at``, whether or not the key has new rows.
    """
    has_watermark = EVENT_TIME in df.columns
    value_schema = record(
        **{field.name: field.dataType for field in df.drop(*keys, EVENT_TIME).schema}
    )
    output_schema = record(*(df.schema[key] for key in keys), *value_schema)

    def update_group(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        rows = [tuple(row) for row in state.get[0]] if state.exists else []
        for pdf in pdfs:
            rows += zip(
                *(pdf[name].tolist() for name in value_schema.names), strict=True
            )
        update = (
            update_fn(rows, TIMER_TIMESCALE.floor(state.getCurrentWatermarkMs()))
            if has_watermark
            else update_fn(rows)
        )
        if update.kept:
            state.update((list(update.kept),))
            if update.wake_at is not None:
                state.setTimeoutTimestamp(TIMER_TIMESCALE.timer(update.wake_at))
        elif state.exists:
            state.remove()
        if update.settled:
            yield pd.DataFrame(
                [(*key, *row) for row in update.settled],
                columns=output_schema.names,
                dtype=object,
            )

    timeout = (
        GroupStateTimeout.EventTimeTimeout
        if has_watermark
        else GroupStateTimeout.NoTimeout
    )
    return df.groupBy(*keys).applyInPandasWithState(
        update_group,
        output_schema,
        record(rows=ArrayType(value_schema)),
        "append",
        timeout,
    )


def extract_state_rows(state_df: DataFrame) -> DataFrame:
    """Flatten Spark's ``statestore`` source into the rows held by :func:`apply_keyed_state` or an aggregation."""
    key_columns, value_columns = (
        state_df.schema[field].dataType.names for field in ("key", "value")
    )
    if "groupState" in value_columns:
        return state_df.select("key.*", F.inline("value.groupState.rows"))
    return state_df.select(
        "key.*",
        *(
            F.col("value")[name].alias(name)
            for name in value_columns
            if name not in key_columns
        ),
    )
