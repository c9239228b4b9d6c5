"""Detect listings that stop trading. No event signals this, so activity is a session window closed by the watermark."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesieve.functions.prices import last_close
from quotesieve.operators.identifiers import Crosswalk, filter_complete_listing_keys
from quotesieve.operators.intervals import bin_start
from quotesieve.schemas import (
    DATE,
    LISTING_KEYS,
    LONG,
    PRICE,
    QUOTES_SCHEMA,
    STRING,
    record,
)
from quotesieve.streaming.keyed_state import DAY_MICROS, EVENT_TIME, EXACT_TIMESCALE
from quotesieve.streaming.stateful import WatermarkedJob

INACTIVITY_DAYS = 30
_LISTING_FIELDS = [QUOTES_SCHEMA[name] for name in LISTING_KEYS]
_WATERMARK_STEP_SECONDS = Decimal("0.001")


class InactiveListingStream(WatermarkedJob):
    """Reports a listing as inactive on the day after it has gone ``inactivity_days`` days without a quote.

    The event-time clock is the latest date on any exchange; rows without a listing key also advance it. Quotes may
    arrive up to ``lateness_days`` behind it, which delays reports by the same amount. A reported listing is evicted
    from state until it trades again, and may then be reported again.
    """

    input_schema = record(*_LISTING_FIELDS, alt_id=STRING, date=DATE, close=PRICE)
    reduced_schema = record(*_LISTING_FIELDS, time=LONG, date=DATE, close=PRICE)
    result_schema = record(
        *_LISTING_FIELDS, last_seen=DATE, silent_on=DATE, last_close=PRICE
    )
    timescale = EXACT_TIMESCALE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        crosswalk: Crosswalk,
        inactivity_days: int = INACTIVITY_DAYS,
        lateness_days: int = 0,
    ):
        if inactivity_days < 1:
            raise ValueError(
                f"a silence must last at least a day, not {inactivity_days}"
            )
        super().__init__(
            spark, folder, timedelta(days=lateness_days), horizon=timedelta(0)
        )
        self._crosswalk = crosswalk.fixed()
        self._days_to_report = inactivity_days + 1

    def time(self) -> Column:
        return F.unix_date("date") * DAY_MICROS

    def reduce(self, df: DataFrame) -> DataFrame:
        """Pre-aggregate to one row per listing and date bin. A bin is too short to contain a reportable gap.

        Each row has the ``time`` of the listing's first date in the bin, and its last ``date`` with that day's ``close``.
        """
        grouped = filter_complete_listing_keys(self._crosswalk.repair(df)).groupBy(
            *LISTING_KEYS, bin_start(F.unix_date("date"), self._days_to_report)
        )
        return grouped.agg(
            F.min(self.time()).alias("time"),
            F.max("date").alias("date"),
            last_close().alias("close"),
        )

    def settle(self, reduced_df: DataFrame) -> DataFrame:
        gap_days = (
            F.unix_date("date")
            - F.expr(f"int(time DIV {DAY_MICROS})")
            + self._days_to_report
        )
        # Adjacent sessions are merged and the watermark lags by one step, so end each session one step before its
        # report time. The gap is expressed in hours because the length of a day depends on the time zone.
        gap_duration = F.make_interval(
            hours=gap_days * 24, secs=F.lit(-_WATERMARK_STEP_SECONDS)
        )
        sessions = reduced_df.groupBy(
            *LISTING_KEYS, F.session_window(EVENT_TIME, gap_duration)
        )
        last_day = F.struct(
            F.col("date").alias("last_seen"), F.col("close").alias("last_close")
        )
        closed_sessions_df = sessions.agg(F.max(last_day).alias("last_day")).select(
            *LISTING_KEYS, "last_day.*"
        )
        return closed_sessions_df.withColumn(
            "silent_on", F.date_add("last_seen", self._days_to_report)
        )
