"""Streaming jobs over stored quotes. Each repairs identifiers using a crosswalk snapshot taken at initialization."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType

from quotesieve.functions.dates import MONTHS_PER_UNIT, calendar_days, period_start
from quotesieve.functions.prices import last_close, traded_value
from quotesieve.operators.highs import (
    get_current_highs,
    get_candidate_highs,
    prune_candidate_highs,
)
from quotesieve.operators.history import collect_distinct_dates
from quotesieve.operators.hits import get_required_months, window_start
from quotesieve.operators.identifiers import Crosswalk, filter_complete_listing_keys
from quotesieve.operators.periods import (
    ROLLUP_SCHEMA,
    roll_up_by_month,
    roll_up_by_day,
    repartition_by_listing,
    compute_period_totals,
)
from quotesieve.operators.replay import replay
from quotesieve.operators.watchlist import DAILY_RULES, WatchlistRules
from quotesieve.schemas import (
    DATE,
    LISTING_KEYS,
    LONG,
    MONEY,
    PRICE,
    QUOTES_SCHEMA,
    STRING,
    record,
)
from quotesieve.session import create_literal_df
from quotesieve.sources.alert_history import AlertHistory
from quotesieve.sources.files import Location, JsonMetadataFile
from quotesieve.sources.partitioned import PartitionedTable
from quotesieve.streaming.job import StreamJob
from quotesieve.streaming.journal import Journal
from quotesieve.streaming.keyed_state import extract_state_rows
from quotesieve.streaming.stateful import StatefulJob

_LISTING_FIELDS = [QUOTES_SCHEMA[name] for name in LISTING_KEYS]
_HIGHS_SCHEMA = record(*_LISTING_FIELDS, date=DATE, high=PRICE)
_CANDIDATE_HIGHS_SCHEMA = record(
    *_LISTING_FIELDS, version=LONG, highs=ArrayType(record(date=DATE, high=PRICE))
)
_TOTALS_SCHEMA = record(n_rows=LONG, value=MONEY, volume=LONG, close=PRICE)
_MONTHLY_SCHEMA = record(*ROLLUP_SCHEMA, month=DATE)


class _StoredQuoteStream(StreamJob):
    input_schema = record(
        *_LISTING_FIELDS, alt_id=STRING, date=DATE, high=PRICE, close=PRICE, volume=LONG
    )

    def __init__(self, spark: SparkSession, folder: str, crosswalk: Crosswalk):
        super().__init__(spark, folder)
        self._crosswalk = crosswalk.fixed()


class PeriodTotalStream(_StoredQuoteStream):
    """Maintains monthly and quarterly totals per listing. Each batch overwrites only the affected periods."""

    def __init__(self, spark: SparkSession, folder: str, crosswalk: Crosswalk):
        super().__init__(spark, folder, crosswalk)
        self._parts = Journal(
            spark,
            f"{folder}/parts",
            record(*_LISTING_FIELDS, *_TOTALS_SCHEMA, period=DATE, date=DATE),
            "period",
        )
        totals_schema = record(
            *_LISTING_FIELDS, *record(unit=STRING, period=DATE), *_TOTALS_SCHEMA
        )
        self._totals = PartitionedTable(
            spark, f"{folder}/totals", totals_schema, ["unit", "period"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        quotes_df = filter_complete_listing_keys(self._crosswalk.repair(batch_df))
        extra_aggs = [F.count("*").alias("n_rows"), F.max("date").alias("date")]
        self._parts.record(
            compute_period_totals(quotes_df, "month", *extra_aggs), batch_id
        )
        dates = collect_distinct_dates(batch_df)

        def read_partial_totals(unit: str) -> DataFrame:
            period_starts = {period_start(day, unit) for day in dates}
            months = [
                period_start(start, "month", -offset)
                for start in period_starts
                for offset in range(MONTHS_PER_UNIT[unit])
            ]
            return self._parts.read(months).withColumns(
                {"unit": F.lit(unit), "period": F.trunc("period", unit)}
            )

        sum_aggs = [F.sum(name).alias(name) for name in ("n_rows", "value", "volume")]
        grouped = (
            read_partial_totals("month")
            .unionByName(read_partial_totals("quarter"))
            .groupBy(*LISTING_KEYS, "unit", "period")
        )
        self._totals.replace(grouped.agg(*sum_aggs, last_close().alias("close")))

    def result(self) -> DataFrame:
        return self._totals.read()


class TrailingHighStream(StatefulJob):
    """Maintains the 52-week high per listing, retaining only candidates that are or could still become the high.

    The candidates are kept in Spark's state store, from which the result is read. Each batch is joined to that state
    and writes a new version for the listings it contains.
    Rows are never dropped as late: pruning is based on each listing's own latest date, so there is no watermark.
    """

    input_schema = record(*_HIGHS_SCHEMA, alt_id=STRING)

    def __init__(self, spark: SparkSession, folder: str, crosswalk: Crosswalk):
        super().__init__(spark, folder, _CANDIDATE_HIGHS_SCHEMA)
        self._crosswalk = crosswalk.fixed()

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        candidates_df = get_candidate_highs(
            filter_complete_listing_keys(self._crosswalk.repair(batch_df)),
            n_quotes=batch_df.count(),
        )
        new_highs_df = candidates_df.groupBy(*LISTING_KEYS).agg(
            F.collect_list(F.struct("date", "high")).alias("arrived")
        )
        joined_df = new_highs_df.join(
            self._remembered().hint("merge"), list(LISTING_KEYS), "left"
        )
        pruned_highs = prune_candidate_highs(
            F.coalesce(F.concat("arrived", "highs"), "arrived")
        )
        return joined_df.select(
            *LISTING_KEYS,
            F.lit(batch_id).cast(LONG).alias("version"),
            pruned_highs.alias("highs"),
        )

    def tracker(self, staged_df: DataFrame) -> DataStreamWriter:
        latest_df = staged_df.groupBy(*LISTING_KEYS).agg(
            F.max(F.struct("version", "highs"))
        )
        return latest_df.writeStream.outputMode("update").format("noop")

    def _remembered(self) -> DataFrame:
        if not self.has_state():
            return create_literal_df(self.spark, [], _CANDIDATE_HIGHS_SCHEMA)
        return extract_state_rows(self.state()).select(*LISTING_KEYS, "max.*")

    def standing(self) -> DataFrame:
        """Return the candidate daily highs held in the state store."""
        return self._remembered().select(*LISTING_KEYS, F.inline("highs"))

    def result(self) -> DataFrame:
        return get_current_highs(self.standing())


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("date", "month"))


def _distinct_months(dates: list[date]) -> set[date]:
    return {period_start(day, "month") for day in dates}


class AlertStream(_StoredQuoteStream):
    """Writes a watchlist to the alert history ``<folder>/alerts`` for every date that has quotes.

    Each batch replays the run dates it can affect: only its own if it is on time, and later ones too if it is late.
    Quotes are stored as daily rollups, which are read only for months that require daily granularity; the rest of the
    screens' lookback window uses monthly rollups. A month is rolled up when a later one begins, and recomputed only if
    late rows arrive. Previous alerts are read only for the quarter in which the replay starts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        crosswalk: Crosswalk,
        rules: WatchlistRules = DAILY_RULES,
    ):
        super().__init__(spark, folder, crosswalk)
        self._rules = rules
        self._quotes = Journal(spark, f"{folder}/quotes", _MONTHLY_SCHEMA, "month")
        self._totals = PartitionedTable(
            spark, f"{folder}/totals", _MONTHLY_SCHEMA, ["month"]
        )
        self._calendar = JsonMetadataFile(Location(spark, folder) / "calendar")
        self._alerts = AlertHistory(spark, f"{folder}/alerts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        counts_by_date = dict(batch_df.groupBy("date").count().collect())
        if not (batch_dates := sorted(counts_by_date)):
            return
        quotes_df = repartition_by_listing(
            filter_complete_listing_keys(self._crosswalk.repair(batch_df)),
            sum(counts_by_date.values()),
        )
        self._quotes.record(_with_month(roll_up_by_day(quotes_df)), batch_id)
        known_dates = sorted(
            {
                *batch_dates,
                *map(date.fromisoformat, self._calendar.read().get("dates", ())),
            }
        )
        self._calendar.write({"dates": known_dates})
        self._total_closed_months(batch_dates, known_dates)

        run_dates = self._affected_dates(batch_dates, known_dates)
        rollup_months, detail_months = get_required_months(
            self._rules.screens, run_dates[0], run_dates[-1]
        )
        prior_alerts_df = self._alerts.read(
            calendar_days(period_start(run_dates[0], "quarter"), run_dates[0])
        )
        alerts_df = replay(
            self._days(detail_months).unionByName(self._totals.read(rollup_months)),
            run_dates,
            prior_alerts_df,
            self._rules,
        )
        self._alerts.save(alerts_df, run_dates)

    def _days(self, months: set[date]) -> DataFrame:
        """Read the daily rollups for these months. Rows with a null ``n_rows`` are single quotes from older journals."""
        value = F.when(F.col("n_rows").isNull(), traded_value()).otherwise(
            F.col("value")
        )
        return (
            self._quotes.read(months)
            .withColumn("value", value)
            .fillna({"n_rows": 1})
            .drop("batch")
        )

    def _total_closed_months(
        self, batch_dates: list[date], known_dates: list[date]
    ) -> None:
        """Roll up closed months whose totals are missing or stale.

        The latest month is skipped: any run date that needs it falls within it, and reads it at daily granularity.
        """
        closed_months = _distinct_months(known_dates) - _distinct_months(
            known_dates[-1:]
        )
        up_to_date_months = {
            month for (month,) in self._totals.partitions()
        } - _distinct_months(batch_dates)
        if stale_months := closed_months - up_to_date_months:
            self._totals.replace(
                _with_month(roll_up_by_month(self._days(stale_months)))
            )

    def _affected_dates(
        self, batch_dates: list[date], known_dates: list[date]
    ) -> list[date]:
        """Return the run dates to replay for this batch.

        A quote affects the screens while it is in their lookback window, and the resulting alerts affect later runs
        until the end of the quarter.
        """
        return [
            day
            for day in known_dates
            if day >= batch_dates[0]
            and window_start(self._rules.screens, period_start(day, "quarter"))
            <= batch_dates[-1]
        ]

    def result(self) -> DataFrame:
        return self._alerts.read()
