"""Screen definitions. Each is an immutable set of thresholds; use ``dataclasses.replace`` to create a variant.

A screen operates on a listing's monthly totals. Its *baseline* columns hold all the aggregates it needs from prior
months, so a month can be evaluated from its own row alone, either at month end or month-to-date.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotesieve.functions.dates import MONTHS_PER_UNIT, period_end, period_start
from quotesieve.functions.logic import is_true
from quotesieve.functions.prices import growth_ratio
from quotesieve.operators.highs import HIGH_WEEKS
from quotesieve.operators.periods import listing_month_window

_PERIOD_UNITS = ("month", "quarter")


@dataclass(frozen=True, kw_only=True)
class Screen(ABC):
    """Base class for a condition that a listing passes or fails on a given day.

    ``label`` identifies its hits on a watchlist. Once a listing is reported with that label, or with one in
    ``also_blocked_by``, further hits are suppressed for the rest of the ``quiet_for`` calendar period (the cooldown).
    """

    name: str
    label: str
    quiet_for: str | None = None
    also_blocked_by: tuple[str, ...] = ()

    def __post_init__(self):
        if self.quiet_for not in (None, *_PERIOD_UNITS):
            raise ValueError(
                f"{self.name}: quiet_for must be one of {_PERIOD_UNITS}, not {self.quiet_for!r}"
            )

    @property
    def blocked_by(self) -> tuple[str, ...]:
        """The labels of earlier alerts that suppress this screen."""
        return (self.label, *self.also_blocked_by) if self.quiet_for else ()

    @abstractmethod
    def window_start(self, day: date) -> date:
        """Return the earliest quote date needed to evaluate the screen on ``day``."""

    def month_measures(self, day: date) -> list[Column]:
        """Return the monthly aggregates that the screen needs in addition to the standard totals."""
        return []

    def baseline(self) -> dict[str, Column]:
        """Return the columns that must be added to ``build_monthly_series`` output before evaluating the screen."""
        return {
            f"{self.name}_{suffix}": column
            for suffix, column in self._look_back().items()
        }

    def _earlier(self, suffix: str) -> Column:
        return F.col(f"{self.name}_{suffix}")

    @abstractmethod
    def _look_back(self) -> dict[str, Column]:
        """Return the baseline window expressions, keyed by column name suffix."""

    @abstractmethod
    def hits_on(self, day: date) -> Column:
        """Return whether a listing's latest month, aggregated up to ``day``, passes the screen."""

    @abstractmethod
    def figures(self) -> dict[str, Column]:
        """Return the metrics that explain a hit in the listing's latest month."""


@dataclass(frozen=True, kw_only=True)
class Surge(Screen):
    """A screen on traded value, which must exceed both ``floor`` and ``ratio`` times the prior period's value."""

    ratio: int | Decimal
    floor: int | Decimal
    rising_close: bool

    def value_surged(self, value: Column, value_lag: Column) -> Column:
        """The test on value. Multiplying instead of dividing keeps it exact and lets growth from zero pass."""
        return is_true(
            (value > value_lag * F.lit(self.ratio)) & (value > F.lit(self.floor))
        )

    def _close_agrees(self, close: Column, close_lag: Column) -> Column:
        if self.rising_close:
            return is_true(close > close_lag)
        # Both closes must be non-null, and at least one must be non-zero.
        return is_true(F.abs(close) + F.abs(close_lag) > 0)

    def hits_on(self, day: date) -> Column:
        return is_true(self.holds_until() >= day)

    @abstractmethod
    def within_reach(self) -> Column:
        """Return whether a month's ``value`` is high enough for a hit, ignoring the close condition."""

    @abstractmethod
    def holds_until(self) -> Column:
        """Return the last date on which the hit is valid without another trade, or null if there is no hit.

        Evaluated on the month's ``value`` and ``close`` as of ``date``.
        """


@dataclass(frozen=True, kw_only=True)
class PeriodSurge(Surge):
    """Compares the month or quarter to date, without prorating, against the full prior period.

    The listing doesn't need to trade on the evaluation day.
    """

    unit: str

    def __post_init__(self):
        super().__post_init__()
        if self.unit not in _PERIOD_UNITS:
            raise ValueError(
                f"{self.name}: unit must be one of {_PERIOD_UNITS}, not {self.unit!r}"
            )

    def window_start(self, day: date) -> date:
        return period_start(day, self.unit, back=1)

    def _look_back(self) -> dict[str, Column]:
        n_months = MONTHS_PER_UNIT[self.unit]

        def aggregate_months(agg_expr: Column, start: int, end: int | None) -> Column:
            """Aggregate months ``start`` to ``end``, relative to the period start; None ends at the previous month."""
            # Use one frame per month offset within the period, since ordering by period would require another sort.
            frames = {
                offset: (start - offset, -1 if end is None else end - offset)
                for offset in range(n_months)
            }
            branches = [
                F.when(
                    F.expr(f"month_number % {n_months} = {offset}"),
                    agg_expr.over(listing_month_window().rangeBetween(*frame)),
                )
                for offset, frame in frames.items()
                if frame[0] <= frame[1]
            ]
            return F.coalesce(*branches, F.lit(None))

        return {
            "carried": F.coalesce(aggregate_months(F.sum("value"), 0, None), F.lit(0)),
            "value": aggregate_months(F.sum("value"), -n_months, -1),
            "close": aggregate_months(F.last("close"), -n_months, -1),
        }

    def _values(self) -> tuple[Column, Column]:
        return self._earlier("carried") + F.col("value"), self._earlier("value")

    def within_reach(self) -> Column:
        return self.value_surged(*self._values())

    def holds_until(self) -> Column:
        is_hit = self.within_reach() & self._close_agrees(
            F.col("close"), self._earlier("close")
        )
        return F.when(is_hit, period_end("date", self.unit))

    def figures(self) -> dict[str, Column]:
        value, value_lag = self._values()
        return {
            "period": F.trunc("date", self.unit),
            "value": value,
            "value_lag": value_lag,
            "close": F.col("close"),
            "close_lag": self._earlier("close"),
            "value_ratio": growth_ratio(value, value_lag),
        }


@dataclass(frozen=True, kw_only=True)
class RepeatedSurge(Surge):
    """Requires at least ``times`` monthly surges in the current month and prior ``months``, and a trade on the day.

    Each month is compared with the previous month in the window that has data, so the first month never counts.
    """

    months: int
    times: int

    def window_start(self, day: date) -> date:
        return period_start(day, "month", back=self.months)

    def _look_back(self) -> dict[str, Column]:
        value_lag = F.col("value_lag")
        close_lag = F.col("close_lag")
        is_surge = self.value_surged(F.col("value"), value_lag) & self._close_agrees(
            F.col("close"), close_lag
        )
        lookback_window = listing_month_window().rangeBetween(-self.months, -1)
        # The first month in the window was compared with a month outside it, so subtract its surge from the count.
        n_surges = F.count_if(is_surge).over(lookback_window) - F.first(is_surge).over(
            lookback_window
        ).cast("int")
        return {
            "n_surges": F.coalesce(n_surges.cast("int"), F.lit(0)),
            "value": F.when(
                F.col("period_lag") >= F.add_months("period", -self.months), value_lag
            ),
            "close": close_lag,
        }

    def _n_surges(self, with_close: bool = True) -> Column:
        is_surge = self.value_surged(F.col("value"), self._earlier("value"))
        if with_close:
            is_surge &= self._close_agrees(F.col("close"), self._earlier("close"))
        return self._earlier("n_surges") + is_surge.cast("int")

    def within_reach(self) -> Column:
        return self._n_surges(with_close=False) >= self.times

    def holds_until(self) -> Column:
        return F.when(self._n_surges() >= self.times, F.col("date"))

    def figures(self) -> dict[str, Column]:
        return {"n_surges": self._n_surges()}


@dataclass(frozen=True, kw_only=True)
class NewHigh(Screen):
    """Requires the day's high to be the maximum over the trailing ``weeks``. Ties with an earlier high count."""

    weeks: int = HIGH_WEEKS

    def window_start(self, day: date) -> date:
        return day - timedelta(weeks=self.weeks)

    def month_measures(self, day: date) -> list[Column]:
        start_dates = {
            f"{self.name}_day": day,
            f"{self.name}_window": self.window_start(day),
        }
        return [
            F.max(F.when(F.col("date") >= start, F.col("high"))).alias(name)
            for name, start in start_dates.items()
        ]

    def _look_back(self) -> dict[str, Column]:
        return {"high": F.max(f"{self.name}_window").over(listing_month_window())}

    def hits_on(self, day: date) -> Column:
        return is_true(F.col(f"{self.name}_day") == self._earlier("high"))

    def figures(self) -> dict[str, Column]:
        return {"high_max": self._earlier("high")}


# The standard screens, in the order their labels appear on a watchlist. Saved alerts depend on the exact labels.
MONTHLY_SURGE = PeriodSurge(
    name="monthly_surge",
    label="300% value over prior month",
    unit="month",
    ratio=3,
    floor=2_000_000,
    rising_close=True,
    quiet_for="month",
)
QUARTERLY_SURGE = PeriodSurge(
    name="quarterly_surge",
    label="200% value over prior quarter",
    unit="quarter",
    ratio=2,
    floor=6_000_000,
    rising_close=True,
    quiet_for="quarter",
)
NEW_HIGH = NewHigh(name="new_high", label="52 week high")
THRICE_IN_12_MONTHS = RepeatedSurge(
    name="thrice_in_12_months",
    label="200% thrice in 12 months",
    months=12,
    times=3,
    ratio=2,
    floor=2_000_000,
    rising_close=False,
    quiet_for="month",
    also_blocked_by=("200% twice in 6 months",),
)
TWICE_IN_6_MONTHS = RepeatedSurge(
    name="twice_in_6_months",
    label="200% twice in 6 months",
    months=6,
    times=2,
    ratio=2,
    floor=2_000_000,
    rising_close=False,
    quiet_for="month",
)
ALL_SCREENS = (
    MONTHLY_SURGE,
    QUARTERLY_SURGE,
    NEW_HIGH,
    THRICE_IN_12_MONTHS,
    TWICE_IN_6_MONTHS,
)
