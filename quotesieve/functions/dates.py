"""Calendar periods and the yyyyMMdd keys that name day files and watchlists.

Window bounds are worked out on plain dates and enter plans as literals, so that they prune partitions.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_UNIT = {"month": 1, "quarter": 3, "year": 12}


def period_start(day: date, unit: str, back: int = 0) -> date:
    """First day of the calendar month, quarter or year that lies ``back`` periods before ``day``'s."""
    length = MONTHS_PER_UNIT[unit]
    period = (day.year * 12 + day.month - 1) // length - back
    year, month = divmod(period * length, 12)
    return date(year, month + 1, 1)


def months_before(day: date, months: int) -> date:
    """The same day of an earlier month, or that month's last day if it is too short."""
    month_end = period_start(day, "month", months - 1) - timedelta(days=1)
    return month_end.replace(day=min(day.day, month_end.day))


def calendar_days(first: date, last: date) -> list[date]:
    """Every day from ``first`` through ``last``."""
    return [first + timedelta(days=offset) for offset in range((last - first).days + 1)]


def period_end(day: Column | str, unit: str) -> Column:
    """Last day of the calendar month, quarter or year."""
    return F.date_sub(F.add_months(F.trunc(day, unit), MONTHS_PER_UNIT[unit]), 1)


def date_in(column: str, days: Iterable[date]) -> Column:
    """Whether the named date column holds one of ``days``; the test is pushed down to the scan."""
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(set(days)))
    return F.expr(f"`{column}` IN ({literals})") if literals else F.lit(False)


def date_parts(day: Column | str) -> dict[str, Column]:
    """The calendar columns that are stored with every quote."""
    year, month = F.year(day), F.month(day)
    return {
        "year": year,
        "month": month,
        "day": F.dayofmonth(day),
        "ym": F.lpad(year * 100 + month, 6, "0"),
    }


def date_key(day: Column | str) -> Column:
    """The date as yyyyMMdd."""
    return F.date_format(day, "yyyyMMdd")


def parse_date_key(text: Column, suffix: str = "") -> Column:
    """The date in a text that is exactly a valid yyyyMMdd followed by ``suffix``; otherwise null."""
    well_formed = text.rlike(rf"\A(?!0000)[0-9]{{8}}\Q{suffix}\E\z")
    dashed = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(well_formed, dashed.try_cast("date"))


def day_file_name(day: Column | str) -> Column:
    """The name under which a trade date's file is kept."""
    return F.concat(date_key(day), F.lit(".csv"))


def day_file_date() -> Column:
    """The trade date that ``file_name`` stands for. Day files have no date column that can be trusted."""
    return parse_date_key(F.col("file_name"), ".csv")
