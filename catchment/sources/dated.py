"""Families of date-sharded tables, identified by a shared prefix and a date suffix."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from catchment.errors import SettingError
from catchment.session import create_local_df

# Maps each suffix layout to its Spark date pattern and the period covered by one table.
DATE_LAYOUTS = {
    "YYYYMMDD": ("yyyyMMdd", "day"),
    "YYYY-MM-DD": ("yyyy-MM-dd", "day"),
    "YYYY_MM_DD": ("yyyy_MM_dd", "day"),
    "YYYYMM": ("yyyyMM", "month"),
    "YYYY-MM": ("yyyy-MM", "month"),
    "YYYY_MM": ("yyyy_MM", "month"),
    "YYYY": ("yyyy", "year"),
}
UNITS = ("day", "month", "year")


@dataclass(frozen=True)
class DatedTableFamily:
    """Tables named `prefix` plus a date formatted as `layout`, one every `step` periods from `start`.

    `start` holds the year, month and day to the precision of the layout, with or without separators.
    `unit` is the step unit ('day', 'month' or 'year') and defaults to the layout's granularity.
    """

    prefix: str
    layout: str
    start: str
    step: int = 1
    unit: str | None = None

    def __post_init__(self):
        if self.layout.upper() not in DATE_LAYOUTS:
            raise SettingError(
                f"unknown date layout {self.layout!r}; choose from {list(DATE_LAYOUTS)}"
            )
        if self.step < 1:
            raise SettingError("the step between dated tables must be at least 1")
        layout_unit = DATE_LAYOUTS[self.layout.upper()][1]
        object.__setattr__(self, "unit", self.unit or layout_unit)
        if self.unit not in UNITS[UNITS.index(layout_unit) :]:
            raise SettingError(
                f"tables in the layout {self.layout!r} cannot step by {self.unit!r}"
            )

    def period_of(self, day: date) -> date:
        """Return the first day of the period containing `day`."""
        unit = DATE_LAYOUTS[self.layout.upper()][1]
        return date(
            day.year,
            1 if unit == "year" else day.month,
            day.day if unit == "day" else 1,
        )

    def first_period(self) -> date:
        digits = re.sub(r"\D", "", self.start)
        try:
            return self.period_of(
                date(int(digits[:4]), int(digits[4:6] or 1), int(digits[6:] or 1))
            )
        except ValueError as error:
            raise SettingError(f"{self.start!r} is no start date") from error


def get_expected_tables(
    spark: SparkSession, families: Sequence[DatedTableFamily], as_of: date
) -> DataFrame:
    """Return tbl_name, family and period_start for every period that ended before `as_of`."""
    family_rows = [
        (
            f.prefix,
            DATE_LAYOUTS[f.layout.upper()][0],
            f.unit,
            f.step,
            f.first_period(),
            f.period_of(as_of),
        )
        for f in families
    ]
    families_df = create_local_df(
        spark,
        family_rows,
        "family string, pattern string, unit string, step int, first date, open date",
    )
    interval_sql = "make_interval(if(unit = 'year', step, 0), if(unit = 'month', step, 0), 0, if(unit = 'day', step, 0))"
    periods_df = families_df.filter("first < open").selectExpr(
        "*", f"explode(sequence(first, open, {interval_sql})) AS period_start"
    )
    return periods_df.filter("period_start < open").selectExpr(
        "concat(family, date_format(period_start, pattern)) AS tbl_name",
        "family",
        "period_start",
    )


def utc_today() -> date:
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class CompletedPeriodTables:
    """An iterable of the `listed` table names plus those from `get_expected_tables` for the current date.

    The date is checked on every iteration, so a running job picks up each period as soon as it ends.
    """

    spark: SparkSession
    families: Sequence[DatedTableFamily]
    today: Callable[[], date] = utc_today
    listed: Sequence[str] = ()
    _by_day: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def __iter__(self) -> Iterator[str]:
        if (day := self.today()) not in self._by_day:
            self._by_day.clear()
            self._by_day[day] = [
                row.tbl_name
                for row in get_expected_tables(self.spark, self.families, day).collect()
            ]
        return iter([*self.listed, *self._by_day[day]])
