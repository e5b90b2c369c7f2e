"""Calendar periods and strict date parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FREQUENCIES = ("D", "W", "M")


def period_start(date: Column | str, freq: str) -> Column:
    """Truncate a date to the start of its day (D), Monday-to-Sunday week (W) or month (M)."""
    if freq not in FREQUENCIES:
        raise ValueError(f"freq must be one of {FREQUENCIES}, not {freq!r}")
    return (
        F.to_date(date)
        if freq == "D"
        else F.trunc(date, "week" if freq == "W" else "month")
    )


def period_days(date: Column | str, freq: str) -> Column:
    """Return the number of calendar days in the date's period."""
    return F.day(F.last_day(date)) if freq == "M" else F.lit(7 if freq == "W" else 1)


def days_in_period(date: Column | str, freq: str) -> Column:
    """Return the sequential index of the date's day, week or month."""
    if freq == "M":
        return F.year(date) * 12 + F.month(date)
    epoch_days = F.unix_date(period_start(date, freq))
    return epoch_days if freq == "D" else F.floor(epoch_days / 7)


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date in years 1 to 9999, returning null if it is invalid."""
    return F.when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def quarter_number(date: str) -> Column:
    """Return the sequential index of the date's calendar quarter."""
    return F.year(date) * 4 + F.quarter(date)
