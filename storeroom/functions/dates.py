"""Day keys and date rules as native column expressions.

Day arithmetic goes through epoch microseconds, so results never depend on
the session time zone: an instant's business day at a fixed offset is the
same whatever zone the cluster is configured with.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

# The business runs at a fixed UTC-03:00 offset, with no daylight saving.
BUSINESS_OFFSET_MINUTES = -180

DAY_KEY_FORMAT = "yyyyMMdd"
SALE_DATE_FORMAT = "dd.MM.yyyy"

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, offset_minutes: int = BUSINESS_OFFSET_MINUTES) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_minutes * _MICROS_PER_MINUTE)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def day_key(ts: Column | str, offset_minutes: int = BUSINESS_OFFSET_MINUTES) -> Column:
    """``yyyyMMdd`` text of an instant's date at a fixed offset (UTC-03:00 by default)."""
    return F.date_format(local_date(ts, offset_minutes), DAY_KEY_FORMAT)


def month_key(ts: Column | str, offset_minutes: int = 0) -> Column:
    """``yyyyMM`` text of an instant's date at a fixed offset (UTC by default)."""
    return F.date_format(local_date(ts, offset_minutes), "yyyyMM")


def parse_day_key(text: Column | str) -> Column:
    """The date of exactly eight digits forming a real ``yyyyMMdd`` day, else NULL."""
    c = _col(text)
    return F.when(c.rlike("^[0-9]{8}$"), F.try_to_date(c, DAY_KEY_FORMAT))


def is_valid_day_key(text: Column | str) -> Column:
    """True for exactly eight digits forming a real calendar day; false otherwise, NULL included."""
    return F.coalesce(parse_day_key(text).isNotNull(), F.lit(False))


def parse_sale_date(text: Column | str) -> Column:
    """A ``dd.MM.yyyy`` sale date, or NULL for the placeholder, padded text and other formats."""
    c = _col(text)
    return F.when(c.rlike("^[0-9]{2}\\.[0-9]{2}\\.[0-9]{4}$"), F.try_to_date(c, SALE_DATE_FORMAT))


def is_expired(day: Column | str, as_of: str | dt.date, keep_days: int) -> Column:
    """True when ``day`` is strictly before ``as_of`` minus ``keep_days`` days."""
    return _col(day) < F.lit(retention_cutoff(as_of, keep_days))


def retention_cutoff(as_of: str | dt.date, keep_days: int) -> dt.date:
    """The first day that is kept: ``as_of`` minus ``keep_days``."""
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    return to_date(as_of) - dt.timedelta(days=keep_days)


def to_date(value: str | dt.date) -> dt.date:
    """Accept ``yyyy-MM-dd``, ``yyyyMMdd`` or a date."""
    if isinstance(value, dt.date):
        return value
    text = value.strip()
    fmt = "%Y%m%d" if len(text) == 8 and text.isdigit() else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt).date()


def validate_run_date(run_date: str) -> str:
    """Return ``run_date`` if it is a real ``yyyyMMdd`` day, else raise ``ValueError``.

    The jobs pass the run date into plans as a literal, never as SQL text.
    """
    if not isinstance(run_date, str) or len(run_date) != 8 or not run_date.isdigit():
        raise ValueError(f"run date must be yyyyMMdd, got {run_date!r}")
    dt.datetime.strptime(run_date, "%Y%m%d")
    return run_date


def default_run_date(now: dt.datetime | None = None, offset_minutes: int = BUSINESS_OFFSET_MINUTES) -> str:
    """Today's business day as ``yyyyMMdd``: the default run date of the daily jobs."""
    instant = now or dt.datetime.now(dt.timezone.utc)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    local = instant.astimezone(dt.timezone(dt.timedelta(minutes=offset_minutes)))
    return local.strftime("%Y%m%d")
