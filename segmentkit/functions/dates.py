"""Invoice time parsing and zone-free elapsed-time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's two invoice time layouts: US month/day/year with hour:minute,
# and ISO date with seconds. There is no year 0.
_US_SHAPE = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4} \d{1,2}:\d{2}$"
_ISO_SHAPE = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

SECONDS_PER_DAY = 86400


def parse_invoice_time(col: Column) -> Column:
    """Parse invoice time text to TIMESTAMP_NTZ, independent of the session zone.

    "3/7/2023 9:05" and "2023-03-07 09:05:00" give the same value; null stays
    null; any other text (or an impossible date) fails the job.  A cast reads ISO text much faster than a
    pattern does, so the US layout is put into ISO order first.
    """
    date, time = F.substring_index(col, " ", 1), F.substring_index(col, " ", -1)
    month, day, year = F.substring_index(date, "/", 1), F.substring_index(F.substring_index(date, "/", 2), "/", -1), F.substring_index(date, "/", -1)
    us = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time, F.lit(":00")).try_cast("timestamp_ntz")
    iso = col.try_cast("timestamp_ntz")
    fail = F.raise_error(F.concat(F.lit("invoice date has an unknown layout: "), col)).cast("timestamp_ntz")
    parsed = F.when(col.rlike(_US_SHAPE), us).when(col.rlike(_ISO_SHAPE), iso)
    return F.when(col.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(parsed, fail))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock TIMESTAMP_NTZ, no zone applied."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * SECONDS_PER_DAY
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Elapsed whole days from ``earlier`` to ``later``: elapsed seconds / 86400, floored.

    Counts elapsed time, not calendar midnights: 2 days 23 hours is 2.
    """
    return F.floor((epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(SECONDS_PER_DAY)).cast("bigint")
