"""Times without a zone that do not depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that shows exactly what ``ts`` shows."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_clock(ts: Column) -> Column:
    """A timestamp's UTC wall-clock time as TIMESTAMP_NTZ, also in the hour when clocks go back."""
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)
