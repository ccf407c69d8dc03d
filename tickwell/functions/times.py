"""Time literals that do not depend on the session or machine time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive datetime, read as wall-clock time."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
