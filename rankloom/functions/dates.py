"""Date and popularity features of catalog titles."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

PUBDATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text, fmt: str = PUBDATE_FORMAT) -> Column:
    """Parse a 'yyyy-MM-dd HH:mm:ss' string as a UTC instant; bad values give null.

    Fields are read with a regex and assembled with ``try_make_timestamp`` in
    UTC, so the result does not depend on the session time zone.
    """
    t = _col(text)
    pat = "^(\\d{4})-(\\d{2})-(\\d{2}) (\\d{2}):(\\d{2}):(\\d{2})$"
    ok = t.rlike(pat)

    def part(i):
        return F.regexp_extract(t, pat, i).cast("int")

    ts = F.try_make_timestamp(part(1), part(2), part(3), part(4), part(5),
                              part(6).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(ok, ts)


def utc_year(ts) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def epoch_millis(ts) -> Column:
    return F.unix_millis(_col(ts))


def year_weight(year) -> Column:
    """1 / (1 + exp(5 - 10 * (year - 1950) / 68)); year 2010 gives 0.978617."""
    y = _col(year).cast("double")
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(5.0) - F.lit(10.0) * (y - 1950.0) / 68.0))


def freshness(ts, year, as_of_ms: int) -> Column:
    """year / ((whole_days + 1) div 10 + 150), whole days from ``ts`` to ``as_of``."""
    whole_days = F.floor((F.lit(as_of_ms) - epoch_millis(ts)) / F.lit(86_400_000.0))
    return _col(year).cast("double") / (F.floor((whole_days + 1) / 10) + 150).cast("double")


def year_weight_value(year: float) -> float:
    return 1.0 / (1.0 + math.exp(5.0 - 10.0 * (year - 1950.0) / 68.0))
