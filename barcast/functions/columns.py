"""Column expressions that do not depend on the session time zone.

Days and midnights are defined in UTC through epoch arithmetic, so results are the
same whatever ``spark.sql.session.timeZone`` a cluster uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepts 'Z' or a +hh:mm offset; seconds and up to six fraction digits optional.
_ISO_INSTANT = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL; every other value, NULL included, is unchanged."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * MICROS_PER_DAY)


def parse_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text into an instant; NULL when it does not parse.

    ``YYYY-MM-DD`` is midnight UTC; a date-time without a zone (``T`` or space
    separated) is read as UTC; ``Z`` and offsets such as ``+05:30``, ``+0530`` or ``+05``
    are honoured. Digits beyond microseconds are cut off.
    """
    s = F.trim(_col(text))
    s = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00"))).otherwise(s)
    s = F.regexp_replace(s, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    s = F.regexp_replace(s, r"(\.\d{6})\d+", "$1")
    s = F.regexp_replace(s, r"(T.*[+-]\d{2})(\d{2})$", "$1:$2")
    s = F.regexp_replace(s, r"(T.*[+-]\d{2})$", "$1:00")
    s = F.when(s.rlike(r"(Z|[+-]\d{2}:\d{2})$"), s).otherwise(F.concat(s, F.lit("Z")))
    return F.try_to_timestamp(s, F.lit(_ISO_INSTANT))


def parse_day(text: Column | str) -> Column:
    """Parse strict ``YYYY-MM-DD`` text into a date; NULL for anything else."""
    s = _col(text)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def parse_number(text: Column | str) -> Column:
    """Parse decimal text, with or without an exponent; NULL for anything else."""
    s = F.trim(_col(text))
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), s.try_cast("double"))


def fixed_text(c: Column | str, decimals: int) -> Column:
    """Fixed-point text: halves rounded away from zero, no grouping, NULL stays NULL."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string(f"%.{decimals}f", F.round(c, decimals)))
