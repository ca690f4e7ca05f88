"""Date and time parsing as Column expressions.

Every parser here is strict where a job must reject or fail on bad text, and
none relies on format inference, so results do not depend on the session's
ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms of an upload's date text: a day, optionally followed by a
# wall-clock time, or by a time with a UTC offset (the offset is ignored).
UPLOAD_DATE_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r"|T([01]\d|2[0-3]):[0-5]\d:[0-5]\d[+-]\d{2}:\d{2})?\z"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def upload_day(c: str | Column) -> Column:
    """The written day of an upload's date text, or null when the text is not
    one of the accepted forms or does not name a real calendar day."""
    c = _col(c)
    well_formed = c.rlike(UPLOAD_DATE_PATTERN)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    return F.when(c.isNotNull() & well_formed, day)


def strict_date(c: str | Column, fmt: str, what: str = "date") -> Column:
    """Parse ``c`` with ``fmt``; a non-null text that does not parse fails the job."""
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what} (expected {fmt}): "), c)),
    ).otherwise(parsed)


def wall_clock(c: str | Column, fmt: str) -> Column:
    """Parse wall-clock text straight into TIMESTAMP_NTZ (no time zone is
    involved, so no DST gap shifts it); null when the text does not parse."""
    c = _col(c)
    ok = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(c, F.lit(fmt)))


def strict_timestamp(c: str | Column, fmt: str, what: str = "timestamp") -> Column:
    """Parse ``c`` into TIMESTAMP_NTZ with ``fmt``; bad non-null text fails the job."""
    c = _col(c)
    parsed = wall_clock(c, fmt)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparsable {what} (expected {fmt}): "), c)),
    ).otherwise(parsed)


def day_first_date(c: str | Column) -> Column:
    """Day-first weekly dates such as ``5/2/2010`` (5 February); other forms fail."""
    return strict_date(c, "d/M/yyyy", "day-first date")


def invoice_timestamp(c: str | Column) -> Column:
    """Invoice times written ``M/d/yyyy H:mm``; other forms fail."""
    return strict_timestamp(c, "M/d/yyyy H:mm", "invoice date")


def iso_timestamp(c: str | Column) -> Column:
    """Times written ``yyyy-MM-dd HH:mm:ss``; other forms fail."""
    return strict_timestamp(c, "yyyy-MM-dd HH:mm:ss", "timestamp")


def calendar_columns(day: str | Column) -> dict[str, Column]:
    """Calendar parts of a day: day of week with Monday as 0, quarter, month,
    year and day of year, all as INT."""
    d = _col(day)
    return {
        "dayofweek": F.weekday(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "dayofyear": F.dayofyear(d).cast("int"),
    }


def next_friday_on_or_after(day: str | Column) -> Column:
    """The first Friday on or after ``day`` (the week label of weekly sales)."""
    d = _col(day)
    return F.when(F.weekday(d) == 4, d).otherwise(F.next_day(d, "Fri"))
