"""Names, links and time stamps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricetrail.functions.amounts import remove_all

# Name clean-up lists (removed in order, never trimmed): line breaks and the
# double space most profiles strip.
DEFAULT_NAME_REMOVALS = ("\r\n", "\n", "  ")
LF_ONLY = ("\n",)
# The open-paging profile prefixes names with a line break and "CL".
LF_CL_THEN_LF = ("\nCL", "\n")

MISSING_NAME = "No name given"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_name(c: Column | str, removals: Sequence[str] = DEFAULT_NAME_REMOVALS) -> Column:
    """Remove listed substrings in order; no trimming or space collapsing."""
    return remove_all(c, removals)


def concat_vendor(title: Column | str, vendor: Column | str) -> Column:
    """Title, one space, vendor; NULL if either part is missing."""
    return F.concat(_col(title), F.lit(" "), _col(vendor))


def absolute_url(prefix: str, href: Column | str) -> Column:
    """Plain prefixing with no URL resolution, so ``//`` may appear."""
    return F.concat(F.lit(prefix), _col(href))


def default_missing_name(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(MISSING_NAME))


def observation_timestamp(c: Column | str) -> Column:
    """Fetch time cut (not rounded) to the whole second."""
    return F.date_trunc("second", _col(c))


# Text form of an observation time, as month/day/year and 24-hour clock.
OBSERVATION_TIME_FORMAT = "MM/dd/yyyy HH:mm:ss"


def observation_time_text(c: Column | str) -> Column:
    """An observation time as ``MM/dd/yyyy HH:mm:ss`` in UTC (whole seconds)."""
    return F.date_format(utc_wall_clock(c), OBSERVATION_TIME_FORMAT)


def parse_observation_time(c: Column | str) -> Column:
    """Read ``MM/dd/yyyy HH:mm:ss`` text (UTC) back to a timestamp; unreadable text is NULL."""
    local = F.try_to_timestamp(_col(c), F.lit(OBSERVATION_TIME_FORMAT)).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast("timestamp")


def utc_wall_clock(c: Column | str) -> Column:
    """The UTC wall-clock time of an instant, whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(c).cast("timestamp_ntz"))


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(c))


def date_stamp(c: Column | str) -> Column:
    """The UTC day as ``MMDDYYYY``, the stamp used in file names."""
    return F.date_format(utc_wall_clock(c), "MMddyyyy")


def utc_text(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(utc_wall_clock(c), "yyyy-MM-dd HH:mm:ss")
