"""Parsers for tender IDs, amounts, counts and timestamps. Malformed input returns null or '' instead of raising.

All timestamps are ``timestamp_ntz``, and no function here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidloom.functions.text import null_to_empty, trimmed

# A tender ID consists of year, organisation code, number and version, e.g. 2026_PWD_42_1.
TENDER_ID_PATTERN = r"\d{4}_[A-Z0-9]+_\d+_\d+"
# Portals show Indian Standard Time.
PORTAL_UTC_OFFSET_MINUTES = 330

_PORTAL_DATE_PATTERN = (
    r"^[0-9]{2}-[A-Za-z]{3}-(?!0000)[0-9]{4} (?:0[1-9]|1[0-2]):[0-5][0-9] [AaPp][Mm]"
)
_UTC_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9](?= UTC\z)"
)


def extract_tender_ids(text: Column | str) -> Column:
    """Extract all tender IDs from the text, in order. Matches any Unicode digit."""
    return F.regexp_extract_all(text, F.lit(f"(?U){TENDER_ID_PATTERN}"), 0)


def last_tender_id(text: Column | str) -> Column:
    """Return a listing row's tender ID. Uses the last match because a title may reference earlier tenders."""
    return null_to_empty(F.try_element_at(extract_tender_ids(text), F.lit(-1)))


def digits_and_dots(text: Column | str) -> Column:
    """Keep only digits and dots, matching the store's legacy amount format.

    ``Rs. 1,000`` becomes ``.1000``; ``first_number`` handles this case correctly.
    """
    return F.regexp_replace(text, r"[^\p{Nd}.]+", "")


def first_number(text: Column | str) -> Column:
    """Extract the first number from the text and remove its commas."""
    return _remove_commas(F.regexp_extract(text, r"[0-9][0-9,]*(?:\.[0-9]+)?", 0))


def to_amount(text: Column | str) -> Column:
    number = F.regexp_extract(
        _remove_commas(trimmed(text)), r"^[0-9]{1,16}(?:\.[0-9]{1,2})?\z", 0
    )
    return number.try_cast("decimal(18,2)")


def to_count(text: Column | str) -> Column:
    """Parse the integer before the first space, ignoring any trailing caption."""
    return parse_unsigned_int(
        _remove_commas(F.substring_index(trimmed(text), " ", 1)), max_digits=9
    ).cast("int")


def parse_advertised_count(text: Column | str) -> Column:
    """Parse a directory's tender count. Returns null unless the cell contains only a number."""
    return parse_unsigned_int(_remove_commas(text), max_digits=9)


def parse_unsigned_int(text: Column | str, max_digits: int) -> Column:
    return F.regexp_extract(text, rf"^[0-9]{{1,{max_digits}}}\z", 0).try_cast("bigint")


def to_portal_time(text: Column | str) -> Column:
    """Read text that begins like ``05-Jun-2026 03:30 PM``. The time stays local."""
    return _parse_time(text, _PORTAL_DATE_PATTERN, "dd-MMM-yyyy hh:mm a")


def from_stamp(text: Column | str) -> Column:
    return _parse_time(text, _UTC_TIMESTAMP_PATTERN, "yyyy-MM-dd HH:mm")


def format_utc_timestamp(timestamp_col: str) -> Column:
    """A UTC time cut to the minute, as in ``2026-06-05 10:11 UTC``."""
    return F.concat(
        F.substring(F.col(timestamp_col).cast("string"), 1, 16), F.lit(" UTC")
    )


def minutes_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval minute").cast("bigint")


def month_start(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "month")


def floor_time(timestamp_col: str, minutes: int) -> Column:
    """Round a timestamp down to the start of its ``minutes``-long bucket. ``minutes`` must be a divisor of 60."""
    minute = F.minute(timestamp_col)
    midnight = F.col(timestamp_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(
        F.lit(0), F.hour(timestamp_col), minute - minute % minutes
    )


def _remove_commas(text: Column | str) -> Column:
    return F.replace(text, F.lit(","))


def _parse_time(text: Column | str, pattern: str, datetime_format: str) -> Column:
    """Parse as UTC and add the seconds to the epoch, since the time may fall in a DST gap of the session time zone."""
    utc_text = F.concat(F.regexp_substr(trimmed(text), F.lit(pattern)), F.lit(" Z"))
    epoch_seconds = F.unix_seconds(
        F.try_to_timestamp(utc_text, F.lit(f"{datetime_format} X"))
    )
    return F.expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_seconds.cast("interval second")
