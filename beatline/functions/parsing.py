"""Column expressions that read the text fields of the raw exports.

Every function here maps Column -> Column, stays inside Spark's JVM
expression engine, and returns NULL for unreadable text instead of raising,
whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report and occurrence stamps look like "03/15/2014 12:00:00 AM": fixed
# positions, two-digit fields, a 12-hour clock.
STAMP_PATTERN = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"

# `\z` is the very end; `$` would also match before a line break there.
INT_PATTERN = r"^[+-]?\d+\z"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# status_desc values that mean the investigation is still open.
OPEN_STATUSES = ("Invest Cont", "UNK")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_stamp(c: Column | str) -> Column:
    """Parse `MM/dd/yyyy hh:mm:ss AM|PM` into a zone-less timestamp.

    12 AM is midnight and 12 PM is noon.  Anything else, including impossible
    calendar days such as 02/30, gives NULL.  One pattern test guards the
    fixed-position fields, which are then cut out by position.
    """
    c = _col(c)

    def field(pos: int, length: int) -> Column:
        return F.substring(c, pos, length).try_cast("int")

    hour = field(12, 2) % 12 + F.when(F.substring(c, 21, 2) == "PM", 12).otherwise(0)
    return F.when(
        c.rlike(STAMP_PATTERN),
        F.try_make_timestamp_ntz(field(7, 4), field(1, 2), field(4, 2), hour, field(15, 2), field(18, 2)),
    )


def parse_int(c: Column | str) -> Column:
    """Integer text: optional sign and digits, surrounding spaces ignored."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INT_PATTERN), t.try_cast("int"))


def parse_number(c: Column | str) -> Column:
    """Plain decimal text (surrounding spaces ignored) as a double, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_currency(c: Column | str) -> Column:
    """Money text such as `$52,806`: drop every `$` and `,`, then read a number."""
    t = F.regexp_replace(_col(c), r"[$,]", "")
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def coordinate(c: Column | str) -> Column:
    """A latitude or longitude: a number, with the `0` placeholder as NULL."""
    v = parse_number(c)
    return F.when(v != 0, v)


def is_closed(status_desc: Column | str) -> Column:
    """True when a case is closed: a status other than the open ones.

    A NULL status is never closed (it still counts in totals).
    """
    s = _col(status_desc)
    return s.isNotNull() & ~s.isin(*OPEN_STATUSES)


def age_band(age: Column | str) -> Column:
    """Victim age bands; ages of zero and below count as children."""
    a = _col(age)
    return (
        F.when(a < 18, "Children")
        .when(a <= 24, "Young Adult")
        .when(a <= 64, "Adult")
        .when(a > 64, "Elderly")
        .otherwise("Unknown")
    )


def occurrence_hour(time_occ: Column | str) -> Column:
    """Hour from unpadded `HHMM` text (`5` is 00:05), NULL unless a valid time."""
    v = parse_int(time_occ)
    return F.when(v.between(0, 2359) & ((v % 100) < 60), (v / 100).cast("int"))


def normalize_address(c: Column | str) -> Column:
    """Street text with outer white space removed and inner runs made one space."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^\s+|\s+$", ""), r"\s+", " ")


def method_codes(mocodes: Column | str) -> Column:
    """Split a method-code list on white-space runs, dropping empty pieces."""
    return F.filter(F.split(_col(mocodes), r"\s+"), lambda x: x != "")
