"""Column expressions shared by the jobs; all run inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host prefix the crawler puts before every relative link it follows.
ARCHIVE_HOST = "https://www.hoopsarchive.example"

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
PADDED_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def coerce_numeric(text: Column) -> Column:
    """Cell text as a number: thousands commas removed, surrounding space trimmed;
    anything other than a plain decimal (clock minutes, words, '1d', 'NaN') is NULL.

    One plain replace and one anchored match; the cast itself trims the
    surrounding white space the match allows.
    """
    cleaned = F.replace(text, F.lit(","), F.lit(""))
    return F.when(cleaned.rlike(PADDED_NUMBER), cleaned.try_cast("double"))


def to_int(text: Column) -> Column:
    """Integer text (optional sign, digits) as INT, otherwise NULL."""
    cleaned = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(cleaned.rlike(PLAIN_INTEGER), cleaned.try_cast("int"))


def last_segment(url: Column) -> Column:
    """The text after the last '/', which the page store uses as the key."""
    return F.substring_index(url, "/", -1)


def resolve(href: Column, host: str = ARCHIVE_HOST) -> Column:
    """Absolute URL by plain concatenation of the host and the href."""
    return F.concat(F.lit(host), href)


def date_from_key(page_key: Column) -> Column:
    """Game date from the first eight characters of a page key (yyyyMMdd)."""
    head = F.substring(page_key, 1, 8)
    return F.when(head.rlike(r"^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def season_from_href(href: Column) -> Column:
    """Season from a schedule link such as '/teams/AAA/2019_games.html'."""
    base = F.substring_index(F.substring_index(href, "/", -1), "_", 1)
    return to_int(base)
