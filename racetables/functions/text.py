"""Scalar cleaning rules as native Spark column expressions.

Java's ``\\d`` and ``\\s`` match only ASCII unless the pattern carries ``(?U)``; every
pattern here carries it, so full-width digits and ideographic spaces on the pages count
as digits and white space.  Spark's ``trim`` leaves U+3000 and no-break spaces, so
stripping uses a Unicode pattern too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

FULL_WIDTH_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"
FULL_WIDTH_LANES = ["１", "２", "３", "４", "５", "６"]


def z2h(c: Column) -> Column:
    """Full-width digits to ASCII; nothing else changes."""
    return F.translate(c, FULL_WIDTH_DIGITS, ASCII_DIGITS)


def ustrip(c: Column) -> Column:
    """Strip leading and trailing Unicode white space."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def capture(c: Column, pattern: str, group: int = 1) -> Column:
    """First match of a Unicode-aware pattern, else ''."""
    return F.regexp_extract(c, "(?U)" + pattern, group)


def amount(c: Column) -> Column:
    """Payout amount: drop both yen signs and commas, then strip."""
    return ustrip(F.regexp_replace(c, "[¥,￥]", ""))


def start_timing(c: Column) -> Column:
    """'.' plus the digits after the first '.' followed by a digit, else ''."""
    digits = capture(c, r"\.(\d+)")
    return F.when(digits != "", F.concat(F.lit("."), digits)).otherwise(F.lit(""))


def first_number(c: Column) -> Column:
    """First run of digits and dots, else '' (signs are not part of it)."""
    return capture(c, r"([\d.]+)")


def lead_digits(c: Column) -> Column:
    """Leading run of digits, else ''."""
    return capture(c, r"^(\d+)")


def race_id(hd: Column, jcd: Column, rno: Column) -> Column:
    """Race identifier: date, venue code and two-digit race number."""
    return F.format_string("%s%s%02d", hd, jcd, rno)


def iso_date(hd: Column) -> Column:
    """yyyyMMdd sliced to yyyy-MM-dd, without validation."""
    return F.concat_ws("-", F.substring(hd, 1, 4), F.substring(hd, 5, 2), F.substring(hd, 7, 2))


def to_int(c: Column) -> Column:
    """Whole number of ASCII or full-width digits, else null."""
    folded = z2h(c)
    return F.when(folded.rlike("^[0-9]+$"), folded.try_cast("int"))


def to_long(c: Column) -> Column:
    folded = z2h(c)
    return F.when(folded.rlike("^[0-9]+$"), folded.try_cast("long"))


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Signed decimal read from text, null when it does not parse or fit."""
    folded = z2h(c)
    return F.when(
        folded.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"),
        folded.try_cast(DecimalType(precision, scale)),
    )


def nullif_empty(c: Column) -> Column:
    return F.when(c != "", c)


def month_of_hd(hd: Column) -> Column:
    """yyyy-MM of a yyyyMMdd race date."""
    return F.concat(F.substring(hd, 1, 4), F.lit("-"), F.substring(hd, 5, 2))
