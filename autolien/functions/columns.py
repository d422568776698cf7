"""Column expressions shared by the reports.

Every function here returns a ``Column`` built from Spark's built-in
functions, so the rules run inside whole-stage code generation and never
cross into Python.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage
# return.  A no-break space is not whitespace for the id cleanup rules.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# A decimal number with an optional sign, fraction and exponent.
NUMBER_PATTERN = r"^([+-]?)0*([0-9]*)\.?([0-9]*?)(0*)(?:[eE]([+-]?)0*([0-9]+))?\z"

# Monthly sheet names start 'DD.MMYYYY': day, dot, month, year.
MONTHLY_SHEET_PATTERN = r"^[0-9]{2}\.[0-9]{6}"

# Month abbreviations of file names, English and Spanish.
MONTHS = {"jan": 1, "ene": 1, "feb": 2, "mar": 3, "apr": 4, "abr": 4, "may": 5, "jun": 6, "jul": 7, "aug": 8, "ago": 8,
          "sep": 9, "oct": 10, "nov": 11, "dec": 12, "dic": 12}

# Brand spellings merged into one canonical brand (exact, case-sensitive).
BRAND_ALIASES = {
    "MERCEDES BENZ": "MERCEDES-BENZ",
    "MERCEDES-BENZ": "MERCEDES-BENZ",
    "MITSUBISHI FUSO": "MITSUBISHI",
    "MITSUBISHI": "MITSUBISHI",
    "SINOTRUK SITRAK": "SINOTRUK",
    "SINOTRUK": "SINOTRUK",
    "CAN-AM": "fizz",
    "CAN AM": "fizz",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ascii_whitespace(c) -> Column:
    """Remove every ASCII whitespace character, inner ones included."""
    return F.regexp_replace(_col(c), ASCII_WHITESPACE, "")


def parse_tax_id(c) -> Column:
    """Read a tax id typed as text into a ``bigint``.

    The text is trimmed of spaces and must be a decimal number (an exponent is
    allowed, so ``8.60123456E8`` reads as 860123456) whose value is whole and
    fits 64 bits.  Anything else -- dotted groups, ``N/A``, empty text -- is
    null.
    """
    text = F.trim(_col(c))
    part = lambda i: F.regexp_extract(text, NUMBER_PATTERN, i)
    fraction = part(3)  # without its last zeros
    digits = F.concat(part(2), fraction)
    # An exponent of more than four digits moves every digit out of 64 bits, or
    # behind the point.
    size = F.when(F.length(part(6)) > 4, 9999).otherwise(F.coalesce(part(6).try_cast("int"), F.lit(0)))
    shift = F.when(part(5) == "-", -size).otherwise(size) - F.length(fraction)
    ending = F.length(digits) - F.length(F.rtrim(digits, F.lit("0")))
    zero = F.rtrim(digits, F.lit("0")) == ""
    whole = (F.when(zero, "0").when((shift >= 0) & (shift <= 19), F.concat(digits, F.repeat(F.lit("0"), shift)))
             .when((shift < 0) & (-shift <= ending), F.substring(digits, F.lit(1), F.length(digits) + shift)))
    number = F.concat(part(1), whole).try_cast("decimal(38,0)").try_cast("bigint")
    # Nearly all ids are plain digits, which need none of this.
    return (F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))
            .when(text.rlike(NUMBER_PATTERN) & text.rlike("^[+-]?[.]?[0-9]"), number))


def tax_id_text(c) -> Column:
    """Print a numeric tax id as plain decimal digits (never exponent form)."""
    return _col(c).cast("bigint").cast("string")


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (F.when(month == 2, F.when(leap, 29).otherwise(28))
            .when(month.isin(4, 6, 9, 11), 30)
            .otherwise(31))


def date_from_parts(year, month, day) -> Column:
    """The date of year, month and day; null if a part is null or the date is impossible."""
    y, m, d = _col(year), _col(month), _col(day)
    valid = (y.between(1, 9999) & m.between(1, 12) & (d >= 1)
             & (d <= _days_in_month(y, m)))
    return F.when(valid, F.make_date(y, m, d))


def month_start(year, month) -> Column:
    """First day of the month given by year and month parts."""
    return date_from_parts(year, month, F.lit(1))


def registered_between(first: dt.date, last: dt.date) -> Column:
    """Whether a row's registration month is that of ``first``, of ``last`` or
    between them: a test on the stored year and month, which scans can use."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    tests = [(F.col("reg_year") == m // 12) & (F.col("reg_month") == m % 12 + 1) for m in months]
    return functools.reduce(Column.__or__, tests, F.lit(False))


def _digits_to_int(c: Column) -> Column:
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def is_monthly_sheet(file_name) -> Column:
    """True for monthly sheet names of the form 'DD.MMYYYY...'."""
    return F.coalesce(_col(file_name).rlike(MONTHLY_SHEET_PATTERN), F.lit(False))


def file_report_date(file_name) -> Column:
    """Report date a monthly sheet name encodes: month from characters 4-5 and
    year from 6-9 (1-based), day 1.  Null for any other name."""
    name = _col(file_name)
    year = _digits_to_int(F.substring(name, 6, 4))
    month = _digits_to_int(F.substring(name, 4, 2))
    return F.when(is_monthly_sheet(name), date_from_parts(year, month, F.lit(1)))


def ledger_file_date(file_name) -> Column:
    """Year from characters 6-9, month from 4-5, day 1 -- whatever the name's form."""
    name = _col(file_name)
    return date_from_parts(_digits_to_int(F.substring(name, 6, 4)),
                           _digits_to_int(F.substring(name, 4, 2)), F.lit(1))


def named_month(text) -> Column:
    """Number of the month that a three-letter abbreviation names (``Jan``, ``Ene``)."""
    known = F.create_map(*[F.lit(x) for kv in MONTHS.items() for x in kv])
    return F.try_element_at(known, F.lower(_col(text)))


def market_report_date(file_name, year: int = 2022) -> Column:
    """Fixed year, month from characters 4-5 (or the name of one in 4-6) and day
    from 1-2 of the name."""
    name = _col(file_name)
    month = F.coalesce(_digits_to_int(F.substring(name, 4, 2)), named_month(F.substring(name, 4, 3)))
    return date_from_parts(F.lit(year), month, _digits_to_int(F.substring(name, 1, 2)))


def sheet_name_date(file_name, year: int | None = None) -> Column:
    """Date of a workbook by its name: ``DD.MMYYYY`` and ``DD.MonYYYY`` give the first
    of the month, ``MM.YYYY`` too, and ``DD.Mon`` without a year the day in ``year``.
    Null for any other name."""
    name = _col(file_name)
    group = lambda pattern, i: F.nullif(F.regexp_extract(name, pattern, i), F.lit(""))
    named = r"^([0-9]{2})\.([A-Za-z]{3})([0-9]{4})?(?![A-Za-z0-9])"
    extract = r"^([0-9]{2})\.([0-9]{4})(?![0-9])"
    month, own_year = named_month(group(named, 2)), group(named, 3).try_cast("int")
    return F.coalesce(file_report_date(name), date_from_parts(own_year, month, F.lit(1)),
                      date_from_parts(F.lit(year).cast("int"), month, group(named, 1).try_cast("int")),
                      date_from_parts(group(extract, 2).try_cast("int"), group(extract, 1).try_cast("int"), F.lit(1)))


def flag_is(c, value: str = "SI") -> Column:
    """Exact, case-sensitive flag test that is never null (null is not 'SI')."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


def brand_canonical(c, aliases: dict[str, str] | None = None) -> Column:
    """Map brand spellings to the canonical brand; other values pass through."""
    aliases = BRAND_ALIASES if aliases is None else aliases
    mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
    brand = _col(c)
    return F.coalesce(F.try_element_at(mapping, brand), brand)


def cohort_label(year, month) -> Column:
    """'YYYY MM' with the month zero-padded to two digits (never truncated)."""
    return F.format_string("%d %02d", _col(year), _col(month))


def month_of(date_col) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")
