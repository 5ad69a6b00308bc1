"""Number and boolean conversions for feed cells.

Feed cells are text. Declared integer fields accept any decimal number and
truncate it toward zero, so ``3.9`` loads as 3 and ``1e2`` as 100; text that
is not a number gives null without rejecting the row. All conversions are
built-in Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from .blank import _col, strip_space


def _decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit and the ASCII digit it stands for."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_table()

# A decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
PLAIN_FRACTION = r"\A[+-]?(?:[0-9]+\.[0-9]*|\.[0-9]+)\z"
WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
# Tokens read as booleans, ignoring case.
TRUE_TOKENS = ("1", "true", "y", "yes", "x")
FALSE_TOKENS = ("0", "false", "n", "no")


def ascii_digits(c: Column | str) -> Column:
    """Replace every Unicode decimal digit by its ASCII digit."""
    return F.translate(_col(c), UNICODE_DIGITS, ASCII_DIGITS)


def _shifted_whole(s: Column) -> Column:
    """Whole part of a number with an exponent, by moving the decimal point in its text."""
    part = [F.regexp_extract(s, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]([+-]?)([0-9]+)$", group) for group in range(1, 6)]
    sign, whole, fraction, direction, exponent = part
    digits = F.ltrim(F.concat(whole, fraction), F.lit("0"))
    shift = F.least(F.coalesce(exponent.try_cast("int"), F.lit(1 << 30)), F.lit(1 << 30))
    point = F.length(digits) - F.length(fraction) + F.when(direction == "-", -shift).otherwise(shift)
    return (F.when((F.length(digits) == 0) | (point <= 0), F.lit(0).cast("bigint"))
            .when(point <= 19, F.concat(sign, F.substring(F.rpad(digits, F.greatest(point, F.length(digits)), F.lit("0")), F.lit(1), point))
                  .try_cast("bigint")))


def to_int(c: Column | str) -> Column:
    """Parse a decimal number and truncate it toward zero as a bigint.

    Surrounding whitespace, a sign, Unicode decimal digits, a fraction and an
    exponent are allowed. Every digit counts: no value passes through a double.
    Anything else, infinities and values beyond 64 bits give null.
    """
    s = strip_space(ascii_digits(c))
    return (
        F.when(s.rlike(WHOLE_NUMBER), s.try_cast("bigint"))
        .when(s.rlike(PLAIN_FRACTION), F.regexp_replace(s, r"^([+-]?)([0-9]*)\..*$", "$10$2").try_cast("bigint"))
        .when(s.rlike(DECIMAL_NUMBER), _shifted_whole(s))
    )


def to_float(c: Column | str) -> Column:
    """Parse a plain decimal number as a double; anything else gives null."""
    s = strip_space(_col(c))
    return F.when(s.rlike(DECIMAL_NUMBER), s.try_cast("double"))


def to_localized_number(c: Column | str, group: str = ",", decimal: str = ".") -> Column:
    """Parse a number written with a group separator and a decimal separator."""
    c = _col(c)
    s = F.replace(c, F.lit(group), F.lit("")) if group else c
    if decimal != ".":
        s = F.translate(s, decimal, ".")
    return to_float(s)


def to_bool(c: Column | str) -> Column:
    """Map a token to a boolean, ignoring case; unknown tokens give null."""
    low = F.lower(_col(c))
    return F.when(low.isin(*TRUE_TOKENS), F.lit(True)).when(low.isin(*FALSE_TOKENS), F.lit(False))


def strict_long(c: Column | str) -> Column:
    """A bigint only when the whole value is a sign and ASCII digits that fit 64 bits."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("bigint"))


def strict_bool(c: Column | str) -> Column:
    """True for any non-empty text, false for empty text, null for null."""
    return F.length(_col(c)) > 0
