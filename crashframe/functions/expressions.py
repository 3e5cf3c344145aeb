"""Column expressions shared by the analyses.

Every helper returns a built-in Spark ``Column`` so that predicates stay
inside whole-stage code generation and can be pushed towards the scan.
Text tests come in two flavours: case-insensitive ones upper-case the value
first, case-sensitive ones compare it as stored.  Nothing is trimmed unless
the helper says so.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"
# Java regular expressions: ``\s`` covers the same white space, and ``\z``
# anchors at the very end (``$`` would also accept a final newline).
_INNER_SPACE = r"\s+"
_WHOLE_NUMBER = r"^-?[0-9]+\z"
_DIGITS_ONLY = r"^[0-9]+\z"
_DECIMAL = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_DAMAGE_DIGITS = r"DAMAGED\s*(\d+)"
_VIN_SHAPE = r"^[A-Z0-9]{17}\z"
_CLOCK_24 = r"^([0-9]{1,2}):([0-5][0-9])\z"
_CLOCK_12 = r"^([0-9]{1,2}):([0-5][0-9]) ([AaPp][Mm])\z"


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ci(c: ColumnLike, text: str) -> Column:
    """Upper-cased value equals ``text``; NULL never matches."""
    return F.upper(_col(c)) == text


def contains_ci(c: ColumnLike, text: str) -> Column:
    """Upper-cased value contains ``text``; NULL never matches."""
    return F.upper(_col(c)).contains(text)


def in_ci(c: ColumnLike, values: Iterable[str]) -> Column:
    """Upper-cased value is one of ``values``."""
    return F.upper(_col(c)).isin(list(values))


def excluding(c: ColumnLike, values: Iterable[str]) -> Column:
    """Value is not NULL and, compared exactly, none of ``values``."""
    col = _col(c)
    return col.isNotNull() & ~col.isin(list(values))


def any_of(predicates: Iterable[Column]) -> Column:
    """OR of several predicates, with SQL three-valued logic."""
    result = None
    for p in predicates:
        result = p if result is None else (result | p)
    if result is None:
        raise ValueError("any_of needs at least one predicate")
    return result


def trim_space(c: ColumnLike) -> Column:
    """Removes outer white space: spaces, tabs and line breaks.

    The character set is that of ``\\s`` in Java regular expressions; a
    plain character trim is much cheaper than a regular expression.
    """
    return F.btrim(_col(c), F.lit(_WHITE_SPACE))


def normalize_label(c: ColumnLike) -> Column:
    """Outer white space trimmed, then upper-cased (accented letters too).

    NULL stays NULL.
    """
    return F.upper(trim_space(c))


def normalize_text(c: ColumnLike) -> Column:
    """Like :func:`normalize_label`, and inner white-space runs become one space."""
    return F.upper(trim_space(F.regexp_replace(_col(c), _INNER_SPACE, " ")))


def is_null_or_empty(c: ColumnLike) -> Column:
    """NULL, or exactly '' once written as text.  Works on any column type."""
    return F.coalesce(_col(c).cast("string"), F.lit("")) == ""


def damage_level(c: ColumnLike) -> Column:
    """Damage level from a scale text such as ``'DAMAGED 4'``.

    The digits right after the first ``DAMAGED`` (case-sensitive) that is
    followed by optional white space and at least one digit; NULL when there
    is none or the number does not fit 32 bits.
    """
    digits = F.regexp_extract(_col(c), _DAMAGE_DIGITS, 1)
    # Casting only real digit runs keeps the common no-match case ('') off
    # the cast's slow failure path.
    return F.when(digits != "", digits.try_cast("int"))


def whole_number_text(c: ColumnLike) -> Column:
    """True when the text is an optional '-' followed only by digits."""
    return _col(c).cast("string").rlike(_WHOLE_NUMBER)


def strict_int(c: ColumnLike) -> Column:
    """Integer of a text holding only an optional '-' and digits.

    Anything else ('NA', '', ' 7', '2.0') and values beyond 32 bits give
    NULL.  An integer column passes through unchanged.
    """
    col = _col(c)
    return F.when(col.cast("string").rlike(_WHOLE_NUMBER), col.try_cast("int"))


def strict_decimal(c: ColumnLike) -> Column:
    """Double of a text of digits with at most one decimal point; else NULL.

    A numeric column passes through unchanged, whatever its numbers look like as text.
    """
    col = _col(c)
    valid = (F.typeof(col) != "string") | col.cast("string").rlike(_DECIMAL)
    return F.when(valid, col.try_cast("double"))


def age_years(c: ColumnLike, low: int = 0, high: int = 110) -> Column:
    """Age from text holding only digits, within ``[low, high]``; else NULL."""
    col = _col(c)
    value = F.when(col.rlike(_DIGITS_ONLY), col.try_cast("int"))
    return F.when(value.between(low, high), value)


def vin_key(c: ColumnLike) -> Column:
    """Normalised VIN, or NULL when the text is not a plausible VIN.

    The value is trimmed and upper-cased; it counts as a VIN when it is
    exactly 17 characters of A-Z and 0-9 with at least one letter.
    """
    v = F.upper(trim_space(c))
    return F.when(v.rlike(_VIN_SHAPE) & v.rlike("[A-Z]"), v)


def clock_hour(c: ColumnLike) -> Column:
    """Hour 0-23 of a clock text: 'H:MM' / 'HH:MM' (24 h) or with ' AM' / ' PM'."""
    t = trim_space(c)
    # The hour is cast only where the pattern matched, so it is always digits.
    h24 = F.when(t.rlike(_CLOCK_24), F.regexp_extract(t, _CLOCK_24, 1).cast("int"))
    h12 = F.when(t.rlike(_CLOCK_12), F.regexp_extract(t, _CLOCK_12, 1).cast("int"))
    half = F.upper(F.regexp_extract(t, _CLOCK_12, 3))
    from_24 = F.when(h24.between(0, 23), h24)
    from_12 = F.when(h12.between(1, 12), F.when(half == "AM", h12 % 12).otherwise(h12 % 12 + 12))
    return F.coalesce(from_24, from_12)


def clock_minute(c: ColumnLike) -> Column:
    """Minutes since midnight of a clock text that :func:`clock_hour` reads."""
    hour = clock_hour(c)
    return F.when(hour.isNotNull(), hour * 60 + F.regexp_extract(_col(c), ":([0-9]{2})", 1).cast("int"))


def null_as_zero(c: ColumnLike) -> Column:
    return F.coalesce(_col(c), F.lit(0))
