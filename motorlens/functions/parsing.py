"""Lenient readers for text fields.

Each turns a string column into a typed column and yields NULL for anything it
cannot read, without raising under ANSI mode. Every guard is a regular
expression evaluated before the cast, so the whole expression stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_LITERAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_LITERAL = r"[+-]?[0-9]+"
# Four-digit year, one- or two-digit month and day.
LOOSE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

_INT_MIN = -2147483648
_INT_MAX = 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_to_double(c) -> Column:
    """Raw double of a decimal literal, outer spaces ignored; may be infinite."""
    s = F.trim(_col(c))
    return F.when(s.rlike("^" + DECIMAL_LITERAL + r"\z"), s.try_cast("double"))


def to_double(c) -> Column:
    """A decimal literal as a finite double; NaN, infinities, words and blanks give NULL."""
    v = decimal_to_double(c)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def to_int(c) -> Column:
    """An integer literal, or a decimal literal cut to its whole part, as an int.

    ``2014.0`` and ``2014.7`` give 2014; values outside the int range give NULL.
    """
    v = decimal_to_double(c)
    return F.when((v > F.lit(_INT_MIN - 1.0)) & (v < F.lit(_INT_MAX + 1.0)), v.cast("int"))


def to_long_strict(c) -> Column:
    """An integer literal as a bigint; anything else (including ``12.0``) gives NULL."""
    s = _col(c)
    return F.when(s.rlike("^" + INTEGER_LITERAL + r"\z"), s.try_cast("long"))


def to_date(c) -> Column:
    """Text ``yyyy-m-d`` naming a real calendar date, else NULL."""
    s = _col(c)
    return F.when(s.rlike(LOOSE_DATE), F.try_to_date(s, "yyyy-M-d"))


def to_date_prefix(c) -> Column:
    """The date named by a leading ``yyyy-mm-dd``, else NULL."""
    s = _col(c)
    return F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def to_bool(c) -> Column:
    """``true`` or ``false`` in any letter case, else NULL."""
    s = F.lower(_col(c))
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def is_blank(c) -> Column:
    """NULL, empty, or only spaces."""
    s = _col(c)
    return s.isNull() | (F.trim(s) == "")


def read_as(kind: str, c) -> Column:
    """Dispatch on a field kind: date, double, int, boolean or text."""
    readers = {"date": to_date, "double": to_double, "int": to_int, "boolean": to_bool}
    return readers[kind](c) if kind in readers else _col(c)


def lenient_cast(c, type_name: str) -> Column:
    """Read text as ``date``, ``double``/``float``, ``int``, ``bigint``/``long`` or ``boolean``; NULL when unreadable."""
    readers = {"date": to_date, "double": to_double, "float": to_double, "int": to_int, "integer": to_int,
               "bigint": to_long_strict, "long": to_long_strict, "boolean": to_bool}
    return readers[type_name.lower()](c)


def round_half_up(c, scale: int = 0) -> Column:
    """Round half away from zero, on the shortest decimal form of a double.

    Spark's ``round`` does exactly that (1.005 to two places gives 1.01).
    """
    return F.round(_col(c), scale)


def blank_to_null(c) -> Column:
    """The empty string becomes NULL; strings of spaces stay."""
    s = _col(c)
    return F.when(s != "", s)
