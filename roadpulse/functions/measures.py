"""Column expressions that read the feed's measure texts as numbers.

The feed sends measures as text with dirt in it (``' 45 '``, ``'12.7'``,
``'N/A'``, ``'1e2'``). Each rule here is a plain built-in expression so that
it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign, digits, an optional fraction; at least one digit.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# As above, with an optional exponent.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

SENTINEL = "-1"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_int(c: Column | str) -> Column:
    """Measure text typed the way the hourly batch stores it.

    Trimmed text of a sign, digits and an optional fraction is truncated
    toward zero (``'12.7'`` gives 12, ``'-12.7'`` gives -12); anything else, or
    a value outside the 32-bit range, gives null. The result is an INT.
    """
    t = F.trim(_col(c))
    digits = F.regexp_extract(t, r"^[+-]?([0-9]*)", 1)
    sign = F.when(t.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(t.rlike(_PLAIN_DECIMAL), whole.try_cast("int"))


def decimal_number(c: Column | str) -> Column:
    """Trimmed measure text as a double when it is a decimal number, else null.

    Accepts an optional sign, fraction and exponent; rejects blanks, words and
    JSON nulls.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("double"))


def decimal_exact(c: Column | str) -> Column:
    """Trimmed measure text as an exact decimal(38, 10), for sums and means."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_NUMBER), t.try_cast("decimal(38,10)"))


def is_sentinel(c: Column | str) -> Column:
    """True when the text is exactly the no-value marker ``-1``; never null."""
    return _col(c).eqNullSafe(F.lit(SENTINEL))


def rounded_midpoint(a: Column, b: Column) -> Column:
    """One step of the feed's camera merge: (a + b) / 2 rounded half to even."""
    return F.bround((a + b) / F.lit(2.0), 0)


def whole_text(c: Column) -> Column:
    """A whole-number double printed as integer text (80.0 gives ``'80'``)."""
    return c.cast("long").cast("string")
