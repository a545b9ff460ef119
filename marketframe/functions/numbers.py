"""Number parsing for feed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketframe.functions.text import trim_ws

PRICE = "decimal(18,4)"
AMOUNT = "decimal(24,4)"
# A plain decimal number: optional sign, digits, optional fraction.
_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER_RE = r"^[+-]?[0-9]+$"


def strip_number(c: Column) -> Column:
    """Remove thousands commas and surrounding white space."""
    return trim_ws(F.replace(c, F.lit(","), F.lit("")))


def to_decimal(c: Column, dtype: str = PRICE) -> Column:
    """A decimal when the text is a plain decimal number, else null.

    Decimal casts reject ``1d`` and ``NaN``, which a double cast would accept.
    """
    s = strip_number(c)
    return F.when(s.rlike(_DECIMAL_RE), s.try_cast(dtype))


def to_decimal_or_zero(c: Column, dtype: str = PRICE) -> Column:
    """As :func:`to_decimal`, with 0 for anything that is not a number."""
    return F.coalesce(to_decimal(c, dtype), F.lit(0).cast(dtype))


def to_long(c: Column) -> Column:
    """An integer when the text (commas and white space removed) is one, else null."""
    s = strip_number(c)
    return F.when(s.rlike(_INTEGER_RE), s.try_cast("bigint"))


def grouped_integer(c: Column) -> Column:
    """Day-trade measures: commas removed; 0 unless the text starts and ends with
    a digit (so ``-5``, ``--``, `` 12`` and blanks are 0); ``1.5`` and null stay null."""
    s = F.replace(c, F.lit(","), F.lit(""))
    return (F.when(c.isNull(), F.lit(None).cast("bigint"))
            .when(s.rlike(r"^[0-9](.*[0-9])?$"), s.try_cast("bigint"))
            .otherwise(F.lit(0).cast("bigint")))


def accounting_amount(c: Column, dtype: str = AMOUNT) -> Column:
    """Statement amounts: commas removed; ``(1,234)`` is -1234; blank or invalid is null."""
    s = strip_number(c)
    neg = s.rlike(r"^\(.*\)$")
    inner = F.when(neg, F.regexp_replace(s, r"^\((.*)\)$", "$1")).otherwise(s)
    value = F.when(inner.rlike(_DECIMAL_RE), inner.try_cast(dtype))
    return F.when(neg, -value).otherwise(value)
