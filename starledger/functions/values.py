"""Coercing extract text into the warehouse's typed values, with NULL where it does not convert.

All are JVM column expressions. Readings of numbers name their input once, so that they can be
nested without the generated code growing by powers. The rules:

* a whole number is optional minus and digits with an optional trailing ``.0``
  (``7000000000123.0`` is ``7000000000123``); ``12.5`` or ``1,2`` is not;
* a plain number is optional minus, digits, optional point and digits; ``1,250.00`` is not;
* money is rounded half away from zero to cents and must fit DECIMAL(15,2).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extract text that means "no value".
NULL_TOKENS = ["", "NA", "N/A", "null", "NULL", "NaN", "None"]

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def null_tokens(text: Column, tokens: list[str] | None = None) -> Column:
    """NULL for empty text and the missing-value tokens (``NULL_TOKENS`` unless ``tokens``
    is given), the text otherwise."""
    missing = text.isin(tokens) if tokens is not None else F.find_in_set(text, F.lit(",".join(NULL_TOKENS))) > 0
    return F.when(missing, F.lit(None).cast("string")).otherwise(text)


def to_whole_number(text: Column) -> Column:
    """BIGINT value of whole-number text; NULL for anything else or on overflow."""
    return _try_cast(F.regexp_extract(text, r"^(-?[0-9]+)(?:\.0)?\z", 1), "bigint")


def _try_cast(col: Column, type_name: str) -> Column:
    return col.try_cast(type_name)


def is_plain_number(text: Column) -> Column:
    return text.rlike(PLAIN_NUMBER)


def text_to_cents(text: Column) -> Column:
    """Plain-number text rounded half away from zero to cents, as DECIMAL(38,2).

    Only the third decimal decides a half-up rounding to cents, so the text is cut to three
    decimals before the exact decimal cast; no floating point is involved. NULL for other text.
    """
    cut = F.regexp_extract(text, r"^(-?[0-9]+(?:\.[0-9]{1,3})?)[0-9]*\z", 1)
    return F.round(_try_cast(cut, "decimal(38,3)"), 2)


def text_to_money(text: Column) -> Column:
    """DECIMAL(15,2) from plain-number text; NULL when not a plain number or out of range."""
    return _try_cast(text_to_cents(text), "decimal(15,2)")


def double_to_cents(value: Column) -> Column:
    """A floating-point amount rounded half away from zero to cents, as DECIMAL(38,2).

    The double's shortest decimal form is what gets rounded, so 2.675 gives 2.68.
    """
    return F.round(_try_cast(value, "decimal(38,18)"), 2)


def double_to_money(value: Column) -> Column:
    """DECIMAL(15,2) from a double; NULL when it is NULL or does not fit."""
    return _try_cast(double_to_cents(value), "decimal(15,2)")


def double_to_text(value: Column) -> Column:
    """Plain text of a double rounded to cents (``125000000000000.00`` for 1.25e14)."""
    return F.coalesce(
        double_to_cents(value).cast("string"),
        F.when(value.isNotNull(), F.format_string("%.2f", value)),
    )
