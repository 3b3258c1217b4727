"""Exact money arithmetic.

Money columns are ``decimal(19,4)``.  Spark widens decimal products and
then, past 38 digits, trims the scale; these helpers choose operand types
so that every figure the jobs report is exact:

* a line total ``OrderQty x UnitPrice x (1 - UnitPriceDiscount)`` keeps its
  eight decimal places as ``decimal(36,8)`` (the quantity stays a
  ``smallint`` and the discount is narrowed to ``decimal(9,4)``);
* rounding is half away from zero (Spark's ``round`` on decimals);
* a rounded mean is computed in integers, so it does not round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(19,4)"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def line_total(qty="OrderQty", price="UnitPrice", discount="UnitPriceDiscount") -> Column:
    """Exact ``qty x price x (1 - discount)`` as ``decimal(36,8)``.

    A NULL discount gives NULL, so the line adds nothing to a sum.
    """
    q = _c(qty).cast("decimal(5,0)")
    p = _c(price).cast("decimal(19,4)")
    d = _c(discount).cast("decimal(9,4)")
    return (q * p * (F.lit(1).cast("decimal(1,0)") - d)).cast("decimal(36,8)")


def total_due(sub="SubTotal", tax="TaxAmt", freight="Freight") -> Column:
    """``SubTotal + TaxAmt + Freight`` of an order, exact."""
    return _c(sub) + _c(tax) + _c(freight)


def round_half_away(col, places: int, precision: int = 38) -> Column:
    """Round a decimal to ``places`` digits, ties away from zero."""
    return F.round(_c(col), places).cast(f"decimal({precision},{places})")


def rounded_mean(total, count, scale_in: int, places: int) -> Column:
    """``round(total / count, places)``, half away from zero, without double rounding.

    ``total`` is a decimal sum with ``scale_in`` decimal places and ``count``
    the number of values.  The mean is formed as an integer ratio and
    rounded once: ``sign(N) * floor((2|N| + D) / 2D)``.  NULL when the count
    is 0 or NULL.
    """
    n = _c(count).cast("decimal(20,0)")
    units = (_c(total) * F.lit(10 ** scale_in)).cast("decimal(38,0)")
    if places >= scale_in:
        num = (units * F.lit(10 ** (places - scale_in))).cast("decimal(38,0)")
        den = n
    else:
        num = units
        den = (n * F.lit(10 ** (scale_in - places))).cast("decimal(38,0)")
    num2 = (F.abs(num) * 2 + den).cast("decimal(38,0)")
    den2 = (den * 2).cast("decimal(38,0)")
    # exact floor division: subtract the remainder first, then divide
    q = ((num2 - F.pmod(num2, den2)) / den2).cast("decimal(38,0)")
    signed = F.when(num < 0, -q).otherwise(q)
    out = (signed / F.lit(10 ** places).cast("decimal(38,0)")).cast(f"decimal(38,{places})")
    return F.when(n > 0, out)


def format_count(col) -> Column:
    """Whole number with a comma every three digits: ``1,234``."""
    return F.format_number(_c(col).cast("bigint"), 0)


def format_money(col) -> Column:
    """Dollar amount as the report shows it: ``$1,234.50``, ``($1,234.57)``.

    The value is first rounded to cents half away from zero, so the
    half-even rounding of ``format_number`` never applies.
    """
    cents = round_half_away(col, 2)
    body = F.format_number(F.abs(cents), 2)
    return F.when(cents < 0, F.concat(F.lit("($"), body, F.lit(")"))).otherwise(F.concat(F.lit("$"), body))
