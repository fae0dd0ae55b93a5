"""Exact money arithmetic.

Prices arrive as doubles, normally in whole cents. A line amount is carried as
a long count of hundred-thousandths of a euro ("parts"), so sums of prices with
up to five decimals are exact and do not depend on partitioning or summation
order; totals may reach 92 trillion euros, beyond which the sum fails; the result is turned into a double only at the end, which gives the
double nearest to the exact decimal total. Report values that are already
doubles (the stored gold report) are summed as decimals for the same reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS_PER_EURO = 100_000
PARTS_PER_CENT = PARTS_PER_EURO // 100

# Decimal type used to add up stored double amounts exactly.
AMOUNT_DECIMAL = "decimal(30,12)"


def price_parts(price: Column | str = "precio_unitario") -> Column:
    """Unit price in parts; null when the price is null, not a number or infinite."""
    value = _col(price)
    return F.when(F.abs(value) < float("inf"), F.round(value * PARTS_PER_EURO)).cast("long")


def line_parts(
    price: Column | str = "precio_unitario", quantity: Column | str = "cantidad"
) -> Column:
    """Line amount (price × quantity) in parts; null if either factor is null."""
    return price_parts(price) * _col(quantity).cast("long")


def parts_to_euros(parts: Column | str) -> Column:
    """Parts as a double number of euros (the nearest double to the exact value)."""
    return _col(parts).cast("double") / PARTS_PER_EURO


def idiv(numerator: Column, denominator: Column) -> Column:
    """Integer division of two long columns, truncating toward zero."""
    return F.call_function("div", numerator, denominator)


def round_half_away(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half away from zero to a whole number.

    Works on longs only, so no intermediate rounding happens. Null when the
    denominator is 0 or either side is null.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    q = idiv(F.abs(n) * 2 + d, d * 2)
    return F.when(d == 0, F.lit(None).cast("long")).otherwise(F.signum(n).cast("long") * q)


def parts_to_cents_rounded(parts: Column | str) -> Column:
    """Parts rounded half away from zero to whole cents (long)."""
    return round_half_away(_col(parts), F.lit(PARTS_PER_CENT))


def cents_to_euros(cents: Column) -> Column:
    """Whole cents as a double number of euros."""
    return cents.cast("double") / 100


def euros_rounded(parts: Column | str) -> Column:
    """Parts as euros rounded half away from zero to two decimals (double)."""
    return cents_to_euros(parts_to_cents_rounded(parts))


def mean_parts_rounded(total_parts: Column, count: Column) -> Column:
    """Mean of line amounts, rounded half away from zero to cents, as euros."""
    return cents_to_euros(round_half_away(total_parts, count * PARTS_PER_CENT))


def ratio_rounded(total: Column, count: Column) -> Column:
    """total / count rounded half away from zero to two decimals, for integer totals."""
    return cents_to_euros(round_half_away(total * 100, count))


def as_amount_decimal(amount: Column | str) -> Column:
    """A stored double amount as an exact decimal (its shortest decimal form)."""
    return _col(amount).cast(AMOUNT_DECIMAL)


def plain_amount(amount: Column | str) -> Column:
    """A stored double amount as plain decimal text, without an exponent or trailing zeros."""
    return F.regexp_replace(as_amount_decimal(amount).cast("string"), r"\.?0+$", "")


def amount_ratio_rounded(numerator: Column, denominator: Column, digits: int) -> Column:
    """Ratio of two amount decimals rounded half away from zero to ``digits`` places.

    Works on the unscaled integers of the decimals, so the quotient is never
    rounded twice. Null when the denominator is 0. Returns a double.
    """
    unit = F.lit(10**12).cast("decimal(13,0)")
    n = (numerator.cast(AMOUNT_DECIMAL) * unit).cast("decimal(38,0)")
    d = (denominator.cast("decimal(38,12)") * unit).cast("decimal(38,0)")
    scale = 10**digits
    q = idiv(F.abs(n) * (2 * scale) + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.signum(n) * F.signum(d) * q / scale)


def decimal_rounded(value: Column) -> Column:
    """Decimal rounded half away from zero to two decimals, as a double."""
    return F.round(value, 2).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
