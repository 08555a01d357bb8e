"""Number formats used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def thousands(col) -> Column:
    """Whole number with a comma between groups of three digits."""
    return F.format_number(_col(col), 0)


def four_decimals(col) -> Column:
    """Exactly four decimals, rounded from the stored double's exact value,
    ties to even; null for null and NaN.  For values below 10**11.

    Java's decimal formatters round the shortest decimal form of a double,
    which turns values just above a tie (the double nearest 0.00005) into
    ties.  Here the value is compared with the middle between its neighbours
    of four decimals, both times 20,000.  Its upper and lower bits are
    multiplied apart, so that no product is rounded.
    """
    value = _col(col)
    x = F.abs(value)
    below = F.floor(x * 10_000)
    middle = (below * 2 + 1).cast("double")
    spread = x * float(2 ** 27 + 1)
    upper = spread - (spread - x)
    past = (upper * 20_000 - middle) + (x - upper) * 20_000
    units = below + F.when(past > 0, 1).when(past == 0, below % 2).otherwise(0)
    sign = F.when(value < 0, "-").otherwise("")
    text = F.format_string("%s%d.%04d", sign, F.floor(units / 10_000), units % 10_000)
    return F.when(value.isNotNull() & ~F.isnan(value), text)


def whole_half_even(col) -> Column:
    """Round to a whole number, exact ties to even, as a long.

    A double whose shortest form ends in .5 is exactly that value, so
    ``bround`` sees the true ties here.
    """
    return F.bround(_col(col), 0).cast("bigint")
