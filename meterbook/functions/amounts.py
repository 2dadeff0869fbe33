"""Column expressions for sums, unit rates and SKU sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86_400


def net_sum(amount: Column | str) -> Column:
    """Sum decimal amounts without floating-point drift. Return null if there are no values.

    In floating point, two instalments and their reversal leave a rounding error such as 1e-16, and
    dividing by it would turn a reversed charge into an arbitrary rate. Each amount is therefore
    split into integer multiples of 1e-6 and 1e-12, which sum exactly and much faster than Spark's
    high-precision decimals. For amounts with over twelve decimals, the remainder is summed as is.
    """
    value = F.col(amount) if isinstance(amount, str) else amount
    micros = F.rint(value * 1e6)
    fits_scale = F.rint(value * 1e12) / 1e12 == value
    remainder = value - micros / 1e6
    picos = F.when(fits_scale, F.rint(remainder * 1e12)).otherwise(0.0)
    float_remainder = F.when(fits_scale, 0.0).otherwise(remainder)
    return (F.sum(micros) + F.sum(picos) / 1e6) / 1e6 + F.sum(float_remainder)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return F.coalesce(amount, F.lit(0.0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. The result is null if there are no values."""
    return [F.sum(column).alias(column) for column in columns]


def totals(*columns: str) -> list[Column]:
    """Apply `net_sum` to each column, keeping its name. The result is 0 if there are no values."""
    return [zero_if_null(net_sum(column)).alias(column) for column in columns]


def round_rate(rate: Column) -> Column:
    """Round a unit rate to four decimal places, with ties rounded away from zero.

    Rounding to ten places first restores a price like 0.16305 that division left just below
    the midpoint. Spark rounds via a decimal string, which is slow, so rates that are not close to
    a tie are rounded arithmetically instead, with the same result.
    """
    scaled = rate * 10_000
    use_fast_path = (F.abs(scaled) < 1e12) & (F.abs(scaled - F.rint(scaled)) < 0.49)
    return F.when(use_fast_path, F.floor(scaled + 0.5) / 10_000).otherwise(
        F.round(F.round(rate, 10), 4)
    )


def compute_units(sku: Column | str) -> Column:
    """Extract the compute units from a SKU such as `U64`. Return null for trial and other SKUs."""
    units = F.regexp_extract(sku, r"\AU([0-9]{1,9})\z", 1).try_cast("bigint")
    return F.when(units > 0, units)
