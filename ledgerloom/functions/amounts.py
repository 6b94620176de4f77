"""Overflow-safe satoshi sums. A transaction total fits in a bigint; chain-wide totals may not."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

AMOUNT_DECIMAL_TYPE = "decimal(38,0)"


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount to a decimal type wide enough to avoid overflow on any real chain."""
    return (col(amount) if isinstance(amount, str) else amount).cast(
        AMOUNT_DECIMAL_TYPE
    )


def decimal_sum(amount: Column | str) -> Column:
    """Sum amounts as decimals to avoid overflow, returning 0 if there are no values."""
    return coalesce(F.sum(to_decimal(amount)), to_decimal(lit(0)))
