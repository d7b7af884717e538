"""Monetary sums that do not depend on how the rows are partitioned."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(amount: Column | str) -> Column:
    """Sum amounts stored as doubles, returning null if there are none.

    Four decimal places are summed exactly. Any remainder outside the decimal's range or scale is summed in
    floating point, which avoids both truncation and overflow.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    decimal_amount = F.coalesce(amount.try_cast("decimal(18,4)"), F.lit(0))
    return F.sum(decimal_amount).cast("double") + F.sum(
        amount - decimal_amount.cast("double")
    )


def money_sum_or_zero(amount: Column | str) -> Column:
    """Like ``money_sum``, but return 0 if there are no amounts."""
    return F.coalesce(money_sum(amount), F.lit(0.0))


def to_cents(amount: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null becomes 0."""
    return F.coalesce(F.round(F.col(amount) * 100).cast("long"), F.lit(0))
