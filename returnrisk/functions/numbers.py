"""Safe arithmetic that behaves the same with and without ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def present(value: ColumnOrName) -> Column:
    """Cast to double and replace NaN with null, since Spark orders NaN above every number."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    return F.when(as_column(divisor) > 0, F.try_divide(dividend, divisor))


def ratio_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, avoiding the precision loss of casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))
