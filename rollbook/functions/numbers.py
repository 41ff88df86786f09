"""Integer parsing and exact percentage arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_integer_text(text: Column | str) -> Column:
    """Check that the text is ASCII digits with an optional sign and surrounding spaces."""
    return F.rlike(text, F.lit(r"\A *[+-]?[0-9]+ *\z"))


def parse_integer(text: Column | str, min_value: int, max_value: int) -> Column:
    """Parse an integer, returning null if it is malformed or outside ``min_value..max_value``."""
    number = F.trim(text).try_cast("bigint")
    return F.when(is_integer_text(text) & number.between(min_value, max_value), number)


def increase_by_percent(number: Column, percent: Decimal | int | str) -> Column:
    """Add a percentage, rounded up. Uses decimals, as floats would round 7% of 100 up to 8."""
    return (number + F.ceil(number * F.lit(Decimal(percent) / 100))).cast("int")
