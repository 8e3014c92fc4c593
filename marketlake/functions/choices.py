"""Read the source's loosely typed numbers.

A *choice* is a struct with one field for each data type the source has used for a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# A listing's `prices` array holds the local currency first and USD second.
USD_POSITION = 1


def choice_value(choice: Column, choice_type: StructType) -> Column:
    """Return the first non-null field as a double, or null if there is none."""
    return F.coalesce(*[choice[field].cast("double") for field in choice_type.names])


def usd_entry(prices: Column | str = "prices", position: int = USD_POSITION) -> Column:
    """Return the USD entry of a price array, or null if the array is null or too short."""
    return F.get(prices, position)
