"""Numeric parsing for spreadsheet cells, which are read as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters allowed in a decimal number. A plain cast would also accept '7d', '0x1p3', 'NaN' and tabs.
NUMBER_CHARACTERS = "0123456789.+-eE "


def parse_number(cell: Column) -> Column:
    """Parse ``cell`` as a finite decimal number, returning null if invalid.

    The sign, decimal point, exponent and surrounding spaces are optional.
    """
    number = F.when(F.btrim(cell, F.lit(NUMBER_CHARACTERS)) == "", cell).try_cast(
        "double"
    )
    # Modulo infinity preserves finite values and turns an overflow into NaN, without parsing the cell twice.
    return F.nanvl(number % math.inf, F.lit(None))


def truncate_to_int(number: Column) -> Column:
    """Truncate ``number`` to a signed 32-bit integer, returning null on overflow."""
    return number.try_cast("int")
