"""Order-independent hash digests for groups of rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SALTS = (1, 2, 3)


def group_digest(*columns: str) -> Column:
    """Return a null-safe aggregate digest that matches for groups with the same multiset of rows, in any order.

    Summing 192 hash bits per row reduces a group of any size to a few numbers before the shuffle.
    The hashes are summed in 32-bit halves, leaving room for billions of duplicate rows without overflow.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*columns, *map(F.isnull, columns)]
    hashes = [F.xxhash64(F.lit(salt), *hash_inputs) for salt in _SALTS]
    hash_halves = [
        F.shiftright(F.shiftleft(row_hash, shift), 32)
        for row_hash in hashes
        for shift in (0, 32)
    ]
    return F.concat_ws(":", F.count("*"), *map(F.sum, hash_halves))
