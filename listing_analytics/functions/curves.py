"""Places on a space-filling curve, which keeps near places mostly near each other."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def curve_position(shares: list[Column], bits: int) -> Column:
    """Place on the curve of a point whose coordinates are ``shares`` of the whole, from 0 to 1.

    Each share becomes a number of ``bits`` bits, and the bits of all are taken in turn.
    """
    last = (1 << bits) - 1
    numbers = [F.greatest(F.lit(0), F.least(F.floor(share * (1 << bits)), F.lit(last))).cast("long") for share in shares]
    position = F.lit(0).cast("long")
    for bit in range(bits):
        for i, number in enumerate(numbers):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1).cast("long"))
            position = position.bitwiseOR(F.shiftleft(one, bit * len(numbers) + i))
    return position
