"""Fixed-point encoding for exact addition and subtraction of floating-point numbers."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import floor

# Range of base-2 exponents that a double can represent.
_MIN_EXPONENT = -1074
_MAX_EXPONENT_EXCLUSIVE = 1024


class FixedPoint:
    """Lossless encoding of positive doubles as a few wide integer digits.

    Sums are computed per digit. Each digit is as wide as possible without a sum of `count` values
    overflowing. Only the digits needed for values within a factor of two of one of `magnitudes` are
    allocated: two to four for monetary amounts, plus as many again for an outlier of any size.
    """

    def __init__(self, magnitudes: Iterable[float], count: int):
        bits = set()
        for _, exponent in map(math.frexp, magnitudes):
            bits.update(
                range(
                    max(exponent - 54, _MIN_EXPONENT),
                    min(exponent + 1, _MAX_EXPONENT_EXCLUSIVE),
                )
            )
        min_bit = min(bits)
        self._digit_bits = 63 - count.bit_length()
        self.units = sorted(
            {2.0 ** (bit - (bit - min_bit) % self._digit_bits) for bit in bits}
        )

    def digits(self, value: Column) -> list[Column]:
        """Encode a value as digits, least significant first."""
        remainders = [
            value % (unit * 2**self._digit_bits) for unit in self.units[:-1]
        ] + [value]
        return [
            floor(remainder / unit) for remainder, unit in zip(remainders, self.units)
        ]

    def value(self, digits: Sequence[Column]) -> Column:
        """Decode digits, or per-digit sums, into a double."""
        return reduce(
            add, [digit * unit for digit, unit in zip(digits, self.units, strict=True)]
        )
