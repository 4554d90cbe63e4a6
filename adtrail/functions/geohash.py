"""Geohash cells as a column expression, with no Python in the hot path.

A point's cell at precision 8 is 40 bits: 20 longitude bits and 20 latitude
bits, interleaved starting with longitude, then written five bits per character
in the geohash alphabet. Each bit halves an interval, and a value equal to the
midpoint goes to the upper half, so the 20-bit index of a coordinate is the
number of whole cell widths between the interval's lower end and the value.

The index is first estimated with floating-point arithmetic and then corrected
against the exact cell boundaries: every boundary ``lo + k * width`` with
``k < 2^20`` is a dyadic number that a double holds exactly, so the comparison
gives the same bit pattern as repeated bisection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 32-character geohash alphabet (digits and lower-case letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_BITS = 20
_CELLS = 1 << _BITS


def _cell_index(value: Column, lo: float, hi: float) -> Column:
    """Exact 20-bit bisection index of ``value`` in ``[lo, hi]``; ``hi`` maps to the last cell."""
    width = (hi - lo) / _CELLS
    estimate = F.floor((value - F.lit(lo)) / F.lit(width)).cast("long")
    estimate = F.least(F.greatest(estimate, F.lit(0)), F.lit(_CELLS - 1))

    def bound(k: Column) -> Column:
        return F.lit(lo) + k.cast("double") * F.lit(width)

    corrected = (
        F.when(value < bound(estimate), estimate - 1)
        .when((estimate < _CELLS - 1) & (value >= bound(estimate + 1)), estimate + 1)
        .otherwise(estimate)
    )
    return F.least(F.greatest(corrected, F.lit(0)), F.lit(_CELLS - 1))


def _spread_bits(v: Column) -> Column:
    """Move bit i of a 20-bit value to bit 2i (the classic bit-interleave masks)."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v.bitwiseOR(F.shiftleft(v, shift))).bitwiseAND(F.lit(mask))
    return v


def with_geohash8(df: DataFrame, long: str, lat: str, out: str = "geohash") -> DataFrame:
    """``df`` plus ``out``: the 8-character geohash of the double columns ``long`` and ``lat``.

    The cell indices, the interleaved code and the characters are computed in
    successive projections. Each step reads the previous one's result as a
    column, so the optimizer keeps them as separate projections instead of
    inlining the (expensive) index expression into every bit operation.
    """
    x, y, code = f"__{out}_x", f"__{out}_y", f"__{out}_code"
    staged = (df.withColumn(x, _cell_index(F.col(long), -180.0, 180.0))
              .withColumn(y, _cell_index(F.col(lat), -90.0, 90.0))
              .withColumn(code, F.shiftleft(_spread_bits(F.col(x)), 1).bitwiseOR(_spread_bits(F.col(y)))))
    alphabet = F.lit(GEOHASH_ALPHABET)
    chars = [
        alphabet.substr(F.shiftright(F.col(code), 35 - 5 * i).bitwiseAND(F.lit(31)).cast("int") + 1, F.lit(1))
        for i in range(8)
    ]
    return staged.withColumn(out, F.concat(*chars)).drop(x, y, code)
