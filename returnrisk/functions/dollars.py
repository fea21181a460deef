"""Sums of absolute amounts, treating null and NaN as 0.

Amounts are summed as decimals, so the result is independent of row order and the difference of two
running totals is exactly 0 when nothing was added in between. No decimal type covers the full
double range, so amounts are bucketed into *bands* of twelve orders of magnitude, each with its own
unit and sum. Realistic prices all fall in band 0, from a tenth of a cent to a billion dollars.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from returnrisk.functions.numbers import present

_DECIMAL = "decimal(26,16)"
_INFINITY = float("inf")
_INFINITE_BAND = 99


def _abs_amount() -> Column:
    return F.coalesce(F.abs(present("amount")), F.lit(0.0))


def amount_band() -> Column:
    """Return the magnitude band of a line's ``amount``; there are fewer than sixty bands."""
    finite_band = F.coalesce(F.floor((F.log10(_abs_amount()) + 3) / 12), F.lit(0))
    return F.when(_abs_amount() == _INFINITY, _INFINITE_BAND).otherwise(finite_band)


def _sqrt_band_unit(band: int) -> float:
    """Return the square root of the band's unit; the outermost units do not fit in a double."""
    return 10.0 ** (6 * band)


def units(band: int) -> Column:
    """Scale a line's amount to the given band's unit, or return null if it is in another band."""
    if band == _INFINITE_BAND:
        return F.when(amount_band() == band, 1)
    scaled = _abs_amount() / _sqrt_band_unit(band) / _sqrt_band_unit(band)
    return F.when(amount_band() == band, scaled).cast(_DECIMAL)


def units_to_dollars(sums_by_band: Mapping[int, Column]) -> Column:
    """Convert per-band sums of ``units`` to a dollar total, as a double."""
    dollars = F.lit(0.0)
    for band, band_sum in sorted(sums_by_band.items()):
        sqrt_unit = _INFINITY if band == _INFINITE_BAND else _sqrt_band_unit(band)
        dollars += F.when(
            band_sum > 0, band_sum.cast("double") * sqrt_unit * sqrt_unit
        ).otherwise(0.0)
    return dollars


def total(condition: Column | None = None) -> Column:
    """Sum the absolute amounts of the lines matching ``condition``.

    Nothing is subtracted, so amounts outside band 0 are summed as doubles.
    """
    condition = F.lit(True) if condition is None else condition
    other_bands_sum = F.sum(
        F.when(condition & (amount_band() != 0), _abs_amount()).otherwise(0.0)
    )
    return units_to_dollars({0: F.sum(F.when(condition, units(0)))}) + other_bands_sum
