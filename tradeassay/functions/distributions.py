"""Leading digits and chi-square tail probabilities as native expressions that support codegen."""

import math
from collections.abc import Sequence
from functools import cache

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, floor, lit, log10

# Expected probability of each leading digit under Benford's law.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}

_ERFC_PIVOT = 3.0
_ERFC_UNDERFLOW = 26.0


def leading_digit(amount: Column) -> Column:
    """Return the first significant digit after rounding to 11 digits; null unless amount > 0."""
    magnitude = log10(amount)
    mantissa = F.pow(10.0, magnitude - floor(magnitude))
    digit = (mantissa + 5e-11).cast("int")
    return (digit - 1) % 9 + 1


def chi2_tail_even(statistic: Column, degrees: int) -> Column:
    """Compute the chi-square survival function for even degrees of freedom as a finite sum."""
    if degrees < 2 or degrees % 2:
        raise ValueError(f"degrees must be even and positive, not {degrees}")
    half_stat = statistic / 2
    return exp(-half_stat) * _evaluate_polynomial(
        half_stat, [1 / math.factorial(k) for k in range(degrees // 2)]
    )


def chi_tail_3d(distance: Column) -> Column:
    """Return the probability that the norm of a 3D standard normal vector exceeds ``distance``.

    This is the chi-square survival function of the squared distance with 3 degrees of freedom,
    accurate to about 1e-14.
    """
    z = distance * math.sqrt(0.5)
    scaled_erfc = _evaluate_polynomial(
        (z - _ERFC_PIVOT) / (z + _ERFC_PIVOT), _scaled_erfc_coefficients()
    )
    return exp(-z * z) * (scaled_erfc + z * (2 / math.sqrt(math.pi)))


@cache
def _scaled_erfc_coefficients() -> list[float]:
    """Fit a polynomial in ``(z - 3) / (z + 3)`` to ``exp(z^2) * erfc(z)``; Spark lacks ``erfc``."""

    def scaled_erfc(points):
        z_values = _ERFC_PIVOT * (1 + points) / (1 - points)
        return [math.erfc(z) * math.exp(z * z) for z in z_values]

    upper_bound = (_ERFC_UNDERFLOW - _ERFC_PIVOT) / (_ERFC_UNDERFLOW + _ERFC_PIVOT)
    series = Chebyshev.interpolate(scaled_erfc, 20, domain=[-1, upper_bound])
    return series.convert(kind=Polynomial).coef.tolist()


def _evaluate_polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    """Apply Horner's method, treating null as 0 to avoid per-term null checks in generated code."""
    x = coalesce(x, lit(0.0))
    value = lit(coefficients[-1])
    for coefficient in reversed(coefficients[:-1]):
        value = value * x + coefficient
    return value
