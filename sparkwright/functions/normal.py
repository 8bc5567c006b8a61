"""Logarithm of the standard normal tail, and the quantile function, as plain column expressions.

Spark has no erf or inverse normal CDF built in. The tail comes from a power series near the centre and a continued
fraction further out, the quantile from the rational approximations of Wichura's algorithm AS 241.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Deviations from which the tail comes from the continued fraction, and the terms that then suffice for either form.
FAR, SERIES_TERMS, FRACTION_TERMS = 3.0, 40, 50

#: Coefficients of AS 241, highest power first: numerator and denominator for the centre, the tails and the far tails.
CENTRE = (
    (2509.0809287301226727, 33430.575583588128105, 67265.770927008700853, 45921.953931549871457,
     13731.693765509461125, 1971.5909503065514427, 133.14166789178437745, 3.3871328727963666080),
    (5226.4952788528545610, 28729.085735721942674, 39307.895800092710610, 21213.794301586595867,
     5394.1960214247511077, 687.18700749205790830, 42.313330701600911252, 1.0),
)
TAIL = (
    (7.7454501427834140764e-4, 0.0227238449892691845833, 0.241780725177450611770, 1.27045825245236838258,
     3.64784832476320460504, 5.76949722146069140550, 4.63033784615654529590, 1.42343711074968357734),
    (1.05075007164441684324e-9, 5.475938084995344946e-4, 0.0151986665636164571966, 0.148103976427480074590,
     0.689767334985100004550, 1.67638483018380384940, 2.05319162663775882187, 1.0),
)
FAR_TAIL = (
    (2.01033439929228813265e-7, 2.71155556874348757815e-5, 0.00124266094738807843860, 0.0265321895265761230930,
     0.296560571828504891230, 1.78482653991729133580, 5.46378491116411436990, 6.65790464350110377720),
    (2.04426310338993978564e-15, 1.4215117583164458887e-7, 1.8463183175100546818e-5, 7.868691311456132591e-4,
     0.0148753612908506148525, 0.136929880922735805310, 0.599832206555887937690, 1.0),
)


def _ratio(x: Column, coefficients: Sequence[Sequence[float]]) -> Column:
    above, below = (F.lit(c[0]) for c in coefficients)
    for a, b in zip(*(c[1:] for c in coefficients)):
        above, below = above * x + F.lit(a), below * x + F.lit(b)
    return above / below


def normal_log_sf(z: Column) -> Column:
    """ln(1 - Phi(z)), finite however far out z lies; ln Phi(z) is the value at -z."""
    near, far = F.least(F.abs(z), F.lit(FAR)), F.greatest(F.abs(z), F.lit(FAR))
    series = F.lit(1.0)
    for k in range(SERIES_TERMS, 0, -1):
        series = series * near * near / F.lit(2.0 * k + 1) + F.lit(1.0)
    fraction = far
    for k in range(FRACTION_TERMS, 0, -1):
        fraction = far + F.lit(float(k)) / fraction
    root = math.sqrt(2 * math.pi)
    centre = near * series * F.exp(-near * near / 2) / F.lit(root)
    log_tail = -far * far / 2 - F.log(fraction * F.lit(root))
    return (
        F.when(F.abs(z) <= FAR, F.log(F.lit(0.5) - F.signum(z) * centre))
        .when(z > 0, log_tail)
        .otherwise(F.log1p(-F.exp(log_tail)))
    )


def normal_quantile(p: Column) -> Column:
    """Phi^-1(p) for 0 < p < 1; NULL outside."""
    q = p - F.lit(0.5)
    r = F.sqrt(-F.log(F.least(p, F.lit(1.0) - p)))
    tail = F.when(r <= 5, _ratio(r - F.lit(1.6), TAIL)).otherwise(_ratio(r - F.lit(5.0), FAR_TAIL))
    inside = F.when(F.abs(q) <= 0.425, q * _ratio(F.lit(0.180625) - q * q, CENTRE)).otherwise(F.signum(q) * tail)
    return F.when((p > 0) & (p < 1), inside)
