"""Column expressions of the smoothed trigram score.

The score blends the trigram, bigram and unigram maximum-likelihood ratios with
count-dependent weights, the second-order smoothing of Thede and Harper (ACL 1999):

    k(x) = (ln(x+1) + 1) / (ln(x+1) + 2)
    P    = k(n3)*n3/c2 + (1-k(n3))*k(n2)*n2/c1 + (1-k(n3))*(1-k(n2))*n1/c0

A ratio whose denominator is zero counts as 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smoothing_weight(count: Column | str) -> Column:
    """k(x) = (ln(x+1)+1)/(ln(x+1)+2): 0.5 at x=0, rising towards 1."""
    log = F.log(_col(count) + F.lit(1))
    return (log + F.lit(1)) / (log + F.lit(2))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(_col(numerator), _col(denominator)), F.lit(0.0))


def interpolated_probability(
    n3: Column | str = "n3",
    c2: Column | str = "c2",
    n2: Column | str = "n2",
    c1: Column | str = "c1",
    n1: Column | str = "n1",
    c0: Column | str = "c0",
) -> Column:
    """The smoothed probability of the last word given the first two."""
    k3 = smoothing_weight(n3)
    k2 = smoothing_weight(n2)
    one = F.lit(1)
    return (
        k3 * safe_ratio(n3, c2)
        + (one - k3) * k2 * safe_ratio(n2, c1)
        + (one - k3) * (one - k2) * safe_ratio(n1, c0)
    )
