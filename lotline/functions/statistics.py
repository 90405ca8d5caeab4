"""Column expressions for distribution functions that Spark does not provide."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def chi_square_tail(statistic: Column, degrees_of_freedom: int) -> Column:
    """Return the upper-tail probability (p-value) of a chi-square ``statistic``.

    Computes the regularized upper incomplete gamma function. The series expansion converges quickly below the mean.
    The continued fraction converges quickly above it and stays accurate for very small probabilities.
    """
    shape = degrees_of_freedom / 2
    indices_desc = F.sequence(
        F.lit(200 + 10 * math.isqrt(degrees_of_freedom)), F.lit(1)
    )

    def compute_upper_gamma(x: Column) -> Column:
        def add_fraction_term(acc: Column, n: Column) -> Column:
            return n * (n - shape) / (x + 2 * n + 1 - shape - acc)

        prefactor = F.exp(shape * F.log(x) - x - math.lgamma(shape))
        series = F.aggregate(
            indices_desc, F.lit(1.0), lambda acc, n: 1 + acc * x / (shape + n)
        )
        continued_fraction = F.aggregate(indices_desc, F.lit(0.0), add_fraction_term)
        p_above_mean = prefactor / (x + 1 - shape - continued_fraction)
        return (
            F.when(x <= 0, 1.0)
            .when(x < shape + 1, 1 - prefactor * series / shape)
            .otherwise(p_above_mean)
        )

    return F.transform(F.array(statistic / 2), compute_upper_gamma)[0]
