"""Aggregate expressions for dispersion and error metrics, and p-values for test statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit, sqrt, try_reflect, var_samp, when

from gridtide.functions.numeric import ColumnOrName, as_column

SIGNIFICANCE = 0.05
HIGH_SIGNIFICANCE = 0.001
MIN_P_VALUE = 1e-300


def sample_variance(value: ColumnOrName) -> Column:
    """Return the sample variance, or null for fewer than two values.

    Constant input is forced to exactly 0, since merging partial aggregates introduces floating-point error.
    """
    return var_samp(value) * (F.min(value) != F.max(value)).cast("double")


def sample_std(value: ColumnOrName) -> Column:
    return sqrt(sample_variance(value))


def error_metrics(error: Column, suffix: str = "") -> list[Column]:
    """Return the mean absolute error and root mean squared error, aliased `mae<suffix>` and `rmse<suffix>`."""
    return [
        avg(F.abs(error)).alias(f"mae{suffix}"),
        sqrt(avg(error * error)).alias(f"rmse{suffix}"),
    ]


def t_p_value(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-tailed Student's t p-value. Uses JVM reflection, so it is intended for aggregated rows."""
    t, dof = as_column(t), as_column(dof)
    return _two_tailed_p_value(dof / (dof + t * t), dof)


def correlation_p_value(rho: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-tailed p-value of `rho` over `n` pairs, under the null hypothesis of no correlation."""
    rho = as_column(rho)
    return _two_tailed_p_value((1.0 - rho) * (1.0 + rho), as_column(n) - 2.0)


def _two_tailed_p_value(unexplained_variance_ratio: Column, dof: Column) -> Column:
    """Compute the two-tailed t p-value via the regularised incomplete beta function in Spark's bundled Commons Math."""
    beta = try_reflect(
        lit("org.apache.commons.math3.special.Beta"),
        lit("regularizedBeta"),
        unexplained_variance_ratio,
        dof / 2.0,
        lit(0.5),
    ).cast("double")
    return when(
        unexplained_variance_ratio.isNotNull(),
        when(beta < MIN_P_VALUE, 0.0).otherwise(beta),
    )
