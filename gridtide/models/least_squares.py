"""Least-squares fitting and diagnostics from a single group's moments. The target, if any, is the last column."""

import math
from typing import NamedTuple

import numpy as np

from gridtide.functions.statistics import MIN_P_VALUE
from gridtide.models.moments import Moments

# Rounding-error tolerances for, respectively: a standard deviation relative to its mean, an eigenvalue of a
# correlation matrix, and a component of a unit vector in that matrix's null space.
SPREAD_TOLERANCE = 1e-11
EIGENVALUE_TOLERANCE = 1e-12
DIRECTION_TOLERANCE = 1e-7


class Fit(NamedTuple):
    intercept: float
    coefficients: np.ndarray

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return self.intercept + inputs @ self.coefficients


class OlsResult(NamedTuple):
    """An OLS fit with classical standard errors. The intercept's standard error comes first."""

    fit: Fit
    std_errors: np.ndarray
    dof: int
    adj_r2: float


class _EigenDecomposition:
    """Eigendecomposition of the columns' correlation matrix, split into its range and null space.

    Rank is determined on this matrix because all its columns have the same scale. Constant columns are zeroed out.
    """

    def __init__(self, moments: Moments, penalty: float | np.ndarray = 0.0):
        std = np.sqrt(np.diag(moments.scatter) / moments.n)
        self.varies = std > SPREAD_TOLERANCE * (1 + np.abs(moments.mean))
        self.scale = np.where(self.varies, std, 1.0)
        weights = self.varies / self.scale
        # Overflow in the sums of squares must only invalidate this group's results, not fail the job.
        correlation = np.nan_to_num(
            moments.scatter / moments.n * np.outer(weights, weights)
        )
        values, vectors = np.linalg.eigh(correlation + np.diag(penalty * self.varies))
        nonzero = values > EIGENVALUE_TOLERANCE
        self.values = values[nonzero]
        self.vectors = vectors[:, nonzero]
        self.null_space = vectors[:, ~nonzero]

    def inverse(self) -> np.ndarray:
        """Return a generalized inverse of the covariance matrix."""
        return (
            (self.vectors / self.values)
            @ self.vectors.T
            / np.outer(self.scale, self.scale)
        )


def is_full_rank(moments: Moments) -> bool:
    """Return whether the columns and a constant term are linearly independent."""
    return (
        moments.n > len(moments.mean)
        and not _EigenDecomposition(moments).null_space.size
    )


def fit(moments: Moments, penalty: float | np.ndarray = 0.0) -> Fit:
    """Fit least squares with an unpenalized intercept, using the minimum-norm solution if rank-deficient.

    `penalty` adds a ridge term on the standardized coefficients, given as a scalar or one value per input.
    """
    inputs = moments.without(-1)
    eigen = _EigenDecomposition(inputs, penalty)
    coefficients = eigen.inverse() @ (
        moments.scatter[:-1, -1] / moments.n * eigen.varies
    )
    null_basis, _ = np.linalg.qr(eigen.null_space / eigen.scale[:, None])
    coefficients = np.where(
        eigen.varies, coefficients - null_basis @ (null_basis.T @ coefficients), 0.0
    )
    return Fit(float(moments.mean[-1] - inputs.mean @ coefficients), coefficients)


def fit_ols(moments: Moments) -> OlsResult:
    """Fit ordinary least squares. The columns must satisfy `is_full_rank`."""
    inputs = moments.without(-1)
    fitted = fit(moments)
    total_ss = moments.scatter[-1, -1]
    dof = moments.n - len(inputs.mean) - 1
    residual_var = (total_ss - fitted.coefficients @ moments.scatter[:-1, -1]) / dof
    inverse = _EigenDecomposition(inputs).inverse()
    unscaled_var = (
        np.r_[1 + inputs.mean @ inverse @ inputs.mean, np.diag(inverse)] / moments.n
    )
    return OlsResult(
        fitted,
        np.sqrt(residual_var * unscaled_var),
        dof,
        1 - residual_var * (moments.n - 1) / total_ss,
    )


def variance_inflation(inputs: Moments) -> np.ndarray:
    """Return the variance inflation factor of the constant, then of each input; infinite if perfectly collinear."""
    eigen = _EigenDecomposition(inputs)
    inverse = eigen.inverse()
    factors = np.r_[
        1 + inputs.mean @ inverse @ inputs.mean, np.diag(inverse) * eigen.scale**2
    ]
    # The constant is collinear if some linear combination of inputs has zero variance and a nonzero mean.
    scaled_mean = inputs.mean / eigen.scale
    directions = np.vstack(
        [scaled_mean / (1 + np.linalg.norm(scaled_mean)), np.eye(len(scaled_mean))]
    )
    is_collinear = (
        np.linalg.norm(directions @ eigen.null_space, axis=1) > DIRECTION_TOLERANCE
    )
    return np.where(is_collinear, np.inf, factors)


def condition_number(inputs: Moments) -> float:
    """Return the 2-norm condition number of the unscaled design matrix with a constant; infinite if singular."""
    eigen = _EigenDecomposition(inputs)
    if eigen.null_space.size:
        return math.inf
    # Build a square matrix with the design's Gram matrix, and hence its singular values, up to a scale factor.
    gram_root = np.zeros((len(inputs.mean) + 1,) * 2)
    gram_root[0] = np.r_[1, inputs.mean]
    gram_root[1:, 1:] = (eigen.vectors * np.sqrt(eigen.values)).T * eigen.scale
    return float(np.linalg.cond(gram_root))


def t_probability(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value, for task code that can't use the `t_p_value` column expression."""
    if math.isnan(t):
        return math.nan
    odds = t * t / dof
    if odds == 0 or math.isinf(odds):
        return float(odds == 0)
    a, b, x = dof / 2, 0.5, 1 / (1 + odds)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(b * math.log(odds) - (a + b) * math.log1p(odds) - log_beta)
    if x > (a + 1) / (a + b + 2):
        return 1 - prefactor / (b * _beta_continued_fraction(b, a, odds * x))
    p = prefactor / (a * _beta_continued_fraction(a, b, x))
    return p if p >= MIN_P_VALUE else 0.0


def _beta_continued_fraction(a: float, b: float, x: float, depth: int = 50) -> float:
    """Evaluate the incomplete beta function's continued fraction (NIST DLMF 8.17.22) by backward recurrence.

    When one parameter is 1/2, as it is here, the default depth reaches full precision for any value of the other.
    """
    value = 1.0
    for m in range(depth, -1, -1):
        value = 1 + (m + 1) * (b - m - 1) * x / (
            (a + 2 * m + 1) * (a + 2 * m + 2) * value
        )
        value = 1 - (a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1) * value)
    return value
