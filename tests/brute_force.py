"""Brute-force reference implementations of the statistics and models, on row-level data in pandas and NumPy."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

KEYS = ["area_id", "series"]
NUMERIC_INPUTS = ["forecast", "lag_48", "lag_96", "roll7d_same_time", "is_weekend"]
STATISTICS = (
    "spearman_rho spearman_p ols_coef ols_pvalue adj_r2_base adj_r2_ext delta_adj_r2 vif_candidate vif_max "
    "cond_number mae_base mae_ext delta_mae rmse_base rmse_ext delta_rmse"
).split()


def iter_series(df: pd.DataFrame) -> Iterator[tuple[dict, pd.DataFrame]]:
    for key, rows in df.sort_values("start_time").groupby(KEYS):
        yield dict(zip(KEYS, key)), rows


def two_sided(t: float, dof: float) -> float:
    """Compute the two-sided Student-t p-value by Simpson's rule, after substituting t = sqrt(dof) * tan(u)."""
    if not math.isfinite(t):
        return math.nan if math.isnan(t) else 0.0
    u, step = np.linspace(
        math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 100_001, retstep=True
    )
    integrand = np.cos(u) ** (dof - 1)
    integral = (
        step
        / 3
        * (
            integrand[0]
            + integrand[-1]
            + 4 * integrand[1:-1:2].sum()
            + 2 * integrand[2:-1:2].sum()
        )
    )
    p = (
        2
        * integral
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return p if p >= 1e-300 else 0.0


def correlation_p(rho: float, n: int) -> float:
    if math.isnan(rho):
        return math.nan
    return (
        0.0
        if abs(rho) > 1 - 1e-15
        else two_sided(rho * math.sqrt((n - 2) / (1 - rho**2)), n - 2)
    )


def compute_error_metrics(actual, predicted, suffix: str = "") -> dict[str, float]:
    errors = np.asarray(actual) - np.asarray(predicted)
    return {
        f"mae{suffix}": np.abs(errors).mean(),
        f"rmse{suffix}": math.sqrt((errors**2).mean()),
    }


def split(rows: pd.DataFrame, min_train: int = 0) -> tuple[pd.DataFrame, pd.DataFrame]:
    split_index = max(min_train, len(rows) * 4 // 5)
    return rows.iloc[:split_index], rows.iloc[split_index:]


def predict_least_norm(
    x: np.ndarray, y: np.ndarray, x_new: np.ndarray, penalty: float = 0.0
) -> np.ndarray:
    x_mean = x.mean(axis=0)
    non_constant = np.ptp(x, axis=0) > 1e-9
    x_augmented = np.vstack(
        [
            (x - x_mean) * non_constant,
            math.sqrt(penalty * len(x)) * np.diag(x.std(axis=0) * non_constant),
        ]
    )
    weights = np.linalg.lstsq(
        x_augmented, np.r_[y - y.mean(), np.zeros(x.shape[1])], rcond=1e-12
    )[0]
    return (x_new - x_mean) @ weights + y.mean()


def predict_correction(
    train: pd.DataFrame, scoring_rows: pd.DataFrame, penalty: float = 0.0
) -> np.ndarray:
    def build_design_matrix(rows: pd.DataFrame) -> np.ndarray:
        hour_dummies = [
            rows.start_time.dt.hour == hour
            for hour in train.start_time.dt.hour.unique()
        ]
        dow_dummies = [rows.dow == day for day in train.dow.unique()]
        return np.column_stack(
            [rows[NUMERIC_INPUTS], *hour_dummies, *dow_dummies]
        ).astype(float)

    return predict_least_norm(
        build_design_matrix(train),
        train.actual.to_numpy(),
        build_design_matrix(scoring_rows),
        penalty,
    )


def usable(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.dropna(subset=["actual", *NUMERIC_INPUTS])


def iter_train_valid_sets(
    features_df: pd.DataFrame,
) -> Iterator[tuple[dict, pd.DataFrame, pd.DataFrame]]:
    for key, rows in iter_series(features_df):
        yield key, *map(usable, split(rows))


def holdout_predictions(features_df: pd.DataFrame) -> pd.DataFrame:
    """Return usable validation rows with regression and baseline predictions, skipping series with no training rows."""
    scored = [
        valid.assign(
            pred_linreg=predict_correction(train, valid),
            pred_baseline=valid.lag_48,
            n_train=len(train),
        )
        for _, train, valid in iter_train_valid_sets(features_df)
        if len(train)
    ]
    return pd.concat(
        scored
        or [features_df.head(0).assign(pred_linreg=0.0, pred_baseline=0.0, n_train=0)]
    )


def add_intercept(rows: pd.DataFrame, columns: Sequence[str]) -> np.ndarray:
    return np.column_stack([np.ones(len(rows)), rows[list(columns)]]).astype(float)


def normalize_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=0), 1e-3)


def rank(matrix: np.ndarray) -> int:
    return np.linalg.matrix_rank(normalize_columns(matrix), tol=1e-10)


def is_full_rank(train: pd.DataFrame, columns: Sequence[str]) -> bool:
    return len(train) > 0 and rank(add_intercept(train, columns)) == len(columns) + 1


def fit_ols(train: pd.DataFrame, columns: Sequence[str]) -> dict:
    x = add_intercept(train, columns)
    y = train.actual.to_numpy()
    pseudoinverse = (
        np.linalg.pinv(normalize_columns(x)) / np.linalg.norm(x, axis=0)[:, None]
    )
    coef = pseudoinverse @ y
    dof = len(y) - x.shape[1]
    residual_variance = ((y - x @ coef) ** 2).sum() / dof
    std_err = np.sqrt(residual_variance * (pseudoinverse**2).sum(axis=1))
    return {
        "coef": coef,
        "std_err": std_err,
        "dof": dof,
        "adj_r2": 1 - residual_variance / y.var(ddof=1),
    }


def compute_vif(train: pd.DataFrame, columns: Sequence[str]) -> list[float]:
    """Compute variance inflation factors by regressing each column on the others; NaN if perfectly collinear."""
    x = normalize_columns(add_intercept(train, columns))
    vifs = []
    for index, target in enumerate(x.T):
        predictors = np.delete(x, index, axis=1)
        residual = (
            target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-11)[0]
        )
        ss_total = ((target - (target.mean() if index else 0)) ** 2).sum()
        vifs.append(
            ss_total / (residual**2).sum() if rank(predictors) < rank(x) else math.nan
        )
    return vifs


def evaluate_candidate(
    rows: pd.DataFrame, base_features: list[str], candidate: str
) -> dict:
    extended_features = [*base_features, candidate]
    rows = rows.dropna(subset=[*extended_features, "actual"])
    train, valid = split(rows, min_train=1)
    if not is_full_rank(train, [*extended_features, "actual"]):
        return {**dict.fromkeys(STATISTICS, math.nan), "recommend": "DROP"}

    stats = {
        "spearman_rho": rows[candidate]
        .round(6)
        .rank()
        .corr(rows.actual.round(6).rank())
    }
    stats["spearman_p"] = correlation_p(stats["spearman_rho"], len(rows))
    for name, columns in (("base", base_features), ("ext", extended_features)):
        model = fit_ols(train, columns)
        stats[f"adj_r2_{name}"] = model["adj_r2"]
        stats |= compute_error_metrics(
            valid.actual, add_intercept(valid, columns) @ model["coef"], f"_{name}"
        )
    stats |= {
        f"delta_{name}": stats[f"{name}_ext"] - stats[f"{name}_base"]
        for name in ("adj_r2", "mae", "rmse")
    }
    vifs = compute_vif(train, extended_features)
    stats |= {
        "ols_coef": model["coef"][-1],
        "ols_pvalue": two_sided(model["coef"][-1] / model["std_err"][-1], model["dof"]),
        "vif_candidate": vifs[-1],
        "vif_max": max(vifs),
        "cond_number": np.linalg.cond(add_intercept(train, extended_features)),
    }
    return stats | {"recommend": get_recommendation(stats)}


def get_recommendation(stats: dict) -> str:
    significant = stats["ols_pvalue"] < 0.05
    if min(stats["delta_mae"], stats["delta_rmse"]) >= 0:
        better_fit = significant and stats["delta_adj_r2"] > 0
        return (
            "BORDERLINE (statistically significant, but no error gain)"
            if better_fit
            else "DROP"
        )
    correlated = abs(stats["spearman_rho"]) >= 0.2 and stats["spearman_p"] < 0.05
    if stats["vif_candidate"] >= 10 or not (significant or correlated):
        return "DROP"
    return (
        "KEEP"
        if significant and stats["vif_candidate"] < 5
        else "KEEP (watch collinearity)"
    )


def screen_candidates(
    features_df: pd.DataFrame,
    base_features: Sequence[str],
    candidates: Sequence[str],
    greedy: bool,
) -> pd.DataFrame:
    results = []
    for key, rows in iter_series(features_df):
        series_results = []
        for step, candidate in enumerate(candidates, start=1):
            selected_features = [
                *base_features,
                *(
                    row["feature"]
                    for row in series_results
                    if greedy and "KEEP" in row["recommend"]
                ),
            ]
            labels = {
                "step": step,
                "base_features": ",".join(selected_features),
                "feature": candidate,
            }
            series_results.append(
                key | labels | evaluate_candidate(rows, selected_features, candidate)
            )
        results += series_results
    return pd.DataFrame(results)
