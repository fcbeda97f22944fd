"""In-memory reference implementations used to verify the distributed model jobs."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.compare import run_sql

NUMERIC_FEATURES = ("pclass", "age", "sibsp", "parch", "fare")


def table(data_dir: str, source: str) -> pd.DataFrame:
    """Load an input table or any other DuckDB table expression into pandas."""
    return run_sql(data_dir, f"SELECT * FROM {source}").to_pandas()


def read_usable_rows(data_dir: str, source: str = "passengers") -> pd.DataFrame:
    """Read the complete, finite and labelled rows of a table with the passenger schema."""
    return table(
        data_dir,
        f"""{source} WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL
            AND survived IN (0, 1) AND isfinite(age) AND isfinite(fare)""",
    )


@dataclass
class DenseFit:
    """A logistic regression model fitted on a dense design matrix."""

    numeric: tuple
    categories: dict
    coefficients: pd.Series = None
    covariance: np.ndarray = None

    def matrix(self, df: pd.DataFrame) -> pd.DataFrame:
        columns = {"intercept": np.ones(len(df))}
        for name, values in self.categories.items():
            columns |= {f"{name}={v}": (df[name] == v).to_numpy() for v in values[:-1]}
        columns |= {name: df[name].to_numpy() for name in self.numeric}
        return pd.DataFrame(columns).astype(float)

    def margin(self, df: pd.DataFrame) -> np.ndarray:
        """Return the log-odds for each row, or NaN if the row cannot be scored."""
        x = self.matrix(df).to_numpy()
        scorable = np.isfinite(x).all(axis=1)
        for name, values in self.categories.items():
            scorable &= df[name].isin(values).to_numpy()
        return np.where(scorable[:, None], x, np.nan) @ self.coefficients.to_numpy()

    def probability(self, df: pd.DataFrame) -> np.ndarray:
        return (1 + np.tanh(self.margin(df) / 2)) / 2

    def log_loss(self, df: pd.DataFrame) -> float:
        wrong_class_logit = (1 - 2 * df.survived.to_numpy()) * self.margin(df)
        return np.logaddexp(0, wrong_class_logit[~np.isnan(wrong_class_logit)]).mean()

    def confusion(self, df: pd.DataFrame) -> tuple[int, int, int, int]:
        margin = self.margin(df)
        survived = df.survived.to_numpy() == 1
        pred_pos, pred_neg = margin > 0, margin <= 0
        masks = (
            pred_pos & survived,
            pred_pos & ~survived,
            pred_neg & ~survived,
            pred_neg & survived,
        )
        return tuple(int(mask.sum()) for mask in masks)


def fit_dense_model(
    df: pd.DataFrame,
    numeric=NUMERIC_FEATURES,
    categorical=("sex",),
    penalty=0.0,
    n_steps=60,
    damping=0.5,
) -> DenseFit:
    """Fit a logistic regression with damped Newton steps on the full design matrix."""
    categories = {
        name: [
            value
            for _, value in sorted((-n, v) for v, n in df[name].value_counts().items())
        ]
        for name in categorical
    }
    model = DenseFit(tuple(numeric), categories)
    matrix = model.matrix(df)
    x, y = matrix.to_numpy(), df.survived.to_numpy()
    ridge = np.diag(len(x) * penalty * x.var(axis=0, ddof=1))
    beta = np.zeros(x.shape[1])
    for _ in range(n_steps):
        p = (1 + np.tanh(x @ beta / 2)) / 2
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + ridge
        model.covariance = np.linalg.pinv(hessian, rcond=1e-14, hermitian=True)
        beta += damping * model.covariance @ (x.T @ (y - p) - ridge @ beta)
    model.coefficients = pd.Series(beta, matrix.columns)
    return model


def balanced_accuracy(tp: int, fp: int, tn: int, fn: int) -> float:
    return (tp / (tp + fn) + tn / (tn + fp)) / 2


def rank_auc(labels, scores) -> float:
    """Return ROC AUC: the fraction of (positive, negative) pairs ranked correctly.

    Ties count as half.
    """
    is_positive = np.asarray(labels) == 1
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    rank_sum = pd.Series(np.asarray(scores)).rank()[is_positive].sum()
    return (rank_sum - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
