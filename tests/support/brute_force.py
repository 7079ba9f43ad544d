"""Brute-force NumPy reference implementations that share no code with the package."""

import hashlib
from typing import NamedTuple

import numpy as np
import pandas as pd

from exitcast.spec import FEATURES


def bucket(key: int, seed: int = 99) -> int:
    return int(hashlib.md5(f"{seed}:{key}".encode()).hexdigest()[:8], 16) % 10_000


class Examples(NamedTuple):
    """Labelled rows with their features as a matrix."""

    rows: pd.DataFrame

    @property
    def x(self) -> np.ndarray:
        return self.rows[list(FEATURES)].to_numpy(float)

    @property
    def y(self) -> np.ndarray:
        return self.rows.acq_closed.to_numpy(int)

    @property
    def n(self) -> int:
        return len(self.rows)

    def where(self, condition: str) -> "Examples":
        return Examples(self.rows.query(condition))

    @property
    def train(self) -> "Examples":
        return self.where("bucket < 7000")

    @property
    def test(self) -> "Examples":
        return self.where("bucket >= 7000")


def filter_scorable(companies: pd.DataFrame) -> pd.DataFrame:
    return companies[np.isfinite(companies[list(FEATURES)].to_numpy(float)).all(axis=1)]


def build_examples(companies: pd.DataFrame) -> Examples:
    valid_df = filter_scorable(companies[companies.acq_closed.isin([0, 1])])
    return Examples(valid_df.assign(bucket=valid_df.startup_id.map(bucket)))


def load_company_examples(data_dir: str) -> Examples:
    return build_examples(pd.read_parquet(f"{data_dir}/startups.parquet"))


def fit_greedy_tree(x: np.ndarray, y: np.ndarray, max_depth: int = 5):
    """Fit a Gini decision tree by searching all thresholds, and return its prediction function."""
    one_hot = np.eye(y.max() + 1)[y]
    class_counts = one_hot.sum(axis=0)

    def purity(counts):
        return (counts**2).sum(axis=-1) / counts.sum(axis=-1)

    best_gain, best_split = 1e-9, None
    for feature in range(x.shape[1] if max_depth else 0):
        order = np.argsort(x[:, feature])
        values = x[order, feature]
        split_indexes = np.flatnonzero(values[:-1] < values[1:])
        if len(split_indexes):
            left_counts = one_hot[order].cumsum(axis=0)[split_indexes]
            gains = (
                purity(left_counts)
                + purity(class_counts - left_counts)
                - purity(class_counts)
            )
            if gains.max() > best_gain:
                split_index = split_indexes[gains.argmax()]
                best_gain = gains.max()
                best_split = (
                    feature,
                    (values[split_index] + values[split_index + 1]) / 2,
                )
    if best_split is None:
        return lambda rows: np.full(len(rows), class_counts.argmax())

    feature, threshold = best_split
    left_mask = x[:, feature] <= threshold
    left_tree, right_tree = (
        fit_greedy_tree(x[mask], y[mask], max_depth - 1)
        for mask in (left_mask, ~left_mask)
    )
    return lambda rows: np.where(
        rows[:, feature] <= threshold, left_tree(rows), right_tree(rows)
    )


def log_losses(margins: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, margins) - y * margins


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


class Logistic(NamedTuple):
    """A logistic regression model on standardised features; the last weight is the intercept."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        return (x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1]

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (self.margins(x) > 0).astype(int)


def fit_logistic(
    x: np.ndarray, y: np.ndarray, penalty: float = 0.0, row_weights=None
) -> Logistic:
    """Fit logistic regression using Newton's method with step halving."""
    mean = x.mean(axis=0)
    scale = x.std(axis=0, ddof=1)
    scale[np.ptp(x, axis=0) == 0] = np.inf
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    sample_weights = (
        np.ones(len(x)) / len(x)
        if row_weights is None
        else row_weights / row_weights.sum()
    )
    ridge = np.append(np.full(x.shape[1], penalty), 0)

    def objective(w):
        return sample_weights @ log_losses(z @ w, y) + ridge @ w**2 / 2

    weights = np.zeros(z.shape[1])
    for _ in range(40):
        p = sigmoid(z @ weights)
        hessian = (z.T * (sample_weights * p * (1 - p))) @ z + np.diag(ridge)
        step = np.linalg.lstsq(
            hessian, z.T @ (sample_weights * (p - y)) + ridge * weights, rcond=None
        )[0]
        while objective(weights - step) > objective(weights) + 1e-15:
            step /= 2
        weights = weights - step
    return Logistic(mean, scale, weights)


def fit_reference_model(model_type: str, train: Examples):
    return (
        fit_greedy_tree(train.x, train.y)
        if model_type == "tree"
        else fit_logistic(train.x, train.y)
    )


def accuracy(model, examples: Examples) -> float:
    return float((model(examples.x) == examples.y).mean())


def auc(scores: np.ndarray, y: np.ndarray) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    differences = scores[y == 1][:, None] - scores[y == 0][None, :]
    return float((differences > 0).mean() + (differences == 0).mean() / 2)
