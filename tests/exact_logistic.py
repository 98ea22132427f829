"""Exact class-balanced logistic regression in pandas and NumPy, used as a reference for the Spark models."""

import numpy as np
import pandas as pd

from doorstep.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES


class ExactLogistic:
    """Fit preprocessing on ``train`` and solve for the coefficients by Newton's method. The intercept comes last."""

    def __init__(self, train: pd.DataFrame, c: float = 1.0):
        numeric_features = (
            train[list(NUMERIC_FEATURES)].astype(float).dropna(axis=1, how="all")
        )
        self._medians = numeric_features.median()
        imputed = numeric_features.fillna(self._medians)
        self._means = imputed.mean()
        self._scales = imputed.std(ddof=0).where(imputed.nunique() > 1, 1)
        self._indicators = [
            (name, value)
            for name in CATEGORICAL_FEATURES
            for value in sorted(set(train[name].fillna("missing")))
        ]
        self.names = [
            *numeric_features.columns,
            *map("=".join, self._indicators),
            "intercept",
        ]

        self._inputs = self._encode(train)
        self._labels = train.on_time.to_numpy()
        class_sizes = train.on_time.value_counts()
        self._weights = (
            c * len(train) / len(class_sizes) / class_sizes[self._labels].to_numpy()
        )
        self.coefficients = np.zeros(len(self.names))
        for _ in range(15):
            self.coefficients -= self._newton_step()

    def objective(self, coefficients: np.ndarray) -> float:
        losses = np.logaddexp(0, (1 - 2 * self._labels) * (self._inputs @ coefficients))
        return coefficients @ coefficients / 2 + self._weights @ losses

    def scores(self, orders: pd.DataFrame) -> pd.Series:
        return pd.Series(
            1 / (1 + np.exp(-self._encode(orders) @ self.coefficients)), orders.index
        )

    def f1(self, orders: pd.DataFrame) -> float:
        predicted = self.scores(orders) > 0.5
        return (
            2
            * (predicted * orders.on_time).sum()
            / max(1, predicted.sum() + orders.on_time.sum())
        )

    def _encode(self, orders: pd.DataFrame) -> np.ndarray:
        standardized = (
            orders[self._medians.index].astype(float).fillna(self._medians)
            - self._means
        ) / self._scales
        categories = orders[list(CATEGORICAL_FEATURES)].fillna("missing")
        indicators = [categories[name] == value for name, value in self._indicators]
        return np.column_stack([standardized, *indicators, np.ones(len(orders))])

    def _newton_step(self) -> np.ndarray:
        probabilities = 1 / (1 + np.exp(-self._inputs @ self.coefficients))
        gradient = self.coefficients + self._inputs.T @ (
            self._weights * (probabilities - self._labels)
        )
        loss_hessian = (
            self._inputs.T * (self._weights * probabilities * (1 - probabilities))
        ) @ self._inputs
        return np.linalg.solve(loss_hessian + np.eye(len(gradient)), gradient)
