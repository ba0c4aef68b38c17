"""Ridge regression on standardised features.

The model minimises the sum of squared errors plus the penalty times the sum of squared weights;
the intercept is not penalised. It is solved in closed form from the moments of the features and the label.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import EmptySplitError
from shelfcast.functions.expressions import double, split_codegen_methods
from shelfcast.functions.matrices import register_pickle_by_value
from shelfcast.models.base import rank_features
from shelfcast.operators.moments import Moments, collect_total_moments
from shelfcast.sources.files import HadoopFileSystem
from shelfcast.sources.schemas import require_columns


def solve_coefficients(moments: Moments, penalty: float) -> np.ndarray:
    """Solve for the coefficients of the unscaled features. The last column of `moments` must be the label."""
    stddev = moments.deviation[:-1]
    non_constant = np.flatnonzero(stddev)
    scale = stddev[non_constant]
    gram = moments.scatter[np.ix_(non_constant, non_constant)] / np.outer(
        scale, scale
    ) + penalty * np.eye(len(non_constant))
    coefficients = np.zeros(len(stddev))
    coefficients[non_constant] = (
        np.linalg.solve(gram, moments.scatter[non_constant, -1] / scale) / scale
    )
    return coefficients


def compute_rmse(
    eval_moments: Moments, train_moments: Moments, coefficients: np.ndarray
) -> float | None:
    """Compute a fitted model's RMSE on the evaluation set from moments alone, without another pass over the data."""
    if not eval_moments.count:
        return None
    residual_weights = np.append(coefficients, -1.0)
    variance = max(
        residual_weights @ eval_moments.scatter @ residual_weights / eval_moments.count,
        0.0,
    )
    return float(
        np.sqrt(
            variance
            + (residual_weights @ (eval_moments.mean - train_moments.mean)) ** 2
        )
    )


def _compute_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    moments = collect_total_moments(df, columns)
    if not moments.count:
        raise EmptySplitError("there are no rows to fit on")
    return moments


@dataclass(frozen=True)
class Scaler:
    """Standardises features by their mean and population standard deviation. Constant features use a scale of 1."""

    features: Sequence[str]
    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> "Scaler":
        return cls.from_moments(_compute_moments(train_df, features), features)

    @classmethod
    def from_moments(cls, moments: Moments, features: Sequence[str]) -> "Scaler":
        scales = [float(stddev) or 1.0 for stddev in moments.deviation[: len(features)]]
        return cls(list(features), moments.mean[: len(features)].tolist(), scales)

    def expressions(self, weights: Sequence[float] | None = None) -> list[str]:
        """Return SQL expressions for the standardised features, multiplied by `weights` if given."""
        factors = np.divide(1.0 if weights is None else weights, self.scales)
        return [
            f"({name} - {double(mean)}) * {double(factor)}"
            for name, mean, factor in zip(
                self.features, self.means, factors, strict=True
            )
        ]


@dataclass(frozen=True)
class RidgeModel:
    """A fitted ridge model. `weights` apply to the standardised features, so their magnitudes are comparable."""

    scaler: Scaler
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        penalty: float = 1.0,
    ) -> "RidgeModel":
        return cls.from_moments(
            _compute_moments(train_df, [*features, label]), features, penalty
        )

    @classmethod
    def from_moments(
        cls, moments: Moments, features: Sequence[str], penalty: float = 1.0
    ) -> "RidgeModel":
        scaler = Scaler.from_moments(moments, features)
        return cls(
            scaler,
            (solve_coefficients(moments, penalty) * scaler.scales).tolist(),
            float(moments.mean[-1]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RidgeModel":
        params = HadoopFileSystem(spark).read_json(f"{path}/model.json")
        return cls(**{**params, "scaler": Scaler(**params["scaler"])})

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopFileSystem(spark).create_json(f"{path}/model.json", asdict(self))

    @property
    def features(self) -> Sequence[str]:
        return self.scaler.features

    def expression(self) -> str:
        """Return the prediction as a SQL expression."""
        return " + ".join(
            [
                split_codegen_methods(double(self.intercept)),
                *self.scaler.expressions(self.weights),
            ]
        )

    def predict(self, df: DataFrame, keep: Sequence[str], output: str) -> DataFrame:
        require_columns(df, self.features, "the table to score")
        return df.selectExpr(*keep, f"{self.expression()} AS {output}")

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return the features with their signed `weight`, ranked by its absolute value."""
        rows = [
            (name, weight, abs(weight))
            for name, weight in zip(self.features, self.weights)
        ]
        return rank_features(
            spark,
            rows,
            {"feature": "string", "weight": "double", "importance": "double"},
        )


register_pickle_by_value(__name__)
