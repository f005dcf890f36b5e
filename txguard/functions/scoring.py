"""Logistic scoring as column expressions.

A model version is an intercept, one weight per named feature and a
probability threshold. Its margin ``z = intercept + sum(w_i * x_i)`` (counts
and flags read as doubles), fraud probability ``1 / (1 + exp(-z))`` and 0/1
prediction are plain Catalyst expressions: scoring is a projection inside
whole-stage code generation, with no shuffle and no Python, in batch and in
streaming alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """Frozen weights of one logistic model version."""

    version: int
    intercept: float
    feature_names: tuple[str, ...]
    coefficients: tuple[float, ...]
    threshold: float = 0.5
    model_name: str = "fraud_classifier"
    stage: str = field(default="none", compare=False)

    def margin(self) -> Column:
        z = F.lit(float(self.intercept))
        for name, w in zip(self.feature_names, self.coefficients):
            if w:  # 0 times an infinite amount would not be 0
                z = z + F.lit(float(w)) * F.col(name).cast("double")
        return z

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.margin()))

    def prediction(self) -> Column:
        return F.when(self.probability() > F.lit(float(self.threshold)), F.lit(1.0)).otherwise(F.lit(0.0))

    def score_columns(self, prefix: str = "") -> list[Column]:
        """``margin``, ``p_fraud`` and ``prediction`` columns."""
        z = self.margin()
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        pred = F.when(p > F.lit(float(self.threshold)), F.lit(1.0)).otherwise(F.lit(0.0))
        return [z.alias(f"{prefix}margin"), p.alias(f"{prefix}p_fraud"), pred.alias(f"{prefix}prediction")]


def true_positive_flag(label="tx_fraud", prediction="prediction") -> Column:
    """1 when the label and the prediction are both 1, else 0 (nulls give 0)."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.when((y == 1) & (p == 1), F.lit(1)).otherwise(F.lit(0))
