"""A log-linear model with location effects, shared by valuation and imputation.

The log target is a linear function of a few features plus one effect per geographic level. A
location's effect is its mean residual after the coarser levels, shrunk towards 0 where sales are
few. Effects are stored in DataFrames, so the model scales to any number of locations. The fit is
closed-form and deterministic.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.numbers import clamp, finite_or_null
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.sources.storage import Location

log = logging.getLogger(__name__)

# Row count at which a location's effect is shrunk to half of its mean residual.
_SHRINKAGE = 3
# Residuals are clipped to this before averaging, so one outlier cannot distort a location's effect.
_MAX_RESIDUAL = 1.0
_RIDGE = 1e-4


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions, with the model and baseline errors on the holdout set."""

    predictions: DataFrame
    model_error: float | None
    baseline_error: float | None


def feature_columns(**features: Column) -> dict[str, Column]:
    """Cast features to double, replacing null and non-finite values with 0."""
    return {
        name: F.zeroifnull(finite_or_null(f.cast("double")))
        for name, f in features.items()
    }


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `effects` maps each location column to a lookup table of effects."""

    intercept: float
    coefficients: Mapping[str, float]
    bounds: tuple[float, float]
    effects: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target: str,
        features: Sequence[str],
        location_cols: Sequence[str],
        bounds: tuple[float, float],
    ) -> "AdditiveModel":
        """Fit on rows whose `target` is within `bounds`; order `location_cols` coarse to fine."""
        df = df.filter(F.col(target).between(*bounds)).withColumn(
            "label", F.log(target)
        )
        if df.isEmpty():
            log.warning(
                "no rows to learn %s from; predicting the middle of %s", target, bounds
            )
            return cls(math.log(math.prod(bounds)) / 2, {}, bounds, {})

        train_df = df.select(
            "label", array_to_vector(F.array(*features)).alias("features")
        )
        regression = LinearRegression(
            solver="normal", regParam=_RIDGE, standardization=False
        )
        fitted = regression.fit(train_df)
        model = cls(
            fitted.intercept,
            dict(zip(features, fitted.coefficients.tolist())),
            bounds,
            {},
        )

        residual = clamp(
            F.col("label") - model._linear_part(), -_MAX_RESIDUAL, _MAX_RESIDUAL
        )
        residual_sums = materialize(
            df.groupBy(*location_cols).agg(
                F.count("*").alias("n"), F.sum(residual).alias("unexplained")
            )
        )
        effect = F.sum("unexplained") / (F.sum("n") + _SHRINKAGE)
        remaining_residual = F.col("unexplained") - F.col("n") * F.zeroifnull("effect")
        effects = {}
        for level in location_cols:
            non_null = residual_sums.dropna(subset=level)
            effects[level] = materialize(
                non_null.groupBy(level).agg(effect.alias("effect"))
            )
            residual_sums = (
                lookup_join(residual_sums, effects[level], [level], "left")
                .withColumn("unexplained", remaining_residual)
                .drop("effect")
            )
        return replace(model, effects=effects)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "AdditiveModel":
        """Load a model written by `save`."""
        metadata = json.loads((Location(spark, folder) / "model.json").first_line())
        effects = {
            level: spark.read.schema(schema).parquet(f"{folder}/effects/{level}")
            for level, schema in metadata["effects"].items()
        }
        return cls(
            metadata["intercept"],
            metadata["coefficients"],
            tuple(metadata["bounds"]),
            effects,
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the effects as Parquet tables and the remaining parameters to model.json."""
        for level, effects in self.effects.items():
            effects.write.parquet(f"{folder}/effects/{level}", mode="overwrite")
        metadata = {
            "intercept": self.intercept,
            "coefficients": self.coefficients,
            "bounds": self.bounds,
            "effects": {
                level: effects.schema.toDDL() for level, effects in self.effects.items()
            },
        }
        (Location(spark, folder) / "model.json").write_text(json.dumps(metadata))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction, clipped to the bounds. Null or unseen locations get a zero effect."""
        df = df.withColumn(output_col, self._linear_part())
        for level, effects in self.effects.items():
            df = (
                lookup_join(df, effects, [level], "left")
                .withColumn(output_col, F.col(output_col) + F.zeroifnull("effect"))
                .drop("effect")
            )
        return df.withColumn(output_col, clamp(F.exp(output_col), *self.bounds))

    def _linear_part(self) -> Column:
        terms = (
            F.col(feature) * weight for feature, weight in self.coefficients.items()
        )
        return sum(terms, F.lit(self.intercept))
