"""Impute missing built areas for houses and flats."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.numbers import is_positive
from arpent.models.additive import AdditiveModel, Evaluation, feature_columns
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.rules import DEFAULT_RULES, FLAT, HOME_TYPES, Rules

log = logging.getLogger(__name__)

_PLAUSIBLE_AREA = (8, 1000)
_PLAUSIBLE_ROOMS = (1, 15)


def impute_built_area(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> Evaluation:
    """Predict each home's built area from its room count, measured lot area and commune.

    The last of `rules.years` is held out. Errors are the mean |ln(prediction / area)| over holdout
    rows with a known area. The baseline is the median training area per property type.
    """
    surface = F.col("surface_reelle_bati")
    holdout_year = max(rules.years)
    features = _build_features()
    homes = lines.filter(F.col("code_type_local").isin(*HOME_TYPES)).withColumns(
        {**features, "known_surface": F.when(is_positive(surface), surface)}
    )
    # Skip the location effect when the lot area is measured, as it adds no information.
    location_key = F.concat_ws("/", "code_type_local", "code_commune")
    homes = homes.withColumn("place", F.when(F.col("has_lot_area") == 0, location_key))

    train_df = homes.filter(F.col("source_year") < holdout_year)
    model = AdditiveModel.fit(
        train_df, "known_surface", list(features), ["place"], _PLAUSIBLE_AREA
    )
    predictions = model.predict(homes, "predicted_surface").select(
        "line_id",
        "source_year",
        "code_type_local",
        "known_surface",
        "predicted_surface",
        F.col("known_surface").isNull().alias("is_imputed"),
    )

    medians = materialize(
        summarise(train_df, ["code_type_local"], usual=median("known_surface"))
    )
    holdout_df = predictions.filter(F.col("source_year") == holdout_year)
    model_error, baseline_error = (
        lookup_join(holdout_df, medians, ["code_type_local"])
        .agg(F.avg(_abs_log_error("predicted_surface")), F.avg(_abs_log_error("usual")))
        .first()
    )
    log.info(
        "mean error in %d: model %s, baseline %s",
        holdout_year,
        model_error,
        baseline_error,
    )
    return Evaluation(predictions, model_error, baseline_error)


def _abs_log_error(prediction_col: str) -> Column:
    return F.abs(F.log(F.col(prediction_col) / F.col("known_surface")))


def _build_features() -> dict[str, Column]:
    """Build features from the lot area if measured, else a per-type quadratic in log room count."""
    lot_area = F.col("lot1_surface_carrez")
    rooms = F.col("nombre_pieces_principales")
    has_lot_area = lot_area.between(*_PLAUSIBLE_AREA).eqNullSafe(True)
    log_rooms = F.when(rooms.between(*_PLAUSIBLE_ROOMS) & ~has_lot_area, F.log(rooms))
    room_features = {
        "has_rooms": log_rooms.isNotNull(),
        "log_rooms": log_rooms,
        "log_rooms_squared": log_rooms * log_rooms,
    }
    is_flat = F.col("code_type_local") == FLAT
    return feature_columns(
        has_lot_area=has_lot_area,
        log_lot_area=F.when(has_lot_area, F.log(lot_area)),
        is_flat=is_flat & ~has_lot_area,
        **room_features,
        **{
            f"flat_{name}": F.when(is_flat, value)
            for name, value in room_features.items()
        },
    )
