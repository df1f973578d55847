"""Home valuation model based on surface area, property type, sale date and location."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.dates import period_index
from arpent.functions.numbers import clamp
from arpent.models.additive import AdditiveModel, Evaluation, feature_columns
from arpent.models.indices import PLAUSIBLE_PRIX_M2
from arpent.operators.order_statistics import median, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.rules import AUCTION, DEFAULT_RULES, FLAT, HOME_TYPES, OFF_PLAN_SALE, Rules
from arpent.schema import TRANSACTION_KEY

log = logging.getLogger(__name__)

_LOCATION_COLUMNS = ["code_departement", "code_commune", "code_section"]

# The columns of `reportable_sales` that the model reads.
VALUATION_COLUMNS = [
    *_LOCATION_COLUMNS,
    "id_mutation",
    "nature_mutation",
    "surface_totale_mutation",
    "n_premises",
    "n_dependance",
]

# The time feature is measured in years from this origin to keep the regression well conditioned.
_ORIGIN_YEAR = 2020


def train_valuation_model(sales: DataFrame, communes: DataFrame) -> AdditiveModel:
    """Fit a price per square metre model on house and flat sales with plausible prices."""
    features_df = _prepare_home_features(sales, communes)
    return AdditiveModel.fit(
        features_df,
        "prix_m2",
        list(_build_features()),
        _LOCATION_COLUMNS,
        PLAUSIBLE_PRIX_M2,
    )


def predict_home_prices(
    model: AdditiveModel, sales: DataFrame, communes: DataFrame
) -> DataFrame:
    """Return house and flat sales with `predicted_prix_m2` added. Actual prices are not used."""
    scored_df = model.predict(
        _prepare_home_features(sales, communes), "predicted_prix_m2"
    )
    return scored_df.select(*sales.columns, "predicted_prix_m2")


def evaluate_latest_year(
    sales: DataFrame, communes: DataFrame, model_dir: str, rules: Rules = DEFAULT_RULES
) -> Evaluation:
    """Train with the latest year held out, save and reload the model, and evaluate on that year.

    The error metric is the median of |ln(prediction / price)|. The baseline is the training set's
    median by department and property type, falling back to its median by property type.
    """
    spark = sales.sparkSession
    test_year = max(rules.years)
    train_df = sales.filter(F.col("source_year") < test_year)
    test_df = sales.filter(F.col("source_year") == test_year)
    train_valuation_model(train_df, communes).save(spark, model_dir)
    scored_df = materialize(
        predict_home_prices(AdditiveModel.load(spark, model_dir), test_df, communes)
    )

    comparison_df = scored_df
    baselines = {
        "local": ["code_type_local", "code_departement"],
        "national": ["code_type_local"],
    }
    for name, keys in baselines.items():
        medians = materialize(summarise(train_df, keys, **{name: median("prix_m2")}))
        comparison_df = lookup_join(comparison_df, medians, keys, "left")
    errors = comparison_df.filter(F.col("prix_m2") > 0).withColumns(
        {
            "model": _abs_log_error(F.col("predicted_prix_m2")),
            "baseline": _abs_log_error(F.coalesce(*baselines)),
        }
    )
    metrics = summarise(
        errors, ["source_year"], model=median("model"), baseline=median("baseline")
    )
    _, model_error, baseline_error = metrics.first() or (test_year, None, None)
    log.info(
        "median error in %d: model %s, baseline %s",
        test_year,
        model_error,
        baseline_error,
    )

    predictions = scored_df.select(
        *TRANSACTION_KEY, "code_type_local", "prix_m2", "predicted_prix_m2"
    )
    return Evaluation(predictions, model_error, baseline_error)


def _abs_log_error(prediction: Column) -> Column:
    return F.abs(F.log(prediction / F.col("prix_m2")))


def _prepare_home_features(sales: DataFrame, communes: DataFrame) -> DataFrame:
    homes = sales.filter(F.col("code_type_local").isin(*HOME_TYPES))
    populations = communes.select("code_commune", "population")
    return lookup_join(homes, populations, ["code_commune"], "left").withColumns(
        _build_features()
    )


def _build_features() -> dict[str, Column]:
    is_flat = F.col("code_type_local") == FLAT
    log_surface = F.log(clamp(F.col("surface_totale_mutation"), 10, 1000))
    return feature_columns(
        is_flat=is_flat,
        log_surface=log_surface,
        flat_log_surface=F.when(is_flat, log_surface),
        years=period_index() / 12 - _ORIGIN_YEAR,
        is_off_plan=F.col("nature_mutation") == OFF_PLAN_SALE,
        is_auction=F.col("nature_mutation") == AUCTION,
        has_several_premises=F.col("n_premises") > 1,
        outbuildings=F.least("n_dependance", F.lit(3)),
        has_population=F.col("population") > 0,
        log_population=F.log("population"),
    )
