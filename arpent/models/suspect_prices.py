"""Score the probability that a sale's price is not a market price."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.functions.conditions import first_match
from arpent.functions.numbers import is_positive
from arpent.operators.order_statistics import median, quantile, summarise
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join
from arpent.plans.areas import explode_by_level
from arpent.plans.lines import sale_lines
from arpent.plans.transactions import build_transactions, with_unit_price
from arpent.rules import COMMUNE, DEFAULT_RULES, DEPARTEMENT, Rules
from arpent.schema import AREA_KEY, TRANSACTION_KEY

# Prices at or below this many euros are treated as nominal (token) amounts.
NOMINAL_PRICE = 100

# Prior probabilities of a typing error and of a related-party sale.
_TYPING_ERROR_SHARE = 0.015
_RELATED_PARTY_SHARE = 0.02
# Number of places by which a typing error can shift the decimal point of the price or area.
_DECIMAL_SHIFTS = (-3, -2, -1, 1, 2, 3)
# Related parties pay about half the market price, with this spread on the log scale.
_RELATED_PARTY_RATIO = 0.5
_RELATED_PARTY_SPREAD = 0.3

# Sale count at which an area's own median has the same weight as its parent area's estimate.
_SHRINKAGE = 5
_MIN_SPREAD = 0.1
_IQR_IN_DEVIATIONS = 1.349
_DEGREES_OF_FREEDOM = 8

_LOCAL_LEVELS = (DEPARTEMENT, "epci", COMMUNE)
_COMPARISON_KEYS = ["basis", "property_type"]


def non_market_sale_scores(
    lines: DataFrame, communes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per transaction with a `score` from 0 to 1 and the most likely `verdict`.

    Each sale is compared with others of the same type and location, per square metre if it has a
    unit price and per line otherwise, as recorded in `basis`. Bayes' rule converts the residual
    into posterior probabilities of a market price, a misplaced decimal point and a related-party
    sale. Sales without a price have a null score.
    """
    transactions = materialize(
        _with_expected_price(_comparable_prices(lines, communes, rules))
    )
    quartiles = summarise(
        transactions,
        _COMPARISON_KEYS,
        q1=quantile("gap", 0.25),
        q3=quantile("gap", 0.75),
    )
    spread = F.greatest(
        (F.col("q3") - F.col("q1")) / _IQR_IN_DEVIATIONS, F.lit(_MIN_SPREAD)
    )
    spreads = materialize(quartiles.select(*_COMPARISON_KEYS, spread.alias("spread")))

    probabilities = _non_market_probabilities()
    p_token, p_typing_error, p_related_parties = map(F.col, probabilities)
    verdict = first_match(
        no_price=F.col("score").isNull(),
        market=F.col("score") < 0.5,
        token=p_token > 0,
        typing_error=p_typing_error >= p_related_parties,
        related_parties=F.lit(True),
    )
    return (
        lookup_join(transactions, spreads, _COMPARISON_KEYS)
        .select(
            *TRANSACTION_KEY,
            "code_commune",
            "code_type_local",
            "valeur_fonciere",
            "basis",
            "price",
            F.exp("expected").alias("expected_price"),
            *[probability.alias(name) for name, probability in probabilities.items()],
        )
        .withColumn("score", p_token + p_typing_error + p_related_parties)
        .withColumn("verdict", verdict)
    )


def _comparable_prices(
    lines: DataFrame, communes: DataFrame, rules: Rules
) -> DataFrame:
    """Compute each transaction's `price` on its `basis`, and `log_price` unless it is nominal."""
    first_line_cols = [
        "nature_mutation",
        "code_departement",
        "code_commune",
        "code_type_local",
        "valeur_fonciere",
    ]
    price = F.coalesce("prix_m2", F.col("valeur_fonciere") / F.col("n_lines"))
    is_valid_price = (F.col("valeur_fonciere") > NOMINAL_PRICE) & is_positive(price)
    transactions = with_unit_price(
        build_transactions(sale_lines(lines, rules), first_line_cols, rules)
    ).select(
        *TRANSACTION_KEY,
        *first_line_cols,
        F.when(F.col("prix_m2").isNull(), "per_line")
        .otherwise("per_m2")
        .alias("basis"),
        F.zeroifnull("code_type_local").alias("property_type"),
        price.alias("price"),
        F.when(is_valid_price, F.log(price)).alias("log_price"),
    )
    epci_lookup = communes.select("code_commune", "code_epci")
    return lookup_join(materialize(transactions), epci_lookup, ["code_commune"], "left")


def _with_expected_price(df: DataFrame) -> DataFrame:
    """Add the `expected` log price and the residual, `gap`.

    The national median for the year and transaction type is adjusted by department, EPCI (group of
    communes) and commune in turn, with stronger shrinkage for areas with fewer sales.
    """
    market_keys = [*_COMPARISON_KEYS, "source_year", "nature_mutation"]
    national_medians = materialize(
        summarise(df, market_keys, national=median("log_price"))
    )
    df = lookup_join(df, national_medians, market_keys)
    df = df.withColumns(
        {"gap": F.col("log_price") - F.col("national"), "local": F.lit(0.0)}
    )
    exploded = explode_by_level(df, _LOCAL_LEVELS)
    area_stats = materialize(
        summarise(
            exploded,
            [*_COMPARISON_KEYS, *AREA_KEY],
            n=F.count("gap"),
            own=median("gap"),
        )
    )
    n = F.col("n")
    shrunk_effect = (n * F.col("own") + _SHRINKAGE * F.col("local")) / (n + _SHRINKAGE)
    for level in _LOCAL_LEVELS:
        code_col = f"code_{level}"
        medians = area_stats.filter(F.col("echelle_geo") == level).withColumnRenamed(
            "code_geo", code_col
        )
        df = (
            lookup_join(
                df, medians.drop("echelle_geo"), [*_COMPARISON_KEYS, code_col], "left"
            )
            .withColumn("local", F.coalesce(shrunk_effect, "local"))
            .drop("n", "own")
        )
    return df.withColumns(
        {
            "expected": F.col("national") + F.col("local"),
            "gap": F.col("gap") - F.col("local"),
        }
    )


def _non_market_probabilities() -> dict[str, Column]:
    """Return the probabilities of the three non-market price classes, given `gap` and `spread`."""
    residual = F.col("gap")
    spread = F.col("spread")
    total_price = F.col("valeur_fonciere")
    shift_densities = [
        _student_t_density(residual - shift * math.log(10), spread)
        for shift in _DECIMAL_SHIFTS
    ]
    typing_error_weight = (
        _TYPING_ERROR_SHARE * sum(shift_densities) / len(shift_densities)
    )
    related_party_weight = _RELATED_PARTY_SHARE * _student_t_density(
        residual - math.log(_RELATED_PARTY_RATIO),
        F.hypot(spread, _RELATED_PARTY_SPREAD),
    )
    market_weight = (
        1 - _TYPING_ERROR_SHARE - _RELATED_PARTY_SHARE
    ) * _student_t_density(residual, spread)
    total = market_weight + typing_error_weight + related_party_weight

    # A non-nominal price with a null `gap` is infinite or has a negative area: a typing error.
    is_above_nominal = (total_price > NOMINAL_PRICE).cast("double")
    return {
        "p_token": 1 - is_above_nominal,
        "p_typing_error": is_above_nominal
        * F.coalesce(typing_error_weight / total, F.lit(1.0)),
        "p_related_parties": is_above_nominal
        * F.zeroifnull(related_party_weight / total),
    }


def _student_t_density(residual: Column, scale: Column) -> Column:
    """Return the unnormalised Student's t density; its heavy tails allow for unusual properties."""
    z = residual / scale
    return (
        F.pow(1 + z * z / _DEGREES_OF_FREEDOM, -(_DEGREES_OF_FREEDOM + 1) / 2) / scale
    )
