"""Test models against brute-force fits, held-out years and synthetic ground truth."""

import math
import random
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from arpent import Rules, reportable_sales
from arpent.models.forecast import sale_count_forecast
from arpent.models.imputation import impute_built_area
from arpent.models.indices import repeat_sales_index
from arpent.models.nowcast import nowcast_recent_months
from arpent.models.segments import commune_segments, fit_centroids
from arpent.models.suspect_prices import non_market_sale_scores
from arpent.models.valuation import VALUATION_COLUMNS, evaluate_latest_year
from arpent.queries import models, sql
from arpent.sources.tables import (
    TABLE_SCHEMAS,
    create_empty_table,
    read_lines,
    read_table,
    create_local_table,
)
from tests.examples import make_lines_df, make_line_records, make_sales_df, table
from tests.support import as_if_huge, assert_same_rows, expected_rows, run_sql


def all_positive(values: pd.Series) -> bool:
    return bool((np.isfinite(values) & (values > 0)).all())


def test_hedonic_index_matches_dense_ridge_regression(spark, data_dir):
    sales = expected_rows("sales", data_dir).query(
        "code_type_local < 3 and code_commune.notna() and surface_totale_mutation > 0"
        " and 100 <= prix_m2 <= 50000"
    )
    expected = []
    for code, rows in sales.groupby("code_type_local"):
        quarters = pd.get_dummies(rows["quarter_label"])
        log_area = np.log(rows[["surface_totale_mutation"]])
        x = np.hstack([quarters, pd.get_dummies(rows["code_commune"]), log_area])
        penalty = np.diag(np.arange(x.shape[1]) >= quarters.shape[1])
        coefficients = np.linalg.solve(
            x.T @ x + penalty, x.T @ np.log(rows["prix_m2"])
        ).tolist()
        expected += [
            (
                code,
                quarter,
                n,
                100 * math.exp(effect - coefficients[0]),
                2 ** coefficients[-1],
            )
            for (quarter, n), effect in zip(quarters.sum().items(), coefficients)
        ]
    assert_same_rows(models.hedonic_price_index(spark, data_dir), expected)


def test_repeat_sales_index_matches_least_squares_on_sale_pairs(spark, sample_dir):
    pairs = run_sql(sql.load_statement("repeat_sales"), sample_dir).to_pandas()
    for side, column in (("start", "previous_date"), ("end", "sale_date")):
        pairs[side] = pd.PeriodIndex(pairs[column], freq="Q").strftime("%Y-Q%q")
    pairs = pairs.query("0.2 <= price_ratio <= 5 and '2017' < start < end < '2023'")
    x = pd.get_dummies(pairs["end"], dtype=int).sub(
        pd.get_dummies(pairs["start"], dtype=int), fill_value=0
    )
    log_index = [0, *np.linalg.lstsq(x.iloc[:, 1:], np.log(pairs["price_ratio"]))[0]]
    expected = [
        (q, int(x[q].abs().sum()), 100 * math.exp(v))
        for q, v in zip(x.columns, log_index)
    ]
    assert_same_rows(models.repeat_sales_index(spark, sample_dir), expected)


def test_index_is_null_for_quarters_disconnected_from_base(spark):
    schema = {"previous_date": "date", "sale_date": "date", "price_ratio": "double"}
    spans = [
        (2017, 2019, 1.5),
        (2018, 2019, 1.2),
        (2020, 2021, 2.0),
        (2019, 2020, 50.0),
    ]
    pairs = create_local_table(
        spark, schema, [(date(a, 1, 1), date(b, 1, 1), r) for a, b, r in spans]
    )
    assert_same_rows(
        repeat_sales_index(pairs),
        [
            ("2017-Q1", 1, 100.0),
            ("2018-Q1", 1, 125.0),
            ("2019-Q1", 2, 150.0),
            ("2020-Q1", 1, None),
            ("2021-Q1", 1, None),
        ],
    )


def test_valuation_beats_department_median_without_target_leakage(
    spark, sample_dir, tmp_path
):
    sales = reportable_sales(read_lines(spark, sample_dir), VALUATION_COLUMNS)
    communes = read_table(spark, sample_dir, "communes")
    result = evaluate_latest_year(sales, communes, str(tmp_path))

    homes = expected_rows("sales WHERE code_type_local < 3", sample_dir)
    train_prices = homes["prix_m2"].where(homes["source_year"] < 2022)
    dept_median = train_prices.groupby(
        [homes["code_type_local"], homes["code_departement"]]
    ).transform("median")
    homes["baseline"] = dept_median.fillna(
        train_prices.groupby(homes["code_type_local"]).transform("median")
    )
    holdout = homes.merge(result.predictions.toPandas())
    assert len(holdout) == (homes["source_year"] == 2022).sum()
    holdout = holdout[holdout["prix_m2"] > 0]
    errors = np.log(
        holdout[["predicted_prix_m2", "baseline"]].div(holdout["prix_m2"], axis=0)
    ).abs()
    assert [result.model_error, result.baseline_error] == pytest.approx(
        errors.median().tolist()
    )
    assert result.model_error <= 0.9 * result.baseline_error

    perturbed_price = F.col("prix_m2") * F.when(
        F.col("source_year") == 2022, 3
    ).otherwise(1)
    perturbed_result = evaluate_latest_year(
        sales.withColumn("prix_m2", perturbed_price), communes, str(tmp_path)
    )
    assert_same_rows(
        perturbed_result.predictions.drop("prix_m2"), result.predictions.drop("prix_m2")
    )


def test_imputation_beats_median_without_target_leakage(spark, sample_dir):
    lines = read_lines(spark, sample_dir)
    result = impute_built_area(lines)
    rows = result.predictions.toPandas()
    train_areas = rows["known_surface"].where(rows["source_year"] < 2022)
    rows["baseline"] = train_areas.groupby(rows["code_type_local"]).transform("median")
    holdout = rows[rows["source_year"] == 2022]
    errors = np.log(
        holdout[["predicted_surface", "baseline"]].div(holdout["known_surface"], axis=0)
    )
    assert [result.model_error, result.baseline_error] == pytest.approx(
        list(errors.abs().mean())
    )
    assert result.model_error <= 0.7 * result.baseline_error

    masked_area = F.when(F.col("source_year") < 2022, F.col("surface_reelle_bati"))
    masked_predictions = impute_built_area(
        lines.withColumn("surface_reelle_bati", masked_area)
    ).predictions
    columns = ["line_id", "predicted_surface"]
    assert_same_rows(
        masked_predictions.select(columns), result.predictions.select(columns)
    )


def test_predictions_are_complete_and_positive_on_adversarial_data(spark, hostile_dir):
    with as_if_huge(spark, max_group_rows=200):
        prices = models.valuation_model(spark, hostile_dir).toPandas()
        areas = models.impute_built_area(spark, hostile_dir).toPandas()
    homes = expected_rows(
        "sales WHERE code_type_local < 3 AND source_year = 2022", hostile_dir
    )
    assert len(prices) == len(homes) and all_positive(prices["predicted_prix_m2"])
    assert len(areas) == len(
        expected_rows("lines WHERE code_type_local IN (1, 2)", hostile_dir)
    )
    assert all_positive(areas["predicted_surface"])
    assert all_positive(areas["known_surface"][~areas["is_imputed"]])


def test_segments_are_compact_ordered_and_deterministic(spark, sample_dir):
    result = models.commune_segments(spark, sample_dir)
    rows = result.toPandas()
    points = np.log(rows[["median_prix_m2", "n_priced"]]).join(rows["flat_share"])
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(rows["segment"]).mean()
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert centroids["median_prix_m2"].is_monotonic_increasing

    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == rows["segment"]).mean() >= 0.98
    assert (
        distances[rows.index, rows["segment"] - 1].sum()
        <= (points**2).to_numpy().sum() / 2
    )
    with as_if_huge(spark, max_group_rows=100):
        assert_same_rows(models.commune_segments(spark, sample_dir), result)


@pytest.mark.parametrize("n_prices", [1, 3, 5])
def test_segment_count_does_not_exceed_distinct_feature_vectors(spark, n_prices):
    sales = [
        {"code_commune": f"C{n}", "prix_m2": 1000.0 + n % n_prices} for n in range(8)
    ]
    segments = commune_segments(make_sales_df(spark, sales * 5)).select(
        "code_commune", "segment"
    )
    assert_same_rows(segments, [(f"C{n}", 1 + n % n_prices) for n in range(8)])


def test_forecast_beats_seasonal_naive_baseline_without_target_leakage(
    spark, sample_dir
):
    sales = reportable_sales(read_lines(spark, sample_dir), ["code_departement"])
    result = sale_count_forecast(sales)
    rows = result.predictions.toPandas().set_index(result.predictions.columns[:3])

    observed = expected_rows("sales WHERE code_departement IS NOT NULL", sample_dir)
    counts = observed.groupby(rows.index.names).size()
    series = (
        observed[observed["source_year"] < 2022]
        .groupby(rows.index.names[1:])
        .size()
        .index
    )
    assert set(rows.index) == {
        (f"2022-{m:02d}", *key) for m in range(1, 13) for key in series
    }
    for (month, *key), row in rows.iterrows():
        assert row["n_priced"] == counts.get((month, *key), 0)
        assert row["naive_count"] == counts.get(
            (month.replace("2022", "2021"), *key), 0
        )
    assert result.model_error == (rows["forecast_count"] - rows["n_priced"]).abs().sum()
    assert result.model_error < result.baseline_error

    train_only_predictions = sale_count_forecast(
        sales.where("source_year < 2022")
    ).predictions
    assert_same_rows(
        train_only_predictions.drop("n_priced"), result.predictions.drop("n_priced")
    )


def test_detects_injected_non_market_prices(spark):
    rng = random.Random(0)
    market_sales = [
        {
            "code_commune": commune,
            "valeur_fonciere": base_price * rng.lognormvariate(0, 0.12),
        }
        for commune, base_price in (("01001", 200_000), ("01002", 700_000))
        for _ in range(300)
    ]
    price_by_verdict = {
        "token": 1.0,
        "typing_error": 2_000_000.0,
        "related_parties": 80_000.0,
        "market": 230_000.0,
        "no_price": None,
    }
    lines = market_sales + [
        {"id_mutation": name, "valeur_fonciere": v}
        for name, v in price_by_verdict.items()
    ]
    scored = non_market_sale_scores(
        make_lines_df(spark, lines),
        create_empty_table(spark, TABLE_SCHEMAS["communes"]),
    )
    verdicts = dict(scored.select("id_mutation", "verdict").collect())
    assert [verdicts.pop(name) for name in price_by_verdict] == list(price_by_verdict)
    assert list(verdicts.values()).count("market") >= 0.99 * len(market_sales)


def test_every_sale_with_a_price_is_scored(spark, data_dir):
    scores = models.non_market_sale_scores(spark, data_dir).toPandas()
    assert len(scores) == len(expected_rows("deeds", data_dir))
    assert scores["score"].between(0, 1).equals(scores["valeur_fonciere"].notna())


def test_nowcast_recovers_constant_volume_with_known_delays(spark):
    days = [datetime(2023, 1, 1, tzinfo=UTC) + timedelta(n) for n in range(181)]
    transactions = [
        {
            "source_year": 2023,
            "date_mutation": f"{day:%F}",
            "sent_at": day + timedelta(delay),
        }
        for day in days
        for delay in (2, 10, 20, 45)
    ]
    history = [
        {"source_year": 2022, "date_mutation": f"2022-{m:02d}-01"} for m in range(1, 13)
    ]
    feed = table(spark, TABLE_SCHEMAS["line_feed"], make_line_records(transactions) * 2)
    result = nowcast_recent_months(
        feed, make_lines_df(spark, history * 120), as_of=date(2023, 6, 20)
    )
    months = sorted(result.where("echelle_geo = 'nation'").collect())
    assert [row.n_received for row in months] == [120, 99, 28]
    assert [row.n_latest for row in months] == [120, 124, 120]
    assert [row.n_estimated for row in months] == pytest.approx(
        [120, 124, 120], rel=0.02
    )
    assert {row.median_estimated for row in months} == {2000}


def test_nowcast_beats_received_count_baseline(spark, sample_dir):
    feed = read_table(spark, sample_dir, "line_feed")
    lines = read_lines(spark, sample_dir)
    rows = nowcast_recent_months(feed, lines, as_of=date(2023, 9, 30)).toPandas()
    totals = rows.query("echelle_geo == 'nation'").filter(like="n_").sum()
    n_late = totals["n_latest"] - totals["n_received"]
    assert abs(totals["n_estimated"] - totals["n_latest"]) < n_late / 2


def test_nowcast_uses_all_lines_and_outlier_date_does_not_shift_window(
    spark, sample_dir
):
    feed = read_table(spark, sample_dir, "line_feed")
    lines = read_lines(spark, sample_dir)
    sent_at = datetime(2031, 1, 1, tzinfo=UTC)
    outlier = {
        "line_id": -1,
        "source_year": 2023,
        "date_mutation": "2023-12-29",
        "sent_at": sent_at,
    }
    feed = feed.union(
        table(spark, TABLE_SCHEMAS["line_feed"], make_line_records([outlier]))
    )
    rows = nowcast_recent_months(feed, lines).toPandas()
    assert rows["annee_mois"].max() == "2023-09" and rows["as_of"].max().year == 2023
    assert (rows["n_estimated"] >= rows["n_received"]).all()
    received_sales = reportable_sales(
        feed.dropDuplicates(["line_id"]), [], Rules(years=(2023,))
    )
    september = rows.query("echelle_geo == 'nation' and annee_mois == '2023-09'")
    assert (
        september["n_received"].sum() == received_sales.where("sale_month = 9").count()
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    values = [0.0, 1.0, 10.0, 11.0, 30.0]
    points = create_local_table(
        spark, {"point": "array<double>"}, [([value],) for value in values]
    )
    assert sorted(fit_centroids(points, [[0.5], [17.0], [99.0]], 3)) == [
        [0.5],
        [10.5],
        [30.0],
    ]
