"""Recalibration, stacking and imputation of forecasts, using models trained on other sources and on outcomes.

``forecasts`` has one ``p_a`` per contest, source and unit; ``outcomes`` has the called units. Both are read several
times, so checkpoint or cache them first. Coefficients are plain DataFrames that can be stored and applied later.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    isnull,
    lit,
)

from oddsloom.functions.numbers import from_log_odds, log_odds, clip_probability
from oddsloom.models.regression import fit_linear, fit_logistic
from oddsloom.operators.consensus import collect_forecasts_by_unit
from oddsloom.operators.reshape import collect_distinct_labels
from oddsloom.runtime import checkpointed
from oddsloom.sources.tables import literal_table

_UNIT_KEY = ["contest_id", "unit_code"]


def fit_recalibration(forecasts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Fit each source's ``intercept`` (bias) and ``slope`` (below 1 if overconfident) on the log-odds scale.

    Both are regularised towards the identity (intercept 0, slope 1), which a source with no called units gets exactly.
    """
    outcome_counts = checkpointed(
        forecasts.join(outcomes.select(*_UNIT_KEY, "outcome"), _UNIT_KEY, "left")
        .groupBy("source", "p_a")
        .agg(expr("count(outcome) AS trials"), expr("count_if(outcome = 1) AS label"))
    )
    train_sizes = collect_distinct_labels(
        outcome_counts.groupBy("source").agg(expr("sum(trials) AS n_train")),
        "source",
        "n_train",
    )
    sources = lit([source for source, _ in train_sizes]).cast("array<string>")
    examples = outcome_counts.select(
        (array_position(sources, col("source")) - 1).alias("model"),
        array(lit(1.0), log_odds("p_a")).alias("features"),
        "trials",
        "label",
    )
    weights = fit_logistic(examples, prior=np.array([0.0, 1.0]))
    rows = [
        (source, *weights[model_id].tolist(), n_train)
        for model_id, (source, n_train) in enumerate(train_sizes)
    ]
    return literal_table(
        forecasts.sparkSession,
        rows,
        "source string, intercept double, slope double, n_train bigint",
    )


def recalibrate(forecasts: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return each forecast with its ``p_calibrated``. Sources without coefficients use the identity calibration."""
    joined = forecasts.join(coefficients, "source", "left").fillna(
        {"intercept": 0.0, "slope": 1.0, "n_train": 0}
    )
    calibrated = from_log_odds(col("intercept") + col("slope") * log_odds("p_a"))
    return joined.select(
        "contest_id",
        "source",
        "unit_code",
        "p_a",
        calibrated.alias("p_calibrated"),
        "n_train",
    )


def _fold_expr(folds: int) -> str:
    return f"int(pmod(contest_id, {folds})) AS fold"


def fit_stacking(
    forecasts: DataFrame, outcomes: DataFrame, folds: int = 5
) -> DataFrame:
    """For each ``fold`` of contests, fit a ``coefficient`` for each source's log-odds, training on the other folds.

    The row with a null source is the intercept. A missing forecast contributes zero log-odds.
    """
    sources = collect_distinct_labels(forecasts, "source")
    logits = collect_forecasts_by_unit(
        forecasts.withColumn("p_a", log_odds("p_a")), sources
    )
    zeros_expr = f"array_repeat(0D, {len(sources)})"
    features_expr = f"concat(array(1D), coalesce(transform(chances, x -> coalesce(x, 0D)), {zeros_expr}))"
    training = checkpointed(
        outcomes.select(*_UNIT_KEY, "outcome")
        .join(logits, _UNIT_KEY, "left")
        .selectExpr(
            _fold_expr(folds), f"{features_expr} AS features", "outcome AS label"
        )
    )
    examples = training.selectExpr(
        f"explode(array_remove(sequence(0, {folds - 1}), fold)) AS model",
        "features",
        "1 AS trials",
        "label",
    )
    prior = np.zeros(1 + len(sources))
    weights = fit_logistic(examples, prior=prior)
    rows = [
        (fold, source, coefficient)
        for fold in range(folds)
        for source, coefficient in zip(
            [None, *sources], weights.get(fold, prior).tolist(), strict=True
        )
    ]
    return literal_table(
        forecasts.sparkSession, rows, "fold int, source string, coefficient double"
    )


def predict_stacking(
    forecasts: DataFrame, units: DataFrame, coefficients: DataFrame, folds: int = 5
) -> DataFrame:
    """Return each unit's out-of-fold blended ``p_a``, from the model that was not trained on its contest."""
    source_terms = forecasts.select(
        *_UNIT_KEY, "source", log_odds("p_a").alias("feature")
    )
    intercept_terms = units.selectExpr(
        *_UNIT_KEY, "string(NULL) AS source", "1D AS feature"
    )
    terms = source_terms.unionByName(intercept_terms).selectExpr("*", _fold_expr(folds))
    weights = coefficients.selectExpr(
        "fold AS for_fold", "source AS for_source", "coefficient"
    )
    return (
        terms.join(weights, expr("fold = for_fold AND source <=> for_source"), "left")
        .groupBy(*_UNIT_KEY, "fold")
        .agg(
            expr("count(source) AS n_sources"),
            from_log_odds(expr("sum(feature * coefficient)")).alias("p_a"),
        )
    )


def impute_forecasts(forecasts: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Return a forecast from each of ``sources`` for every unit any of them covers, flagging filled gaps as ``imputed``.

    Each source's forecast is predicted from the others by linear regression. Missing predictors are filled with the
    mean of the available ones. A source with no training data falls back to that mean.
    """
    unit_forecasts = checkpointed(
        collect_forecasts_by_unit(
            forecasts.filter(col("source").isin(list(sources))), sources
        )
    )
    predictors_expr = "transform(filter(chances, (chance, at) -> at != model), chance -> coalesce(chance, mean))"
    feature_rows = (
        unit_forecasts.selectExpr(
            "*",
            "aggregate(chances, 0D, (total, chance) -> total + coalesce(chance, 0)) AS total",
        )
        .selectExpr("*", "posexplode(chances) AS (model, label)")
        .selectExpr(
            "*",
            "try_divide(total - coalesce(label, 0), n_sources - int(label IS NOT NULL)) AS mean",
        )
        .selectExpr("*", f"concat(array(1D), {predictors_expr}) AS features")
    )
    examples = feature_rows.filter("label IS NOT NULL AND n_sources > 1")
    weights = fit_linear(
        examples.selectExpr("model", "features", "1 AS trials", "label"), len(sources)
    )
    models = literal_table(
        forecasts.sparkSession,
        [
            (
                model_id,
                source,
                weights[model_id].tolist() if model_id in weights else None,
            )
            for model_id, source in enumerate(sources)
        ],
        "model int, source string, coefficients array<double>",
    )
    prediction_expr = "coalesce(aggregate(zip_with(features, coefficients, (x, y) -> x * y), 0D, (x, y) -> x + y), mean)"
    return (
        feature_rows.join(models, "model")
        .selectExpr(
            *_UNIT_KEY,
            "source",
            "label",
            f"if(label IS NULL, {prediction_expr}, NULL) AS predicted",
        )
        .select(
            *_UNIT_KEY,
            "source",
            coalesce("label", clip_probability("predicted")).alias("p_a"),
            isnull("label").alias("imputed"),
        )
    )
