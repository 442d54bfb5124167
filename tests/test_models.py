"""Check the fitted models against their definitions using dense, in-memory NumPy reference implementations."""

from collections import defaultdict

import numpy as np
import pytest

from oddsloom.models import (
    blending,
    regression,
    reliability,
    scenarios,
    smoothing,
    tilting,
)
from oddsloom.models.newton import NewtonOptimizer
from oddsloom.models.regression import fit_logistic
from oddsloom.operators.draws import pack_strips
from oddsloom.plans import learning, night, opinion
from oddsloom.plans.inputs import InputTables
from oddsloom.plans.inputs_sql import (
    CURRENT_FORECASTS_CTE,
    DRAWS_CTE,
    FILE_CALLS_CTE,
    LATEST_CALLS_CTE,
)
from oddsloom.plans.night_sql import MATCHING_DRAWS_CTE
from oddsloom.sources.store import StoredTable
from oddsloom.sources.tables import literal_table
from tests.support import assert_same_rows, collect_rows, run_sql, read_input_rows


def get_forecasts_by_unit(data_dir):
    forecasts = defaultdict(dict)
    for contest, source, code, _, p_a in collect_rows(
        run_sql(data_dir, f"WITH {CURRENT_FORECASTS_CTE} FROM forecasts")
    ):
        forecasts[contest, code][source] = p_a
    return dict(forecasts)


def get_outcomes_by_unit(data_dir):
    return {
        row[:2]: row[-1]
        for row in collect_rows(
            run_sql(data_dir, f"WITH {LATEST_CALLS_CTE} FROM outcomes")
        )
    }


def build_draw_matrices(data_dir):
    """Map each contest to its draw IDs, its unit codes and a draw-by-unit 0/1 matrix of side A's wins."""
    codes = defaultdict(list)
    wins_by_contest = defaultdict(dict)
    for unit in read_input_rows(data_dir, "contest_units"):
        codes[unit["contest_id"]].append(unit["unit_code"])
    for contest, draw_id, _, won_codes in collect_rows(
        run_sql(data_dir, f"WITH {DRAWS_CTE} FROM draws ORDER BY draw_id")
    ):
        wins_by_contest[contest][draw_id] = [
            code in won_codes.split(",") for code in codes[contest]
        ]
    return {
        contest: (
            list(wins_by_draw),
            codes[contest],
            np.array(list(wins_by_draw.values()), float),
        )
        for contest, wins_by_draw in sorted(wins_by_contest.items())
    }


def logit(prob):
    prob = np.clip(prob, 0.001, 0.999)
    return np.log(prob / (1 - prob))


def expit(log_odds):
    return 1 / (1 + np.exp(-log_odds))


def fit_reference_logistic(features, labels, prior):
    """Fit a regularised logistic regression using a fixed Hessian bound, which is slow but cannot overshoot."""
    features = np.array(features, float).reshape(len(labels), len(prior))
    inverse_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    coefficients = np.zeros(len(prior))
    while True:
        gradient = (
            features.T @ (expit(features @ coefficients) - labels)
            + coefficients
            - prior
        )
        if np.abs(gradient).max() < 1e-10:
            return coefficients
        coefficients -= inverse_bound @ gradient


def test_newton_optimizer_recovers_from_overshooting():
    optimizer = NewtonOptimizer(np.array([5.0]))
    while not optimizer.done:
        loss = np.sqrt(1 + optimizer.point @ optimizer.point)
        optimizer.update(loss, optimizer.point / loss, np.array([[loss**-3]]))
    assert abs(optimizer.point[0]) < 1e-12


def test_logistic_fit_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(1)
    features = np.column_stack([np.ones(300), np.sort(rng.normal(0, 4, 300))])
    labels = (rng.random(300) < expit(features @ [0.5, 0.8])).astype(float)
    rows = [(0, row.tolist(), 1, label) for row, label in zip(features, labels)]
    training_df = literal_table(
        spark, rows, "model int, features array<double>, trials int, label double"
    )
    prior = np.array([0.0, 1.0])
    coefficients = fit_logistic(
        training_df.repartitionByRange(6, "label", "features"), prior
    )[0]
    assert coefficients == pytest.approx(
        fit_reference_logistic(features, labels, prior), abs=1e-9
    )


def test_source_reliability(spark, data_dir):
    unit_forecasts = [
        by_source
        for by_source in get_forecasts_by_unit(data_dir).values()
        if len(by_source) > 1
    ]
    sources = sorted({source for by_source in unit_forecasts for source in by_source})
    probs = np.array(
        [
            [by_source.get(source, np.nan) for source in sources]
            for by_source in unit_forecasts
        ]
    )
    weights = np.ones(len(sources))
    for _ in range(20):
        consensus = np.nansum(probs * weights, axis=1) / (~np.isnan(probs) @ weights)
        errors = np.nanmean((probs - consensus[:, None]) ** 2, axis=0)
        weights = 1 / (errors + 0.01) / (1 / (errors + 0.01)).sum()
    expected = zip(
        sources,
        (~np.isnan(probs)).sum(axis=0).tolist(),
        errors.tolist(),
        weights.tolist(),
    )
    assert_same_rows(learning.source_reliability(spark, data_dir), expected)


def test_reliability_is_unchanged_when_fetch_limit_is_exceeded(spark, odd_dir):
    forecasts_df = InputTables(spark, odd_dir).forecasts
    assert_same_rows(
        reliability.estimate_source_reliability(
            forecasts_df, iterations=3, fetch_limit=0
        ),
        reliability.estimate_source_reliability(forecasts_df, iterations=3),
    )


def test_recalibration(spark, data_dir, tmp_path):
    forecasts = get_forecasts_by_unit(data_dir)
    outcomes = get_outcomes_by_unit(data_dir)
    expected = []
    for source in {source for by_source in forecasts.values() for source in by_source}:
        probs = {
            unit: by_source[source]
            for unit, by_source in forecasts.items()
            if source in by_source
        }
        called_units = [unit for unit in probs if unit in outcomes]
        intercept, slope = fit_reference_logistic(
            [[1, logit(probs[unit])] for unit in called_units],
            [outcomes[unit] for unit in called_units],
            [0, 1],
        )
        expected += [
            (
                contest,
                source,
                code,
                p_a,
                float(expit(intercept + slope * logit(p_a))),
                len(called_units),
            )
            for (contest, code), p_a in probs.items()
        ]
    assert_same_rows(
        learning.recalibrate_sources(spark, data_dir, str(tmp_path)), expected, 1e-8
    )
    coefficients_df = StoredTable(
        spark, f"{tmp_path}/recalibration_coefficients"
    ).read()
    assert_same_rows(
        blending.recalibrate(InputTables(spark, data_dir).forecasts, coefficients_df),
        expected,
        1e-8,
    )


def test_stacked_ensemble(spark, data_dir, tmp_path):
    forecasts = get_forecasts_by_unit(data_dir)
    outcomes = get_outcomes_by_unit(data_dir)
    expected = []
    coefficients = {}
    sources = sorted(
        {source for by_source in forecasts.values() for source in by_source}
    )
    units = [
        (unit["contest_id"], unit["unit_code"])
        for unit in read_input_rows(data_dir, "contest_units")
    ]
    features = {
        unit: [
            1,
            *(logit(forecasts.get(unit, {}).get(source, 0.5)) for source in sources),
        ]
        for unit in units
    }
    for fold in range(5):
        train_units = [unit for unit in outcomes if unit[0] % 5 != fold]
        fold_coefficients = fit_reference_logistic(
            [features[unit] for unit in train_units],
            [outcomes[unit] for unit in train_units],
            np.zeros(1 + len(sources)),
        )
        coefficients |= {
            (fold, source): value
            for source, value in zip([None, *sources], fold_coefficients)
        }
        expected += [
            (
                *unit,
                fold,
                len(forecasts.get(unit, ())),
                float(expit(fold_coefficients @ features[unit])),
            )
            for unit in units
            if unit[0] % 5 == fold
        ]
    assert_same_rows(
        learning.stacked_ensemble(spark, data_dir, str(tmp_path)), expected, 1e-8
    )
    saved = spark.read.parquet(f"{tmp_path}/stack_coefficients/whole-000001").collect()
    saved = dict.fromkeys(coefficients, 0) | {
        (row.fold, row.source): row.coefficient for row in saved
    }
    assert saved == pytest.approx(coefficients, abs=1e-7)


def test_imputation(spark, data_dir):
    sources = [row["source"] for row in read_input_rows(data_dir, "hand_sources")]
    forecasts = {
        unit: {source: by_source[source] for source in sources if source in by_source}
        for unit, by_source in get_forecasts_by_unit(data_dir).items()
    }
    expected = []
    for source in sources:
        other_sources = [other for other in sources if other != source]
        means = {
            unit: np.mean([p for other, p in by_source.items() if other != source])
            for unit, by_source in forecasts.items()
            if set(by_source) - {source}
        }
        features = {
            unit: np.array(
                [1, *(forecasts[unit].get(other, mean) for other in other_sources)]
            )
            for unit, mean in means.items()
        }
        train_units = [unit for unit in features if source in forecasts[unit]]
        design = np.vstack(
            [*(features[unit] for unit in train_units), np.eye(len(sources))]
        )
        coefficients = np.linalg.lstsq(
            design,
            [forecasts[unit][source] for unit in train_units] + [0] * len(sources),
        )[0]
        for unit, by_source in forecasts.items():
            if source in by_source:
                expected.append((*unit, source, by_source[source], False))
            elif by_source:
                expected.append(
                    (
                        *unit,
                        source,
                        float(
                            np.clip(
                                (
                                    coefficients @ features[unit]
                                    if train_units
                                    else means[unit]
                                ),
                                0.001,
                                0.999,
                            )
                        ),
                        True,
                    )
                )
    assert_same_rows(learning.impute_missing_cells(spark, data_dir), expected, 1e-8)


def test_break_even_factor_gives_expected_tie(spark, data_dir):
    forecasts = defaultdict(list)
    for contest, source, _, weight, p_a in collect_rows(
        run_sql(data_dir, f"WITH {CURRENT_FORECASTS_CTE} FROM forecasts")
    ):
        forecasts[contest, source].append((weight, p_a))
    actual = collect_rows(opinion.break_even_swing(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(forecasts)
    for contest, source, covered_weight, factor in actual:
        weights, probs = np.array(forecasts[contest, source]).T
        assert covered_weight == weights.sum()
        assert weights @ expit(logit(probs) + np.log(factor)) == pytest.approx(
            covered_weight / 2, rel=1e-12
        )


def assert_optimal_weights(result_df, data_dir):
    """Assert the optimality condition: log weight plus penalty gradient is constant across a contest's draws."""
    rows = collect_rows(result_df)
    forecasts = get_forecasts_by_unit(data_dir)
    matrices = build_draw_matrices(data_dir)
    weights_by_draw = {row[:2]: row[2] for row in rows}
    assert len(rows) == sum(len(draw_ids) for draw_ids, _, _ in matrices.values())
    for contest, (draw_ids, codes, wins) in matrices.items():
        weights = np.array([weights_by_draw[contest, draw_id] for draw_id in draw_ids])
        residuals = [
            win_rate
            - np.mean(list(forecasts.get((contest, code), {0: win_rate}).values()))
            for code, win_rate in zip(codes, weights @ wins)
        ]
        assert weights.sum() == pytest.approx(1, abs=1e-12)
        assert np.ptp(np.log(weights) + 10 * wins @ residuals) < 1e-8


def test_reweighting(spark, data_dir):
    assert_optimal_weights(learning.reweight_draws(spark, data_dir), data_dir)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_reweighting_of_sharded_contests(spark, odd_dir, monkeypatch, broadcast_bytes):
    monkeypatch.setattr("oddsloom.runtime.BROADCAST_BYTES", broadcast_bytes)
    inputs = InputTables(spark, odd_dir)
    assert_optimal_weights(
        tilting.reweight(
            inputs.strips, inputs.forecasts, inputs.units, shard_cells=1000
        ),
        odd_dir,
    )


def test_conditioning_on_reweighted_draws(spark, data_dir):
    weights_by_draw = {
        row[:2]: row[2]
        for row in collect_rows(learning.reweight_draws(spark, data_dir))
    }
    matching_draws, expected = defaultdict(list), []
    for contest, draw_id, _, won_codes in collect_rows(
        run_sql(data_dir, f"WITH {FILE_CALLS_CTE}, {MATCHING_DRAWS_CTE} FROM survivors")
    ):
        matching_draws[contest].append(
            (weights_by_draw[contest, draw_id], won_codes.split(","))
        )
    for unit in read_input_rows(data_dir, "contest_units"):
        draws, stats = matching_draws[unit["contest_id"]], (None, 0, None)
        if draws:
            weights = np.array([weight for weight, _ in draws])
            win_rate = np.average(
                [unit["unit_code"] in won_codes for _, won_codes in draws],
                weights=weights,
            )
            stats = (
                float(win_rate),
                len(draws),
                float(weights.sum() ** 2 / (weights @ weights)),
            )
        expected.append((unit["contest_id"], unit["unit_code"], *stats))
    assert_same_rows(night.reweighted_conditional_forecast(spark, data_dir), expected)


def test_scenarios_are_a_kmeans_fixed_point(spark, data_dir):
    rows = collect_rows(learning.draw_scenarios(spark, data_dir))
    matrices = build_draw_matrices(data_dir)
    assignments = {row[:2]: row[2:] for row in rows}
    assert len(rows) == sum(len(draw_ids) for draw_ids, _, _ in matrices.values())
    for contest, (draw_ids, _, wins) in matrices.items():
        n_won, scenario, distance = map(
            np.array, zip(*(assignments[contest, draw_id] for draw_id in draw_ids))
        )
        cluster_ids = list(dict.fromkeys(scenario))
        assert cluster_ids == list(range(1, min(4, len(set(map(tuple, wins)))) + 1))
        distances = np.array(
            [
                ((wins - wins[scenario == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
                for cluster_id in cluster_ids
            ]
        )
        assert distance == pytest.approx(
            distances[scenario - 1, np.arange(len(wins))], abs=1e-9
        )
        assert distance == pytest.approx(distances.min(axis=0), abs=1e-9)
        assert len(
            {(*row, cluster_id) for row, cluster_id in zip(wins, scenario)}
        ) == len(set(map(tuple, wins)))
        assert (n_won == wins.sum(axis=1)).all()


def test_scenarios_do_not_depend_on_sharding(spark, odd_dir):
    inputs = InputTables(spark, odd_dir)
    assert_same_rows(
        scenarios.cluster_into_scenarios(inputs.strips, inputs.units, shard_cells=1000),
        learning.draw_scenarios(spark, odd_dir),
    )


def test_smoothed_probabilities_cover_every_unit_with_draws(spark, data_dir):
    rows = night.smoothed_conditional_forecast(spark, data_dir).toArrow().to_pylist()
    units = read_input_rows(data_dir, "contest_units")
    assert sorted((row["contest_id"], row["unit_code"]) for row in rows) == sorted(
        (unit["contest_id"], unit["unit_code"]) for unit in units
    )
    for row in rows:
        if row["called"]:
            assert row["p_a"] == (row["called"] == "a")
        else:
            assert 0 <= row["p_a"] <= 1 if row["n_draws"] else row["p_a"] is None


def test_smoothing_beats_filtering_on_held_out_draws(spark, sample_dir):
    """Hold out each contest's last draw as ground truth, call half of its units and predict the rest."""
    inputs = InputTables(spark, sample_dir)
    held_out = []
    calls = []
    ground_truth = {}
    unconditional = {}
    for contest, (draw_ids, codes, wins) in build_draw_matrices(sample_dir).items():
        held_out.append((contest, draw_ids[-1]))
        for i, code in enumerate(codes):
            if i % 2:
                calls.append((contest, "ba"[int(wins[-1, i])], code.replace("-", "")))
            elif len(draw_ids) > 1:
                ground_truth[contest, code], unconditional[contest, code] = (
                    wins[-1, i],
                    wins[:-1, i].mean(),
                )
    cells_df = inputs.cells.join(
        literal_table(spark, held_out, "contest_id bigint, draw_id bigint"),
        ["contest_id", "draw_id"],
        "left_anti",
    )
    calls_df = literal_table(
        spark, calls, "contest_id bigint, side string, unit_code string"
    )
    result_df = smoothing.condition_with_smoothing(
        pack_strips(cells_df), calls_df, inputs.units
    )
    predictions = {
        row[:2]: row[2:]
        for row in collect_rows(
            result_df.select("contest_id", "unit_code", "p_a", "p_agreeing")
        )
    }

    def brier_score(predict):
        return np.mean(
            [(predict(unit) - outcome) ** 2 for unit, outcome in ground_truth.items()]
        )

    smoothed_score = brier_score(lambda unit: predictions[unit][0])
    assert smoothed_score < brier_score(unconditional.get)
    assert smoothed_score < brier_score(
        lambda unit: (
            unconditional[unit]
            if predictions[unit][1] is None
            else predictions[unit][1]
        )
    )


def test_exceeding_max_sums_raises_instead_of_truncating(spark, monkeypatch):
    training_df = spark.range(3).selectExpr(
        "id AS model", "array(1d, 0d) AS features", "1 AS trials", "2d * id AS label"
    )
    monkeypatch.setattr(regression, "MAX_SUMS", 21)
    fitted = regression.fit_linear(training_df, 2)
    assert {model: coefficients.tolist() for model, coefficients in fitted.items()} == {
        0: [0, 0],
        1: [1, 0],
        2: [2, 0],
    }
    assert regression.fit_linear(training_df.filter("model < 0"), 2) == {}
    monkeypatch.setattr(regression, "MAX_SUMS", 20)
    with pytest.raises(ValueError, match="more than 20 sums"):
        regression.fit_linear(training_df, 2)
