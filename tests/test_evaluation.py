import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from sensorframe.evaluation import metrics, roc
from sensorframe.evaluation.bootstrap import _count_block_draws, bootstrap_auc
from sensorframe.evaluation.calibration import fit_calibration
from sensorframe.plans import scores as score_jobs
from sensorframe.plans.scores_sql import VALID_SCORES
from tests.helpers import assert_same_rows, pairwise_auc, run_sql, create_df, values


@pytest.fixture(scope="module")
def eight(spark):
    rows = [
        (0.9, 1),
        (0.8, 1),
        (0.61, 0),
        (0.61, 1),
        (0.5, 0),
        (0.41, 1),
        (0.33, 0),
        (0.1, 0),
    ]
    return create_df(spark, rows, "score double, y int")


@pytest.fixture(scope="module")
def usable(awkward_study):
    return run_sql(VALID_SCORES, awkward_study).to_pandas()


def test_score_equal_to_threshold_is_classified_negative(eight):
    assert tuple(metrics.classification_metrics(eight).first()) == (
        3,
        1,
        1,
        3,
        *[0.75] * 6,
    )


def test_undefined_ratios_are_zero_or_null(eight):
    row = metrics.classification_metrics(eight.where("y = 0 AND score < 0.6")).first()
    assert (row.precision, row.recall, row.f1, row.sensitivity, row.specificity) == (
        0,
        0,
        0,
        None,
        1,
    )


def test_roc_keeps_all_points_and_auc_counts_ties_as_half(eight):
    points = [
        (0, 0),
        (0, 0.25),
        (0, 0.5),
        (0.25, 0.75),
        (0.5, 0.75),
        (0.5, 1),
        (0.75, 1),
        (1, 1),
    ]
    assert values(roc.roc_points(eight).orderBy("point_no"), "fpr", "tpr") == points
    assert tuple(roc.roc_auc(eight).first()) == (4, 4, 0.84375)


def test_weighted_log_loss_is_normalized_by_row_count(eight):
    assert tuple(metrics.weighted_log_loss(eight, 3).first()) == pytest.approx(
        (8, 3, 0.481874, 0.910474), abs=1e-6
    )


def test_clustered_scores_are_distributed_across_blocks_and_auc_matches_mllib(spark):
    labels = spark.range(20_000).selectExpr("id", "int(id % 3 = 0) AS y")
    clustered_df = labels.selectExpr(
        "y", "(pmod(hash(id), 9000) + 2000 * y) * 1e-12 AS score"
    )
    block_counts = roc.count_labels_by_score(clustered_df, []).groupBy("block").count()
    assert block_counts.agg(F.max("count")).first()[0] < 1500
    expected_auc = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="y", numBins=0
    ).evaluate(clustered_df)
    assert roc.roc_auc(clustered_df).first().auc == pytest.approx(
        expected_auc, abs=1e-12
    )


def compute_exact_tpr(y, score, fpr_grid):
    thresholds = np.unique(score)[::-1]
    fpr, tpr = (
        [0, *(1 - np.searchsorted(np.sort(score[y == c]), thresholds) / (y == c).sum())]
        for c in (0, 1)
    )
    return np.interp(fpr_grid, fpr, tpr, left=0, right=1)


def test_approx_roc_curve_is_within_tolerance_of_exact_curve(spark, usable):
    rng = np.random.default_rng(0)
    y = (rng.random(60_000) < 0.1).astype("int32")
    large_pdf = pd.DataFrame(
        {
            "model": "large",
            "split": "test",
            "y": y,
            "score": rng.beta(1 + y, 3).clip(0.2, 1),
        }
    )
    scores_pdf = pd.concat([usable[large_pdf.columns], large_pdf])
    curves = roc.approx_roc_curve(
        spark.createDataFrame(scores_pdf), ["model", "split"]
    ).toPandas()
    groups = {
        key: group
        for key, group in scores_pdf.groupby(["model", "split"])
        if group.y.nunique() == 2
    }
    assert len(curves) == 101 * len(groups)
    for key, curve in curves.sort_values("fpr_pct").groupby(["model", "split"]):
        y = groups[key].y.to_numpy()
        score = groups[key].score.to_numpy()
        fpr_grid = np.arange(101) / 100
        assert (
            curve.fpr_pct.tolist() == list(range(101))
            and curve.tpr.is_monotonic_increasing
        )
        assert curve.tpr.between(
            compute_exact_tpr(y, score, fpr_grid - 0.002) - 0.002,
            compute_exact_tpr(y, score, fpr_grid + 0.002) + 0.002,
        ).all()
        expected_auc = compute_exact_tpr(
            y, score, (np.arange(100_000) + 0.5) / 100_000
        ).mean()
        assert curve.auc.tolist() == pytest.approx([expected_auc] * 101, abs=0.002)


def test_shuffled_labels_preserve_class_counts_and_give_chance_level_auc(
    spark, cramped_spark, awkward_study, usable
):
    result = score_jobs.compute_shuffled_label_auc(spark, awkward_study).toArrow()
    assert_same_rows(
        score_jobs.compute_shuffled_label_auc(cramped_spark, awkward_study), result
    )
    test_split_sql = (
        f"SELECT * EXCLUDE (split) FROM ({VALID_SCORES}) WHERE split = 'test'"
    )
    assert_same_rows(
        result.drop(["shuffled_y", "shuffled_auc"]),
        run_sql(test_split_sql, awkward_study),
    )
    for _, model_pdf in result.to_pandas().groupby("model"):
        n_positives = model_pdf.y.sum()
        n_negatives = (1 - model_pdf.y).sum()
        assert model_pdf.shuffled_y.sum() == n_positives
        if n_positives and n_negatives:
            expected_auc = pairwise_auc(model_pdf.shuffled_y, model_pdf.score)
            assert model_pdf.shuffled_auc.tolist() == pytest.approx(
                [expected_auc] * len(model_pdf)
            )
            assert abs(expected_auc - 0.5) < 5 * math.sqrt(
                (len(model_pdf) + 1) / (12 * n_positives * n_negatives)
            )
        else:
            assert model_pdf.shuffled_auc.isna().all()


def predict_logistic(pdf, fit):
    return np.exp(-np.logaddexp(0, -(fit.slope * pdf.score + fit.intercept)))


def assert_maximum_likelihood(pdf, fit):
    residual = pdf.y - predict_logistic(pdf, fit)
    zscore = (pdf.score - pdf.score.mean()) / pdf.score.std()
    assert [residual.sum(), (residual * zscore).sum()] == pytest.approx(
        [0, 0], abs=1e-6
    )


def test_calibration_maximizes_likelihood_when_solution_exists(
    spark, awkward_study, usable
):
    fits = {
        row.model: row
        for row in score_jobs.calibrate_scores(spark, awkward_study).collect()
    }
    assert set(fits) == set(usable[usable.split == "val"].model)
    assert {model for model, fit in fits.items() if fit.slope is None} == {
        "",
        "one_class",
        "separable",
    }
    for model, fit in fits.items():
        val_pdf, test_pdf = (
            usable[(usable.model == model) & (usable.split == split)]
            for split in ("val", "test")
        )
        assert fit.n_val == len(val_pdf)
        assert fit.brier_before == (
            pytest.approx(((test_pdf.score - test_pdf.y) ** 2).mean())
            if len(test_pdf)
            else None
        )
        if fit.slope is None:
            assert fit.intercept is None and fit.brier_after is None
        else:
            assert_maximum_likelihood(val_pdf, fit)
            assert fit.brier_after == pytest.approx(
                ((predict_logistic(test_pdf, fit) - test_pdf.y) ** 2).mean()
            )


def test_calibration_converges_on_edge_cases(spark):
    grid = np.linspace(0, 1, 400)
    cases = {
        "nearly separable": (np.r_[grid, 0.5001, 0.4999], np.r_[grid > 0.5, 0, 1]),
        "overlapping by a hair": (np.array([0, 0, 1e-300, 1]), np.array([0, 1, 1, 0])),
        "reversed and rare": (grid, np.isin(np.arange(400), [0, 9])),
        "one far outlier": (
            np.r_[grid * 1e-3, 1.0],
            np.r_[np.arange(400) % 7 < 6 * grid, 1],
        ),
    }
    case_pdfs = [
        pd.DataFrame({"model": name, "score": x, "y": y.astype("int32")})
        for name, (x, y) in cases.items()
    ]
    scores_pdf = pd.concat(case_pdfs)
    for fit in fit_calibration(spark.createDataFrame(scores_pdf), ["model"]).collect():
        assert_maximum_likelihood(scores_pdf[scores_pdf.model == fit.model], fit)


def test_block_draw_counts_sum_to_user_count():
    draw_counts = np.array(
        [_count_block_draws(block, 10, 47, 2000, seed=1) for block in range(5)]
    )
    assert (draw_counts.sum(axis=0) == 47).all()
    assert draw_counts.mean(axis=1) == pytest.approx([10, 10, 10, 10, 7], abs=0.3)


def test_bootstrap_interval_matches_reference_resampling(spark, awkward_study, usable):
    test_pdf = usable[usable.split == "test"]
    rng = np.random.default_rng(5)
    default_result = score_jobs.bootstrap_auc_interval(spark, awkward_study).toArrow()
    shuffled_df = spark.createDataFrame(test_pdf.sample(frac=1, random_state=1))
    assert_same_rows(bootstrap_auc(shuffled_df, ["model"]), default_result)
    multi_block_result = bootstrap_auc(shuffled_df, ["model"], block_units=5).toArrow()
    assert set(default_result["model"].to_pylist()) == set(test_pdf.model) - {
        "one_class"
    }
    for model in default_result["model"].to_pylist():
        model_pdf = test_pdf[test_pdf.model == model]
        user_scores = [
            user_pdf[["y", "score"]].to_numpy()
            for _, user_pdf in model_pdf.groupby("user_key")
        ]
        resample_indices = rng.integers(len(user_scores), size=(3000, len(user_scores)))
        aucs = [
            pairwise_auc(*np.vstack([user_scores[i] for i in indices]).T)
            for indices in resample_indices
        ]
        bounds = np.percentile(
            [auc for auc in aucs if auc is not None], [0.5, 6, 94, 99.5]
        )
        for result in (default_result, multi_block_result):
            actual = result.to_pandas().set_index("model").loc[model]
            assert (actual.n_users, actual.auc) == (
                len(user_scores),
                pytest.approx(pairwise_auc(model_pdf.y, model_pdf.score)),
            )
            assert bounds[0] - 1e-3 <= actual.auc_low <= bounds[1] + 1e-3
            assert bounds[2] - 1e-3 <= actual.auc_high <= bounds[3] + 1e-3


def test_roc_curves_are_written_only_for_compared_models(
    spark, awkward_study, tmp_path
):
    comparison_df = score_jobs.compare_models(spark, awkward_study, tmp_path)
    roc_df = spark.read.parquet(str(tmp_path / "comparison_roc"))
    assert set(values(roc_df, "model")) == set(
        values(comparison_df.where("status = 'compared'"), "model")
    )
