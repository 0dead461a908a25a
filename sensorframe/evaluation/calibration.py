"""Logistic calibration of scores, fitted for all groups at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, expr, stddev_pop

from sensorframe.sources.scratch import cached, materialize

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


def fit_calibration(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a maximum-likelihood logistic curve to each group's scores, returning ``n_rows``, ``slope`` and ``intercept``.

    Both coefficients are null unless the classes overlap in both directions, since no finite optimum exists otherwise.
    Each damped Newton iteration is one aggregation over all groups; the solver state has one row per group.
    """
    by = list(by)
    with cached(predictions.select(*by, "score", "y")) as scores:
        state = materialize(_init_newton_state(scores, by), "calibration")
        for _ in range(_MAX_ITERATIONS):
            unconverged = state.filter("searching")
            if unconverged.isEmpty():
                slope = "(slope + slope_step) / spread"
                intercept = f"level + level_step - centre * {slope}"
                return state.selectExpr(
                    *by, "n_rows", f"{slope} AS slope", f"{intercept} AS intercept"
                )
            updated = _run_newton_iteration(scores, unconverged, by)
            state = materialize(
                updated.unionByName(state.filter("NOT searching")), "calibration"
            )
    raise ArithmeticError(
        f"The calibration did not converge in {_MAX_ITERATIONS} passes"
    )


def apply_calibration(
    score: str = "score", slope: str = "slope", intercept: str = "intercept"
) -> Column:
    """Convert a score to a calibrated probability using the fitted slope and intercept."""
    return 1 / (1 + exp(-(col(slope) * col(score) + col(intercept))))


def brier_scores(
    predictions: DataFrame, calibration: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute each group's Brier score (mean squared error) before and after calibration."""
    return (
        predictions.join(calibration, list(by))
        .groupBy(*by)
        .agg(
            avg(F.pow(col("score") - col("y"), 2)).alias("brier_before"),
            avg(F.pow(apply_calibration() - col("y"), 2)).alias("brier_after"),
        )
    )


def _init_newton_state(scores: DataFrame, by: list[str]) -> DataFrame:
    """Initialise an intercept-only model on standardised scores, with a first step to the linear discriminant."""
    summary = scores.groupBy(*by).agg(
        count("*").alias("n_rows"),
        avg("score").alias("centre"),
        stddev_pop("score").alias("spread"),
        avg("y").alias("rate"),
        expr(
            "try_divide(avg(if(y = 1, score, NULL)) - avg(if(y = 0, score, NULL)), stddev_pop(score)) AS gap"
        ),
        expr(
            "min(if(y = 1, score, NULL)) < max(if(y = 0, score, NULL))"
            " AND max(if(y = 1, score, NULL)) > min(if(y = 0, score, NULL)) AS overlapping"
        ),
    )
    return summary.selectExpr(
        *by,
        "n_rows",
        "centre",
        "if(overlapping, spread, NULL) AS spread",
        "-(rate * ln(rate) + (1 - rate) * ln(1 - rate)) AS loss",
        "0D AS slope",
        "ln(rate) - ln(1 - rate) AS level",
        "gap / greatest(1 - rate * (1 - rate) * gap * gap, 0.1D) AS slope_step",
        "slope_step * gap * (rate - 0.5D) AS level_step",
        "overlapping IS TRUE AS searching",
    )


def _run_newton_iteration(
    scores: DataFrame, state: DataFrame, by: list[str]
) -> DataFrame:
    """Evaluate each group's pending step. If the loss decreases, accept it and compute the next; otherwise halve it."""
    trials = scores.join(state, by).selectExpr(
        "*",
        "(score - centre) / spread AS x",
        "(slope + slope_step) * x + level + level_step AS z",
        "1 / (1 + exp(-z)) AS p",
        "p / (1 + exp(z)) AS weight",
    )
    terms = {
        "trial_loss": "greatest(z, 0) + log1p(exp(-abs(z))) - y * z",
        "pull_x": "(y - p) * x",
        "pull": "y - p",
        "curve_xx": "weight * x * x",
        "curve_x": "weight * x",
        "curve": "weight",
    }
    trial_stats = trials.groupBy(*state.columns).agg(
        *[expr(f"avg({term}) AS {name}") for name, term in terms.items()]
    )
    evaluated = trial_stats.selectExpr(
        "*",
        "curve_xx * curve - curve_x * curve_x AS determinant",
        "trial_loss <= loss * (1 + 1e-12) AND determinant > 0 AS taken",
    )
    updates = {
        "loss": "if(taken, trial_loss, loss)",
        "slope": "if(taken, slope + slope_step, slope)",
        "level": "if(taken, level + level_step, level)",
        "slope_step": "if(taken, try_divide(curve * pull_x - curve_x * pull, determinant), slope_step / 2)",
        "level_step": "if(taken, try_divide(curve_xx * pull - curve_x * pull_x, determinant), level_step / 2)",
    }
    next_state = evaluated.withColumns(
        {name: expr(update) for name, update in updates.items()}
    )
    step_above_tolerance = expr(
        f"abs(slope_step) + abs(level_step) > {_TOLERANCE} * (1 + abs(slope) + abs(level))"
    )
    # Nearly separable classes produce a plateau where no step measurably changes the likelihood.
    loss_plateaued = expr(
        "taken AND pull_x * slope_step + pull * level_step < 1e-15 * loss"
    )
    return next_state.withColumn(
        "searching", step_above_tolerance & ~loss_plateaued
    ).select(*state.columns)
