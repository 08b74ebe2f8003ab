"""Predict each starter's pre-race win probability from their start lane and the field's results in prior seasons.

A logistic regression scores each starter relative to the field, and the scores are normalized to sum to 1 per race.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import RACE_KEY
from lapwise.functions.numbers import whole_number
from lapwise.operators.athletes import filter_individual_races
from lapwise.operators.laps import HAS_LANE, HAS_RACE_KEY
from lapwise.operators.relational import lookup_join
from lapwise.sources.workspace import materialize, materialize_and_release

FIRST_TEST_SEASON = "2019-2020"

# Per-starter features. Rates are smoothed with a prior of five starts with one win and average placings.
_ATHLETE_FEATURES = {
    "win_rate": "(wins + 1) / (starts + 5)",
    "placing": "(points + 5 * 0.45D) / (starts + 5)",
    "experience": "log1p(starts)",
    "inside": f"if({HAS_LANE}, 1 / start_pos, 0.3D)",
}
# The first feature alone gives the win-rate baseline, which is the fallback when there is too little training data.
_FEATURES = (
    "log(win_rate / (field_win_rate * field_size - win_rate + 1e-9))",
    "placing - field_placing",
    "experience - field_experience",
    "inside - field_inside",
    "if(event = '500m', inside - field_inside, 0)",
    "log(field_size)",
)


def _get_starters(results: DataFrame) -> DataFrame:
    """Deduplicate individual results to one row per athlete and race, keeping the lowest ``result_id``."""
    entries = (
        filter_individual_races(results)
        .filter(HAS_RACE_KEY)
        .withColumn("place", whole_number(F.col("place")))
    )
    first_values = (
        F.min_by(column, "result_id").alias(column)
        for column in ("result_id", "start_pos", "place")
    )
    return entries.groupBy(*RACE_KEY, "name").agg(*first_values)


def _with_features(starters: DataFrame) -> DataFrame:
    prior_seasons_window = "OVER (PARTITION BY name ORDER BY season ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    aggregates = {
        "starts": "count(*)",
        "wins": "count_if(place = 1)",
        "points": "sum(if(place >= 1, 1 / place, 0))",
    }
    history = (
        starters.groupBy("name", "season")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items()))
        .selectExpr(
            "name",
            "season",
            *(
                f"coalesce(sum({name}) {prior_seasons_window}, 0) AS {name}"
                for name in aggregates
            ),
        )
    )
    feature_exprs = (f"{expr} AS {name}" for name, expr in _ATHLETE_FEATURES.items())
    athlete_features = lookup_join(starters, history, ["name", "season"]).selectExpr(
        *starters.columns, *feature_exprs
    )
    athlete_features = materialize(athlete_features, "starter-traits")
    field_stats = athlete_features.groupBy(*RACE_KEY).agg(
        F.expr("count(*) AS field_size"),
        *(F.expr(f"avg({name}) AS field_{name}") for name in _ATHLETE_FEATURES),
    )
    features_df = lookup_join(athlete_features, field_stats, RACE_KEY).selectExpr(
        *("result_id", *RACE_KEY, "name", "field_size"),
        "place <=> 1 AS won",
        f"season >= '{FIRST_TEST_SEASON}' AS is_test",
        f"array({', '.join(_FEATURES)}) AS features",
    )
    return materialize_and_release(athlete_features, features_df, "starter-features")


def _fit_coefficients(features_df: DataFrame) -> list[float]:
    """Fit the intercept and weights, rounded so they don't depend on floating-point summation order."""
    train_df = features_df.filter("NOT is_test AND field_size > 1")
    if train_df.select("won").distinct().count() < 2:
        return [0.0, 1.0]
    examples = train_df.select(
        array_to_vector(F.col("features")).alias("features"),
        F.expr("double(won) AS label"),
    )
    model = LogisticRegression(regParam=1e-3).fit(examples)
    return [
        round(float(weight), 3) for weight in (model.intercept, *model.coefficients)
    ]


def forecast_wins(results: DataFrame) -> DataFrame:
    """Predict each starter's ``win_probability`` with a model trained on the seasons before ``FIRST_TEST_SEASON``."""
    features_df = _with_features(materialize(_get_starters(results), "starters"))
    intercept, *weights = _fit_coefficients(features_df)
    logit = sum(
        (weight * F.col("features")[index] for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    scored = features_df.withColumn("score", 1 / (1 + F.exp(-logit)))
    race_totals = scored.groupBy(*RACE_KEY).agg(F.expr("sum(score) AS race_score"))
    return lookup_join(scored, race_totals, RACE_KEY).selectExpr(
        "result_id",
        "season",
        "name",
        "won",
        "is_test",
        "score / race_score AS win_probability",
    )
