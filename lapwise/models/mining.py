"""Extract time-series features from race positions and lap times, and select those that predict finishing place.

Each feature gets a univariate test for correlation with the place. The false discovery rate across
all tests is controlled with the Benjamini-Yekutieli procedure, which allows for dependence between
features. The last lap is excluded to avoid target leakage: the position after it is the place itself.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import EVENT_LAPS, IMPLAUSIBLE_LAPTIME
from lapwise.functions.numbers import whole_number
from lapwise.functions.text import to_sql_literals

# Pickle the feature functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FALSE_DISCOVERY_RATE = 0.05

# With millions of races every feature is significant, so also require a minimum effect size.
MIN_CORRELATION = 0.1


def _to_padded_frame(series: pd.Series) -> pd.DataFrame:
    """Convert a batch of series to a DataFrame with one row per series, padded with NaN."""
    return pd.DataFrame(series.tolist(), dtype=float).reindex(
        columns=range(max(EVENT_LAPS.values()))
    )


def _last_valid_value(values: pd.DataFrame) -> pd.Series:
    return values.ffill(axis=1).iloc[:, -1]


def _true_fraction(mask: pd.DataFrame, values: pd.DataFrame) -> pd.Series:
    return mask.sum(axis=1) / values.count(axis=1)


def _longest_run(mask: pd.DataFrame) -> pd.Series:
    running_count = mask.cumsum(axis=1)
    return (running_count - running_count.where(~mask, 0).cummax(axis=1)).max(axis=1)


def _extract_shape_features(values: pd.DataFrame) -> pd.DataFrame:
    """Compute generic time-series features per row. A feature is NaN if the series is too short for it."""
    length = values.count(axis=1)
    diffs = values.diff(axis=1)
    steps = values * 0 + values.columns.to_numpy()
    centred, centred_steps = (
        frame.sub(frame.mean(axis=1), axis=0) for frame in (values, steps)
    )
    row_min = values.min(axis=1)
    row_max = values.max(axis=1)
    return pd.DataFrame(
        {
            "mean": values.mean(axis=1),
            "stddev": values.std(axis=1, ddof=0),
            "slope": (centred * centred_steps).sum(axis=1)
            / (centred_steps**2).sum(axis=1),
            "autocorrelation": (centred * centred.shift(axis=1)).sum(axis=1)
            / (centred**2).sum(axis=1),
            "median": values.median(axis=1),
            "min": row_min,
            "max": row_max,
            "range": row_max - row_min,
            "first": values[0],
            "last": _last_valid_value(values),
            "early_mean": values[centred_steps < 0].mean(axis=1),
            "late_mean": values[centred_steps > 0].mean(axis=1),
            "min_location": steps[values.eq(row_min, axis=0)].min(axis=1) / length,
            "max_location": steps[values.eq(row_max, axis=0)].min(axis=1) / length,
            "mean_change": diffs.mean(axis=1),
            "mean_absolute_change": diffs.abs().mean(axis=1),
            "roughness": (diffs**2).mean(axis=1) ** 0.5,
            "largest_rise": diffs.max(axis=1),
            "largest_drop": -diffs.min(axis=1),
            "last_change": _last_valid_value(diffs),
            "rising_share": _true_fraction(diffs > 0, diffs),
            "falling_share": _true_fraction(diffs < 0, diffs),
            "longest_fall": _longest_run(diffs < 0),
        }
    )


def _extract_series_features(positions: pd.Series, laptimes: pd.Series) -> pd.DataFrame:
    positions_pdf = _to_padded_frame(positions)
    shape_features = [
        _extract_shape_features(positions_pdf).add_prefix("position_"),
        _extract_shape_features(_to_padded_frame(laptimes)).add_prefix("laptime_"),
    ]
    return pd.concat(shape_features, axis=1).assign(
        leading_share=_true_fraction(positions_pdf == 1, positions_pdf),
        top_two_share=_true_fraction(positions_pdf <= 2, positions_pdf),
        longest_lead=_longest_run(positions_pdf == 1),
    )


_SERIES_FEATURES = tuple(
    _extract_series_features(pd.Series([[1.0]]), pd.Series([[1.0]]))
)
FEATURES = ("start_lane", "start_time", *_SERIES_FEATURES)

# Two-sided p-value of a standard normal z, approximated with formula 7.1.26 of Abramowitz and Stegun.
_P_VALUE_SQL = """transform(
    array(1 / (1 + 0.3275911D * z / sqrt(2D))),
    t -> t * (0.254829592D + t * (-0.284496736D + t * (1.421413741D + t * (-1.453152027D + t * 1.061405429D))))
)[0] * exp(-z * z / 2)"""


def extract_features(lap_series: DataFrame) -> DataFrame:
    """Compute all ``FEATURES`` as the array column ``features`` for each result with a numeric place.

    Null positions and implausible times are skipped, and the first lap time is a separate feature.
    """
    num_laps_sql = "size(position_series)"
    positions = F.expr(f"array_compact(slice(position_series, 1, {num_laps_sql} - 1))")
    laptimes = F.expr(
        f"filter(slice(lap_time_series, 2, {num_laps_sql} - 2), each -> each > {IMPLAUSIBLE_LAPTIME})"
    )
    features_udf = F.pandas_udf(
        _extract_series_features,
        ", ".join(f"{feature} DOUBLE" for feature in _SERIES_FEATURES),
    )
    return (
        lap_series.withColumn("place", whole_number(F.col("place")))
        .where("place >= 1")
        .withColumn("shape", features_udf(positions, laptimes))
        .withColumn("features", F.expr("array(start_pos, lap_time_series[0], shape.*)"))
        .select("result_id", "event", "place", "is_test", "features")
    )


def compute_feature_relevance(features_df: DataFrame) -> DataFrame:
    """Compute each feature's training-set correlation with the place per event, and flag selected features as ``kept``.

    ``test_correlation`` is measured on the held-out races and does not affect the selection.
    """

    def pearson_sql(condition: str) -> str:
        moments = [
            f"regr_{moment}(place, value) FILTER (WHERE {condition})"
            for moment in ("sxy", "sxx", "syy")
        ]
        return "try_divide({}, sqrt({} * {}))".format(*moments)

    num_tests = len(FEATURES)
    alpha_per_rank = (
        FALSE_DISCOVERY_RATE
        / num_tests
        / sum(1 / rank for rank in range(1, num_tests + 1))
    )
    cutoff_rank_sql = f"max(if(p_value <= feature_rank * {alpha_per_rank}, feature_rank, 0)) OVER (PARTITION BY event)"
    return (
        features_df.selectExpr(
            "event", "place", "is_test", "posexplode(features) AS (feature_no, value)"
        )
        .groupBy("event", "feature_no")
        .agg(
            F.expr("count(value) FILTER (WHERE NOT is_test) AS training_rows"),
            F.expr(f"{pearson_sql('NOT is_test')} AS correlation"),
            F.expr(f"{pearson_sql('is_test')} AS test_correlation"),
        )
        .withColumn("strength", F.expr("abs(coalesce(correlation, 0D))"))
        .withColumn(
            "z",
            F.expr(
                "atanh(least(strength, 1 - 1e-15)) * sqrt(greatest(training_rows - 3, 0))"
            ),
        )
        .selectExpr(
            "*",
            f"{_P_VALUE_SQL} AS p_value",
            "row_number() OVER (PARTITION BY event ORDER BY round(z, 9) DESC, feature_no) AS feature_rank",
        )
        .selectExpr(
            "event",
            "feature_no",
            f"array({to_sql_literals(FEATURES)})[feature_no] AS feature",
            "feature_rank",
            "training_rows",
            "correlation",
            "p_value",
            f"feature_rank <= {cutoff_rank_sql} AND strength >= {MIN_CORRELATION} AS kept",
            "test_correlation",
        )
    )


def select_relevant_features(
    features_df: DataFrame, relevance_df: DataFrame
) -> DataFrame:
    """Replace the ``features`` array with a name-to-value map of the features selected for the row's event."""
    selected_features = (
        relevance_df.where("kept")
        .groupBy("event")
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(feature, feature_no)))) AS kept"
            )
        )
    )
    # Safe to broadcast: one row per individual event.
    return features_df.join(F.broadcast(selected_features), "event", "left").selectExpr(
        "* EXCEPT (features, kept)",
        "transform_values(kept, (feature, feature_no) -> features[feature_no]) AS features",
    )
