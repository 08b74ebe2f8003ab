"""Jobs that compare athletes and resolve their identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.operators import name_variants, rivals
from lapwise.operators.athletes import TIME_METRICS
from lapwise.operators.neighbours import nearest_neighbours
from lapwise.plans.athletes import athlete_vs_field
from lapwise.sources.tables import Inputs

SIMILAR_ATHLETES = 5


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of every pair of athletes who have met in individual races."""
    return rivals.compute_head_to_head(Inputs(spark, data_dir).results)


def athlete_strength_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate all athletes, weighting each win by the opponent's strength."""
    return rivals.compute_strength_ratings(Inputs(spark, data_dir).results)


def athlete_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings of each athlete's name, which would otherwise split one history across several profiles."""
    return rivals.resolve_identity_groups(Inputs(spark, data_dir).results)


def athlete_spelling_groups(
    spark: SparkSession, data_dir: str, max_distance: int = name_variants.MAX_EDITS
) -> DataFrame:
    """Group names that differ only by word order, case or a typo, and map each to its canonical spelling."""
    return name_variants.group_name_variants(
        Inputs(spark, data_dir).results, max_distance
    )


def similar_athletes(
    spark: SparkSession, data_dir: str, exact: bool = True
) -> DataFrame:
    """Find each athlete's five nearest same-gender neighbours by rank in start time, top speeds and early pace."""
    feature_vector = F.sort_array(F.collect_list(F.struct("metric", "share_faster")))[
        "share_faster"
    ]
    vectors_df = (
        athlete_vs_field(spark, data_dir)
        .groupBy("name", "gender")
        .agg(feature_vector.alias("point"))
    )
    complete_df = vectors_df.filter(F.size("point") == len(TIME_METRICS))
    return nearest_neighbours(
        complete_df, "gender", len(TIME_METRICS), SIMILAR_ATHLETES, exact=exact
    )
