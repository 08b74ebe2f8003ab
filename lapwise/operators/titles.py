"""Standardization of the event title variants used by sites and exports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.events import event_instance
from lapwise.operators.relational import union_all


def with_standard_event(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Derive ``event``, its instance and a ``known`` flag from ``raw_title``. Unknown titles pass through unchanged."""
    return df.join(aliases, "raw_title", "left").withColumns(
        {
            "known": F.expr("event IS NOT NULL"),
            "event": F.expr("coalesce(event, raw_title)"),
            "instance_of_event_in_competition": event_instance(F.col("raw_title")),
        }
    )


def count_unknown_titles(
    sources: Mapping[str, DataFrame], aliases: DataFrame
) -> DataFrame:
    """Count the occurrences, per source, of each ``raw_title`` that is missing from ``aliases``."""
    titles = union_all(
        df.select(F.lit(source).alias("source"), "raw_title")
        for source, df in sources.items()
    )
    return (
        titles.groupBy("source", "raw_title")
        .agg(F.expr("count(*) AS occurrences"))
        .join(aliases, "raw_title", "left_anti")
        .selectExpr("source", "raw_title AS title", "occurrences")
    )
