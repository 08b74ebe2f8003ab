"""Group the variants of an athlete's name by fuzzy matching, for results whose ids are missing or inconsistent.

Sites write 'AdaEXAMPLE', 'EXAMPLEAda' or 'AdaExample', with or without accents. Jobs keyed on the exact name would
split such an athlete's history across those variants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.text import remove_white_space
from lapwise.operators import graphs
from lapwise.operators.athletes import filter_individual_races
from lapwise.operators.relational import lookup_join
from lapwise.operators.spelling import spelling_links
from lapwise.sources.workspace import materialize

MAX_EDITS = 2
LETTERS_PER_EDIT = 8

_COMBINING_MARKS = r"\p{M}+"
_SURNAME_FIRST = r"\A(\P{Ll}{2,})(\p{Lu}\p{Ll}.*)\z"


def normalize_name(name: Column) -> Column:
    """Strip whitespace and combining marks, move a leading uppercase surname to the end, and lowercase the name."""
    stripped = F.regexp_replace(remove_white_space(name), _COMBINING_MARKS, "")
    return F.lower(F.regexp_replace(stripped, _SURNAME_FIRST, "$2$1"))


def group_name_variants(results: DataFrame, max_distance: int = MAX_EDITS) -> DataFrame:
    """Return each ``name`` and its ``races``, with its group's ``usual_name``, ``group_names`` and ``group_races``.

    Two names are linked if they have raced under the same nationality and gender and their normalized forms are close
    in edit distance; groups are the connected components. The canonical ``usual_name`` is the one with the most races,
    with ties broken by name. A result with a null nationality or gender counts as a race but creates no links.
    """
    race_counts = materialize(
        filter_individual_races(results)
        .groupBy("name", "gender", "nationality")
        .count(),
        "name-entries",
    )
    blocking_key = F.concat("gender", F.lit(" "), "nationality")
    normalized = race_counts.select(
        blocking_key.alias("kind"),
        F.col("name").alias("text"),
        normalize_name(F.col("name")).alias("form"),
    )
    components = graphs.connected_components(
        spelling_links(normalized, max_distance, LETTERS_PER_EDIT)
    )
    names = (
        race_counts.groupBy("name")
        .agg(F.expr("sum(count) AS races"))
        .join(components.withColumnRenamed("node", "name"), "name", "left")
        .selectExpr("name", "races", "coalesce(root, name) AS root")
    )
    names = materialize(names, "grouped-names")
    groups = names.groupBy("root").agg(
        F.expr("min(struct(-races, name)).name AS usual_name"),
        F.expr("count(*) AS group_names"),
        F.expr("sum(races) AS group_races"),
    )
    return lookup_join(names, groups, ["root"]).drop("root")


def with_canonical_names(df: DataFrame, name_groups: DataFrame) -> DataFrame:
    """Replace each ``name`` in results or requests with its canonical name from ``group_name_variants``, if any."""
    joined = lookup_join(
        df,
        name_groups.filter("name != usual_name").select("name", "usual_name"),
        ["name"],
        "left",
    )
    return joined.withColumn("name", F.coalesce("usual_name", "name")).select(
        *df.columns
    )
