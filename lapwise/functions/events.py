"""Column expressions for parsing and classifying event titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.domain import HALF_LAP_EVENTS, INDIVIDUAL_EVENTS

# Menu entries that link to standings or brackets instead of races, matched by exact title or by substring.
UNSUPPORTED_TITLES = (
    "TeamClassification",
    "OverallClassification",
    "BRACKET#1",
    "BRACKET#2",
    "REPECHAGE",
    "",
)
UNSUPPORTED_TITLE_SUBSTRINGS = ("FINAL", "TeamChampionship")


def is_treatable(title: Column) -> Column:
    """Return whether a title, with whitespace already removed, names an event with races. Case-sensitive."""
    return ~(
        title.isin(*UNSUPPORTED_TITLES)
        | title.rlike("|".join(UNSUPPORTED_TITLE_SUBSTRINGS))
    )


def event_instance(title: Column) -> Column:
    """Extract the instance number (1 or 2) of a distance held twice in a competition, or -1 if the title has none."""
    return F.when(title.contains("(1)"), 1).when(title.contains("(2)"), 2).otherwise(-1)


def is_individual(event_col: str = "event") -> Column:
    """Return whether ``event_col`` holds one of the individual events."""
    return F.col(event_col).isin(*INDIVIDUAL_EVENTS)


def is_full_lap(event_col: str = "event", lap_col: str = "lap") -> Column:
    """Return whether a split covers a full lap. False for the first split of events that start with a half lap."""
    return (F.col(lap_col) > 1) | ~F.col(event_col).isin(*HALF_LAP_EVENTS)
