"""Times written as durations ('0 days, 0:01:31.2') or as minutes and seconds ('1:31.2')."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapwise.functions.numbers import recorded_seconds
from lapwise.functions.text import bind

DURATION_PATTERN = r"\A(-?[0-9]++) days?, ([0-9]++):([0-9]++):([0-9]++(?:\.[0-9]++)?)"
MINUTES_SECONDS_PATTERN = r"\A[0-9]++:[0-9]++(?:\.[0-9]++)?\z"

# Beyond the eleventh decimal place, rounding depends only on whether any digit is nonzero.
EXCESS_PRECISION_PATTERN = r"(?<=\.[0-9]{11})0*+[1-9][0-9]*+"


def _is_duration(text: Column) -> Column:
    return text.contains(" day") & text.contains(".") & text.rlike(DURATION_PATTERN)


def _duration_to_seconds(duration: Column) -> Column:
    days, hours, minutes = (
        F.regexp_extract(duration, DURATION_PATTERN, group).try_cast("decimal(18, 0)")
        for group in (1, 2, 3)
    )
    seconds = F.regexp_replace(
        F.regexp_extract(duration, DURATION_PATTERN, 4), EXCESS_PRECISION_PATTERN, "1"
    )
    base_seconds = (days * 86400 + hours * 3600 + minutes * 60).cast("decimal(24, 0)")
    return base_seconds + seconds.try_cast("decimal(30, 12)")


def duration_seconds(text: Column) -> Column:
    """Convert a string that starts with 'D days, H:M:S' and contains a '.' to seconds. Return null otherwise."""
    return F.when(_is_duration(text), _duration_to_seconds(text).cast("double"))


def tidy_time(text: Column) -> Column:
    """Normalise a duration to seconds with three decimal places ('91.200'), leaving other strings unchanged."""

    def normalise(value: Column) -> Column:
        seconds = F.bround(_duration_to_seconds(value), 3).cast("string")
        return F.coalesce(F.when(_is_duration(value), seconds), value)

    return bind(text, normalise)


def elapsed_seconds(text: Column) -> Column:
    """Parse an elapsed time such as '53.19' or '1:02.624' into seconds. Return null if it is zero or invalid."""
    minutes, seconds = (
        F.substring_index(text, ":", count).try_cast("double") for count in (1, -1)
    )
    total_seconds = F.nullifzero(minutes * 60 + seconds)
    return F.when(text.rlike(MINUTES_SECONDS_PATTERN), total_seconds).otherwise(
        recorded_seconds(text)
    )


def parse_finish_seconds(text: Column) -> Column:
    """Parse a finish time in any of the three supported formats into seconds. Return null if it is invalid."""
    return F.coalesce(elapsed_seconds(text), duration_seconds(text))
