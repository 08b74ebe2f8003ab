"""Parse numbers from scraped text. Invalid input yields null, never NaN or an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts 'nan', 'inf', '9.5d' and hexadecimal, none of which is a valid measurement.
NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
PLAIN_SECONDS_PATTERN = r"\A[1-9][0-9]?\.[0-9]++\z"


def number(text: Column) -> Column:
    """Parse decimal or scientific notation as a finite double. Leading and trailing spaces are allowed."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def whole_number(text: Column) -> Column:
    """Parse a string such as '2' or '2.0' as an integer. Return null if the fractional part is nonzero."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (value % 1 == 0), value).try_cast("int")


def recorded_seconds(text: Column) -> Column:
    """Parse a lap time as a double. Zero becomes null, as the timing system writes it for a missed reading."""
    return F.when(text.rlike(PLAIN_SECONDS_PATTERN), text.try_cast("double")).otherwise(
        F.nullifzero(number(text))
    )


def recorded_position(text: Column) -> Column:
    """Parse a position as an integer, treating zero as null. Single digits take a fast path that skips the regex."""
    is_single_digit = (F.octet_length(text) == 1) & text.between("1", "9")
    return F.when(is_single_digit, text.try_cast("int")).otherwise(
        F.nullifzero(whole_number(text))
    )
