"""String cleaning helpers shared by the page and file readers."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces, and the separator control characters U+001C to U+001F.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]+"

# Delimiter between the fields concatenated by ``concat_fields_sql``.
FIELD_DELIMITER = ";"


def remove_white_space(text: Column) -> Column:
    """Remove all whitespace, so 'Final A' becomes 'FinalA'."""
    return F.regexp_replace(text, WHITESPACE_PATTERN, "")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def strip_characters(text: Column, characters: str) -> Column:
    """Trim any of ``characters`` from both ends of the string."""
    return F.btrim(text, F.lit(characters))


def to_sql_literals(constants: Iterable[str]) -> str:
    """Format trusted library constants as comma-separated SQL string literals. Not safe for data: nothing is escaped."""
    return ", ".join(f"'{constant}'" for constant in constants)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def concat_fields_sql(columns: Iterable[str], numbers: bool = False) -> str:
    """Build SQL that concatenates string columns, avoiding per-column offset and padding overhead in shuffled rows.

    Percent signs are escaped as '%p' and the delimiter as '%s'; null is encoded as a lone '%'. Set ``numbers`` for
    fields that are only parsed as numbers and never unescaped. Their percent signs are left as is, because a value
    that contains one is non-numeric either way.
    """
    field_exprs = (
        f"`{column}`" if numbers else f"replace(`{column}`, '%', '%p')"
        for column in columns
    )
    escaped_fields = ", ".join(
        f"replace({text}, '{FIELD_DELIMITER}', '%s')" for text in field_exprs
    )
    return f"array_join(array({escaped_fields}), '{FIELD_DELIMITER}', '%')"


def extract_field_sql(fields_expr: str, index: str) -> str:
    """Build SQL that extracts a ``concat_fields_sql`` field by 1-based index. Unescape the result with ``restored``."""
    return f"substring_index(substring_index({fields_expr}, '{FIELD_DELIMITER}', {index}), '{FIELD_DELIMITER}', -1)"


def restored(text: Column) -> Column:
    """Unescape a field from ``extract_field_sql``, returning the original string or null."""
    unescaped = F.replace(
        F.replace(text, F.lit("%s"), F.lit(FIELD_DELIMITER)), F.lit("%p"), F.lit("%")
    )
    return F.when(~text.contains("%"), text).when(text != "%", unescaped)
