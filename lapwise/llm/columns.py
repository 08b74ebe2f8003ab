"""Column expressions and projections shared by the operators. None of them runs Python on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Coalesce null text to the empty string."""
    return F.coalesce(text, F.lit(""))


def nest_row(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct and add temporary columns beside it, avoiding name collisions."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items())
    )


def unnest_row(df: DataFrame, outputs: dict[str, Column] | None = None) -> DataFrame:
    """Flatten the ``row`` struct and append ``outputs``. An output replaces any column with the same name."""
    passthrough = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower(): column.alias(name)
        for name, column in [*passthrough.items(), *(outputs or {}).items()]
    }
    return df.select(*columns.values())
