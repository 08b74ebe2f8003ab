"""Cluster Parquet data by a column so that selective reads, such as one athlete's rows, can skip the rest.

Rows are co-located by value, sorted, and written in small row groups and pages. Parquet's built-in indexes then serve
an equality filter: min/max statistics prune each file to one row group, the Bloom filter eliminates that row group in
every non-matching file, and the page index locates the rows within it. Secondary columns sort the rows within a value,
so that a subset of a very frequent value, such as one round of a league, can also be read selectively.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.operators.relational import shuffle_with_packed_strings

# Clustering columns for tables that are queried by round or race.
BY_ROUND = ("competition", "round")

ROW_GROUP_ROWS = 50_000
PAGE_ROWS = 1_000

# Maximum number of values pushed down in a scan filter. Above this, the table is fully scanned and filtered by a join.
MAX_PUSHED_VALUES = 2_000


def data_skipping_options(
    column: str, *secondary_columns: str
) -> dict[str, str | int | float | bool]:
    """Return the Parquet write options for data ``clustered`` by these columns."""
    return {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.page.row.count.limit": PAGE_ROWS,
        # Parquet omits the Bloom filter for dictionary-encoded columns, and reads dictionaries before any filter.
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in (column, *secondary_columns)
        },
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": 0.02 / MAX_PUSHED_VALUES,
        # Each row group uses the smallest candidate Bloom filter that fits its values; candidates halve in size.
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": 1 << 18,
        f"parquet.bloom.filter.candidates.number#{column}": 8,
    }


def clustered(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance into sorted, evenly sized partitions. Only a skewed value of the first column spans several."""
    return shuffle_with_packed_strings(
        df,
        lambda packed_df: packed_df.hint("rebalance", columns[0]).sortWithinPartitions(
            *columns
        ),
        columns,
    )


def build_pushdown_filter(columns: Sequence[str], df: DataFrame) -> Column:
    """Build a scan filter that matches at least the values of the string ``columns`` in ``df``, including null.

    The filter covers as many leading columns as ``MAX_PUSHED_VALUES`` allows.
    """
    distinct_values = (
        df.select(F.posexplode(F.array(*columns)))
        .distinct()
        .orderBy("pos")
        .take(MAX_PUSHED_VALUES + 1)
    )
    num_pushed_columns = (
        len(columns)
        if len(distinct_values) <= MAX_PUSHED_VALUES
        else distinct_values[-1].pos
    )

    def build_predicate(column_index: int) -> Column:
        column = F.col(columns[column_index])
        values = [value for pos, value in distinct_values if pos == column_index]
        predicate = column.isin([value for value in values if value is not None])
        return predicate | column.isNull() if None in values else predicate

    return reduce(and_, map(build_predicate, range(num_pushed_columns)), F.lit(True))
