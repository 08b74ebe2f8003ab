"""Small synthetic test corpora. All text is generated from syllables."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import sql

_SYLLABLES = "ka lo mi nu pe ra si tu vo ze bä dé".split()
_FUNCTION_WORDS = "the of and to in is".split()
# Names that the operators use for their intermediate columns.
_INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "variant",
    "rank",
    "bucket",
    "key",
    "draw",
    "verdict",
    "host",
    "wrapper",
    "a.b",
)


def make_words(num_words: int, seed: object) -> list[str]:
    """Generate prose-like words. Sequences from different seeds share no long n-grams."""
    rng = random.Random(str(seed))
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if index % 5 == 2
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for index in range(num_words)
    ]


def make_prose(num_words: int, seed: object) -> str:
    return " ".join(make_words(num_words, seed))


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    ids = [doc_id for doc_id, _ in rows]
    texts = [text for _, text in rows]
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add columns that collide with the internal names and ``output_cols``, plus a map and an all-null column."""
    extra_cols = {
        name: F.lit("extra") for name in (*_INTERNAL_COLUMN_NAMES, *output_cols)
    }
    return df.withColumns(
        extra_cols
        | {
            "tags": F.create_map(F.lit("a"), F.lit(1)),
            "lang": F.lit(None).cast("string"),
        }
    )


def assert_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == "extra" and row["lang"] is None
        for row in rows
        for name in _INTERNAL_COLUMN_NAMES
    )


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(sql.load_query(query_name)))


def plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not any(node in plan(df) for node in ("EvalPython", "InArrow", "InPandas"))
