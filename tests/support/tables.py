"""Build small input tables. All names, sites and results in the tests are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapwise.domain import SPLIT_METRICS, ROUND_KEY, lane_column
from lapwise.schemas import INPUT_TABLES

APRIL = datetime(2021, 4, 1)
JULY = datetime(2021, 7, 1)

RACE = {
    "season": "2018-2019",
    "competition": "Test Cup",
    "event": "1000m",
    "instance_of_event_in_competition": -1,
    "gender": "w",
    "round": "Heats",
    "race": 1,
}

_NON_NULL_COLUMNS = {
    "race_results": {"result_id", "scraped_at", *RACE} - {"gender"},
    "race_splits": {"split_id", "lap", "scraped_at", *RACE} - {"gender", "race"},
    "site_pages": {"page_id", "url", "kind", "fetched_at"},
    "export_files": {"file_id", "file_name", "kind", "written_at"},
    "profile_requests": {"request_id", "requested_at"},
}


def result(
    result_id: int, name: str | None = "Ada", start_pos: int | None = 1, **columns
) -> dict:
    return {
        "result_id": result_id,
        **RACE,
        "name": name,
        "start_pos": start_pos,
        "scraped_at": APRIL,
        **columns,
    }


def split(split_id: int, lap: int, *lanes: Sequence[str | None], **columns) -> dict:
    """Build a split row. Each lane is given as its position, lap time and, optionally, elapsed time."""
    cells = {
        lane_column(lane, metric): text
        for lane, texts in enumerate(lanes, 1)
        for metric, text in zip(SPLIT_METRICS, texts)
    }
    return {
        "split_id": split_id,
        **RACE,
        "lap": lap,
        **cells,
        "scraped_at": APRIL,
        **columns,
    }


def make_heats(
    num_races: int, laps: int = 9, elapsed: str | None = None
) -> dict[str, list[dict]]:
    """Build results and splits for races among the same six skaters, with a distinct lap time per split row."""
    results, splits = [], []
    for race in range(num_races):
        places = [str((lane + race) % 6 + 1) for lane in range(6)]
        for lane, place in enumerate(places):
            results.append(
                result(len(results), f"Skater{lane}", lane + 1, place=place, race=race)
            )
        for lap in range(1, laps + 1):
            lanes = ((place, f"9.{len(splits):04}", elapsed) for place in places)
            splits.append(split(len(splits), lap, *lanes, race=race))
    return {"race_results": results, "race_splits": splits}


def make_page(
    page_id: int,
    kind: str,
    url: str,
    html: str | None,
    parent_url: str | None = None,
    **columns,
) -> dict:
    page = {
        "page_id": page_id,
        "kind": kind,
        "url": url,
        "html": html,
        "parent_url": parent_url,
    }
    return {**page, "fetched_at": JULY, "http_status": 200, **columns}


def make_export(
    file_id: int, csv_text: str | None, kind: str = "results", **columns
) -> dict:
    file = {
        "file_id": file_id,
        "file_name": f"{file_id}.csv",
        "kind": kind,
        "csv_text": csv_text,
    }
    return {**file, "written_at": APRIL, **columns}


def _to_arrow(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(table, rows), INPUT_TABLES[table])


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def round_key(row: dict) -> tuple:
    return tuple(row[column] for column in ROUND_KEY)


def stored_rounds(data_dir: str) -> set[tuple]:
    """Return the stored round keys, excluding those with a null gender because they never match in a join."""
    return {
        round_key(row)
        for row in read_rows(data_dir, "race_results")
        if row["gender"] is not None
    }


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Append a Parquet file to each given table and create any other missing input tables as empty."""
    for table in INPUT_TABLES:
        table_dir = folder / f"{table}.parquet"
        if table in rows or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow(table, rows.get(table, [])),
                table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet",
            )
    return str(folder)


def make_dirty_tables(data_dir: str) -> dict[str, list[dict]]:
    """Read the input tables and inject duplicate rows with new IDs, random nulls and skew on one athlete name."""
    rng = random.Random(7)
    tables = {table: read_rows(data_dir, table) for table in INPUT_TABLES}
    for table, required_columns in _NON_NULL_COLUMNS.items():
        rows, id_column = tables[table], INPUT_TABLES[table].names[0]
        max_id = max(row[id_column] for row in rows)
        sampled_rows = rng.sample(rows, max(len(rows) // 10, 3))
        duplicates = [
            {**row, id_column: max_id + offset}
            for offset, row in enumerate(sampled_rows, 1)
        ]
        # Skip the few top-level pages: corrupting one would make the whole site unreachable.
        for row in (
            row
            for row in rows + duplicates
            if row.get("kind") not in ("home", "season", "competition")
        ):
            row.update(
                {
                    column: None
                    for column in row
                    if column not in required_columns and rng.random() < 0.03
                }
            )
        rows += duplicates
    tables["profile_requests"] += tables["profile_requests"][:5]
    for row in tables["race_results"][::3]:
        row["name"] = tables["featured_athletes"][0]["name"]
    return tables
