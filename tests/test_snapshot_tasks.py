"""Tests that snapshot write tasks are sized for the row count after results are exploded into laps."""

from pyspark.sql import functions as F

from lapwise.plans.datasets import publish_datasets
from lapwise.sources.tables import Inputs
from lapwise.sources.warehouse import Warehouse
from tests.support.compare import values
from tests.support.tables import make_heats


def test_lap_rows_per_write_task_are_bounded(spark, tables, out_dir, monkeypatch):
    monkeypatch.setattr(
        "lapwise.sources.name_buckets._LENGTHENED_PER_TASK", 10, raising=False
    )
    warehouse = Warehouse(spark, out_dir)
    publish_datasets(
        Inputs(spark, tables(**make_heats(30), featured_athletes=[])), warehouse
    )
    rows_per_file_df = (
        warehouse.laptimes_snapshot("full").read().groupBy(F.input_file_name()).count()
    )
    counts = [count for (count,) in values(rows_per_file_df, "count")]
    assert sum(counts) == 30 * 6 * 9 and max(counts) <= 2 * 10 * 9
