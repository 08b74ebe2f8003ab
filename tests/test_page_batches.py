"""Tests that Arrow batches sent to Python workers are limited to a few megabytes. The pages are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapwise.sources.pages import parse_fetches

PAGES, PAGE_BYTES = 200, 100_000


@pytest.mark.parametrize("chosen, limit", [(None, 4 << 20), ("1m", 1 << 20)])
def test_page_batch_size_is_bounded(spark, monkeypatch, chosen, limit):
    def measure_batch_bytes(batch: pa.Array) -> pa.Array:
        return pa.array([batch.nbytes] * len(batch))

    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", chosen)
    monkeypatch.setattr("lapwise.sources.pages.spread", lambda df, *cols: df)
    metadata_exprs = (
        f"string(id) AS {column}"
        for column in ("url", "parent_url", "kind", "fetched_at")
    )
    pages_df = session.range(PAGES, numPartitions=1).selectExpr(
        "id AS page_id",
        *metadata_exprs,
        "200 AS http_status",
        f"rpad(string(id), {PAGE_BYTES}, 'x') AS html",
    )
    batch_sizes = [
        row.content
        for row in parse_fetches(
            pages_df, F.arrow_udf(measure_batch_bytes, "long")
        ).collect()
    ]
    assert len(batch_sizes) == PAGES and max(batch_sizes) < limit + 2 * PAGE_BYTES
