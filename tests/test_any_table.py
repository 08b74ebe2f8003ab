"""Tests for profiling tables with arbitrary schemas."""

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan, sqrt

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapwise.cli import main
from lapwise.plans import sql
from tests.support.compare import values

LONG = "é" * 70_000
MOMENT = datetime(1970, 1, 1, 0, 0, 1)


@pytest.fixture(scope="module")
def odd_table(spark, tmp_path_factory):
    """Return five edge-case rows. The last two are equal but differ in the sign of zero and in map key order."""
    columns = {
        "a.b `c`": [1.0, inf, nan, 0.0, -0.0],
        "big": [2**62, 2**62 + 1, None, 0, 0],
        "price": [Decimal("1.50"), Decimal("2.50"), None, None, None],
        "text": ["", "e\N{COMBINING ACUTE ACCENT}", LONG + "!", LONG, LONG],
        "seen": [MOMENT, MOMENT.replace(microsecond=2), None, None, None],
        "list": [[], [None], None, [nan, 0.0], [nan, -0.0]],
        "day": [date(2020, 1, 1)] * 5,
        "tags": pa.array(
            [[], None, None, [("a", 1), ("b", 2)], [("b", 2), ("a", 1)]],
            pa.map_(pa.string(), pa.int8()),
        ),
        "raw": [b"\xff", b"\xfe", None, b"", b""],
    }
    path = tmp_path_factory.mktemp("odd") / "table.parquet"
    pq.write_table(pa.table(columns), path)
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    return session.read.parquet(str(path))


def test_profile_table_command_writes_full_report_for_csv_directory(
    spark, tmp_path, out_dir
):
    lines = [
        f'{n},{n**3},"say ""hi"", then go",{"x" if n < 2 else ""}' for n in range(41)
    ]
    (tmp_path / "own").mkdir()
    (tmp_path / "own" / "part.csv").write_text(
        "\n".join(["lap no,cube,note,rare", *lines])
    )
    main(["profile_table", str(tmp_path / "own"), "--out-dir", out_dir])

    def read_section(name: str):
        return spark.read.parquet(f"{out_dir}/{name}/*")

    assert values(read_section("quantiles"))[1] == ("lap no", 41, 2, 10, 20, 30, 38)
    assert values(read_section("correlations")) == [
        ("lap no", "cube", 41, pytest.approx(0.9145, abs=0.01), 1, 1)
    ]
    assert ("note", 1, 'say "hi", then go', 41) in values(read_section("top_values"))
    assert read_section("top_values").count() == 10 + 10 + 1 + 1
    alerts = set(values(read_section("warnings"), "column_name", "alert"))
    assert {
        ("note", "constant"),
        ("rare", "sparse"),
        ("lap no", "strongly_associated"),
    } <= alerts
