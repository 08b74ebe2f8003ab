"""Tests that a page batch is never fully materialized as Python objects. The HTML is synthetic."""

import tracemalloc

import pyarrow as pa

from lapwise.sources import markup

LINE = '<tr class="tablecol">' + "<td><span>[1]</span> 18.20 (9.10)</td>" * 5
PAGE = f'<table cellspacing="0" align="Center">{LINE * 4}</table>'


def measure_peak_bytes(monkeypatch, parser, num_pages: int) -> int:
    monkeypatch.setattr(markup.F, "arrow_udf", lambda function, result_type: function)
    batch = pa.array([PAGE] * num_pages + [None])
    expected = parser(batch[:1]).to_pylist() * num_pages + [None]
    tracemalloc.start()
    try:
        actual, (_, peak) = parser(batch), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual.to_pylist() == expected
    return peak


def test_round_page_parser_memory_does_not_scale_with_batch_size(monkeypatch):
    assert measure_peak_bytes(
        monkeypatch, markup.race_tables, 1000
    ) < 2 * measure_peak_bytes(monkeypatch, markup.race_tables, 100)


def test_split_page_parser_memory_does_not_scale_with_batch_size(monkeypatch):
    assert measure_peak_bytes(
        monkeypatch, markup.lap_grid, 1000
    ) < 2 * measure_peak_bytes(monkeypatch, markup.lap_grid, 100)
