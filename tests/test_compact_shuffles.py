"""Check that string columns are packed into one for shuffles and unpacked losslessly. Edge cases are synthetic."""

from itertools import product

from lapwise.operators import laps
from lapwise.sources.clustering import BY_ROUND, clustered
from lapwise.sources.tables import Inputs
from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.costs import physical_plan, get_shuffle_metric
from tests.support.tables import make_heats, result, split

EDGE_CASE_TEXTS = [
    None,
    "",
    "%",
    ";",
    "%s",
    "%p",
    "%;",
    ";;",
    "1;2",
    "9%",
    " 9.5 ",
    "Žör\n",
    "3",
]


def make_edge_case_race() -> dict[str, list[dict]]:
    lanes = [
        ([first] * 3, ("2", "9.1", "18.2"), [last] * 3)
        for first, last in product(EDGE_CASE_TEXTS, repeat=2)
    ]
    splits = [
        split(i, i % 13 + 1, *cells, race=i // 13) for i, cells in enumerate(lanes)
    ]
    starts = enumerate(product(range(13), (1, 2, 3, 12)))
    return {
        "race_results": [
            result(i, "Ada", lane, race=race) for i, (race, lane) in starts
        ],
        "race_splits": splits,
    }


def test_clustering_halves_shuffle_size_and_preserves_strings(spark, tables):
    splits_df = Inputs(spark, tables(**make_edge_case_race())).splits
    assert_same_rows(clustered(splits_df, BY_ROUND), splits_df)
    assert (
        get_shuffle_metric(clustered(splits_df, BY_ROUND), "dataSize")
        < get_shuffle_metric(splits_df.repartition("round"), "dataSize") / 2
    )


def test_unpacking_avoids_interpreted_lambda_functions(spark, tables):
    assert "lambdafunction" not in physical_plan(
        clustered(Inputs(spark, tables(**make_heats(1))).splits, BY_ROUND)
    )


def test_lap_join_shuffles_fewer_bytes_than_repartitioning_splits(spark, tables):
    inputs = Inputs(spark, tables(**make_heats(10, laps=30, elapsed="1:02.62")))
    baseline_bytes = get_shuffle_metric(inputs.splits.repartition("race"), "dataSize")
    assert (
        get_shuffle_metric(laps.with_laps(inputs.results, inputs.splits), "dataSize")
        < 0.8 * baseline_bytes
    )


def test_delimiters_in_cell_do_not_shift_other_lanes(spark, tables):
    inputs = Inputs(spark, tables(**make_edge_case_race()))
    cells_df = laps.lap_cells(inputs.results, inputs.splits)
    expected = run_sql("athlete_lap_cells", inputs.data_dir)
    assert_same_rows(cells_df.select(*expected.column_names), expected)
    exploded_df = laps.with_laps(inputs.results, inputs.splits).selectExpr(
        "result_id", "explode(laps)"
    )
    expected_cells = values(
        cells_df, "result_id", "lap", "lap_position", "laptime", "elapsed_text"
    )
    assert values(exploded_df.select("result_id", "key", "value.*")) == expected_cells
