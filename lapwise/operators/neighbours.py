"""k-nearest-neighbour search in the unit cube, without an all-pairs comparison.

Points that are close in space are close on at least one of a few shifted Z-order curves (Chan, 1998; Zhang et al.,
2012). Comparing each point with those just before and after it on each curve takes a few sorts, and finds nearly
all true neighbours. It also gives an upper bound on their distance. The exact search then scans the grid cells
within that radius. The grid resolution adapts to each point, so dense regions cost no more.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.ordering import with_row_number
from lapwise.operators.relational import TILE_KEY, in_tiles
from lapwise.sources.workspace import materialize

NUM_CURVES = 6
NEIGHBOUR_WINDOW = 20
SEGMENT_SIZE = 20_000

_BITS_PER_AXIS = 12
_FINEST_GRID = 40
_POINTS_PER_TILE = 1_000


def _project_to_z_curves(points: DataFrame, dimensions: int, curves: int) -> DataFrame:
    """Return one row per point and ``curve``, with its Z-value ``z``: the interleaved bits of its shifted coordinates."""
    rng = random.Random(0)
    shifts = F.lit([[rng.random() for _ in range(dimensions)] for _ in range(curves)])
    cell_exprs = [
        f"floor((point[{axis}] + shift[{axis}]) * {2 ** (_BITS_PER_AXIS - 1)}) AS cell{axis}"
        for axis in range(dimensions)
    ]
    bit_exprs = (
        f"shiftleft(bigint(bit_get(cell{axis}, bit)), bit * {dimensions} + {axis})"
        for axis in range(dimensions)
    )
    z_value_sql = f"aggregate(sequence(0, {_BITS_PER_AXIS - 1}), 0L, (z, bit) -> z + {' + '.join(bit_exprs)}) AS z"
    shifted = points.select("*", F.posexplode(shifts).alias("curve", "shift"))
    return shifted.selectExpr("*", *cell_exprs).selectExpr(
        *points.columns, "curve", z_value_sql
    )


def _distance_sql(other_column: str, dimensions: int) -> str:
    return f"sqrt({' + '.join(f'pow(point[{axis}] - {other_column}[{axis}], 2)' for axis in range(dimensions))})"


def _select_k_nearest(candidates: DataFrame, k: int) -> DataFrame:
    rank_sql = "row_number() OVER (PARTITION BY name ORDER BY distance, neighbour) AS neighbour_rank"
    return candidates.selectExpr("*", rank_sql).filter(f"neighbour_rank <= {k}")


def _search_along_curves(
    points: DataFrame, dimensions: int, k: int, curves: int, reach: int, stretch: int
) -> DataFrame:
    """Find the approximate nearest neighbours among each point's ``reach`` predecessors and successors on all curves.

    The curves are partitioned into segments of ``stretch`` rows. Each segment also gets copies of the ``reach`` points
    beyond either end, so the result doesn't depend on the segment boundaries.
    """
    numbered = with_row_number(
        _project_to_z_curves(points, dimensions, curves),
        ["group", "curve", "z", "point", "name"],
    )
    segments_sql = f"explode(sequence(greatest(row_no - {reach}, 0) DIV {stretch}, (row_no + {reach}) DIV {stretch}))"
    window_sql = f"PARTITION BY stretch, group, curve ORDER BY row_no ROWS BETWEEN {reach} PRECEDING AND {reach} FOLLOWING"
    distances_sql = f"""transform(
        filter(nearby, other -> other.name != name),
        other -> struct({_distance_sql("other.point", dimensions)} AS distance, other.name AS neighbour)
    )"""
    candidates = (
        numbered.selectExpr("*", f"{segments_sql} AS stretch")
        .selectExpr(
            "*", f"collect_list(struct(name, point)) OVER ({window_sql}) AS nearby"
        )
        .filter(f"stretch = row_no DIV {stretch}")
        .selectExpr(
            "name",
            "group",
            "point",
            f"inline(slice(sort_array({distances_sql}), 1, {k}))",
        )
    )
    return _select_k_nearest(candidates.repartition("name").distinct(), k)


def _search_within_radius(
    points: DataFrame, approx_neighbours: DataFrame, dimensions: int, k: int
) -> DataFrame:
    """Find the exact nearest neighbours, using each point's furthest approximate neighbour as its search radius."""
    radii = approx_neighbours.groupBy("name", "group", "point").agg(
        F.expr("max(distance) * (1 + 1e-9) + 1e-15 AS radius")
    )
    resolution_sql = f"shiftleft(1L, int(greatest(0, least({_FINEST_GRID}, floor(-log2(radius)))))) AS grid"
    queries = materialize(radii.selectExpr("*", resolution_sql), "search-radii")
    resolutions = [
        resolution for (resolution,) in queries.select("grid").distinct().collect()
    ]

    axes = range(dimensions)
    for axis in axes:
        first_cell, last_cell = (
            f"floor((point[{axis}] {sign} radius) * grid)" for sign in "-+"
        )
        queries = queries.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell{axis}"
        )
    queries = queries.withColumn(
        "cell", F.xxhash64("group", "grid", *(f"cell{axis}" for axis in axes))
    )

    # Among names with identical coordinates, only the first k + 1 can be anyone's neighbours.
    duplicate_rank_sql = (
        "row_number() OVER (PARTITION BY group, point ORDER BY name) AS place"
    )
    cell_hash_sql = f"xxhash64(group, grid, {', '.join(f'floor(point[{axis}] * grid)' for axis in axes)}) AS cell"
    grid_index = (
        points.selectExpr("*", duplicate_rank_sql)
        .filter(f"place <= {k + 1}")
        .withColumn("grid", F.explode(F.lit(resolutions).cast("array<long>")))
        .selectExpr(
            cell_hash_sql,
            "name AS neighbour",
            "group AS their_group",
            "point AS their_point",
        )
    )
    queries, grid_index = in_tiles(
        queries.select(*radii.columns, "cell"),
        grid_index,
        "cell",
        _POINTS_PER_TILE,
        _POINTS_PER_TILE,
    )
    candidates = (
        queries.join(grid_index.hint("merge"), ["cell", *TILE_KEY])
        .withColumn("distance", F.expr(_distance_sql("their_point", dimensions)))
        .filter(
            "name != neighbour AND distance <= if(group <=> their_group, radius, -1)"
        )
    )
    return _select_k_nearest(
        candidates.select("name", "group", "neighbour", "distance"), k
    )


def nearest_neighbours(
    points: DataFrame,
    group_column: str,
    dimensions: int,
    k: int,
    *,
    exact: bool = True,
    curves: int = NUM_CURVES,
    reach: int = NEIGHBOUR_WINDOW,
    stretch: int = SEGMENT_SIZE,
) -> DataFrame:
    """Return each ``name``'s ``k`` nearest neighbours in its group, as ``neighbour_rank``, ``neighbour`` and ``distance``.

    ``point`` is an array of up to five coordinates from 0 to 1. Null is treated as its own group, and ties are broken
    by name. If ``exact`` is false, only the approximate Z-order search runs; more ``curves`` and a larger window
    (``reach``) then improve recall. Otherwise those two, like the segment size ``stretch``, only affect performance.
    """
    points = materialize(
        points.select("name", F.col(group_column).alias("group"), "point"), "points"
    )
    neighbours = _search_along_curves(
        points, dimensions, k, curves, max(reach, k), stretch
    )
    if exact:
        neighbours = _search_within_radius(points, neighbours, dimensions, k)
    return neighbours.select(
        "name",
        F.col("group").alias(group_column),
        "neighbour_rank",
        "neighbour",
        "distance",
    )
