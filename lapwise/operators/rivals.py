"""Head-to-head records, strength ratings and identity resolution for athletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.domain import RACE_KEY
from lapwise.functions.numbers import whole_number
from lapwise.operators import graphs
from lapwise.operators.athletes import filter_individual_races, filter_named
from lapwise.operators.laps import HAS_RACE_KEY, MAX_RACE_ROWS
from lapwise.operators.pagerank import pagerank
from lapwise.operators.relational import lookup_join, union_all
from lapwise.sources.workspace import cached, materialize

TILE_SIZE = 128

# Fields up to this size are rated with pairwise edges, which number fewer than 16 per finisher.
MAX_PAIRWISE_FIELD_SIZE = 32

# The ratings of this many athletes take about 20 MB.
MAX_BROADCAST_ATHLETES = 100_000
_ENTRIES_PER_TASK = 20_000


def _get_finishers(results: DataFrame) -> DataFrame:
    """Return each athlete's first numeric ``place`` per individual race with 2+ finishers, and its ``field_size``."""
    finishers = (
        filter_individual_races(results.filter(HAS_RACE_KEY))
        .withColumn("place", whole_number(F.col("place")))
        .filter("place >= 1")
        .groupBy(*RACE_KEY, "name")
        .agg(
            F.expr("min(result_id) AS result_id"),
            F.expr("bigint(min_by(place, result_id)) AS place"),
        )
    )
    finishers = materialize(finishers, "finishers")
    races = finishers.groupBy(*RACE_KEY).agg(
        F.expr("min(result_id) AS race_id"), F.expr("count(*) AS field_size")
    )
    return lookup_join(finishers, races.filter("field_size > 1"), RACE_KEY).select(
        "race_id", "field_size", "name", "place"
    )


def compute_head_to_head(results: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Count, for each pair of athletes, how often they raced each other and how often each finished ahead.

    A race normally has a handful of finishers, and pairs are only generated within a race. If a race
    key is heavily skewed, its field is split into tiles of about ``tile_size`` and each pair of
    tiles is processed separately, which bounds the rows that a task holds in memory.
    """
    matchups = (
        _get_finishers(results)
        .selectExpr("*", f"ceil(field_size / {tile_size}) AS tiles")
        .selectExpr("*", "pmod(xxhash64(name), tiles) AS tile")
        .selectExpr("*", "explode(sequence(0, tiles - 1)) AS other_tile")
        .groupBy(
            "race_id",
            F.expr("least(tile, other_tile) AS low"),
            F.expr("greatest(tile, other_tile) AS high"),
        )
        .agg(F.expr("collect_list(struct(name, place, tile)) AS field"))
        .selectExpr("low = high AS one_tile", "field", "explode(field) AS a")
        .selectExpr("one_tile", "a", "explode(field) AS b")
        .filter("a.name < b.name AND (one_tile OR a.tile != b.tile)")
    )
    return matchups.groupBy(F.expr("a.name AS name_a"), F.expr("b.name AS name_b")).agg(
        F.expr("count(*) AS meetings"),
        F.expr("count_if(a.place < b.place) AS a_ahead"),
        F.expr("count_if(b.place < a.place) AS b_ahead"),
    )


def _with_prefix_sums_by_place(
    finishers: DataFrame, amount_sql: str, is_skewed: bool, **sort_orders: str
) -> DataFrame:
    """Add one column per named sort order with the exclusive prefix sum of ``amount_sql`` by place within each race.

    If ``is_skewed``, amounts are pre-aggregated per place and the sums are joined back.
    """
    prefix_sum_exprs = [
        f"coalesce(sum(amount) OVER (PARTITION BY race_id ORDER BY place {direction} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS {name}"
        for name, direction in sort_orders.items()
    ]
    finishers = finishers.withColumn("amount", F.expr(amount_sql))
    if not is_skewed:
        return finishers.selectExpr("*", *prefix_sum_exprs)
    finishers = materialize(finishers, "amounts")
    place_totals = finishers.groupBy("race_id", "place").agg(
        F.expr("sum(amount) AS amount")
    )
    return lookup_join(
        finishers,
        place_totals.selectExpr("race_id", "place", *prefix_sum_exprs),
        ["race_id", "place"],
    )


def _build_loss_edges(entries: DataFrame) -> DataFrame:
    """Build edges from ``loser`` to ``winner``, weighted by the winner's ``share`` of the loser's losses."""
    ahead_window = "PARTITION BY race_id ORDER BY place RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        entries.selectExpr(
            "node AS loser",
            "losses",
            f"collect_list(node) OVER ({ahead_window}) AS winners",
        )
        .selectExpr("loser", "losses", "explode(winners) AS winner")
        .groupBy("loser", "winner")
        .agg(F.expr("count(*) / max(losses) AS share"))
    )


def compute_strength_ratings(
    results: DataFrame, max_field_size: int = MAX_RACE_ROWS
) -> DataFrame:
    """Compute each athlete's wins, losses and PageRank, where every loss propagates rating to the winner.

    Edges from normal-sized fields are partitioned by loser once and cached. Each iteration shuffles only the ratings
    and at most one partial sum per athlete and task, regardless of the number of races. In a large field, an athlete
    receives a prefix sum over those who finished behind, so the work stays linear in the number of results.
    """
    finishers = materialize(_get_finishers(results), "fields")
    largest_field_size = finishers.agg(F.expr("coalesce(max(field_size), 0)")).first()[
        0
    ]
    is_skewed = largest_field_size > max_field_size
    pairwise_limit = min(MAX_PAIRWISE_FIELD_SIZE, max_field_size)
    athlete_stats = (
        _with_prefix_sums_by_place(finishers, "1", is_skewed, wins="DESC", losses="ASC")
        .groupBy("name")
        .agg(
            F.expr("count(*) AS races"),
            F.expr("sum(wins) AS wins"),
            F.expr("sum(losses) AS losses"),
        )
    )
    athlete_stats = materialize(
        athlete_stats.withColumn("node", F.monotonically_increasing_id()), "records"
    )
    num_athletes, num_entries = athlete_stats.agg(
        F.expr("count(*)"), F.expr("coalesce(sum(races), 0)")
    ).first()

    entries = lookup_join(finishers, athlete_stats, ["name"]).select(
        "race_id", "field_size", "place", "node", "losses"
    )
    is_pairwise = F.col("field_size") <= pairwise_limit
    large_fields = (
        materialize(entries.filter(~is_pairwise), "large-fields")
        if largest_field_size > pairwise_limit
        else None
    )

    # A self-loop with null weight preserves each athlete's own state row across an iteration.
    edges = union_all(
        [
            _build_loss_edges(entries.filter(is_pairwise)),
            athlete_stats.selectExpr("node AS loser", "node AS winner"),
        ]
    )
    num_partitions = min(
        num_entries // _ENTRIES_PER_TASK + 1,
        results.sparkSession.sparkContext.defaultParallelism,
    )
    edges = materialize(edges, "defeats").repartition(num_partitions, "loser")

    def propagate_ratings(state: DataFrame, rating_col: str) -> DataFrame:
        state = state if large_fields is None else materialize(state, "rating-step")
        state_exprs = (
            f"if(loser = winner, {col_name}, NULL) AS {col_name}"
            for col_name in state.columns
            if col_name != "node"
        )
        contributions = edges.join(
            state.repartition(num_partitions, "node").hint("shuffle_hash"),
            F.expr("loser = node"),
        )
        contributions = contributions.selectExpr(
            "winner AS node", *state_exprs, f"{rating_col} * share AS received"
        )
        if large_fields is None:
            return contributions
        node_ratings = state.select("node", rating_col)
        rated_entries = lookup_join(
            large_fields,
            (
                F.broadcast(node_ratings)
                if num_athletes <= MAX_BROADCAST_ATHLETES
                else node_ratings
            ),
            ["node"],
        )
        prefix_sums = _with_prefix_sums_by_place(
            rated_entries,
            f"try_divide({rating_col}, losses)",
            is_skewed,
            received="DESC",
        )
        return union_all([contributions, prefix_sums.select("node", "received")])

    with cached(edges):
        # Populate the cache first; until then the planner does not know the cached table's partitioning.
        edges.count()
        ratings = pagerank(athlete_stats, propagate_ratings)
    return athlete_stats.join(ratings, "node").select(
        "name", "wins", "losses", "rating"
    )


def resolve_identity_groups(results: DataFrame) -> DataFrame:
    """Group names connected by shared athlete ids, and return each name with its group and the group's size."""
    name_id_pairs = materialize(
        filter_named(results).select("name", "athlete_id").distinct(), "known-as"
    )
    # Represent each id by its first name in sort order, which links the id's other names and counts the id once.
    canonical_names = (
        name_id_pairs.dropna().groupBy("athlete_id").agg(F.expr("min(name) AS target"))
    )
    components = graphs.connected_components(
        lookup_join(
            name_id_pairs.withColumnRenamed("name", "source"),
            canonical_names,
            ["athlete_id"],
        )
    )
    grouped_names = (
        name_id_pairs.selectExpr("name", "0 AS ids")
        .unionByName(canonical_names.selectExpr("target AS name", "1 AS ids"))
        .groupBy("name")
        .agg(F.expr("sum(ids) AS ids"))
        .join(components.withColumnRenamed("node", "name"), "name", "left")
        .selectExpr("name", "coalesce(root, name) AS group_name", "ids")
    )
    grouped_names = materialize(grouped_names, "grouped-names")
    group_sizes = grouped_names.groupBy("group_name").agg(
        F.expr("count(*) AS group_names"), F.expr("sum(ids) AS group_ids")
    )
    return lookup_join(grouped_names.drop("ids"), group_sizes, ["group_name"])
