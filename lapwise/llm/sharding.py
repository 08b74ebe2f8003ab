"""Split a corpus into shards that preserve its source mixture, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash and ranked. Row ``r`` of a source with ``n`` rows gets the
fractional rank ``(r + phase) / n``, so every source is spread evenly over [0, 1). Sorting by fractional rank
interleaves the sources, so any contiguous range, such as a shard or a batch within one, matches the mixture.
The seeded per-source phase prevents the many tiny sources of a crawl from clustering at the midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.columns import nest_row, unnest_row
from lapwise.llm.numbering import (
    get_bucket_bits,
    compute_bucket_offsets,
    content_hash,
    hash_bucket,
    with_ranks,
)
from lapwise.operators.relational import get_shuffle_partitions

_N_PHASES = 1 << 32


def _to_fractional_ranks(ranks: DataFrame) -> DataFrame:
    fraction = (F.col("rank") + F.pmod("source", F.lit(_N_PHASES)) / _N_PHASES) / F.col(
        "total"
    )
    bucket = F.floor(fraction * 2 ** get_bucket_bits(ranks.sparkSession))
    return ranks.withColumns({"fraction": fraction, "bucket": bucket}).drop(
        "rank", "total"
    )


def _generate_ranks(offsets: DataFrame) -> DataFrame:
    """Generate every rank of every source. Repartition before exploding, as a source's buckets share one window partition."""
    repartitioned = offsets.repartition(
        get_shuffle_partitions(offsets.sparkSession), "source", "bucket"
    )
    return repartitioned.selectExpr(
        "source", "total", "explode(sequence(first, first + count - 1)) AS rank"
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    source_column: str = "source",
    key_columns: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both zero-based and contiguous.

    Shard sizes differ by at most one row. The result depends only on the rows and the seed. Both sorts are
    bucketed, so neither a large source nor a shard ever has to fit in a single task.

    ``key_columns`` determine the shuffle order and should be mostly unique. Duplicate rows and rows with equal or
    null keys each get their own slot. A null source is treated like any other source. All other columns are passed
    through, whatever they hold; existing ``shard`` and ``slot`` columns are overwritten. Empty input produces empty
    output.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be at least 1, not {n_shards}")
    key_hash = F.xxhash64(F.lit(seed), *key_columns)
    source_hash = F.xxhash64(F.lit(seed), source_column)
    bucketed = nest_row(
        df,
        source=source_hash,
        draw=key_hash,
        bucket=hash_bucket(df.sparkSession, key_hash),
    )
    source_offsets = compute_bucket_offsets(bucketed, ["source"])
    fractional_ranks = _to_fractional_ranks(
        with_ranks(
            bucketed, source_offsets, ["source"], ["draw", content_hash(F.col("row"))]
        )
    )

    # The size of each fractional-rank bucket can be derived from the counts alone, which avoids ranking the rows again.
    fraction_offsets = compute_bucket_offsets(
        _to_fractional_ranks(_generate_ranks(source_offsets)), []
    )
    interleaved = with_ranks(
        fractional_ranks, fraction_offsets, [], ["fraction", "source"]
    )

    sharded = interleaved.withColumn(
        "shard", F.expr(f"CAST(rank * {n_shards} DIV total AS INT)")
    )
    slot = F.expr(f"rank - (shard * total + {n_shards - 1}) DIV {n_shards}")
    return unnest_row(sharded, {"shard": F.col("shard"), "slot": slot})


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order yields its rows in slot order.

    All columns are written unchanged, including null, empty, long and duplicate values. An empty shard has no partition
    directory, and empty input produces a directory with only the success marker. Fails if ``path`` already exists.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
