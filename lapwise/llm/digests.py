"""SHA-256 digests of id lists that may be too large to fit in a single row."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Ids that differ only in this many low bits are serialized together, which bounds the size of each chunk.
_CHUNK_BITS = 16
_ROWS_PER_BATCH = 10_000


def _hash_id_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["ids"].to_pylist())
    )
    for key, group in groupby(chunks, itemgetter(0)):
        digest = sha256(next(group)[1])
        for _, ids in group:
            digest.update(b"," + ids)
        yield key, digest.hexdigest()


def hash_id_lists(df: DataFrame, key_column: str, id_column: str) -> DataFrame:
    """Return the ``sha256`` of each key's integer ids, as ascending comma-separated decimals. Null ids are ignored.

    The ids are sorted and serialized in bounded chunks across the cluster. Hashing is sequential, so each key's
    chunks are then streamed through a single digest in constant memory.
    """
    schema = StructType([df.schema[key_column]]).add("sha256", "string").toNullable()
    row_type = pa.struct(to_arrow_schema(schema))

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = _hash_id_chunks(batches)
        while rows := list(islice(digests, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    return (
        df.select(
            F.col(key_column).alias("key"), F.col(id_column).cast("long").alias("id")
        )
        .where("id IS NOT NULL")
        .groupBy("key", F.shiftright("id", _CHUNK_BITS).alias("piece"))
        .agg(
            F.expr(
                "binary(array_join(CAST(sort_array(collect_list(id)) AS ARRAY<STRING>), ',')) AS ids"
            )
        )
        .repartition("key")
        .sortWithinPartitions("key", "piece")
        .mapInArrow(hash_partition, schema)
    )
