"""A Bloom filter represented as a table, so it can be persisted, merged by union, and scaled beyond one machine.

The filter is register-blocked (Putze, Sanders and Singler, 2007): all bits for a key fall in one 64-bit ``word``.
Building it is therefore an aggregation, and probing it is a join on a single integer key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.relational import broadcast_if_small

# These settings give a false positive rate of at most about 1 in 250.
KEYS_PER_WORD = 4
_BITS_PER_KEY = 6


def required_word_count(num_keys: int) -> int:
    """Return the filter size in words. It is a power of two, so a rebuild is only needed when the key count doubles."""
    return 1 << (num_keys // KEYS_PER_WORD).bit_length()


def _with_bit_masks(rows: DataFrame, key: Sequence[str], words: int) -> DataFrame:
    """Add the ``word`` index that each row's key hashes to, and its bitmask within that word as ``_marks``."""
    mask_sql = " | ".join(
        f"shiftleft(1L, int(xxhash64(_hash, {hash_index}) & 63))"
        for hash_index in range(_BITS_PER_KEY)
    )
    hashed = rows.withColumn("_hash", F.xxhash64(*key))
    return hashed.selectExpr(
        "* EXCEPT (_hash)", f"pmod(_hash, {words}) AS word", f"{mask_sql} AS _marks"
    )


def united(filters: DataFrame) -> DataFrame:
    """Merge Bloom filters of the same size with a bitwise OR per word."""
    return filters.groupBy("word").agg(F.bit_or("bits").alias("bits"))


def build_bloom_filter(rows: DataFrame, key: Sequence[str], words: int) -> DataFrame:
    """Build a Bloom filter over ``key``, with one row of ``bits`` per non-empty ``word``."""
    return united(
        _with_bit_masks(rows.select(*key), key, words).withColumnRenamed(
            "_marks", "bits"
        )
    )


def probe_bloom_filter(
    rows: DataFrame, bloom_filter: DataFrame, key: Sequence[str], words: int
) -> DataFrame:
    """Return the keys of ``rows`` that the filter might contain: all true matches plus a few false positives."""
    probes = _with_bit_masks(rows.select(*key), key, words).join(
        broadcast_if_small(bloom_filter, 32), "word"
    )
    return probes.filter("bits & _marks = _marks").select(*key)
