"""Joins, set operations and grouped counts with the null and duplicate semantics that the jobs need."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SIEVE_BITS = 2**24


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to a lookup ``table`` with few rows per key, using null-safe equality.

    Spark broadcasts the table if it is small. Otherwise, adaptive query execution splits skewed partitions across
    tasks, but only if the join does not share its partitioning with an upstream or downstream aggregation. A null-safe
    join partitions by derived keys and so never does, which is why this is also used for non-null join keys.
    Consecutive lookups on the same keys do share a partitioning, so combine them into one.
    """
    key_aliases = {
        key: f"table_{key}" for key in ([keys] if isinstance(keys, str) else keys)
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` have a null-safe match in ``known``."""
    return lookup(rows, known.select(*keys).distinct(), keys, "left_semi")


def hash_to_bit_position(key: str, num_bits: int) -> tuple[Column, Column]:
    """Hash ``key`` into a bitset of size ``num_bits``, returning the 64-bit word index and the bit mask within it."""
    bit_index = F.pmod(F.xxhash64(key), num_bits).cast("int")
    return F.shiftright(bit_index, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), bit_index % 64
    )


def sieved_rows(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Approximate ``semi_join`` without shuffling ``rows``. ``key`` must have the same type on both sides.

    Broadcasts a fixed-size, single-hash Bloom filter, so there can be false positives but no false negatives.
    The filter loses much of its selectivity once it holds ten million keys.
    """
    word_index, mask = hash_to_bit_position(key, _SIEVE_BITS)
    bloom_filter = known.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    is_bit_set = (word_index == F.col("sieve_word")) & (
        mask.bitwiseAND(F.col("sieve_bits")) != 0
    )
    return rows.join(F.broadcast(bloom_filter), is_bit_set, "left_semi")


def sieved_for(table: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Prefilter ``table`` with a Bloom filter of the keys in ``rows``. This is a no-op if the ``key`` types differ."""
    return (
        sieved_rows(table, rows, key)
        if table.schema[key].dataType == rows.schema[key].dataType
        else table
    )


def anti_join(rows: DataFrame, known: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose ``keys`` have no null-safe match in ``known``."""
    return lookup(rows, known.select(*keys).distinct(), keys, "left_anti")


def subtract_rows(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the ``rows`` that do not appear in ``other``, preserving duplicates.

    ``DataFrame.subtract`` would deduplicate the result, and ``exceptAll`` would remove only one occurrence per match.
    """
    return anti_join(rows, other, *rows.columns)


def intersect_rows(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Return the distinct rows present in both inputs, deduplicating before the join to avoid skew."""
    return semi_join(rows.distinct(), other, *rows.columns)


def union_rows(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, preserving duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Count the rows per key as ``n``."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown by passing each row unchanged through a single-row generator.

    Otherwise, Spark inlines an expensive column's expression at every reference in a filter, which repeats
    the computation and can push the generated code past the JVM's compilation size limit.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))
