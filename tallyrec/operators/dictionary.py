"""Dictionary encoding of string ids as dense integers. Dictionaries are DataFrames, so they scale with cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrec.operators.ordering import with_row_number
from tallyrec.operators.relational import lookup


def id_dictionary(df: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Assign each distinct value of ``key`` a 32-bit ``idx`` in sorted order, beginning at ``start``."""
    numbered = with_row_number(df.select(key).distinct(), [key], "idx")
    return numbered.select(key, (F.col("idx") + start).cast("int").alias("idx"))


def new_entries(dictionary: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return entries for the keys in ``df`` that are missing from ``dictionary``, continuing its index sequence."""
    new_keys = df.select(key).distinct().join(dictionary, key, "left_anti")
    return id_dictionary(new_keys, key, start=dictionary.count())


def encode_ids(
    df: DataFrame, dictionary: DataFrame, key: str, index_col: str
) -> DataFrame:
    """Replace ``key`` with its integer index, named ``index_col``. Rows with unknown keys are dropped."""
    encoded = lookup(df, dictionary.select(key, F.col("idx").alias(index_col)), key)
    return encoded.select(*(index_col if name == key else name for name in df.columns))


def decode_ids(
    df: DataFrame, dictionary: DataFrame, key: str, index_col: str
) -> DataFrame:
    """Look up the string id for ``index_col`` and prepend it as column ``key``."""
    return lookup(
        df, dictionary.select(key, F.col("idx").alias(index_col)), index_col
    ).select(key, *df.columns)
