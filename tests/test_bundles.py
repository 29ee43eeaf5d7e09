"""Test that ratings are compressed for shuffles and storage, and round-trip unchanged."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyrec.execution import materialize
from tallyrec.operators.bundles import repartition_in_bundles
from tallyrec.operators.ratings import (
    repartition_by_salted_key,
    prune_by_support,
    with_salt_columns,
)


def test_bundled_rows_reach_target_partition_unchanged(spark, monkeypatch, configure):
    monkeypatch.setattr("tallyrec.operators.bundles.ROWS_PER_TASK", 100)
    monkeypatch.setattr("tallyrec.operators.bundles._BUNDLE_ROWS", 7)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "60"})
    text_expr = "array(null, '', 'a ', 'A', 'é😀', repeat('x', 300), string(x'ff00'))[id % 7] text"
    column_exprs = (
        text_expr,
        "int(id % 5) task",
        "id div 2 / 7d share",
        "id % 3 = 0 flag",
        "bigint(null) nothing",
    )
    df = spark.range(500, numPartitions=2).selectExpr(
        *column_exprs, "if(id % 2 = 0, xxhash64(id), null) wide"
    )
    repartitioned_df = repartition_in_bundles(df, 3, "task")
    assert repartitioned_df.dtypes == df.dtypes
    result_df = materialize(
        repartitioned_df.withColumn("place", F.spark_partition_id())
    )
    assert (
        result_df.count() == 500
        and df.withColumn("place", F.col("task") % 3).exceptAll(result_df).isEmpty()
    )
    assert repartition_in_bundles(df.filter("share < 0"), 3, "task").collect() == []


def test_salting_distributes_hot_key_evenly_across_partitions(spark):
    df = spark.range(800, numPartitions=8).selectExpr(
        "string(id) user_id", "'hot' item_id", "4d rating"
    )
    repartitioned_df = repartition_by_salted_key(
        with_salt_columns(df, 50), "item_id", 4
    )
    assert dict(
        repartitioned_df.groupBy(F.spark_partition_id()).count().collect()
    ) == dict.fromkeys(range(4), 200)


def test_materialized_table_compresses_hashed_ids(spark):
    df = materialize(
        spark.range(5000, numPartitions=1).selectExpr("md5(string(id)) user_id")
    )
    [path] = df.inputFiles()
    assert (
        pq.read_metadata(path).row_group(0).column(0).total_compressed_size
        < 0.7 * 5000 * 32
    )
