"""Test the physical plan properties that performance at scale depends on."""

import pytest
from pyspark.sql import functions as F

from tallyrec.operators.ordering import sort_by_key, top_k
from tallyrec.operators.relational import with_pushdown_barrier, count_by, lookup
from tallyrec.plans import rating_steps, survey_steps


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(survey_steps.count_by(spark, data_dir))
    assert (
        "ReadSchema: struct<country:string,salary:string>" in plan
        and "Not(In(salary" in plan
    )
    assert "PushedFilters: [IsNotNull(" in get_physical_plan(
        rating_steps.mean_by(spark, data_dir)
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(
        top_k(spark.range(100).withColumn("key", F.col("id") % 2), ["key"], ["id"], 3)
    )
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 10 = 0, id, 0) key", "xxhash64(id) value"
    )
    result_df = (
        lookup(skewed_df, count_by(skewed_df, "key"), "key")
        .groupBy("key")
        .agg(F.max("value"), F.max("n"))
    )
    assert len(result_df.collect()) == 4000
    assert "skew=true" in get_physical_plan(result_df)


def test_pushdown_barrier_prevents_inlining_expression_into_filter(spark):
    df = with_pushdown_barrier(
        spark.range(9).select(F.sqrt("id").alias("root"))
    ).filter("root > 1 and root < 2")
    assert get_physical_plan(df).count("SQRT") == 1
    assert df.count() == 2


def test_sort_distributes_hot_key_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sorted_df = sort_by_key(
        spark.range(0, 800, 1, 8).selectExpr("if(id % 10 = 0, id, 0) key"), "key"
    )
    partition_sizes_df = count_by(
        sorted_df.withColumn("task", F.spark_partition_id()), "task"
    )
    assert partition_sizes_df.agg(F.max("n")).first()[0] < 300
