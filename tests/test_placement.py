"""Partitioning keeps shuffle volume low without changing results."""

from pyspark.sql import functions as F

from tallyrec.execution import materialize
from tallyrec.operators import co_rating
from tallyrec.operators.neighbourhood import weighted_sums
from tallyrec.operators.ratings import prune_by_support
from tests.comparison import assert_rows_equal

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle, in descending order. Collect ``df`` before calling."""

    def walk_plan(node):
        if node.nodeName() == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    return sorted(
        walk_plan(df._jdf.queryExecution().executedPlan().finalPhysicalPlan()),
        reverse=True,
    )


def make_clustered_ratings(spark):
    """Create ratings for six clusters of 40 users, where each user rates about half of their cluster's 20 items."""
    columns = (
        "string(id div 20) user_id",
        "string(id div 800 * 20 + id % 20) item_id",
        "1d + pmod(hash(id), 5) rating",
    )
    return materialize(
        spark.range(4800).filter("xxhash64(id) > 0").selectExpr(*columns)
    )


def test_colocating_similar_groups_limits_shuffled_partial_sums(spark, monkeypatch):
    cells_df = make_clustered_ratings(spark)
    expected = co_rating.co_rating_sums(cells_df, "item_id", "user_id").collect()
    monkeypatch.setattr(co_rating, "PRODUCTS_PER_TASK", 6000)
    sums_df = co_rating.co_rating_sums(cells_df, "item_id", "user_id")
    assert sorted(sums_df.collect()) == sorted(expected)
    assert get_shuffle_row_counts(sums_df)[0] < 2 * len(expected)
    assert_rows_equal(
        co_rating.co_rating_sums(cells_df, "item_id", "user_id", slice_size=20),
        expected,
    )


def test_pruned_rows_are_not_shuffled(spark, configure):
    configure(NO_BROADCAST_CONF)
    df = spark.range(2000).selectExpr(
        "string(if(id < 50, 0, id)) user_id", "string(id % 5) item_id", "3d rating"
    )
    filtered_df = prune_by_support(df, 3)
    assert (
        len(filtered_df.collect()) == 50
        and get_shuffle_row_counts(filtered_df)[0] == 50
    )


def test_dominant_group_lookup_skips_pairs_that_cannot_reach_min_shared(
    spark, monkeypatch
):
    captured_dfs = []
    original_shared_cells = co_rating.shared_cells
    monkeypatch.setattr(
        co_rating,
        "shared_cells",
        lambda *args: captured_dfs.append(args[0]) or original_shared_cells(*args),
    )
    rows = [(group, member) for member in range(60) for group in (-1, member // 3)] + [
        (99, 0),
        (99, 1),
    ]
    sums_df = co_rating.co_rating_sums(
        spark.createDataFrame(rows, "g int, m int"),
        "g",
        "m",
        min_shared=3,
        slice_size=8,
    )
    assert_rows_equal(sums_df, [(0, 1, 3)])
    assert_rows_equal(captured_dfs[0].distinct(), [(0, 1)])


def test_groups_not_shared_by_a_pair_are_not_shuffled(spark, configure):
    configure(NO_BROADCAST_CONF)
    cells_df = spark.range(600).selectExpr("if(id % 20 = 0, -1, id) g", "id div 20 m")
    pairs_df = spark.range(900).selectExpr("id div 30 a", "id % 30 b").filter("a < b")
    shared_df = co_rating.shared_cells(pairs_df, cells_df, "g", "m")
    assert (
        len(shared_df.collect()) == 435
        and get_shuffle_row_counts(shared_df)[0] < 3 * 435
    )


def test_neighbour_ratings_are_aggregated_map_side(spark, configure):
    configure(
        NO_BROADCAST_CONF | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    pairs_df = spark.range(400).select(
        F.expr("string(id div 20)"), F.expr("string(id % 20)")
    )
    ratings_df = pairs_df.toDF("user_id", "neighbour_id").withColumns(
        {"n": F.lit(1), "total": F.lit(4.0)}
    )
    weights_df = pairs_df.toDF("item_id", "neighbour_id").withColumn(
        "weight", F.lit(0.5)
    )
    sums_df = weighted_sums(
        co_rating.neighbour_ratings(
            pairs_df.toDF("user_id", "item_id"), ratings_df, weights_df
        )
    )
    assert [row[2:] for row in sums_df.collect()] == [(40.0, 10.0, 20)] * 400
    assert get_shuffle_row_counts(sums_df)[:2] == [8000, 400]
