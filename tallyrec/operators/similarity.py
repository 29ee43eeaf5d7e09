"""Item-item and user-user similarity.

A *pairing* of two items is one rating of each by the same user, so m ratings of one and k of the other produce
m * k pairings. A ``cells`` argument is always the materialized output of ``rating_cells``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, NEIGHBOUR, PAIR, RATING, USER
from tallyrec.execution import materialize
from tallyrec.functions.numeric import difference_with_tolerance, round_to, safe_ratio
from tallyrec.operators.co_rating import (
    MEMBERS,
    NeededPairsFn,
    co_rating_sums,
    pairs_within_groups,
    shared_cells,
    sum_terms,
)
from tallyrec.operators.ordering import top_k
from tallyrec.operators.ratings import rating_cells
from tallyrec.operators.relational import with_pushdown_barrier, count_by, lookup
from tallyrec.operators.sampling import sample_per_user

# Weights are rounded to this many decimal places before ranking, so that floating-point error cannot break ties.
WEIGHT_PLACES = 9

# A single user's pairings are the cross product of their ratings of the two items and so have zero
# covariance. A nonzero weight therefore requires at least two common users.
USERS_FOR_A_WEIGHT = 2

PAIRING_SUMS = ("pairings", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")
PAIRING_RANGES = ("low_x", "high_x", "low_y", "high_y")

# Below this ratio of centred to raw sum of squares, the one-pass variance loses too much precision to cancellation.
_WELL_CONDITIONED = 1e-5


def pairing_terms(left: Column, right: Column) -> dict[str, Column]:
    """Return the contribution of all pairings of two cells to each of ``PAIRING_SUMS``."""
    return {
        "pairings": left["n"].cast("double") * right["n"],
        "sum_x": left["total"] * right["n"],
        "sum_y": left["n"] * right["total"],
        "sum_xx": left["squares"] * right["n"],
        "sum_yy": left["n"] * right["squares"],
        "sum_xy": left["total"] * right["total"],
    }


def pairing_ranges(left: Column, right: Column) -> dict[str, Column]:
    """Return the ``PAIRING_RANGES`` of two cells, used for an exact zero-variance check on each side."""
    return dict(
        zip(PAIRING_RANGES, (left["low"], left["high"], right["low"], right["high"]))
    )


def pearson_terms(left: Column, right: Column) -> dict[str, Column]:
    """Return the sum and range terms of two cells that ``with_weights`` requires."""
    return pairing_terms(left, right) | pairing_ranges(left, right)


def pairing_count(name: str = "n_common") -> Column:
    """Return the pairing count as an integer. It is summed as a double to avoid overflow on very large cells."""
    return F.col("pairings").cast("bigint").alias(name)


def _weight_from_sums() -> Column:
    """Compute the correlation from aggregated ``pearson_terms``: 0 for zero variance, null if ill-conditioned."""
    pairings = F.col("pairings")
    sum_x = F.col("sum_x")
    sum_y = F.col("sum_y")
    squares_x = pairings * F.col("sum_xx")
    squares_y = pairings * F.col("sum_yy")
    var_x = squares_x - sum_x * sum_x
    var_y = squares_y - sum_y * sum_y
    covariance = difference_with_tolerance(
        pairings * F.col("sum_xy"), sum_x * sum_y, F.col("n_shared")
    )
    has_zero_variance = (F.col("low_x") == F.col("high_x")) | (
        F.col("low_y") == F.col("high_y")
    )
    is_well_conditioned = (var_x > _WELL_CONDITIONED * squares_x) & (
        var_y > _WELL_CONDITIONED * squares_y
    )
    weight = F.when(has_zero_variance | (F.col("n_shared") < USERS_FOR_A_WEIGHT), 0.0)
    return weight.when(is_well_conditioned, _correlation(covariance, var_x, var_y))


def _correlation(covariance: Column, var_x: Column, var_y: Column) -> Column:
    return F.least(
        F.greatest(safe_ratio(covariance, F.sqrt(var_x * var_y), 0.0), F.lit(-1.0)),
        F.lit(1.0),
    )


def with_weights(
    sums: DataFrame,
    cells: DataFrame,
    group_col: str,
    member_col: str,
    *carried: Column | str,
    zeros: bool = True,
) -> DataFrame:
    """Compute the Pearson ``weight`` from aggregated ``pearson_terms``, keeping ``first``, ``second`` and ``carried``.

    A heavily duplicated row can cause catastrophic cancellation in a pair's variance. Any such pairs are recomputed
    from ``cells``, centring the ratings before squaring. ``zeros`` controls whether zero weights are kept.
    """
    weight_filter = F.lit(zeros) | ~F.col("weight").eqNullSafe(0)
    all_weights = with_pushdown_barrier(
        sums.select(*MEMBERS, *carried, _weight_from_sums().alias("weight"))
    )
    weights = materialize(all_weights.filter(weight_filter))
    unstable = weights.filter(F.col("weight").isNull())
    if unstable.isEmpty():
        return weights
    moments = pair_moments(
        materialize(
            shared_cells(unstable.select(*MEMBERS), cells, group_col, member_col)
        )
    )
    recomputed = unstable.join(moments, MEMBERS).withColumn(
        "weight", _correlation(*map(F.col, ("s_ij", "s_ii", "s_jj")))
    )
    return weights.filter(F.col("weight").isNotNull()).union(
        materialize(recomputed.select(*weights.columns).filter(weight_filter))
    )


def rounded_weight() -> Column:
    """Round ``weight`` to ``WEIGHT_PLACES`` decimal places."""
    return round_to(F.col("weight"), WEIGHT_PLACES)


def _filter_positive_weights(pairs: DataFrame) -> DataFrame:
    """Keep the pairs whose ``rounded_weight`` is positive and replace ``weight`` with the rounded value."""
    return pairs.filter(F.col("weight") >= 0.5 / 10**WEIGHT_PLACES).withColumn(
        "weight", rounded_weight()
    )


def co_rating_pairs(
    cells: DataFrame,
    min_users: int = 1,
    diagonal: bool = True,
    needed: NeededPairsFn | None = None,
) -> DataFrame:
    """Aggregate ``pearson_terms`` for item pairs ``first <= second`` with ``n_shared >= min_users`` common users."""
    return co_rating_sums(
        cells,
        USER,
        ITEM,
        pearson_terms,
        min_shared=min_users,
        diagonal=diagonal,
        needed=needed,
    )


def rename_to_item_pairs(pairs: DataFrame) -> DataFrame:
    """Rename ``first`` and ``second`` to ``item_i`` and ``item_j``."""
    return pairs.withColumnsRenamed({"first": "item_i", "second": "item_j"})


def _mean(total: Column, n: Column, low: Column, high: Column) -> Column:
    """Compute the mean, avoiding rounding error when all values are equal."""
    return F.when(low == high, low).otherwise(total / n)


def _cell_mean(cell: Column) -> Column:
    return _mean(cell["total"], cell["n"], cell["low"], cell["high"])


def _cell_squared_deviations(cell: Column) -> Column:
    """Return the sum of squared deviations of a cell's ratings from the cell mean."""
    squared_deviations = F.greatest(
        cell["squares"] - cell["total"] * cell["total"] / cell["n"], F.lit(0.0)
    )
    return F.when(cell["low"] == cell["high"], 0.0).otherwise(squared_deviations)


def pair_means(sums: DataFrame) -> DataFrame:
    """Add ``mean_i`` and ``mean_j``, the mean rating of each side of a pair over its pairings."""
    means = (
        _mean(*map(F.col, (f"sum_{side}", "pairings", f"low_{side}", f"high_{side}")))
        for side in "xy"
    )
    return sums.withColumns(dict(zip(("mean_i", "mean_j"), means)))


def _attach_pair_means(co_rated: DataFrame) -> DataFrame:
    return lookup(
        co_rated,
        pair_means(sum_terms(co_rated, pearson_terms)).select(
            *MEMBERS, "mean_i", "mean_j"
        ),
        MEMBERS,
    )


def pair_moments(co_rated: DataFrame) -> DataFrame:
    """Sum the centred products (``s_ij``) and squares (``s_ii``, ``s_jj``) per pair in ``shared_cells`` output."""
    left, right = F.col("left"), F.col("right")
    d_i = _cell_mean(left) - F.col("mean_i")
    d_j = _cell_mean(right) - F.col("mean_j")
    pairings = left["n"].cast("double") * right["n"]
    concordant, discordant = (
        F.sum(F.greatest(sign * pairings * d_i * d_j, F.lit(0.0))) for sign in (1, -1)
    )
    return (
        _attach_pair_means(co_rated)
        .groupBy(*MEMBERS)
        .agg(
            difference_with_tolerance(concordant, discordant, F.count("*")).alias(
                "s_ij"
            ),
            F.sum(
                pairings * d_i * d_i + right["n"] * _cell_squared_deviations(left)
            ).alias("s_ii"),
            F.sum(
                pairings * d_j * d_j + left["n"] * _cell_squared_deviations(right)
            ).alias("s_jj"),
        )
    )


def center_pairs(pairs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the mean-centred ratings underlying each item pair's weight, grouping identical pairings.

    ``n_pairings`` counts the pairings whose ratings deviate from the ``pair_means`` by ``d_i`` and ``d_j``.
    """
    counts = count_by(ratings, *PAIR, RATING)
    rating, n = F.col(RATING), F.col("n")
    counts = counts.withColumns(
        {
            "total": n * rating,
            "squares": n * rating * rating,
            "low": rating,
            "high": rating,
        }
    )
    co_rated = _attach_pair_means(
        materialize(shared_cells(pairs, materialize(counts), USER, ITEM))
    )
    d_i = F.col("left")[RATING] - F.col("mean_i")
    d_j = F.col("right")[RATING] - F.col("mean_j")
    by_deviation = co_rated.groupBy(*MEMBERS, d_i.alias("d_i"), d_j.alias("d_j"))
    return rename_to_item_pairs(
        by_deviation.agg(F.sum(F.col("left.n") * F.col("right.n")).alias("n_pairings"))
    )


def symmetrize_pairs(
    pairs: DataFrame, ids: tuple[str, str], *value_cols: tuple[str, str]
) -> DataFrame:
    """Add a reversed copy of each row whose ``ids`` differ, also swapping each column pair in ``value_cols``."""
    column_pairs = (ids, *value_cols)
    mirror_flags = F.when(F.col(ids[0]) == F.col(ids[1]), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    is_mirrored = F.col("mirrored")
    swapped = {
        name: F.when(is_mirrored, F.col(other)).otherwise(F.col(name))
        for column_pair in column_pairs
        for name, other in (column_pair, column_pair[::-1])
    }
    return (
        pairs.withColumn("mirrored", F.explode(mirror_flags))
        .withColumns(swapped)
        .drop("mirrored")
    )


def item_similarity(cells: DataFrame) -> DataFrame:
    """Compute the Pearson matrix for all ordered pairs of co-rated items, including zero weights and the diagonal."""
    sums = pair_means(co_rating_pairs(cells))
    upper = rename_to_item_pairs(
        with_weights(sums, cells, USER, ITEM, pairing_count(), "mean_i", "mean_j")
    )
    return symmetrize_pairs(upper, ("item_i", "item_j"), ("mean_i", "mean_j"))


def sampled_similarity(ratings: DataFrame, samples_per_user: int = 50) -> DataFrame:
    """Estimate Pearson weights for ``item_i < item_j`` from a uniform sample of each user's ``ratings``.

    Sampling keeps the pairing count linear in the number of users. ``n_sampled`` is the pairing count per weight.
    """
    cells = materialize(rating_cells(sample_per_user(ratings, samples_per_user)))
    return rename_to_item_pairs(
        with_weights(
            co_rating_pairs(cells, diagonal=False),
            cells,
            USER,
            ITEM,
            pairing_count("n_sampled"),
        )
    )


def item_weights(cells: DataFrame, needed: NeededPairsFn | None = None) -> DataFrame:
    """Return the nonzero Pearson matrix entries as ``item_id``, ``neighbour_id``, ``weight`` and ``pairings``.

    ``needed`` selects which of the pairs co-rated only by dominant users are computed; see ``co_rating_sums``.
    """
    sums = co_rating_pairs(cells, USERS_FOR_A_WEIGHT, needed=needed)
    upper = with_weights(sums, cells, USER, ITEM, "pairings", zeros=False).toDF(
        ITEM, NEIGHBOUR, "pairings", "weight"
    )
    return symmetrize_pairs(
        upper.select(ITEM, NEIGHBOUR, "weight", "pairings"), (ITEM, NEIGHBOUR)
    )


def positive_neighbours(weights: DataFrame) -> DataFrame:
    """Return the ``item_weights`` that are positive after rounding, excluding self-pairs."""
    return _filter_positive_weights(weights.filter(F.col(ITEM) != F.col(NEIGHBOUR)))


def similar_items(cells: DataFrame, min_pairings: int) -> DataFrame:
    """Return the ``positive_neighbours`` that have at least ``min_pairings`` pairings."""

    def get_candidate_pairs(dominant: DataFrame) -> DataFrame:
        # A pair's pairing count is bounded by the larger of its two items' self-pairing counts.
        eligible = (
            dominant.groupBy(ITEM)
            .agg(F.sum(F.pow("n", 2)).alias("own"))
            .filter(F.col("own") >= min_pairings)
        )
        return pairs_within_groups(
            lookup(dominant, eligible, ITEM, "left_semi"), dominant, USER, ITEM
        )

    return positive_neighbours(
        item_weights(cells, get_candidate_pairs).filter(
            F.col("pairings") >= min_pairings
        )
    )


def top_item_neighbours(
    cells: DataFrame, k: int = 10, min_pairings: int = 5
) -> DataFrame:
    """Return each item's ``k`` most similar items, breaking ties by most pairings and then by smallest id."""
    order = [F.desc("weight"), F.desc("pairings"), NEIGHBOUR]
    top_neighbours = top_k(similar_items(cells, min_pairings), [ITEM], order, k)
    return top_neighbours.select(ITEM, "place", NEIGHBOUR, "weight", pairing_count())


def adjusted_cosine(cells: DataFrame) -> DataFrame:
    """Compute the cosine similarity of ``item_i < item_j`` over their pairings, with ratings mean-centred per user."""
    n = F.col("n")
    cell = F.struct("n", "total", "squares", "low", "high")
    user_mean = _mean(F.sum("total"), F.sum(n), F.min("low"), F.max("high"))
    user_means = materialize(
        cells.groupBy(USER).agg(
            user_mean.alias("user_mean"), F.count("*").alias("user_cells")
        )
    )
    offset = difference_with_tolerance(
        _cell_mean(cell), F.col("user_mean"), F.col("user_cells")
    )
    centred = lookup(cells, user_means, USER).select(
        *PAIR,
        n,
        (n * offset).alias("total"),
        (_cell_squared_deviations(cell) + n * offset * offset).alias("squares"),
    )
    sums = co_rating_sums(materialize(centred), USER, ITEM, pairing_terms)
    sums = sums.withColumn(
        "weight", _correlation(F.col("sum_xy"), F.col("sum_xx"), F.col("sum_yy"))
    )
    return rename_to_item_pairs(
        sums.select(*MEMBERS, pairing_count(), rounded_weight().alias("weight"))
    )


def user_peers(cells: DataFrame, min_items: int = 5) -> DataFrame:
    """Return positively correlated user pairs with ``n_shared >= min_items`` common items, in both directions."""
    sums = co_rating_sums(cells, ITEM, USER, pearson_terms, min_shared=min_items)
    peers = with_weights(sums, cells, ITEM, USER, "n_shared", zeros=False).toDF(
        USER, NEIGHBOUR, "n_shared", "weight"
    )
    return symmetrize_pairs(
        _filter_positive_weights(peers.select(USER, NEIGHBOUR, "weight", "n_shared")),
        (USER, NEIGHBOUR),
    )


def top_user_neighbours(peers: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` ``user_peers``, breaking ties by most common items and then by smallest id."""
    top_neighbours = top_k(
        peers, [USER], [F.desc("weight"), F.desc("n_shared"), NEIGHBOUR], k
    )
    return top_neighbours.select(USER, "place", NEIGHBOUR, "weight", "n_shared")
