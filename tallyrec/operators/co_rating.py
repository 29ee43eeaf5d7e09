"""Co-rating aggregations: the sparse matrix products used by all similarity and neighbourhood models.

Two *members* (e.g. items) are co-rated by each *group* (e.g. user) that has a matrix cell for both. A self-join
would give one task work quadratic in the largest group. ``co_rating_sums`` avoids this skew with exact results:

* Large groups are split into slices, and each pair of slices forms a bounded-size tile that any task can process.
  Tasks partially aggregate each tile's products, so only sums are shuffled or stored.
* Groups with similar members are colocated, so most products for a pair end up in one partial sum.
* If the cells have locality keys, each pair is assigned to one partition and its tiles are sent there, so the
  sums need no shuffle.
* If only pairs with at least ``min_shared`` common groups matter, dominant groups are not expanded into products.
  Their terms are looked up for the pairs found in the other groups. This can only miss pairs whose members are
  both in at least ``min_shared`` dominant groups. The caller may select the ones it needs; otherwise they are tiled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrec.columns import ITEM, NEIGHBOUR, PAIR, USER
from tallyrec.execution import (
    materialize,
    materialize_all,
    release,
    estimate_task_count,
)
from tallyrec.functions.numeric import null_to_zero
from tallyrec.operators.ordering import with_running_total
from tallyrec.operators.relational import (
    count_by,
    hash_to_bit_position,
    lookup,
    sieved_rows,
)

SLICE_SIZE = 1024
PRODUCTS_PER_TASK = 8_000_000

# A group is dominant if it needs slicing and its product count exceeds this fraction of the unsliced groups' total.
DOMINANT_SHARE = 0.1

# Number of 64-bit words in the bitset sketch of a member's groups.
_SKETCH_WORDS = 8

# List lookup load is measured in targets; this many list entries count as one target.
_ENTRIES_PER_TARGET = 64
_TARGETS_PER_TASK = 20_000

# Maximum number of items colocated with their users, highest load first. The assignment table is broadcast.
_MOST_HOMES = 2**20

# Number of cells a task holds in memory during pair lookups.
_CELLS_PER_TASK = 200_000

MEMBERS = ["first", "second"]
SPOT = "spot"

Terms = Callable[[Column, Column], Mapping[str, Column]]
PairFilter = Callable[[Column, Column], Column]
NeededPairsFn = Callable[[DataFrame], DataFrame]


def co_rating_sums(
    cells: DataFrame,
    group: str,
    member: str,
    terms: Terms | None = None,
    *,
    min_shared: int = 1,
    diagonal: bool = False,
    keep: PairFilter | None = None,
    needed: NeededPairsFn | None = None,
    slice_size: int | None = None,
) -> DataFrame:
    """Return one row per member pair with at least ``min_shared`` common groups, with sums over those groups.

    ``cells`` has one row per group and member and is scanned several times. ``terms`` and ``keep`` receive two
    cells from the same group as structs of all columns except ``group``: ``terms`` returns the named values to
    aggregate (see ``sum_terms``), and ``keep`` filters the cell pairs. The result has ``first`` and ``second`` in
    ascending order, their common group count ``n_shared``, and the sums. ``diagonal`` includes self-pairs.

    ``needed`` receives the dominant groups' cells for members that could be paired by those groups alone, and
    returns two member columns. Pairs that occur only in dominant groups are then included only if it returns them.
    """
    slice_size = slice_size or SLICE_SIZE

    def aggregate_products(products: DataFrame, *extra_keys: str) -> DataFrame:
        return sum_terms(
            products.filter(
                keep(F.col("left"), F.col("right")) if keep else F.lit(True)
            ),
            terms,
            *extra_keys,
        )

    def compute_tiled_sums(
        rows: DataFrame, n_products: float, large_groups: DataFrame | None
    ) -> DataFrame:
        if SPOT not in rows.columns:
            return aggregate_products(
                _compute_products(
                    rows, group, member, n_products, large_groups, slice_size, diagonal
                )
            )
        assigned, tasks = _assign_member_partitions(rows, group, member, n_products)
        colocated_sums = aggregate_products(
            _compute_colocated_products(
                assigned.drop(SPOT),
                group,
                member,
                tasks,
                large_groups,
                slice_size,
                diagonal,
            ),
            "task",
        )
        unassigned = materialize(assigned.filter(F.col("home") == tasks).drop("home"))
        n_products, _, large_groups = _group_sizes(unassigned, group, slice_size)
        unassigned_sums = aggregate_products(
            _compute_products(
                unassigned,
                group,
                member,
                n_products,
                large_groups,
                slice_size,
                diagonal,
            )
        )
        return unassigned_sums.union(colocated_sums.drop("task"))

    n_products, n_small_products, large_groups = _group_sizes(cells, group, slice_size)
    dominant_groups = large_groups and large_groups.filter(
        F.pow("size", 2) / 2 > DOMINANT_SHARE * n_small_products
    )
    if (
        min_shared == 1
        or n_products <= 2 * n_small_products
        or dominant_groups.isEmpty()
    ):
        return compute_tiled_sums(cells, n_products, large_groups).filter(
            F.col("n_shared") >= min_shared
        )

    dominant_cells = materialize(lookup(cells, dominant_groups, group, "left_semi"))
    eligible_members = materialize(
        count_by(dominant_cells, member).filter(F.col("n") >= min_shared).drop("n")
    )
    eligible_cells = lookup(dominant_cells, eligible_members, member, "left_semi")
    regular_cells = lookup(cells, dominant_groups, group, "left_anti")
    cells_to_tile = materialize(
        regular_cells if needed else regular_cells.union(eligible_cells)
    )
    n_products, _, large_groups = _group_sizes(cells_to_tile, group, slice_size)
    sums = compute_tiled_sums(cells_to_tile, n_products, large_groups)
    # Prune pairs that cannot reach min_shared even if they share every dominant group.
    sums = materialize(
        sums.filter(F.col("n_shared") + dominant_groups.count() >= min_shared)
    )

    if needed:
        pairs = sums.select(*MEMBERS).union(needed(materialize(eligible_cells)))
        pairs = pairs.filter(F.lit(diagonal) | (F.col("first") != F.col("second")))
    else:
        first_ineligible, second_ineligible = (
            lookup(sums, eligible_members.toDF(side), side, "left_anti")
            for side in MEMBERS
        )
        pairs = first_ineligible.union(second_ineligible).select(*MEMBERS)
    partial_sums = sums.unionByName(
        aggregate_products(
            shared_cells(pairs, dominant_cells.drop(SPOT), group, member)
        )
    )
    totals = partial_sums.groupBy(*MEMBERS).agg(
        *(
            _aggregate_term(name, F.col(name))
            for name in partial_sums.drop(*MEMBERS).columns
        )
    )
    return totals.filter(F.col("n_shared") >= min_shared)


def _aggregate_term(name: str, term: Column) -> Column:
    return (
        {"low": F.min, "high": F.max}
        .get(name.partition("_")[0], F.sum)(term)
        .alias(name)
    )


def sum_terms(products: DataFrame, terms: Terms | None, *extra_keys: str) -> DataFrame:
    """Count products as ``n_shared`` and sum their ``terms``, grouped by ``first``, ``second`` and ``extra_keys``.

    Terms prefixed with ``low_`` or ``high_`` are aggregated with min or max instead.
    """
    values = {
        "n_shared": F.lit(1),
        **(terms(F.col("left"), F.col("right")) if terms else {}),
    }
    return products.groupBy(*extra_keys, *MEMBERS).agg(
        *(_aggregate_term(name, term) for name, term in values.items())
    )


def _pack_cells(cells: DataFrame, group: str, member: str) -> DataFrame:
    return cells.select(
        group,
        member,
        F.struct(member, *cells.drop(group, member).columns).alias("cell"),
    )


def shared_cells(
    pairs: DataFrame, cells: DataFrame, group: str, member: str
) -> DataFrame:
    """Return the ``left`` and ``right`` cells in every common group of each distinct pair in two-column ``pairs``.

    Pairs are normalized to ``first <= second``. The join starts from the member with fewer groups and looks up
    the other, so its cost is independent of group size. If ``cells`` comes from ``with_locality_keys``, each pair
    is sent to the few partitions holding those groups, and the intermediate rows are not shuffled.
    """
    pairs = (
        pairs.toDF("a", "b")
        .select(F.least("a", "b"), F.greatest("a", "b"))
        .toDF(*MEMBERS)
        .distinct()
    )
    if SPOT not in cells.columns:
        return _find_shared_by_shuffle(pairs, cells, group, member)
    pairs = materialize(pairs)
    large_group_cells = cells.filter(F.col(SPOT).isNull()).drop(SPOT)
    shared = _find_shared_colocated(
        pairs, cells.filter(F.col(SPOT).isNotNull()), group, member
    )
    if large_group_cells.isEmpty():
        return shared
    for side in MEMBERS:
        pairs = sieved_rows(
            pairs,
            large_group_cells.select(
                F.col(member).cast(pairs.schema[side].dataType).alias(side)
            ),
            side,
        )
    return shared.union(
        _find_shared_by_shuffle(pairs, large_group_cells, group, member)
    )


def _select_by_swap(one: str, other: str) -> Column:
    return F.when(F.col("swapped"), F.col(other)).otherwise(F.col(one))


def _orient_pairs(pair_degrees: DataFrame, *carried: Column) -> DataFrame:
    """Orient each pair as ``near`` (the member with fewer groups) and ``far``; ``swapped`` flags reversed pairs."""
    flagged = pair_degrees.select(
        *MEMBERS, (F.col("n_second") < F.col("n_first")).alias("swapped"), *carried
    )
    return flagged.withColumns(
        {
            "near": _select_by_swap("first", "second"),
            "far": _select_by_swap("second", "first"),
        }
    ).drop(*MEMBERS)


def _as_products(matches: DataFrame) -> DataFrame:
    swap_columns = (
        ("near", "far"),
        ("far", "near"),
        ("near_cell", "far_cell"),
        ("far_cell", "near_cell"),
    )
    return matches.select(
        *(_select_by_swap(*columns) for columns in swap_columns)
    ).toDF(*MEMBERS, "left", "right")


def _find_shared_by_shuffle(
    pairs: DataFrame, cells: DataFrame, group: str, member: str
) -> DataFrame:
    """Find shared cells, using per-member bitsets to filter out most non-shared groups before the shuffle."""
    word, mask = hash_to_bit_position(group, 64 * _SKETCH_WORDS)
    sketch = F.array(
        *(F.bit_or(F.when(word == i, mask).otherwise(0)) for i in range(_SKETCH_WORDS))
    )
    degrees = materialize(
        cells.groupBy(member).agg(F.count("*").alias("n"), sketch.alias("sketch"))
    )
    packed = _pack_cells(cells, group, member)
    pair_degrees = lookup(pairs, degrees.toDF("first", "n_first", "in_first"), "first")
    pair_degrees = lookup(
        pair_degrees, degrees.toDF("second", "n_second", "in_second"), "second"
    )
    shared_bits = F.array(
        *(
            F.col("in_first")[i].bitwiseAND(F.col("in_second")[i])
            for i in range(_SKETCH_WORDS)
        )
    )
    oriented = _orient_pairs(pair_degrees, shared_bits.alias("in_both"))
    # Repartition explicitly: the pairs fan out in the join, so size-based partitioning would give too few tasks.
    oriented = oriented.repartition(
        cells.sparkSession.sparkContext.defaultParallelism, "near", "far"
    )
    candidates = lookup(oriented, packed.toDF(group, "near", "near_cell"), "near")
    candidates = candidates.filter(F.get("in_both", word).bitwiseAND(mask) != 0)
    return _as_products(
        lookup(candidates, packed.toDF(group, "far", "far_cell"), [group, "far"])
    )


def _find_shared_colocated(
    pairs: DataFrame, cells: DataFrame, group: str, member: str
) -> DataFrame:
    tasks = estimate_task_count(cells.sparkSession, cells.count(), _CELLS_PER_TASK)
    packed = _with_task_from_locality_key(_pack_cells(cells, group, member), tasks)
    member_partitions = materialize(count_by(packed, member, "task"))
    degrees = member_partitions.groupBy(member).agg(F.sum("n"))
    for side in MEMBERS:
        pairs = lookup(pairs, degrees.toDF(side, f"n_{side}"), side)
    probe_side = lookup(
        _orient_pairs(pairs), member_partitions.drop("n").toDF("near", "task"), "near"
    ).repartitionById(tasks, "task")
    build_side = packed.repartitionById(tasks, "task").hint("shuffle_hash")
    near_cells, far_cells = (
        build_side.toDF(group, side, f"{side}_cell", "task") for side in ("near", "far")
    )
    return _as_products(
        probe_side.join(near_cells, ["task", "near"]).join(
            far_cells, ["task", group, "far"]
        )
    )


def pairs_within_groups(
    selected: DataFrame, cells: DataFrame, group: str, member: str
) -> DataFrame:
    """Pair each ``selected`` member with every member of its group in ``cells``, salting the join by slice."""
    slice_counts = cells.groupBy(group).agg(
        F.ceil(F.count("*") / SLICE_SIZE).alias("slices")
    )
    salt = F.pmod(F.xxhash64(member), "slices")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = (
        lookup(selected, slice_counts, group)
        .select(group, member, all_salts)
        .toDF(group, "first", "slice")
    )
    right = (
        lookup(cells, slice_counts, group)
        .select(group, member, salt)
        .toDF(group, "second", "slice")
    )
    return left.join(right, [group, "slice"]).select(*MEMBERS)


def _group_sizes(
    cells: DataFrame, group: str, slice_size: int
) -> tuple[float, float, DataFrame | None]:
    """Return estimated product counts for all groups and for unsliced groups, and large groups' sizes (or None)."""
    sizes = cells.groupBy(group).agg(F.count("*").alias("size"))
    group_products = F.pow("size", 2) / 2
    is_large = F.col("size") > slice_size
    totals = (
        null_to_zero(F.sum(group_products)),
        null_to_zero(F.sum(F.when(~is_large, group_products))),
        F.count_if(is_large),
    )
    n_products, n_small_products, n_large = sizes.agg(*totals).first()
    return (
        n_products,
        n_small_products,
        materialize(sizes.filter(is_large)) if n_large else None,
    )


def _compute_products(
    cells: DataFrame,
    group: str,
    member: str,
    n_products: float,
    large_groups: DataFrame | None,
    slice_size: int,
    diagonal: bool,
) -> DataFrame:
    """Generate all cell pairs within each group, distributing the tiles evenly across partitions."""
    tile_keys = [group, "low", "high"]
    tiled_cells = _assign_tiles(
        _pack_cells(cells, group, member), large_groups, group, member, slice_size
    )
    tasks = estimate_task_count(cells.sparkSession, n_products, PRODUCTS_PER_TASK)
    partition_id = F.pmod(F.xxhash64(*tile_keys), tasks)
    if SPOT in cells.columns:
        tiled_cells = _with_task_from_locality_key(tiled_cells, tasks)
        partition_id = F.coalesce("task", partition_id)
    elif n_products > PRODUCTS_PER_TASK:
        tiled_cells = assign_tasks_by_locality(
            tiled_cells, cells, group, member, tasks, slice_size
        )
        partition_id = F.coalesce("task", partition_id)
    partitioned = tiled_cells.select(
        partition_id.cast("int").alias("task"), *tile_keys, "cell"
    ).repartitionById(tasks, "task")
    tiles = partitioned.groupBy("task", *tile_keys).agg(
        F.sort_array(F.collect_list("cell")).alias("cells")
    )
    members = {"first": F.col("left")[member], "second": F.col("right")[member]}
    return _tile_products(tiles, diagonal).withColumns(members)


def _assign_member_partitions(
    cells: DataFrame, group: str, member: str, n_products: float
) -> tuple[DataFrame, int]:
    """Return ``cells`` with each member's partition id as ``home``, and the partition count for ``n_products``.

    Unassigned members, such as those with too many products for one task, get the partition count as a sentinel.
    """
    tasks = estimate_task_count(cells.sparkSession, n_products, PRODUCTS_PER_TASK)
    group_stats = cells.groupBy(group).agg(
        F.count("*").alias("n"), F.min(SPOT).alias(SPOT)
    )
    member_groups = lookup(
        cells.select(group, _item_hash(member).alias("item_hash")), group_stats, group
    )
    loads = member_groups.groupBy("item_hash").agg(
        F.sum("n").alias("n"), _median_locality_key()
    )
    assignments = _balance_loads(
        _select_heaviest_loads(loads, n_products / tasks), tasks
    )
    return (
        _with_assigned_partition(cells, assignments, member, "home").fillna(
            tasks, "home"
        ),
        tasks,
    )


def _compute_colocated_products(
    cells: DataFrame,
    group: str,
    member: str,
    tasks: int,
    large_groups: DataFrame | None,
    slice_size: int,
    diagonal: bool,
) -> DataFrame:
    """Generate the products with at least one assigned member, each in the lower of the two ``home`` partitions.

    Each tile is replicated once to each of its members' partitions, omitting cells assigned to a lower partition.
    """
    cell = F.struct("home", member, *cells.drop("home", group, member).columns)
    tiled_cells = _assign_tiles(
        cells.select(group, member, cell.alias("cell")),
        large_groups,
        group,
        member,
        slice_size,
    )
    tiles = tiled_cells.repartition(tasks, group, "low", "high").groupBy(
        group, "low", "high"
    )
    tiles = tiles.agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    replicated = tiles.withColumn(
        "task", F.explode(F.array_remove(F.array_distinct("cells.home"), tasks))
    )
    remaining_cells = F.slice(
        "cells",
        F.array_position("cells.home", F.col("task")).cast("int"),
        F.size("cells"),
    )
    partitioned = replicated.select(
        "task", "low", "high", remaining_cells.alias("cells")
    ).repartitionById(tasks, "task")
    products = _tile_products(partitioned, diagonal).filter(
        F.col("left.home") == F.col("task")
    )
    products = products.withColumn(
        "swapped", F.col("right")[member] < F.col("left")[member]
    )
    products = products.withColumns(
        {
            "left": _select_by_swap("left", "right"),
            "right": _select_by_swap("right", "left"),
        }
    )
    return products.withColumns(
        {"first": F.col("left")[member], "second": F.col("right")[member]}
    )


def assign_tasks_by_locality(
    rows: DataFrame,
    cells: DataFrame,
    group: str,
    member: str,
    tasks: int,
    slice_size: int | None = None,
) -> DataFrame:
    """Add a ``task`` partition id that colocates groups with similar ``cells``; null for groups that need slicing."""
    keyed = _compute_locality_keys(rows, cells, group, member, slice_size or SLICE_SIZE)
    return keyed.withColumn("task", F.floor(F.col(SPOT) * tasks).cast("int")).drop(SPOT)


def with_locality_keys(cells: DataFrame, group: str, member: str) -> DataFrame:
    """Materialize ``cells`` with each group's locality key (``spot``), so later steps can colocate similar groups.

    Groups and members must not be null. ``cells`` is returned unchanged if its products fit in one task.
    """
    _, n_small_products, large_groups = _group_sizes(cells, group, SLICE_SIZE)
    if large_groups is not None:
        release(large_groups)
    return (
        materialize(_compute_locality_keys(cells, cells, group, member, SLICE_SIZE))
        if n_small_products > PRODUCTS_PER_TASK
        else cells
    )


def _with_task_from_locality_key(packed: DataFrame, tasks: int) -> DataFrame:
    cell = F.col("cell")
    return packed.withColumns(
        {"cell": cell.dropFields(SPOT), "task": F.floor(cell[SPOT] * tasks).cast("int")}
    )


def _compute_locality_keys(
    rows: DataFrame, cells: DataFrame, group: str, member: str, slice_size: int
) -> DataFrame:
    """Add a locality key (``spot``) in [0, 1) that is close for similar groups; null for groups that need slicing.

    Groups are clustered by label propagation (Raghavan et al., 2007): each member starts with the minimum hash of
    its groups, then groups and members alternately adopt each other's most frequent label. Groups are sorted by
    label and spaced by their product counts, regardless of how many share a label.
    """
    edges = materialize(
        cells.select(
            F.hash(group).alias("group_hash"), F.hash(member).alias("member_hash")
        )
    )

    def propagate_labels(
        labels: DataFrame, source_key: str, target_key: str
    ) -> DataFrame:
        label_counts = count_by(
            lookup(edges, labels.select(source_key, "label"), source_key),
            target_key,
            "label",
        )
        label = F.max(F.col("n") * 2**32 + F.col("label")) % 2**32
        return label_counts.groupBy(target_key).agg(
            label.alias("label"), F.sum("n").alias("size")
        )

    unsigned_hash = F.col("group_hash").cast("bigint") + 2**31
    labels = propagate_labels(
        edges.groupBy("member_hash").agg(F.min(unsigned_hash).alias("label")),
        "member_hash",
        "group_hash",
    )
    labels = propagate_labels(
        propagate_labels(labels, "group_hash", "member_hash"),
        "member_hash",
        "group_hash",
    )
    sort_key = (F.col("label") - 2**31) * 2**32 + unsigned_hash
    cost = F.col("size") * F.col("size")
    small_groups = labels.filter(F.col("size") <= slice_size)
    group_costs = materialize(
        small_groups.select("group_hash", sort_key.alias("place"), cost.alias("work"))
    )
    running_totals = with_running_total(group_costs, "work", "place")
    release(edges, group_costs)
    locality_key = ((F.col("through") - 1) / F.col("total")).alias(SPOT)
    hashed = rows.withColumn("group_hash", F.hash(group))
    return lookup(
        hashed, running_totals.select("group_hash", locality_key), "group_hash", "left"
    ).drop("group_hash")


def _assign_tiles(
    packed: DataFrame,
    large_groups: DataFrame | None,
    group: str,
    member: str,
    slice_size: int,
) -> DataFrame:
    """Replicate each cell to every tile (``low``, ``high``) containing its slice. An unsliced group is one tile."""
    with_sizes = (
        packed.withColumn("size", F.lit(1))
        if large_groups is None
        else packed.join(large_groups, group, "left")
    )
    n_slices = F.ceil(F.coalesce("size", F.lit(1)) / slice_size).cast("int")
    return (
        with_sizes.withColumn("slice", F.pmod(F.xxhash64(member), n_slices).cast("int"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_slices - 1)))
        .select(
            group,
            F.least("slice", "partner").alias("low"),
            F.greatest("slice", "partner").alias("high"),
            F.col("cell").withField("slice", F.col("slice")).alias("cell"),
        )
    )


def _tile_products(tiles: DataFrame, diagonal: bool) -> DataFrame:
    """Explode tiles into ``left`` and ``right`` cell pairs. Two-slice tiles only produce cross-slice pairs."""
    later_cells = F.slice(
        "cells", F.col("position") + (1 if diagonal else 2), F.size("cells")
    )
    return (
        tiles.select("*", F.posexplode("cells").alias("position", "left"))
        .withColumn("right", F.explode(later_cells))
        .filter(
            (F.col("low") == F.col("high"))
            | (F.col("left.slice") != F.col("right.slice"))
        )
    )


def _counted_entries(lists: DataFrame, key: str) -> DataFrame:
    """Return the ``key`` column of a hash sample of ``lists``. Each sampled entry counts as one target of load."""
    return lists.filter(
        F.pmod(F.hash(key, NEIGHBOUR), _ENTRIES_PER_TARGET) == 0
    ).select(key)


def _item_hash(key: str = ITEM) -> Column:
    return F.hash(F.col(key).cast("string"))


def _median_locality_key() -> Column:
    return F.percentile_approx(SPOT, 0.5, 100).alias(SPOT)


def _select_heaviest_loads(loads: DataFrame, max_load: float) -> DataFrame:
    """Materialize the heaviest ``loads`` that have a locality key and do not exceed ``max_load``."""
    heaviest = (
        loads.filter(F.col("n") <= max_load)
        .dropna()
        .orderBy(F.desc("n"), "item_hash")
        .limit(_MOST_HOMES)
    )
    return materialize(
        heaviest.select("item_hash", "n", F.struct(SPOT, "item_hash").alias("place"))
    )


def _balance_loads(loads: DataFrame, tasks: int) -> DataFrame:
    """Materialize a ``task`` partition id for each ``item_hash``, filling partitions evenly in locality key order."""
    partition_id = (
        F.floor((F.col("through") - 1) / F.col("total") * tasks)
        .cast("int")
        .alias("task")
    )
    return materialize(
        with_running_total(loads, "n", "place").select("item_hash", partition_id)
    )


def _with_assigned_partition(
    rows: DataFrame, assignments: DataFrame, key: str, name: str
) -> DataFrame:
    """Add column ``name`` with the partition assigned to the id in ``key``, or null if it is unassigned."""
    broadcast_assignments = F.broadcast(assignments.toDF("home_hash", name))
    return rows.join(
        broadcast_assignments, _item_hash(key) == F.col("home_hash"), "left"
    ).drop("home_hash")


def _assign_item_partitions(
    targets: DataFrame, by_item: DataFrame, max_load: int
) -> tuple[DataFrame, int]:
    """Return partition assignments for items with a load of at most ``max_load`` targets, and the partition count.

    Items are distributed evenly across partitions, ordered by the median locality key of their ``targets``.
    """
    load_units = targets.unionByName(
        _counted_entries(by_item, ITEM), allowMissingColumns=True
    )
    loads = load_units.groupBy(_item_hash().alias("item_hash")).agg(
        F.count("*").alias("n"), _median_locality_key()
    )
    heaviest = _select_heaviest_loads(loads, max_load)
    tasks = estimate_task_count(
        targets.sparkSession,
        heaviest.agg(null_to_zero(F.sum("n"))).first()[0],
        _TARGETS_PER_TASK,
    )
    return _balance_loads(heaviest, tasks), tasks


def _shuffle_symmetric_entries(
    entries: DataFrame, assignments: DataFrame, tasks: int
) -> DataFrame:
    """Repartition symmetric ``entries`` by ``task``. For colocated items, shuffle one entry and then mirror it."""
    item, neighbour = F.col(ITEM), F.col(NEIGHBOUR)
    can_mirror = F.col("task").eqNullSafe(F.col("other_task")) & (item != neighbour)
    entries = (
        _with_assigned_partition(entries, assignments, NEIGHBOUR, "other_task")
        .withColumn("for_both", can_mirror)
        .drop("other_task")
    )
    partitioned = entries.filter(
        ~F.col("for_both") | (item < neighbour)
    ).repartitionById(tasks, "task")
    swap_flags = F.explode(
        F.when(F.col("for_both"), F.lit([False, True])).otherwise(F.lit([False]))
    )
    swapped_columns = {
        ITEM: _select_by_swap(ITEM, NEIGHBOUR),
        NEIGHBOUR: _select_by_swap(NEIGHBOUR, ITEM),
    }
    return (
        partitioned.withColumn("swapped", swap_flags)
        .withColumns(swapped_columns)
        .drop("for_both", "swapped")
    )


def _intersect_lists_by_locality(
    targets: DataFrame,
    by_user: DataFrame,
    by_item: DataFrame,
    max_load: int,
    mutual: bool,
) -> DataFrame:
    """Intersect lists like ``_intersect_lists``, starting from user lists that have locality keys.

    Target items of similar users are colocated. A user's list is sent to each relevant partition once and joined
    to the targets without another shuffle. Targets with an unassigned item fall back to ``_intersect_lists``.
    """
    targets = materialize(
        lookup(targets, by_user.groupBy(USER).agg(F.min(SPOT).alias(SPOT)), USER)
    )
    (assignments, tasks), targets, by_user = (
        _assign_item_partitions(targets, by_item, max_load),
        targets.drop(SPOT),
        by_user.drop(SPOT),
    )

    def join_assignments(rows: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(
            F.broadcast(assignments), _item_hash() == F.col("item_hash"), how
        ).drop("item_hash")

    replicated = (
        join_assignments(targets).select(USER, "task").distinct().join(by_user, USER)
    )
    assigned_targets, user_lists = (
        rows.repartitionById(tasks, "task")
        for rows in (join_assignments(targets), replicated)
    )
    item_lists = (
        _shuffle_symmetric_entries(join_assignments(by_item), assignments, tasks)
        if mutual
        else join_assignments(by_item).repartitionById(tasks, "task")
    )
    colocated_matches = (
        assigned_targets.join(user_lists, ["task", USER])
        .join(item_lists, ["task", ITEM, NEIGHBOUR])
        .drop("task")
    )
    fallback_matches = _intersect_lists(
        join_assignments(targets, "left_anti"),
        by_user,
        USER,
        join_assignments(by_item, "left_anti"),
        ITEM,
        max_load,
    )
    return fallback_matches.unionByName(colocated_matches)


def _intersect_lists(
    targets: DataFrame,
    probe_lists: DataFrame,
    key: str,
    lookup_lists: DataFrame,
    lookup_key: str,
    max_load: int,
    mutual: bool = False,
) -> DataFrame:
    """Join each target to the neighbours in both ``probe_lists`` (by ``key``) and ``lookup_lists`` (by ``lookup_key``)."""
    if SPOT in probe_lists.columns:
        return _intersect_lists_by_locality(
            targets.select(*PAIR), probe_lists, lookup_lists, max_load, mutual
        )
    partition_rows = _make_list_partitioner(targets, lookup_lists, lookup_key, max_load)
    candidates = partition_rows(targets.select(*PAIR).join(probe_lists, key))
    return candidates.join(
        partition_rows(lookup_lists), ["task", lookup_key, NEIGHBOUR]
    ).drop("task")


def _make_list_partitioner(
    targets: DataFrame, lists: DataFrame, key: str, max_load: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that co-partitions rows with the entry of ``lists`` matching their ``key`` and neighbour.

    Each list stays in one partition, so a target's neighbours can be summed or ranked before the next shuffle.
    Only lists with a load above ``max_load`` targets are salted across all partitions.
    """
    loads = materialize(
        count_by(targets.select(key).union(_counted_entries(lists, key)), key)
    )
    tasks = estimate_task_count(
        lists.sparkSession,
        loads.agg(null_to_zero(F.sum("n"))).first()[0],
        _TARGETS_PER_TASK,
    )
    hot_keys = materialize(loads.filter(F.col("n") > max_load).toDF(key, "load"))
    partition_id = F.pmod(
        F.xxhash64(key, F.when(F.col("load").isNotNull(), F.col(NEIGHBOUR))), tasks
    ).cast("int")

    def partition_rows(rows: DataFrame) -> DataFrame:
        return (
            lookup(rows, hot_keys, key, "left")
            .withColumn("task", partition_id)
            .drop("load")
            .repartitionById(tasks, "task")
        )

    return partition_rows


def neighbour_ratings(
    targets: DataFrame,
    by_user: DataFrame,
    by_item: DataFrame,
    long_list: int = SLICE_SIZE,
    mutual: bool = False,
) -> DataFrame:
    """Return one row per distinct target pair and ``neighbour_id`` found in both its user's and its item's list.

    In item-based filtering, user lists hold rated items and item lists hold similar items; in user-based filtering,
    they hold similar users and raters. The result has the columns of both lists. Each target scans its user's list
    and looks up each entry in the item's list, or the reverse if the user's list exceeds ``long_list`` entries and
    the item's is shorter. This avoids replicating a hot user's or hot item's list for each of its targets.

    ``by_user`` may come from ``with_locality_keys`` to reduce shuffling; the key is dropped from the result.
    Setting ``mutual`` then reduces it further, and requires ``by_item`` to be symmetric: each item appears in its
    neighbours' lists with the same values.
    """
    # Repartition explicitly: the targets fan out in the join, so size-based partitioning would give too few tasks.
    pairs = (
        targets.select(*PAIR)
        .distinct()
        .repartition(targets.sparkSession.sparkContext.defaultParallelism, *PAIR)
    )
    user_lengths = by_user.groupBy(USER).agg(F.count("*").alias("user_length"))
    if user_lengths.agg(null_to_zero(F.max("user_length"))).first()[0] <= long_list:
        return _intersect_lists(pairs, by_user, USER, by_item, ITEM, long_list, mutual)

    hot_users, item_lengths = materialize_all(
        user_lengths.filter(F.col("user_length") > long_list),
        by_item.groupBy(ITEM).agg(F.count("*").alias("item_length")),
    )
    with_lengths = materialize(
        lookup(lookup(pairs, hot_users, USER, "left"), item_lengths, ITEM)
    )
    scan_item_list = null_to_zero("user_length") > F.col("item_length")
    return _intersect_lists(
        with_lengths.filter(~scan_item_list),
        by_user,
        USER,
        by_item,
        ITEM,
        long_list,
        mutual,
    ).unionByName(
        _intersect_lists(
            with_lengths.filter(scan_item_list),
            by_item,
            ITEM,
            by_user.drop(SPOT),
            USER,
            long_list,
        )
    )
