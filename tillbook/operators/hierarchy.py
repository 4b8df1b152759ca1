"""Traverse the category tree, which in practice contains cycles and missing parents.

All traversals use pointer jumping, doubling the jump distance in each iteration: a category points
to its parent, then its grandparent, then four levels up. A tree of depth d takes about log2(d)
iterations over one row per category, with no depth limit and no closure table.
"""

from collections.abc import Callable, Sequence
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.sources.scratch import Workspace, materialize

PATH_SEPARATOR = " > "


def _iterate_until_converged(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], *progress_metrics: Column
) -> DataFrame:
    """Apply ``step`` until every ``ancestor`` is null or an iteration makes no progress."""
    previous_metrics = None
    with closing(Workspace(state.sparkSession)) as workspace:
        while True:
            state = workspace.materialize(state, "tree-walk")
            metrics = state.agg(
                F.count("ancestor").alias("walking"), *progress_metrics
            ).first()
            if not metrics.walking or metrics == previous_metrics:
                return materialize(state, "tree")
            state, previous_metrics = step(state), metrics


def _with_ancestor(state: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` of each row's ancestor as the struct ``up``, null when there is none."""
    ancestors = state.select(
        F.col("category_id").alias("ancestor"), F.struct(*columns).alias("up")
    )
    return lookup(state, ancestors, ["ancestor"])


def build_category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's root, depth and path, which are null unless ``outcome`` is ``ok``.

    The other outcomes are ``orphan`` if an ancestor is missing, and ``cycle`` if the category is
    in a cycle or descends from one.
    """

    def step(state: DataFrame) -> DataFrame:
        return _with_ancestor(state, "ancestor", "root_id", "depth", "path").select(
            "category_id",
            "up.ancestor",
            F.coalesce("root_id", "up.root_id").alias("root_id"),
            (F.col("depth") + F.zeroifnull("up.depth")).alias("depth"),
            F.concat_ws(PATH_SEPARATOR, "up.path", "path").alias("path"),
        )

    initial_state = categories.select(
        "category_id",
        F.col("parent_id").alias("ancestor"),
        F.when(F.isnull("parent_id"), F.col("category_id")).alias("root_id"),
        F.isnotnull("parent_id").cast("int").alias("depth"),
        F.coalesce("name", F.lit("")).alias("path"),
    )
    has_root = F.isnotnull("root_id")
    outcome = (
        F.when(has_root, "ok").when(F.isnull("ancestor"), "orphan").otherwise("cycle")
    )
    return _iterate_until_converged(step(initial_state), step).select(
        "category_id",
        outcome.alias("outcome"),
        "root_id",
        F.when(has_root, F.col("depth")).alias("depth"),
        F.when(has_root, F.col("path")).alias("path"),
    )


def find_invalid_subtrees(nodes: DataFrame) -> DataFrame:
    """Return the ids of categories that are ``faulty`` or have a faulty or missing ancestor.

    ``nodes`` must also have ``category_id`` and ``parent_id``. A cycle alone is not invalid.
    """

    def step(state: DataFrame) -> DataFrame:
        has_invalid_ancestor = F.coalesce("up.faulty", F.isnotnull("ancestor"))
        return _with_ancestor(state, "ancestor", "faulty").select(
            "category_id",
            "up.ancestor",
            (F.col("faulty") | has_invalid_ancestor).alias("faulty"),
        )

    initial_state = nodes.select(
        "category_id", F.col("parent_id").alias("ancestor"), "faulty"
    )
    converged = _iterate_until_converged(
        step(initial_state), step, F.count_if("faulty")
    )
    return converged.filter("faulty").select("category_id")


def _propagate_sums_to_ancestors(state: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Run one iteration of :func:`compute_subtree_sums`.

    A row's ``sums`` cover its subtree within the current jump distance. Adding the sums of
    descendants exactly one jump away doubles the depth covered. ``_reached`` is true if any exist.
    """
    descendant_sums = state.groupBy(F.col("ancestor").alias("category_id")).agg(
        F.struct(*(F.sum(name).alias(name) for name in sums)).alias("low")
    )
    updates = {
        **{name: F.col(name) + F.zeroifnull(f"low.{name}") for name in sums},
        "ancestor": F.col("up.ancestor"),
        "_least": F.least("_least", "up._least"),
        "_ring": F.when(F.isnotnull("up.ancestor"), F.col("up._least")),
        "_reached": F.isnotnull("low"),
    }
    joined = _with_ancestor(state, "ancestor", "_least").join(
        descendant_sums, "category_id", "left"
    )
    return joined.withColumns(updates).select(state.columns)


def compute_subtree_sums(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each category's ``measures`` with their sums over itself and all its descendants.

    ``nodes`` must have ``category_id`` and ``parent_id``. The latter is dropped and other columns
    pass through. Each member of a cycle sums the whole cycle and its descendants, counted once.
    """
    sum_columns = {name: f"_below_{name}" for name in measures}
    initial_state = nodes.withColumnRenamed("parent_id", "ancestor").withColumns(
        {
            **{sum_column: F.col(name) for name, sum_column in sum_columns.items()},
            "_least": F.col("category_id"),
            "_ring": F.col("ancestor"),
            "_reached": F.lit(True),
        }
    )
    # Cyclic traversals never reach a root. They converge once all remaining pointers are in a cycle,
    # so only cycle members are still reached, and the minimum id seen from there identifies it.
    progress_metrics = F.count_if("_reached"), F.sum(
        F.col("_least").cast("decimal(38,0)")
    )
    converged = _iterate_until_converged(
        initial_state,
        partial(_propagate_sums_to_ancestors, sums=list(sum_columns.values())),
        *progress_metrics,
    )

    cycle_totals = converged.groupBy("_ring").agg(
        F.struct(*(F.sum(name).alias(name) for name in measures)).alias("whole")
    )
    totals = {
        name: F.coalesce(F.when(F.col("_reached"), F.col(f"whole.{name}")), sum_column)
        for name, sum_column in sum_columns.items()
    }
    summed = lookup(converged, cycle_totals, ["_ring"]).withColumns(totals)
    return summed.select(*(name for name in nodes.columns if name != "parent_id"))
