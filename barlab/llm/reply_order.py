"""Depth-first ordering of reply trees of any size or shape, using list ranking on their Euler tours.

An Euler tour enters a message, visits its replies in order, then exits it. Each step points to its
predecessor, and pointer jumping repeats until all steps reach the start (Tarjan and Vishkin, 1985). Each
step has at most one incoming pointer, so even a message with a million replies causes no key skew.
"""

from functools import reduce

from pyspark.sql import DataFrame

from barlab.functions.formulas import project
from barlab.llm.columns import named_struct
from barlab.llm.tables import materialize, with_row_index


def compute_depth_first_order(tree_df: DataFrame) -> DataFrame:
    """Return the zero-based preorder ``position`` and ``depth`` of each ``message`` in its tree.

    ``tree_df`` has a unique, non-negative ``message`` index and its ``parent``, which is null for a root.
    Siblings are ordered by message index.
    """
    steps_df = materialize(_build_euler_tour(tree_df), "tour")
    finished_dfs = []
    while not steps_df.filter("back IS NOT NULL").isEmpty():
        updated_df = materialize(_jump_pointers(steps_df), "tour")
        finished_dfs.append(updated_df.filter("retired").drop("retired"))
        steps_df = updated_df.filter("NOT retired").drop("retired")
    entry_steps_df = reduce(DataFrame.union, finished_dfs, steps_df).filter(
        "step % 2 = 0"
    )
    return project(
        entry_steps_df,
        message="step DIV 2",
        position="n_entered - 1",
        depth="n_entered - n_left - 1",
    )


def _jump_pointers(steps_df: DataFrame) -> DataFrame:
    """Run one round of pointer jumping, marking fully ranked steps with no incoming pointer as ``retired``.

    Retired steps are never referenced again, so short conversations can drop out of later rounds.
    """
    successors_df = project(
        steps_df.filter("back IS NOT NULL"), follower="struct(*)", step="back"
    )
    updated_successor = named_struct(
        step="follower.step",
        back="back",
        n_entered="follower.n_entered + n_entered",
        n_left="follower.n_left + n_left",
        retired="false",
    )
    ranked_step = "struct(step, back, n_entered, n_left, follower IS NULL AS retired)"
    output_steps = f"array(IF(follower IS NULL, NULL, {updated_successor}), IF(back IS NULL, {ranked_step}, NULL))"
    return (
        steps_df.join(successors_df, "step", "left")
        .selectExpr(f"inline({output_steps})")
        .filter("step IS NOT NULL")
    )


def _build_euler_tour(tree_df: DataFrame) -> DataFrame:
    """Build the tour: step ``2m`` enters message ``m``, ``2m + 1`` exits it, and ``back`` is the previous step."""
    replies_df = with_row_index(
        tree_df.filter("parent IS NOT NULL").select("message", "parent"),
        "turn",
        "parent",
        "message",
    )
    previous_siblings_df = project(
        replies_df, "parent", turn="turn + 1", sibling="message"
    )
    # The full outer join also produces a row before each message's first reply and one after its last.
    pointers_df = project(
        replies_df.join(previous_siblings_df, ["parent", "turn"], "full"),
        step="coalesce(2 * message, 2 * parent + 1)",
        back="coalesce(2 * sibling + 1, 2 * parent)",
    )
    steps_df = project(
        tree_df, step="explode(array(2 * message, 2 * message + 1))"
    ).join(pointers_df, "step", "left")
    previous_step = "coalesce(back, IF(step % 2 = 1, step - 1, NULL))"
    return project(
        steps_df,
        "step",
        back=previous_step,
        n_entered="1 - step % 2",
        n_left="step % 2",
    )
