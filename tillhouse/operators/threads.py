"""Resolving comments to the threads they belong to."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import with_group_totals, salted_left_join
from tillhouse.sources.folders import IterationCheckpointer, materialize

_JUMPS_PER_PASS = 3


def resolve_comment_threads(comments: DataFrame) -> DataFrame:
    """Compute each comment's ``root_id``, ``depth`` and ``thread_size``.

    All three are null if the parent chain leads into a cycle. Comments are deduplicated by id,
    keeping the first. A comment is a root if its parent is 0, null or unknown. Roots are found by
    pointer jumping, so the number of iterations is logarithmic in the maximum thread depth.
    """
    first_parent_id = F.min(F.struct("log_id", "position", "p_comment_id")).p_comment_id
    parents = materialize(
        comments.filter(F.col("comment_id").isNotNull())
        .groupBy("comment_id")
        .agg(first_parent_id.alias("parent_id")),
        "comments",
    )
    # Top-level comments use their own id as the join key to avoid skew; they never match.
    is_reply = F.col("parent_id") != 0
    join_key = F.when(is_reply, F.col("parent_id")).otherwise(F.col("comment_id"))
    known_ids = parents.select(F.col("comment_id").alias("known_id"))
    pointers = parents.join(
        known_ids, (join_key == F.col("known_id")) & is_reply, "left"
    ).selectExpr(
        "comment_id",
        "coalesce(known_id, comment_id) AS ancestor",
        "if(known_id IS NULL, 0L, 1L) AS depth",
        "known_id IS NULL AS at_root",
    )
    checkpointer = IterationCheckpointer("ancestors")
    pointers = checkpointer.store(pointers)

    unresolved_count = pointers.filter(~F.col("at_root")).count()
    depth_limit = 1
    while unresolved_count:
        pointers = checkpointer.store(_jump_pointers(pointers))
        depth_limit *= _JUMPS_PER_PASS + 1
        stats = pointers.selectExpr(
            "count_if(NOT at_root)", "max(if(at_root, depth, -1))"
        ).first()
        unresolved_count, max_depth = stats
        # All depths below depth_limit are resolved. If no comment is at depth_limit - 1, none is
        # deeper, and the remaining unresolved comments lead into a cycle.
        if max_depth < depth_limit - 1:
            break

    resolved = pointers.filter("at_root").selectExpr(
        "comment_id", "ancestor AS root_id", "cast(depth AS int) AS depth"
    )
    with_sizes = with_group_totals(
        resolved, ["root_id"], "comment_id", thread_size=(F.sum, F.lit(1))
    )
    unresolved = pointers.filter(~F.col("at_root")).select("comment_id")
    threads = with_sizes.unionByName(unresolved, allowMissingColumns=True)
    return threads.select("comment_id", "root_id", "depth", "thread_size")


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each unresolved comment's pointer by several jumps. A root points to itself."""
    lookup = pointers.toDF("ancestor", "next_ancestor", "next_depth", "next_at_root")
    unresolved = pointers.filter(~F.col("at_root"))
    for _ in range(_JUMPS_PER_PASS):
        unresolved = salted_left_join(
            unresolved, lookup, ["ancestor"], spread_by="comment_id"
        ).selectExpr(
            "comment_id",
            "next_ancestor AS ancestor",
            "depth + next_depth AS depth",
            "next_at_root AS at_root",
        )
    return pointers.filter("at_root").unionByName(unresolved)
