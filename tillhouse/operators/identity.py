"""Identity resolution for devices and accounts linked by sign-ins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import union_by_name, with_group_totals
from tillhouse.sources.folders import materialize


def identity_groups(starts: DataFrame) -> DataFrame:
    """Return one row per signed-in device and user, with its group's id and member counts.

    The group id is the smallest user id in the group. Each device is first contracted into its
    smallest user id. This resolves all single-account devices and turns an account farm into a
    star, leaving a much smaller user-to-user graph.
    """
    signed_in = starts.filter((F.col("mid_id") != "") & (F.col("user_id") != ""))
    links = materialize(signed_in.select("mid_id", "user_id").distinct(), "sign-ins")
    devices = materialize(
        links.groupBy("mid_id").agg(F.min("user_id").alias("node")), "devices"
    )
    user_edges = links.join(devices, "mid_id").selectExpr("user_id AS a", "node AS b")
    members = union_by_name(
        devices.selectExpr("'device' AS kind", "mid_id AS node_id", "node"),
        links.selectExpr(
            "'user' AS kind", "user_id AS node_id", "user_id AS node"
        ).distinct(),
    )
    with_components = members.join(
        connected_components(user_edges), "node", "left"
    ).selectExpr("kind", "node_id", "node", "coalesce(component, node) AS component")
    is_user = F.col("kind") == "user"
    return with_group_totals(
        materialize(with_components, "members"),
        ["component"],
        spread_by="node_id",
        group_id=(F.min, F.col("node")),
        device_count=(F.sum, (~is_user).cast("bigint")),
        user_count=(F.sum, is_user.cast("bigint")),
    ).select("kind", "node_id", "group_id", "device_count", "user_count")
