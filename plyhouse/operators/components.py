"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each node is merged into the node with the lowest hash among itself and its neighbours. This shrinks the graph by a
constant factor per iteration, so even a long chain is fully contracted in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from plyhouse.operators.skew import HotKeys
from plyhouse.runtime import materialize, materialize_with_metrics


def connected_components(
    edges: DataFrame, edge_count: int, iteration: int = 0
) -> DataFrame:
    """Return ``node, component`` for a materialised ``node, neighbour`` table that lists every edge in both directions.

    Each component is identified by an arbitrary one of its nodes.
    """

    def build_rank_expr(col_name: str) -> str:
        return f"named_struct('rank', xxhash64({iteration}, {col_name}), 'node', {col_name})"

    labels = materialize(
        edges.groupBy("node")
        .agg(expr(f"min({build_rank_expr('neighbour')}) AS lowest"))
        .selectExpr(
            "node", f"least(lowest, {build_rank_expr('node')}).node AS component"
        )
    )
    hot_nodes = HotKeys.find(edges, "node", edge_count)
    source_labelled_edges = hot_nodes.join(edges, labels, "node").selectExpr(
        "neighbour AS node", "component AS neighbour"
    )
    contracted_edges = hot_nodes.join(source_labelled_edges, labels, "node").selectExpr(
        "component AS node", "neighbour"
    )
    remaining_edges, remaining_count = materialize_with_metrics(
        contracted_edges.filter("node <> neighbour").distinct(), count("*")
    )
    if not remaining_count:
        return labels
    final_labels = connected_components(remaining_edges, remaining_count, iteration + 1)
    hot_components = HotKeys.find(labels, "component", edge_count)
    joined_df = hot_components.join(
        labels, final_labels.toDF("component", "final"), "component", "left"
    )
    return joined_df.selectExpr("node", "nvl(final, component) AS component")
