"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from bistrolake.primitives.joins import skew_join
from bistrolake.sources.scratch import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node connected to another by an edge `(a, b)`.

    Each component is labelled with an arbitrary member node. Each iteration contracts every node
    into the node with the lowest seeded hash within two hops, until no edges remain. One iteration
    collapses a star or clique and shrinks a path to a third of its length. High-degree nodes do
    not cause skew because they are reduced by partial aggregation.
    """
    leader_mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        leaders = _elect_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        for endpoint, other_endpoint in ("ab", "ba"):
            joined = skew_join(
                edges, leaders.withColumnRenamed("node", endpoint), [endpoint]
            )
            edges = joined.selectExpr(f"leader AS {endpoint}", other_endpoint)
        edges = _normalize_edges(edges)

    labels = (leader_mappings.pop() if leader_mappings else edges).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_mappings):
        leader_labels = labels.withColumnRenamed("node", "leader")
        labelled = skew_join(leaders, leader_labels, ["leader"], "left")
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the `component` of each node in `node_col`. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    labelled = skew_join(nodes, labels, [node_col], "left")
    return labelled.withColumn("component", coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_as_table(undirected.distinct())


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    arcs = edges.selectExpr("stack(2, a, b, b, a) AS (node, via)")
    priorities = (
        f"struct(xxhash64({seed}, {endpoint}) AS lot, {endpoint} AS node)"
        for endpoint in arcs.columns
    )
    one_hop_min = arcs.groupBy("via").agg(
        expr(f"min(least({', '.join(priorities)})) AS ticket")
    )
    two_hop_groups = skew_join(arcs, one_hop_min, ["via"]).groupBy("node")
    return materialize_as_table(two_hop_groups.agg(expr("min(ticket).node AS leader")))
