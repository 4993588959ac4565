"""Connected components, for clustering records that are transitively linked by shared keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftroom.operators.joins import lookup
from draftroom.workspace import materialize, scratch_tables


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`) to its `component`, identified by a member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration draws a new
    pseudo-random order and merges every node into the first member of its neighbourhood. The graph
    shrinks by a constant factor each time, so even a long chain takes a logarithmic number of
    iterations, each on less data than the last.
    """
    with scratch_tables() as materialize_scratch:
        mappings = []
        edges = materialize_scratch(_distinct_edges(edges))
        while not edges.isEmpty():
            mapping = _merge_targets(edges, seed=len(mappings))
            mappings.append(mapping)
            for endpoint in ("a", "b"):
                edges = lookup(
                    edges, mapping.toDF(endpoint, f"merged_{endpoint}"), [endpoint]
                )
            edges = materialize_scratch(
                _distinct_edges(edges.selectExpr("merged_a AS a", "merged_b AS b"))
            )

        # Compose the mappings in reverse order so that the smallest tables are joined first.
        components = mappings.pop() if mappings else edges.toDF("node", "component")
        for mapping in reversed(mappings):
            resolved = lookup(
                mapping, components.toDF("component", "final"), ["component"]
            )
            components = resolved.selectExpr(
                "node", "coalesce(final, component) AS component"
            )
        return materialize(components)


def cluster_by_shared_keys(
    df: DataFrame, record_id: str, first_key: str, second_key: str
) -> DataFrame:
    """Add a `cluster` label shared by records transitively linked by `first_key` or `second_key`.

    Graph nodes are the values of the string column `first_key` rather than the records, so a hot
    key is still a single node. All values that occur with the same `second_key` are linked to one
    representative, the anchor. Null keys create no links. Scans `df` twice.
    """
    # Use the first iteration's hash order so that it contracts the anchor's whole star subgraph.
    anchor = F.min_by(first_key, F.xxhash64(F.lit(0), first_key)).alias("anchor")
    anchors = df.dropna(subset=[first_key, second_key]).groupBy(second_key).agg(anchor)
    anchored = materialize(lookup(df, anchors, [second_key]))
    components = connected_components(
        anchored.select(first_key, "anchor").toDF("a", "b")
    )

    joined = lookup(
        anchored.withColumn("node", F.coalesce(first_key, "anchor")),
        components,
        ["node"],
    )
    cluster = F.coalesce(
        F.concat(F.lit("first:"), F.coalesce("component", "node")),
        F.concat(F.lit("second:"), second_key),
        F.concat(F.lit("alone:"), record_id),
    )
    return joined.select(*df.columns, cluster.alias("cluster"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return canonical_edges.distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    endpoints = (
        f"struct(xxhash64({seed}, {column}) AS lot, {column} AS node)"
        for column in ("a", "b")
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({', '.join(endpoints)}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS component"))
