"""Connected components and pointer chain resolution, each in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.joins import skew_join
from tierlake.session import materialise, materialise_measured

# With a fixed seed, a component's minimum-hash node absorbs one more hop of neighbours per pass,
# which quickly collapses stars and cliques of any size. Reseeding keeps long chains shrinking.
PASSES_PER_HASH = 4


def _simple_graph(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct edges as `a` < `b`, excluding self-loops, and the edge count."""
    endpoints = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    ordered = endpoints.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    graph, metrics = materialise_measured(ordered.distinct(), edges=F.count("*"))
    return graph, metrics["edges"]


def _min_hash_representatives(graph: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    hashed_endpoints = [
        F.struct(F.xxhash64(endpoint, F.lit(seed)), F.col(endpoint).alias("end"))
        for endpoint in "ab"
    ]
    return (
        graph.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*hashed_endpoints)["end"].alias("end"),
        )
        .groupBy("node")
        .agg(F.min_by("end", F.xxhash64("end", F.lit(seed))).alias("leader"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with its `component` (minimum node ID).

    `edges` has two integer columns. Uses randomised contraction (Bögeholz, Brand and Todor,
    ICDE 2020): each node merges into its lowest-hash neighbour, which shrinks the graph by a
    constant factor regardless of its diameter. Adjacency lists are never collected into one task.
    """
    graph, edge_count = _simple_graph(edges)
    contractions = []
    while edge_count:
        representatives = materialise(
            _min_hash_representatives(graph, seed=len(contractions) // PASSES_PER_HASH)
        )
        contractions.append(representatives)
        for endpoint in "ab":
            graph = skew_join(
                graph, representatives.toDF(endpoint, f"new_{endpoint}"), [endpoint]
            )
        graph, edge_count = _simple_graph(graph.select("new_a", "new_b"))
    if not contractions:
        return graph.toDF("node", "component")

    labels = contractions.pop().toDF("node", "label")
    for representatives in reversed(contractions):
        joined = skew_join(
            representatives, labels.toDF("leader", "label"), ["leader"], "left"
        )
        labels = joined.select("node", F.coalesce("label", "leader").alias("label"))
    if contractions:
        labels = materialise(labels)
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialise(
        skew_join(labels, component_ids, ["label"]).select("node", "component")
    )


def resolve_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal `target` by pointer jumping, counting the `hops`.

    Both are null for chains that lead into a cycle. Each pass doubles the distance covered. If a
    pass resolves no new chain, no later pass will, so all remaining chains lead into cycles.
    """
    is_resolved = F.col("ended")
    prev_resolved_count = 0
    non_terminals = pointers.select(
        F.col("node").alias("target"), F.lit(False).alias("ended")
    )
    chains = skew_join(pointers, non_terminals, ["target"], "left").select(
        "node",
        "target",
        F.lit(1).cast("long").alias("hops"),
        is_resolved.isNull().alias("ended"),
    )
    while True:
        chains, metrics = materialise_measured(
            chains, ended=F.count_if(is_resolved), chains=F.count("*")
        )
        if metrics["ended"] in (prev_resolved_count, metrics["chains"]):
            break
        prev_resolved_count = metrics["ended"]
        successors = chains.toDF("target", "end", "further", "arrived")
        extended = skew_join(chains.filter(~is_resolved), successors, ["target"])
        chains = chains.filter(is_resolved).union(
            extended.select("node", "end", F.col("hops") + F.col("further"), "arrived")
        )
    result_cols = [
        F.when(is_resolved, F.col(name)).alias(name) for name in ("target", "hops")
    ]
    return chains.select("node", *result_cols)
