"""Iterative graph algorithms on edge tables. They truncate lineage by materializing to the shared folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martloom.operators.groups import with_group_stats
from martloom.operators.joins import fits_broadcast, join_lookup
from martloom.sources.workspace import cached, materialize, materialize_lookup

_ITERATIONS_PER_CHECKPOINT = 5
_SALTS_PER_TASK = 4

ReplicateFn = Callable[[DataFrame], DataFrame]


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from ``source, target, weight`` edges.

    Dangling nodes distribute their score uniformly over all nodes. Summing it separately would cost a job
    per iteration, so a virtual node with a null id tracks that sum: it receives a copy of every contribution
    to a dangling node, and links to every node. An iteration is then one join and one aggregation, and needs
    no shuffle while the scores are small enough to broadcast. Otherwise the links are partitioned and sorted
    once, with salting for high-degree nodes such as the virtual node.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = materialize_lookup(
        endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "count(*)", "count_if(outgoing IS NULL)"
    ).first()
    uniform_prob = F.lit(1 / max(num_nodes, 1))
    links = _build_transition_links(edges, nodes, uniform_prob).selectExpr(
        f"{_node_join_key('source')} AS sender", "node", "share"
    )
    links = materialize(links)
    virtual_node = edges.sparkSession.range(1).select(
        (uniform_prob * num_dangling).alias("score")
    )
    scores = nodes.select("node", uniform_prob.alias("score")).unionByName(
        virtual_node, allowMissingColumns=True
    )

    if fits_broadcast(nodes):
        partitioned_links = links.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "node"
        )
        replicate = F.broadcast
    else:
        partitioned_links, replicate = _salt_links(links)
    with cached(partitioned_links):
        # Populate the cache first, or every iteration in the plan tries to populate it concurrently.
        partitioned_links.count()
        return _run_iterations(
            partitioned_links, scores, iterations, damping, replicate
        )


def _salt_links(links: DataFrame) -> tuple[DataFrame, ReplicateFn]:
    """Return links partitioned by ``sender`` and salt (``hand``), and a function that replicates rows per salt."""
    num_partitions = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.ceil(
        F.count("*") * num_partitions * _SALTS_PER_TASK / links.count()
    ).alias("hands")
    # Safe to broadcast: there are at most num_partitions * _SALTS_PER_TASK hot keys.
    hot_keys = F.broadcast(
        materialize_lookup(links.groupBy("sender").agg(num_salts).filter("hands > 1"))
    )

    def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, "sender", "left")
            .fillna({"hands": 1})
            .withColumn("hand", F.expr(salt_sql))
            .drop("hands")
        )

    salted = with_salt(links, "pmod(xxhash64(node), hands)").repartition(
        num_partitions, "sender", "hand"
    )
    return salted.sortWithinPartitions("sender", "hand"), partial(
        with_salt, salt_sql="explode(sequence(0, hands - 1))"
    )


def _run_iterations(
    links: DataFrame,
    scores: DataFrame,
    iterations: int,
    damping: float,
    replicate: ReplicateFn,
) -> DataFrame:
    # The teleport term (1 - damping) is also distributed through the virtual node's links.
    message_exprs = [
        f"{_node_join_key('node')} AS sender",
        f"score * {damping}D + IF(node IS NULL, 1 - {damping}D, 0) AS sent",
    ]
    join_keys = [name for name in ("sender", "hand") if name in links.columns]
    for remaining in reversed(range(iterations)):
        messages = replicate(scores.selectExpr(*message_exprs))
        scores = (
            links.join(messages, join_keys)
            .groupBy("node")
            .agg(F.expr("sum(sent * share) AS score"))
        )
        if remaining % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return scores.filter("node IS NOT NULL")


def _node_join_key(node_col: str) -> str:
    """Return SQL for a null-safe join key, so that the virtual node's null id also matches."""
    return f"coalesce(concat('+', string({node_col})), '')"


def _build_transition_links(
    edges: DataFrame, nodes: DataFrame, uniform_prob: Column
) -> DataFrame:
    """Compute the transition probability (``share``) from ``source`` to ``node``, including the virtual node."""
    transitions = join_lookup(
        edges, nodes.withColumnRenamed("node", "source"), ["source"], "target"
    )
    transitions = join_lookup(
        transitions.selectExpr(
            "source", "target AS node", "weight / outgoing AS share"
        ),
        nodes,
        ["node"],
        "source",
    )
    virtual_links = nodes.withColumn("share", uniform_prob)
    links = transitions.unionByName(virtual_links, allowMissingColumns=True).selectExpr(
        "source",
        "share",
        "explode(IF(outgoing IS NULL, array(node, NULL), array(node))) AS node",
    )
    # A zero-weight self-loop keeps the virtual node in the scores when there are no dangling nodes.
    return links.unionByName(
        edges.sparkSession.range(1).selectExpr("0D AS share"), allowMissingColumns=True
    )


def find_partner_components(partners: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component`` (the smallest node in it) and the component's ``size``.

    Each node has one ``partner``, and every chain of partners must end in a mutual pair, as it does when each
    node picks its heaviest undirected edge. The smaller node of that pair is the root. Pointer jumping replaces
    each node's ancestor with the ancestor's ancestor, so a chain of length n takes about log2(n) passes.
    """
    partners = materialize(partners)
    partner_lookup = partners.selectExpr("node AS partner", "partner AS answer")
    is_root = "answer = node AND node < partner"
    pointers = partners.join(partner_lookup, "partner").selectExpr(
        "node",
        "partner",
        f"IF({is_root}, node, partner) AS ancestor",
        "answer = node AS at_root",
    )
    pointers = materialize(pointers)
    unresolved_count = pointers.filter("NOT at_root").count()
    while unresolved_count:
        ancestor_lookup = pointers.selectExpr(
            "node AS ancestor", "ancestor AS further", "at_root"
        )
        updated = (
            pointers.filter("NOT at_root")
            .drop("at_root")
            .join(ancestor_lookup, "ancestor")
        )
        updated = updated.selectExpr(
            "node", "partner", "further AS ancestor", "at_root"
        )
        # A checkpoint would propagate the size estimate of the self-join, which squares with every pass.
        pointers = materialize_lookup(
            pointers.filter("at_root").unionByName(updated).hint("rebalance")
        )
        previous_count = unresolved_count
        unresolved_count = pointers.filter("NOT at_root").count()
        if unresolved_count == previous_count:
            raise ValueError("the partners form a cycle of more than two nodes")

    labelled = with_group_stats(
        pointers,
        ["ancestor"],
        "node",
        F.min("node").alias("component"),
        F.count("*").alias("size"),
    )
    return labelled.select("node", "partner", "component", "size")
