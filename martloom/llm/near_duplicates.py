"""Near-duplicate detection: MinHash LSH candidates, pruned by a Bayesian test and verified on the full shingle sets.

Candidate pairs are never materialized as rows. Documents are compared within *tiles* (groups of bounded size), and
each tile returns only a spanning forest.

1. Exact duplicates are collapsed, and the remaining documents are hashed into one bucket per band.
2. Documents that share buckets usually get the same *home* bucket. Each home is one tile or, if it is large, is salted
   twice across several tiles, each of which also gets its most central document. This takes linear work and connects
   a near-duplicate cluster of any size.
3. A bucket is resolved if its documents are now connected or have all been compared. Unresolved buckets are pruned of
   documents with too many unique shingles to match anything there: those that only share a passage, and heavily
   edited copies.
4. Each remaining document is compared, in a grid of tiles, with every document that shares a bucket with it but is
   not yet in its component.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martloom.llm.components import connected_components
from martloom.llm.frames import (
    make_arrow_udf,
    quoted_col,
    sanitized_text_col,
    temp_column_name,
)
from martloom.llm.minhash import Shingles, SimilarityConfig, merge_similar
from martloom.llm.texts import iter_blocks
from martloom.operators.groups import (
    compute_group_stats,
    join_group_stats,
    with_group_stats,
)
from martloom.sources.workspace import materialize_lookup

# Average number of shingles on one side of a tile. A document's weight is its shingle count plus an overhead, which
# limits the pairs in a tile of short texts. It is capped at an eighth of a side so very long texts still share tiles.
TILE_SHINGLES = 400_000

_DOCUMENT_OVERHEAD = 250


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    similarity: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-6,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per id with ``n_shingles``, ``component_id``, a ``kept`` flag and its input row count ``n_rows``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace and with A-Z
    lowercased; a shorter text is one shingle. Two documents share an edge if the Jaccard similarity of their shingle
    sets is at least ``similarity``. There are no false positives, and each true edge is missed with probability at
    most ``miss_probability``. Each connected component is identified by its smallest id, and that document is kept.

    A null text or one without words has no shingles and matches nothing. Rows that share an id count as one document;
    if their texts differ, the one with the greatest SHA-256 is used. Rows with a null id cannot be referenced and are
    dropped. Other columns are not read.
    """
    rule = SimilarityConfig.at_least(similarity, shingle_words, miss_probability)
    texts = documents.select(
        quoted_col(id_column).alias("node"),
        sanitized_text_col(text_column).alias("text"),
    ).dropna()
    sketches = materialize_lookup(_compute_sketches(texts, rule))
    non_empty = sketches.filter("n_shingles > 0")
    exact_duplicates = materialize_lookup(_find_exact_duplicates(non_empty))
    members = materialize_lookup(
        _find_shared_buckets(non_empty.join(exact_duplicates, "node", "left_anti"))
    )
    home_buckets = materialize_lookup(_assign_home_buckets(members))
    candidates = texts.join(home_buckets, "node", "left_semi")
    texts = materialize_lookup(
        candidates.groupBy("node").agg(
            F.max_by("text", _digest(F.col("text"))).alias("text")
        )
    )
    home_components = connected_components(
        _find_similarity_edges(_assign_home_tiles(home_buckets), texts, rule)
    )

    node_roots = home_buckets.join(home_components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    unresolved = _filter_unresolved_buckets(
        members.select("node", "bucket").join(node_roots, "node")
    )
    if not unresolved.isEmpty():
        unresolved = _filter_unresolved_buckets(
            _filter_by_overlap_bound(unresolved, texts, rule)
        )
    edges = exact_duplicates.union(home_components)
    if not unresolved.isEmpty():
        edges = edges.union(
            _find_similarity_edges(_tiles_across(unresolved), texts, rule)
        )

    component_id = F.coalesce("root", "node")
    return sketches.join(connected_components(edges), "node", "left").select(
        F.col("node").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("node")).alias("kept"),
        "n_rows",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **settings: float,
) -> DataFrame:
    """Keep one unchanged row per group found by ``find_near_duplicate_groups``, plus all rows with a null id."""
    groups = find_near_duplicate_groups(
        documents, id_column=id_column, text_column=text_column, **settings
    )
    join_key = temp_column_name()
    row_num = temp_column_name()
    affected = materialize_lookup(
        groups.filter("NOT kept OR n_rows > 1").select(
            quoted_col(id_column).alias(join_key), "kept"
        )
    )
    same_id = quoted_col(id_column) == F.col(join_key)
    duplicate_rows = documents.join(
        materialize_lookup(affected.filter("kept").select(join_key)),
        same_id,
        "left_semi",
    )
    window = Window.partitionBy(quoted_col(id_column)).orderBy(
        _digest(sanitized_text_col(text_column)).desc()
    )
    deduped = (
        duplicate_rows.withColumn(row_num, F.row_number().over(window))
        .filter(F.col(row_num) == 1)
        .drop(row_num)
    )
    return documents.join(affected.select(join_key), same_id, "left_anti").union(
        deduped
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _compute_sketches(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    sketch_udf = make_arrow_udf(
        partial(_sketch_batch, rule), "n_shingles bigint, buckets array<bigint>"
    )
    sketches = texts.select(
        "node",
        _digest(F.col("text")).alias("digest"),
        sketch_udf("text").alias("sketch"),
    )
    by_id = sketches.groupBy("node").agg(
        F.expr("max(struct(digest, sketch)) AS text"), F.count("*").alias("n_rows")
    )
    return by_id.select("node", "text.digest", "text.sketch.*", "n_rows")


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to its ``root``, the smallest node with the same text. Roots are excluded."""
    aggregates = F.min("node").alias("root"), F.count("*").alias("copies")
    duplicates = with_group_stats(
        sketches, ["digest"], "node", *aggregates, having="copies > 1"
    )
    return duplicates.filter("node != root").select("node", "root")


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's minimum node hash as a candidate ``home``."""
    members = unique_sketches.select(
        "node", "n_shingles", F.explode("buckets").alias("bucket")
    )
    aggregates = F.min(F.xxhash64("node")).alias("home"), F.count("*").alias("size")
    return with_group_stats(members, ["bucket"], "node", *aggregates, having="size > 1")


def _assign_home_buckets(members: DataFrame) -> DataFrame:
    """Assign each candidate a ``weight`` and ``home``, with that home's number of ``tiles`` and its ``centre``.

    The centre is the node with the most bucket collisions.
    """
    weight = F.least(
        F.col("n_shingles") + _DOCUMENT_OVERHEAD, F.lit(TILE_SHINGLES // 8)
    )
    nodes = members.groupBy("node", "n_shingles").agg(
        F.min("home").alias("home"), F.sum("size").alias("mates")
    )
    load = F.sum("weight") / TILE_SHINGLES
    num_tiles = F.when(load <= 1, 1).otherwise(F.ceil(2 * load)).alias("tiles")
    centre = F.max_by("node", F.struct("mates", "node")).alias("centre")
    return with_group_stats(
        nodes.withColumn("weight", weight), ["home"], "node", num_tiles, centre
    ).drop("mates")


def _assign_home_tiles(home_buckets: DataFrame) -> DataFrame:
    """Assign nodes to tiles with two independent salts, so each tile of a large home overlaps with many others."""
    tile_ids = F.array_distinct(
        F.array(*[_salted_partition_id(F.col("tiles"), salt) for salt in range(2)])
    )
    salted = home_buckets.withColumn("number", F.explode(tile_ids))
    assignments = salted.selectExpr(
        "home", "number", "stack(2, node, centre) AS node"
    ).distinct()
    return assignments.selectExpr(
        "struct(home, number) AS tile", "false AS side", "node", "node AS root"
    )


def _filter_unresolved_buckets(members: DataFrame) -> DataFrame:
    is_unresolved = F.expr(
        "min(root) != max(root) AND (min(home) != max(home) OR max(tiles) > 1) AS apart"
    )
    return materialize_lookup(
        with_group_stats(
            members, ["bucket"], "node", is_unresolved, having="apart"
        ).drop("apart")
    )


def _filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Keep the members whose Jaccard upper bound reaches the threshold.

    The bound assumes the smallest set in the bucket contains every shingle the member shares with any other member.
    """
    hash_udf = make_arrow_udf(partial(_shingle_hashes, rule), "array<bigint>")
    shingle_sets = texts.join(members.select("node").distinct(), "node").select(
        "node", hash_udf("text").alias("hashes")
    )
    by_shingle = shingle_sets.select(
        "node", F.explode("hashes").alias("shingle")
    ).groupBy("shingle")
    unshared = by_shingle.agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    ).filter("node = last")
    with_counts = members.join(
        materialize_lookup(unshared.groupBy("node").count()), "node", "left"
    )

    size = F.col("n_shingles")
    max_overlap = F.expr("n_shingles - coalesce(count, 0)")
    candidates = with_counts.filter(rule.is_reached(max_overlap, size))
    with_min_size = with_group_stats(
        candidates, ["bucket"], "node", F.min(size).alias("smallest")
    )
    return with_min_size.filter(
        rule.is_reached(max_overlap, size + F.col("smallest") - max_overlap)
    ).select(members.columns)


def _tiles_across(members: DataFrame) -> DataFrame:
    """Assign tiles covering every pair of ``members`` that share a bucket but not a root.

    Members are grouped by ``party``: a home, or a connected part of one that is too large for a tile and must never be
    compared with itself. Two such groups are compared only on their documents in the buckets they share.
    """
    nodes = members.select("node", "home", "root", "weight").distinct()
    nodes = with_group_stats(
        nodes, ["home", "root"], "node", F.sum("weight").alias("connected")
    )
    group_key = F.xxhash64(
        "home", F.when(F.col("connected") > TILE_SHINGLES, F.col("root"))
    )
    members = materialize_lookup(
        members.join(nodes.select("node", group_key.alias("party")), "node")
    )

    only_root = F.expr("IF(min(root) = max(root), min(root), NULL) AS only_root")
    bucket_groups = compute_group_stats(members, ["bucket", "party"], "node", only_root)
    other_groups = bucket_groups.selectExpr(
        "bucket", "party AS other", "only_root AS other_root"
    )
    group_pairs = bucket_groups.join(other_groups, "bucket").filter(
        "(only_root = other_root) IS NOT TRUE"
    )
    pair_members = join_group_stats(
        members, group_pairs, ["bucket", "party"], "node"
    ).selectExpr(
        "*",
        "least(party, other) AS low",
        "greatest(party, other) AS high",
        "party > other AS side",
    )
    return _assign_block_pair_tiles(
        materialize_lookup(
            pair_members.select(
                "low", "high", "side", "node", "root", "weight"
            ).distinct()
        )
    )


def _assign_block_pair_tiles(pair_members: DataFrame) -> DataFrame:
    """Split both sides of each group pair into blocks, and create a tile for every pair of opposite blocks."""
    num_row_blocks = F.expr(
        f"ceil(sum(weight) FILTER (WHERE NOT side) / {TILE_SHINGLES}) AS down"
    )
    num_col_blocks = F.expr(
        f"ceil(sum(weight) FILTER (WHERE side) / {TILE_SHINGLES}) AS across"
    )
    with_block_counts = with_group_stats(
        pair_members, ["low", "high"], "node", num_row_blocks, num_col_blocks
    )
    salted = with_block_counts.withColumn(
        "own", _salted_partition_id(F.expr("IF(side, across, down)"), 2)
    )
    replicated = salted.withColumn(
        "faced",
        F.expr("explode(sequence(0, IF(side, down, coalesce(across, down)) - 1))"),
    )
    # A group paired with itself has no opposite side, and needs only the tiles on and above the diagonal.
    replicated = replicated.withColumn(
        "side", F.expr("IF(across IS NULL, own > faced, side)")
    )
    tile_expr = "struct(low, high, IF(side, faced, own) AS line, IF(side, own, faced) AS column) AS tile"
    return replicated.selectExpr(tile_expr, "side", "node", "root")


def _salted_partition_id(hands: Column, salt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "node"), hands)


def _find_similarity_edges(
    assignments: DataFrame, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Compare documents within each tile and return edges between the roots of similar ones."""
    tiles = assignments.join(texts, "node").select("tile.*", "side", "root", "text")
    grouped = tiles.groupBy(*assignments.schema["tile"].dataType.names)
    id_type = assignments.schema["root"].dataType.simpleString()
    return grouped.applyInArrow(
        lambda tile: _find_tile_edges(tile, rule), f"node {id_type}, root {id_type}"
    )


def _find_tile_edges(tile: pa.Table, rule: SimilarityConfig) -> pa.Table:
    ids, groups = np.unique(tile["root"].to_numpy(), return_inverse=True)
    shingles = Shingles.of(tile["text"].combine_chunks(), rule.shingle_words)
    roots = merge_similar(shingles, groups, tile["side"].to_numpy(), rule)
    merged = np.flatnonzero(roots != np.arange(len(ids)))
    id_type = tile["root"].type
    return pa.table(
        {
            "node": pa.array(ids[merged], id_type),
            "root": pa.array(ids[roots[merged]], id_type),
        }
    )


def _sketch_batch(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = (
        Shingles.of(block, rule.shingle_words) for block in iter_blocks(texts)
    )
    sizes, buckets = map(
        np.concatenate,
        zip(
            *[
                (shingles.set_sizes(), shingles.buckets(rule))
                for shingles in shingle_sets
            ]
        ),
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * rule.bands
    bucket_lists = pa.ListArray.from_arrays(offsets, buckets.ravel())
    return pa.StructArray.from_arrays(
        [pa.array(sizes), bucket_lists], ["n_shingles", "buckets"]
    )


def _shingle_hashes(rule: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingle_sets = (
        Shingles.of(block, rule.shingle_words) for block in iter_blocks(texts)
    )
    lengths, hashes = map(
        np.concatenate,
        zip(*[(shingles.lengths, shingles.hashes) for shingles in shingle_sets]),
    )
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), hashes.view(np.int64)
    )
