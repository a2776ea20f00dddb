"""Approximate nearest neighbour search over unit vectors that scales linearly with the number of vectors.

Each vector gets a locality-sensitive hash (LSH) signature: the index of its largest signed coordinate under each
of a few random weightings. Sorting by signature and splitting into equal-sized buckets (*leaves*) groups similar
vectors without skew, even if a third of the vectors are identical. Each leaf is searched exactly with one matrix
product, and additional independent orderings recover neighbours that were split across leaves. Orderings are
added until recall, measured against a brute-force search for a sample of probe vectors, reaches the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martloom.operators.ranking import top_per_group, with_row_number
from martloom.sources.workspace import materialize_lookup

log = logging.getLogger(__name__)

NUM_PROBES = 500
MAX_PASSES = 12

_ORDERINGS_PER_PASS = 6
_WEIGHTINGS_PER_SIGNATURE = 4
# Controls the variance of the random weights. At 0 every weighting would pick the same coordinate.
_UNEVENNESS = 0.25
_DECIMALS = 5
_NEIGHBOUR_SCHEMA = "id string, neighbour string, similarity double"


def find_nearest_neighbours(
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.95,
    leaf_size: int = 1024,
    seed: int = 0,
) -> tuple[DataFrame, float]:
    """Return each vector's ``k`` nearest neighbours as ``id, place, neighbour, similarity``, and the measured recall.

    ``vectors`` needs a string ``id`` and a unit ``vector``, and is read several times. A neighbour counts as
    correct if fewer than ``k`` vectors are closer.
    """
    num_leaves = math.ceil(vectors.count() / leaf_size)
    probes = (
        vectors.orderBy(F.xxhash64("id", F.lit(seed)))
        .limit(NUM_PROBES)
        .toArrow()
        .to_pandas()
    )
    ground_truth = _top_neighbours(_search_probes(probes, vectors, k), k).groupBy("id")
    ground_truth = materialize_lookup(
        ground_truth.agg(
            F.min("similarity").alias("least"), F.count("*").alias("wanted")
        )
    )
    hit_count = F.count_if(F.col("similarity") >= F.col("least") - 2 * 10**-_DECIMALS)

    neighbours = vectors.sparkSession.createDataFrame([], _NEIGHBOUR_SCHEMA).limit(0)
    for pass_index in range(MAX_PASSES):
        candidates = _search_leaves(
            _assign_leaves(vectors, num_leaves, [seed, pass_index]), k
        )
        neighbours = materialize_lookup(
            _top_neighbours(candidates.unionByName(neighbours.drop("place")), k)
        )
        hits = (
            neighbours.join(F.broadcast(ground_truth), "id")
            .groupBy("id", "wanted")
            .agg(hit_count.alias("right"))
        )
        measured_recall = hits.selectExpr(
            "coalesce(sum(right) / sum(wanted), 1D)"
        ).first()[0]
        if measured_recall >= recall:
            break
    else:
        log.warning("the search stops at a recall of %.3f", measured_recall)
    return neighbours.select("id", "place", "neighbour", "similarity"), measured_recall


def _assign_leaves(vectors: DataFrame, num_leaves: int, seed: list[int]) -> DataFrame:
    """Return one row per vector and ``ordering``, with the ``leaf`` it is assigned to."""

    @F.pandas_udf("array<bigint>")
    def compute_signatures(batch: pd.Series) -> pd.Series:
        matrix = np.stack(batch)
        signed = np.hstack([matrix, -matrix])
        width = signed.shape[1]
        samples = np.random.default_rng(seed).exponential(
            size=(_ORDERINGS_PER_PASS * _WEIGHTINGS_PER_SIGNATURE, width)
        )
        max_indices = np.stack(
            [
                (signed * weights).argmax(axis=1)
                for weights in np.float32(samples**-_UNEVENNESS)
            ],
            axis=1,
        )
        digits = max_indices.reshape(
            len(matrix), _ORDERINGS_PER_PASS, _WEIGHTINGS_PER_SIGNATURE
        )
        return pd.Series(list(digits @ width ** np.arange(_WEIGHTINGS_PER_SIGNATURE)))

    signatures = vectors.select(
        "id", F.posexplode(compute_signatures("vector")).alias("ordering", "signature")
    )
    # Vectors with the same signature can span many leaves, so break ties randomly to vary the leaf boundaries.
    signatures = signatures.withColumn(
        "draw", F.xxhash64("id", "ordering", F.lit(seed))
    )
    assignments = with_row_number(
        signatures, ["ordering"], F.struct("signature", "draw"), "id"
    )
    assignments = assignments.selectExpr(
        "id", "ordering", f"(position - 1) * {num_leaves} div position_total AS leaf"
    )
    return assignments.join(vectors, "id")


def _make_brute_force_search(
    k: int,
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return an exact k-NN search function. It is a closure so that its code is serialized with each task."""

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("id")
        cosines = np.stack(queries["vector"]) @ np.stack(candidates["vector"]).T
        limit = min(k + 1, len(candidates))
        top_indices = np.argpartition(-cosines, limit - 1, axis=1)[:, :limit]
        similarity = (
            np.take_along_axis(cosines, top_indices, axis=1)
            .ravel()
            .astype(float)
            .round(_DECIMALS)
            .clip(-1, 1)
        )
        ids = queries["id"].to_numpy().repeat(limit)
        neighbours = candidates["id"].to_numpy()[top_indices.ravel()]
        return pd.DataFrame(
            {"id": ids, "neighbour": neighbours, "similarity": similarity}
        )[ids != neighbours]

    return search


def _search_leaves(leaf_vectors: DataFrame, k: int) -> DataFrame:
    search = _make_brute_force_search(k)
    return leaf_vectors.groupBy("ordering", "leaf").applyInPandas(
        lambda leaf: search(leaf, leaf), _NEIGHBOUR_SCHEMA
    )


def _search_probes(probes: pd.DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    search = _make_brute_force_search(k)

    def search_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (search(probes, batch) for batch in batches)

    return vectors.mapInPandas(search_batches, _NEIGHBOUR_SCHEMA)


def _top_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("id", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_per_group(deduplicated, ["id"], [F.desc("similarity"), "neighbour"], k)
