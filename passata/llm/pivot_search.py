"""Exact top-k inner-product search over a pivot-distance index.

The index follows Jagadish et al., "iDistance" (2005): vectors are keyed by their nearest pivot and
their distance to it, and each pivot's sorted vectors are split into annuli of bounded size. To rank
by inner product, every vector is augmented with one coordinate that puts it on a sphere of radius R.
Then ``distance^2 = |query|^2 + R^2 - 2 * score``, so the nearest vectors have the highest scores.

Each query scans its closest annulus first, then expands the search in rounds. The current k-th best
score determines a search radius, and the triangle inequality prunes everything outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from passata.llm.arrays import (
    flatten_list_array,
    ragged_indices,
    run_offsets,
    to_list_array,
)
from passata.llm.frames import store
from passata.operators.joins import join_lookup

# Fraction of a query's current search radius to cover in each round after the first.
_SEARCH_RADIUS_FRACTIONS = (0.25, 1.0)
_RING_ROWS = 256
# Pad radii by this fraction of the vector scale, well above any floating-point error in the bounds.
_ROUNDING_MARGIN = 1e-5
_TILE_KEY = ("pivot", "annulus", "block")


@dataclass(frozen=True)
class PivotIndex:
    """An iDistance index. ``entries`` holds the keyed vectors and ``annuli`` the distance bounds of each annulus."""

    entries: DataFrame
    annuli: DataFrame
    pivots: np.ndarray
    squared_radius: float
    annulus_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        max_pivots: int = 512,
        annulus_values: int = 1 << 18,
    ) -> "PivotIndex":
        """Index all valid vectors. Pivots are k-means centroids of a deterministic sample the size of one annulus.

        An annulus holds at most ``annulus_values`` vector components. Shorter vectors are
        zero-padded. A row is skipped if its id or vector is null, if any component is null or
        non-finite, or if its squared norm overflows. Duplicate rows remain separate candidates.
        """
        valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
        row_count, dim, squared_radius = valid_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max("squared")
        ).first()
        dim, squared_radius = dim or 1, squared_radius or 0.0
        annulus_rows = max(1, annulus_values // max(dim, 64))
        sample_hash = F.xxhash64("id", "vector")
        sampled_df = valid_df.filter(
            F.pmod(sample_hash, F.lit(max(row_count, 1))) < annulus_rows
        ).distinct()
        sample = sampled_df.orderBy(sample_hash).limit(annulus_rows).toArrow()["vector"]
        pivots = _fit_kmeans(
            _augment_vectors(sample, dim, squared_radius),
            min(max_pivots, math.isqrt(row_count) // 4 + 1),
        )

        @F.arrow_udf("pivot int, distance double")
        def find_nearest_pivot(batch: pa.Array) -> pa.Array:
            keys = []
            for start in range(0, len(batch), annulus_rows):
                distances = _pairwise_distances(
                    _augment_vectors(
                        batch[start : start + annulus_rows], dim, squared_radius
                    ),
                    pivots,
                )
                nearest = [
                    distances.argmin(axis=1).astype(np.int32),
                    distances.min(axis=1),
                ]
                keys.append(pa.StructArray.from_arrays(nearest, ["pivot", "distance"]))
            return pa.concat_arrays(keys)

        keyed_df = valid_df.select(
            "id", "vector", find_nearest_pivot("vector").alias("key")
        ).select("key.*", "id", "vector")
        # Include the id in the range key to spread duplicate vectors across partitions and annuli.
        sorted_df = keyed_df.repartitionByRange(
            "pivot", "distance", "id"
        ).sortWithinPartitions("pivot", "distance", "id")
        entries = store(
            sorted_df.withColumn(
                "annulus", F.expr(f"monotonically_increasing_id() div {annulus_rows}")
            )
        )
        bounds = F.min("distance").alias("inner"), F.max("distance").alias("outer")
        annuli = store(entries.groupBy("pivot", "annulus").agg(*bounds))
        return cls(entries, annuli, pivots, squared_radius, annulus_rows)

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Find up to ``k`` vectors with the highest inner product for each query, excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``id`` and ``score``; ties go to the smaller id. Scores
        are exact longs if both sides hold integers, and doubles otherwise. Invalid queries (see
        :meth:`build`) produce no rows. Queries are deduplicated by id, keeping the smallest vector.
        """
        queries_df = store(
            self._located(_filter_valid_vectors(queries, id_column, vector_column))
        )
        num_blocks = max(1, math.ceil(queries_df.count() / self.annulus_rows))
        queries_df = queries_df.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), F.lit(num_blocks))
        )
        closest_annulus = F.min(F.struct("gap", "to_pivot", "pivot", "annulus")).alias(
            "home"
        )
        initial_annuli_df = store(
            self._gaps(queries_df).groupBy("query_id").agg(closest_annulus)
        )
        state_df = queries_df.join(initial_annuli_df, "query_id").withColumn(
            "searched", F.lit(-1.0)
        )

        top_k_df = self._visit(
            state_df.select("query_id", "block", "home.*"),
            state_df.withColumn("floor", F.lit(None)),
            k,
        )
        top_k_df = store(_select_top_k(top_k_df, k))
        for fraction in _SEARCH_RADIUS_FRACTIONS:
            thresholds_df = top_k_df.filter(F.col("rank") == k).select(
                "query_id", F.col("score").alias("floor")
            )
            state_df = store(
                state_df.join(thresholds_df, "query_id", "left").withColumn(
                    "reach", fraction * _radius_column()
                )
            )
            is_initial_annulus = (F.col("pivot") == F.col("home.pivot")) & (
                F.col("annulus") == F.col("home.annulus")
            )
            needs_scan = (
                ~is_initial_annulus
                & (F.col("gap") > F.col("searched"))
                & (F.col("gap") <= F.col("reach"))
            )
            candidates_df = self._visit(
                self._gaps(state_df).filter(needs_scan), state_df, k
            )
            top_k_df = store(
                _select_top_k(top_k_df.drop("rank").unionByName(candidates_df), k)
            )
            state_df = state_df.withColumn(
                "searched", F.greatest("searched", "reach")
            ).drop("floor")
        return top_k_df.select("query_id", "rank", "id", "score")

    def _located(self, queries: DataFrame) -> DataFrame:
        """Deduplicate queries, then add their pivot distances and the ``scale`` that converts scores to distances."""
        pivots = self.pivots
        chunk_size = self.annulus_rows
        dim = pivots.shape[1] - 1

        @F.arrow_udf("array<double>")
        def compute_pivot_distances(batch: pa.Array) -> pa.Array:
            chunks = (
                _to_matrix(batch[start : start + chunk_size], dim + 1)
                for start in range(0, len(batch), chunk_size)
            )
            distances = np.concatenate(
                [_pairwise_distances(chunk.astype(float), pivots) for chunk in chunks]
            )
            return to_list_array(
                distances.ravel(), np.arange(len(batch) + 1) * len(pivots)
            )

        # Truncate queries to the index dimension, since extra components cannot affect any score.
        deduplicated_df = queries.groupBy(F.col("id").alias("query_id")).agg(
            F.slice(F.min("vector"), 1, dim).alias("vector")
        )
        scale = _squared_norm(F.col("vector")) + self.squared_radius
        return deduplicated_df.withColumns(
            {"scale": scale, "to_pivots": compute_pivot_distances("vector")}
        )

    def _gaps(self, queries: DataFrame) -> DataFrame:
        """Compute ``gap`` for each query and annulus: a lower bound on the distance to any vector in the annulus."""
        other_columns = [name for name in queries.columns if name != "to_pivots"]
        min_distance = F.array_min("to_pivots").alias("to_nearest")
        exploded_df = queries.select(
            *other_columns,
            min_distance,
            F.posexplode("to_pivots").alias("pivot", "to_pivot"),
        )
        pivot_distance = F.col("to_pivot")
        # The last bound holds because a vector is at least as close to its own pivot as to the query's nearest pivot.
        lower_bounds = (
            F.col("inner") - pivot_distance,
            pivot_distance - F.col("outer"),
            (pivot_distance - F.col("to_nearest")) / 2,
        )
        return join_lookup(exploded_df, self.annuli, ["pivot"], "inner").withColumn(
            "gap", F.greatest(*lower_bounds)
        )

    def _visit(self, probes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Return the top candidates from each probed annulus. Each cogroup holds one annulus and one query block."""
        is_integral = all(
            _is_integer_array(df, "vector") for df in (self.entries, queries)
        )
        score_type = "long" if is_integral else "double"
        dim = self.pivots.shape[1] - 1

        def search_tile(annulus: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_annulus(
                annulus.sort_by("distance"),
                query_block,
                k,
                dim,
                np.int64 if is_integral else np.float64,
            )

        probes = store(probes.select(*_TILE_KEY, "query_id", "to_pivot"))
        queries = queries.select(
            "query_id", "vector", "scale", F.col("floor").cast(score_type)
        )
        tile_queries_df = probes.join(queries, "query_id").withColumnsRenamed(
            {name: f"visited_{name}" for name in _TILE_KEY}
        )
        tile_entries_df = self.entries.join(
            probes.select(*_TILE_KEY).distinct(), ["pivot", "annulus"]
        )
        tiles = tile_entries_df.groupBy(*_TILE_KEY).cogroup(
            tile_queries_df.groupBy(*(f"visited_{name}" for name in _TILE_KEY))
        )
        return tiles.applyInArrow(
            search_tile, f"query_id long, id long, score {score_type}"
        )


def _is_integer_array(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType.elementType, IntegralType)


def _squared_norm(vector: Column) -> Column:
    return F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    element_type, max_squared_norm = (
        ("long", 2.0**63) if _is_integer_array(df, vector_column) else ("double", 1e300)
    )
    vector = F.col(vector_column).cast(f"array<{element_type}>")
    df = df.select(F.col(id_column).cast("long"), vector, _squared_norm(vector)).toDF(
        "id", "vector", "squared"
    )
    # This also drops null and NaN components: nulls propagate to the sum, and Spark orders NaN above any number.
    return df.filter(F.col("id").isNotNull() & (F.col("squared") < max_squared_norm))


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _radius_column() -> Column:
    radius = F.sqrt(
        F.abs(F.col("scale") - 2.0 * F.col("floor"))
    ) + _ROUNDING_MARGIN * F.sqrt("scale")
    return F.coalesce(radius, F.lit(math.inf))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, lengths = flatten_list_array(vectors)
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def _augment_vectors(
    vectors: pa.Array | pa.ChunkedArray, dim: int, squared_radius: float
) -> np.ndarray:
    points = _to_matrix(vectors, dim + 1).astype(float)
    points[:, -1] = np.sqrt(np.maximum(squared_radius - (points**2).sum(axis=1), 0))
    return points


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_kmeans(
    points: np.ndarray, num_clusters: int, num_iterations: int = 8
) -> np.ndarray:
    """Run Lloyd's k-means, initialized from the first points. Empty input gives one centroid at the origin."""
    centroids = (
        np.unique(points[:num_clusters], axis=0)
        if len(points)
        else np.zeros((1, points.shape[1]))
    )
    for _ in range(num_iterations):
        labels = _pairwise_distances(points, centroids).argmin(axis=1)
        for cluster in np.unique(labels):
            centroids[cluster] = points[labels == cluster].mean(axis=0)
    return centroids


def _iter_rings(distances: np.ndarray, target_distance: float) -> Iterator[slice]:
    """Yield slices (rings) of a distance-sorted annulus, ordered by proximity to ``target_distance``."""
    starts = np.arange(0, len(distances), _RING_ROWS)
    return (
        slice(start, start + _RING_ROWS)
        for start in starts[np.argsort(np.abs(distances[starts] - target_distance))]
    )


def _search_annulus(
    annulus: pa.Table, query_block: pa.Table, k: int, dim: int, score_type: type
) -> pa.Table:
    """Return each query's top ``k`` in the annulus that score at least ``floor``, pruning rings outside its radius."""
    ids = np.asarray(annulus["id"])
    distances = np.asarray(annulus["distance"])
    query_ids, pivot_distances, scale = (
        np.asarray(query_block[name]) for name in ("query_id", "to_pivot", "scale")
    )
    sentinel_score = np.iinfo(np.int64).min if score_type is np.int64 else -np.inf
    thresholds = np.asarray(query_block["floor"].fill_null(sentinel_score)).copy()
    # Matrix multiplication is much faster on doubles, and exact for integers as long as no sum can exceed 2 ** 53.
    compute_dtype = np.float64 if scale.max() < 2**53 else score_type
    vectors, queries = (
        _to_matrix(table["vector"], dim).astype(compute_dtype)
        for table in (annulus, query_block)
    )

    query_idx, neighbor_ids, scores = (
        np.zeros(0, np.int64),
        np.zeros(0, np.int64),
        np.zeros(0, score_type),
    )
    for ring in _iter_rings(distances, np.median(pivot_distances)):
        lower_bounds = np.maximum(
            distances[ring][0] - pivot_distances, pivot_distances - distances[ring][-1]
        )
        active = np.flatnonzero(
            lower_bounds
            <= np.sqrt(np.abs(scale - 2.0 * thresholds))
            + _ROUNDING_MARGIN * np.sqrt(scale)
        )
        products = (queries[active] @ vectors[ring].T).astype(score_type)
        products[query_ids[active, None] == ids[ring]] = sentinel_score
        kth_scores = np.partition(products, -min(k, products.shape[1]), axis=1)[
            :, -min(k, products.shape[1])
        ]
        rows, columns = np.nonzero(
            (products >= np.maximum(kth_scores, thresholds[active])[:, None])
            & (products > sentinel_score)
        )
        query_idx, neighbor_ids = np.append(query_idx, active[rows]), np.append(
            neighbor_ids, ids[ring][columns]
        )
        scores = np.append(scores, products[rows, columns])
        order = np.lexsort((neighbor_ids, -scores, query_idx))
        ranks = ragged_indices(np.diff(run_offsets(query_idx[order])))[1]
        thresholds[query_idx[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]
        query_idx, neighbor_ids, scores = (
            values[order[ranks < k]] for values in (query_idx, neighbor_ids, scores)
        )
    return pa.table(
        {"query_id": query_ids[query_idx], "id": neighbor_ids, "score": scores}
    )
