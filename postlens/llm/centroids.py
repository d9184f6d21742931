"""Clusters of embedding vectors around centroids, in exact integer arithmetic.

Components are scaled to integers, so sums do not depend on the order in which tasks add them: the same vectors give
the same clusters on any cluster size, and after any lost executor.  Each round is one pass over the vectors.  They
are compared with the centroids, which are literals in the expression, and only component sums per centroid are
shuffled, after each task has added up its own; the driver gets one row per centroid.

Defined results: vectors that are NULL, of another length, or hold a NULL, NaN or infinite component have no row.
Repeated rows count as often as they stand.  With fewer vectors than wanted centroids, every vector starts one.  An
empty table has no clusters.  Components whose distances leave 64-bit integers raise an overflow error.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import ID, materialize

VECTOR, NEAREST = "_llm_vector", "_llm_nearest"
Centroids = list[tuple[int, ...]]


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """Id and vector of the usable rows, with components ``floor(scale * x)``."""
    parts = F.col(vector_col).cast("array<double>")
    finite = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where((F.size(parts) == dimensions) & finite)
    return usable.select(F.col(id_col).alias(ID), F.transform(parts, lambda x: F.floor(x * scale).cast("long")).alias(VECTOR))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> Centroids:
    """The vectors whose ``seed:id`` has the smallest SHA-256: a random choice that any run repeats."""
    drawn = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(ID).cast("string"), F.lit(""))), 256)
    return [tuple(r[VECTOR]) for r in vectors.orderBy(drawn, VECTOR).limit(clusters).collect()]


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0).cast("long"), lambda total, product: total + product)


def nearest(vector: Column, centroids: Centroids) -> Column:
    """``distance`` (squared) and number (``cluster``) of the nearest centroid; the smaller number wins ties.

    The squared distance is |v|^2 + |c|^2 - 2 v.c, exact in integers; |c|^2 is part of the literal.
    """
    literal = ", ".join(f"struct(array({', '.join(f'{x}L' for x in c)}) AS at, {sum(x * x for x in c)}L AS square)" for c in centroids)
    compared = F.transform(F.expr(f"array({literal})"), lambda c, i: F.struct(
        (c["square"] - 2 * _dot(vector, c["at"])).alias("distance"), i.alias("cluster")))
    best = F.array_min(compared)
    return F.struct((best["distance"] + _dot(vector, vector)).alias("distance"), best["cluster"].alias("cluster"))


def moved_centroids(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Each centroid replaced by the floored mean of the vectors nearest to it; empty ones stay."""
    sums = [F.sum(F.get(F.col(VECTOR), F.lit(i))).alias(f"s{i}") for i in range(len(centroids[0]))]
    totals = (vectors.withColumn(NEAREST, nearest(F.col(VECTOR), centroids))
              .groupBy(F.col(NEAREST)["cluster"].alias("cluster")).agg(F.count(F.lit(1)).alias("n"), *sums))
    moved = list(centroids)
    for cluster, n, *parts in totals.collect():
        moved[cluster] = tuple(part // n for part in parts)
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256,
                    seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The centroid of every usable vector after ``rounds`` updates.

    Columns: id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances added up over the
    cluster and over all), ``centroid`` (its integer components) and ``centroid_sha256`` of them, joined by commas.
    """
    kept = materialize(integer_vectors(vectors, dimensions, scale, id_col, vector_col), "integer-vectors")
    centroids = first_centroids(kept, clusters, seed)
    if not centroids:
        return kept.select(F.col(ID).alias(id_col), *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"),
            ("centroid", "array<long>"), ("centroid_sha256", "string"))])
    for _ in range(rounds):
        centroids = moved_centroids(kept, centroids)
    found = kept.withColumn(NEAREST, nearest(F.col(VECTOR), centroids)).select(F.col(ID).alias(id_col), f"{NEAREST}.*")
    found = materialize(found, "clustered-vectors")
    inertia = {r["cluster"]: r["total"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    about = [(i, inertia[i], sum(inertia.values()), list(c), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids) if i in inertia]
    about = vectors.sparkSession.createDataFrame(
        about, "cluster int, cluster_inertia long, inertia long, centroid array<long>, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select(  # one row per centroid
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid", "centroid_sha256")
