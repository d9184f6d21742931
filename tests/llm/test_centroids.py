"""Integer clustering against the same rounds in plain Python, on made-up vectors."""

import hashlib
import math
import random

from postlens.llm.centroids import cluster_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance string"


def brute_force(rows, clusters, rounds, size, scale=256, seed=2):
    kept = [(i, tuple(math.floor(scale * x) for x in v)) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in start[:clusters]]
    assign = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(assign(v)[1], []).append(v)
        for k, vs in members.items():
            centroids[k] = tuple(sum(parts) // len(vs) for parts in zip(*vs))
    found = [(i, *assign(v)) for i, v in kept]
    total = sum(d for _, d, _ in found)
    return sorted((str(i), k, d, sum(e for _, e, j in found if j == k), total, ",".join(map(str, centroids[k]))) for i, d, k in found)


def made_up(n=300, size=6):
    """Clustered vectors, a third of them equal, and odd rows: NULL, short, long, with NULL, NaN and infinity, without id."""
    rng = random.Random(8)
    as_float = lambda v: [math.floor(x * 4096) / 4096 for x in v]  # exact as 32-bit floats
    rows = [(i, as_float([rng.gauss(i % 5, 0.3) * (-1) ** (i % 2) for _ in range(size)]), "x", "y") for i in range(n)]
    rows += [(n + i, rows[0][1], "x", "y") for i in range(n // 2)] + [rows[1], rows[1], (None, rows[2][1], None, None)]
    odd = [None, [], [1.0] * (size - 1), [1.0] * (size + 1), [None] + [1.0] * (size - 1), [math.nan] * size, [-math.inf] * size]
    return rows + [(5000 + i, v, "x", "y") for i, v in enumerate(odd)]


def as_rows(df):
    return sorted((str(r.vec_id), r.cluster, r.distance, r.cluster_inertia, r.inertia, ",".join(map(str, r.centroid))) for r in df.collect())


def test_clusters_equal_brute_force(spark):
    rows = made_up()
    df = cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), clusters=12, rounds=4, dimensions=6)
    assert as_rows(df) == brute_force(rows, 12, 4, 6)
    r = df.first()
    assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()


def test_few_and_no_vectors(spark):
    rows = made_up(n=4)[:4]
    df = spark.createDataFrame(rows, SCHEMA)
    assert as_rows(cluster_vectors(df, clusters=40, dimensions=6)) == brute_force(rows, 40, 5, 6)
    none = cluster_vectors(df, clusters=40, dimensions=7)
    assert none.count() == 0 and none.columns == cluster_vectors(df, dimensions=6).columns
