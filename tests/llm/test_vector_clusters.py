"""Exact clusters against plain whole-number arithmetic in Python."""

import math
import random
from hashlib import sha256

from orderpulse.llm.jobs import vector_clusters_of_embeddings
from orderpulse.llm.vector_clusters import cluster_vectors, scaled_vectors

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance int"


def plain_clusters(vectors, n, rounds, seed):
    def distance(v, c):
        return sum((a - b) ** 2 for a, b in zip(v, c))

    first = sorted((v for v in vectors if v[0] is not None), key=lambda v: (sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in first[:n]]
    for last in range(rounds + 1):
        near = [min(range(len(centroids)), key=lambda k: (distance(v, centroids[k]), k)) for _, v in vectors]
        if last == rounds:
            return [(i, k, distance(v, centroids[k])) for (i, v), k in zip(vectors, near)], centroids
        for k in set(near):
            own = [v for (_, v), j in zip(vectors, near) if j == k]
            centroids[k] = [sum(column) // len(own) for column in zip(*own)]


def embeddings(n, size):
    """Made-up vectors around a few centres, many of them equal, with rows that do not count."""
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(size)] for _ in range(5)]
    rows = [(i, [x + rng.choice([0, 0, 0.01, -0.2]) for x in rng.choice(centres)], "x", 0) for i in range(n)]
    rows += [(n, rows[0][1], "x", 0), (0, rows[3][1], "x", 0), (None, rows[1][1], "x", 0)]
    rows += [(n + 1, None, "x", 0), (n + 2, [0.5], "x", 0), (n + 3, [], "x", 0)]
    return rows + [(n + 4 + i, [bad] + [0.0] * (size - 1), "x", 0) for i, bad in enumerate([None, math.nan, math.inf, -math.inf])]


def test_clusters_equal_plain_arithmetic(spark):
    table = spark.createDataFrame(embeddings(300, 6), SCHEMA).repartition(7)
    scaled = scaled_vectors(table, size=6, scale=1000)
    vectors = [(r.vec_id, r.vector) for r in scaled.collect()]
    assert len(vectors) == 303
    for n, rounds in ((1, 2), (4, 0), (4, 1), (7, 12), (400, 2)):
        assigned, centroids = cluster_vectors(scaled, n, rounds, seed=8)
        expected, places = plain_clusters(vectors, n, rounds, 8)
        key = repr
        assert sorted(map(tuple, assigned.collect()), key=key) == sorted(expected, key=key)
        for row in centroids.collect():
            own = [d for _, k, d in expected if k == row.cluster]
            assert (row.centroid, row.n_vectors, row.inertia) == (places[row.cluster], len(own), sum(own))


def test_embeddings_table(spark, tmp_path):
    rows = embeddings(200, 64)
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_clusters_of_embeddings(spark, str(tmp_path)).collect()
    scaled = scaled_vectors(spark.read.parquet(f"{tmp_path}/embeddings.parquet"), 64, 1024).collect()
    expected, places = plain_clusters([(r.vec_id, r.vector) for r in scaled], 8, 10, 3)
    inertia = [sum(d for _, k, d in expected if k == c) for c in range(8)]
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in places]
    expected = [(i, k, d, inertia[k], sum(inertia), digests[k]) for i, k, d in expected]
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_no_vectors(spark):
    scaled = scaled_vectors(spark.createDataFrame([], SCHEMA), size=6, scale=10)
    assigned, centroids = cluster_vectors(scaled, 3, 2, seed=1)
    assert assigned.count() == centroids.count() == 0
