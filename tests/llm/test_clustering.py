import hashlib
import math

import numpy as np

from matchlab.llm.clustering import cluster_report, cluster_vectors, packed, added, nearest

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def plain_clusters(rows, clusters=40, rounds=5):
    """Lloyd's rounds over whole vectors in Python integers."""
    kept = [(i, [math.floor(256 * v) for v in x]) for i, x in rows
            if x is not None and len(x) == 64 and all(v is not None and math.isfinite(v) for v in x)]
    digest = {i: hashlib.sha256(f"2:{i}".encode()).hexdigest() for i, _ in kept}
    centroids = [x for _, x in sorted(kept, key=lambda r: digest[r[0]])[:clusters]]

    def closest(x):
        return min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, x in kept:
            members[closest(x)[1]].append(x)
        centroids = [[sum(col) // len(m) for col in zip(*m)] if m else c for m, c in zip(members, centroids)]
    return {i: closest(x)[::-1] for i, x in kept}, centroids


def check(spark, rows):
    want, centroids = plain_clusters(rows)
    got = cluster_report(spark.createDataFrame([(i, x, "made up") for i, x in rows], SCHEMA).repartition(5)).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want and len(got) == len(want)
    for r in got:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for k, d in want.values() if k == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())


def test_equal_to_plain_rounds_with_unusable_and_repeated_vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(9, 64))
    rows = [(i, (centres[i % 9] + rng.normal(0, 0.4, 64)).tolist()) for i in range(300)]
    rows += [(1000 + i, centres[0].tolist()) for i in range(150)]
    odd = [None, [], [0.5] * 63, [None] + [0.5] * 63, [math.nan] * 64, [math.inf] + [0.0] * 63]
    check(spark, rows + [(2000 + i, x) for i, x in enumerate(odd)])


def test_large_entries_are_exact(spark):
    rng = np.random.default_rng(6)
    check(spark, [(i, (rng.normal(size=64) * 100_000).tolist()) for i in range(60)])


def test_fewer_vectors_than_clusters_and_no_vectors(spark):
    check(spark, [(1, [0.25] * 64), (2, [0.5] * 64)])
    assert cluster_report(spark.createDataFrame([(1, None, "")], SCHEMA)).count() == 0


def test_null_ids_are_clustered(spark):
    rows = spark.createDataFrame([(None, [0.1] * 64), (None, [0.9] * 64), (3, [0.1] * 64)], "vec_id long, embedding array<double>")
    found, centroids = cluster_vectors(rows, clusters=2)
    assert found.count() == 3 and len(centroids) == 2


def test_ties_take_the_first_centroid():
    a, b = np.array([[5, 3, 3]]), np.array([[300, 2, 2]])
    at, distance = nearest(added(packed(a), packed(b)))
    assert (at.tolist(), distance.tolist()) == ([1], [5])
