"""Clusters and hard negatives against brute force. All vectors are made up."""

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import embedding_duplicates
from pricetrail.llm import hard_negatives as H
from pricetrail.llm.centroid_clusters import PtolemaicAssigner, cluster_vectors, to_pivots

VECTORS = "vec_id long, embedding array<double>, label int, point string, size string, cluster int"


def table(spark, vectors, labels=None, ids=None):
    """Embeddings with extra columns whose names the operators use themselves."""
    rows = [(i if ids is None else ids[i], None if v is None else [None if x is None else float(x) for x in v],
             None if labels is None else labels[i], "p", "s", 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS).repartition(3)


def groups(n, size, seed=1):
    """Vectors around five centres, with repeated ones."""
    rng = np.random.default_rng(seed)
    found = rng.normal(size=(5, size))[rng.integers(0, 5, n)] + rng.normal(scale=0.3, size=(n, size))
    found[n // 2:n // 2 + 20] = found[0]
    return found


def odd_vectors(size):
    return [None, [None] * size, [float("nan")] * size, [float("inf")] * size, [1e300] * size]


def test_bounds_never_exceed_distances():
    rng = np.random.default_rng(3)
    for scale in (3, 1 << 21):
        points, centroids = (rng.integers(-scale, scale, (n, 8)) for n in (300, 12))
        centroids[5] = points[4]
        exact = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        assigner = PtolemaicAssigner(centroids, centroids[:6])
        near = to_pivots(points, centroids[:6])
        assert (assigner.bounds(near) <= exact).all()
        cluster, distance = assigner.nearest(points, near)
        assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert assigner.compared < exact.size


@pytest.mark.parametrize("n", [400, 3])
def test_clusters_equal_plain_rounds(spark, n):
    vectors = groups(n, 4) if n > 100 else np.eye(4)[:n]
    points = np.floor(vectors * 256).astype(int)
    order = sorted(range(n), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = points[order[:6]].copy()
    for turn in range(4):
        exact = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster, distance = exact.argmin(axis=1), exact.min(axis=1)
        for c in set(cluster) if turn < 3 else ():
            members = points[cluster == c]
            centroids[c] = members.sum(axis=0) // len(members)
    got = cluster_vectors(table(spark, [*vectors, *odd_vectors(4), [1.0] * 3, []]), size=4, count=6, rounds=3)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert sorted(map(tuple, got.collect())) == [
        (i, c, distance[i], distance[cluster == c].sum(), distance.sum(), digests[c])
        for i, c in enumerate(cluster)]


def test_no_vectors_give_no_clusters(spark):
    assert cluster_vectors(table(spark, odd_vectors(64))).count() == 0


def mined_plainly(points, labels, ids, anchors):
    scores, found = points @ points.T, []
    for a in anchors:
        def best(kept, count):
            return sorted((j for j in range(len(ids)) if ids[j] != ids[a] and kept(j)),
                          key=lambda j: (-scores[a, j], ids[j]))[:count]
        for p in best(lambda j: labels[j] == labels[a], 5):
            top = scores[a, p]
            window = best(lambda j: labels[j] != labels[a] and 50 * top <= 100 * scores[a, j] <= 95 * top, 3)
            found += [(ids[a], ids[p], r + 1, ids[j], top, scores[a, j]) for r, j in enumerate(window)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark):
    vectors, n = groups(500, 6), 500
    labels = [0 if i % 3 else i % 7 for i in range(n)]
    ids = [3 * i - 200 for i in range(n)]
    points = np.floor(vectors * 256).astype(int)
    want = mined_plainly(points, labels, ids, [i for i in range(n) if ids[i] % 10 == 0])
    everything = table(spark, [*vectors, *odd_vectors(6), [1.0] * 6, [9.0] * 5],
                       [*labels, 1, 1, 1, 1, 1, None, 0], [*ids, *range(2000, 2007)])
    got = H.hard_negatives(everything, F.col("vec_id") % 10 == 0)
    assert want and sorted(map(tuple, got.collect())) == want
    assert H.hard_negatives(everything.limit(0), F.lit(True)).count() == 0


def test_blocks_out_of_reach_are_not_read(spark):
    """Only blocks of the anchors' own corner can hold their positives."""
    rng = np.random.default_rng(5)
    vectors = np.concatenate([rng.normal(scale=0.05, size=(1500, 4)) + 3 * np.array([*corner, 1, 0])
                              for corner in itertools.product([-1, 1], repeat=2)])
    folder = H.fresh_dir(spark, "blocks")
    placed = H.placed_vectors(table(spark, vectors, [1] * len(vectors)))
    H.write_blocks(placed.coalesce(1), folder)
    blocks = H.Blocks(folder)
    points = np.floor(vectors[:50] * 256)
    found, _ = H.search_blocks(blocks, np.arange(50), np.ones(50, dtype=int), points, 5, 3, (50, 95))
    n_blocks = len(list(blocks.bounds(points)))
    scores = points @ np.floor(vectors * 256).T
    scores[np.arange(50), np.arange(50)] = -np.inf
    assert (found.scores == -np.sort(-scores, axis=1)[:, :5]).all()
    assert 0 < blocks.read < n_blocks


def test_places_form_a_continuous_curve():
    grid = np.array(list(itertools.product(range(16), repeat=3)))
    places = H.hilbert_places(grid, 0, 15)
    along = grid[sorted(range(len(grid)), key=places.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


def test_cosine_links_across_tiles_at_every_size_of_component(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    points = centres[rng.integers(0, 12, 240)] + rng.normal(size=(240, 24)) * 0.25
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    links = unit @ unit.T >= 0.93
    sizes = np.array([1.0, 1e200, 1e-200, 1e300])[np.arange(240) % 4]
    rows = [(i, "x", p.tolist()) for i, p in enumerate(points * sizes[:, None])]
    monkeypatch.setattr(embedding_duplicates, "TILE", 64)
    found = embedding_duplicates.embedding_duplicates(
        spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>")).collect()
    assert links.sum() > 1_000
    assert [r.n_links for r in sorted(found)] == (links.sum(axis=1) - 1).tolist()


def test_uncertain_pairs_are_compared_in_small_blocks(monkeypatch):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=1_500) + rng.normal(size=(60, 1_500)) * 0.274
    monkeypatch.setattr(embedding_duplicates, "PAIR_BYTES", 100_000)
    every = np.arange(60)
    a, b = (np.concatenate(x) for x in zip(*embedding_duplicates.linked_pairs(vectors, every, every, 0.93)))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    assert 60 < len(a) < 3_600
    assert set(zip(a.tolist(), b.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(unit @ unit.T >= 0.93))))
