from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np
import pytest

from rillflow.llm import centroids


def plain_nearest(vector, found):
    return min((sum((a - b) ** 2 for a, b in zip(vector, c, strict=True)), i) for i, c in enumerate(found))


def plain_clusters(rows, clusters, rounds, scale=256):
    """Every vector against every centroid, in whole numbers."""
    vectors = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    start = sorted(vectors, key=lambda i: sha256(f"2:{i}".encode()).hexdigest())[:clusters]
    found = [vectors[i] for i in start]
    for _ in range(rounds):
        groups = {}
        for v in vectors.values():
            groups.setdefault(plain_nearest(v, found)[1], []).append(v)
        for i, group in groups.items():
            found[i] = [sum(column) // len(group) for column in zip(*group, strict=True)]
    return {i: plain_nearest(v, found)[::-1] for i, v in vectors.items()}, found


@pytest.mark.parametrize("clusters, dimensions", [(40, 64), (40, 2), (3, 5), (1, 1)])
def test_threshold_search_equals_trying_all(clusters, dimensions):
    draw = np.random.default_rng(dimensions)
    for width in (2, 1_000):  # a width of 2 gives many ties
        lists = centroids.CentroidLists(draw.integers(-width, width, (clusters, dimensions)))
        vectors = draw.integers(-2 * width, 2 * width, (300, dimensions))
        number, distance = lists.nearest(vectors)
        expected = [plain_nearest(v.tolist(), lists.centroids.tolist()) for v in vectors]
        assert list(zip(distance.tolist(), number.tolist(), strict=True)) == expected


def test_clusters_equal_plain_rounds(spark):
    draw = random.Random(11)
    rows = [(i, [draw.gauss(i % 7, 0.4) for _ in range(8)]) for i in range(200)]
    rows += [(i + 1_000, rows[5][1]) for i in range(120)]  # one vector many times
    odd = [(5_000, None), (5_001, []), (5_002, [1.0] * 7), (5_003, [None] + [1.0] * 7), (5_004, [math.nan] * 8), (5_005, [-math.inf] * 8)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>").repartition(5)
    vectors = centroids.scaled_vectors(table, "id", "vector", dimensions=8)
    fitted = centroids.fit(vectors, clusters=12, rounds=3)
    expected, found = plain_clusters(rows, 12, 3)
    assert fitted.tolist() == found
    assert {r.id: (r.cluster, r.distance) for r in centroids.assign(vectors, fitted).collect()} == expected


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(None, [0.5, -0.5]), (1, [0.5, -0.5]), (2, [-3.0, 1.0])], "id long, vector array<float>")
    vectors = centroids.scaled_vectors(table, "id", "vector", dimensions=2)
    fitted = centroids.fit(vectors)
    assert sorted(fitted.tolist()) == [[-768, 256], [128, -128], [128, -128]]
    assert sorted(r.distance for r in centroids.assign(vectors, fitted).collect()) == [0, 0, 0]
    none = vectors.where("id = 9")
    assert centroids.assign(none, centroids.fit(none)).collect() == []


def test_component_out_of_range_is_an_error(spark):
    table = spark.createDataFrame([(1, [1e30])], "id long, vector array<double>")
    with pytest.raises(Exception, match="a component is beyond"):
        centroids.scaled_vectors(table, "id", "vector", dimensions=1).collect()
