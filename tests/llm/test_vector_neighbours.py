"""Links between vectors against all cosines."""

import numpy as np
import pyarrow as pa

from starledger.llm.vector_neighbours import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, part string, id int"


def test_links_are_those_of_all_pairs(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 16))
    vectors = np.concatenate([centres, centres[:12].repeat(25, 0) + 0.04 * random.standard_normal((300, 16))])
    vectors = np.concatenate([vectors, vectors[50:60]]).astype(np.float32)  # equal ones too
    labels = random.integers(0, 2, len(vectors))
    rows = [(i, v.tolist(), int(l), "x", 0) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 1, "x", 0) for i, v in enumerate(odd)] + [(2000, vectors[0].tolist(), None, "x", 0)]
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)

    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (labels[:, None] == labels)
    root = np.arange(len(vectors))
    for _ in vectors:
        root = np.where(near, root, len(vectors)).min(1)
    np.fill_diagonal(near, False)
    for i in range(len(vectors)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum(), root[i], root[i] == i)
    for i in (*range(1000, 1006), 2000):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)


def linked(spark, vectors):
    """Rows by vec_id for vectors of one label."""
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": vectors.astype(np.float32).tolist()})
    rows = linked_vectors(spark.createDataFrame(table).selectExpr("*", "1 as label")).collect()
    return sorted(rows, key=lambda r: r.vec_id)


def test_pairs_beside_a_large_group_are_all_found(spark):
    random = np.random.default_rng(7)
    large = random.standard_normal(64) + 0.02 * random.standard_normal((1500, 64))
    first = random.standard_normal((3000, 64))
    second = first + 0.19 * random.standard_normal((3000, 64))
    rows = linked(spark, np.concatenate([large, first, second]))
    cosine = (first * second).sum(1) / np.linalg.norm(first, axis=1) / np.linalg.norm(second, axis=1)
    near = cosine >= 0.98
    assert 1000 < near.sum() < 3000
    assert {(r.n_links, r.component_id) for r in rows[:1500]} == {(1499, 0)}
    assert [r.n_links for r in rows[1500:]] == [*near, *near]
    assert [r.component_id for r in rows[4500:]] == (np.where(near, 1500, 4500) + np.arange(3000)).tolist()


def test_one_link_joins_two_dense_groups(spark):
    random = np.random.default_rng(8)
    degrees = np.repeat([0.0, 13.0], 400)
    degrees[[5, 405]] = 1.0, 12.0  # 11 degrees apart are linked, 12 are not
    vectors = 0.0005 * random.standard_normal((800, 16))
    vectors[:, 0], vectors[:, 1] = np.cos(np.radians(degrees)), np.sin(np.radians(degrees))
    rows = linked(spark, vectors)
    assert {r.component_id for r in rows} == {0}
    assert [r.n_links for r in rows] == [400 if i in (5, 405) else 399 for i in range(800)]


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
