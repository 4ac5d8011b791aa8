import itertools
import math

import numpy as np
import pytest

from fornada.llm.embedding_dedup import near_duplicates
from fornada.llm.lattice_cells import CellFinder, Tables, nearest_points, nearest_steps

VECTORS = "vec_id long, embedding array<float>, label int, node long, cell string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, i % 3, 1, "extra") for i, v in enumerate(vectors)], VECTORS)


def _expected(vectors):
    """Links and groups from all pairs of usable vectors."""
    usable = [i for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v) and any(v)]
    unit = np.float64(np.float32([vectors[i] for i in usable]))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(usable))
    while (least := np.where(linked, group, len(usable)).min(axis=1)).tolist() != group.tolist():
        group = least
    found = {i: (0, i) for i in range(len(vectors))}
    return found | {usable[k]: (int(linked[k].sum()) - 1, usable[int(group[k])]) for k in range(len(usable))}


def _roots():
    """The 240 shortest steps between points of the lattice."""
    whole = [(s, t, i, j) for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    steps = np.zeros((112, 8))
    for k, (s, t, i, j) in enumerate(whole):
        steps[k, i], steps[k, j] = s, t
    half = np.array([s for s in itertools.product((0.5, -0.5), repeat=8) if sum(c < 0 for c in s) % 2 == 0])
    return np.concatenate([steps, half])


def test_no_lattice_point_is_nearer():
    x = np.random.default_rng(1).uniform(-3, 3, (2000, 8))
    points, roots = nearest_points(x), _roots()
    rest = x - points
    others = ((rest[:, None] - roots) ** 2).sum(axis=2)
    assert ((rest**2).sum(axis=1) <= others.min(axis=1) + 1e-12).all()
    # the chosen neighbour is the nearest of all
    assert np.allclose(((rest - nearest_steps(rest)) ** 2).sum(axis=1), others.min(axis=1))


def test_recall_at_the_bound():
    random = np.random.default_rng(2)
    one = random.standard_normal((3000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    side = random.standard_normal(one.shape)
    side -= (side * one).sum(axis=1, keepdims=True) * one
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    finder = CellFinder(64, Tables())
    for cosine, least in ((0.95, 0.85), (0.97, 0.97), (0.98, 0.99)):
        a, b = finder.cells(one), finder.cells(cosine * one + math.sqrt(1 - cosine**2) * side)
        met = (a[:, :, :1] == b).any(axis=(1, 2)) | (b[:, :, :1] == a).any(axis=(1, 2))
        assert met.mean() >= least, (cosine, met.mean())


@pytest.mark.parametrize("block", [2000, 7])
def test_links_equal_all_pairs(spark, block):
    random = np.random.default_rng(3)
    single = random.standard_normal((150, 32))
    tight = random.standard_normal(32) + 0.02 * random.standard_normal((60, 32))
    wide = random.standard_normal(32) + 0.16 * random.standard_normal((60, 32))
    # each vector is close to the next, but not to the one after
    angles = np.arange(12) * math.acos(0.96)
    chain = np.outer(np.cos(angles), np.eye(32)[0]) + np.outer(np.sin(angles), np.eye(32)[1])
    vectors = np.concatenate([single, tight, wide, chain, chain[:4] * 3, tight[:1].repeat(9, axis=0)]).tolist()
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [math.nan] * 32, [math.inf] * 32, None]
    vectors = [vectors[i] for i in random.permutation(len(vectors))] + odd
    got = {r.vec_id: r for r in near_duplicates(_table(spark, vectors), block=block).collect()}
    want = _expected(vectors)
    assert len(got) == len(vectors)
    assert {i: (r.n_links, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_tables_without_links(spark):
    assert near_duplicates(_table(spark, [])).count() == 0
    assert [tuple(r) for r in near_duplicates(_table(spark, [None])).collect()] == [(0, 0, 0, True)]
    rows = near_duplicates(_table(spark, [[1.0, 0.0], [0.0, 1.0]])).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0, 0, True), (1, 0, 1, True)]
