import math

import numpy as np

from reelspark.llm.components import connected_components
from reelspark.llm.vectors import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component long"
# Rows that have no usable vector or label.
ODD = [(900, None, 1, 0), (901, [0.0] * 8, 1, 0), (902, [math.nan] + [1.0] * 7, 1, 0), (903, [None] + [1.0] * 7, 1, 0),
       (904, [math.inf] * 8, 1, 0), (905, [], 1, 0)]


def made_up(seed, groups=(1, 1, 5, 40, 200), spread=0.06):
    """Groups of near vectors, some of them equal or scaled, around random directions."""
    rng, rows = np.random.default_rng(seed), []
    for size in groups * 3:
        centre = rng.normal(size=8)
        for k in range(size):
            near = centre if k % 5 == 0 else centre * rng.uniform(0.5, 2) + rng.normal(size=8) * spread
            rows.append((len(rows), [float(np.float32(x)) for x in near], [0, 1, None][len(rows) % 3], 7))
    return rows


def test_links_equal_brute_force(spark):
    rows = made_up(3)
    found = near_vectors(spark.createDataFrame([*rows, *ODD, rows[4]], SCHEMA), block=16).toPandas().set_index("vec_id")
    assert len(found) == len(rows) + len(ODD)
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([-k if r[2] is None else r[2] + 1 for k, r in enumerate(rows, 1)])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    group = np.arange(len(rows))
    while True:
        new = np.minimum(group, np.where(near, group, len(rows)).min(1))
        if (new == group).all():
            break
        group = new
    own = found.loc[range(len(rows))]
    assert (own.n_links == near.sum(1)).all() and near.sum() > 1000
    assert (own.component_id == group).all() and (own.kept == (group == np.arange(len(rows)))).all()
    odd = found.loc[[r[0] for r in ODD]]
    assert (odd.n_links == 0).all() and odd.kept.all()
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_in_a_dense_label(spark):
    rng = np.random.default_rng(6)

    def around(centres, cosine):
        """One unit vector at this cosine from each centre."""
        off = rng.normal(size=centres.shape)
        off -= (off * centres).sum(1, keepdims=True) * centres
        return cosine * centres + math.sqrt(1 - cosine**2) * off / np.linalg.norm(off, axis=1, keepdims=True)

    # Mutual cosines are about 0.95, or 0.982 within a pair.
    first = around(np.repeat(np.eye(128)[:1], 4500, 0), math.sqrt(0.95))
    rows = np.concatenate((first, around(first[:500], 0.982)))
    near = rows @ rows.T >= 0.98
    assert (near.sum(1) == 1 + (np.arange(5000) % 4500 < 500)).all()
    found = near_vectors(spark.createDataFrame([(k, x.tolist(), 1, 0) for k, x in enumerate(rows)], SCHEMA.replace("float", "double")))
    found = found.toPandas().sort_values("vec_id")
    assert (found.n_links == near.sum(1) - 1).all() and (found.component_id == np.arange(5000) % 4500).all()


def test_narrow_windows_find_nearly_all_links(spark):
    rng, rows = np.random.default_rng(9), []
    for k in range(3000):  # pairs in random directions; every tenth pair has a twin in another label
        centre = rng.normal(size=16)
        rows += [(len(rows) + i, (centre + rng.normal(size=16) * 0.02).tolist(), int(k % 10 == 0 and i), 0) for i in range(2)]
    found = near_vectors(spark.createDataFrame(rows, SCHEMA), window=40).toPandas().sort_values("vec_id")
    linked = found.n_links.to_numpy().reshape(-1, 2)
    other = np.arange(3000) % 10 == 0
    assert (linked[other] == 0).all() and (linked[~other] == 1).mean() > 0.99
    assert (found.component_id.to_numpy() == found.vec_id - (found.n_links > 0) * (found.vec_id % 2)).all()


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(200, 202), (202, 201), (201, 200), (300, 300)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 160)}, 201: 200, 202: 200}


def brute(rows, queries, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for q in queries:
        far = np.sqrt(((x - x[ids == q][0])**2).sum(1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != q][:k]
        yield from ((q, n, ids[i], far[i]) for n, i in enumerate(order, 1))
