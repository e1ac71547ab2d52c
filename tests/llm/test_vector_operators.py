"""Lattice hashing and vector codes against brute force over small tables."""

import hashlib
import itertools

import numpy as np
import pytest

from streamledger.llm import jobs, lattice, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, source string, n_links string"
INF, NAN = float("inf"), float("nan")


def crowd(rng, centre, n, spread):
    return [(centre + spread * rng.normal(size=len(centre))).astype(np.float32) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Crowds of near copies at several distances, exact copies, chains and odd rows."""
    rng = np.random.default_rng(2)
    centres = [v / np.linalg.norm(v) for v in rng.normal(size=(12, 32))]
    vectors = [x for c, spread in zip(centres, itertools.cycle((0.005, 0.02, 0.03, 0.04))) for x in crowd(rng, c, 25, spread)]
    vectors += [vectors[0]] * 30 + [3 * vectors[1]] * 2
    made = [(int(i), [float(x) for x in v], int(i) % 2, "s", "x") for i, v in zip(rng.permutation(len(vectors)), vectors)]
    first = made[0][1]
    return made + [(1000, None, 1, "s", "x"), (1001, [0.0] * 32, 1, "s", "x"), (1002, [NAN, *first[1:]], 0, "s", "x"),
                   (1003, [None, *first[1:]], 0, "s", "x"), (1004, [INF, *first[1:]], 0, "s", "x"),
                   (1005, first, None, None, None), (1006, first, None, None, None), (1007, first, 7, None, None),
                   made[3], made[3]]


def links_by_hand(rows, min_cosine):
    rows = {r[0]: r for r in rows}
    sound = [r for r in rows.values() if r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])
             and r[2] is not None]
    ids, labels = [r[0] for r in sound], np.array([r[2] for r in sound])
    v = np.array([r[1] for r in sound])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = (v @ v.T >= min_cosine) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    root = np.array(ids)
    for _ in ids:
        root = np.array([min(root[i], *root[near[i]]) if near[i].any() else root[i] for i in range(len(ids))])
    known = {i: (int(n), int(r)) for i, n, r in zip(ids, near.sum(axis=1), root)}
    return sorted((i, *known.get(i, (0, i)), known.get(i, (0, i))[1] == i) for i in rows)


@pytest.mark.parametrize("min_cosine", [0.98, 0.9])
def test_links_are_those_of_all_pairs(spark, rows, min_cosine, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK", 10)
    want = links_by_hand(rows, min_cosine)
    assert len({n for _, n, *_ in want}) > 10
    found = lattice.near_vectors(spark.createDataFrame(rows, SCHEMA), min_cosine)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(map(tuple, found.collect())) == want


def test_decoded_points_are_the_nearest_of_the_lattice():
    points = np.random.default_rng(0).normal(size=(500, 8)) * 3
    home, steps = lattice.decode(points), lattice.neighbour_steps()
    assert len(steps) == 240 + 2160 and len(np.unique(steps, axis=0)) == len(steps)
    apart = ((points[:, None] - home[:, None] - steps) ** 2).sum(axis=2)
    assert (apart.min(axis=1) >= ((points - home) ** 2).sum(axis=1) - 1e-9).all()


def codes_by_hand(rows, parts, entries, rounds):
    sound = sorted((r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all()), key=lambda r: r[0])
    width = len(sound[0][1]) // parts
    cut = [[[int(np.floor(4096 * x)) for x in r[1][p * width:(p + 1) * width]] for p in range(parts)] for r in sound]
    starts = {r[0]: c for r, c in reversed(list(zip(sound, cut)))}
    books = [[starts[i][p] for i in sorted(starts)[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b)**2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        codes = [[nearest(p, c[p])[1] for p in range(parts)] for c in cut]
        for p in range(parts):
            for e in range(len(books[p])):
                own = [c[p] for c, code in zip(cut, codes) if code[p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    final = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    return sorted((r[0], r[2], [n for _, n in f], sum(d for d, _ in f)) for r, f in zip(sound, final)), books


def order(row):
    return row[0], row[1] is None, row[1] or 0, row[2], row[3]


def test_codes_equal_plain_rounds(spark, rows):
    want, books = codes_by_hand(rows, 4, 6, 5)
    codes, codebooks = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), parts=4, entries=6, rounds=5)
    assert codebooks.tolist() == books
    assert sorted(map(tuple, codes.collect()), key=order) == sorted(want, key=order)


def test_bounds_spare_most_comparisons_and_change_nothing():
    rng = np.random.default_rng(4)
    x = rng.integers(-9000, 9000, (3000, 2, 4)).astype(np.int32)
    history = [x[:9].swapaxes(0, 1).astype(np.int64)]
    block, scans = vector_codes.Parts.fresh(x), []
    for _ in range(12):
        scans.append(vector_codes.assign(block, history))
        apart = ((x[:, :, None].astype(np.int64) - history[-1]) ** 2).sum(axis=3)
        assert (block.codes == apart.argmin(axis=2)).all()
        history.append(np.stack([[x[block.codes[:, p] == e, p].sum(axis=0, dtype=np.int64) // max(1, (block.codes[:, p] == e).sum())
                                  for e in range(9)] for p in range(2)]))
    assert scans[0] == 6000 and scans[-1] < 3000


def test_tables_without_sound_vectors(spark):
    for rows in ([], [(1, None, 2, "s", "x"), (2, [NAN, 1.0], None, "s", "x")]):
        table = spark.createDataFrame(rows, SCHEMA)
        assert [tuple(r) for r in lattice.near_vectors(table).orderBy("vec_id").collect()] == [(r[0], 0, r[0], True) for r in rows]
        codes, codebooks = vector_codes.compress(table)
        assert codes.count() == 0 and codebooks.size == 0


def test_job_adds_errors_up_by_label(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = codes_by_hand(rows, 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for part in books for e in part for x in e).encode()).hexdigest()
    found = jobs.compressed_vectors(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error, r.codebooks_sha256) for r in found) == sorted(
        (i, "".join(f"{c:02x}" for c in code), error, sum(w[3] for w in want if w[1] == label), digest)
        for i, label, code, error in want)
