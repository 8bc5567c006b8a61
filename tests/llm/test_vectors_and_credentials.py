"""Whitening, hard negatives and credentials: whole queries on small made-up tables, against brute force."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from sparkwright.llm import credentials, hard_negatives, queries, whitening

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors in groups, with copies, ties, far-out entries and rows that can't take part."""
    rng = np.random.default_rng(3)
    middle = rng.normal(size=(4, 12))
    rows = [(i, (middle[i % 4] + rng.normal(size=12) * 0.6).astype(np.float32).tolist(), i % 4) for i in range(400)]
    rows += [(400 + i, rows[0][1], i % 2) for i in range(120)]  # a common vector
    rows += [(600, None, 1), (650, [0.5] * 11 + [None], 1), (601, [NAN] * 12, 1), (602, [INF] * 12, 2), (700, rows[5][1], None), (603, [900.0] + [0.0] * 11, 3)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, vectors, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").repartition(5).write.parquet(f"{path}/embeddings.parquet")
    return path


def finite(vector):
    return vector is not None and all(c is not None and math.isfinite(c) for c in vector)


def test_whitened_vectors(spark, vectors, folder):
    rows = [(i, [math.floor(64 * c) + 1_000_000 for c in v]) for i, v, _ in vectors if finite(v)]
    n, total = len(rows), [sum(c) for c in zip(*[x for _, x in rows])]
    away = np.array([[n * a - s for a, s in zip(x, total)] for _, x in rows])
    cov = np.cov((away / n).T, bias=True)
    values, axes = np.linalg.eigh(cov)
    values, axes = values[::-1], axes[:, ::-1]
    wanted = away / n @ axes / np.sqrt(values)
    got = defaultdict(dict)
    for r in queries.whitened_vectors(spark, folder).collect():
        got[r.vec_id][r.component] = r
    assert sorted(got) == sorted(i for i, _ in rows)
    flipped = {k: np.sign(got[0][k + 1].whitened * wanted[0, k]) for k in range(12)}
    for at, (i, _) in enumerate(rows):
        assert sorted(got[i]) == list(range(1, 13))
        for k, r in got[i].items():
            assert (r.n, r.deviation) == (n, sum(int(d) ** 2 for d in away[at]))
            assert r.whitened == pytest.approx(flipped[k - 1] * wanted[at, k - 1], abs=1e-7)
            assert r.explained == pytest.approx(values[k - 1] / np.trace(cov), rel=1e-9)
            assert 0 <= r.identity_error < 1e-9


def test_whitening_odd_tables(spark):
    kind = "id long, x array<long>, deviation string"
    assert whitening.whiten(spark.createDataFrame([], kind), "x", "id").count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [5, 5], "a")] * 3 + [(None, None, "b"), (2, [], "c")], kind), "x", "id").collect()
    assert [(r.id, r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(1, 3, 0, [None, None], [0, 0], 0)] * 3
    far = 2**40
    mixed = [(1, [0], ""), (2, [4], ""), (2, [4], ""), (3, [0, far], ""), (4, [0, -far], "")]
    got = {(r.id, len(r.whitened)): r for r in whitening.whiten(spark.createDataFrame(mixed, kind), "x", "id").collect()}
    assert abs(got[1, 1].whitened[0]) == pytest.approx(math.sqrt(2)) and got[1, 1].n == 3
    assert got[3, 2].deviation == (2 * far) ** 2 and got[3, 2].whitened[1] is None
    once = whitening.whiten(spark.createDataFrame(mixed[:3], kind), "x", "id", copies_count=False).collect()
    assert {(r.id, r.n, round(abs(r.whitened[0]), 9)) for r in once} == {(1, 2, 1.0), (2, 2, 1.0)}


def brute_negatives(rows, is_anchor):
    out = set()
    for a, (i, x, label) in enumerate(rows):
        if not is_anchor(i):
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), j, b, other) for b, (j, y, other) in enumerate(rows) if b != a)
        for s, j, _, _ in [t for t in scored if t[3] == label][:5]:
            fits = [t for t in scored if t[3] != label and 50 * -s <= 100 * -t[0] <= 95 * -s][:3]
            out |= {(i, j, k, t[1], -s, -t[0]) for k, t in enumerate(fits, 1)}
    return out


def test_mined_negatives(spark, vectors, folder, monkeypatch):
    rows = [(i, [math.floor(256 * c) for c in v], (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in vectors if finite(v) and label is not None]
    wanted = brute_negatives(rows, lambda i: i % 50 == 0)
    assert len(wanted) > 50
    assert {tuple(r) for r in queries.mined_negatives(spark, folder).collect()} == wanted
    monkeypatch.setattr(hard_negatives, "BLOCK_NUMBERS", 40)  # several blocks of anchors
    assert {tuple(r) for r in queries.mined_negatives(spark, folder).collect()} == wanted


def test_negatives_of_repeated_ids(spark):
    rows = [(0, [3, 4], 1), (0, [3, 4], 1), (1, [3, 3], 2), (1, [3, 3], 2), (2, [1, 1], 2), (3, [3, 4, 5], 1), (4, [], 1), (5, None, 2)]
    table = spark.createDataFrame(rows, "id long, vector array<long>, label int")
    got = [tuple(r) for r in hard_negatives.mine(table, table.id == 0).collect()]
    assert sorted(got) == sorted([(0, 0, 1, 1, 25, 21), (0, 0, 2, 1, 25, 21)] * 2)
    assert hard_negatives.mine(table.limit(0), table.id == 0).count() == 0


def test_products_are_exact():
    rng = np.random.default_rng(0)
    for width, size in ((1, 2**24), (64, 300), (700, 5000), (3, 9)):
        a, b = rng.integers(-size, size + 1, (30, width)), rng.integers(-size, size + 1, (20, width))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), lambda m: len(m[2]) >= 12),
    "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18),
    "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16),
}


def base_spans(text):
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, fits)) in enumerate(BASE.items()) for m in pattern.finditer(text or "") if fits(m)]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_found_credentials(spark, tmp_path):
    rng = random.Random(5)
    parts = [  # invented strings, no real credentials
        "PassWord", "token", "api_key", "APIKEY", "secret", "passwd", '"', "'", ":", "=", " ", "  ", "\n", "é\U0001f600", "AKIA", "0123456789abcdef",
        "ABCDEFGHIJKLMN", "abcdefabcdef", "toKen", "ſecret", "xyz/+=_.-", "12345678901234", "plain words", "AKIAAKIA",
    ]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)] + [None, "", "token=token=abcdefghijklmn", "secret: token: abcdefghijklmn"]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.found_credentials(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        base = base_spans(text)
        assert got[i].base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in got[i].spans.split(",") if s and not s.startswith("bare")] == base
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(sum(s.startswith(k) for s in base) for k in BASE)


def test_owners_tell_examples_from_live_credentials(spark):
    example, live, random_looking = "Example-Passphrase-1", "kettle-orbit-77-lamp", "qT7vB2xLm9Rz4KpW8sYd3"  # made up for the test
    rows = [(k, f"r{k}", f"o{k % 6}", f"copy this: password={example} and go") for k in range(30)]
    rows += [(100, "r1", "o1", f"secret: '{live}'"), (101, "r2", "o1", f"he typed {live} twice"), (102, "r3", "o2", f"see {random_looking}."),
             (103, "r4", "o2", f"also {example}"), (104, "r5", None, "Donaudampfschiff2 internationalisation2 Covid-2019-Report-Summary"), (None, None, None, None)]
    found = credentials.find_credentials(spark.createDataFrame(rows, "id long, repo string, owner string, text string"), "text", "id", "repo", "owner")
    got = {r.id: [(s.kind, s.live, s.owners, s.repositories, s.start) for s in r.spans] for r in found.collect()}
    assert all(got[k] == [("assign", False, 6, 31, 11)] for k in range(30))
    assert got[100] == [("assign", True, 1, 2, 0)] and got[101] == [("bare", True, 1, 2, 9)]
    assert got[102] == [("bare", True, 1, 1, 4)]
    assert got[103] == got[104] == got[None] == []
