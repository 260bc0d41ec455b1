"""Whitening and top-k search of embeddings against plain numpy."""

import numpy as np
import pytest

from ridelake.llm import top_scores, whitening
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, score string, rank int"
# Made-up vectors: missing ones, ones with holes, repeated rows, ties and huge entries.
ODD = [None, [1.0, None, 2.0], [float("nan"), 0.0, 1.0], [float("inf"), 0.0, 1.0], [0.5, 0.25, -1.0], [0.5, 0.25, -1.0], [0.5], [],
       [0.0, 0.0, 0.0], [-0.001, 3.5, 100.0], [2.0, -2.0, 0.7]]


def vectors(spark, rows):
    # Columns that clash with the operators' own names are ignored.
    return spark.createDataFrame([(k, v, "x", 0) for k, v in rows], SCHEMA)


def whole(rows, scale, width=0):
    kept = [(k, v) for k, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = np.zeros((len(kept), max([width, *(len(v) for _, v in kept)])), np.int64)
    for at, (_, v) in enumerate(kept):
        out[at, : len(v)] = np.floor(np.array(v, np.float32).astype(float) * scale)
    return np.array([k for k, _ in kept]), out


def best(ids, rows, query, k):
    scores = [(-int(rows[query] @ row), i) for row, i in zip(rows, ids) if i != ids[query]]
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]


@pytest.mark.parametrize("kind", ["odd", "random", "copies"])
def test_top_scores_equal_all_products(spark, monkeypatch, kind):
    monkeypatch.setattr(top_scores, "ROW_ENTRIES", 500)  # several blocks, so that thresholds are carried on
    draw = np.random.default_rng(5)
    rows = [*enumerate(ODD)]
    if kind != "odd":
        rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(400, 12)).astype(np.float32))]
    if kind == "copies":
        rows = [(k, v if k % 3 else rows[1][1]) for k, v in rows]
    df = vectors(spark, rows).repartition(2)
    got = top_scores.top_scores(df, df.where("vec_id % 4 = 0"), k=3)
    ids, plain = whole(rows, 256)
    want = {(ids[q], *row) for q in range(len(ids)) if ids[q] % 4 == 0 for row in best(ids, plain, q, 3)}
    assert got.count() == len(want) and {tuple(r) for r in got.collect()} == want


def test_whitening_equals_eigenvectors(spark):
    df = spark.read.parquet(f"{data_dir('sf0.001')}/embeddings.parquet")
    model = whitening.fit(df)
    ids, rows = whole([(r.vec_id, r.embedding) for r in df.collect()], 1024)
    apart = rows - rows.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(rows))
    want = np.abs(apart @ directions[:, :-9:-1] / np.sqrt(values[:-9:-1]))
    got = {r.vec_id: r for r in whitening.whiten(spark, df, model).collect()}
    assert np.allclose(np.abs([got[k].whitened for k in ids]), want, atol=1e-9)
    assert [got[k].deviation for k in ids] == ((len(rows) * rows - rows.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(model.explained, values[:-9:-1] / values.sum()) and model.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    df = vectors(spark, enumerate(ODD))
    model = whitening.fit(df)
    ids, rows = whole(enumerate(ODD), 1024)
    got = {r.vec_id: r for r in whitening.whiten(spark, df, model).collect()}
    assert sorted(got) == sorted(ids) and model.n == len(ids) and model.identity_error < 1e-6
    white = np.array([got[k].whitened for k in ids])
    assert np.allclose(white.T @ white / len(ids), np.eye(3), atol=1e-6)


def test_directions_without_spread_are_no_components(spark):
    draw = np.random.default_rng(1).normal(size=50)
    model = whitening.fit(vectors(spark, [(k, [float(x), 7.0, 0.0]) for k, x in enumerate(draw)]))
    assert model.components.shape == (3, 1) and abs(model.components[0, 0]) == pytest.approx(1)
    alike = vectors(spark, [(k, [1.0, 2.0]) for k in range(5)])
    same = whitening.whiten(spark, alike, whitening.fit(alike)).collect()
    assert [(r.deviation, r.whitened) for r in same] == [(0, [])] * 5


def test_tables_without_vectors(spark, tmp_path):
    empty = vectors(spark, [])
    assert whitening.fit(empty) is None and top_scores.top_scores(empty, empty).count() == 0
    empty.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitening.whitening_report(spark, str(tmp_path)).count() == 0


def test_huge_deviations_are_null(spark):
    df = vectors(spark, [(0, [1e15]), (1, [-1e15])])
    assert {r.deviation for r in whitening.whiten(spark, df, whitening.fit(df)).collect()} == {None}
