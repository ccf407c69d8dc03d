"""Line removal, whitening and infilling against SQL and plain versions. All texts here are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_over, duck_rows, spark_rows
from tickwell.llm import infilling, repeated_lines, spectrum, whitening
from tickwell.llm.boundaries import ArrayContainer, BitmapContainer, CharacterBoundaries, RunContainer

JOBS = [
    (repeated_lines.run_line_removal, repeated_lines.REPEATED_LINES_SQL),
    (infilling.run_fill_in_middle, infilling.FILL_IN_MIDDLE_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS)
def test_jobs_match_their_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck_over(folder), sql))


def test_repeated_lines_of_odd_rows(spark):
    line = "A line of SOME length"
    texts = [(3, f"{line}\nshort\nown words here"), (1, f"\t{line.lower()} \nshort"), (2, f"{line}\n\n{line}"), (4, None), (5, ""), (None, line), (6, "ÉTÉ À LA MER"), (7, "étÉ À la mer")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in texts], "doc_id long, text string, first int, key string")
    got = {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["kept"]) for r in repeated_lines.drop_repeated_lines(docs).collect()}
    assert got == {
        1: (2, 0, texts[1][1]), 2: (3, 2, ""), 3: (3, 1, "short\nown words here"), 4: (1, 0, ""), 5: (1, 0, ""), None: (1, 0, line),
        6: (1, 0, "ÉTÉ À LA MER"), 7: (1, 0, "étÉ À la mer"),
    }
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0
    kept = repeated_lines.drop_repeated_lines(docs, min_documents=4)
    assert kept.agg(F.sum("n_dropped")).first()[0] == 0


def test_rare_and_frequent_keys_are_dropped_alike(spark, monkeypatch):
    texts = [f"line number {i % 40:05d}\nline number {i % 7:05d}\nunique line {i:05d}" for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = sorted(map(tuple, repeated_lines.drop_repeated_lines(docs).collect()))
    monkeypatch.setattr(repeated_lines, "FREQUENT_KEYS", 3)
    assert sorted(map(tuple, repeated_lines.drop_repeated_lines(docs).collect())) == want
    assert sum(row[2] for row in want) == 400 - 40 - 7  # the first document of a key keeps all its lines: seven hold the same one twice


def matrices():
    rng = np.random.default_rng(3)
    for size in (1, 2, 5, 40):
        factor = rng.standard_normal((size, size)) * np.exp(rng.uniform(-5, 2, size))
        yield factor @ factor.T
        yield np.eye(size) * 7
        yield np.zeros((size, size))
        yield np.outer(factor[0], factor[0])
        turn = np.linalg.qr(factor)[0]
        yield (turn * np.repeat(rng.uniform(1, 9, size), 3)[:size]) @ turn.T  # each eigenvalue three times


@pytest.mark.parametrize("matrix", list(matrices()))
def test_leading_eigenpairs(matrix):
    values, vectors = spectrum.leading_eigenpairs(matrix, 12)
    scale = max(np.abs(matrix).max(), 1)
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(matrix))[::-1][:12], atol=1e-13 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12 * scale)


def test_pivots_count_eigenvalues():
    diagonal, beside = np.array([2.0, 2, 2, 2]), np.array([-1.0, -1, -1])
    known = 2 - 2 * np.cos(np.arange(1, 5) * np.pi / 5)
    shifts = np.array([-1, 0.5, 1.5, 3, 5])
    assert spectrum.eigenvalues_above(diagonal, beside, shifts).tolist() == [(known > s).sum() for s in shifts]


def test_whitening_of_a_table(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet")
    got = whitening.run_whitening(spark, f"{data_root}/odd").toPandas()
    rows = {r["vec_id"]: r["embedding"] for r in table.collect() if r["embedding"] is not None and np.isfinite(np.array(r["embedding"], float)).all()}
    x = np.floor(64 * np.array(list(rows.values()))).astype(np.int64) + 1_000_000
    deviation = dict(zip(rows, ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)))
    wide = got.pivot(index="vec_id", columns="component", values="whitened").loc[list(rows)].to_numpy()
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :32] / np.sqrt(variance[::-1][:32])
    assert np.allclose(np.abs(wide), np.abs(want), atol=1e-7)
    assert (got["deviation"] == got["vec_id"].map(deviation)).all() and (got["n"] == len(rows)).all()
    assert np.allclose(got["explained"][:32], variance[::-1][:32] / variance.sum())
    assert got["identity_error"].nunique() == 1 and got["identity_error"][0] < 1e-9


def test_whitening_of_odd_vectors(spark):
    nan, infinity = float("nan"), float("inf")
    vectors = [[1.0, 2.0, 3.0], [2.0, 4.0, 3.0], [3.0, 6.0, 3.0], [3.0, 6.0, 3.0], None, [], [1.0], [nan, 0.0, 0.0], [0.0, None, 0.0], [0.0, -infinity, 0.0]]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, vector int, n int")
    got = whitening.whiten_embeddings(table).orderBy("vec_id").collect()
    assert [(r["vec_id"], r["component"], r["n"]) for r in got] == [(i, 1, 4) for i in range(4)]  # all on one line
    assert np.isclose(np.var([r["whitened"] for r in got]), 1) and np.isclose(got[0]["explained"], 1)
    assert whitening.whiten_embeddings(table.limit(0)).count() == 0
    assert whitening.whiten_embeddings(table.filter("vec_id in (2, 3)")).count() == 0


def test_character_boundaries():
    rng = random.Random(4)
    texts = {
        RunContainer: "a" * 70_000 + "é" + "b" * 10,
        BitmapContainer: "".join(rng.choices("aé", k=60_000)),
        ArrayContainer: "中" * 2000,
    }
    for kind, text in texts.items():
        boundaries = CharacterBoundaries(text.encode())
        assert isinstance(boundaries.containers[0], kind) and len(boundaries) == len(text)
        for at in [0, 1, len(text) - 1, len(text), *rng.choices(range(len(text)), k=200)]:
            assert boundaries.offset(at) == len(text[:at].encode())
    assert CharacterBoundaries(b"").offset(0) == 0


def test_infilling_round_trip(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab<>é中PSM\n", k=rng.randint(1, 30))) for _ in range(300)]
    texts += ["", None, "has <P> inside", "<", "👍🏽 é", "é" * 70_000]
    docs = spark.createDataFrame([(i if i else None, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, form string")
    got = infilling.fill_in_middle(docs).withColumn("back", infilling.restored_text(F.col("output"), F.col("form"))).collect()
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    for row in got:
        text = texts[row["doc_id"] or 0] or ""
        assert row["back"] == text and row["n"] == len(text)
        if row["form"] == "plain":
            assert row["output"] == text and row["prefix_chars"] is None
            continue
        low, high = row["prefix_chars"], row["prefix_chars"] + row["middle_chars"]
        prefix, suffix = "<P>" + text[:low], "<S>" + text[high:]
        assert row["output"] == (prefix + suffix if row["form"] == "psm" else suffix + prefix) + "<M>" + text[low:high]
        digest = hashlib.sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()
        assert sorted(int(digest[i : i + 8], 16) % (len(text) + 1) for i in (0, 8)) == [low, high]
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
