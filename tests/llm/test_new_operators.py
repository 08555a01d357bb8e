"""Periodic runs, toxicity and whitening on small rows.  All texts are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from caselens.llm import toxicity, whitening, word_runs
from caselens.llm.rolling import Words

SCHEMA = "doc_id long, text string, key string, runs int, collapsed int, score int, vector int"


def documents(spark, texts):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 0, 0, 0, 0) for i, t in enumerate(texts)], SCHEMA)


def runs_of(words):
    """Try every period at every place."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at + period - start >= max(24, 3 * period):
                    found.setdefault((start, at + period), period)
                start = at + 1
    return sorted((start, stop, period) for (start, stop), period in found.items())


def test_runs_match_brute_force():
    random = np.random.default_rng(1)
    for _ in range(150):
        texts = []
        for _ in range(random.integers(1, 5)):
            words = []
            for _ in range(random.integers(0, 6)):
                base = random.integers(0, random.integers(1, 5), random.integers(1, 14)).tolist()
                words += (base * random.integers(1, 9))[:random.integers(1, 120)]
            texts.append(" ".join(f"w{w}" for w in words))
        texts.append(texts[0])
        words = Words([t.encode() for t in texts])
        want = [[start + first, stop + first, period] for text, first in zip(texts, words.first.tolist())
                for start, stop, period in runs_of(text.split())]
        assert word_runs.find_runs(words).T.tolist() == want


def test_runs_of_odd_documents(spark):
    texts = [None, "", " \t", "a " * 23, "a\n" * 24, "x " + "b c " * 200_000 + "y", "A a " * 12]
    rows = word_runs.periodic_runs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [[tuple(r) for r in row.runs] for row in rows] == [
        [], [], [], [], [(0, 24, 1)], [(1, 400_000, 2)], [(0, 24, 2)]]
    assert [row.collapsed for row in rows] == ["", "", "", " ".join("a" * 23), "a", "x b c y", "A a"]
    report = word_runs.run_report(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in report[3:6]] == [
        (0, None, None, None, None), (1, 0, 24, 1, 24_000), (1, 1, 400_000, 2, 200_000_000)]
    none = documents(spark, texts).where("false")
    assert word_runs.run_report(none).count() == 0


def test_runs_with_null_and_repeated_keys(spark):
    rows = [(None, "a " * 30), (1, "a " * 30), (1, "a " * 30), (1, None)]
    found = word_runs.run_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_runs) for r in found) == [(0, 1), (1, 0), (1, 1), (1, 1)]


def toxic_corpus(spark, n=600):
    """Invented prose; every third text has a form of one of two invented insults."""
    random = np.random.default_rng(2)
    texts, toxic = [], []
    for k in range(n):
        words = [f"{a}{b}" for a, b in zip(random.choice(["ka", "lo", "mi", "the", "su"], 60),
                                           random.choice(["ta", "re", "", "no", "pi"], 60))]
        toxic.append(int(k % 3 == 0))
        if toxic[-1]:
            words[random.integers(60)] = random.choice(["grumbo", "blarfi"]) + random.choice(list("abcdefgh"))
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(k, t) for k, t in enumerate(toxic) if k < n // 2] + [(None, 1), (3, None)],
                                   "key long, toxic int")
    return texts, toxic, labels


def test_toxicity_of_texts_without_labels(spark):
    texts, toxic, labels = toxic_corpus(spark)
    more = ["", None, "GRUMBOZ!", "ka lo " * 50_000 + "blarfix", "ka lo " * 50_000]
    rows = toxicity.score_toxicity(documents(spark, texts + more), labels).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 and r.toxic == (r.score >= 0.5) for r in rows)
    right = [r.toxic == bool(t) for r, t in zip(rows[300:600], toxic[300:])]
    assert np.mean(right) >= 0.97
    assert [r.toxic for r in rows[600:]] == [False, False, True, True, False]


def test_toxicity_with_too_few_labels(spark):
    texts, _, labels = toxic_corpus(spark, 60)
    docs = documents(spark, texts)
    assert {r.score for r in toxicity.score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}
    assert toxicity.score_toxicity(docs.where("false"), labels).count() == 0


def test_secular_roots_lie_between_the_poles():
    poles, weights = np.array([0.0, 1.0, 1.0 + 1e-9, 5.0]), np.array([1e-12, 0.5, 2.0, 1e-3])
    roots, apart = whitening.secular_roots(poles, weights)
    want = np.linalg.eigvalsh(np.diag(poles) + np.outer(np.sqrt(weights), np.sqrt(weights)))
    assert np.allclose(roots, want, rtol=1e-12, atol=1e-14)
    assert (np.diag(apart) < 0).all() and (np.diag(apart, -1) > 0).all()


@pytest.mark.parametrize("size,count", [(1, 9), (5, 3), (6, 90), (40, 300)])
def test_spectra_match_a_dense_solution(size, count):
    random = np.random.default_rng(size)
    block = np.floor(random.normal(size=(count, size)) * 30).astype(int) + 1_000_000
    block[:, -1] = block[:, 0]
    whole, rest = whitening.Spectrum.empty(size), whitening.Spectrum.empty(size)
    for part in np.array_split(block[:count // 2 + 1], 3):
        whole.add_vectors(part)
    rest.add_vectors(block[count // 2 + 1:])
    whole.add_spectrum(rest)
    centred = block - block.mean(axis=0)
    scatter = centred.T @ centred
    assert whole.n == count and (whole.sums == block.sum(axis=0)).all()
    assert np.allclose(whole.vectors @ np.diag(whole.values) @ whole.vectors.T, scatter, atol=1e-10 * scatter.max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(size), atol=1e-12)


def test_whitened_vectors(spark):
    random = np.random.default_rng(4)
    matrix = random.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.3, 0.2]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(matrix)] + [(0, matrix[0].tolist(), 0)] * 50
    rows += [(900, None, 0), (901, [], 0), (902, [float("nan")] * 6, 0), (903, [None] * 6, 0), (None, [0.0] * 6, 0)]
    rows += [(910, [1.0, 2.0], 0), (911, [2.0, 2.0], 0), (912, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector int").repartition(20)
    found = whitening.whiten(frame, components=4).toPandas()
    whole = np.floor(64 * np.vstack([matrix, np.zeros(6)]))
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 201)
    want = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    six = found[found.vec_id.isna() | (found.vec_id < 900)]
    assert len(six) == 251 * 4 and set(six.n) == {201} and six.identity_error.max() < 1e-10
    got = six[six.vec_id.notna()].drop_duplicates(["vec_id", "component"]).pivot(
        index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(got * np.sign((got * want[:200]).sum(axis=0)), want[:200], atol=1e-9)
    assert np.allclose(six[six.vec_id == 1].sort_values("component").explained, values[::-1][:4] / values.sum())
    exact = ((201 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert set(six[six.vec_id == 7].deviation) == {int(exact[7])}
    # Other lengths are fitted apart; a single vector has no variance.
    assert sorted(found[found.vec_id > 900].vec_id) == [910, 911]
    assert whitening.whiten(frame.where("false")).count() == 0


def test_deviations_beyond_64_bits():
    block = np.array([[10 ** 12, 0], [0, 0]])
    assert whitening._deviations(block, 2, block.sum(axis=0)) == [None, None]
    assert whitening._deviations(block // 1000, 2, block.sum(axis=0) // 1000) == [10 ** 18, 10 ** 18]
