"""SimHash components and periodic word stretches against brute force, whitening against numpy."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from fundlens.llm import simhash, whitening, word_cycles

SCHEMA = "doc_id long, text string, id string, component_id string, print string, key string"


def frame(spark, texts):
    # The further columns have the names that the operators give to their own.
    return spark.createDataFrame([(k, t, "i", "c", "p", "k") for k, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: null, empty, blank, short, very long, equal and nearly equal ones."""
    rng = random.Random(5)
    words = lambda n: [f"W{rng.randrange(3000)}é" for _ in range(n)]
    found = [None, "", " \n\t ", "one", "ONE", "one two", " ".join(words(40000))]
    for _ in range(60):
        base = words(rng.randrange(5, 400))
        found += [" ".join(base), "\n ".join(base).lower()]
        for k in range(3):
            base[rng.randrange(len(base))] = f"changed{k}"
            found.append("\t".join(base))
    return found


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [4096, 2])
def test_simhash_components_match_brute_force(spark, texts, tile, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", tile)
    prints = [expected_fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    links = [(a, b) for b in range(len(texts)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 2]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: r for r in simhash.simhash_duplicates(frame(spark, texts)).collect()}
    assert [found[k].fingerprint % 2**64 for k in range(len(texts))] == prints
    assert [found[k].component_id for k in range(len(texts))] == component
    assert len(set(component)) < len(set(prints))  # some fingerprints differ and are linked


def test_simhash_of_repeated_rows_and_no_rows(spark, texts):
    twice = frame(spark, texts[:8]).union(frame(spark, texts[:8]))
    assert simhash.simhash_duplicates(twice).count() == 16
    assert simhash.simhash_duplicates(twice.limit(0)).isEmpty()


def expected_cycles(words):
    """Every stretch of every period, the smallest period of each kept."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for k, s in enumerate(same):
            if s and start is None:
                start = k
            elif not s and start is not None:
                if k - start + q >= max(12, 2 * q):
                    found.setdefault((start, k - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def test_word_cycles_match_brute_force():
    rng = random.Random(6)
    for _ in range(3000):
        words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randrange(100))]
        if words and rng.random() < 0.5:
            first, period = rng.randrange(len(words)), rng.randrange(1, 20)
            words[first:] = (words[first : first + period] * 100)[: len(words) - first]
        assert word_cycles.find_cycles(np.array(words, np.int64)) == expected_cycles(words)


def test_word_cycles_of_texts(spark):
    line = "a b\tc\n"
    texts = [None, "", " ", "x " + line * 5 + "a d", "same " * 30000, "A a " * 5, " ".join(map(str, range(500)))]
    twice = frame(spark, texts + texts[3:4])
    found = {r.doc_id: r for r in word_cycles.word_cycles(twice).collect()}
    runs = {k: [tuple(r) for r in row.runs] for k, row in found.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [(1, 16, 3)], 4: [(0, 30000, 1)], 5: [], 6: [], 7: [(1, 16, 3)]}
    assert [found[k].collapsed for k in range(7)] == ["", "", "", "x a b c d", "same", "A a A a A a A a A a", texts[6]]
    assert word_cycles.word_cycles(twice.limit(0)).isEmpty()


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(0, 1, (400, 30)) * np.linspace(0.2, 2, 30) + 50, 3)
    vectors[100:120] = vectors[7]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 28), (902, [float("nan")] * 30), (903, [float("inf")] * 30), (904, [])]
    data = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("x", F.lit("x")).withColumn("n", F.lit(1))
    found = whitening.whitened_components(table).toPandas()
    whole = np.floor(1024 * vectors).astype(int) + 100000
    apart = 400 * whole - whole.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(apart / 400, rowvar=False, bias=True))
    expected = (apart / 400) @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    own = found.pivot(index="vec_id", columns="component", values="whitened").loc[range(400)].to_numpy()
    assert np.allclose(np.abs(own), np.abs(expected), atol=1e-10) and len(found) == 3200
    first = found[found.component == 1].set_index("vec_id").loc[range(400)]
    assert [int(d) for d in first.deviation] == (apart**2).sum(axis=1).tolist() and set(found.n) == {400}
    assert np.allclose(found[found.vec_id == 0].sort_values("component").explained, values[:-9:-1] / values.sum())
    assert found.identity_error.max() < 1e-12


def test_whitening_of_few_directions(spark):
    table = lambda rows: spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    assert whitening.whitened_components(table([[1.0, 2.0]] * 3)).isEmpty()
    assert whitening.whitened_components(table([[1.0, 2.0]]).limit(0)).isEmpty()
    line = whitening.whitened_components(table([[0.0, 1.0], [1.0, 1.0], [1.0, 1.0], [2.0, 1.0]])).collect()
    assert len(line) == 4 and sorted(round(abs(r.whitened), 9) for r in line) == [0, 0, round(2**0.5, 9), round(2**0.5, 9)]


def test_components_of_a_wide_matrix():
    """More dimensions than the search space holds, with eigenvalues close to each other."""
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.normal(size=(400, 400)))[0]
    values = np.linspace(1, 2, 400)
    values[:3] = 2.5
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading_eigenpairs(lambda q: matrix @ q, 400, 8, values.sum())
    assert np.allclose(found, np.sort(values)[:-9:-1], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12
