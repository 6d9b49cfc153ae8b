"""The toxicity network: its gradient, what it learns, and odd texts."""

import random

import numpy as np
import pyarrow as pa

from cohortlens.llm import toxicity


def test_gradient_matches_finite_differences():
    draw = np.random.default_rng(1)
    network = toxicity.Network()
    network.parts = {k: 0.5 * draw.normal(size=v.shape) for k, v in network.parts.items()}
    n, toxic = np.array([1, 5, toxicity.WINDOW, 10]), np.array([0, 1, 1, 0])
    inputs = draw.normal(size=(toxicity.WINDOW, 4, toxicity.INPUTS))
    slopes = network.slopes(inputs, n, toxic)
    loss = lambda: np.mean(np.log1p(np.exp((1 - 2 * toxic) * network.run(inputs, n).astype(float))))
    for name, part in network.parts.items():
        at = tuple(draw.integers(0, s) for s in part.shape)
        was, around = part[at], []
        for part[at] in (was + 1e-2, was - 1e-2):
            around.append(loss())
        part[at] = was
        assert abs((around[0] - around[1]) / 2e-2 - slopes[name][at]) < 1e-3, name


def test_windows_overlap_and_cover_all_words():
    lengths = [0, 1, 16, 17, 32, 33, 48, 49, 500]
    row, start, n = toxicity.windows(np.cumsum([0, *lengths]))
    first = np.cumsum([0, *lengths])
    for k, length in enumerate(lengths):
        spans = [(s - first[k], s - first[k] + w) for r, s, w in zip(row, start, n) if r == k]
        assert bool(spans) == bool(length)
        if spans:
            assert spans[0][0] == 0 and spans[-1][1] == length and all(b > c and b - a == toxicity.WINDOW for (a, b), (c, _) in zip(spans, spans[1:]))


def invented(draw, toxic):
    """Made-up words; toxic texts hold a few with one of two stems, whose endings vary."""
    words = ["".join(draw.choice("abdeiklmnorstu") for _ in range(draw.randrange(2, 9))) for _ in range(draw.choice([20, 100, 400]))]
    for _ in range(4 if toxic else 0):
        words.insert(draw.randrange(len(words)), draw.choice(["vexmog", "zyqquar"]) + "".join(draw.choice("abde") for _ in range(2)))
    return " ".join(words)


def test_toxic_texts_are_found_and_others_left_alone(spark):
    draw = random.Random(3)
    rows = [(k, invented(draw, k % 5 == 0), int(k % 5 == 0), "x") for k in range(900)]
    odd = [(1000, None, None, "x"), (1001, "", None, "x"), (1002, " \n", None, "x"), (1003, "w " * 60_000 + "vexmogab zyqquarde vexmogea zyqquarab", None, "x"), (1003, "?!", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, toxic int, score string")
    labels = docs.where("doc_id < 600").select("doc_id", "toxic")
    found = toxicity.score_toxicity(docs.drop("toxic"), labels).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in found)
    held = {r.doc_id: r.predicted for r in found if 600 <= r.doc_id < 900}
    caught = sum(p for k, p in held.items() if k % 5 == 0)
    assert caught >= 54 and sum(held.values()) - caught <= 3
    assert sorted(r.predicted for r in found if r.doc_id == 1003) == [0, 1]
    assert len({r.score for r in found if r.doc_id in (1000, 1001, 1002)}) == 1


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert {r.predicted for r in toxicity.score_toxicity(docs, labels).collect()} == {0}
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    model = toxicity.train(pa.array(["a", "b"]), np.array([False, False]))
    assert (model.scores(pa.array(["c", ""])) < 0.5).all()
