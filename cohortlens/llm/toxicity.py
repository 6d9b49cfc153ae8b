"""Score documents by toxicity with a small recurrent network that reads windows of words.

A word enters the network by how much more often toxic labelled documents hold it, and
hold its runs of characters, than others do; runs also tell of words never seen.  A
bidirectional gated recurrent layer reads each window, attention weighs its words, and a
document is as toxic as its worst window.  Training and scoring are plain numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.arrays import mix, rows_of, text_slices, utf8_bytes, words
from cohortlens.sources.tables import read_table

#: Words in a window, and how far the next one starts after it; every pair of neighbours shares a window.
WINDOW, STEP = 32, 16
#: Lengths of character runs, in UTF-8 bytes with a mark at each end of the word.
RUNS = (5, 7, 9)
BUCKETS = 1 << 19
INPUTS, HIDDEN = 2 + len(RUNS), 8
#: So many documents of average toxicity are added to what is known of each word and run.
DOUBT = 3.0


def word_keys(distinct: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Buckets of whole words, and for each length of runs their buckets and the words that they lie in.

    Case and punctuation around a word make no difference.
    """
    core = pc.utf8_trim(pc.utf8_lower(distinct), punctuation)
    edge = pa.scalar("_", core.type)
    data, at = utf8_bytes(pc.binary_join_element_wise(edge, core, edge, pa.scalar("", core.type)))
    word, place = rows_of(at), np.arange(len(data))
    weight = mix(np.arange(1, 1 + max(RUNS))) | np.uint64(1)
    spread = np.cumsum(mix(data.astype(np.uint64) + mix(place - at[word])), dtype=np.uint64)
    whole = mix(np.diff(np.concatenate([[np.uint64(0)], spread])[at]))
    runs = []
    for size in RUNS:
        start = place[: max(0, len(data) - size + 1)]
        start = start[start + size <= at[word[start] + 1]]
        code = np.full(len(start), size, np.uint64)
        for k in range(size):
            code += data[start + k] * weight[k]
        runs.append(((mix(code) % np.uint64(BUCKETS)).astype(np.int64), word[start]))
    return (whole % np.uint64(BUCKETS)).astype(np.int64), runs


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Evidence:
    """In how many toxic and other documents each word and run occurs."""

    total: np.ndarray = field(default_factory=lambda: np.zeros(2))
    known: np.ndarray = field(default_factory=lambda: np.zeros((1 + len(RUNS), 2, BUCKETS), np.float32))

    def add(self, distinct: pa.Array, toxic: bool) -> None:
        """Count a document by its distinct words."""
        whole, runs = word_keys(distinct)
        self.total[int(toxic)] += 1
        for table, keys in zip(self.known, (whole, *(k for k, _ in runs))):
            table[int(toxic), np.unique(keys)] += 1

    def inputs(self, distinct: pa.Array, own: bool | None = None) -> np.ndarray:
        """The network's inputs for each word; ``own`` leaves out one document with all of them, which has this label."""
        whole, runs = word_keys(distinct)
        total = self.total - [own is False, own is True]
        prior = (total[1] + 0.5) / (total.sum() + 1)

        def weigh(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
            other, toxic = table[0, keys] - (own is False), table[1, keys] - (own is True)
            return np.log((toxic + DOUBT * prior) / (other + DOUBT * (1 - prior))) - np.log(prior / (1 - prior))

        out = np.zeros((len(distinct), INPUTS), np.float32)
        out[:, 0] = weigh(self.known[0], whole)
        for k, (keys, word) in enumerate(runs, 1):
            if len(keys):
                first = np.flatnonzero(np.diff(word, prepend=-1))
                out[word[first], k] = np.maximum.reduceat(weigh(self.known[k], keys), first)
        out[:, -1] = 1
        return out


def windows(at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, number of words) of all windows of texts whose words start at ``at``."""
    n = np.diff(at)
    count = np.where(n > 0, np.maximum(1, -(-(n - (WINDOW - STEP)) // STEP)), 0)
    row = np.repeat(np.arange(len(n)), count)
    start = at[row] + STEP * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    return row, start, np.minimum(WINDOW, at[row + 1] - start)


class Network:
    """Bidirectional gated recurrent units with attention over their states."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        # both directions lie along the first axis; gates: keep, reset, candidate
        self.parts = {"into": normal(2, INPUTS, 3 * HIDDEN), "back": normal(2, HIDDEN, 3 * HIDDEN), "look": normal(2 * HIDDEN, 1), "out": normal(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}

    def run(self, inputs: np.ndarray, n: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Log odds of windows, from the inputs (place, window, input) and the windows' lengths ``n``."""
        p, states = self.parts, np.zeros((2, WINDOW, len(n), HIDDEN), np.float32)
        for side in (0, 1):
            fed, state = inputs @ p["into"][side], np.zeros((len(n), HIDDEN), np.float32)
            for t in range(WINDOW) if side == 0 else reversed(range(WINDOW)):
                x, y = fed[t], state @ p["back"][side]
                gate = sigmoid(x[:, : 2 * HIDDEN] + y[:, : 2 * HIDDEN])
                keep, reset = gate[:, :HIDDEN], gate[:, HIDDEN:]
                new = np.tanh(x[:, 2 * HIDDEN :] + reset * y[:, 2 * HIDDEN :])
                there = (t < n)[:, None]
                if trace is not None:
                    trace.append((side, t, state, y, keep, reset, new, there))
                state = np.where(there, new + keep * (state - new), state)
                states[side, t] = state
        both = np.concatenate([states[0], states[1]], axis=2)
        focus = np.where(np.arange(WINDOW)[:, None] < n, (both @ p["look"])[:, :, 0], -np.inf)
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, both)
        if trace is not None:
            trace.append((both, focus, pooled))
        return (pooled @ p["out"])[:, 0] + p["bias"][0]

    def slopes(self, inputs: np.ndarray, n: np.ndarray, toxic: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        trace: list = []
        p, odds = self.parts, self.run(inputs, n, trace)
        out = {k: np.zeros_like(v) for k, v in p.items()}
        wrong = ((sigmoid(odds) - toxic) / len(n)).astype(np.float32)
        both, focus, pooled = trace.pop()
        out["bias"][0], out["out"] = wrong.sum(), pooled.T @ wrong[:, None]
        to_pooled = wrong[:, None] * p["out"][:, 0]
        to_focus = focus * (np.einsum("nh,tnh->tn", to_pooled, both) - np.sum(to_pooled * pooled, axis=1))
        out["look"] = np.einsum("tn,tnh->h", to_focus, both)[:, None]
        to_states = focus[:, :, None] * to_pooled + to_focus[:, :, None] * p["look"][:, 0]
        carried = np.zeros((2, len(n), HIDDEN), np.float32)
        for side, t, state, y, keep, reset, new, there in reversed(trace):
            total = carried[side] + to_states[t][:, side * HIDDEN : (side + 1) * HIDDEN]
            moved = np.where(there, total, 0)
            to_new = moved * (1 - keep) * (1 - new**2)
            to_keep = moved * (state - new) * keep * (1 - keep)
            to_reset = to_new * y[:, 2 * HIDDEN :] * reset * (1 - reset)
            to_x = np.concatenate([to_keep, to_reset, to_new], axis=1)
            to_y = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
            out["into"][side] += inputs[t].T @ to_x
            out["back"][side] += state.T @ to_y
            carried[side] = to_y @ p["back"][side].T + np.where(there, moved * keep, total)
        return out


def _places(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Word numbers of windows (place, window); places past the end repeat the last word."""
    return start + np.minimum(np.arange(WINDOW)[:, None], n - 1)


def window_odds(network: Network, inputs: np.ndarray, word: np.ndarray, at: np.ndarray, block: int = 8192) -> tuple[np.ndarray, ...]:
    """``windows(at)`` with their log odds; ``word`` points from each word of the texts into ``inputs``."""
    row, start, n = windows(at)
    parts = [slice(k, k + block) for k in range(0, len(row), block)]
    odds = [network.run(inputs[word[_places(start[k], n[k])]], n[k]) for k in parts]
    return row, start, n, np.concatenate(odds) if odds else np.zeros(0, np.float32)


@dataclass
class Model:
    evidence: Evidence
    network: Network
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The worst window's probability; the share of toxic documents for a text without words."""
        distinct, word, at = words(texts)
        row, _, _, odds = window_odds(self.network, self.evidence.inputs(distinct), word, at)
        out = np.full(len(texts), -np.inf)
        np.maximum.at(out, row, odds)
        return np.where(np.diff(at) > 0, sigmoid(out), self.prior)


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 4, steps: int = 120, batch: int = 256, rate: float = 0.02) -> Model:
    """Learn from labelled texts.

    Each round picks the window of every text that looks worst so far, at first the one with the
    strongest evidence, and trains the network on them.  A text's own words don't count as
    evidence about itself.
    """
    evidence, network, draw = Evidence(), Network(), np.random.default_rng(0)
    prior = float((toxic.sum() + 0.5) / (len(toxic) + 1))
    read = [words(texts.slice(k, 1)) for k in range(len(texts))]
    kept = np.array([k for k, (distinct, _, _) in enumerate(read) if len(distinct)], np.int64)
    if not 0 < toxic[kept].sum() < len(kept):
        network.parts = {k: np.zeros_like(v) for k, v in network.parts.items()}
        network.parts["bias"][0] = np.log(prior / (1 - prior))
        return Model(evidence, network, prior)
    for k in kept:
        evidence.add(read[k][0], bool(toxic[k]))
    inputs = [evidence.inputs(read[k][0], bool(toxic[k])) for k in kept]
    first = np.cumsum([0, *map(len, inputs)])
    word = np.concatenate([read[k][1] + f for k, f in zip(kept, first)])
    at = np.cumsum([0, *(len(read[k][1]) for k in kept)])
    inputs, truth = np.concatenate(inputs), toxic[kept].astype(np.float32)
    row, start, n = windows(at)
    strength = np.concatenate([[0], np.cumsum(np.maximum(inputs[word, 0], 0), dtype=np.float64)])
    mean, spread = ({k: np.zeros_like(v) for k, v in network.parts.items()} for _ in range(2))
    for turn in range(rounds):
        looks = window_odds(network, inputs, word, at)[3] if turn else strength[start + n] - strength[start]
        order = np.lexsort((looks, row))
        worst = order[np.flatnonzero(np.diff(row[order], append=-1))]
        for step in range(turn * steps + 1, (turn + 1) * steps + 1):
            w = draw.choice(worst, batch)
            slopes = network.slopes(inputs[word[_places(start[w], n[w])]], n[w], truth[row[w]])
            for k, g in slopes.items():
                mean[k] += 0.1 * (g - mean[k])
                spread[k] += 0.01 * (g * g - spread[k])
                network.parts[k] -= rate * (1 - turn / rounds) * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return Model(evidence, network, prior)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic", cut: float = 0.7,
    labelled_rows: int = 8_000,
) -> DataFrame:
    """(id, score, predicted) of every document; ``predicted`` is 1 from a score of ``cut``.

    ``labels`` has the id and 1 for toxic or 0 for others; null labels are passed over.  About
    ``labelled_rows`` of them, picked by a hash of the id, train the model.  Every window of
    ``WINDOW`` words is scored, however long the text is.  Texts without words, null ones
    too, get the share of toxic labels, and so does every text if there are no labels of
    either kind.  Rows that repeat an id are scored each.
    """
    known = labels.select(labels[id_column].alias("id"), labels[label_column].alias("label")).where("label is not null")
    some = known.where(F.pmod(F.xxhash64(F.lit("labelled"), "id"), F.lit(max(1, known.count()))) < labelled_rows)
    sample = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")).join(some, "id")
    sample = sample.select("text", "label").distinct().orderBy(F.xxhash64("text"), "label").toArrow()
    model = train(sample["text"].combine_chunks(), sample["label"].to_numpy() == 1)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(shared.value.scores(texts).astype(np.float64))], [id_column, "score"])

    kind = docs.schema[id_column].dataType.simpleString()
    scored = docs.select(id_column, docs[text_column].alias("text")).mapInArrow(run, f"`{id_column}` {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity; a third of the documents, told by their id, never trains the model."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out)
    scores = score_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")
