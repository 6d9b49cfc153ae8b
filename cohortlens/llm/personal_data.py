"""Find personal data in texts: fixed patterns, and secrets and account numbers by a trained tagger.

The tagger is a linear-chain conditional random field over the shapes of words, trained
from a small labelled table.  Most words are so plainly outside any entity that no
transition could change their tag; only the runs between them are decoded, all of a
batch at once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.arrays import rows_of, text_slices, words
from cohortlens.sources.tables import read_table

TAGS = ("", "secret", "account")

#: Labelled lines: ``<secret:...>`` and ``<account:...>`` mark entities.  All values are invented.
LABELLED = """
token = <secret:"9f3ab27c41d0e8856b2f7a90c3">
api_key: <secret:sk-4fT9xQ2mZ81LrVb0Wc7Y>
the password is <secret:hT7!kq92Lm> for now
export SECRET=<secret:a8d91f33be2047cc19e5d6>
token = <secret:"0b7de1945ca83f2266e1">
key <secret:"77ab0c4f19e2d358b6"> was revoked
Authorization: Bearer <secret:eyJ0eXAi.9aZk21Qw.Lr84>
TOKEN = <secret:"4CE19A07BB2D63F8E5A1">!!
send it to <account:DE44500105175407324931> by Friday
IBAN <account:GB29NWBK60161331926819> please
account <account:FR7630006000011234567890189> was closed
her number is <account:521-44-8190> on file
tax id <account:078-05-1120> in the form
in 1998 there were 45 people and 12 dogs
call +49 30 1234567 or +1 (555) 010-9999 today
version 2.0 of the licence, section 4.1
Licensed under the Apache License, Version 2.0.
write to anna.b7@mail.example.org or info@example.com
the server at 10.20.30.40 was down
card 4111 1111 1111 1111 expires soon
the cat sat on the mat. It was warm, and nobody came
Thereation, of the ANDHEA!! TIONED!! WAS!! and on
thing### thoner$$$ to%%% and&&& the*** ones
Erhe | thena | tioner, | oned. | Heaner
une élève était là, où les étés (très) chauds
the end of an old and long road; "nothing" more
chapter 12, page 301: see table 7-4
on 2021-04-30 at 10:15 we left
born 1975-11-02, moved 2003-06-17 and 12-05-2011
"""


def shape_features(word: str) -> list[str]:
    """A word's outline (runs of capitals X, letters x, digits 9), with its length and digit share."""
    outline = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", lambda m: "X" if m[0].isupper() else "x", word))
    core = re.sub(r"^[^Xx9]+|[^Xx9]+$", "", outline)
    digits = sum(c.isdigit() for c in word)
    mixed = len(re.findall("9[Xx]|[Xx]9", core))
    return ["all", f"core {core[:6]}", f"length {min(len(word) // 6, 4)}", f"digits {4 * digits // max(1, len(word))} {min(digits // 4, 3)}",
            f"switches {min(mixed, 3)} {len(word) > 15}"]


@dataclass
class Tagger:
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def scores(self, word: str) -> np.ndarray:
        known = [self.features[f] for f in shape_features(word) if f in self.features]
        return self.weights[known].sum(axis=0)

    def all_scores(self, distinct: list[str]) -> np.ndarray:
        """Scores of many words; plain words of one outline are scored once."""
        known: dict[object, np.ndarray] = {}
        out = []
        for word in distinct:
            bare, key = word.rstrip(".,!?#$%&*|"), word
            if bare.isalpha() and (bare.islower() or bare[1:].islower() or bare.isupper()):
                key = (bare[0].isupper(), bare.isupper(), len(bare) == 1, min(len(word), 24) // 6, len(word) > 15)
            if key not in known:
                known[key] = self.scores(word)
            out.append(known[key])
        return np.array(out).reshape(-1, len(TAGS))

    def margin(self) -> float:
        """A word that scores this much better outside is outside in some best path, whatever its neighbours are."""
        t = self.moves
        return float(max((t[a, y] + t[y, b] - t[a, 0] - t[0, b]) for a in range(len(t)) for b in range(len(t)) for y in range(1, len(t))))

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Viterbi tags of padded runs (run, place, tag); each lies between words outside."""
        n, longest, k = scores.shape
        best, back = scores[:, 0] + self.moves[0], np.zeros((n, longest, k), np.int64)
        stay = np.arange(k)
        for at in range(1, longest):
            ways = best[:, :, None] + self.moves[None]
            live = at < lengths
            back[:, at] = np.where(live[:, None], ways.argmax(axis=1), stay)
            best = np.where(live[:, None], ways.max(axis=1) + scores[:, at], best)
        tags = np.zeros((n, longest), np.int64)
        tags[:, -1] = (best + self.moves[:, 0]).argmax(axis=1)
        for at in range(longest - 1, 0, -1):
            tags[:, at - 1] = np.take_along_axis(back[:, at], tags[:, at, None], axis=1)[:, 0]
        return tags


def labelled_words(lines: str) -> list[list[tuple[str, int]]]:
    out = []
    for line in lines.strip().splitlines():
        marked = [(m[2] or m[0], TAGS.index(m[1] or "")) for m in re.finditer(r"<(secret|account):([^>]*)>\S*|\S+", line)]
        marked = [(re.sub(r"^\S*?<\w+:", "", w), t) for w, t in marked]
        out.append([(w, t) for w, t in marked if w])
    return out


def train_tagger(lines: str = LABELLED, steps: int = 300, rate: float = 0.3, decay: float = 0.002) -> Tagger:
    """Fit weights by gradient ascent on the log likelihood, computed forwards and backwards."""
    rows = labelled_words(lines)
    features = {f: k for k, f in enumerate(sorted({f for row in rows for w, _ in row for f in shape_features(w)}))}
    k = len(TAGS)
    x = [np.array([[features[f] for f in shape_features(w)] for w, _ in row]) for row in rows]
    y = [np.array([t for _, t in row]) for row in rows]
    weights, moves = np.zeros((len(features), k)), np.zeros((k, k))
    for _ in range(steps):
        up, up_moves = -decay * weights, -decay * moves
        jump = np.exp(moves)
        for at, tags in zip(x, y):
            score = weights[at].sum(axis=1)
            local = np.exp(score - score.max(axis=1, keepdims=True))
            ahead, behind = np.ones((len(at) + 2, k)), np.ones((len(at) + 2, k))
            ahead[0] = ahead[-1] = np.eye(k)[0]
            behind[-1] = np.eye(k)[0]
            for i in range(len(at)):
                step = (ahead[i] @ jump) * local[i]
                ahead[i + 1] = step / step.sum()
            for i in range(len(at), 0, -1):
                step = jump @ (behind[i + 1] * (local[i] if i < len(at) else 1))
                behind[i] = step / step.sum()
            p = ahead[1:-1] * behind[1:-1]
            p /= p.sum(axis=1, keepdims=True)
            gain = np.eye(k)[tags] - p
            np.add.at(up, at.ravel(), np.repeat(gain, at.shape[1], axis=0) / len(rows))
            path = np.concatenate([[0], tags, [0]])
            for i in range(len(at) + 1):
                pair = ahead[i][:, None] * jump * ((local[i] if i < len(at) else 1) * behind[i + 1])[None]
                up_moves -= pair / pair.sum() / len(rows)
                up_moves[path[i], path[i + 1]] += 1 / len(rows)
        weights, moves = weights + rate * up, moves + rate * up_moves
    return Tagger(features, weights, moves)


LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
DIGIT_RUNS = re.compile("[0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """A local part, @ and a host with a dot; found from each @, so that long words cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at)):
            yield start, host.end()
            free = host.end()
        at = text.find("@", max(at + 1, free))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers up to 255; longer dotted chains are read in fours."""
    for chain in DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            parts = list(DIGIT_RUNS.finditer(text, chain.start(), chain.end()))
            for k in range(0, len(parts) - 3, 4):
                if all(len(p[0].lstrip("0")) <= 3 and int(p[0].lstrip("0") or 0) <= 255 for p in parts[k : k + 4]):
                    yield parts[k].start(), parts[k + 3].end()


def cards(text: str) -> Iterator[tuple[int, int]]:
    """13 to 19 digits, single spaces or hyphens between them, whose check digit is right."""
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37:
            digits = [int(c) for c in m[0] if c not in " -"]
            check = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if 13 <= len(digits) <= 19 and check % 10 == 0:
                yield m.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    """An international number of 9 to 15 digits."""
    for m in PHONE.finditer(text):
        if 9 <= len(DIGIT.findall(m[0])) <= 15:
            yield m.span()


PATTERNS = {"email": emails, "ip": addresses, "card": cards, "phone": phones}


def _tagged_words(texts: pa.Array, tagger: Tagger) -> dict[int, list[tuple[int, str]]]:
    """For each text with entities: (number of the word, tag)."""
    distinct, word, at = words(texts)
    scores = tagger.all_scores(distinct.to_pylist())
    unsure = np.flatnonzero((scores[:, 0] - scores[:, 1:].max(axis=1) < tagger.margin())[word])
    if not len(unsure):
        return {}
    row = rows_of(at)[unsure]
    first = np.flatnonzero(np.concatenate([[True], (np.diff(unsure) > 1) | (np.diff(row) > 0)]))
    lengths = np.diff(np.concatenate([first, [len(unsure)]]))
    found: dict[int, list[tuple[int, str]]] = {}
    order = np.argsort(lengths, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(np.cumsum(lengths[order]) // 500_000)) + 1):
        longest = int(lengths[part].max())
        padded = np.zeros((len(part), longest, len(TAGS)))
        inside = np.arange(longest)[None] < lengths[part][:, None]
        place = (first[part][:, None] + np.arange(longest)[None])[inside]
        padded[inside] = scores[word[unsure[place]]]
        tags = tagger.decode(padded, lengths[part])[inside]
        for p, tag in zip(place[tags > 0].tolist(), tags[tags > 0].tolist()):
            found.setdefault(int(row[p]), []).append((int(unsure[p] - at[row[p]]), TAGS[tag]))
    return found


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", labelled: str = LABELLED) -> DataFrame:
    """(id, n_email, n_ip, n_card, n_phone, base_sha256, spans) of every document.

    ``spans``: kind:start:end, comma-joined, in code points with the end exclusive; the
    patterns' kinds first, then the tagger's, each by start.  A tagged word that touches
    a pattern's span is dropped.  ``base_sha256`` is the digest of the patterns' part.  A
    null text counts as empty.
    """
    schema = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    names = [id_column, *(x.split()[0] for x in schema.split(", "))]
    tagger = train_tagger(labelled)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                tagged, out = _tagged_words(texts, tagger), []
                for k, text in enumerate(texts.to_pylist()):
                    base = {kind: list(find(text)) for kind, find in PATTERNS.items()} if "@" in text or DIGIT.search(text) else dict.fromkeys(PATTERNS, ())
                    spans = [f"{kind}:{a}:{b}" for kind, found in base.items() for a, b in found]
                    digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
                    if k in tagged:
                        place = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
                        taken = [s for found in base.values() for s in found]
                        more = [(TAGS.index(tag), *_trimmed(text, *place[n]), tag) for n, tag in tagged[k]]
                        spans += [f"{tag}:{a}:{b}" for _, a, b, tag in sorted(more) if a < b and all(b <= x or y <= a for x, y in taken)]
                    out.append((*(len(base[kind]) for kind in PATTERNS), digest, ",".join(spans)))
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, zip(*out), [pa.int64()] * 4 + [pa.string()] * 2)], names)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, docs[text_column].alias("text")).mapInArrow(run, f"`{id_column}` {kind}, {schema}")


def _trimmed(text: str, a: int, b: int) -> tuple[int, int]:
    """The span without signs at its ends."""
    while a < b and not text[a].isalnum():
        a += 1
    while a < b and not text[b - 1].isalnum():
        b -= 1
    return a, b


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(read_table(spark, sf_dir, "documents"))
