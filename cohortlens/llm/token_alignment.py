"""Align two tokenizers over a corpus, to carry what is known of one's tokens over to the other's.

Tokens of both are laid over a text's bytes.  Where tokens of both end together, the text is cut
and the two tokens are linked.  The ends are merged in lockstep: one vector of pointers
moves through all texts of a batch at once, and texts that are done leave it.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortlens.llm.arrays import per_row, rows_of, text_slices, utf8_bytes
from cohortlens.llm.graph import written
from cohortlens.sources.tables import read_table

#: Texts enter the merge in stretches of so many bytes, so that a long one does not hold up its batch.
STRETCH = 2048
#: Pairs with at least one in so many of all links are sent to every task; there can be no more of them than this.
COMMON_PAIRS = 20_000
#: A worker remembers words and their ids up to this size.
REMEMBERED_BYTES = 24 << 20
#: Bytes of text that are aligned at a time.
SLICE_BYTES = 2 << 20
#: White space at a text's ends or beside a space.  Without it, every space starts a new token in both tokenizers,
#: so that words can be encoded apart; other texts are encoded whole.
OUTER_SPACE = r"^W|W$| W|W ".replace("W", r"[\s\x0B\x1C-\x1F\x{85}\pZ]")


def byte_characters() -> dict[str, int]:
    """The visible character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Vocabulary:
    """The bytes of each token id, one after the other."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids' bytes, and where each id ends in them."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.arange(size.sum()) + np.repeat(self.start[ids] - (ends - size), size)], ends


class ByteLevel:
    """A byte-level tokenizer; each text is read with a space before it."""

    def __init__(self, definition: bytes):
        self.tokenizer = Tokenizer.from_str(definition.decode())
        self.tokenizer.encode_special_tokens = True
        byte_of = byte_characters()
        known = self.tokenizer.get_vocab()
        tokens = [b""] * (max(known.values()) + 1)
        for token, k in known.items():
            tokens[k] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        self.vocabulary = Vocabulary(tokens)

    def encode(self, texts: list[str]) -> list[list[int]]:
        spaced = [" " + t for t in texts]
        parts = (spaced[k : k + 5000] for k in range(0, len(spaced), 5000))  # what an encoding holds besides its ids is large
        return [x.ids for part in parts for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]


class Pieces:
    """A sentence-piece model, which puts a space before each text itself."""

    def __init__(self, definition: bytes):
        self.model = SentencePieceProcessor(model_proto=definition)
        piece = self.model.id_to_piece
        self.vocabulary = Vocabulary([
            bytes([int(piece(k)[3:5], 16)]) if self.model.is_byte(k) else piece(k).replace("▁", " ").encode() for k in range(self.model.get_piece_size())])

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Remembered:
    """Token ids of words, of which each distinct one is encoded and compared with its tokens' bytes once."""

    def __init__(self, side: ByteLevel | Pieces):
        self.side = side
        self.forget()

    def forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.starts, self.exact = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, bool)

    def _learn(self, new: pa.Array) -> None:
        words = new.to_pylist()
        encoded = self.side.encode(words)
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, count.sum())
        data, ends = self.side.vocabulary.spell(ids)
        data, at = data.tobytes(), np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(count)])].tolist()
        exact = [data[a:b] == b" " + word.encode() for word, a, b in zip(words, at, at[1:])]
        self.known = pa.concat_arrays([self.known, new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(count)])
        self.ids, self.exact = np.concatenate([self.ids, ids]), np.concatenate([self.exact, np.array(exact, bool)])

    def __call__(self, distinct: pa.Array, index: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of ``distinct[index]``, one after the other, how many each has, and whether they spell it."""
        if self.known.nbytes + self.ids.nbytes > REMEMBERED_BYTES:
            self.forget()
        place = pc.index_in(distinct, self.known)
        if place.null_count:
            self._learn(distinct.filter(pc.is_null(place)))
            place = pc.index_in(distinct, self.known)
        place = place.to_numpy()[index]
        first, n = self.starts[place], self.starts[place + 1] - self.starts[place]
        before = np.cumsum(n) - n
        return self.ids[np.arange(n.sum()) + np.repeat(first - before, n)], n, self.exact[place]


@lru_cache(maxsize=4)
def _loaded(kind: type, definition: bytes) -> Remembered:
    """Kept for later tasks of the same worker."""
    return Remembered(kind(definition))


def common_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of values that both rising arrays hold, as pairs (place in a, place in b) in rising order.

    Both are cut at every ``STRETCH`` into lanes.  A step compares each lane's next two ends:
    equal ones are a link and a cut, else the smaller one's pointer moves on.  A lane leaves
    once either side has no more.
    """
    if not len(ends_a) or not len(ends_b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    limits = np.arange(0, max(ends_a[-1], ends_b[-1]) + STRETCH, STRETCH)
    edge_a, edge_b = np.searchsorted(ends_a, limits, "right"), np.searchsorted(ends_b, limits, "right")
    # rows: pointer into a, pointer into b, end of the lane in a, end of the lane in b
    state = np.stack([edge_a[:-1], edge_b[:-1], edge_a[1:], edge_b[1:]])
    links = []
    while True:
        live = (state[0] < state[2]) & (state[1] < state[3])
        if not live.all():
            state = state[:, live]
        if not state.shape[1]:
            break
        a, b = ends_a[state[0]], ends_b[state[1]]
        links.append(state[:2, a == b])
        state[0] += a <= b
        state[1] += b <= a
    found = np.concatenate(links, axis=1)
    return tuple(found[:, np.argsort(found[0])])


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, ends: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """All groups as text, ``a1,a2|b1;a3|b2,b3``, and where each text's part ends (with a semicolon too many).

    ``last_a`` and ``last_b`` are the places of each group's last tokens, ``ends`` the number of groups up to each text's end.
    """
    group_a, group_b = (np.repeat(np.arange(len(last)), np.diff(last, prepend=-1)) for last in (last_a, last_b))
    token, sign = np.empty(len(ids_a) + len(ids_b), np.int64), np.zeros(len(ids_a) + len(ids_b), np.int64)
    before_b = np.concatenate([[0], last_b + 1])
    token[np.arange(len(ids_a)) + before_b[group_a]] = ids_a
    token[np.arange(len(ids_b)) + last_a[group_b] + 1] = ids_b
    sign[last_a + before_b[:-1]] = 1
    sign[last_b + last_a + 1] = 2
    most = int(token.max()) + 1 if len(token) else 0
    words = pa.array([f"{k}{mark}" for mark in ",|;" for k in range(most)], pa.large_string()).take(pa.array(token + sign * most))
    data, offsets = utf8_bytes(words)
    return memoryview(data), offsets[np.concatenate([[0], last_a + last_b + 2])[ends]]


def align_texts(texts: pa.Array, words: pa.Array, sides: tuple[Remembered, Remembered]) -> tuple[list[np.ndarray], list[str], np.ndarray, np.ndarray]:
    """Numbers of a's tokens, b's tokens and groups per text, digests of the groups, all links, and where each text's begin.

    ``words`` lists each text's words, which are encoded apart.
    """
    coded, at = words.flatten().dictionary_encode(), words.offsets.to_numpy().astype(np.int64)
    distinct, index, at = coded.dictionary.cast(pa.large_string()), coded.indices.to_numpy(), at - at[0]
    good, encoded = pc.binary_length(texts).to_numpy() > 0, []
    for side in sides:
        ids, n, exact = side(distinct, index)
        encoded.append((ids, per_row(n, at)))
        good &= per_row(~exact, at) == 0
    (ids_a, n_a), (ids_b, n_b) = ((ids[np.repeat(good, count)], np.where(good, count, 0)) for ids, count in encoded)
    ends_a, ends_b = (np.cumsum(side.side.vocabulary.size[ids]) for side, ids in zip(sides, (ids_a, ids_b)))
    last_a, last_b = common_ends(ends_a, ends_b)
    edges = np.searchsorted(last_a, np.concatenate([[0], np.cumsum(n_a)]))
    text, cut = write_groups(ids_a, ids_b, last_a, last_b, edges)
    digests = [hashlib.sha256(text[a : b - 1]).hexdigest() if b > a else "" for a, b in zip(cut[:-1].tolist(), cut[1:].tolist())]
    return [n_a, n_b, np.diff(edges)], digests, np.stack([ids_a[last_a], ids_b[last_b]]).astype(np.int64), edges


def align_documents(docs: DataFrame, first: bytes, second: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, groups_sha256, pairs, times) of every document.

    ``first`` defines a byte-level tokenizer, ``second`` a sentence-piece model.  Both read
    the text with a space before it; names of special tokens in it are plain text.  Groups
    lie between the places where tokens of both end; ``groups_sha256`` is the digest of their
    ids.  Each group's last two tokens are a link: ``pairs`` has the distinct links as a
    number (see ``pair_ids``), ``times`` how often each occurs.  Texts that are null or
    empty, or that either tokenizer does not give back byte by byte, have no tokens; their
    digest is empty.  Texts of any length are read whole.  Rows that repeat an id count each.
    """
    shared = docs.sparkSession.sparkContext.broadcast((first, second))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        sides = _loaded(ByteLevel, shared.value[0]), _loaded(Pieces, shared.value[1])
        width = len(sides[1].side.vocabulary.size)
        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE_BYTES):
                texts = texts.cast(pa.large_string())
                glued = pc.match_substring_regex(texts, OUTER_SPACE)
                for mask, whole in ((pc.invert(glued), False), (glued, True)):
                    some = texts.filter(mask)
                    if len(some):
                        words = pa.LargeListArray.from_arrays(pa.array(np.arange(len(some) + 1)), some) if whole else pc.split_pattern(some, " ")
                        numbers, digests, links, edges = align_texts(some, words, sides)
                        row = rows_of(edges)
                        keys, times = np.unique(row * (1 << 42) + links[0] * width + links[1], return_counts=True)
                        at = pa.array(np.searchsorted(keys >> 42, np.arange(len(some) + 1)).astype(np.int32))
                        lists = [pa.ListArray.from_arrays(at, pa.array(x)) for x in (keys & ((1 << 42) - 1), times.astype(np.int32))]
                        yield pa.RecordBatch.from_arrays([rows.column(0).filter(mask), *map(pa.array, numbers), pa.array(digests, pa.string()), *lists], names)

    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "n_a", "n_b", "n_groups", "groups_sha256", "pairs", "times"]
    return docs.select(id_column, docs[text_column].alias("text")).mapInArrow(
        run, f"`{id_column}` {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, pairs array<bigint>, times array<int>")


def pair_ids(pair: Column, second: bytes) -> tuple[Column, Column]:
    """The ids of the first and the second tokenizer that a pair's number stands for."""
    width = SentencePieceProcessor(model_proto=second).get_piece_size()
    return F.floor(pair / width), pair % width


def link_counts(aligned: DataFrame, second: bytes) -> DataFrame:
    """(pair, count, best) over all aligned documents; ``best`` if no link of the second tokenizer's token is more frequent."""
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "times"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("times").alias("count"))
    counts = written(aligned.sparkSession, counts.withColumn("b", pair_ids(F.col("pair"), second)[1]), "link-counts")
    most = counts.groupBy("b").agg(F.max("count").alias("most"))  # as many rows as the vocabulary has tokens
    return counts.join(F.broadcast(most), "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def aligned_with_counts(spark: SparkSession, docs: DataFrame, first: bytes, second: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``align_documents`` with ``n_links``, ``n_best`` and ``count_sum``: how common its links are in the whole table.

    The few most common pairs, which occur in nearly all documents, are looked up where the
    documents are; only the others are shuffled.
    """
    aligned = written(spark, align_documents(docs, first, second, id_column, text_column).withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = written(spark, link_counts(aligned, second), "best-links")
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = F.broadcast(counts.where(F.col("count") * COMMON_PAIRS >= total))
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")]
    near = links.join(common, "pair").groupBy("row").agg(*sums)
    far = links.join(common, "pair", "left_anti").join(counts.where(F.col("count") * COMMON_PAIRS < total), "pair").groupBy("row").agg(*sums)
    both = near.union(far).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(both, "row", "left").drop("row").withColumn("n_links", F.col("n_groups")).fillna(0, ["n_best", "count_sum"])


def read_definitions(folder: str | None = None) -> tuple[bytes, bytes]:
    """A byte-level tokenizer and a sentence-piece model from a folder; by default from the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(Path(folder, name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document."""
    found = aligned_with_counts(spark, read_table(spark, sf_dir, "documents"), *read_definitions())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
