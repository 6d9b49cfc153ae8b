"""Cut tokenised documents into training sequences without padding or mixing documents.

A document of n tokens is cut into full windows and then into pieces whose lengths are
the powers of two in the binary form of the rest.  Each piece is a sequence of its
own; sequences of one length make up a bucket, from which batches are drawn.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.arrays import text_slices, words
from cohortlens.sources.tables import read_table

END_OF_DOCUMENT = 1
CACHED_WORDS = 1_500_000
#: Latin letters and digits, then ASCII punctuation.
ENDED_WORD = r"^(?P<word>[0-9A-Za-zÀ-ÖØ-öø-ɏ]+)(?P<end>[!-/:-@\[-`{-~]+)$"


class WordEncoder:
    """Token ids of texts, for tokenizers that treat white space as a mere separator.

    Each distinct word is encoded once and remembered, up to ``CACHED_WORDS`` of them.
    Where the tokenizer cuts punctuation off the end of a word, the word takes the ids of
    its two parts, so that "end", "end," and "end." cost one encoding.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        cut = self.tokenizer.pre_tokenizer
        self.cuts_endings = cut is not None and all(len(cut.pre_tokenize_str(x + end)) == 2 for x in "aé1" for end in punctuation)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _remember(self, new: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.known = pa.concat_arrays([self.known, new])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths, dtype=np.int64)])
        self.ids = np.concatenate([self.ids, ids])

    def _look_up(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the remembered words at these places, one after the other, and how many each has."""
        first, n = self.starts[place], self.starts[place + 1] - self.starts[place]
        before = np.cumsum(n) - n
        return self.ids[np.arange(n.sum()) + np.repeat(first - before, n)], n

    def _learn(self, new: pa.Array) -> None:
        cut = pc.extract_regex(new, ENDED_WORD) if self.cuts_endings else pa.nulls(len(new), pa.struct([("word", pa.string()), ("end", pa.string())]))
        parts, composed = cut.drop_null().flatten(), new.filter(pc.is_valid(cut))
        whole = pc.unique(pa.concat_arrays([new.filter(pc.is_null(cut)), *parts]))
        whole = whole.filter(pc.is_null(pc.index_in(whole, self.known)))
        found = [x.ids for x in self.tokenizer.encode_batch_fast(whole.to_pylist(), add_special_tokens=False)]
        self._remember(whole, np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found)))
        if len(composed):
            ids, n = self._look_up(np.stack([pc.index_in(part, self.known).to_numpy() for part in parts], axis=1).ravel())
            self._remember(composed, ids, n.reshape(-1, 2).sum(axis=1))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, each text's followed by the end-of-document id, and where each text starts."""
        distinct, index, at = words(texts)
        distinct = distinct.cast(pa.string())
        if len(self.known) > CACHED_WORDS:
            self._forget()
        place = pc.index_in(distinct, self.known)
        if place.null_count:
            self._learn(distinct.filter(pc.is_null(place)))
            place = pc.index_in(distinct, self.known)
        ids, n = self._look_up(place.to_numpy()[index])
        before = np.concatenate([[0], np.cumsum(n)])
        ends = before[at[1:]] + np.arange(1, len(texts) + 1)
        out = np.full(len(ids) + len(texts), END_OF_DOCUMENT, np.uint32)
        own = np.ones(len(out), bool)
        own[ends - 1] = False
        out[own] = ids
        return out, np.concatenate([[0], ends])


#: Kept for later tasks of the same worker.
_encoders: dict[str, WordEncoder] = {}


def binary_lengths(n: int, longest: int) -> list[int]:
    """The lengths that ``n`` tokens are cut into, in order; ``longest`` is a power of two."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text", longest: int = 2048) -> DataFrame:
    """One row per sequence: the id of its document, ``start`` in it, ``length``, ``doc_tokens``, ``tokens``, ``sequence_id``.

    ``tokens`` holds little-endian unsigned 32-bit ids.  A null or empty text gives one
    sequence, the end-of-document id alone.  Rows that repeat an id are packed each.
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if shared.value not in _encoders:
            _encoders[shared.value] = WordEncoder(shared.value)
        encode = _encoders[shared.value]
        cuts = [binary_lengths(n, longest) for n in range(longest)]
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                ids, at = encode(texts)
                n = np.diff(at)
                lengths = [[longest] * (k // longest) + cuts[k % longest] for k in n.tolist()]
                row = np.repeat(np.arange(len(n)), [len(x) for x in lengths])
                length = np.fromiter(chain.from_iterable(lengths), np.int64, len(row))
                ends = np.cumsum(length)
                tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((4 * np.concatenate([[0], ends])).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(row)), *map(pa.array, (ends - length - at[row], length, n[row])), tokens],
                    [id_column, "start", "length", "doc_tokens", "tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    pieces = docs.select(id_column, docs[text_column].alias("text")).mapInArrow(
        run, f"`{id_column}` {kind}, start bigint, length bigint, doc_tokens bigint, tokens binary")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store sequences with one folder per length, so that a batch reads equal lengths only."""
    sequences.write.partitionBy("length").parquet(path)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer's definition; by default the word-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies, with a checksum of its token ids."""
    packed = pack_documents(read_table(spark, sf_dir, "documents"), read_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
