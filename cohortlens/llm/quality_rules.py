"""Reject documents whose text is too short, too repetitive or odd to compress.

Plain text compresses within a band that depends on its length: boilerplate and
lists that repeat themselves fall below it, random strings and encoded data lie
above it.  Whole documents and fixed chunks are both held against their bands, so
that a long document with junk in most of its parts is rejected too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.arrays import mix, pieces, per_row, repeated, rows_of, text_slices, utf8_bytes, words
from cohortlens.sources.tables import read_table

SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, ratio double, odd_chunks double"
)


@dataclass(frozen=True)
class Bands:
    """Lowest and highest ratio of compressed to plain bytes.

    ``whole``: (from this many bytes, lowest, highest) for whole documents, in
    ascending order.  ``chunk``: the same limits for each chunk of ``chunk_bytes``;
    a document fails when more than ``odd_share`` of its chunks do.

    The limits come from English, French, German and Spanish documents labelled good:
    their lowest and highest ratio at each length, widened by one standard deviation.
    From 2048 bytes on, where random hex digits compress worse than any of them, the
    highest ratio lies halfway to those.  No labelled document had fewer than 256 bytes
    or more than 32768, so the limits there are wide.  Other scripts need their own.
    """

    whole: tuple[tuple[int, float, float], ...] = (
        (0, 0.0, 2.0),
        (256, 0.574, 0.753),
        (362, 0.514, 0.731),
        (512, 0.520, 0.704),
        (724, 0.486, 0.642),
        (1024, 0.477, 0.594),
        (1448, 0.466, 0.554),
        (2048, 0.456, 0.525),
        (2896, 0.444, 0.507),
        (4096, 0.431, 0.496),
        (5793, 0.419, 0.494),
        (8192, 0.419, 0.484),
        (11585, 0.408, 0.483),
        (16384, 0.395, 0.465),
        (32768, 0.350, 0.465),
        (65536, 0.300, 0.465),
    )
    chunk: tuple[float, float] = (0.439, 0.500)
    chunk_bytes: int = 4096
    odd_share: float = 0.5
    min_words: int = 50
    repeat_percent: int = 50


def _compression(texts: pa.Array, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Each text's ratio (1 when empty) and the share of its chunks, the last one flush with its end, outside their band."""
    data, starts = utf8_bytes(texts)
    view, packed, step = memoryview(np.ascontiguousarray(data)), zstandard.ZstdCompressor(level=3), bands.chunk_bytes
    ratio, odd = np.ones(len(texts)), np.zeros(len(texts))
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if b > a:
            ratio[i] = len(packed.compress(view[a:b])) / (b - a)
        if b - a >= step:
            chunks = sorted({*range(a, b - step + 1, step), b - step})
            shares = [len(packed.compress(view[k : k + step])) / step for k in chunks]
            odd[i] = np.mean([not bands.chunk[0] <= x <= bands.chunk[1] for x in shares])
    return ratio, odd


def measure(texts: pa.Array, bands: Bands) -> dict[str, np.ndarray]:
    """The columns of ``SCHEMA`` for an array of texts without nulls."""
    data, starts = utf8_bytes(texts)
    _, word, at = words(texts)
    n_words, row = np.diff(at), rows_of(at)
    letters = per_row(((data & 0xC0) != 0x80) & ~SPACES[data], starts)
    symbols = per_row(SYMBOLS[data], starts)

    lines, line, line_at = pieces(pc.split_pattern(texts, "\n"))
    blank = pc.equal(pc.ascii_trim_whitespace(lines), "").to_numpy(zero_copy_only=False)
    keys = (rows_of(line_at) * len(lines) + line)[~blank[line]]
    n_lines = np.bincount(keys // max(1, len(lines)), minlength=len(texts))
    n_kinds = np.bincount(np.unique(keys) // max(1, len(lines)), minlength=len(texts))

    # a word repeats when any of the three windows of three words that hold it occurs again in its text
    in_window = np.zeros(len(word), bool)
    if len(word) > 2:
        a = mix(word + 1 + (row.astype(np.uint64) << np.uint64(32)))
        b = mix(a[:-2] + word[1:-1].astype(np.uint64))
        twice = row[2:] == row[:-2]
        twice[twice] = repeated(mix(b + word[2:].astype(np.uint64))[twice])
        for k in range(3):
            in_window[k : len(word) - 2 + k] |= twice
    n_repeat = per_row(in_window, at)

    ratio, odd = _compression(texts, bands)
    froms, lowest, highest = (np.array(x) for x in zip(*bands.whole))
    size = np.searchsorted(froms, np.diff(starts), side="right") - 1
    failed = (n_words < bands.min_words) | (100 * n_repeat > bands.repeat_percent * n_words)
    kept = ~failed & (ratio >= lowest[size]) & (ratio <= highest[size]) & (odd <= bands.odd_share)
    return {
        "n_words": n_words, "word_chars": letters, "n_symbols": symbols, "n_dup_lines": n_lines - n_kinds,
        "n_repeat_words": n_repeat, "base_failed": failed, "kept": kept, "ratio": ratio, "odd_chunks": odd,
    }


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", bands: Bands = Bands()) -> DataFrame:
    """One row per document: its id, the counts, the compression ratios and whether it is kept.

    A null text counts as empty and is rejected like any text of fewer than
    ``min_words`` words.  Repeated rows are judged each, alike.  Other columns are
    not read.  An empty table gives an empty result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                found = measure(texts, bands)
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], [id_column, *found])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, docs[text_column].alias("text")).mapInArrow(run, f"`{id_column}` {kind}, {SCHEMA}")


def keep_good(docs: DataFrame, text_column: str = "text", bands: Bands = Bands()) -> DataFrame:
    """The documents that pass, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch, text_column):
                yield rows.filter(pa.array(measure(texts, bands)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, sf_dir, "documents"))
