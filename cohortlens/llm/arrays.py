"""Text batches as Arrow and numpy arrays, for work inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each.

    Yields the rows and their texts; a null text counts as empty.  A text longer
    than the limit comes alone, whole.
    """
    texts = pc.fill_null(batch.column(batch.schema.get_field_index(column)), "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield batch.slice(start, stop - start), texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (with a final end)."""
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    starts = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), starts - starts[0]
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def pieces(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """A split column as (distinct values, index of each non-empty value, where each row starts)."""
    starts = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    starts -= starts[0]
    empty = pc.index(coded.dictionary, "").as_py()
    if empty >= 0:
        there = index != empty
        starts = np.concatenate([[0], np.cumsum(there)])[starts]
        index = index[there]
    return coded.dictionary, index, starts


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words between ASCII white space (space, tab to carriage return); see ``pieces``."""
    return pieces(pc.ascii_split_whitespace(texts))


def per_row(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def rows_of(starts: np.ndarray) -> np.ndarray:
    """For each value, the row that it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles of ``size`` words as sorted 64-bit hashes, and where each row starts.

    A-Z count as lower case.  Fewer words than ``size`` make one shingle; a row
    without words has none.
    """
    distinct, index, at = words(pc.ascii_lower(texts))
    code = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct.to_pylist()), np.uint64, len(distinct))[index]
    weight = mix(np.arange(1, size + 1)) | np.uint64(1)
    row, n = rows_of(at), np.diff(at)
    whole = np.zeros(0, np.uint64)
    if len(code) >= size:
        count = len(code) - size + 1
        whole = sum(code[k : k + count] * weight[k] for k in range(size))
    inside = row[: len(whole)] == row[size - 1 :]
    short = np.flatnonzero((n > 0) & (n < size))
    brief = [int(n[r]) + int(np.sum(code[at[r] : at[r + 1]] * weight[: n[r]])) & (2**64 - 1) for r in short]
    hashes = mix(np.concatenate([whole[inside], np.array(brief, np.uint64)]))
    row = np.concatenate([row[: len(whole)][inside], short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=len(texts)))]).astype(np.int64)
