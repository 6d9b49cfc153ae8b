"""Token alignment against a plain computation of the same thing."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from cohortlens.llm import token_alignment

#: Made-up texts: names of special tokens, odd white space, characters outside the vocabularies, long words.
TEXTS = [
    None, "", "a", " lead", "x▁y", "<s> </s> <|endoftext|> x", "한국어 İ", "tab\tx\r\n", "  two  spaces  ", "🙂🙂 ok", "\x00\x01", "ﬁ ½",
    "a  b 　", "it's the don't 's", "long " * 5000 + "x", "x" * 9000, "end.\nOf the\n\nnew", "the old and the new old end", "the old and the new old end",
]


def spelt(side, text):
    ids, known = side.encode([text])[0], side.vocabulary
    return ids, [known.data[known.start[i] : known.start[i] + known.size[i]].tobytes() for i in ids]


def plain_links(sides, text):
    """(ids of a, ids of b) of each group, or nothing where a tokenizer loses bytes."""
    (ids_a, bytes_a), (ids_b, bytes_b) = (spelt(side, text) for side in sides)
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    end_a, end_b = ({e: i + 1 for i, e in enumerate(accumulate(map(len, x)))} for x in (bytes_a, bytes_b))
    cuts = [(0, 0)] + [(end_a[e], end_b[e]) for e in sorted(end_a.keys() & end_b.keys())]
    return [(ids_a[a:c], ids_b[b:d]) for (a, b), (c, d) in zip(cuts, cuts[1:])]


def test_alignment_matches_plain_computation(spark):
    definitions = token_alignment.read_definitions()
    sides = token_alignment.ByteLevel(definitions[0]), token_alignment.Pieces(definitions[1])
    docs = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(TEXTS)], "doc_id long, text string, row int, pairs string")
    got = {r.doc_id: r for r in token_alignment.aligned_with_counts(spark, docs, *definitions).collect()}
    groups = [plain_links(sides, t or "") for t in TEXTS]
    count = Counter((a[-1], b[-1]) for rows in groups for a, b in rows)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    for k, rows in enumerate(groups):
        links = [(a[-1], b[-1]) for a, b in rows]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in rows)
        want = (sum(len(a) for a, _ in rows), sum(len(b) for _, b in rows), len(rows), len(rows), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links))
        r = got[k]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum) == want, TEXTS[k]
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if rows else "")


def test_rare_pairs_are_counted_too(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "one two three"), (2, "two three four"), (2, "two three four")], "doc_id long, text string")
    definitions = token_alignment.read_definitions()
    run = lambda: sorted(map(tuple, token_alignment.aligned_with_counts(spark, docs, *definitions).collect()))
    want = run()
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", 2)
    assert run() == want and len(want) == 3


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_with_counts(spark, empty, *token_alignment.read_definitions()).count() == 0


@pytest.mark.parametrize("size", [0, 1, 40, 20_000])
def test_common_ends(size):
    draw = np.random.default_rng(size)
    a, b = (np.unique(draw.integers(1, 4 * size + 2, size)) for _ in range(2))
    i, j = token_alignment.common_ends(a, b)
    both = np.intersect1d(a, b)
    assert np.array_equal(a[i], both) and np.array_equal(b[j], both)


def test_byte_characters_cover_all_bytes():
    assert sorted(token_alignment.byte_characters().values()) == list(range(256)) and "TOKENIZER_DIR" in os.environ
