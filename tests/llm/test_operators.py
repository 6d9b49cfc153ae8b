"""Corpus operators on small made-up documents, against plain computations of the same thing."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import exact_duplicates, licences, line_runs, mixing, near_duplicates, packing, personal_data, preference_quality, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, kept string, words int"


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "x", 7) for k, t in texts], DOCS)


def numbered(letter, n):
    return " ".join(f"{letter}{k}" for k in range(n))


@pytest.fixture(scope="module")
def odd_docs():
    plain = numbered("w", 60)
    return [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, plain), (5, plain), (6, plain + " é"), (None, plain), (7, "long " * 30_000), (8, "İ ΑΣ 한국어 don't <|endoftext|> x\x1cy")]


@pytest.mark.parametrize("small_group, block", [(64, 256), (4, 5)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, small_group, block):
    monkeypatch.setattr(near_duplicates, "SMALL_GROUP", small_group)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    draw = random.Random(5)
    rows = [(1, None), (2, ""), (3, "a"), (4, "A"), (4, "other words")]
    for _ in range(30):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 5, 6, 8, 12, 20, 60, 150]))]
        for _ in range(draw.choice([1, 2, 5, 20])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(400)}"
            rows.append((10 + 3 * len(rows), " ".join(copy)))

    def shingles(text):
        words = WORD.findall((text or "").lower())
        return frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()

    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[k][0] for k, h in enumerate(group) if h == g) for g in group}
    want = Counter((i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group))
    got = near_duplicates.near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want


def test_connected_near_copies_are_not_expanded_into_pairs(spark, monkeypatch):
    compared, links = [], near_duplicates._links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    texts = [(i, numbered("t", 200) + f" end{i}") for i in range(50)]
    found = near_duplicates.near_duplicates(spark, table(spark, texts))
    assert {r.component_id for r in found.collect()} == {0}
    assert sum(compared) < 4 * len(texts)


def test_common_keys_that_sets_can_spare_are_left_out(spark):
    common = [(key, s, 9, 2) for s in range(40) for key in (1, 2)]
    own = [(100 + s, s, 9, 2) for s in range(40)]
    pair = [(50, 3, 9, 2), (50, 4, 9, 2)]
    few = [(1, 99, 3, 0)]
    keys = spark.createDataFrame(common + own + pair + few, "key long, s long, n int, spare int")
    assert sorted((r.key, r.s) for r in near_duplicates._rarer_keys(keys).collect()) == [(1, 99), (50, 3), (50, 4)]


def test_one_of_each_group_stays(spark):
    text = numbered("t", 200)
    docs = table(spark, [(3, text), (1, text + " more"), (2, numbered("u", 50)), (4, None), (5, "")])
    kept = near_duplicates.keep_one_of_each(spark, docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 5]


def test_line_runs(spark):
    a, b, c = numbered("a", 30), numbered("b", 25), numbered("c", 60)
    texts = [(1, f"x\n{a}\n\n{b}\nend"), (2, f"y\n{a}\n{b}\nfin"), (3, f"{a}\nbetween\n{b}"), (4, None), (5, ""), (6, c), (6, c), (7, c + "\nmore"), (8, f"{b}\n{a}"), (9, "\n".join(["w"] * 120))]
    cut = line_runs.drop_repeated_runs(spark, table(spark, texts), count_column="gone")
    got = {r.doc_id: (r.text, r.gone) for r in cut.collect()}
    want = {k: (t, 0) for k, t in texts} | {2: ("y\nfin", 2), 7: ("more", 1), 9: ("\n".join(["w"] * 50), 70)}
    assert got == want and cut.count() == len(texts)


def test_repeated_passages_match_brute_force(spark):
    draw = random.Random(6)
    shared = [[f"s{draw.randrange(30)}" for _ in range(n)] for n in (49, 50, 51, 70, 130)]
    texts = []
    for k in range(60):
        parts = [[f"w{draw.randrange(9000)}" for _ in range(draw.randrange(40))] + draw.choice(shared)[draw.randrange(3) :] for _ in range(draw.randrange(4))]
        texts.append((k, "".join(w + draw.choice("  \n") for w in sum(parts, [])) + "end"))
    texts.append((60, " ".join(["a", "b", "c"] * 70)))
    first, want = {}, {}
    for k, text in texts:
        words, gone = text.split(), set()
        for i in range(len(words) - 49):
            doc, at = first.setdefault(tuple(words[i : i + 50]), (k, i))
            if doc < k or i >= at + 50:
                gone |= set(range(i, i + 50))
        want[k] = [w for i, w in enumerate(words) if i not in gone]
    got = {r.doc_id: r.text for r in line_runs.drop_repeated_runs(spark, table(spark, texts)).collect()}
    assert {k: t.split() for k, t in got.items()} == want and sum(got[k] != t for k, t in texts) > 20


def test_quality_counts(spark, odd_docs):
    junk = "\n".join(["buy this now or never"] * 40)
    draw = random.Random(3)
    prose = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(400))
    docs = [d for d in odd_docs if d[0]] + [(9, junk), (10, prose + "\n a # b\n a # b")]
    for r in quality_rules.judge_quality(table(spark, docs)).collect():
        text = dict(docs)[r.doc_id] or ""
        words = WORD.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.kept and r.base_failed)
    kept = quality_rules.keep_good(table(spark, docs))
    assert kept.columns == DOCS.replace(",", "").split()[::2] and {r.doc_id for r in kept.collect()} == {5, 6, 10}


def test_repeats_end_with_the_text():
    texts = ["a b c d a b", "c x y"]  # the end of the first and the start of the second read like its start
    assert quality_rules.measure(pa.array(texts), quality_rules.Bands())["n_repeat_words"].tolist() == [0, 0]


def test_last_chunk_is_judged():
    draw = random.Random(7)
    junk = base64.b64encode(draw.randbytes(9000)).decode()  # random data, made up for the test
    texts = ["a" * 4096 + junk[:3000], junk[:4096], junk[:4095]]
    assert quality_rules.measure(pa.array(texts), quality_rules.Bands(chunk=(0.0, 0.5)))["odd_chunks"].tolist() == [0.5, 1, 0]


def test_compression_limits_tell_prose_from_junk(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    found = quality_rules.judge_quality(docs).where("not base_failed").join(labels, "doc_id").join(docs.select("doc_id", F.octet_length("text").alias("size")), "doc_id").toPandas()
    good = found["quality"] == 1
    assert found[good]["kept"].mean() > 0.98 and not found[~good & (found["size"] >= 2048)]["kept"].any()
    draw = random.Random(4)
    for size in (2500, 5000, 7000, 10_000, 40_000, 100_000):  # random data, made up for the test
        data = draw.randbytes(size)
        for code in (data.hex(), base64.b64encode(data).decode()):
            text = " ".join(code[k : k + 16] for k in range(0, size, 16))
            assert not quality_rules.measure(pa.array([text]), quality_rules.Bands())["kept"][0]


def test_packing_round_trip(spark, odd_docs):
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    rows = packing.pack_documents(table(spark, [d for d in odd_docs if d[0] != 5]), packing.read_tokenizer()).collect()
    for key, text in (d for d in odd_docs if d[0] != 5):
        pieces = sorted((r for r in rows if r.doc_id == key), key=lambda r: r.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert [x for r in pieces for x in np.frombuffer(r.tokens, "<u4").tolist()] == ids
        assert all(r.length & (r.length - 1) == 0 and r.length <= 2048 and r.doc_tokens == len(ids) for r in pieces)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_mixing_meets_targets(spark):
    draw = random.Random(1)
    texts = [(k, " ".join(f"{'ab'[k % 4 == 0]}{draw.randrange(50)}" for _ in range(40))) for k in range(400)]
    labelled = spark.createDataFrame([(t, "b" if k % 4 == 0 else "a") for k, t in texts[:100]] + [(None, None)], "text string, domain string")
    docs = table(spark, texts + [(1000, None), (1001, "")])
    rates = mixing.mixing_rates(spark, docs, labelled, {"a": 0.5, "b": 0.5}).toPandas()
    b = rates["doc_id"] % 4 == 0
    weight = rates["words"] * rates["rate"]
    assert abs(weight[b].sum() / weight.sum() - 0.5) < 0.01 and rates["rate"].min() > 0.99
    mixed = mixing.mix_documents(spark, docs, labelled, {"a": 0.5, "b": 0.5})
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() == 402


def test_mixing_loses_no_document_of_the_largest_domain(spark):
    rows = [(k, 10, 1.0, 0.0) for k in range(100)] + [(k, 10, 0.1, 0.9) for k in range(100, 105)]
    rates = mixing.fit_rates(spark, spark.createDataFrame(rows, "doc long, words long, p0 double, p1 double"), [0.5, 0.5]).toPandas()
    first, second = ((rates["words"] * rates["rate"] * rates[p]).sum() for p in ("p0", "p1"))
    assert rates["rate"].min() >= 1 and abs(first / second - 1) < 1e-3


def test_exact_duplicates_compare_bytes(spark, tmp_path):
    texts = [(1, "ab"), (2, "cd"), (3, "ab"), (3, "ab"), (4, None), (5, ""), (6, "xyz"), (7, "Ab")]
    table(spark, texts).write.parquet(str(tmp_path / "docs"))
    for digest in (exact_duplicates.sha256, F.length):  # the second takes all texts of one length for equal
        got = exact_duplicates.exact_duplicates(spark, str(tmp_path / "docs"), digest=digest).collect()
        assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == Counter(
            [(1, 3, 3, False), (2, 2, 1, True), (3, 3, 3, False), (3, 3, 3, True), (4, 5, 2, False), (5, 5, 2, True), (6, 6, 1, True), (7, 7, 1, True)])
        assert {r.text_sha256 for r in got if r.doc_id == 6} == {hashlib.sha256(b"xyz").hexdigest()}


def test_digest_state_takes_in_new_files(spark, tmp_path):
    for k, texts in enumerate([[(1, "a"), (2, "b")], [(3, "a")]]):
        table(spark, texts).coalesce(1).write.mode("append").parquet(str(tmp_path / "docs"))
        groups = exact_duplicates.follow_digests(spark, str(tmp_path / "docs"), str(tmp_path / "state")).collect()
        assert sorted((r.last.id, r.copies) for r in groups) == [[(1, 1), (2, 1)], [(2, 1), (3, 2)]][k]


def test_url_rules_and_learned_verdicts(spark):
    urls = ["a://X.ORG/a?b", "http://a.com/de/1#x", None, "nourl", "x://y.example.org/en/12://z", "h://example.org", "h://notexample.org/es/"]
    urls += [f"http://site{k}.org/news/{k}" for k in range(40)] + [f"http://spam{k}.com/de/win-{k}" for k in range(40)]
    urls += ["http://site7.net/news/7", "http://spam3.net/win-3"]
    got = {r.url: r for r in url_filter.judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).join(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), "page_id").collect()}
    assert [(got[u].host, got[u].path, got[u].rule) for u in urls[:7]] == [
        ("x.org", "/a", "org/"), ("a.com", "/de/1", "com/de/"), ("", "", None), ("", "", None),
        ("y.example.org", "/en/12://z", "example.org/en/1"), ("example.org", "", None), ("notexample.org", "/es/", "org/")]
    assert (got[urls[-2]].verdict, got[urls[-1]].verdict) == ("allow", "block") and len(got) == len(urls)


def test_learned_verdicts_tell_digits_apart(spark):
    urls = [f"http://example.org/en/{k}{n}" for k in (1, 2) for n in range(10, 50)] + ["http://example.net/en/177", "http://example.net/en/277"]
    found = url_filter.judge_urls(spark, spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    assert [r.verdict for r in found.orderBy("page_id").collect()[-2:]] == ["block", "allow"]


def test_licences(spark):
    texts = [(1, "CC-BY x All rights, reserved. cc by"), (2, None), (3, "General Public License"), (4, "é Licensed under the APACHE License, Version 2.0."),
             (5, "licensed under the new apache license"), (6, "Released under the MIT License"), (7, "acc by"), (8, "under the simplified bsd license")]
    got = {r.doc_id: tuple(r)[1:] for r in licences.scan_licences(table(spark, texts)).collect()}
    assert got == {
        1: (8, 3, 0, 6, "cc-by,reserved", "cc-by,reserved", 0.5), 2: (0, 0, None, None, "", "", 0.0), 3: (3, 1, 0, 0, "gpl", "gpl", 0.5),
        4: (9, 0, None, None, "", "apache-2.0", 1.0), 5: (6, 0, None, None, "", "", 0.0), 6: (5, 0, None, None, "", "mit", 1.0), 7: (2, 0, None, None, "", "", 0.0),
        8: (5, 0, None, None, "", "bsd", 1.0)}


def test_licence_texts_and_full_names(spark):
    mit = """Copyright (c) 2020 A. Holder
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal
        in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution."""
    commons = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    gpl = "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"
    texts = [mit, bsd, commons.format("NonCommercial"), commons.format("NonCommercial-ShareAlike"), gpl, mit.replace("free of charge", "for a fee")]
    got = licences.scan_licences(table(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.labels, r.score) for r in got] == [("mit", 1), ("bsd", 1), ("cc-by-nc", 1), ("cc-by-nc-sa", 1), ("gpl,gpl-notice", 1), ("", 0)]


def test_personal_data_patterns_match_plain_regexes():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def fits(kind, text):
        digits = [int(c) for c in text if c.isdigit()]
        if kind == "ip":
            return all(int(x) <= 255 for x in text.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    draw = random.Random(2)
    for _ in range(20_000):
        text = "".join(draw.choice(draw.choice(["@.", "0123456789", "a-b_+", ". -()", "+1.2", "@a.b"])) for _ in range(draw.randrange(5, 50)))
        for kind, find in personal_data.PATTERNS.items():
            assert list(find(text)) == [m.span() for m in re.finditer(plain[kind], text) if fits(kind, m[0])]


def test_personal_data_spans(spark):
    secret = "5be01c77aa92d4f36e8b"  # invented for the test
    texts = [(1, f'é mail me@x.org or token = "{secret}" now'), (2, None), (3, "nothing to see here")]
    got = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    start = texts[0][1].index(secret)
    assert got[1].spans == f"email:7:15,secret:{start}:{start + len(secret)}" and got[1].base_sha256 == hashlib.sha256(b"email:7:15").hexdigest()
    assert got[2].spans == got[3].spans == "" and got[2].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_plain_words_are_scored_like_any():
    tagger = personal_data.train_tagger(steps=20)
    words = ["and", "The", "THE!!", "of,", "I", "a", "x1", "élève", "McDonald", "extraordinarilylong", "12", '"q"']
    assert np.allclose(tagger.all_scores(words), [tagger.scores(w) for w in words])


def test_preferences_hold_out(spark, data_root):
    scores = preference_quality.document_scores(spark, os.path.join(data_root, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    held = scores.where("held_out").join(labels, "doc_id").toPandas()
    assert (held["predicted"] == held["quality"]).mean() > 0.93 and held["score"].between(0, 1).all()
    assert scores.count() == 10_000


def test_empty_tables(spark, tmp_path):
    none = table(spark, [])
    none.write.parquet(str(tmp_path / "none"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for found in (
        near_duplicates.near_duplicates(spark, none), line_runs.drop_repeated_runs(spark, none), quality_rules.judge_quality(none), licences.scan_licences(none),
        packing.pack_documents(none, packing.read_tokenizer()), personal_data.find_personal_data(none), preference_quality.score_quality(spark, none, labels),
        mixing.mixing_rates(spark, none, none.select("text", F.lit("a").alias("domain")), {"a": 1.0, "b": 1.0}),
        exact_duplicates.exact_duplicates(spark, str(tmp_path / "none")), url_filter.judge_urls(spark, spark.createDataFrame([], "page_id long, url string")),
    ):
        assert found.count() == 0


def test_odd_rows_do_not_stop_operators(spark, odd_docs):
    docs = table(spark, odd_docs)
    assert near_duplicates.near_duplicates(spark, docs).count() == len(odd_docs)
    assert line_runs.drop_repeated_runs(spark, docs).count() == len(odd_docs)
    assert licences.scan_licences(docs).count() == personal_data.find_personal_data(docs).count() == len(odd_docs)
    assert preference_quality.text_features(pa.array(["", "a\nb"])).shape == (2, preference_quality.N_FEATURES)


def test_words_with_end_punctuation_encode_as_in_their_text():
    definition = packing.read_tokenizer()
    texts = ["end end, END. end!? (end) end's, 12%", "x…. é, q́, ab<|endoftext|> <|endoftext|>, _a_ é; ß: ǆ)", "", "end, 12% ... ,", "don't' 'tis I'll- a,b c.,d ª. ×! 한국어."]
    encode, plain = packing.WordEncoder(definition), Tokenizer.from_str(definition)
    assert encode.cuts_endings
    for _ in range(2):
        ids, at = encode(pa.array(texts))
        found = [ids[a:b].tolist() for a, b in zip(at[:-1], at[1:])]
        assert found == [plain.encode(t, add_special_tokens=False).ids + [packing.END_OF_DOCUMENT] for t in texts]
