"""Find licence notices in texts by phrases and by templates.

A template is wording with marked regions: ``[...]`` may be left out, and ``{n}`` stands
for up to n words of any kind; ``|`` parts alternative wordings.  Each is
compiled to an automaton over words, which accepts a passage only if all of its other
words are there, in order and next to each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.arrays import per_row, text_slices, utf8_bytes
from cohortlens.sources.tables import read_table

#: Phrases whose words make a label wherever they stand together.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices as the licences suggest them.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license [version 2 0]",
    "bsd": "[released distributed] under the [{2}] bsd license",
    "cc-by-nc": "licensed under [a] [creative commons] cc by nc [{2}]",
    "cc-by-sa": "licensed under [a] [creative commons] cc by sa [{2}]",
    "gpl-notice": "[this {2} is] licensed under the gnu general public license [version {1}]",
    "mit": "[released distributed licensed] under the mit license",
    "mpl-2.0": "subject to the terms of the mozilla public license [v 2 0]",
}

#: Passages of the licences' own texts and their longer notices; ``|`` parts the wordings of one label.
TEXTS = {
    "agpl": "under the terms of the gnu affero general public license [version {1}] as published by | gnu affero general public license version 3 19 november 2007",
    "apache-2.0": "apache license version 2 0 january 2004 [{5}] terms and conditions for use reproduction and distribution",
    "boost": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met "
           "[{1}] redistributions of source code must retain the above copyright notice [{4}] this list of conditions and the following disclaimer "
           "[{1}] redistributions in binary form must reproduce the above copyright notice [{4}] this list of conditions and the following disclaimer in the documentation",
    "gpl-notice": "under the terms of [version {1} of] the gnu general public license [version {1}] as published by the free software foundation "
                  "| gnu general public license version {1} [{1}] june {1} copyright",
    "isc": "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted "
           "provided that the above copyright notice and this permission notice appear in all copies",
    "lgpl": "under the terms of the gnu lesser general public license [version {1}] as published by | under the terms of the gnu library general public license [version {1}] as published by "
            "| gnu lesser general public license version {2} [{1}] {1} {1} copyright",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software "
           "to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
           "and to permit persons to whom the software is furnished to do so subject to the following conditions "
           "the above copyright notice and this permission notice [{4}] shall be included in all copies or substantial portions of the software",
    "mpl-2.0": "mozilla public license version 2 0 1 definitions",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Creative Commons licences by their full names.
COMMONS = {
    "cc-by": "attribution", "cc-by-sa": "attribution share alike", "cc-by-nd": "attribution no derivatives", "cc-by-nc": "attribution non commercial",
    "cc-by-nc-sa": "attribution non commercial share alike", "cc-by-nc-nd": "attribution non commercial no derivatives",
}


def _commons(name: str) -> str:
    """Wordings of a licence's name, with parts such as "non commercial" written as one word or two."""
    joined = name.replace("non c", "nonc").replace("share a", "sharea").replace("no d", "nod")
    names = {name, joined, joined.replace("noderivatives", "noderivs")}
    version = "[1 0] [2 0] [2 5] [3 0] [4 0] [international] [unported] [generic] [united states] [public] license"
    return " | ".join(f"creative commons {x} {version}" for x in sorted(names))


for _label, _wording in [*TEXTS.items(), *((x, _commons(name)) for x, name in COMMONS.items())]:
    TEMPLATES[_label] = " | ".join(filter(None, [TEMPLATES.get(_label), _wording]))

IN_WORD = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 256)])
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Automaton:
    """States are places in the template; ``ahead`` lists what a state may skip to without a word."""

    def __init__(self, template: str):
        self.words: list[bytes | None] = []
        self.ahead: list[set[int]] = [set()]
        opened, self.needed = [], []
        for token in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
            here = len(self.words)
            if token == "[":
                opened.append(here)
            elif token == "]":
                self.ahead[opened.pop()].add(here)
            elif token[0] == "{":
                for _ in range(int(token[1:-1])):
                    self.words.append(None)
                    self.ahead.append(set())
                for k in range(here, len(self.words)):
                    self.ahead[k].add(len(self.words))
            else:
                self.words.append(token.encode())
                self.ahead.append(set())
                if not opened:
                    self.needed.append(token.encode())
        self.start = self._reach({0})

    def _reach(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for k in self.ahead[todo.pop()] - states:
                states.add(k)
                todo.append(k)
        return states

    def accepts(self, words: list[bytes]) -> bool:
        """Whether some run of these words follows the template from start to end."""
        states: set[int] = set()
        for word in words:
            states = self._reach({k + 1 for k in states | self.start if k < len(self.words) and self.words[k] in (None, word)})
            if len(self.words) in states:
                return True
        return False


def _phrase(phrase: str) -> re.Pattern[bytes]:
    words = [re.escape(w.encode()) for w in phrase.split()]
    return re.compile(rb"(?<![0-9a-z\x80-\xff])" + rb"[^0-9a-z\x80-\xff]+".join(words) + rb"(?![0-9a-z\x80-\xff])")


def scan_licences(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES
) -> DataFrame:
    """(id, n_words, n_base, first_word, last_word, base_labels, labels, score) of every document.

    Words are runs of digits, letters and non-ASCII characters; A-Z count as lower case.
    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word number at which one starts.  ``score``: 1 when a template
    accepts, 0.5 when only phrases are found, else 0.  A null text counts as empty.
    """
    schema = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"
    names = [id_column, *(x.split()[0] for x in schema.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [(_phrase(p), p.split()[0].encode(), label) for p, label in phrases.items()]
        automata = [(Automaton(t), label) for label, wordings in templates.items() for t in wordings.split("|")]
        for batch in batches:
            for rows, texts in text_slices(batch, "text"):
                data, starts = utf8_bytes(texts)
                data = np.frombuffer(data.tobytes().lower(), np.uint8)
                inside = IN_WORD[data]
                begins = inside.copy()
                begins[1:] &= ~inside[:-1]
                cut = starts[:-1][np.diff(starts) > 0]
                begins[cut] = inside[cut]
                out = []
                for a, b, n in zip(starts[:-1].tolist(), starts[1:].tolist(), per_row(begins, starts).tolist()):
                    text = data[a:b].tobytes()
                    found = [(m.start(), label) for p, first, label in patterns if first in text for m in p.finditer(text)]
                    base, labels = {x[1] for x in found}, set()
                    likely = [(x, label) for x, label in automata if all(w in text for w in x.needed)]
                    if likely:
                        words = WORD.findall(text)
                        labels = {label for x, label in likely if x.accepts(words)}
                    places = [int(np.count_nonzero(begins[a : a + at])) for at in (min(found)[0], max(found)[0])] if found else [None, None]
                    out.append((n, len(found), *places, ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if labels else 0.5 if base else 0.0))
                types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, zip(*out), types)], names)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, docs[text_column].alias("text")).mapInArrow(run, f"`{id_column}` {kind}, {schema}")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
