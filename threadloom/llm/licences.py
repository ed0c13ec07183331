"""Licence notices in texts, found by matching against a suffix automaton of known wordings."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame

#: Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Short phrases that count wherever their words stand together.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

#: Notices and opening passages of common licences, as their publishers word them.
WORDINGS = {
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    ],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "gpl-2.0": [
        "licensed under the GNU General Public License, version 2",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    ],
    "lgpl-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.",
    ],
    "lgpl-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "agpl-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nd-4.0": ["Licensed under CC BY-ND 4.0", "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "cc-by-nc-sa-4.0": ["Licensed under CC BY-NC-SA 4.0", "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "cc-by-nc-nd-4.0": ["Licensed under CC BY-NC-ND 4.0", "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "cc-by-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
}

#: What tells a licence from its siblings. A span must have, word by word, those of its label's that its wording has.
MARKS = {
    "apache-2.0": ["apache license version 2 0"],
    "gpl-3.0": ["gnu general public license", "version 3"],
    "gpl-2.0": ["gnu general public license", "version 2"],
    "lgpl-2.1": ["gnu lesser general public license", "version 2 1"],
    "lgpl-3.0": ["gnu lesser general public license", "version 3"],
    "agpl-3.0": ["gnu affero general public license", "version 3"],
    "mpl-2.0": ["mozilla public license v 2 0"],
    "cc-by-nc-4.0": ["cc by nc 4 0", "attribution noncommercial 4 0"],
    "cc-by-sa-4.0": ["cc by sa 4 0", "attribution sharealike 4 0"],
    "cc-by-nd-4.0": ["cc by nd 4 0", "attribution noderivatives 4 0"],
    "cc-by-nc-sa-4.0": ["cc by nc sa 4 0", "attribution noncommercial sharealike 4 0"],
    "cc-by-nc-nd-4.0": ["cc by nc nd 4 0", "attribution noncommercial noderivatives 4 0"],
    "cc-by-4.0": ["cc by 4 0", "attribution 4 0"],
}


def words_of(text: bytes) -> list[bytes]:
    return WORDS.findall(text.lower())


def _line(words: list[bytes]) -> bytes:
    return b" %b " % b" ".join(words)


class Automaton:
    """A generalised suffix automaton: its states stand for all runs of words in the wordings."""

    def __init__(self, phrases: Mapping[str, str], wordings: Mapping[str, list[str]], marks: Mapping[str, list[str]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.templates = [(label, words_of(w.encode())) for label, group in wordings.items() for w in group]
        #: by wording: the marks that it has
        self.marks = [[m for m in map(_line, map(words_of, map(str.encode, marks.get(label, [])))) if m in _line(words)] for label, words in self.templates]
        starts = [(label, words_of(p.encode())) for label, p in phrases.items()]
        ends: list[dict[int, int]] = []
        for number, (_, words) in enumerate([*self.templates, *starts]):
            state = 0
            for at, word in enumerate(words):
                state = self._extend(state, word)
                ends.extend({} for _ in range(len(self.next) - len(ends)))
                ends[state].setdefault(number, at + 1)
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, end in ends[state].items():
                ends[self.link[state]].setdefault(number, end)
        #: by state: where each wording has a run of it (the run's end)
        self.ends = [{n: end for n, end in found.items() if n < len(self.templates)} for found in ends]
        #: by state: the phrases that its runs can end in
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.next]
        whole = {self._walk(words): (label, len(words)) for label, words in starts}
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.phrases[state] = self.phrases[self.link[state]] + ([whole[state]] if state in whole else [])

    def _walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def _copy(self, state: int, length: int) -> int:
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` after the run that ends in state ``last``; returns the longer run's state."""
        there = self.next[last].get(word)
        if there is not None and self.length[there] == self.length[last] + 1:
            return there
        if there is None:
            self.next.append({})
            self.link.append(0)
            self.length.append(self.length[last] + 1)
            new = len(self.next) - 1
        else:
            new = -1
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            return new
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            split = old
        else:
            split = self._copy(old, self.length[state] + 1)
            self.link[old] = split
            while state >= 0 and self.next[state].get(word) == old:
                self.next[state][word] = split
                state = self.link[state]
        if new < 0:
            return split
        self.link[new] = split
        return new

    def scan(self, words: list[bytes], least: int) -> tuple[list[tuple[int, str]], list[tuple[int, int, int]]]:
        """Read a text once. Returns the places (first word) of phrases, and the maximal runs of at
        least ``least`` words shared with a wording, as (first word, end, state)."""
        state = length = 0
        places, runs = [], []
        follow, link, lengths, phrases = self.next, self.link, self.length, self.phrases
        for i, word in enumerate(words):
            to = follow[state].get(word)
            if to is None:
                if length >= least:
                    runs.append((i - length, i, state))
                while to is None and state:
                    state = link[state]
                    length = lengths[state]
                    to = follow[state].get(word)
                if to is None:
                    continue
            state, length = to, length + 1
            for label, n in phrases[state]:
                if n <= length:
                    places.append((i + 1 - n, label))
        if length >= least:
            runs.append((len(words) - length, len(words), state))
        return places, runs

    def cover(self, runs: list[tuple[int, int, int]], gap: int) -> list[tuple[int, float, int, int]]:
        """Chain runs that follow each other in a wording, at most ``gap`` words apart in the text.

        Returns every chain: its wording, the share of the wording's words in it, and its span."""
        ended: list[tuple[int, int, int, int, int]] = []
        chains: dict[int, tuple[int, int, int, int]] = {}  # by wording: text start, text end, wording end, words
        for start, end, state in runs:
            for number, reached in self.ends[state].items():
                begun, text_end, before, count = chains.get(number, (start, start, 0, 0))
                fresh = min(end - max(start, text_end), reached - max(before, reached - (end - start)))
                if start - text_end > gap or fresh <= 0 or reached <= before:
                    if count:
                        ended.append((number, *chains[number]))
                    begun, count, fresh = start, 0, end - start
                chains[number] = begun, end, reached, count + fresh
        ended.extend((number, *chain) for number, chain in chains.items())
        return [(number, min(1.0, count / len(self.templates[number][1])), begun, end) for number, begun, end, _, count in ended]


def apart(spans: list[tuple[float, int, int]]) -> list[tuple[float, int, int]]:
    """Of (share, start, end) that overlap, the one with the largest share, then the longest; by start."""
    kept: list[tuple[int, int, float]] = []
    for share, start, end in sorted(spans, key=lambda s: (-s[0], s[1] - s[2], s[1])):
        at = bisect_left(kept, (end,))  # those before it start earlier than this one ends
        if not at or kept[at - 1][1] <= start:
            kept.insert(at, (start, end, share))
    return [(share, start, end) for start, end, share in kept]


def scan_licences(docs: DataFrame, key: str, text: str, phrases: Mapping[str, str] = PHRASES, wordings: Mapping[str, list[str]] = WORDINGS, marks: Mapping[str, list[str]] = MARKS, least: int = 4, gap: int = 8, share: float = 0.8) -> DataFrame:
    """Find licence phrases and wordings in every text.

    Each text is streamed once through an automaton of the wordings, which gives the longest run
    of words that ends at each word and stands in a wording. Runs of ``least`` words or more are chained; a
    chain that covers ``share`` of a wording, with the ``marks`` that tell its licence from others, is a span with its label.

    Returns ``key``, ``n_words``, ``places`` (``word``, ``label``: every place of a phrase), ``spans``
    (``start``, ``end``, ``label``, ``share``: every span, but of those of one label that overlap only the best; words from 0, end exclusive) and ``score``,
    the largest share of any wording covered, 1 if a phrase was found. Null and empty texts have no
    words; repeated rows are scanned alike; other columns are ignored.
    """
    tool = Automaton(phrases, wordings, marks)

    def one(value: bytes | None) -> dict:
        words = words_of(value or b"")
        places, runs = tool.scan(words, least)
        chains = tool.cover(runs, gap)
        found: dict[str, list[tuple[float, int, int]]] = {}
        for number, covered, start, end in chains:
            if covered >= share and all(m in _line(words[start:end]) for m in tool.marks[number]):
                found.setdefault(tool.templates[number][0], []).append((covered, start, end))
        return {
            "n_words": len(words),
            "places": [{"word": w, "label": label} for w, label in places],
            "spans": [{"start": a, "end": b, "label": label, "share": s} for label, group in found.items() for s, a, b in apart(group)],
            "score": 1.0 if places else max((covered for _, covered, *_ in chains), default=0.0),
        }

    place = pa.struct([("word", pa.int64()), ("label", pa.string())])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("share", pa.float64())])
    result = pa.schema([("n_words", pa.int64()), ("places", pa.list_(place)), ("spans", pa.list_(span)), ("score", pa.float64())])

    def batches(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            found = pa.RecordBatch.from_pylist([one(t.as_py()) for t in batch.column(1)], schema=result)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["key", *result.names])

    rows = docs.select(docs[key].alias("key"), docs[text].cast("binary").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    fields = "n_words long, places array<struct<word:long,label:string>>, spans array<struct<start:long,end:long,label:string,share:double>>, score double"
    return rows.mapInArrow(batches, f"key {kind}, {fields}").withColumnRenamed("key", key)
