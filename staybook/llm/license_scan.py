"""Finds licence statements in texts by matching templates with markup.

A template is the wording of a licence in which regions may be left out
(`<<beginOptional>>...<<endOptional>>`) or stand for other words
(`<<var;name="holder";words="1-20">>`). Each one is compiled into an automaton
over words. A passage is accepted only if it has all other words of the template,
in their order and with nothing between them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staybook.llm.textmap import with_text_columns
from staybook.llm.wordscan import Words, alphabet, runs, scan

#: Letters and digits of ASCII and everything beyond ASCII; case of A-Z is ignored.
LETTERS = alphabet(bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]), lower=True)

#: Phrases that name a licence, and the label of each.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

_VERSION = '<<var;name="version";words="1-2">>'
#: Licence texts and usual notices, by the label they give.
TEMPLATES = {
    "mit-text": [
        """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="software";words="2-12">> (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice
        <<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial
        portions of the Software."""
    ],
    "isc-text": [
        """Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies."""
    ],
    "bsd-text": [
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
        the following conditions are met: <<beginOptional>>1.<<endOptional>> Redistributions of source code must retain
        the above copyright notice, this list of conditions and the following disclaimer.
        <<beginOptional>>2.<<endOptional>> Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with
        the distribution."""
    ],
    "apache-notice": [
        f"Licensed under the Apache License, Version {_VERSION}",
        """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        <<var;name="address";words="3-10">> Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS""",
    ],
    "gpl-notice": [
        f"""<<var;name="work";words="1-6">> licensed under the <<beginOptional>>terms of the <<endOptional>>GNU
        <<beginOptional>>Lesser <<endOptional>><<beginOptional>>Affero <<endOptional>>General Public License
        <<beginOptional>>, version {_VERSION}<<endOptional>>""",
        """you can redistribute it and/or modify it under the terms of the GNU <<beginOptional>>Lesser <<endOptional>>
        <<beginOptional>>Affero <<endOptional>>General Public License as published by the Free Software Foundation""",
    ],
    "mit-notice": [
        """<<beginOptional>>This <<var;name="work";words="1-6">> is <<endOptional>>
        <<var;name="verb";words="1-1">> under the <<beginOptional>>terms of the <<endOptional>>MIT License"""
    ],
    "cc-notice": [
        f"""licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>CC BY
        <<beginOptional>>-NC<<endOptional>><<beginOptional>>-SA<<endOptional>><<beginOptional>>-ND<<endOptional>>
        <<beginOptional>>{_VERSION}<<endOptional>>""",
        """licensed under <<beginOptional>>a <<endOptional>><<beginOptional>>the <<endOptional>>Creative Commons
        <<var;name="kind";words="1-8">> License""",
    ],
}


@dataclass(frozen=True)
class Edge:
    """Leads from one state to a later one: over the given words, or over `low` to `high` words of any kind."""

    source: int
    target: int
    words: np.ndarray | None = None
    low: int = 0
    high: int = 0


@dataclass(frozen=True)
class Automaton:
    """`edges` in the order of their sources, from state 0 to the `final` one; `lead` is a hash of two words that every match has."""

    label: str
    edges: list[Edge]
    final: int
    lead: int


def word_hashes(text: str) -> np.ndarray:
    return scan(pa.array([text]), LETTERS).hashes


def compile_template(label: str, markup: str) -> Automaton:
    """Turns a template into an automaton; it must have two words in a row that cannot be left out."""
    edges, opened, state, needed = [], [], 0, np.zeros(0, np.uint64)
    for part in re.split(r"(<<.*?>>)", markup, flags=re.S):
        if part == "<<beginOptional>>":
            opened.append(state)
        elif part == "<<endOptional>>":
            edges.append(Edge(opened.pop(), state))
        elif part.startswith("<<"):
            words = re.fullmatch(r'<<var;.*words="(\d+)-(\d+)".*>>', part, re.S)
            if not words:
                raise ValueError(f"Unknown markup {part} in the template of {label}")
            edges.append(Edge(state, state + 1, None, int(words[1]), int(words[2])))
            state += 1
        elif len(words := word_hashes(part)):
            edges.append(Edge(state, state + 1, words))
            state += 1
            needed = needed if opened or len(words) <= len(needed) else words
    if opened or len(needed) < 2:
        raise ValueError(f"The template of {label} leaves a region open or needs no two words in a row")
    edges = sorted((e for e in edges if e.target > e.source), key=lambda e: e.source)
    return Automaton(label, edges, state, int(runs(needed[:2], 2)[0]))


def match_template(automaton: Automaton, hashes: np.ndarray) -> list[tuple[int, int]]:
    """Passages (first word, word after the last) that the automaton accepts, the longest from each first word.

    All places of the text go through the automaton together: a state holds, for
    each place it can be in, the earliest first word that leads there.
    """
    n = len(hashes)
    nowhere = n + 1
    reached = np.full((automaton.final + 1, n + 1), nowhere)
    reached[0] = np.arange(n + 1)
    for edge in automaton.edges:
        source, target = reached[edge.source], reached[edge.target]
        if edge.words is None:
            for k in range(edge.low, min(edge.high, n) + 1):
                np.minimum(target[k:], source[: n + 1 - k], out=target[k:])
        elif len(edge.words) <= n:
            size = len(edge.words)
            at = np.flatnonzero(hashes[: n + 1 - size] == edge.words[0])
            for k in range(1, size):
                at = at[hashes[at + k] == edge.words[k]]
            target[at + size] = np.minimum(target[at + size], source[at])
    ends = np.flatnonzero(reached[automaton.final] < nowhere)
    return list(dict(zip(reached[automaton.final][ends].tolist(), ends.tolist())).items())


def _phrase_places(words: Words, phrases: Mapping[str, str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Text, first word and label of every place where a phrase stands."""
    text, start, label = [], [], []
    for phrase, name in phrases.items():
        wanted = word_hashes(phrase)
        found = np.flatnonzero(runs(words.hashes, len(wanted)) == runs(wanted, len(wanted))[0])
        texts = np.searchsorted(words.first, found, "right") - 1
        whole = found + len(wanted) <= words.first[texts + 1]
        text.append(texts[whole])
        start.append((found - words.first[texts])[whole])
        label += [(name, len(wanted))] * int(whole.sum())
    return np.concatenate(text), np.concatenate(start), label


def find_licenses(texts: pa.Array, automata: Sequence[Automaton], phrases: Mapping[str, str]) -> list[pa.Array]:
    """Per text: its words, the places of phrases, the accepted passages, and the words that these cover."""
    words = scan(texts, LETTERS)
    named = [[] for _ in range(len(texts))]
    for text, start, (label, size) in zip(*_phrase_places(words, phrases)):
        named[text].append({"label": label, "start": int(start), "end": int(start) + size})
    accepted = [[] for _ in range(len(texts))]
    leads = runs(words.hashes, 2)
    for automaton in automata:
        for text in np.unique(np.searchsorted(words.first, np.flatnonzero(leads == np.uint64(automaton.lead)), "right") - 1):
            spans = match_template(automaton, words.hashes[words.first[text] : words.first[text + 1]])
            accepted[text] += [{"label": automaton.label, "start": start, "end": end} for start, end in spans]
    covered = [len({w for span in a + b for w in range(span["start"], span["end"])}) for a, b in zip(named, accepted)]
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return [pa.array(words.counts(), pa.int64()), pa.array(named, kind), pa.array(accepted, kind), pa.array(covered, pa.int64())]


def scan_licenses(
    documents: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Adds what the column `text` says about licences.

    `n_words` counts the words; `named` lists every place of a phrase and
    `accepted` every passage that a template accepts, each with its label, its
    first word and the word after its last; `n_covered` counts the words in any
    of them. A null text has no words. Columns of `documents` with these names
    are replaced.
    """
    automata = [compile_template(label, markup) for label, texts in templates.items() for markup in texts]
    span = "array<struct<label: string, start: int, end: int>>"
    found = lambda texts: find_licenses(texts, automata, phrases)
    return with_text_columns(documents, "text", found, f"n_words long, named {span}, accepted {span}, n_covered long")
