"""Licence notices in documents, found through a positional index of rare words.

Document frequencies of all words of the licence notices are counted over the
whole corpus. The index maps each of these words to its places in the notices. Of
every notice whose key phrase a document could hold, the document's rarest words
are looked up, so many that a copy of the notice with up to ``1 - LEAST_SHARE`` of
its words changed must still have some of them in place. Their postings are
intersected by relative position: only where enough of them agree on where the
notice starts is it compared word by word, and it counts once its key phrase
stands there, too. Nothing that a comparison at every place would find is missed.

Plain mentions of three licences ("MIT license" and the like) are always
reported, with or without a notice around them.

Words are runs of ASCII letters and digits and of non-ASCII characters, after
lower-casing A-Z. A null text counts as empty: no words, no labels, score 0.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import read_documents, whole_text

#: Phrases whose mention alone names a licence.
MENTIONS = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, notice text and the key phrase without which the notice doesn't count.
TEMPLATES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
     "and associated documentation files", "permission is hereby granted free of charge"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("gpl", "licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
     "GNU General Public License", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License", "lesser general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License", "affero general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
     "fee is hereby granted", "permission to use copy modify and or distribute this software"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial "
     "portions of the Software", "shall be included in all copies or substantial portions of the software"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
     "except in compliance with the license"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
     "following disclaimer", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
     "following disclaimer in the documentation and/or other materials provided with the distribution",
     "redistributions in binary form must reproduce the above copyright notice"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of this software",
     "authors be held liable for any damages arising from the use of this software"),
    ("epl", "This program and the accompanying materials are made available under the terms of the Eclipse Public License",
     "eclipse public license"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License",
     "mozilla public license"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd 4 0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related rights",
     "waived all copyright and related rights"),
    ("unlicense", "This is free and unencumbered software released into the public domain",
     "unencumbered software released into the public domain"),
]
#: Share of a template's words that must stand at their places.
LEAST_SHARE = 0.7

_WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A
                    else 0x20 for b in range(256))

RESULT = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels string, labels string, score double")


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_BYTES).split()


def word_frequencies(docs: DataFrame) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs; a few hundred numbers."""
    vocabulary = frozenset(w for _, text, _ in TEMPLATES for w in words_of(text))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for word in vocabulary.intersection(words_of(text)):
                    found[word] += 1
        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.binary()),
                                          "n": pa.array(list(found.values()), pa.int64())})

    rows = (docs.select(whole_text().alias("text")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    return {bytes(r.word): r.n for r in rows}


@dataclass
class Notice:
    """A template with its words from the rarest on, each with its places, and how many words may differ."""

    label: str
    words: list[bytes]
    phrase: list[bytes]
    places: dict[bytes, list[int]]
    spare: int

    def share_at(self, words: list[bytes], start: int) -> float:
        """The share of the notice's words that stand in place if it starts at ``start``; 0 without the key phrase."""
        here = words[max(0, start):max(0, start + len(self.words))]
        same = sum(map(eq, here, self.words[max(0, -start):]))
        if same < len(self.words) - self.spare:
            return 0.0
        size = len(self.phrase)
        return same / len(self.words) * any(here[k:k + size] == self.phrase for k in range(len(here) - size + 1))


class LicenseIndex:
    """The notices' words with their positions, and the phrases that are mentions."""

    def __init__(self, frequencies: dict[bytes, int]):
        self.notices = []
        for label, text, phrase in TEMPLATES:
            words = words_of(text)
            rarest = sorted(set(words), key=lambda w: (frequencies.get(w, 0), -len(w), w))
            places = {word: [at for at, w in enumerate(words) if w == word] for word in rarest}
            spare = len(words) - math.ceil(LEAST_SHARE * len(words))
            self.notices.append(Notice(label, words, words_of(phrase), places, spare))
        self.vocabulary = frozenset(w for notice in self.notices for w in notice.words)
        self.mentions = [(words_of(phrase), label) for phrase, label in MENTIONS.items()]

    def postings(self, words: list[bytes]) -> tuple[dict[bytes, list[tuple[int, int]]], dict[int, int]]:
        """The document's rarest words of each notice with their places there, and how many places must agree."""
        held = self.vocabulary.intersection(words)
        found: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        needed = {}
        for n, notice in enumerate(self.notices):
            if not held.issuperset(notice.phrase):
                continue
            spare = notice.spare - sum(len(at) for word, at in notice.places.items() if word not in held)
            if spare < 0:
                continue
            looked_up = 0
            for word, places in notice.places.items():
                if word in held and looked_up < spare + 2:
                    found[word] += [(n, at) for at in places]
                    looked_up += len(places)
            needed[n] = looked_up - spare
        return found, needed

    def notices_in(self, words: list[bytes]) -> Iterator[tuple[str, float]]:
        """Label and share of words in place of every notice that the words hold."""
        found, needed = self.postings(words)
        if not needed:
            return
        agree = Counter((n, i - at) for i, word in enumerate(words) if word in found for n, at in found[word])
        for (n, start), places in agree.items():
            if places >= needed[n] and (share := self.notices[n].share_at(words, start)):
                yield self.notices[n].label, share

    def scan(self, text: str) -> tuple:
        words = words_of(text)
        base: list[int] = []
        base_labels: set[str] = set()
        for i in [i for i, word in enumerate(words) if word == b"license"]:
            for phrase, label in self.mentions:
                start = i + 1 - len(phrase)
                if start >= 0 and words[start:i + 1] == phrase:
                    base.append(start)
                    base_labels.add(label)
        notices = list(self.notices_in(words))
        labels = base_labels.union(label for label, _ in notices)
        return (len(words), len(base), min(base, default=None), max(base, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(labels)),
                1.0 if base else max((share for _, share in notices), default=0.0))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: words, licence mentions with their places, labels and a score."""
    index = LicenseIndex(word_frequencies(docs))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.scan(text) for text in batch.column(1).to_pylist()]
            columns = [[row[k] for row in found] for k in range(7)]
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
            .mapInArrow(scan, RESULT))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return scan_licenses(read_documents(spark, base_dir))
