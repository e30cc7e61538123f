"""Finds licence notices in texts through a positional index of rare words.

A notice is known by its key phrases, which must stand in the text word for word. The index
holds each key phrase under the word that fewest notices have. Where a text has such a word,
the places of the phrase's other words are intersected by their distance from it, rarest
first, and what is left are the places of the phrase. A notice is found where all its key
phrases stand in about the distance that its wording gives. Its likeness is the share of its
words that agree there, rare words counting more.

Words are runs of letters, digits and characters beyond ASCII, regardless of the case of A-Z.
Null and empty texts have no words and no notices. Every place counts, however many a text
has. All columns and rows of the given table are kept, but for columns with the names added.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.llm.words import split_words


class Notice(NamedTuple):
    """``key_phrases`` are parts of ``wording``, in its order; without any, all of it is one."""
    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


#: How files state common licences.
NOTICES = [
    Notice("agpl", "gnu affero general public license", ("affero general public license",)),
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2 0")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met",
           ("redistribution and use in source and binary forms", "provided that the following conditions are met")),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
           ("creative commons attribution noncommercial",)),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", ("cc by nd",)),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license",
           ("creative commons attribution sharealike",)),
    Notice("cc0", "creative commons cc0 1 0 universal public domain dedication", ("cc0 1 0",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("general public license", "version 2")),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("general public license", "version 3")),
    Notice("lgpl", "gnu lesser general public license", ("lesser general public license",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
           "associated documentation files the software to deal in the software without restriction",
           ("permission is hereby granted free of charge", "to deal in the software without restriction")),
    Notice("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
]


class _Phrase(NamedTuple):
    start: int  # within the wording
    words: list[tuple[int, bytes]]  # distance from the start, rarest word first


class NoticeIndex:
    def __init__(self, notices: list[Notice], slack: int = 5):
        """``slack`` is how many words more or fewer than in the wording may part two key phrases."""
        self.slack, self.labels = slack, [n.label for n in notices]
        self.wordings = [split_words(n.wording) for n in notices]
        frequency = Counter(w for wording in self.wordings for w in set(wording))
        self.idf = {w: log(1 + len(notices) / n) for w, n in frequency.items()}
        self.phrases, self.by_rare_word = [], defaultdict(set)
        for number, notice in enumerate(notices):
            self.phrases.append([self._phrase(number, phrase) for phrase in notice.key_phrases or (notice.wording,)])
            self.by_rare_word[self.phrases[-1][0].words[0][1]].add(number)

    def _phrase(self, number: int, text: str) -> _Phrase:
        words, wording = split_words(text), self.wordings[number]
        start = next((i for i in range(len(wording)) if words and wording[i:i + len(words)] == words), None)
        if start is None:
            raise ValueError(f"key phrase {text!r} is no part of the notice for {self.labels[number]}")
        return _Phrase(start, sorted(enumerate(words), key=lambda w: (-self.idf[w[1]], w[0])))

    def find(self, words: list[bytes]) -> list[tuple[str, int, float]]:
        """(label, place of the first key phrase, likeness) of every notice among ``words``."""
        if self.by_rare_word.keys().isdisjoint(words):
            return []
        places = defaultdict(set)
        for place, word in enumerate(words):
            if word in self.idf:
                places[word].add(place)
        numbers = sorted({n for word in places if word in self.by_rare_word for n in self.by_rare_word[word]})
        return [found for n in numbers for found in self._find_one(n, words, places)]

    def _find_one(self, number: int, words: list[bytes], places: dict[bytes, set[int]]):
        first, *others = self.phrases[number]
        starts = _phrase_places(first, places)
        further = [_phrase_places(phrase, places) for phrase in others] if starts else []
        for start in sorted(starts):
            shifts = [start - first.start]
            for phrase, at in zip(others, further):
                near = sorted(range(-self.slack, self.slack + 1), key=abs)
                expected = start - first.start + phrase.start
                shift = next((expected + s - phrase.start for s in near if expected + s in at), None)
                if shift is None:
                    break
                shifts.append(shift)
            else:
                yield self.labels[number], start, self._likeness(number, words, shifts)

    def _likeness(self, number: int, words: list[bytes], shifts: list[int]) -> float:
        wording = self.wordings[number]
        agree = sum(self.idf[w] for i, w in enumerate(wording)
                    if any(0 <= i + shift < len(words) and words[i + shift] == w for shift in shifts))
        return agree / sum(self.idf[w] for w in wording)


def _phrase_places(phrase: _Phrase, places: dict[bytes, set[int]]) -> set[int]:
    """Where the whole phrase stands: places of its words that agree on where it starts."""
    (distance, rarest), *others = phrase.words
    starts = {place - distance for place in places.get(rarest, ())}
    for distance, word in others:
        if not starts:
            break
        there = places.get(word, ())
        starts = {start for start in starts if start + distance in there}
    return starts


def scan_notices(docs: DataFrame, notices: list[Notice], text_col: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``notices``, an array of (label, start, likeness); words are numbered from 0."""
    index = NoticeIndex(notices)

    @F.pandas_udf("n_words long, notices array<struct<label: string, start: long, likeness: double>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        sizes, found = [], []
        for words in map(split_words, texts):
            sizes.append(len(words))
            found.append([{"label": label, "start": start, "likeness": like} for label, start, like in index.find(words)])
        return pd.DataFrame({"n_words": sizes, "notices": found})

    kept = docs.drop("n_words", "notices")
    return kept.withColumn("_scan", scan(F.col(text_col))).select(*kept.columns, "_scan.n_words", "_scan.notices")
