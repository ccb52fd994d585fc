"""License notices in texts, also with typing errors.

A notice of which at most ``k`` characters are wrong is cut into ``k + 1`` parts; one of
them must stand in the text unchanged. Plain searches for the parts find the few places
worth looking at, and there the ``regex`` library matches the whole notice with a bounded
number of errors. The word that tells a license from others has to be right. Exact phrases
of the common licenses are found along the way.

Texts are compared as lower-case words with single spaces between them, so line breaks and
punctuation inside a notice do not matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.words import IN_WORD

#: Phrases that name a license, and its label.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Notices to find with errors, their labels, and the word that tells them from other licenses.
NOTICES = {
    "released under the mit license": ("mit", "mit"),
    "permission is hereby granted free of charge to any person obtaining a copy of this software": ("mit", "software"),
    "licensed under the apache license": ("apache", "apache"),
    "spdx license identifier apache 2 0": ("apache", "apache"),
    "gnu general public license": ("gpl", "gnu"),
    "gnu lesser general public license": ("lgpl", "lesser"),
    "gnu affero general public license": ("agpl", "affero"),
    "mozilla public license": ("mpl", "mozilla"),
    "eclipse public license": ("epl", "eclipse"),
    "redistribution and use in source and binary forms": ("bsd", "redistribution"),
    "permission to use copy modify and or distribute this software for any purpose with or without fee "
    "is hereby granted provided that the above copyright notice": ("isc", "provided"),
    "this is free and unencumbered software released into the public domain": ("unlicense", "unencumbered"),
    "licensed under cc by 4 0": ("cc-by", "by"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "sa"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "nc"),
    "licensed under cc by nd 4 0": ("cc-by-nd", "nd"),
    "cc0 1 0 universal": ("cc0", "cc0"),
    "dedicated to the public domain": ("public-domain", "public"),
    "all rights reserved": ("all-rights-reserved", "reserved"),
}
#: One error is allowed per so many characters.
CHARS_PER_ERROR = 15

_FOUND = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<label:string,start:long,end:long,errors:int>>")


@dataclass(frozen=True)
class Notice:
    text: bytes
    label: str
    word: bytes

    @property
    def errors(self) -> int:
        return len(self.text) // CHARS_PER_ERROR

    def parts(self) -> list[tuple[int, bytes]]:
        """Offsets and bytes of the parts of which one must be unchanged."""
        cuts = [len(self.text) * i // (self.errors + 1) for i in range(self.errors + 2)]
        return [(a, self.text[a:b]) for a, b in zip(cuts, cuts[1:])]


class Scanner:
    """Finds phrases and notices in one text after the other."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, tuple[str, str]] = NOTICES):
        self.phrases = [(f" {p} ".encode(), label) for p, label in phrases.items()]
        self.notices = [Notice(n.encode(), label, word.encode()) for n, (label, word) in notices.items()]
        self.matchers = [regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(n.text), n.errors))
                         for n in self.notices]

    def __call__(self, text: str | None) -> tuple:
        """The columns of ``scan`` for one text."""
        data = (text or "").encode("utf-8", "replace").lower()
        raw = np.frombuffer(data, dtype=np.uint8)
        inside = IN_WORD[raw]
        # One separator is kept after every word, and one stands before the first.
        kept = inside.copy()
        kept[1:] |= inside[:-1]
        plain = b" " + np.where(inside, raw, 32).astype(np.uint8)[kept].tobytes() + b" "
        n_words = int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())

        base, base_labels = [], set()
        for phrase, label in self.phrases:
            at = plain.find(phrase)
            while at >= 0:
                base.append(plain.count(b" ", 0, at))
                base_labels.add(label)
                at = plain.find(phrase, at + 1)
        found = self._notices(plain)
        labels = base_labels | {notice.label for notice, *_ in found}
        score = 1.0 if base else max((1 - errors / len(n.text) for n, _, _, errors in found), default=0.0)
        spans = []
        if found:
            places = np.flatnonzero(kept)
            for notice, start, end, errors in found:
                first, last = int(places[start - 1]), int(places[end - 2]) + 1
                before = len(data[:first].decode("utf-8", "replace"))
                spans.append((notice.label, before, before + len(data[first:last].decode("utf-8", "replace")), errors))
        return (n_words, len(base), min(base, default=None), max(base, default=None),
                ",".join(sorted(base_labels)), ",".join(sorted(labels)), score, sorted(spans, key=lambda s: s[1:]))

    def _notices(self, plain: bytes) -> list[tuple[Notice, int, int, int]]:
        found = {}
        for notice, matcher in zip(self.notices, self.matchers):
            for offset, part in notice.parts():
                at = plain.find(part)
                while at >= 0:
                    low = max(0, at - offset - notice.errors - 1)
                    match = matcher.search(plain, low, at - offset + len(notice.text) + notice.errors + 1)
                    if match and notice.word in match.group().split():
                        place = (notice.label, match.start())
                        errors = sum(match.fuzzy_counts)
                        if place not in found or errors < found[place][3]:
                            found[place] = (notice, match.start(), match.end(), errors)
                    at = plain.find(part, at + 1)
        return list(found.values())


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the license phrases and notices of ``text``.

    Adds ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of exact
    phrases and the word positions (from 0) of the first and last; ``base_labels`` and
    ``labels``, comma-joined; ``score``, the share of right characters in the best find;
    and ``spans``, the place of every notice in the text with its number of errors. Null
    and empty texts have no words and empty labels. Columns of these names are replaced.
    """
    names = [part.split(" ")[0] for part in _FOUND.split(", ")]

    @F.pandas_udf(_FOUND)
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = Scanner()
        for texts in batches:
            frame = pd.DataFrame([scanner(t) for t in texts], columns=names)
            frame["spans"] = [[dict(zip(("label", "start", "end", "errors"), s)) for s in spans]
                              for spans in frame["spans"]]
            yield frame.astype({"first_word": "Int64", "last_word": "Int64"})

    kept = [c for c in docs.columns if c not in names]
    return docs.withColumn("_scan", scanned(F.col(text))).select(*kept, "_scan.*")
