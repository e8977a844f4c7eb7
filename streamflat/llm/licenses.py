"""License notices in texts, also with typing errors.

A notice with at most k errors still holds at least one of k + 1 parts of it
unchanged.  Those parts are searched exactly, all notices in one pass; only around
a hit does the slower matching with bounded errors run, which gives the span.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamflat.llm.tables import read_corpus

# Phrases that name a license, found where their words stand consecutively.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Notices as people put them into texts, without punctuation.  Words in capitals
# tell licenses apart and must stand in the text as they are; the rest is searched
# in lower case and may hold errors.
NOTICES = {
    "released under the MIT license": "mit",
    "licensed under the MIT license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under the APACHE license version 2 0": "apache",
    "licensed under the GNU general public license version 3": "gpl",
    "licensed under the gnu LESSER general public license version 3": "lgpl",
    "licensed under the gnu AFFERO general public license version 3": "agpl",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "released under the BSD license": "bsd",
    "released under the MPL license": "mpl",
    "this source code form is subject to the terms of the MOZILLA public license": "mpl",
    "made available under the terms of the ECLIPSE public license": "epl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "licensed under CC BY 4 0": "cc-by",
    "licensed under CC BY SA 4 0": "cc-by-sa",
    "licensed under CC BY ND 4 0": "cc-by-nd",
    "licensed under CC BY NC 4 0": "cc-by-nc",
    "licensed under CC BY NC SA 4 0": "cc-by-nc-sa",
    "licensed under CC BY NC ND 4 0": "cc-by-nc-nd",
    "licensed under the creative commons ATTRIBUTION license": "cc-by",
    "licensed under the creative commons ATTRIBUTION SHAREALIKE license": "cc-by-sa",
    "licensed under the creative commons ATTRIBUTION NODERIVATIVES license": "cc-by-nd",
    "licensed under the creative commons ATTRIBUTION NONCOMMERCIAL license": "cc-by-nc",
}
LETTERS_PER_ERROR = 12

WORDS = re.compile(rb"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCAN_FIELDS = "n_words long, phrases array<struct<label:string,word:long>>, notices array<struct<label:string,word:long,n_words:long,errors:int,matched:string>>"


def allowed_errors(notice: str) -> int:
    return len(notice) // LETTERS_PER_ERROR


def parts(notice: str, errors: int) -> list[tuple[int, str]]:
    """The notice cut into errors + 1 parts of about equal length, with their offsets."""
    cuts = [len(notice) * i // (errors + 1) for i in range(errors + 2)]
    return [(a, notice[a:b]) for a, b in zip(cuts, cuts[1:])]


class NoticeSearch:
    """Finds phrases and notices in texts."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.phrases = [(phrase.encode(), re.compile(b"(?<= )" + re.escape(phrase.encode()) + b"(?= )"), label) for phrase, label in phrases.items()]
        self.labels = {notice.lower(): label for notice, label in notices.items()}
        self.telling = {notice.lower(): {word.lower().encode() for word in notice.split() if word.isupper()} for notice in notices}
        self.fuzzy = {notice: regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(notice.encode(), literal_spaces=True), allowed_errors(notice)))
                      for notice in self.labels}
        # One byte is one character here, as in the texts that are searched.
        self.seeds = ahocorasick.Automaton()
        by_part: dict[str, list[tuple[str, int]]] = {}
        for notice in self.labels:
            for offset, part in parts(notice, allowed_errors(notice)):
                by_part.setdefault(part, []).append((notice, offset + len(part) - 1))
        for part, places in by_part.items():
            self.seeds.add_word(part, places)
        self.seeds.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[tuple], list[tuple]]:
        """Number of words, (label, word) of every phrase, and (label, word,
        number of words, errors, matched words) of every notice."""
        found = WORDS.findall((text or "").encode("utf-8", "surrogatepass").lower())
        line = b" " + b" ".join(found) + b" "
        named = [(match.start(), label) for phrase, pattern, label in self.phrases if phrase in line for match in pattern.finditer(line)]
        close = self.fuzzy_notices(line)
        if not named and not close:
            return len(found), [], []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)

        def word_at(start: int) -> int:
            return int(np.searchsorted(spaces, start)) - 1

        return (len(found), [(label, word_at(start)) for start, label in sorted(named)],
                [(self.labels[notice], word_at(start), matched.count(b" ") + 1, errors, matched.decode("utf-8", "replace"))
                 for start, matched, errors, notice in close])

    def fuzzy_notices(self, line: bytes) -> list[tuple[int, bytes, int, str]]:
        """Start, matched bytes, errors and notice of every match, in order.  Of
        matches that overlap, the one with the fewest errors stays, then the longest."""
        found, seen = set(), set()
        for end, places in self.seeds.iter(line.decode("latin-1")):
            for notice, last in places:
                start = end - last
                if (notice, start) in seen:
                    continue
                seen.add((notice, start))
                # Every seed gets a window of its own, so that time grows with the text's length alone.
                slack = allowed_errors(notice) + 1
                match = self.fuzzy[notice].search(line, max(0, start - slack), min(start + len(notice) + slack, len(line)), concurrent=False)
                if match and self.telling[notice].issubset(match.group().split()):
                    found.add((match.start(), match.group(), sum(match.fuzzy_counts), notice))
        kept: list[tuple[int, bytes, int, str]] = []
        for match in sorted(found, key=lambda m: (m[2], -len(m[1]), m[0], m[3])):
            at = bisect(kept, match)
            if (at == len(kept) or match[0] + len(match[1]) <= kept[at][0]) and (at == 0 or kept[at - 1][0] + len(kept[at - 1][1]) <= match[0]):
                kept.insert(at, match)
        return kept


@lru_cache(maxsize=2)
def search_of(phrases: tuple, notices: tuple) -> NoticeSearch:
    return NoticeSearch(dict(phrases), dict(notices))


def license_notices(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of license phrases and notices in every text.

    Words are runs of ASCII letters and digits and of other characters outside
    ASCII; places count words from 0.  `phrases` holds exact places, `notices`
    those with errors allowed, with the words matched; write a notice's telling
    words in capitals, as in NOTICES.  Both are empty for a null or empty text.
    Time grows in proportion to a text's length.  Repeated rows each give a row, an
    empty table gives none.  Other columns of `docs` are not read.
    """
    key = tuple(phrases.items()), tuple(notices.items())
    place = [("label", pa.string()), ("word", pa.int64())]
    types = [pa.int64(), pa.list_(pa.struct(place)),
             pa.list_(pa.struct([*place, ("n_words", pa.int64()), ("errors", pa.int32()), ("matched", pa.string())]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = search_of(*key)
        for batch in batches:
            rows = [search.scan(text) for text in batch.column(1).to_pylist()]
            named = [[dict(zip(("label", "word"), p)) for p in row[1]] for row in rows]
            close = [[dict(zip(("label", "word", "n_words", "errors", "matched"), p)) for p in row[2]] for row in rows]
            columns = [pa.array(c, t) for c, t in zip(([row[0] for row in rows], named, close), types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=[id_col, "n_words", "phrases", "notices"])

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {SCAN_FIELDS}")


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licenses named in every document.  `score` is 1 for an exact phrase or
    notice, less for the best notice with errors, and 0 without any."""
    found = license_notices(read_corpus(spark, base))
    closeness = "aggregate(notices, 0D, (best, n) -> greatest(best, 1 - n.errors / char_length(n.matched)))"
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.expr("array_min(phrases.word)").alias("first_word"), F.expr("array_max(phrases.word)").alias("last_word"),
        F.expr("array_join(array_sort(array_distinct(phrases.label)), ',')").alias("base_labels"),
        F.expr("array_join(array_sort(array_union(phrases.label, notices.label)), ',')").alias("labels"),
        F.expr(f"CASE WHEN size(phrases) > 0 THEN 1D ELSE {closeness} END").alias("score"), "notices")
