"""Licence scan: find short licence notices in texts, also with typing errors, and phrases that name a licence.

A notice that is found with at most k wrong, missing or extra characters holds at least one of k + 1 pieces of it
unchanged.  So the texts are searched for exact pieces first, and the bounded-error search runs only around them.
Notices in source files are broken over lines and framed by comment marks; these count as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carechain.llm.words import LOWER, column_bytes, slices, text_words

#: Phrases whose words name a licence when they stand one after the other, and the label each gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: The tag of a machine-readable notice, which the licence's own name follows.
TAG = "spdx-license-identifier:"
#: Common notices, by label.  What follows the tag gives the label there.
NOTICES = [
    ("", TAG),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("apache", "licensed under the apache license, version 2.0"),
    ("artistic", "under the terms of the artistic license"),
    ("boost", "distributed under the boost software license, version 1.0"),
    ("bsd", "redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "use of this source code is governed by a bsd-style license"),
    ("cc-by", "licensed under cc by 4.0"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license"),
    ("cc-by-nc", "licensed under cc by-nc 4.0"),
    ("cc-by-nc", "licensed under a creative commons attribution-noncommercial 4.0 international license"),
    ("cc-by-nc-nd", "licensed under cc by-nc-nd 4.0"),
    ("cc-by-nc-sa", "licensed under cc by-nc-sa 4.0"),
    ("cc-by-nd", "licensed under cc by-nd 4.0"),
    ("cc-by-sa", "licensed under cc by-sa 4.0"),
    ("cc-by-sa", "licensed under a creative commons attribution-sharealike 4.0 international license"),
    ("epl", "made available under the terms of the eclipse public license"),
    ("gpl", "licensed under the gnu general public license, version"),
    ("gpl", "under the terms of the gnu general public license"),
    ("isc", "permission to use, copy, modify, and/or distribute this software"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl", "subject to the terms of the mozilla public license"),
    ("reserved", "all rights reserved"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("zlib", "this software is provided 'as-is', without any express or implied warranty"),
]
#: Characters of a notice for each error allowed in it.
PER_ERROR = 12

_SPACE = bytes(b in b" \t\r\n\f\v" for b in range(256))
_FRAME = bytes(b in b" \t\r\n\f\v*/#;%|!<>-" for b in range(256))
#: Names behind a tag, joined by or, and, with; a version number and what follows it are not part of a label.
_NAMES = regex.compile(rb" ?\(*([a-z0-9.+-]+)(?:\)* (?:or|and|with) \(*([a-z0-9.+-]+))*")
_VERSION = regex.compile(rb"(?<=.)-v?\d.*")

SPANS = "array<struct<label: string, start: int, stop: int, errors: int>>"
PLACES = "array<struct<label: string, word: int>>"


def unbroken(raw: bytes, at: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Texts with each gap as one space: the bytes, where texts start in them, and the place each byte had before.

    A gap is a run of white space, or of white space and comment marks with a line break in it.  ``at`` has the starts
    of the texts in ``raw`` and its end; no gap goes over them.
    """
    data = np.frombuffer(raw, np.uint8)
    space, frame = (np.frombuffer(raw.translate(t), np.bool_) for t in (_SPACE, _FRAME))
    begins = np.zeros(len(raw) + 1, bool)
    begins[at] = True
    begins = begins[:-1]

    def opened(inside: np.ndarray) -> np.ndarray:
        first = inside.copy()
        first[1:] &= ~inside[:-1] | begins[1:]
        return first

    runs = np.cumsum(opened(frame))
    broken = np.zeros(int(runs[-1]) + 1 if len(runs) else 1, bool)
    broken[runs[(data == 10) | (data == 13)]] = True
    gap = space | (frame & broken[runs])
    places = np.flatnonzero(~gap | opened(gap))
    return np.where(gap, np.uint8(32), data)[places].tobytes(), np.searchsorted(places, at), places


def tagged_labels(raw: bytes, stop: int) -> list[str]:
    """Licences that a tag which ends at ``stop`` names, without their versions."""
    names = _NAMES.match(raw, stop)
    return [_VERSION.sub(b"", n).decode() for n in names.captures(1) + names.captures(2)] if names else []


class Notice:
    """A notice with the errors it may have and the exact pieces that give its places away."""

    def __init__(self, label: str, text: str):
        self.label, self.size = label, len(text.encode())
        self.errors = self.size // PER_ERROR
        raw, pieces = text.encode(), self.errors + 1
        cuts = [self.size * i // pieces for i in range(pieces + 1)]
        self.seeds = [(raw[a:b], a) for a, b in zip(cuts, cuts[1:])]
        self.search = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(raw), self.errors)).search

    def spans(self, raw: bytes, places: list[int]) -> Iterator[tuple[int, int, int]]:
        """First byte, byte behind the last and errors of each occurrence near ``places``, where it may begin."""
        done = -1
        for place in sorted(places):
            low = max(0, place - self.errors, done)
            found = self.search(raw, low, place + self.size + self.errors) if place + self.size > done else None
            if found:
                done = found.end()
                yield found.start(), found.end(), sum(found.fuzzy_counts)


def seed_places(raw: bytes, notices: list[Notice]) -> dict[int, list[tuple[int, int, int]]]:
    """By notice, where its exact pieces are: first byte, byte behind the last, and the piece's place in the notice."""
    seeds: dict[bytes, list[tuple[int, int]]] = {}
    for n, notice in enumerate(notices):
        for seed, offset in notice.seeds:
            seeds.setdefault(seed, []).append((n, offset))
    places: dict[int, list[tuple[int, int, int]]] = {}
    for seed, owners in seeds.items():
        at = raw.find(seed)
        while at >= 0:
            for n, offset in owners:
                places.setdefault(n, []).append((at, at + len(seed), offset))
            at = raw.find(seed, at + 1)
    return places


def clearest(spans: list[dict]) -> list[dict]:
    """Of notices that overlap, those with the fewest errors, in text order: variants differ by a few characters."""
    kept: list[dict] = []
    for span in sorted(spans, key=lambda s: (s["errors"], s["start"] - s["stop"], s["start"])):
        if all(span["stop"] <= k["start"] or span["start"] >= k["stop"] for k in kept):
            kept.append(span)
    return sorted(kept, key=lambda s: s["start"])


def scan(text: Column, notices: list[tuple[str, str]] | None = None) -> Column:
    """Search a text column: struct of ``n_words``, ``phrases`` (label and first word of each) and ``notices``.

    Letters A-Z count as a-z, and in notices a line break with the comment marks around it as a space.  Spans are bytes
    of the UTF-8 text; a tag that names several licences has one span for each.  Null and empty texts have nothing.
    """
    wanted = notices or NOTICES

    @F.arrow_udf(f"struct<n_words: long, phrases: {PLACES}, notices: {SPANS}>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = [Notice(*n) for n in wanted]
        phrases = {label: text_words(pa.array([phrase])).hashes for phrase, label in PHRASES.items()}
        for batch in batches:
            parts = [scan_slice(part, known, phrases) for part in slices(batch)]
            yield pa.concat_arrays(parts) if parts else pa.array([], scanned_type)

    place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int32())]))
    span = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("errors", pa.int32())]))
    scanned_type = pa.struct([("n_words", pa.int64()), ("phrases", place), ("notices", span)])

    def scan_slice(texts: pa.Array, known: list[Notice], phrases: dict[str, np.ndarray]) -> pa.Array:
        raw, at = column_bytes(texts)
        words, raw = text_words(texts), raw.translate(LOWER)
        named: list[list] = [[] for _ in range(len(texts))]
        for label, phrase in phrases.items():
            places = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(phrase) + 1)] == phrase[0])
            for i, word in enumerate(phrase[1:], 1):
                places = places[words.hashes[places + i] == word]
            rows = np.searchsorted(words.first, places, "right") - 1
            inside = places + len(phrase) <= words.first[rows + 1]
            for row, place_ in zip(rows[inside].tolist(), (places - words.first[rows])[inside].tolist()):
                named[row].append({"label": label, "word": place_})
        spans: list[list] = [[] for _ in range(len(texts))]
        raw, at, origin = unbroken(raw, at)
        for n, places in seed_places(raw, known).items():
            first, stop, offset = np.array(places).T
            rows = np.searchsorted(at, first, "right") - 1
            rows[stop > at[rows + 1]] = -1  # begins in one text and ends in another
            near = np.maximum(first - offset - at[rows], 0)  # a notice that opens the text may lack its first characters
            for row in np.unique(rows[rows >= 0]).tolist():
                own = raw[at[row] : at[row + 1]]
                for start, stop, errors in known[n].spans(own, np.unique(near[rows == row]).tolist()):
                    spans[row].append({"label": known[n].label, "start": start, "stop": stop, "errors": errors})
        for row, found in enumerate(spans):
            if found:
                spans[row] = [
                    {
                        "label": label,
                        "start": int(origin[at[row] + s["start"]] - origin[at[row]]),
                        "stop": int(origin[at[row] + s["stop"] - 1] - origin[at[row]]) + 1,
                        "errors": s["errors"],
                    }
                    for s in clearest(found)
                    for label in ([s["label"]] if s["label"] else tagged_labels(raw[at[row] : at[row + 1]], s["stop"]))
                ]
        counts = pa.array(np.diff(words.first), pa.int64())
        return pa.StructArray.from_arrays([counts, pa.array(named, place), pa.array(spans, span)], fields=list(scanned_type))

    return scanned(text)


def scan_documents(docs: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Every document's id with ``n_words``, ``phrases`` and ``notices`` (see :func:`scan`)."""
    return docs.select("doc_id", scan(F.col("text"), notices).alias("_s")).select("doc_id", "_s.*")


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document the licences it names.

    doc_id, n_words, n_base (exact phrases), first_word and last_word (smallest and largest start of one, null without
    any), base_labels (of phrases), labels (of phrases and notices) and score: 1 with an exact phrase, else the share
    of right characters in the best notice, 0 without one.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    words = F.col("phrases.word")
    fit = F.transform("notices", lambda n: 1 - n["errors"] / F.greatest(n["stop"] - n["start"], F.lit(1)))
    return scan_documents(docs).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).cast("long").alias("first_word"),
        F.array_max(words).cast("long").alias("last_word"),
        joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.greatest(F.array_max(fit), F.lit(0.0)), F.lit(0.0))).alias("score"),
    )
