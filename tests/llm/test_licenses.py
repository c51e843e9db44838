"""Licence phrases against a plain word search; notices with planted errors."""

from __future__ import annotations

import random

from carechain.llm import licenses
from tests.llm.conftest import prose
from tests.llm.test_contamination import words


def brute_force(docs):
    out = {}
    for doc_id, text in docs:
        own, places = words(text), []
        for phrase, label in licenses.PHRASES.items():
            size = len(phrase.split())
            places += [(at, label) for at in range(len(own)) if own[at : at + size] == phrase.split()]
        starts = [at for at, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        out[doc_id, text] = (len(own), len(places), min(starts, default=None), max(starts, default=None), labels)
    return out


def test_phrases_equal_a_word_search(spark, odd_texts):
    docs = [(i, t) for i, t in odd_texts if len(t or "") < 5000]
    docs += [(50, "the GNU General Public -- LICENSE, MIT, license. apache"), (51, "license apache license"), (52, "mit"), (53, "license x mit")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(2)
    rows = licenses.license_labels(frame).join(frame.withColumnRenamed("doc_id", "i"), frame.doc_id.eqNullSafe(licenses.F.col("i")))
    got = {(r.doc_id, r.text): (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows.where("doc_id != 12").collect()}
    assert got == {k: v for k, v in brute_force(docs).items() if k[0] not in (12, None)}


def test_notices_with_errors_are_found_and_located(spark):
    """The misspelt notices are made for the test."""
    texts = {
        1: prose(1, 30) + " Released under the MITT Licence. " + prose(2, 9),
        2: "Licensed under the Apahce License Version 2.0",
        3: "all rihts reserved",
        4: "all nights observed",
        5: "Released under the bridge of the old town",
        6: "Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.scan_documents(frame).collect()}
    assert {i: sorted({n.label for n in r.notices}) for i, r in found.items()} == {1: ["mit"], 2: ["apache"], 3: ["reserved"], 4: [], 5: [], 6: ["cc-by-nc"]}
    assert len(found[6].notices) == 2 and found[6].notices[0].errors == 0
    span = found[1].notices[0]
    assert texts[1].encode()[span.start : span.stop].decode().lower() == "released under the mitt licence"
    scores = {r.doc_id: r.score for r in licenses.license_labels(frame).collect()}
    assert scores[4] == scores[5] == 0 and scores[6] == 1 and 0.8 < scores[1] < 1


def test_notice_without_its_first_character_opens_a_text(spark):
    """The cut notices are made for the test; all texts are in one batch."""
    texts = [(1, "some text"), (2, "icensed under CC BY-NC 4.0"), (3, ""), (4, "icensed under CC BY-NC 4.0 and more"), (5, "licensed under cc"), (6, " by-nc 4.0")]
    rows = licenses.license_labels(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: r.labels for r in rows} == {1: "", 2: "cc-by-nc", 3: "", 4: "cc-by-nc", 5: "", 6: ""}


def test_notices_broken_over_comment_lines(spark):
    """The file heads are made for the test."""
    texts = {
        1: "/*\n * Licensed under\n * CC BY-SA 4.0\n */",
        2: "// Released under\r\n//   the MIT licence",
        3: "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR BSD-3-Clause\nimport os",
        4: "-- SPDX-License-Identifier: 0BSD\n",
        5: "x = a */ b\n\n\n  licensed -- under -- cc -- by",
        6: "SPDX-License-Identifier:",
        7: "\u65e5\u672c\n  Permission is hereby granted,\n  free of charge, to any\n  person obtaining a copy",
    }
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r.notices for r in licenses.scan_documents(frame).collect()}
    assert {i: sorted(n.label for n in own) for i, own in found.items()} == {
        1: ["cc-by-sa"], 2: ["mit"], 3: ["bsd", "classpath-exception", "gpl"], 4: ["0bsd"], 5: [], 6: [], 7: ["mit"]
    }
    cut = lambda i: texts[i].encode()[found[i][0].start : found[i][0].stop].decode()
    assert cut(1) == "Licensed under\n * CC BY-SA 4.0" and cut(2) == texts[2][3:]
    assert cut(7).split() == texts[7].split()[1:]


def test_notices_equal_a_search_of_whole_texts(spark):
    """Notices with errors made for the test, against the bounded-error search at every place of the text."""
    pick, texts = random.Random(4), []
    for n in range(300):
        label, notice = pick.choice(licenses.NOTICES[1:])
        letters = list(notice)
        for _ in range(pick.randint(0, len(notice) // licenses.PER_ERROR + 2)):
            letters[pick.randrange(len(letters))] = pick.choice(["", "q", "xy"])
        texts.append(f"{prose(n, 8)} {''.join(letters)} {prose(n + 500, 8)}")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    known = [licenses.Notice(*n) for n in licenses.NOTICES]
    for row in licenses.scan_documents(frame).collect():
        raw = texts[row.doc_id].encode()
        assert bool(row.notices) == any(notice.search(raw) for notice in known), texts[row.doc_id]


def test_empty_table(no_documents, odd_documents):
    assert licenses.license_labels(no_documents).count() == 0
    assert licenses.license_labels(odd_documents).count() == odd_documents.count()
