"""Licence notices against a comparison of every window with every template."""

import re
import textwrap

from webfunnel.llm import license_scan, queries
from webfunnel.llm.license_texts import TEMPLATES


def windows(words, threshold):
    """Matching windows of every template, without any pruning."""
    pairs = list(zip(words, words[1:]))
    for name, text in TEMPLATES:
        wanted = re.findall("[a-z0-9]+", text.lower())
        own = set(zip(wanted, wanted[1:]))
        for at, pair in enumerate(pairs):
            if pair in own:
                window = set(pairs[at : at + len(wanted) - 1])
                shared = len(window & own)
                similarity = 2 * shared / (len(own) + len(window))
                if similarity >= threshold:
                    yield at, name, len(wanted), similarity, shared * similarity


def by_hand(rows, threshold=0.8):
    for document, text in rows:
        kept = []
        for new in sorted(windows([w.lower() for w in re.findall("[A-Za-z0-9]+", text or "")], threshold)):
            if not kept or new[0] >= kept[-1][0] + kept[-1][2]:
                kept.append(new)
            elif new[4] > kept[-1][4]:
                kept[-1] = new
        yield from ((document, at, name, round(similarity, 9)) for at, name, _, similarity, _ in kept)


def found(frame):
    return sorted((r.doc_id, r.word, r.license, round(r.similarity, 9)) for r in license_scan.license_notices(frame).collect())


def test_all_documents(spark, sf001):
    documents = queries.table(spark, sf001, "documents").select("doc_id", "text")
    got = found(documents)
    assert got == sorted(by_hand(map(tuple, documents.collect()))) and len(got) > 20


def test_every_template_wrapped_and_embedded(spark):
    """Made-up files that carry each notice in a comment, wrapped at 60 columns."""
    rows = []
    for number, (_, text) in enumerate(TEMPLATES):
        comment = "\n".join(f" * {line}" for line in textwrap.wrap(text, 60))
        rows.append((number, f"/* Copyright 2020 Jane Doe.\n{comment}\n */\nint main() {{ return 0; }}"))
    got = found(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got == sorted(by_hand(rows))
    assert [(number, name) for number, _, name, _ in got] == [(n, name) for n, (name, _) in enumerate(TEMPLATES)]


def test_odd_rows(spark):
    mit = dict(TEMPLATES)["MIT"]
    rows = [
        (1, None),
        (2, ""),
        (3, "\n\n --- \n"),
        (4, "one"),
        (5, mit.upper().replace("SOFTWARE", "PROGRAM", 2)),
        (6, f"é{mit}\n{mit}"),
        (6, f"é{mit}\n{mit}"),
        (7, "Released under the License"),
        (8, "under the mit " * 50_000),
        (9, "x " * 100_000 + "Licensed under CC BY-SA 4.0"),
        (10, "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0"),
    ]
    frame = spark.createDataFrame([(*r, "extra", 1) for r in rows], "doc_id long, text string, license string, word int")
    got = found(frame)
    assert got == sorted(by_hand(rows))
    assert [(d, name) for d, _, name, _ in got] == [(5, "MIT")] + [(6, "MIT")] * 4 + [(9, "CC-BY-SA-4.0"), (10, "CC-BY-NC-4.0"), (10, "CC-BY-4.0")]
    wording = {r.word: r.notice for r in license_scan.license_notices(frame.where("doc_id = 10")).collect()}
    assert wording == {0: "Licensed under CC BY-NC 4.0", 7: "Licensed under CC BY 4.0"}
    assert license_scan.license_notices(frame.limit(0)).count() == 0
