"""Labels of lines: decoding against trying every labelling, and boilerplate inside good documents (all text is made up)."""

from __future__ import annotations

import itertools
import random

import numpy as np

from tessera.llm.line_labels import LABELS, LineField, label_lines, line_name, recurring_lines


def test_decoding_equals_trying_every_labelling():
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 6):
        field = LineField(rng.normal(size=(4, len(LABELS))), rng.normal(size=(len(LABELS), len(LABELS))) * 2)
        lines = rng.normal(size=(n, 3))
        emitted = field.emissions(lines)

        def score(labels):
            return sum(emitted[i, x] for i, x in enumerate(labels)) + sum(field.move[a, b] for a, b in zip(labels, labels[1:]))
        assert field.decode(lines) == list(max(itertools.product(LABELS, repeat=n), key=score))


def made_documents():
    """Good prose under a menu line and over a licence line; poor documents of symbols; one good text in 30 copies."""
    rng = random.Random(3)
    menu, licence = "Home | News | Contact", "All rights are reserved by the owner."
    rows = []
    for i in range(120):
        prose = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(40)) + "." for _ in range(3)]
        rows.append((i, "\n".join([prose[0], menu, *prose[1:], licence]), 1))
        rows.append((1000 + i, "\n".join(" ".join(rng.choices(["$$", "#1", "BUY", "%%", "7"], k=25)) + f" {rng.random()}" for _ in range(4)), 0))
    return rows + [(2000 + i, rows[0][1], 1) for i in range(30)], (menu, licence)


def test_boilerplate_is_found_inside_good_documents(spark):
    rows, common = made_documents()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    assert recurring_lines(docs) == {line_name(line) for line in common}
    found = {r.doc_id: r for r in label_lines(docs.drop("quality"), docs.select("doc_id", "quality")).collect()}
    for doc_id, text, good in rows:
        n_common = sum(len(line.split()) for line in common)
        assert found[doc_id].kept == bool(good)
        assert abs(found[doc_id].content_share - (1 - n_common / len(text.split()) if good else 0)) < 1e-9
