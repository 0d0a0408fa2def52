"""Removal of repeated words, ranked search and middle filling against plain Python.

All rows are made up for the tests; among them are nulls, empty texts, ties and repeated rows.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.llm.block_anchors import remove_repeated_words
from tessera.llm.middle_filling import ChunkSummaries, Characters, chunk_ends, fill_in_middle, restored_text
from tessera.llm.pair_maxscore import rank_documents

RNG = random.Random(5)
WORDS = ["".join(RNG.choice("abcdeü界") for _ in range(RNG.randint(1, 6))) for _ in range(300)]
SCHEMA = "doc_id bigint, text string, id string, found int"


def prose(n: int, words: list[str] = WORDS) -> list[str]:
    return [RNG.choice(words) for _ in range(n)]


def texts() -> list[str | None]:
    shared = [prose(n) for n in (12, 13, 14, 40, 200)]
    made = []
    for i in range(120):
        words = prose(RNG.randint(0, 60))
        for _ in range(RNG.randint(0, 3)):
            passage = RNG.choice(shared)
            a = RNG.randint(0, len(passage) // 2)
            words += passage[a:] + prose(RNG.randint(0, 9))
        made.append(RNG.choice([" ", "\n", "  ", "\t\x0b"]).join(words))
    return made + [None, "", " \n", "a " * 40, "a " * 30, "ab" * 3000, " ".join(prose(9000)), "x y z " * 20, "x y z " * 25]


TEXTS = texts()
ROWS = [(i, text, "clash", 1) for i, text in enumerate(TEXTS)]
ROWS += [ROWS[3], ROWS[3], (None, TEXTS[5], None, None), (7, TEXTS[8], None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(RNG.sample(ROWS, len(ROWS)), SCHEMA).repartition(5)


def test_repeated_words_equal_brute_force(docs):
    split = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") for row in ROWS]
    order = [math.inf if row[0] is None else row[0] for row in ROWS]
    least: dict[tuple, float] = {}
    for words, place in zip(split, order):
        for i in range(len(words) - 12):
            window = tuple(words[i:i + 13])
            least[window] = min(least.get(window, math.inf), place)
    want = []
    for row, words, place in zip(ROWS, split, order):
        gone = {j for i in range(len(words) - 12) if least[tuple(words[i:i + 13])] < place for j in range(i, i + 13)}
        want.append((row[0], len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [tuple(r) for r in remove_repeated_words(docs).collect()]
    assert sum(w[2] for w in want) > 1000
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_repeats_across_slices_are_found(docs, monkeypatch):
    """Many small slices and buckets give the same result."""
    from tessera.llm import block_anchors
    want = sorted(map(tuple, remove_repeated_words(docs).collect()), key=repr)
    monkeypatch.setattr(block_anchors, "_BUCKET_BYTES", 3000)
    assert sorted(map(tuple, remove_repeated_words(docs.repartition(17)).collect()), key=repr) == want


def terms(text: str | None) -> list[str]:
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def best_documents(rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    counted = [(row[0], Counter(terms(row[1]))) for row in rows]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in held.items()}
    out = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            length = 100 - 25 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(weight[t] * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, math.inf if doc is None else doc))
        out += [(item, i, None if d == math.inf else d, -s) for i, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranked_search_equals_scoring_all(spark, docs):
    items = [(i, " ".join(prose(RNG.randint(1, 25)))) for i in range(40)]
    items += [(100, None), (101, ""), (102, "nowhere-found"), (103, "A a, a ü"), (104, TEXTS[4])]
    table = spark.createDataFrame(items, "item_id int, text string")
    want = best_documents(ROWS, items, 7)
    for at_once in (5000, 30):
        got = [tuple(r) for r in rank_documents(docs, table, k=7, items_at_once=at_once).collect()]
        assert sorted(got) == sorted(want)


def test_searching_no_documents_or_for_nothing(spark, docs):
    table = spark.createDataFrame([(1, "a b")], "item_id int, text string")
    assert rank_documents(docs.limit(0), table).count() == 0
    assert rank_documents(docs, table.limit(0)).count() == 0
    assert remove_repeated_words(docs.limit(0)).count() == 0
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_characters_are_found_by_chunks():
    summaries = ChunkSummaries(keep=50)
    for text in ["", "a", "ü" * 500, "".join(RNG.choice("ab界😀\n ") for _ in range(20000)), "x" * 30000, "́" * 9000]:
        data = text.encode()
        ends = chunk_ends(data)
        assert ends == sorted(set(ends)) and ends[-1:] == ([len(data)] if data else [])
        characters = Characters(data, summaries)
        assert characters.count == len(text)
        for at in {0, len(text), *(RNG.randint(0, len(text)) for _ in range(200))}:
            assert characters.byte_of(at) == len(text[:at].encode())


def test_shared_passages_give_the_same_chunks():
    passage = " ".join(prose(3000)).encode()
    cut = [{data[a:b] for a, b in zip([0, *ends], ends)} for data in (passage, b"another start " + passage) for ends in [chunk_ends(data)]]
    assert len(cut[0] & cut[1]) > 0.8 * len(cut[0])


def test_middles_move_and_texts_come_back(spark):
    rows = ROWS + [(900 + i, t, None, None) for i, t in enumerate(["<P> in it", "a<", "<", "a<S", "S>b<M", "<M>"] * 6)]
    made = fill_in_middle(spark.createDataFrame(rows, SCHEMA))
    got = made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", restored_text(F.col("form"), F.col("output")))
    want = []
    for doc, text, *_ in rows:
        text = text or ""
        digest = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
        one, two, three, four = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
            want.append((doc, len(text), "plain", None, None, text, text))
        elif four % 100 < 20:
            want.append((doc, len(text), "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}", text))
        else:
            want.append((doc, len(text), "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}", text))
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
