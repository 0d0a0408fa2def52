"""The training-data operators against brute force, on small rows made up for the tests.

The odd rows are nulls in every column, empty texts, texts of white space, repeated rows, ties, and a
column whose name an operator also uses inside.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from tessera.llm.bag_minhash import Shingler, band_codes, find_near_duplicates, signatures, similarity
from tessera.llm.block_naming import name_documents
from tessera.llm.lattice_lm import Lattice, score_documents
from tessera.llm.line_labels import label_lines, repeated_window_words
from tessera.llm.lyndon_suffixes import suffix_array
from tessera.llm.mixing import mix_sources
from tessera.llm.packing import first_fit_decreasing, pack_documents
from tessera.llm.pairwise_quality import fit_ranking, rank_quality
from tessera.llm.pii import automaton, find_personal_data, find_spans
from tessera.llm.repeated_text import remove_repeats
from tessera.llm.url_templates import judge_urls

SCHEMA = "doc_id bigint, text string, source string, size string, label string"
RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefgü") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


PASSAGE = prose(60)
LONG = prose(6000)
TEXTS = [prose(80), PASSAGE, prose(50) + " " + PASSAGE + prose(30), PASSAGE.replace(" ", "\n"), LONG, LONG + " end",
         "", " \n\t", None, None, "a", "a a a a a a", "x" * 450]
ROWS = [(i, text, f"s{i % 3}", "clash", None) for i, text in enumerate(TEXTS)] + [(None, prose(70), None, None, None), (4, LONG, "s1", "clash", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1), (1, 1), (11, 0), (12, 0), (2, None), (None, 1)], "doc_id bigint, quality int")


def ids(rows) -> list:
    return sorted((r[0] for r in rows), key=repr)


def test_suffix_array_equals_sorting():
    for _ in range(2000):
        text = bytes(RNG.choice(b"abc"[:RNG.randint(1, 3)]) for _ in range(RNG.randint(0, 16)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_equal_brute_force(docs):
    texts = [(row[1] or "").encode() for row in ROWS]
    windows = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = []
    for row, text in zip(ROWS, texts):
        covered = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if windows[text[i:i + 200]] > 1:
                covered[i:i + 200] = True
        left = np.frombuffer(text, np.uint8)[~covered].tobytes()
        spans = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        want.append((row[0], len(text), int(covered.sum()), spans, hashlib.sha256(left).hexdigest()))
    got = [tuple(r)[:5] for r in remove_repeats(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_personal_data_boundaries(docs):
    """All addresses and numbers here are made up for the test."""
    text = "é a.b@c.example.org, 10.0.0.256 10.0.0.7, 4111 1111 1111 1111 +1 (555) 010-9999 password=abc12345 http://me@host.example/x"
    spans = [(kind, text[start:end]) for start, kind, end in find_spans(text, automaton())]
    assert spans == [(0, "a.b@c.example.org"), (1, "10.0.0.7"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999"),
                     (5, "abc12345"), (4, "http://me@host.example"), (0, "me@host.example")]
    assert ids(find_personal_data(docs).collect()) == ids(ROWS)


def test_lattice_sums_all_segmentations():
    pieces = [b" ", b"a", b"b", b" a", b"ab"]
    lattice = Lattice(pieces, np.array([1.0, 2, 3, 4, 5]))
    p = {piece: (n + 1) / 20 for piece, n in zip(pieces, range(1, 6))}
    want = p[b" "] * p[b"a"] * p[b"b"] + p[b" a"] * p[b"b"] + p[b" "] * p[b"ab"]
    assert math.isclose(lattice.words([b"ab"])[0], math.log(want))


def test_language_model_counts(docs):
    got = score_documents(docs).collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", row[1] or "") + [None] for row in ROWS]
    counts = collections.Counter(t for doc in tokens for t in doc)
    total = sum(counts.values())
    want = sorted((len(doc), round(sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in doc), 6)) for doc in tokens)
    assert sorted((r.n_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 and r.train_tokens == total for r in got)


def test_exact_copies(docs):
    groups = collections.defaultdict(list)
    for row in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append(row)
    want = sorted(((row[0], len(group)) for group in groups.values() for row in group), key=repr)
    got = name_documents(docs, block_chars=7).collect()
    assert sorted(((r.doc_id, r.group_size) for r in got), key=repr) == want
    assert sum(r.kept for r in got) == len(groups)


def test_url_rules_and_templates(spark):
    good = [(i, f"http://a.example.org/news/{i}", 1) for i in range(40)]
    bad = [(i, f"http://a.example.org/spam/{i}", 0) for i in range(40, 80)]
    other = [(80, "http://a.example.org/spam/999", None), (81, None, None), (82, "no scheme", None), (83, "x://B.net/p?q", None)]
    pages = spark.createDataFrame(good + bad + other, "page_id bigint, url string, ok int")
    got = {r.page_id: r for r in judge_urls(pages, [("block", "net/")], pages["ok"]).collect()}
    assert len(got) == 84 and {got[i].verdict for i in range(40)} == {"allow"}
    assert got[80].verdict == "block" and (got[83].host, got[83].path, got[83].rule) == ("b.net", "/p", "net/")
    assert (got[81].host, got[82].path) == ("", "")


def test_repeated_windows():
    for _ in range(300):
        words = [RNG.choice("abc") for _ in range(RNG.randint(0, 12))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert repeated_window_words(words) == len(covered)


def test_line_labels_and_quality_handle_odd_rows(docs, labels):
    judged = {r.doc_id: r for r in label_lines(docs, labels).collect()}
    assert judged[6].base_failed and not judged[8].kept and judged[1].n_words == 60
    scored = rank_quality(docs, labels).collect()
    assert ids(scored) == ids(ROWS) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scored)


def test_ranking_separates_held_out_rows():
    rng = np.random.default_rng(1)
    good = rng.integers(0, 2, 2000)
    features = rng.normal(size=(2000, 3)) + good[:, None] * [3.0, 0.0, -3.0]
    ranking = fit_ranking(features[:1000], good[:1000])
    assert np.mean((features[1000:] @ ranking.weights >= ranking.threshold) == good[1000:]) > 0.95


def test_first_fit_decreasing_equals_a_scan():
    lengths = np.array([RNG.randint(1, 10) for _ in range(200)])
    bins, offsets = first_fit_decreasing(lengths, 10)
    room, want = [], {}
    for i in np.argsort(-lengths, kind="stable").tolist():
        at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [10] * (at == len(room))
        want[i] = (at, 10 - room[at])
        room[at] -= lengths[i]
    assert [want[i] for i in range(200)] == list(zip(bins.tolist(), offsets.tolist()))


def test_packed_pieces_tile_documents_and_sequences(docs):
    pieces = pack_documents(docs, length=64).collect()
    sequences = collections.defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for placed in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(placed)]).tolist()]
        assert [offset for offset, _ in sorted(placed)] == ends[:-1] and ends[-1] <= 64
    assert sum(p.doc_tokens for p in pieces if p.start == 0) == sum(p.length for p in pieces)


def test_mix_meets_targets(spark):
    rows = [(i, prose(50), "abbccccccc"[i % 10], None, None) for i in range(600)] + [(None, None, None, None, None)]
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), block_words=8).collect()
    sources = collections.defaultdict(lambda: [0, 0.0])
    for r in got:
        assert 0 <= r.taken <= 3 * r.size
        sources[(r.source_size, r.target)][0] += r.taken
    assert all(abs(taken - target) <= 8 for (_, target), (taken, _) in sources.items())
    assert math.isclose(sum(target for _, target in sources), 30_000)


def test_signatures_estimate_weighted_similarity():
    shingle = Shingler(1)
    a, b = shingle("a a a b b c d e"), shingle("a b b b c c d f")
    first = signatures([a, b], 20_000)
    assert abs((first[0] == first[1]).mean() - similarity(a, b)) < 0.02


def test_near_duplicate_classes(docs):
    got = {r.doc_id: r.class_id for r in find_near_duplicates(docs).collect()}
    assert got[4] == got[5] == 4 and got[1] == got[3] == 1 and got[6] == got[7] == got[8]
    assert got[0] == 0 and got[2] == 2


def test_chains_in_a_large_family_equal_brute_force(spark):
    """Copies of copies: an edited copy links others that are too far from the text most of them resemble."""
    rng = random.Random(3)

    def edited(words: list[str], n: int) -> list[str]:
        words = list(words)
        for at in rng.sample(range(len(words)), n):
            words[at] = f"{rng.choice(WORDS)}{rng.randint(0, 9999)}"
        return words

    origin = [rng.choice(WORDS) for _ in range(300)]
    near = [edited(origin, rng.randint(0, 3)) for _ in range(80)]
    family = near + [edited(edited(origin, 5), 5) for _ in range(10)]
    for _ in range(40):
        middle = edited(origin, 5)
        family += [middle, edited(middle, 4)]
    texts = [" ".join(words) for words in family]
    bags = [Shingler()(text) for text in texts]
    codes = band_codes(signatures(bags, 6), 3)
    smallest = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (codes[a] == codes[b]).any() and similarity(bags[a], bags[b]) >= 0.8 and smallest[a] != smallest[b]:
                low, high = sorted((smallest[a], smallest[b]))
                smallest = [low if label == high else label for label in smallest]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.class_id for r in find_near_duplicates(rows, bands=3, rows_per_band=2).collect()}
    assert got == dict(enumerate(smallest)) and len(set(smallest)) > 1


@pytest.mark.parametrize("operator", [remove_repeats, find_personal_data, score_documents, name_documents, pack_documents,
                                      mix_sources, find_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).collect() == []
