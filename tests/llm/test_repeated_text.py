"""Passages that many documents share, on texts made up for the test."""

from __future__ import annotations

import random

from tessera.llm.repeated_text import remove_repeats, split_groups


def test_large_groups_are_not_sorted_in_one_task(spark):
    parts = spark.createDataFrame([(i % 2 * i, bytearray(100)) for i in range(20)], "shared bigint, part binary")
    small, large = split_groups(parts, 500)
    assert {r.shared for r in large.collect()} == {0} and small.count() == 10


def test_shared_passage_equals_brute_force(spark):
    rng = random.Random(5)

    def letters(n: int) -> str:
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    passage, tails = letters(500), [letters(90) for _ in range(3)]
    texts = [letters(150) + passage + rng.choice(tails)[:rng.randint(0, 90)] + letters(150) for _ in range(60)]
    seen: dict[str, int] = {}
    for text in texts:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    want = {}
    for doc, text in enumerate(texts):
        covered = {i + k for i in range(len(text) - 199) if seen[text[i:i + 200]] > 1 for k in range(200)}
        want[doc] = "".join(c for i, c in enumerate(text) if i not in covered).encode()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for bucket_bytes in (1000, 2_000_000):
        assert {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, bucket_bytes=bucket_bytes).collect()} == want
