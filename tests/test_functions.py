"""Column expressions against plain-Python statements of the same rules, on generated strings."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions.graph import parse_long, single_space_fields, whitespace_fields, word_list
from tessera.functions.text import signature, tokens

ALPHABET = st.sampled_from(list("ab,Aé ") + [" ", "\t", "\n", "\r", "\f", "\u000b", " ", "\U0001F600", "1", "-"])
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=40)


def java_split(text: str, sep: str) -> list[str]:
    """Split like Java's String.split with a literal separator: trailing empty strings dropped."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def java_whitespace_split(text: str) -> list[str]:
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]+", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_tokens_and_signatures(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: (list(r.t), list(r.s)) for r in df.select(
        "i", tokens(F.col("v")).alias("t"),
        F.transform(tokens(F.col("v")), lambda t: signature(t)).alias("s")).collect()}
    for i, v in enumerate(values):
        toks = re.findall(r"[^ \t\n\r\f]+", v)
        assert got[i] == (toks, ["".join(sorted(t)) for t in toks])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=TEXTS)
def test_java_style_splits(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", single_space_fields(F.col("v")).alias("f"), word_list(F.col("v")).alias("w"),
                     whitespace_fields(F.col("v")).alias("ws")).collect()
    for r in rows:
        v = values[r.i]
        assert list(r.f) == java_split(v, " ")
        assert list(r.w) == java_split(v, ",")
        assert list(r.ws) == java_whitespace_split(v)


def java_parse_long(text: str):
    if re.fullmatch(r"[+-]?[0-9]+", text) is None:
        return None
    value = int(text)
    return value if -(1 << 63) <= value < (1 << 63) else None


NUMBERS = st.lists(st.one_of(st.text(alphabet=st.sampled_from(list("0123456789+- \n")), max_size=21),
                             st.integers(min_value=-(1 << 64), max_value=1 << 64).map(str)), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=NUMBERS)
def test_integer_parsing(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", parse_long(F.col("v")).alias("n")).collect()}
    assert got == {i: java_parse_long(v) for i, v in enumerate(values)}
