"""Personal data by anchor expansion.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, plus signs, digits, the
``://`` of web addresses and words that introduce an account or a credential. A small parser per
kind then expands an anchor to the exact boundaries of its match and validates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import text_of
from tessera.session import ship_package

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")
#: Words before a colon or an equals sign that introduce a credential, which may have no digit.
CREDENTIAL_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")
#: Words before a colon or an equals sign that introduce an account number or a credential.
ACCOUNT_CUES = ("account", "acct", "iban", "konto", "compte", "cuenta", *CREDENTIAL_CUES)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_USER_AND_HOST = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@[^\s/?#@\"'<>]+")
_AFTER_CUE = re.compile(r"[\"']?(?:[\s_-]{0,3}(?:number|num|no|nr)\b\.?[\"']?)?\s{0,3}[:=]\s{0,3}[\"']?", re.IGNORECASE)
_ACCOUNT = re.compile(r"(?=[A-Za-z_-]{0,64}[0-9])[A-Za-z0-9_-]{6,}")
#: Without a digit, a credential is long, mixes cases or is joined by signs; short plain words describe one ("token: optional").
_CREDENTIAL = re.compile(r"(?=[A-Za-z_-]{0,64}(?:[0-9]|[a-z][A-Z]|[A-Za-z][_-][A-Za-z])|[A-Za-z]{10})[A-Za-z0-9_-]{6,}")
_GROUPED_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3}\b)?")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the ones before it."""
    doubled = str.maketrans("0123456789", "0246813579")
    odd, even = digits[-1::-2], digits[-2::-2].translate(doubled)
    return (sum(map(int, odd)) + sum(map(int, even))) % 10 == 0


def grouped_iban_end(text: str, start: int) -> int | None:
    """Where an IBAN printed in groups of four ends: at the first group with which its check digits are right."""
    if m := _GROUPED_IBAN.match(text, start):
        groups = m[0].split(" ")
        for n in range(4, len(groups) + 1):
            iban = "".join(groups[:n])
            if 15 <= len(iban) <= 34 and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1:
                return start + len(iban) + n - 1
    return None


def account_end(text: str, start: int, cue: str) -> int | None:
    """Where the account number or credential at ``start`` ends, if there is one."""
    if end := grouped_iban_end(text, start):
        return end
    m = (_CREDENTIAL if cue.lower() in CREDENTIAL_CUES else _ACCOUNT).match(text, start)
    return m.end() if m else None


def automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "0", 1))
    found.add_word("://", (":", 3))
    for cue in ACCOUNT_CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, ("cue", len(form)))
    found.make_automaton()
    return found


def find_spans(text: str, anchors) -> list[tuple[int, int, int]]:
    """All ``(start, kind, end)`` in ``text``, sorted; ends are exclusive, in code points.

    Matches of one kind never overlap and are the leftmost ones. A match that fails validation is
    dropped, and the search goes on behind it.
    """
    spans = []
    email = ip = card = account = 0  # where the next match of the kind may start
    for last, (kind, width) in anchors.iter(text):
        at = last - width + 1
        if kind == "0":
            if at >= card:
                if m := _CARD.match(text, at):
                    card = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and luhn(digits):
                        spans.append((at, 2, card))
                else:
                    card = at + 1
            if at >= ip:
                if m := _IP.match(text, at):
                    ip = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
                        spans.append((at, 1, ip))
                else:
                    ip = _DIGITS.match(text, at).end()
        elif kind == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                spans.append((start, 0, email))
        elif kind == "+":
            if (m := _PHONE.match(text, at)) and 10 <= sum(map(str.isdecimal, m[0])) <= 15:
                spans.append((at, 3, m.end()))
        elif kind == ":":
            start = at
            while start > max(0, at - 32) and text[start - 1] in _SCHEME:
                start -= 1
            if start < at and (m := _USER_AND_HOST.match(text, at + 3)):
                spans.append((start, 4, m.end()))
        elif (at >= account and (m := _AFTER_CUE.match(text, last + 1))
              and (end := account_end(text, m.end(), text[at:last + 1]))):
            account = end
            spans.append((m.end(), 5, account))
    return sorted(spans)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: counts per kind, a digest of the base kinds, and all spans.

    Base kinds are email, ip, card and phone. ``address`` is a web address that names a user;
    ``account`` is the identifier after a cue such as ``account:`` or ``password=``. A null or empty
    text has no spans. Repeated rows give repeated rows.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = automaton()
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            digests, listed = [], []
            for text in batch.column(1):
                spans = find_spans(text.as_py(), anchors)
                for kind, column in enumerate(counts):
                    column.append(sum(span[1] == kind for span in spans) if spans else 0)
                base = _listed([span for span in spans if span[1] < 4])
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                listed.append(_listed(spans))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, pa.int64()) for c in counts], pa.array(digests, pa.string()), pa.array(listed, pa.string())],
                names=["id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])

    schema = (f"id {dict(docs.dtypes)[id_col]}, " + ", ".join(f"n_{kind} bigint" for kind in KINDS)
              + ", base_sha256 string, spans string")
    return (docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).mapInArrow(scan, schema)
            .withColumnRenamed("id", id_col))
