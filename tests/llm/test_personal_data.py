"""Forms in which account numbers and credentials are written; all of them are made up for the test."""

from __future__ import annotations

import pytest

from tessera.llm.pii import automaton, find_spans


@pytest.mark.parametrize("text, found", [
    ('{"password": "abc12345"}', "abc12345"),
    ("IBAN: DE89 3704 0044 0532 0130 00 by May", "DE89 3704 0044 0532 0130 00"),
    ("IBAN: AT61 1904 3002 3457 3201 is mine", "AT61 1904 3002 3457 3201"),
    ("account number: 12345678", "12345678"),
    ("Account no.: 12345678", "12345678"),
    ("account_number=12345678", "12345678"),
    ("password: correcthorse", "correcthorse"),
    ("IBAN: DE88 3704 0044 0532 0130 00", None),
    ("account: pending", None),
    ("password: required", None),
    ("token: optional", None),
    ("secret=openSesame", "openSesame"),
    ("api_key: blue-door", "blue-door"),
])
def test_account_forms(text, found):
    accounts = [text[start:end] for start, kind, end in find_spans(text, automaton()) if kind == 5]
    assert accounts == ([found] if found else [])
