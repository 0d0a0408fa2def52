"""What a piece of text looks like, as a few numbers: shares of repeats, capitals, symbols and so on.

The quality ranking describes whole documents this way, the line labeller single lines.
"""

from __future__ import annotations

from operator import eq

SYMBOLS = "#*$%&|<>!{}=~^"
FEATURES = ("words", "word_length", "distinct", "repeats", "capitals", "symbols", "short", "stops", "digits")


def text_shape(text: str) -> list[float]:
    """One number per entry of ``FEATURES``; all 0 for a text without words."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * len(FEATURES)
    symbols = sum(map(text.count, SYMBOLS))
    return [
        min(n, 200) / 200,
        min((len(text) - n + 1) / n, 40) / 10,
        len(set(words)) / n ** 0.8,
        sum(map(eq, words, words[1:])) / n,
        sum(map(str.isupper, words)) / n,
        min(symbols / n, 4.0),
        sum(len(w) < 2 for w in words) / n,
        min(text.count(".") / n, 1.0),
        sum(map(str.isdecimal, words)) / n,
    ]
