"""Language-agnostic document statistics that distinguish prose from menus, spam, noise and repetitive text."""

import math
import string
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np

from clickloom.llm.ragged import Ragged

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "prose_marks": _PROSE_PUNCTUATION.encode(),
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(
        None, f"{_PROSE_PUNCTUATION}!?".encode()
    ),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for chars in _BYTE_CLASSES.values()] for byte in range(256)],
    np.float64,
)
# Count repeated bigrams within windows of this many words; otherwise any long text would look repetitive.
_WINDOW_WORDS = 500
_SENTENCE_ENDS = (b".", b"?", b'"')

STATISTICS = (
    *_BYTE_CLASSES,
    "finished_lines",
    "repeated_lines",
    "repeated_word_pairs",
    "commonest_word",
    "short_words",
    "compressibility",
    "word_length",
    "size",
)


def _count_repeated_bigrams(words: list[bytes]) -> int:
    windows = (
        words[start : start + _WINDOW_WORDS + 1]
        for start in range(0, len(words), _WINDOW_WORDS)
    )
    return sum(len(window) - 1 - len(set(pairwise(window))) for window in windows)


def _compute_statistics(byte_values: np.ndarray) -> list[float]:
    text = byte_values.tobytes()
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    if not words:
        return [0.0] * len(STATISTICS)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    ratios = [
        *np.bincount(byte_values, minlength=256) @ _BYTE_CLASS_MATRIX / len(text),
        sum(len(line) for line in lines if line.endswith(_SENTENCE_ENDS))
        / sum(map(len, lines)),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
        _count_repeated_bigrams(words) / len(words),
        (max(Counter(words).values()) - 1) / len(words),
        np.count_nonzero(word_lengths <= 3) / len(words),
        max(0.0, 1 - len(zlib.compress(text, 1)) / len(text)),
    ]
    return [*ratios, math.log(word_lengths.sum() / len(words)), math.log(len(text))]


def text_statistics(texts: Ragged) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: ratios in [0, 1], followed by two log-scaled features.

    Texts with no words produce a row of zeros.
    """
    return np.array([_compute_statistics(text) for text in texts], np.float64).reshape(
        -1, len(STATISTICS)
    )
