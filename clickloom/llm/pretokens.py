"""Batch pre-tokenization of UTF-8 text for a byte-level BPE tokenizer. Merges only apply within a pre-token.

A pre-token is an English contraction, a run of letters, digits or other symbols with at most one leading space,
a run of whitespace, or one of the tokenizer's added tokens.
"""

import re
from typing import Any

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from clickloom.llm.ragged import Ragged

_LETTER, _DIGIT, _SIGN, _SPACE, _UNSEEN = range(5)
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _DIGIT: "1", _SIGN: "!"}
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


def bytes_to_unicode() -> list[str]:
    """Map each byte to its byte-level vocabulary character: itself if visible, else the next unused code point."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


def is_plain_byte_bpe(config: dict[str, Any]) -> bool:
    """Check whether a tokenizer config is byte-level BPE with default pre-tokenization and no text normalization."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(model.get(option) for option in model_options)
        and all(char in model["vocab"] for char in bytes_to_unicode())
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in token_options
        )
        and len({token.get("normalized") for token in config["added_tokens"]}) <= 1
    )


class PreTokenizer:
    """Vectorized pre-tokenizer that operates on the bytes of a batch of texts."""

    def __init__(self, config: dict[str, Any]):
        self.added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.added, key=len, reverse=True)
        self._added_pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        self._library = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)
        self._ascii_kinds = self._kinds_of(np.arange(128)).tobytes() + bytes(128)

    def split(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Split valid UTF-8 texts and return all pre-tokens, plus each text's offsets into them."""
        data = texts.values
        raw_bytes = texts.values.tobytes()
        added_spans = self._find_added(raw_bytes, texts.offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[[offset for span in added_spans for offset in span]] = True

        char_classes = self._byte_kinds(data, raw_bytes)
        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        self._detach_last_spaces(data, char_classes == _SPACE, is_boundary, is_start)
        self._mark_contractions(data, is_boundary, is_start)
        for start, end in added_spans:
            is_start[start + 1 : end] = False
        return texts.split(is_start[:-1])

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing ``tokenizers``, so that both use the same Unicode version."""
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNSEEN]
        ).tolist():
            matching_classes = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(self._library.pre_tokenize_str(example + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, _SPACE)
        return self._kinds[code_points]

    def _byte_kinds(self, data: np.ndarray, raw_bytes: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            raw_bytes.translate(self._ascii_kinds), np.uint8
        ).copy()
        lead_positions = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[lead_positions]
        for width, min_lead, max_lead in (
            (2, 0xC0, 0xDF),
            (3, 0xE0, 0xEF),
            (4, 0xF0, 0xF7),
        ):
            positions = lead_positions[
                (lead_bytes >= min_lead) & (lead_bytes <= max_lead)
            ]
            code_points = data[positions].astype(np.int64) - min_lead
            for offset in range(1, width):
                code_points = code_points << 6 | data[positions + offset] & 0x3F
            code_point_classes = self._kinds_of(code_points)
            for offset in range(width):
                char_classes[positions + offset] = code_point_classes
        return char_classes

    def _find_added(
        self, raw_bytes: bytes, offsets: np.ndarray
    ) -> list[tuple[int, int]]:
        if not any(token in raw_bytes for token in self.added):
            return []
        bounds = offsets.tolist()
        return [
            m.span()
            for span in zip(bounds, bounds[1:])
            for m in self._added_pattern.finditer(raw_bytes, *span)
        ]

    @staticmethod
    def _detach_last_spaces(
        data: np.ndarray,
        is_space: np.ndarray,
        is_boundary: np.ndarray,
        is_start: np.ndarray,
    ) -> None:
        """Split off the last whitespace before a pre-token: a space prefixes it, any other is its own pre-token."""
        is_run_end = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_prefix_space = is_run_end & (data[:-1] == ord(" "))
        is_start[1:-1] &= ~is_prefix_space
        is_start[:-2] |= is_prefix_space
        other_positions = np.flatnonzero(is_run_end & ~is_prefix_space)
        while (is_continuation := data[other_positions] & 0xC0 == 0x80).any():
            other_positions -= is_continuation
        is_start[other_positions] = True

    @staticmethod
    def _mark_contractions(
        data: np.ndarray, is_boundary: np.ndarray, is_start: np.ndarray
    ) -> None:
        apostrophes = np.flatnonzero(is_start[:-1] & (data == ord("'")))
        for contraction in _CONTRACTIONS:
            positions = apostrophes
            for offset in range(1, len(contraction)):
                positions = positions[~is_boundary[positions + offset]]
                positions = positions[data[positions + offset] == contraction[offset]]
            is_start[positions + 1] = False
            is_start[positions + len(contraction)] = True
