"""Tests for term extraction in the toxicity classifier. All texts, including the garbled ones, are synthetic."""

import random
import sys
import unicodedata
from types import SimpleNamespace

import pytest
from xxhash import xxh3_64_digest

from clickloom.llm import toxicity
from clickloom.llm.ragged import Ragged
from tests.llm.corpus import EDGE_CASE_TEXTS, prose


def make_text_chunk(texts) -> Ragged:
    return Ragged.from_bytes(
        [None if text is None else text.encode() for text in texts]
    )


def reference_term_hashes(text: str | None) -> bytes:
    terms = []
    for token in (text or "").encode().split():
        for word in toxicity._WORD.findall(
            unicodedata.normalize("NFKC", token.decode()).casefold()
        ):
            terms += [word[:5], word] if len(word) > 5 else [word]
    return b"".join(map(xxh3_64_digest, terms))


def assert_terms_match_reference(texts):
    for text, terms in zip(
        texts, toxicity._extract_terms(make_text_chunk(texts)), strict=True
    ):
        assert terms.tobytes() == reference_term_hashes(text), ascii(text)


@pytest.mark.parametrize(
    "texts", [[], [None], ["", ""], ["?!"], ["cut", "off"], EDGE_CASE_TEXTS * 2]
)
def test_terms_match_reference_on_empty_edge_case_and_duplicate_texts(texts):
    assert_terms_match_reference(texts)


def test_word_boundaries_match_reference_around_punctuation_and_combining_marks():
    rng = random.Random(0)
    ascii_chars = [chr(code) for code in range(128)]
    unicode_chars = "\u0338\u0301\u0323\u030c\u200d\u00a0가\u3099ßİΣﬁ½…’Ａé東かJj"
    assert_terms_match_reference(
        [f"ab{first}{second}cd" for first in ascii_chars for second in unicode_chars]
    )
    assert_terms_match_reference(
        [
            "".join(rng.choices([*ascii_chars, *unicode_chars * 6], k=30))
            for _ in range(3000)
        ]
    )


def test_normalization_matches_reference_for_every_character_inside_word():
    chars = [chr(code) for code in range(sys.maxunicode + 1)]
    assert_terms_match_reference(
        [
            f"a{char}b"
            for char in chars
            if unicodedata.category(char) not in ("Cs", "Cn", "Co")
        ]
    )


def test_word_is_hashed_once_per_chunk_regardless_of_punctuation(monkeypatch):
    hashed_words = []

    def spy_hash(word):
        hashed_words.append(word)
        return xxh3_64_digest(word)

    monkeypatch.setattr(toxicity, "xxh3_64_digest", spy_hash)
    toxicity.Dictionaries(b"", b"", 32).hits(
        make_text_chunk(["zub zub, (zub) zub/zub", 'zub! "zub"'] * 50), [4]
    )
    assert len(hashed_words) == 1


def test_hits_are_independent_of_batching():
    texts = [
        *EDGE_CASE_TEXTS,
        "Snarp, you blurfwit!",
        f"{prose(random.Random(0), 200)} SNARP",
    ]
    dictionaries = toxicity.Dictionaries(
        reference_term_hashes("snarp blurfwit"), b"", 32
    )
    batch_hits = dictionaries.hits(make_text_chunk(texts), [4, 8]).tolist()
    assert batch_hits == [
        dictionaries.hits(make_text_chunk([text]), [4, 8])[0].tolist() for text in texts
    ]
    assert batch_hits[-2][1] > 0


def words(prefix: str, count: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(count)]


def make_dictionaries(
    num_toxic: int, num_ordinary: int, num_common: int
) -> toxicity.Dictionaries:
    vocabularies = [words("t", num_toxic), words("o", num_ordinary)]
    return toxicity.Dictionaries(
        *[
            reference_term_hashes(" ".join(vocabulary + words("c", num_common)))
            for vocabulary in vocabularies
        ],
        32,
    )


def reference_window_counts(dictionaries, text: str | None, thresholds) -> list[int]:
    terms = reference_term_hashes(text)
    windows = [
        terms[offset : offset + 256] + toxicity._PADDING
        for offset in range(0, len(terms), 256)
    ]
    ordinary_compressor, toxic_compressor = map(
        toxicity._compressor, (dictionaries.ordinary, dictionaries.toxic)
    )
    savings = [
        max(
            len(ordinary_compressor.compress(window))
            - len(toxic_compressor.compress(window)),
            0,
        )
        for window in windows
    ]
    return [
        len(windows),
        *[sum(saving // threshold for saving in savings) for threshold in thresholds],
    ]


@pytest.mark.parametrize("common", [0, 10, 1900, 2048])
@pytest.mark.parametrize(
    ("toxic", "ordinary"), [(0, 0), (130, 1), (5, 2048), (2048, 0)]
)
def test_hits_match_brute_force_window_compression(toxic, ordinary, common):
    rng = random.Random(0)
    vocabulary = (
        words("c", 10) * 100 + words("c", 2500) + words("t", 40) + words("o", 20)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[" ".join(rng.choices(vocabulary, k=length % 100)) for length in range(500)],
    ]
    dictionaries = make_dictionaries(toxic, ordinary, common)
    thresholds = [1, 4, 12]
    for batch in (texts, [None, ""], []):
        expected = [
            reference_window_counts(dictionaries, text, thresholds) for text in batch
        ]
        assert (
            dictionaries.hits(make_text_chunk(batch), thresholds).tolist() == expected
        )


def test_skips_compression_for_windows_where_dictionaries_agree(monkeypatch):
    original_compressor = toxicity._compressor
    compressed_windows = []

    def spy_compressor(dictionary):
        def compress(window):
            compressed_windows.append(window)
            return original_compressor(dictionary).compress(window)

        return SimpleNamespace(compress=compress)

    monkeypatch.setattr(toxicity, "_compressor", spy_compressor)
    text = " ".join([*words("c", 321)[1:], *words("x", 320), "t1", "t7"])
    [(num_windows, hits)] = make_dictionaries(10, 10, 2048).hits(
        make_text_chunk([text]), [4]
    )
    assert num_windows == 21 and hits > 0 and len(compressed_windows) == 2
