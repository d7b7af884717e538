"""A compression-distance toxicity classifier, with one Zstandard dictionary each for toxic and non-toxic text.

Each text is split into windows. A window's hit count is the number of bytes saved by the toxic dictionary,
floor-divided by a calibrated threshold. A text is toxic if it has far more hits than expected for non-toxic text of
the same length. This detects a short toxic passage in a long text while tolerating isolated false positives.

Abusive words are sparse, and on raw characters their savings are masked by random substring matches. The compressor
therefore runs on terms: each word and its stem are encoded as 8-byte hashes, which match either fully or not at all.
For the same reason, both dictionaries share a suffix of common terms and differ only in the discriminative terms of
their class. Every window whose compressed size could differ is compressed with both.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from clickloom.functions.frames import union_by_name
from clickloom.llm.ragged import Ragged, lengths_to_offsets
from clickloom.llm.supervision import (
    IsotonicCalibrator,
    bin_counts,
    labelled_features,
    score_bin,
    clean_labels,
)
from clickloom.llm.workers import map_texts
from clickloom.scratch import materialize

_CHUNK_BYTES = 1 << 20
_WORD = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}]|[^\W_\p{Han}\p{Hiragana}\p{Katakana}]+"
)
# Lowest code point of Han and kana, where each character is treated as a word.
_FIRST_IDEOGRAPH = "\u2e80"
# Byte lookup table mapping ASCII delimiters to spaces. Keeps <, = and >, which NFKC can compose with a combining mark.
_BLANKED = np.array(
    [
        byte if byte > 127 or chr(byte).isalnum() or byte in b"<=>" else ord(" ")
        for byte in range(256)
    ],
    np.uint8,
)
_STEM_LETTERS = 5
_TERM = np.dtype("<i8")
# Zstandard finds no matches at the very end of its input, and stores poorly compressible input uncompressed.
_PADDING = bytes(64)
# Zstandard uses a different match finder for smaller dictionaries, which does not always find the same matches.
_LONG_DICTIONARY_BYTES = 1 << 14
_THRESHOLDS = range(4, 13)
_SKETCH_FACTORS = np.array(
    [[0x1E3779B97F4A7C15], [0x42B2AE3D27D4EB4F], [0x165667B19E3779F9]]
)
# A discriminative term must reach this lift, be statistically significant, and occur in more than one text.
_LEAST_LIFT = 10
_LEAST_G_STATISTIC = 15
_USES_PER_TEXT = 3
_EVEN_SURPRISE = 5.0


def _encode_word(word: str | bytes) -> bytes:
    """Hash a word, prepending the hash of its stem if the word is longer than the stem. Bytes must be ASCII."""
    digest = xxh3_64_digest(word)
    return (
        xxh3_64_digest(word[:_STEM_LETTERS]) + digest
        if len(word) > _STEM_LETTERS
        else digest
    )


def _encode_token(token: bytes) -> bytes:
    """Encode one token, delimited by whitespace or ASCII punctuation, as term hashes."""
    if token.isalnum():
        return _encode_word(token.lower())
    normalized = unicodedata.normalize("NFKC", token.decode()).casefold()
    if normalized.isalpha() and max(normalized) < _FIRST_IDEOGRAPH:
        return _encode_word(normalized)
    return b"".join(map(_encode_word, _WORD.findall(normalized)))


def _extract_terms(texts: Ragged) -> Ragged:
    """Return the terms of each text. Texts are tokenized as a batch, and each distinct token is encoded only once."""
    cleaned = Ragged(_BLANKED[texts.values], texts.offsets).to_binary()
    tokens = pc.ascii_split_whitespace(cleaned.cast(pa.large_string()))
    encoded = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    hashes = Ragged.from_bytes(
        list(map(_encode_token, encoded.dictionary.to_numpy(zero_copy_only=False))),
        _TERM,
    )
    return hashes.take(encoded.indices.to_numpy()).joined(
        lengths_to_offsets(tokens.value_lengths().to_numpy())
    )


def _split_windows(terms: Ragged, size: int) -> tuple[Ragged, np.ndarray]:
    """Return windows of ``size`` terms and each text's window offsets. The last window of a text may be shorter."""
    counts = -(-terms.lengths // size)
    offsets = lengths_to_offsets(counts)
    index_in_text = np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)
    starts = np.repeat(terms.offsets[:-1], counts) + index_in_text * size
    return Ragged(terms.values, np.append(starts, len(terms.values))), offsets


@lru_cache(maxsize=4)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=20,
        hash_log=18,
        chain_log=18,
        search_log=4,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class Dictionaries:
    toxic: bytes
    ordinary: bytes
    window_terms: int

    @cached_property
    def _common_terms(self) -> int:
        """The number of terms in the common suffix of the two dictionaries."""
        return (
            len(commonprefix([self.toxic[::-1], self.ordinary[::-1]])) // _TERM.itemsize
        )

    def _telling(self, windows: Ragged) -> np.ndarray:
        """Return the indices of windows whose compressed size may differ between the two dictionaries.

        A long common suffix yields the same matches at the same offsets in both. Sizes can then differ only if a
        window contains a term from before the suffix, or the suffix's first term, where a match can extend backwards.
        """
        if self._common_terms * _TERM.itemsize < _LONG_DICTIONARY_BYTES:
            return np.arange(len(windows))
        prefixes = [
            np.frombuffer(content, _TERM)[: 1 - self._common_terms]
            for content in (self.toxic, self.ordinary)
        ]
        in_prefix = pc.is_in(
            windows.values, pa.array(np.concatenate(prefixes))
        ).to_numpy(zero_copy_only=False)
        return np.flatnonzero(Ragged(in_prefix, windows.offsets).sums())

    def _savings(self, windows: Ragged) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary over the non-toxic one, clipped at zero."""
        indices = self._telling(windows)
        padded = [
            window + _PADDING
            for window in windows.take(indices)
            .to_binary()
            .to_numpy(zero_copy_only=False)
        ]
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(len, map(_compressor(content).compress, padded)),
                np.int64,
                len(padded),
            )
            for content in (self.ordinary, self.toxic)
        )
        savings = np.zeros(len(windows), np.int64)
        savings[indices] = np.maximum(ordinary_sizes - toxic_sizes, 0)
        return savings

    def hits(self, texts: Ragged, thresholds: Sequence[int]) -> np.ndarray:
        """Return one row per text: its window count, followed by its hit count for each bytes-saved threshold."""
        windows, offsets = _split_windows(_extract_terms(texts), self.window_terms)
        savings = self._savings(windows)
        hits = [
            Ragged(savings // threshold, offsets).sums() for threshold in thresholds
        ]
        return np.column_stack([np.diff(offsets), *hits])


def _raw_scores(hits: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Score excess hits from 0 to 1 using the Poisson log-likelihood ratio."""
    ratio = np.divide(
        hits, expected, out=np.ones(expected.shape), where=hits > expected
    )
    log_likelihood_ratio = np.maximum(expected * (ratio * np.log(ratio) - ratio + 1), 0)
    return log_likelihood_ratio / (log_likelihood_ratio + _EVEN_SURPRISE)


@dataclass(frozen=True)
class ToxicityModel:
    dictionaries: Dictionaries
    threshold: int
    ordinary_rate: float
    calibration: IsotonicCalibrator

    def score_texts(self, texts: Ragged) -> pa.Array:
        window_counts, hits = self.dictionaries.hits(texts, [self.threshold]).T
        return pa.array(
            self.calibration(_raw_scores(hits, window_counts * self.ordinary_rate))
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts are scored as having no hits."""
        return map_texts(self.score_texts, text, "double", _CHUNK_BYTES)


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the labels with the smallest ``doc_id`` hashes, pre-filtering by hash before the per-task top-k."""
    hash_fraction = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    candidates = labels.filter(hash_fraction * labels.count() < 2 * size + 100)
    return materialize(
        candidates.orderBy(hash_fraction, "doc_id").limit(size), "sampled-labels"
    )


def _build_term_profiles(texts: Ragged) -> pa.Array:
    """Return each text's terms, with repeats capped at ``_USES_PER_TEXT``, and three MinHashes for deduplication."""
    capped_terms, sketches = [], []
    for terms in _extract_terms(texts):
        shingles = (
            np.convolve(terms, [1, 3, 5, 7, 11], "valid")
            if len(terms)
            else np.zeros(1, np.int64)
        )
        unique_terms, counts = np.unique(terms, return_counts=True)
        capped_terms.append(np.repeat(unique_terms, np.minimum(counts, _USES_PER_TEXT)))
        sketches.append((shingles * _SKETCH_FACTORS).min(axis=1))
    columns = [
        pa.array(rows, pa.list_(pa.int64())) for rows in (capped_terms, sketches)
    ]
    return pa.StructArray.from_arrays(columns, ["terms", "sketch"])


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Remove near-duplicate texts. Otherwise every word of a heavily duplicated toxic text would appear toxic."""
    profiles = sample.select("label", "features.*").withColumn(
        "text_key", F.xxhash64("label", "terms", "sketch")
    )
    bands = profiles.select("label", "text_key", F.posexplode("sketch")).distinct()
    min_keys = (
        bands.groupBy("label", "pos", "col")
        .agg(F.min("text_key").alias("text_key"))
        .groupBy("text_key")
        .count()
    )
    canonical_keys = min_keys.filter(F.col("count") == len(_SKETCH_FACTORS))
    return (
        profiles.join(canonical_keys, "text_key", "semi")
        .dropDuplicates(["text_key"])
        .select("label", "terms")
    )


def _train_dictionaries(
    sample: DataFrame, dictionary_terms: int, window_terms: int
) -> Dictionaries:
    # Append a null sentinel term to each text so the same aggregation also counts the texts per class.
    term = F.explode(F.array_append("terms", F.lit(None).cast("long"))).alias("term")
    terms = _deduplicate_sample(sample).select("label", term)
    counts = terms.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")
    )
    counts = materialize(
        counts.filter(F.col("toxic") + F.col("ordinary") > _USES_PER_TEXT),
        "term-counts",
    )
    doc_counts = counts.filter(F.col("term").isNull()).first()
    if not (doc_counts and doc_counts.toxic and doc_counts.ordinary):
        return Dictionaries(b"", b"", window_terms)

    def g_component(name: str) -> Column:
        expected = (F.col("toxic") + F.col("ordinary")) * (
            doc_counts[name] / (doc_counts.toxic + doc_counts.ordinary)
        )
        return F.when(
            F.col(name) > 0, 2 * F.col(name) * F.log(F.col(name) / expected)
        ).otherwise(0.0)

    g_statistic = g_component("toxic") + g_component("ordinary")
    toxic_freq = F.col("toxic") / doc_counts.toxic
    ordinary_freq = F.col("ordinary") / doc_counts.ordinary
    is_significant = g_statistic >= _LEAST_G_STATISTIC
    term_class = (
        F.when(is_significant & (toxic_freq >= _LEAST_LIFT * ordinary_freq), "toxic")
        .when(is_significant & (ordinary_freq >= _LEAST_LIFT * toxic_freq), "ordinary")
        .otherwise("common")
    )
    candidates = counts.filter(F.col("term").isNotNull()).withColumn("part", term_class)
    scores = {
        "toxic": g_statistic,
        "ordinary": g_statistic,
        "common": F.least(toxic_freq, ordinary_freq),
    }
    top_terms = union_by_name(
        candidates.filter(F.col("part") == name)
        .orderBy(score.desc(), "term")
        .limit(dictionary_terms // 2)
        for name, score in scores.items()
    ).collect()
    content = {
        name: np.sort(
            np.array([row.term for row in top_terms if row.part == name], _TERM)
        )
        for name in scores
    }
    toxic, ordinary = (
        content[name].tobytes() + content["common"].tobytes()
        for name in ("toxic", "ordinary")
    )
    return Dictionaries(toxic, ordinary, window_terms)


def _calibrate(
    docs: DataFrame, labels: DataFrame, dictionaries: Dictionaries
) -> ToxicityModel:
    """Grid-search the per-window bytes-saved threshold and return the model with the lowest calibration error."""

    def count_hits(texts: Ragged) -> pa.Array:
        return Ragged.of_matrix(dictionaries.hits(texts, _THRESHOLDS)).to_list()

    hit_counts = map_texts(count_hits, "text", "array<long>", _CHUNK_BYTES)
    examples = labelled_features(docs, labels, hit_counts)
    totals = [
        F.coalesce(F.sum(F.col("features")[i]), F.lit(0))
        for i in range(len(_THRESHOLDS) + 1)
    ]
    ordinary_totals = np.array(
        examples.filter(F.col("label") == 0).agg(*totals).first()
    )
    rates = (ordinary_totals + 1) / (ordinary_totals[0] + 1000)

    @F.arrow_udf("array<double>")
    def raw_scores(rows: pa.Array) -> pa.Array:
        hits = rows.flatten().to_numpy().reshape(-1, len(rates))
        return Ragged.of_matrix(
            _raw_scores(hits[:, 1:], hits[:, :1] * rates[1:])
        ).to_list()

    trial_scores = examples.select(
        "label", F.posexplode(raw_scores("features")).alias("trial", "raw")
    )
    bins = (
        trial_scores.groupBy("trial", score_bin(F.col("raw")))
        .agg(*bin_counts())
        .collect()
    )
    models = []
    for trial, (threshold, rate) in enumerate(zip(_THRESHOLDS, rates[1:], strict=True)):
        calibration = IsotonicCalibrator.fit(
            [tuple(row[1:]) for row in bins if row.trial == trial]
        ) or IsotonicCalibrator.ramp(0, 1)
        models.append(ToxicityModel(dictionaries, threshold, rate, calibration))
    return min(models, key=lambda model: model.calibration.error)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    dictionary_terms: int = 4096,
    window_terms: int = 32,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``; 1 is toxic).

    The dictionaries are trained on a sample of at most ``max_examples`` labelled documents, and never on more than
    three quarters of them. The remaining labelled documents calibrate the thresholds. Invalid labels are dropped
    (see ``clean_labels``) and extra columns are ignored. If either class has no examples, no text is flagged as toxic.
    """
    labels = clean_labels(labels)
    sampled = _sample_labels(labels.filter(~F.col("calibrates")), max_examples)
    profiles = map_texts(
        _build_term_profiles,
        "text",
        "struct<terms: array<long>, sketch: array<long>>",
        _CHUNK_BYTES,
    )
    dictionaries = _train_dictionaries(
        labelled_features(docs, sampled, profiles), dictionary_terms, window_terms
    )
    return _calibrate(
        docs, labels.join(F.broadcast(sampled), "doc_id", "anti"), dictionaries
    )
