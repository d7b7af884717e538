import random
import re
import string
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from clickloom.llm import queries
from clickloom.llm.hamming_trie import find_hamming_pairs
from clickloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bit_columns = zip(
        *[f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    )
    return int(
        "".join("01"[2 * bits.count("1") > len(shingles)] for bits in bit_columns)
        or "0",
        2,
    )


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    groups = {value: {value} for value in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    doc_fingerprints = [
        (doc_id, value) for (doc_id, _), value in zip(rows, fingerprints, strict=True)
    ]
    for doc_id, value in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, other in doc_fingerprints
            if other in groups[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(member_ids, default=None)


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def make_clustered_fingerprints(count: int, bits: range) -> list[int]:
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 3)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return list(set(fingerprints))


@pytest.mark.parametrize(
    ("distance", "node_keys", "bits"),
    [
        (0, 1000, range(64)),
        (2, 1000, range(64)),
        (5, 1000, range(64)),
        (3, 60, range(20, 44)),
    ],
)
def test_trie_finds_exactly_the_pairs_within_hamming_distance(
    spark, distance, node_keys, bits
):
    fingerprints = make_clustered_fingerprints(600, bits)
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints] * 2 + [(None,)], "fingerprint long"
    )
    expected = [
        sorted(map(signed, (a, b)))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= distance
    ]
    assert_rows_equal(
        find_hamming_pairs(fingerprints_df, distance, node_keys=node_keys), expected
    )


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(1)
    original = prose(rng, 40_000)
    null_id_text = prose(rng, 30)
    near_duplicates = [
        (100 + edit_size, f"{original} {prose(rng, edit_size)}")
        for edit_size in range(4)
    ]
    duplicate_id_rows = [
        (200, prose(rng, 30)),
        (200, prose(rng, 30)),
        (201, "Twice  over"),
        (201, "Twice  over"),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *near_duplicates,
        *duplicate_id_rows,
        (None, null_id_text),
        (None, null_id_text),
        (None, "twice over"),
    ]


def test_groups_match_reference_on_edge_cases(splitting_spark, odd_rows):
    docs_df = with_conflicting_columns(
        documents(splitting_spark, odd_rows), "fingerprint", "group", "identity"
    )
    assert_rows_equal(near_duplicate_groups(docs_df), reference_groups(odd_rows))


def test_deduplication_keeps_one_row_per_group(spark, odd_rows):
    docs_df = with_conflicting_columns(
        documents(spark, odd_rows), "identity", "row", "count"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (0, *range(4, 12), 100, 200, 200, 201, None)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )


def test_groups_match_reference_on_sample_data(spark, sample_dir, sample_texts):
    assert_rows_equal(
        queries.simhash_groups(spark, sample_dir),
        reference_groups(sample_texts.items()),
    )
