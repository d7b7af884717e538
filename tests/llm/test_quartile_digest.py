import math
import random
import zlib
from itertools import combinations

from pyspark.sql import functions as F

from clickloom.llm.quartile_digest import (
    MAX_DISTANCE,
    digest_distance,
    digest_similarity,
    quartile_digest,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

FACTORS = [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51]


def plain_digest(text) -> str:
    data = (text or "").encode()
    padded, counts = data + bytes(4), [0] * 256
    for i in range(len(data)):
        for (second, third), factor, final_factor in zip(
            combinations(range(1, 5), 2), FACTORS, reversed(FACTORS)
        ):
            mixed = (
                (padded[i] << 16 | padded[i + second] << 8 | padded[i + third])
                * factor
                % 2**32
            )
            counts[(mixed ^ mixed >> 15) * final_factor % 2**32 >> 24] += 1
    quartiles = sorted(counts)[63:192:64]
    levels = "".join(
        str(sum(count > quartile for quartile in quartiles)) for count in counts
    )
    return f"{zlib.crc32(data) % 256:02x}{round(4 * math.log2(len(data) + 1)):02x}{int(levels, 4):0128x}"


def reference_distance(left: str, right: str) -> int:
    levels = [
        [int(digest[4:], 16) >> shift & 3 for shift in range(0, 512, 2)]
        for digest in (left, right)
    ]
    length_code_diff = abs(int(left[2:4], 16) - int(right[2:4], 16))
    bucket_distance = sum((0, 1, 2, 6)[abs(a - b)] for a, b in zip(*levels))
    return (
        bucket_distance
        + 6 * min(max(length_code_diff - 1, 0), 16)
        + (left[:2] != right[:2])
    )


def test_digests_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(0), 4000)]
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(texts)), "left", "right"
    )
    assert [
        row[0] for row in docs_df.select(quartile_digest("text")).collect()
    ] == list(map(plain_digest, texts))
    assert documents(spark, []).select(quartile_digest("text")).collect() == []


def test_distances_are_bounded_and_match_reference(spark):
    rng = random.Random(0)
    digests = [
        "0" * 132,
        "f" * 132,
        *map(plain_digest, EDGE_CASE_TEXTS),
        *[rng.randbytes(66).hex() for _ in range(5)],
    ]
    pairs_df = spark.createDataFrame(
        [*combinations(digests, 2), (None, digests[0])], "left string, right string"
    )
    *rows, null_row = pairs_df.select(
        "*", digest_distance("left", "right"), digest_similarity("left", "right")
    ).collect()
    assert rows[0][2:] == (MAX_DISTANCE, 0) and null_row[2:] == (None, None)
    for left, right, distance, similarity in rows:
        assert (
            distance == reference_distance(left, right)
            and 0 <= similarity <= 1
            and (similarity == 1) == (left == right)
        )


def test_similarity_decreases_as_more_text_is_replaced(spark):
    original = prose(random.Random(1), 300)
    replacement = prose(random.Random(2), 300)
    edits = [
        (num_chars, original[: len(original) - num_chars] + replacement[:num_chars])
        for num_chars in (0, 30, 500, len(original))
    ]
    similarity_col = digest_similarity(
        quartile_digest("text"), quartile_digest(F.lit(original))
    )
    unchanged, small_edit, large_edit, fully_replaced = (
        row[0] for row in documents(spark, edits).select(similarity_col).collect()
    )
    assert (
        1 == unchanged > small_edit > 0.9 and small_edit > large_edit > fully_replaced
    )


def test_suffix_of_long_text_affects_digest(spark):
    docs_df = documents(
        spark, enumerate([LONG_TEXT + "x" * 50_000, LONG_TEXT + "y" * 50_000])
    )
    assert (
        len({row[0][4:] for row in docs_df.select(quartile_digest("text")).collect()})
        == 2
    )
