"""Near-duplicate detection with SimHash: texts that share most of their word shingles get similar fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clickloom.functions.frames import join_null_safe
from clickloom.llm.hamming_trie import find_hamming_pairs
from clickloom.llm.ragged import Ragged
from clickloom.llm.workers import map_texts
from clickloom.operators.graphs import connected_components
from clickloom.scratch import materialize

_SEED = 42
_CHUNK_BYTES = 4 << 20
_SHINGLES_PER_BATCH = 1 << 15


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        bit_votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return np.packbits(bit_votes > 0).tobytes()


def _compute_fingerprints(texts: Ragged, shingle_words: int) -> pa.Array:
    return pa.array(
        np.frombuffer(
            b"".join(
                _compute_fingerprint(text.tobytes(), shingle_words) for text in texts
            ),
            np.int64,
        )
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Shingles count once per occurrence. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words get fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words),
        text,
        "long",
        _CHUNK_BYTES,
    )


def _document_sort_key() -> Column:
    """Build a sort key on ``doc_id``, nulls last, with a text hash to distinguish texts that share an id."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    simhash_df = docs.select(
        _document_sort_key().alias("identity"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return materialize(simhash_df, "fingerprints")


def _assign_duplicate_groups(simhash_df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each row a ``group``. Only distinct fingerprints are searched, so exact duplicates add no search cost."""
    components_df = connected_components(
        find_hamming_pairs(simhash_df, max_distance, spanning=True)
    )
    joined_df = join_null_safe(
        simhash_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
    )
    return joined_df.select(
        "identity", "fingerprint", F.coalesce("component", "fingerprint").alias("group")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (its group's minimum id).

    Groups are the connected components of fingerprints within Hamming distance ``max_distance``. Empty and null texts
    have fingerprint 0 and are grouped like any others, as are rows with a null ``doc_id``. A group with only null ids
    has a null ``component_id``. Duplicate rows are preserved and other columns are ignored.
    """
    groups_df = materialize(
        _assign_duplicate_groups(
            _fingerprint_documents(docs, shingle_words), max_distance
        ),
        "groups",
    )
    component_ids_df = groups_df.groupBy("group").agg(
        F.min("identity.doc_id").alias("component_id")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    members_df = join_null_safe(groups_df, component_ids_df, ["group"])
    return members_df.select(
        "identity.doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate each group from ``near_duplicate_groups``, keeping the row with the lowest ``doc_id`` unchanged.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    simhash_df = _fingerprint_documents(docs, shingle_words)
    counts_df = (
        _assign_duplicate_groups(simhash_df, max_distance)
        .groupBy("group", "identity")
        .count()
    )
    canonical_df = (
        counts_df.groupBy("group")
        .agg(F.min(F.struct("identity", "count")).alias("first"))
        .select("first.*")
    )
    canonical_df = materialize(canonical_df, "kept-documents")
    keyed_df = docs.select(
        _document_sort_key().alias("identity"), F.struct("*").alias("row")
    )

    unique_df = canonical_df.filter(F.col("count") == 1)
    tied_df = canonical_df.filter(F.col("count") > 1)
    result_df = join_null_safe(keyed_df, unique_df, ["identity"], "semi")
    if not tied_df.isEmpty():
        result_df = result_df.union(
            join_null_safe(keyed_df, tied_df, ["identity"], "semi").dropDuplicates(
                ["identity"]
            )
        )
    return result_df.select("row.*")
