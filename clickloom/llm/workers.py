"""Utilities for running this package's vectorized code on Spark executors."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path, resolve_hadoop_path
from clickloom.llm.ragged import Ragged, lengths_to_offsets
from clickloom.scratch import get_application_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to all current and future executors. Skipped for a zip, which is already distributed."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        path = join_path(get_application_dir(spark), "clickloom-library.zip")
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(file_system.create(hadoop_path, True)) as stream:
            stream.write(buffer.getvalue())
        sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
        _shipped_to.add(sc.applicationId)


def map_texts(
    func: Callable[[Ragged], pa.Array],
    text: Column | str,
    return_type: str,
    chunk_bytes: int,
) -> Column:
    """Apply ``func`` as an Arrow UDF to chunks of whole UTF-8 encoded texts, producing one result per text.

    ``chunk_bytes`` bounds the working memory. Null texts are passed as empty texts, and invalid UTF-8 bytes as the
    Unicode replacement character.
    """
    ship_library(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in Ragged.from_binary(texts).chunks(chunk_bytes)]
        )

    return process_batch(F.make_valid_utf8(text))


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    get_row_sizes: Callable[[pa.RecordBatch], np.ndarray],
    target_size: int,
) -> Iterator[pa.RecordBatch]:
    """Merge or split batches so that their row sizes sum to ``target_size``, within one row. Preserves row order."""
    pending, remaining = [], target_size
    for batch in batches:
        offsets = lengths_to_offsets(get_row_sizes(batch))
        start = 0
        while start < batch.num_rows:
            end = min(
                batch.num_rows,
                int(np.searchsorted(offsets, offsets[start] + remaining)),
            )
            pending.append(batch.slice(start, end - start))
            remaining = remaining - (offsets[end] - offsets[start])
            start = end
            if remaining <= 0:
                yield _concat_batches(pending)
                pending, remaining = [], target_size
    if pending:
        yield _concat_batches(pending)


def read_tokenizer(name: str | Path) -> bytes:
    """Read a tokenizer file by path, or by name from ``$TOKENIZER_DIR``. Tasks receive the content, not the path."""
    path = Path(name)
    return (
        path if path.exists() else Path(os.environ.get("TOKENIZER_DIR", ""), path)
    ).read_bytes()
