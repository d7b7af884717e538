"""Input files archived as a table with one row per line: ``file_name``, 1-based ``line_no`` and ``line_text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.folders import join_path, list_directory, write_text
from clickloom.functions.frames import join_null_safe
from clickloom.scratch import materialize
from clickloom.sources.tsv import RawFiles

_LINES_PER_CHUNK = 250_000
_LINE_KEY = ["file_name", "line_no"]


def archived_files(lines: DataFrame) -> RawFiles:
    """Wrap archived lines as ``RawFiles`` so that they can be parsed directly. Line 1 of each file is its header."""
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line_text").alias("header_text")
    )
    return RawFiles(lines, materialize(headers, "headers"))


def _file_key() -> Column:
    """Hash ``file_name`` into a valid directory name, regardless of its length or special characters."""
    return F.sha2("file_name", 256).alias("file")


def restore_files(
    files: RawFiles, output_dir: str, lines_per_piece: int = _LINES_PER_CHUNK
) -> None:
    """Restore archived files to a directory of text files, for jobs that require file input.

    Large files are split into chunks that each start with the header, so no task has to write an entire large file.
    Files with a missing header are skipped, since their first data line would be mistaken for one.
    """
    data_lines = files.lines.filter(~files.is_header).withColumn(
        "piece", F.floor(F.col("line_no") / lines_per_piece)
    )
    chunk_headers = (
        data_lines.select("file_name", "piece")
        .distinct()
        .join(files.headers, "file_name")
    )
    (
        data_lines.join(files.headers, "file_name", "semi")
        .unionByName(
            chunk_headers.withColumnRenamed("header_text", "line_text"),
            allowMissingColumns=True,
        )
        .select("*", _file_key())
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", F.asc_nulls_first("line_no"))
        .select("file", "piece", "line_text")
        .write.mode("overwrite")
        .partitionBy("file", "piece")
        .text(output_dir)
    )


class RestoredArchive:
    """A directory of text files synced incrementally from an archive. Each line is written exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder)
        self.files_folder = join_path(folder, "files")

    def _recorded(self, subdir: str) -> DataFrame:
        return self.spark.read.parquet(
            *[
                join_path(self._folder, subdir, update_id)
                for update_id in self._updates()
            ]
        )

    def _updates(self) -> list[str]:
        return list_directory(self.spark, join_path(self._folder, "complete"))

    def update(self, lines: DataFrame) -> int:
        """Write the lines not yet restored, from new or existing files. Return the number of source files affected."""
        files = archived_files(lines)
        committed_ids = self._updates()
        new_df = lines.join(files.headers, "file_name", "semi")
        if committed_ids:
            new_df = materialize(
                new_df.join(self._recorded("lines"), _LINE_KEY, "anti"), "new-lines"
            )
            if new_df.isEmpty():
                return 0
        update_id = f"{len(committed_ids):08d}"
        restore_files(
            files._replace(lines=new_df), join_path(self.files_folder, update_id)
        )
        for subdir, df in {
            "lines": new_df.select(*_LINE_KEY),
            "names": new_df.select("file_name").distinct(),
        }.items():
            df.write.parquet(
                join_path(self._folder, subdir, update_id), mode="overwrite"
            )
        write_text(self.spark, join_path(self._folder, "complete", update_id), "")
        return self.spark.read.parquet(
            join_path(self._folder, "names", update_id)
        ).count()

    def with_archived_names(self, df: DataFrame) -> DataFrame:
        """Map ``file_name`` from the restored chunk's path back to the original file name in the archive."""
        keyed_df = df.withColumn(
            "file", F.regexp_extract("file_name", r".*/file=([0-9a-f]{64})/", 1)
        ).drop("file_name")
        name_lookup = (
            self._recorded("names").distinct().select("file_name", _file_key())
        )
        return join_null_safe(keyed_df, name_lookup, ["file"]).select(*df.columns)
