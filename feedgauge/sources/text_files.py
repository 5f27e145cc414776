"""Read text files with line numbers, without forcing each file into a single task."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from feedgauge.functions.sql import exprs
from feedgauge.operators.lookup import lookup_join
from feedgauge.session import run_in_parallel
from feedgauge.sources.local import create_local_dataframe
from feedgauge.storage.filesystem import Entry, FileSystem, escape_glob, is_hidden
from feedgauge.storage.workspace import Saver, get_shared_folder, stash


def parts_of(fs: FileSystem, entry: Entry) -> list[Entry]:
    """Return a directory's part files sorted by name, or the entry itself if it is a file."""
    if not entry.is_folder:
        return [entry]
    return [part for part in fs.children(entry.path) if not part.is_folder]


def read_numbered_lines(
    spark: SparkSession,
    paths_by_file_id: Mapping[int, Sequence[str]],
    materialize: Saver = stash,
) -> DataFrame:
    """Read UTF-8 files as ``(file_id, line_no, line)``, given their fully qualified part paths.

    Files that Spark would skip or fail to open because of their name are read from temporary copies.
    """
    parts = [
        (file_id, path) for file_id, paths in paths_by_file_id.items() for path in paths
    ]
    shared_fs = FileSystem(spark, get_shared_folder(spark))
    with shared_fs.staging(get_shared_folder(spark)) as staging_path:

        def copy_to_staging(part_no: int) -> tuple[int, str]:
            path = parts[part_no][1]
            extension = re.search(r"(\.[a-z0-9]+)?\Z", path)[0]
            FileSystem(spark, path).copy(path, f"{staging_path}/{part_no}{extension}")
            return part_no, shared_fs.entry(f"{staging_path}/{part_no}{extension}").path

        unreadable_parts = [
            i for i, (_, path) in enumerate(parts) if not _is_readable_by_spark(path)
        ]
        copies = dict(run_in_parallel(spark, copy_to_staging, unreadable_parts))
        input_parts = [
            (file_id, i, copies.get(i, path)) for i, (file_id, path) in enumerate(parts)
        ]
        text_df = _reader(spark).text([escape_glob(path) for _, _, path in input_parts])
        parts_df = create_local_dataframe(
            spark, input_parts, "file_id bigint, part_no int, path string"
        )
        return _numbered(text_df, parts_df, materialize)


def read_log_folder(spark: SparkSession, log_dir: str) -> tuple[DataFrame, DataFrame]:
    """Build the ``log_files`` and ``run_logs`` tables from all ``.log`` files under ``log_dir``.

    Spark lists the files, using the executors for large directories, and skips hidden paths.
    """
    fs = FileSystem(spark, log_dir)
    if not fs.is_folder(log_dir):
        raise NotADirectoryError(f"{log_dir} is not a folder")
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.log"}
    # Order matters: a log created between the two listings appears empty, with no orphaned lines.
    text_df = _reader(spark).options(**read_options).text(escape_glob(log_dir))
    files_df = (
        spark.read.format("binaryFile")
        .options(**read_options)
        .load(escape_glob(log_dir))
    )
    log_path = f"substr(path, {len(fs.entry(log_dir).path.rstrip('/')) + 2})"
    logs_df = files_df.selectExpr(
        f"xxhash64({log_path}) AS log_id", f"{log_path} AS log_path", "path"
    )
    lines_df = _numbered(
        text_df, logs_df.selectExpr("log_id AS file_id", "0 AS part_no", "path"), stash
    )
    return logs_df.drop("path"), lines_df.withColumnRenamed("file_id", "log_id")


def _is_readable_by_spark(path: str) -> bool:
    name = path.rpartition("/")[2]
    return not (is_hidden(name) or ":" in name or name.endswith("._COPYING_"))


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(
        lineSep="\n", ignoreCorruptFiles=False, ignoreMissingFiles=False
    )


def _numbered(text_df: DataFrame, parts_df: DataFrame, materialize: Saver) -> DataFrame:
    """Assign 1-based line numbers per file. ``parts_df`` holds ``(file_id, part_no, path)``.

    Spark reads large files as multiple input splits. Lines get consecutive positions within their
    split, which are converted to line numbers using the line counts of the preceding splits.
    """
    # Materialize the scan, because a second one might use different split boundaries.
    lines_df = materialize(
        text_df.selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split_start",
            "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
            "monotonically_increasing_id() AS position",
            r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
        )
    )
    offsets_df = (
        lines_df.groupBy("split", "uri", "split_start")
        .agg(*exprs("max(position) AS last_position", "count(*) AS n_lines"))
        .selectExpr("*", "url_decode(replace(uri, '+', '%2B')) AS path")
        .join(parts_df, "path", "left")
        .selectExpr(
            "split",
            "coalesce(file_id, raise_error('Unexpected file ' || path)) AS file_id",
            """sum(n_lines) OVER (PARTITION BY file_id ORDER BY part_no, split_start)
                - last_position AS shift""",
        )
    )
    return lookup_join(
        lines_df.select("split", "position", "line"), offsets_df, ["split"]
    ).selectExpr("file_id", "position + shift AS line_no", "line")
