"""Supplier landing zones, laid out as ``data_path/folder/subfolder/file_name``.

A landing zone exposes a ``listing`` with one row per file, and ``under`` filters it by folder
prefix. Jobs select files from the listing and then ``open`` only those.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from feedgauge.functions.sql import literal
from feedgauge.session import run_in_parallel
from feedgauge.sources.delimited import DelimitedFiles
from feedgauge.sources.local import create_local_dataframe
from feedgauge.sources.text_files import parts_of, read_numbered_lines
from feedgauge.storage.filesystem import Entry, FileSystem
from feedgauge.storage.workspace import Saver, checkpoint, stash

LOCATION_COLUMNS = ("data_path", "folder", "subfolder", "file_name")

_FILE_LISTING_SCHEMA = """data_path string, folder string, folder_ctime timestamp_ntz, subfolder string,
    file_name string, file_ctime timestamp_ntz, revision string, path string, paths array<string>"""

# Matches the first unquoted separator. Pipes are detected so pipe-delimited files can be rejected.
_FIRST_SEPARATOR_PATTERN = r'\A(?:"[^"]*+"|[^",;\t|])*+([,;\t|])'


@dataclass(frozen=True)
class TableLanding:
    """A landing zone that was copied into the tables ``delivery_files`` and ``delivery_lines``."""

    listing: DataFrame
    lines: DataFrame

    def under(self, prefix: str) -> DataFrame:
        files = self.listing.where(f"startswith(folder, {literal(prefix)})")
        return files.selectExpr("*", "string(file_ctime) AS revision")

    def open(self, selected_files: DataFrame, save: Saver = stash) -> DelimitedFiles:
        return DelimitedFiles.from_headers(selected_files, self.lines)


class FolderLanding:
    """A landing zone backed by folders on a file system.

    ``data_paths`` has one folder per supplier, relative to ``root`` if set. A large file may arrive
    as a folder of part files, with the header in the first part. Files are listed regardless of
    name, and a folder with no files yields one row with a null ``file_name``. A file's ``revision``
    changes whenever its size or modification time does.

    By default, the file ID is a hash of the full path, timestamps are modification times, and the
    separator is inferred from the header. Copying a directory tree resets the timestamps, so a
    transfer ``manifest`` with the ``delivery_files`` schema can override all three for the files it
    lists. If the transfer renamed files, ``stored_as`` gives their paths relative to ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_paths: Sequence[str],
        root: str | None = None,
        manifest: DataFrame | None = None,
    ):
        self._spark = spark
        self._manifest = manifest
        self._suppliers = [
            _SupplierFolder(
                spark, data_path, f"{root}/{data_path}" if root else data_path
            )
            for data_path in dict.fromkeys(data_paths)
        ]

    @property
    def listing(self) -> DataFrame:
        return self.under("")

    def under(self, prefix: str) -> DataFrame:
        """List files in folders whose names start with ``prefix``, without scanning the others."""
        folders = [
            (supplier, folder)
            for supplier in self._suppliers
            for folder in supplier.folders(prefix)
        ]
        folder_listings = run_in_parallel(
            self._spark, lambda pair: pair[0].files_in(pair[1]), folders
        )
        listing = self._as_listing(row for rows in folder_listings for row in rows)
        return listing.where(f"startswith(folder, {literal(prefix)})")

    def holding(self, paths: Sequence[str]) -> DataFrame:
        """List only the files identified by the given fully qualified file or part-file paths."""
        return self._as_listing(
            row for supplier in self._suppliers for row in supplier.files_at(paths)
        )

    def open(self, selected_files: DataFrame, save: Saver = stash) -> DelimitedFiles:
        return open_files(selected_files.where("file_name IS NOT NULL"), save)

    def _as_listing(self, rows: Iterable[tuple]) -> DataFrame:
        listing = create_local_dataframe(
            self._spark, rows, _FILE_LISTING_SCHEMA
        ).selectExpr(
            "xxhash64(path) AS file_id",
            "* EXCEPT (path)",
            "CAST(NULL AS string) AS sep",
        )
        if self._manifest is None:
            return listing
        return checkpoint(_apply_manifest(listing, self._manifest))


Landing = TableLanding | FolderLanding


def open_files(selected_files: DataFrame, save: Saver = stash) -> DelimitedFiles:
    """Read files listed as ``(file_id, paths, sep)``, inferring a null ``sep`` from the header."""
    paths_by_file_id = dict(selected_files.select("file_id", "paths").collect())
    lines = read_numbered_lines(selected_files.sparkSession, paths_by_file_id, save)
    headers = lines.where("line_no = 1").selectExpr("file_id", "line AS header")
    inferred_sep_sql = (
        f"nullif(regexp_extract(header, {literal(_FIRST_SEPARATOR_PATTERN)}, 1), '')"
    )
    files = selected_files.join(headers, "file_id", "left").selectExpr(
        "* EXCEPT (paths, sep)", f"coalesce(sep, {inferred_sep_sql}, ',') AS sep"
    )
    return DelimitedFiles.from_headers(checkpoint(files), lines.where("line_no > 1"))


class _SupplierFolder:
    """Lists the files in one supplier's folder as ``_FILE_LISTING_SCHEMA`` rows."""

    def __init__(self, spark: SparkSession, data_path: str, path: str):
        self._data_path = data_path
        self._files = FileSystem(spark, path)
        if not self._files.is_folder(path):
            raise NotADirectoryError(f"The data path {path} is not a folder")
        self._path = self._files.entry(path).path

    def folders(self, prefix: str) -> list[Entry]:
        entries = self._files.children(self._path, hidden=True)
        return [
            entry
            for entry in entries
            if entry.name.startswith(prefix) and entry.is_folder
        ]

    def files_in(self, folder: Entry) -> list[tuple]:
        folder_metadata = self._describe_folder(folder)
        entries = self._files.descendants(folder.path, 2, hidden=True)
        rows = [
            (*folder_metadata, *segments, *self._describe(file))
            for segments, file in entries.items()
        ]
        return rows or [(*folder_metadata, None, None, None, None, folder.path, [])]

    def files_at(self, paths: Sequence[str]) -> Iterator[tuple]:
        base_path = f"{self._path}/"
        split_paths = (
            path.removeprefix(base_path).split("/")
            for path in paths
            if path.startswith(base_path)
        )
        for folder, subfolder, name in {
            tuple(segments[:3]) for segments in split_paths if len(segments) >= 3
        }:
            folder_metadata = self._describe_folder(
                self._files.entry(base_path + folder)
            )
            file = self._files.entry(f"{base_path}{folder}/{subfolder}/{name}")
            yield *folder_metadata, subfolder, name, *self._describe(file)

    def _describe_folder(self, folder: Entry) -> tuple:
        return self._data_path, folder.name, _get_modified_time(folder)

    def _describe(self, file: Entry) -> tuple:
        parts = parts_of(self._files, file)
        modified_at = _get_modified_time(file)
        latest_modified_at = max(map(_get_modified_time, parts), default=modified_at)
        revision = (
            f"{sum(part.n_bytes for part in parts)} bytes at {latest_modified_at}"
        )
        return modified_at, revision, file.path, [part.path for part in parts]


def _get_modified_time(entry: Entry) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=entry.modified_ms)


def _apply_manifest(listing: DataFrame, manifest: DataFrame) -> DataFrame:
    join_key_sql = f"concat_ws('/', {', '.join(LOCATION_COLUMNS)}) AS stored_as"
    if "stored_as" not in manifest.columns:
        manifest = manifest.selectExpr("*", join_key_sql)
    override_columns = (
        *LOCATION_COLUMNS,
        "file_id",
        "folder_ctime",
        "file_ctime",
        "sep",
    )
    return (
        listing.selectExpr("*", join_key_sql)
        .alias("found")
        .join(manifest.alias("stated"), "stored_as", "left")
        .selectExpr(
            "paths",
            "revision",
            *(
                f"coalesce(stated.{column}, found.{column}) AS {column}"
                for column in override_columns
            ),
        )
    )
