"""Listing, renaming and small text file I/O on any file system accessible to Spark."""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession

# Replaced data is moved to a sibling directory with this name and is never deleted.
BACKUP_FOLDER = "_replaced"


class Entry:
    """A file or directory with a fully qualified ``path`` and lazily fetched metadata."""

    def __init__(self, path: str, statuses: Sequence, position: int):
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self._statuses = statuses
        self._position = position

    @property
    def is_folder(self) -> bool:
        return self._status.isDirectory()

    @property
    def modified_ms(self) -> int:
        return self._status.getModificationTime()

    @property
    def n_bytes(self) -> int:
        return self._status.getLen()

    @cached_property
    def _status(self):
        return self._statuses[self._position]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def is_hidden(name: str) -> bool:
    """Return whether Spark readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


def has_unicode_names(spark: SparkSession) -> bool:
    """Return whether the JVM's locale supports non-ASCII file names."""
    system = getattr(spark.sparkContext._gateway.jvm, "java.lang.System")
    return system.getProperty("sun.jnu.encoding") == "UTF-8"


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def entry(self, path: str) -> Entry:
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        status = self._fs.getFileStatus(self._path(path))
        return Entry(status.getPath().toString(), [status], 0)

    def children(self, directory: str, hidden: bool = False) -> list[Entry]:
        """List a directory's entries sorted by name. The list is empty if it is not a directory."""
        return list(self.descendants(directory, 1, hidden).values())

    def descendants(
        self, directory: str, depth: int, hidden: bool = False
    ) -> dict[tuple[str, ...], Entry]:
        """Return the entries exactly ``depth`` levels deep, keyed by relative path components.

        Names that Spark treats as hidden (``_x`` and ``.x``) are included only if ``hidden`` is set.
        Each level is listed in one JVM call, and all paths are fetched in one more.
        """
        if not self.is_folder(directory):
            return {}
        root = self._fs.makeQualified(self._path(directory))
        to_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths
        statuses = self._fs.listStatus(root)
        for _ in range(depth - 1):
            statuses = self._fs.listStatus(to_paths(statuses))
        to_scala_seq = self._java("scala.collection.immutable.ArraySeq").unsafeWrapArray
        joined_paths = to_scala_seq(to_paths(statuses)).mkString("\0")

        prefix = root.toString().rstrip("/") + "/"
        entries = {}
        for position, path in enumerate(
            joined_paths.split("\0") if joined_paths else []
        ):
            components = tuple(path.removeprefix(prefix).split("/"))
            if len(components) == depth and (
                hidden or not any(map(is_hidden, components))
            ):
                entries[components] = Entry(path, statuses, position)
        return {components: entries[components] for components in sorted(entries)}

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths matching a Hadoop glob, including hidden paths."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def walk(self, directory: str) -> Iterator[tuple[str, Entry]]:
        """Recursively yield ``(relative_path, entry)`` for each non-hidden file in a directory."""
        for child in self.children(directory):
            if child.is_folder:
                yield from (
                    (f"{child.name}/{subpath}", file)
                    for subpath, file in self.walk(child.path)
                )
            else:
                yield child.name, child

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def copy(self, source: str, target: str) -> None:
        """Copy a file with any name to a new path, which may be on another file system."""
        # Hadoop cannot build the checksum path for a local file with a colon in its name.
        source_fs = (
            self._fs.getRawFileSystem() if self._fs.getScheme() == "file" else self._fs
        )
        destination = self._path(target)
        in_stream = source_fs.open(self._path(source))
        out_stream = destination.getFileSystem(self._conf).create(destination, False)
        self._java("org.apache.hadoop.io.IOUtils").copyBytes(
            in_stream, out_stream, self._conf, True
        )

    def move(self, source: str, target: str) -> None:
        """Rename a path, creating parent directories. Assumes nothing else writes to ``target``."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    def publish(self, source: str, target: str, replace: bool = False) -> None:
        """Atomically publish a completed file or directory. Only files can be replaced."""
        if not replace and self.exists(target):
            raise FileExistsError(f"{target} already exists")
        rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        context_class = self._java("org.apache.hadoop.fs.FileContext")
        context = context_class.getFileContext(self._fs.getUri(), self._conf)
        context.rename(self._path(source), destination, options)

    def swap(self, source: str, target: str) -> None:
        """Replace ``target`` with completed output, backing up the old data to ``_replaced``.

        On failure, the old data is restored. If the process crashes between the two renames,
        ``current`` resolves to the backup.
        """
        backup_path = _get_backup_path(target)
        if self.exists(target):
            self._retire(backup_path)
            self.move(target, backup_path)
        try:
            self.publish(source, target)
        except BaseException:
            if self.current(target) == backup_path:
                self.move(backup_path, target)
            raise
        self._retire(backup_path)

    def current(self, path: str) -> str:
        """Return ``path``, or its backup path if an interrupted ``swap`` left the data there."""
        backup_path = _get_backup_path(path)
        return (
            backup_path if not self.exists(path) and self.exists(backup_path) else path
        )

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique, hidden staging path under ``parent`` and clean it up on exit."""
        staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(staging_dir))
        try:
            yield f"{staging_dir}/output"
        finally:
            self._fs.delete(self._path(staging_dir), True)

    def _retire(self, backup_path: str) -> None:
        if self.exists(backup_path):
            self.move(backup_path, f"{backup_path}-{uuid.uuid4().hex}")

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)


def _get_backup_path(path: str) -> str:
    parent, name = posixpath.split(path)
    return posixpath.join(parent, BACKUP_FOLDER, name)
