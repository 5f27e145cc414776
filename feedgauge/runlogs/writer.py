"""Write job run logs using the file naming and line format that this package parses."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import SparkSession

from feedgauge.functions.log_lines import FAILURE_MARKER
from feedgauge.storage.filesystem import FileSystem


class RunLog:
    """Context manager that logs a run under ``output_dir/logs``, including uncaught exceptions.

    The file is written after every line, so a killed run still leaves a record of its progress.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, script: str, site: str = "feedgauge"
    ):
        started_at = datetime.now()
        file_name = f"{started_at:%Y%m%d-%H%M%S}-{site}-jobs__{script}.log"
        self.path = f"{output_dir}/logs/{started_at:%Y_%m_%d}/{site}/jobs/{file_name}"
        self._script = script
        self._files = FileSystem(spark, self.path)
        self._lock = threading.Lock()
        self._text = (
            self._files.read_text(self.path) if self._files.exists(self.path) else ""
        )

    def __enter__(self) -> "RunLog":
        self.info(f"launching {self._script}")
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        if error is None:
            self.info(f"finished {self._script}")
        else:
            self.error(f"{self._script} is incomplete: {error}")

    def info(self, message: str) -> None:
        self._write("INFO", message)

    def error(self, message: str) -> None:
        self._write("ERROR", f"{FAILURE_MARKER} {message}")

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Log the start of a stage and its completion or failure."""
        self.info(f"stage start: {name}")
        try:
            yield
        except Exception as error:
            self.error(f"stage {name} failed: {error}")
            raise
        self.info(f"stage end: {name}")

    def _write(self, level: str, message: str) -> None:
        with self._lock:
            self._text += (
                f"{datetime.now():%Y%m%d %H:%M:%S} - __main__ -{level} - {message}\n"
            )
            self._files.write_text(self.path, self._text)
