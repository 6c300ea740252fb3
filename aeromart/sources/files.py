"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from aeromart.errors import InputError

SUPERSEDED_DIR = "_superseded"

# URIs of the directories created by this application.
_OWN_FOLDERS: set[str] = set()


@contextmanager
def existing_input(path: str) -> Iterator[None]:
    """Re-raise Spark's errors for missing input at ``path`` as :class:`InputError`."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(f"no input file at {path}") from error
        raise


class Folder:
    """A directory identified by a path or URI. Names passed to the methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(location)
        self._file_system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._file_system.makeQualified(root).toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the full URI of an entry."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._file_system.exists(self._entry(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._file_system.globStatus(self._entry(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically; raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.draft-{uuid4().hex}"
        stream = self._file_system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry; raises ``FileExistsError`` instead of overwriting the destination."""
        if self.exists(new_name) or not self._file_system.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def move(self, name: str, new_name: str) -> None:
        """Like :meth:`rename`, but create any missing parent directories first."""
        self._file_system.mkdirs(self._entry(new_name).getParent())
        self.rename(name, new_name)

    def claim(self, name: str) -> None:
        """Register a directory as owned by this application before creating it. Existing directories are not claimed."""
        if not self.is_own(name) and not self.exists(name):
            _OWN_FOLDERS.add(self.path(name))

    def is_own(self, name: str) -> bool:
        """Return whether an entry is, or is inside, a directory created by this application."""
        parts = self.path(name).split("/")
        return any(
            "/".join(parts[:depth]) in _OWN_FOLDERS
            for depth in range(1, len(parts) + 1)
        )

    def discard(self, name: str) -> None:
        """Delete an entry if this application owns it; otherwise archive it under ``SUPERSEDED_DIR``."""
        if self.is_own(name):
            self._file_system.delete(self._entry(name), True)
            _OWN_FOLDERS.discard(self.path(name))
        elif self.exists(name):
            self.move(
                name,
                f"{SUPERSEDED_DIR}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}/{name}",
            )

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted on application exit, and return its URI."""
        name = f"{prefix}-{uuid4().hex}"
        self.claim(name)
        self._file_system.mkdirs(self._entry(name))
        self._file_system.deleteOnExit(self._entry(name))
        return self.path(name)

    def _entry(self, name: str):
        return self._path_class(self.path(name))
