"""File operations not covered by the DataFrame API, for any Hadoop-compatible filesystem."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file, directory or glob, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def full_name(self) -> str:
        """Return the normalized, fully qualified path."""
        return self._store.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        return self._store.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._store.getUri().getScheme() == "file"

    def local_path(self) -> str:
        """Return the absolute path without its scheme."""
        return self._store.makeQualified(self._path).toUri().getPath()

    def partition_columns(self) -> tuple[str, ...] | None:
        """Infer partition columns by descending to the first data file. Return None if that branch has no file."""
        path, columns = self._path, ()
        while self._store.isDirectory(path):
            children = (status.getPath() for status in self._store.listStatus(path))
            path = next(
                (
                    child
                    for child in children
                    if not child.getName().startswith(("_", "."))
                ),
                None,
            )
            if path is None:
                return None
            columns += (path.getName().partition("=")[0],)
        return columns[:-1]

    def all_matches(self) -> list[str]:
        """Return the sorted names matching this glob."""
        return [
            status.getPath().getName()
            for status in self._store.globStatus(self._path) or []
        ]

    def first_and_last_match(self) -> list[str]:
        """Return the first and last names matching this glob in sort order, or an empty list if none match."""
        statuses = self._store.globStatus(self._path)
        return (
            [statuses[index].getPath().getName() for index in (0, len(statuses) - 1)]
            if statuses
            else []
        )

    def last_match(self) -> str | None:
        """Return the last name matching this glob in sort order, or None if none match."""
        names = self.first_and_last_match()
        return names[-1] if names else None

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._store.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small file, failing if it already exists."""
        stream = self._store.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create this directory and delete it when the application exits. Fail if it already exists."""
        self._make_new_folder()
        self._store.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create this directory and delete it when the context exits. Fail if it already exists."""
        self._make_new_folder()
        try:
            yield
        finally:
            self._store.delete(self._path, True)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()
