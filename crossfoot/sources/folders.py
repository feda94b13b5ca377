"""List directories and read and write small metadata files on any file system that Spark supports."""

import re
import uuid
from collections.abc import Container, Iterator
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from crossfoot.errors import OccupiedFolderError

# Spark writes this file to the output directory once all task output is committed.
SUCCESS_MARKER = "_SUCCESS"

# Writer options that enable the success marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Writer options that suppress the marker, for the first of several writes to the same output.
NO_SUCCESS_MARKER_OPTIONS = dict.fromkeys(SUCCESS_MARKER_OPTIONS, "false")

# Session config key for the line limit of uncompressed text output. The default is roughly a spreadsheet's row limit.
MAX_PLAIN_LINES_KEY = "spark.crossfoot.output.maxPlainLines"
_DEFAULT_MAX_PLAIN_LINES = 1_000_000

# Compressed and multiline files are not splittable across tasks, so keep files small.
RECORDS_PER_FILE = 1_000_000

# Entries that Spark creates in an output directory, whether or not the write completes.
_OUTPUT_ENTRY_PATTERN = re.compile(r"part-.*|_.*|\w+=.*")

# Names that Spark's readers silently skip.
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)


class File(NamedTuple):
    """Metadata for a listed file. `is_hidden` is true if Spark skips it because of its name or a subdirectory's."""

    location: str
    absolute_path: str
    size: int
    is_hidden: bool


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet. It never deletes anything."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path, without the URI scheme or authority."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that start with a dot."""
        if not self._files.exists(self._path):
            return []
        names = (
            location.rpartition("/")[2]
            for location in self._locations(self._files.listStatus(self._path))
        )
        return sorted(name for name in names if not name.startswith("."))

    def files(self, known: Container[str] = ()) -> Iterator[File]:
        """Yield files recursively, skipping locations in `known`. The path may also be a file or a glob pattern."""
        for status in self._files.globStatus(self._path) or ():
            yield from self._files_below(status.getPath(), known, is_hidden=False)

    def _files_below(
        self, path: Any, known: Container[str], is_hidden: bool
    ) -> Iterator[File]:
        statuses = self._files.listStatus(path)
        for index, location in enumerate(self._locations(statuses)):
            if location not in known:
                status = statuses[index]
                hidden = is_hidden or bool(
                    _HIDDEN_NAME_PATTERN.fullmatch(location.rpartition("/")[2])
                )
                if status.isDirectory():
                    yield from self._files_below(status.getPath(), known, hidden)
                else:
                    yield File(
                        location,
                        re.sub("^[^/]*(//[^/]*)?", "", location),
                        status.getLen(),
                        hidden,
                    )

    def _locations(self, statuses: Any) -> list[str]:
        # Fetch the whole listing as one string to avoid a JVM round trip per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return joined_paths.split("\0") if joined_paths else []

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._new_path(self._path, name))

    def has_finished(self, output_dir: str) -> bool:
        """Return whether the subdirectory `output_dir` contains a Spark success marker."""
        return self.has(f"{output_dir}/{SUCCESS_MARKER}")

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. Raise `FileExistsError` if the target exists or the rename fails."""
        target = self._new_path(self._path, new_name)
        if self.has(new_name) or not self._files.rename(
            self._new_path(self._path, name), target
        ):
            raise FileExistsError(target.toString())

    def read_note(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_note(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._new_path(self._path, temp_name))
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_name, name)


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites all output at `path`. Raise if the path contains anything but Spark output."""
    unexpected = [
        name
        for name in Folder(df.sparkSession, path).names()
        if not _OUTPUT_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise OccupiedFolderError(
            f"{path} holds {unexpected[0]}, which is not part of an earlier output"
        )
    return df.write.mode("overwrite").options(
        **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static", path=path
    )


def choose_text_compression(spark: SparkSession, line_count: int) -> str:
    """Return the text or CSV codec: "gzip" if `line_count` exceeds the `MAX_PLAIN_LINES_KEY` setting, else "none"."""
    return (
        "gzip"
        if line_count
        > int(spark.conf.get(MAX_PLAIN_LINES_KEY, str(_DEFAULT_MAX_PLAIN_LINES)))
        else "none"
    )
