"""Helpers for small files and folder listings on any Hadoop-compatible file system."""

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, substr, unix_millis

MAX_OPEN_FILES = 8


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of `path`, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names directly inside `folder`, excluding hidden and marker files. Empty if the folder is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    if not len(paths):
        return []
    # Fetch the listing as one string, like `{folder/a,folder/b}`, to avoid several Py4J calls per entry.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    names = f",{listing[1:-1]}".split(
        f",{paths[0].getParent().toString().rstrip('/')}/"
    )[1:]
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each non-empty data file under `folder` by relative `name`, with a `tag` that changes if it is replaced."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        substr("path", lit(len(qualify_path(spark, folder)) + 2)).alias("name"),
        concat_ws("@", "length", unix_millis("modificationTime")).alias("tag"),
    )


def to_relative_names(
    spark: SparkSession, folder: str, uris: Sequence[str]
) -> list[str]:
    """Convert `_metadata.file_path` URIs to file names relative to `folder`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toUri().getPath()
    return [unquote(urlsplit(uri).path).removeprefix(f"{root}/") for uri in uris]


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return each file's first non-blank line, or an empty string if it has none. Files may be compressed."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop = spark._jvm.org.apache.hadoop
    path_class = hadoop.fs.Path
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)

    def read_first_line(path: str) -> str:
        hadoop_path = path_class(path)
        stream = hadoop_path.getFileSystem(hadoop_conf).open(hadoop_path)
        try:
            if codec := codec_factory.getCodec(hadoop_path):
                stream = spark._jvm.java.io.DataInputStream(
                    codec.createInputStream(stream)
                )
            # `readLine` returns one character per byte, so recover the bytes and decode them as UTF-8.
            lines = (
                line.encode("latin-1").decode("utf-8-sig", "replace")
                for line in iter(stream.readLine, None)
            )
            return next(filter(str.strip, lines), "")
        finally:
            stream.close()

    with ThreadPoolExecutor(MAX_OPEN_FILES) as pool:
        return list(pool.map(read_first_line, paths))


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: dict) -> None:
    create_file(spark, path, json.dumps(content, indent=1).encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. Raises FileExistsError if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rsplit('/', 1)[0]}/_draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{path} was written by another run")


class Journal:
    """An append-only log stored as a folder of numbered JSON entries. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def last_number(self) -> int:
        """Return the number of the latest entry, or 0 if the journal is empty."""
        names = list_child_names(self._spark, self._folder)
        return int(names[-1].removesuffix(".json")) if names else 0

    def read(self, number: int) -> dict:
        return read_json(self._spark, self._path(number)) if number else {}

    def add(self, number: int, entry: dict) -> None:
        create_json(self._spark, self._path(number), entry)

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"


class TempFolder:
    """A uniquely named temporary folder that is deleted on exit unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._filesystem, self._location = _get_fs_and_path(spark, self.path)
        self._filesystem.mkdirs(self._location)
        self._filesystem.deleteOnExit(self._location)

    def remove(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)
