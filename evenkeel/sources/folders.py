"""Helpers for folders and small files on the cluster's configured Hadoop file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Characters that Spark percent-encodes in partition folder names.
_RESERVED_CHARS = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all machines share: ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="evenkeel-")
    sc.setCheckpointDir(temp_dir)
    return temp_dir


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, job_name: str
) -> str:
    """Return a job's output path: ``out_dir`` if provided, otherwise a unique path under the shared root."""
    return (
        str(out_dir).rstrip("/")
        if out_dir
        else f"{get_shared_root(spark)}/evenkeel/{job_name}-{uuid.uuid4().hex}"
    )


def partition_folder_name(column: str, value: str) -> str:
    """Return the Hive-style ``column=value`` partition folder name, with the value escaped as Spark escapes it."""
    return (
        f"{column}={_RESERVED_CHARS.sub(lambda match: f'%{ord(match[0]):02X}', value)}"
    )


class MetadataFolder:
    """A folder of small metadata files, such as commit markers and model weights."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """List the folder's entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_class(self._path, name))

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def fingerprint(self) -> str:
        """Return a fingerprint of the file at the path, built from its size and modification time."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def read(self, name: str) -> str:
        stream = self._files.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder, which must not exist, for deletion on exit. Return a callback that deletes it early."""
        if self._files.exists(self._path) or not self._files.mkdirs(self._path):
            raise OSError(f"Could not create {self._path.toString()}.")
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def write(self, name: str, content: str | bytes) -> None:
        """Write a new file to a staging path and then rename it, so readers never see a partial write."""
        with self.drafting(name) as staging_path:
            stream = self._files.create(self._path_class(staging_path), False)
            try:
                stream.write(content.encode() if isinstance(content, str) else content)
            finally:
                stream.close()

    @contextmanager
    def drafting(self, name: str) -> Iterator[str]:
        """Yield a unique hidden staging path, and rename it to ``name`` if the ``with`` block succeeds."""
        staging_path = self._path_class(self._path, f"_draft-{uuid.uuid4().hex}")
        yield staging_path.toString()
        if not self._files.rename(staging_path, self._path_class(self._path, name)):
            raise OSError(f"Could not add {name} to {self._path.toString()}.")
