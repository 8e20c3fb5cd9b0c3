"""Folders on storage shared by all executors.

Outputs are committed by renaming a folder, so the file system must support atomic renames, as Spark's streaming
checkpoints also require.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from slopewise.session import with_settings

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Folder:
    """A path on any file system accessible to Spark. ``folder / "name"`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._location).toString()

    def mounted_path(self) -> str | None:
        """Return the absolute path on the local file system, or None for remote storage such as HDFS."""
        uri = self._file_system.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def starts_process_per_file(self) -> bool:
        """Return whether Hadoop, lacking its native library, forks ``chmod`` for each file and folder created here."""
        native_code_loader = getattr(
            self.spark._jvm, "org.apache.hadoop.util.NativeCodeLoader"
        )
        return (
            self.mounted_path() is not None
            and not native_code_loader.isNativeCodeLoaded()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.getFileStatus(self._location).isFile()

    def version(self) -> str:
        """Return a fingerprint of a file's size and modification time, to detect changes at the same path."""
        status = self._file_system.getFileStatus(self._location)
        return f"{status.getLen()}-{status.getModificationTime()}"

    def names(self) -> list[str]:
        """List entry names in sorted order, skipping hidden entries as Spark's readers do."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`, which must not already exist."""
        target._require_absent()
        self._file_system.mkdirs(target._location.getParent())
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def appearing_whole(self) -> Iterator["Folder"]:
        """Yield a hidden staging folder and atomically rename it to this path on success. Never overwrites."""
        self._require_absent()
        parent = self.uri().rpartition("/")[0]
        staging = Folder(self.spark, f"{parent}/_attempt-{uuid.uuid4().hex}")
        yield staging
        staging.move_to(self)

    def publish(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: int | str,
    ) -> None:
        """Write a DataFrame to this folder atomically."""
        with self.appearing_whole() as staging:
            rows.write.save(
                staging.path,
                format=file_format,
                partitionBy=list(partition_by) or None,
                **options,
            )

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the Parquet table in this folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    def read_parts(self, names: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read the named Parquet subfolders as one DataFrame, which is empty if `names` is empty."""
        return self.spark.read.schema(schema).parquet(
            *((self / name).path for name in names)
        )

    def _require_absent(self) -> None:
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="slopewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def output_folder(spark: SparkSession, output_dir: str | None, prefix: str) -> Folder:
    """Return the folder at `output_dir` if given, otherwise a uniquely named one under the shared root."""
    return Folder(
        spark, output_dir or f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame under the shared root, so executor loss cannot change its contents.

    Shuffle files upstream of a checkpoint are no longer needed, so Spark is asked to clean them up immediately.
    """
    shared_root(rows.sparkSession)
    with with_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows = rows.select("*")
    return rows.checkpoint()
