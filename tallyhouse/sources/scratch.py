"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for this run under the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a reliable checkpoint that survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_table(rows: DataFrame) -> DataFrame:
    """Like ``materialise``, but write Parquet so that Spark gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, which grows without bound in iterative joins.
    """
    return _write_and_read(rows, new_run_folder(rows.sparkSession, "table"))


@dataclass(frozen=True)
class ScratchSpace:
    """A folder for the intermediate results of one job. See ``scratch_space``."""

    root: str

    def new_path(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex}"

    def table(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` as a Parquet table that survives executor loss."""
        return _write_and_read(rows, self.new_path())


@contextmanager
def scratch_space(spark: SparkSession, purpose: str) -> Iterator[ScratchSpace]:
    """Yield scratch space in the shared folder and delete it on exit. Save results elsewhere."""
    root = new_run_folder(spark, purpose)
    try:
        yield ScratchSpace(root)
    finally:
        Folder(spark, root).remove()


def _write_and_read(rows: DataFrame, location: str) -> DataFrame:
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)
