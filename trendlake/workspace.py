"""Where jobs keep the tables and checkpoints they create.

Everything a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir``, so checkpoints and tables survive the loss of any executor or
of the driver's machine. Each run takes a fresh sub-folder and never removes anything.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``, or the folder
    given to ``SparkContext.setCheckpointDir``).

    On a local master with no folder configured, a fresh local folder is made and set,
    which is only suitable for a single machine; a cluster must configure one.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trendlake-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by the whole cluster")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, under the shared root."""
    return f"{shared_root(spark)}/trendlake/{job}-{uuid.uuid4().hex}"


class LakeLayout:
    """Table roots and checkpoints of one lake.

    Checkpoints live beside the tables, never inside a table folder, so a reader of a
    table root only ever sees data files and the sink's commit log.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    def gold(self, grain: str = "5m") -> str:
        """Each streamed grain gets its own root: a file sink owns its folder."""
        return f"{self.root}/gold" if grain == "5m" else f"{self.root}/gold_{grain}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def checkpoint(self, stage: str) -> str:
        return f"{self.root}/_checkpoints/{stage}"
