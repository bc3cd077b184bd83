"""Session construction and the shared folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = "local[*]", shuffle_partitions: int | None = None, app: str = "clickreef"
) -> SparkSession:
    """A session with adaptive execution on and the web UI off.

    ``master=None`` keeps the master given by ``spark-submit`` or the cluster.
    ``shuffle_partitions`` is set only when given, so the cluster's own
    ``spark.sql.shuffle.partitions`` (sized to its cores) is kept otherwise;
    adaptive execution coalesces the partitions that turn out small.
    """
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When a local-mode session names none -- a local run or a test -- a private
    folder is made and registered as the checkpoint directory. A cluster
    session without one is refused: a machine-local folder is not visible to
    the executors and does not survive losing them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        root = tempfile.mkdtemp(prefix="clickreef-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return os.path.join(shared_root(spark), "clickreef-runs", job, uuid.uuid4().hex)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage by writing it to the shared checkpoint folder.

    Used before iterative work (model fitting) so that a lost executor
    recomputes from the checkpoint, not from the whole join chain.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
