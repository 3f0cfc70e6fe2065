"""Where jobs keep intermediate tables: the cluster's shared checkpoint folder.

On a cluster, jobs never pick a machine-local folder: they take
``spark.checkpoint.dir`` from the session (set by whoever runs the cluster)
and make a fresh, uniquely named folder under it for each run. Only a
single-machine (``local[...]``) session without that setting gets one in the
machine's temporary folder, since all its tasks share that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session has no ``spark.checkpoint.dir`` to keep intermediate tables in."""


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, from the context or the configuration."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.startswith("local"):
        # A single-machine session: every task runs in this one process, so a
        # folder on this machine is shared by all of them.
        folder = tempfile.mkdtemp(prefix="reelstar-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolder(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the shared checkpoint folder, unique to this run."""
    return f"{shared_root(spark)}/reelstar/{label}-{uuid.uuid4().hex[:12]}"
