"""Where jobs put what they write: under the cluster's checkpoint folder.

The shared folder named by ``spark.checkpoint.dir`` is visible to every
executor and survives executor loss. A local session without one gets a
fresh temporary folder, as in tests; a cluster session must name one.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="freespace-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder path for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/freespace/{name}-{uuid.uuid4().hex[:12]}"
