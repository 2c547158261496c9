"""Where jobs put what they write.

Jobs that publish results write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which on a cluster names shared storage that every
executor and the driver can reach.  Each run gets a fresh folder of its own,
so a run never overwrites files another run may be reading, and a reader can
pick the newest complete run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from the session.  Only when none is configured (a local session)
    one is placed under the warehouse folder and registered, so that
    ``DataFrame.checkpoint`` works too.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = sc.getConf().get(CHECKPOINT_CONF, None) if sc is not None else None
    if not root:
        root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/cohortkit/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
