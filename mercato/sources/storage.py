"""Where jobs write their tables and checkpoints.

Written tables and checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run writes into a folder of its own, so no run ever deletes
or overwrites what another run wrote; the newest run's folder is the current load.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, making sure RDD checkpoints
    (``DataFrame.checkpoint``) go there too.

    On a local master with no folder configured, a temporary folder is taken, as a
    test session would; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; jobs need a shared folder for checkpoints and tables"
            )
        root = tempfile.mkdtemp(prefix="mercato-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work root."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/mercato/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_tables(spark: SparkSession, folder: str, tables: dict, schemas: dict | None = None) -> dict:
    """Write independent tables into ``folder`` (one sub-folder each, never an existing
    one) and return them read back. The writes are submitted as concurrent Spark jobs,
    so small tables do not wait for each other and a large one shares the cluster; an
    error in any write is raised."""
    from concurrent.futures import ThreadPoolExecutor

    def write(name: str) -> None:
        df = tables[name]
        if schemas and name in schemas:
            df = df.to(schemas[name])
        df.write.parquet(f"{folder}/{name}")

    with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
        for future in [pool.submit(write, name) for name in tables]:
            future.result()
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
