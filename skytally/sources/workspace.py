"""Manage the shared directory for checkpoints and intermediate tables."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from skytally.sources.filesystem import HadoopDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, with Spark set up to checkpoint into it.

    A local session without the setting gets a temporary folder. On a cluster that would be
    a different folder on every machine, so there the setting is required.
    """
    sc = spark.sparkContext
    # Spark checkpoints into a subdirectory of the configured directory.
    active_dir = (sc.getCheckpointDir() or "").rpartition("/")[0]
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or active_dir
    ).rstrip("/")
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="skytally-")
    if not active_dir or not active_dir.endswith(urlsplit(checkpoint_dir).path):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a :func:`new_scratch_path` to write to in the block, deleted on application exit."""
    path = new_scratch_path(spark, label)
    yield path
    HadoopDirectory(spark, path).release_at_exit()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_path(spark, "output")
