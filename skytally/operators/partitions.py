"""Estimate partition counts from input file size."""

import math

from pyspark.sql import DataFrame


def _get_input_file_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df`` after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    nodes = (leaves.apply(index) for index in range(leaves.size()))
    scans = (
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return sum(scan.selectedPartitions().totalFileSize() for scan in scans)


def estimate_partition_count(df: DataFrame, bytes_per_partition: int) -> int:
    """Return the partition count for the input file size, at least ``spark.sql.shuffle.partitions``.

    Adaptive query execution can coalesce a window's shuffle partitions but never splits them.
    """
    min_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        min_partitions, math.ceil(_get_input_file_bytes(df) / bytes_per_partition)
    )
