"""A plain Parquet table with safe overwrite, append and upsert through staged writes."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    greatest,
    lit,
    struct,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from skytally.operators.joins import broadcast_if_small, join_null_safe
from skytally.operators.lineage import materialize
from skytally.sources.filesystem import HadoopDirectory
from skytally.sources.staging import StagedOutput
from skytally.sources.tables import create_empty_df

_MAX_WRITERS_CONF_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_CONCURRENT_WRITERS = 32
# Groups with fewer rows than this are shuffled to avoid writing small files.
_MIN_ROWS_PER_FILE = 10_000


@contextmanager
def _concurrent_file_writers(spark: SparkSession, most: int) -> Iterator[None]:
    """Allow up to ``most`` concurrent file writers per task, unless the session sets its own limit.

    By default a task sorts before writing, which can spill even if all rows share one partition.
    """
    if spark.conf.get(_MAX_WRITERS_CONF_KEY, None) is not None:
        yield
        return
    spark.conf.set(_MAX_WRITERS_CONF_KEY, most)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_WRITERS_CONF_KEY)


class ParquetTable:
    """A Parquet table at ``path``, optionally partitioned by integer columns such as the month.

    Writes move the underlying files, so DataFrames read before a change must be read again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)
        self.output = StagedOutput(spark, path)

    def read(self) -> DataFrame:
        """Read the table in schema column order. The result is empty before the first write."""
        return (
            self._read(self.path)
            if self.output.exists()
            else create_empty_df(self.spark, self.schema)
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that occur in ``df``. Partition pruning skips the rest."""
        if not self.partition_by or not self.output.exists():
            return self.read()
        partition_key = struct(*self.partition_by)
        affected_partitions = df.agg(collect_set(partition_key)).scalar()
        return self.read().filter(array_contains(affected_partitions, partition_key))

    def replace(
        self, df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Overwrite the table with ``df``, aborting if ``validate`` raises on the staged data."""
        with self.output.staging() as staging_path:
            self._write(df, staging_path)
            if validate:
                validate(self._read(staging_path))

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        with self.output.staging(len(self.partition_by) + 1) as staging_path:
            self._write(self.clustered(df), staging_path)

    def replace_beside(
        self, changes: DataFrame, df: DataFrame, label: str | None = None
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``df`` (see :meth:`read_beside`)."""
        with self.replacing_beside(changes, label) as staging_path:
            self.add_to(staging_path, df)

    @contextmanager
    def replacing_beside(
        self, changes: DataFrame, label: str | None = None
    ) -> Iterator[str]:
        """Like :meth:`replace_beside`, but yield a staging path for the replacement rows."""
        with self.output.staging(len(self.partition_by), label) as staging_path:
            yield staging_path
            if self.partition_by and self.output.exists():
                self._keep_emptied(self.read_beside(changes), staging_path)

    def begin_with_unflagged(
        self, staging_path: str, df: DataFrame, flag_col: str
    ) -> DataFrame:
        """Initialise ``staging_path`` with the rows where ``flag_col`` is false; return the rest.

        Both sets are written in one pass, so ``df`` is scanned once. The flag must not be null.
        """
        parent, _, name = staging_path.rpartition("/")
        flagged_path = f"_lots/{flag_col}=true"
        unflagged_path = f"_lots/{flag_col}=false"
        self._write(df, f"{parent}/_lots", flag_col)
        directory = HadoopDirectory(self.spark, parent)
        # Spark does not create directories for empty partitions.
        directory.make(flagged_path)
        directory.make(unflagged_path)
        directory.move(unflagged_path, name)
        return self._read(f"{parent}/{flagged_path}")

    def add_to(self, staging_path: str, df: DataFrame) -> None:
        """Append ``df`` to a staging directory."""
        self._write(df, staging_path)

    def upsert(self, updates: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates`` on ``keys``. The keys must determine the partition."""
        updates = materialize(updates)
        existing = self.read_beside(updates)
        if self.output.exists():
            existing = join_null_safe(
                existing, broadcast_if_small(updates.select(*keys)), keys, "anti"
            )
        # A union runs in its left side's session, and a micro-batch's session has AQE disabled.
        merged = existing.unionByName(updates)
        if self.partition_by:
            # Range partitioning splits large partitions and spreads small ones across cores.
            parallelism = self.spark.sparkContext.defaultParallelism
            self.replace_beside(
                updates,
                merged.repartitionByRange(parallelism, *self.partition_by, *keys),
            )
        else:
            self.replace(self.clustered(merged))

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write few files per partition while still splitting large ones."""
        return df.hint("rebalance", *self.partition_by)

    def strays_clustered(self, df: DataFrame) -> DataFrame:
        """Like :meth:`clustered`, but shuffle only the rows that would produce small files.

        A row is shuffled if its source file has few rows for its partition. If ``df`` has no
        source file metadata, all rows are shuffled.
        """
        try:
            file_path = df.metadataColumn("_metadata")["file_path"]
            keyed_df = df.withColumn("_lot", xxhash64(file_path, *self.partition_by))
            group_sizes = keyed_df.groupBy(file_path.alias("file"), "_lot").count()
        except AnalysisException:
            return self.clustered(df)
        rows_per_writer = (
            F.sum("count").over(Window.partitionBy("file")) / _MAX_CONCURRENT_WRITERS
        )
        group_sizes = group_sizes.withColumn(
            "least", greatest(rows_per_writer, lit(_MIN_ROWS_PER_FILE))
        )
        large_group_keys = broadcast_if_small(
            group_sizes.filter(col("count") >= col("least")).select("_lot")
        )
        large_groups, small_groups = (
            keyed_df.join(large_group_keys, "_lot", how).drop("_lot")
            for how in ("semi", "anti")
        )
        return large_groups.union(self.clustered(small_groups))

    def _read(self, path: str) -> DataFrame:
        return self._in_order(self.spark.read.schema(self.schema).parquet(path))

    def _write(self, df: DataFrame, path: str, *flag_cols: str) -> None:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        if dict(df.dtypes) != expected_types | dict.fromkeys(flag_cols, "boolean"):
            raise ValueError(
                f"the rows do not have the columns of the table {self.path}"
            )
        partition_cols = [*flag_cols, *self.partition_by]
        max_writers = _MAX_CONCURRENT_WRITERS * 2 ** len(flag_cols)
        with (
            _concurrent_file_writers(df.sparkSession, max_writers)
            if partition_cols
            else nullcontext()
        ):
            self._in_order(df, *flag_cols).write.partitionBy(*partition_cols).parquet(
                path, "append"
            )

    def _in_order(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        # Quote column names so that a dot is not parsed as struct field access.
        quoted_names = (f"`{name.replace('`', '``')}`" for name in self.schema.names)
        return df.select(*quoted_names, *extra_cols)

    def _keep_emptied(self, existing: DataFrame, staging_path: str) -> None:
        """Stage an empty directory for each partition whose rows have all been removed."""
        depth = len(self.partition_by)
        relative_path = substring_index("_metadata.file_path", "/", -depth - 1)
        partition_path = substring_index(relative_path, "/", depth)
        staging_dir = HadoopDirectory(self.spark, staging_path)
        # Spark evaluates a path filter against the file listing, so other files are never opened.
        deleted_rows = existing.filter(
            ~partition_path.isin(staging_dir.paths_at(depth))
        )
        # Safe to collect: one path per partition is smaller than Spark's file listing of the table.
        for (name,) in deleted_rows.select(partition_path).distinct().collect():
            staging_dir.make(name)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any existing table, and return the saved table."""
    table = ParquetTable(df.sparkSession, path, df.schema, partition_by)
    table.replace(df)
    return table.read()
