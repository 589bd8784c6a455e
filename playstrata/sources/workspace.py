"""Storage helpers for intermediate and final results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from playstrata.session import is_local
from playstrata.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Catalogues and model registries are embedded in query plans; more rows indicate a wrong path.
MAX_LOOKUP_ROWS = 10_000


def shared_folder(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="playstrata-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def persistent_folder(spark: SparkSession) -> str:
    """Return a folder that persists across runs: the shared folder, or else the local warehouse."""
    if is_local(spark) and not spark.conf.get(CHECKPOINT_SETTING, None):
        return spark.conf.get("spark.sql.warehouse.dir")
    return shared_folder(spark)


def output_folder(spark: SparkSession, output: str | None, job_name: str) -> str:
    """Return ``output`` if given, otherwise a unique path for this run under the shared folder."""
    if output:
        return str(output)
    return files.join_path(
        shared_folder(spark), "playstrata", f"{job_name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so downstream steps do not recompute it."""
    shared_folder(frame.sparkSession)
    # toDF assigns new attribute ids, which avoids ambiguity when joining the result to its source.
    return frame.toDF(*frame.columns).checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a log-sized DataFrame as Parquet, several times smaller than a checkpoint."""
    return write_table(frame, output_folder(frame.sparkSession, None, "staged"))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it back."""
    frame.write.parquet(path, partitionBy=list(partition_by))
    written = frame.sparkSession.read.schema(frame.schema).parquet(path)
    # Column order only needs restoring for partitioned tables, whose partition columns move last.
    return written.select(*frame.columns) if partition_by else written


def read_parquet(
    spark: SparkSession, paths: Sequence[str], ddl: str, **options: str
) -> DataFrame:
    """Read the given Parquet paths, or return an empty DataFrame if there are none."""
    if not paths:
        return small_table(spark, [], ddl)
    return spark.read.schema(ddl).options(**options).parquet(*paths)


def small_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow sends them to the JVM without any tasks."""
    schema = StructType.fromDDL(ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    arrow_table = pa.table(
        [pa.array(list(values)) for values in columns], names=schema.names
    )
    return spark.createDataFrame(arrow_table, schema)


def collect_small(
    frame: DataFrame, description: str, max_rows: int = MAX_LOOKUP_ROWS
) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating beyond ``max_rows``."""
    rows = frame.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"{description} has more than {max_rows} rows")
    return rows
