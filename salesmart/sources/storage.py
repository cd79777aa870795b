"""Sinks and the shared storage folder.

Jobs write their tables below the folder the cluster names in
`spark.checkpoint.dir`, which every executor can reach.  Each run takes a new
sub-folder, so a run never writes over a table another run may be reading.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:
            base = None
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job."""
    return f"{shared_dir(spark)}/salesmart/{name}-{uuid.uuid4().hex[:16]}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a relation to SQL by name without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_table(df: DataFrame, path: str) -> None:
    """Replace a table in full."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class RunFolder:
    """Stores intermediate tables of one job run in a fresh shared folder.

    Writing a relation once and reading it back cuts its lineage: later
    stages scan compact columnar files instead of recomputing the relation,
    and a lost executor only costs the tasks of the stage it was running.
    """

    def __init__(self, spark: SparkSession, name: str, compression: str = "snappy"):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self.compression = compression
        self.written: set[str] = set()

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = self.table_path(name)
        df.write.mode("errorifexists").parquet(path, compression=self.compression)
        self.written.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, *names: str) -> None:
        """Delete tables this run has written and no longer reads; without names, all of them.

        Results are lazy: release a table only after everything built on it
        has been stored or read.
        """
        for name in names or sorted(self.written):
            if name in self.written:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self.table_path(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self.written.discard(name)


class SchemaContractError(ValueError):
    """A table does not have the columns and types its contract declares."""


def schema_differences(df: DataFrame, contract: StructType) -> list[str]:
    """Missing, extra and mistyped columns of `df` against `contract`."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    wanted = {f.name: f.dataType for f in contract.fields}
    problems = [f"missing column {n}" for n in wanted if n not in actual]
    problems += [f"extra column {n}" for n in actual if n not in wanted]
    problems += [
        f"column {n} is {actual[n].simpleString()}, expected {t.simpleString()}"
        for n, t in wanted.items()
        if n in actual and actual[n] != t
    ]
    if not problems and [f.name for f in df.schema.fields] != [f.name for f in contract.fields]:
        problems.append("columns are not in contract order")
    return problems


def check_contract(df: DataFrame, contract: StructType) -> DataFrame:
    """Raise before a write when `df` breaks its schema contract."""
    problems = schema_differences(df, contract)
    if problems:
        raise SchemaContractError("; ".join(problems))
    return df
