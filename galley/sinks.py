"""Writers: lake tables, per-batch outboxes and audit folders.

Every writer replaces what it owns instead of appending blindly, so a rerun of the
same batch or run id leaves exactly one copy of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a table and return it read back, cutting its lineage."""
    write_table(df, path, partition_by)
    back = spark.read.parquet(path)
    return back.select(*[back[f.name].cast(f.dataType).alias(f.name) for f in df.schema.fields])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything was written to ``path`` yet, in whatever store it lies."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def write_outbox(df: DataFrame, outbox_dir: str, batch_id: int | str) -> str:
    """Write documents as JSON lines under ``batch_id=<id>``; a rerun replaces that folder."""
    path = f"{outbox_dir.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").json(path)
    return path


def write_audit(df: DataFrame, audit_dir: str, run_id: int | str) -> str:
    """Add a run's audit rows under ``run_id=<id>``; the audit table is the union of runs."""
    path = f"{audit_dir.rstrip('/')}/run_id={run_id}"
    df.write.mode("overwrite").parquet(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's reliable checkpoint folder and cut its lineage.

    Used where one intermediate result feeds several outputs, so its plan is not
    re-run per output, and a lost executor re-reads the checkpoint instead of
    recomputing from the sources.
    """
    from galley.session import shared_dir

    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
