"""Session settings the operators rely on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Every date the operators derive (calendar day, hour, weekday, year) is
    defined in UTC, so the session zone must not follow the machine's.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``, which a cluster points at storage
    that every executor can reach.  Jobs that cut lineage or keep streaming
    state write below it.  It is an error to run such a job without it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share before running jobs that checkpoint"
        )
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    import uuid

    return f"{checkpoint_root(spark)}/churnlab/{job}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which cuts its lineage."""
    df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    Suits loops that join a result with itself again and again: a checkpointed
    DataFrame passes on what the optimizer has derived about its columns, which
    there grows with every turn.  A table starts afresh and has a known size.
    """
    folder = scratch_dir(df.sparkSession, "steps")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def folder_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in ``folder``, on any file system Spark reaches; none if it does not exist."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in system.listStatus(place)] if system.exists(place) else []
