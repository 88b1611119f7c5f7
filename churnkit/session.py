"""Session helpers: a tuned session builder and the shared working folder.

Jobs that write (run tables, model folders, stream checkpoints, exported
files) write under the folder the session names in ``spark.checkpoint.dir``.
On a cluster that must be a shared file system; the library never invents a
machine-local folder there. Only a local-mode session without the setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "churnkit") -> SparkSession:
    """A session with AQE, UTC time and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reads the setting from the session, then the context's checkpoint folder.
    Where both are unset and the session runs in local mode, a fresh folder is
    made for the context; on a cluster an unset value is an error, because a
    machine-local folder would not survive a lost executor.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            value = current.get()
    if value:
        return value.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
    value = tempfile.mkdtemp(prefix="churnkit-")
    spark.sparkContext.setCheckpointDir(value)
    return value


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    path = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    hadoop_path, fs = _file_system(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path)


def claim(spark: SparkSession, path: str) -> bool:
    """Create an empty file. False if it was there before, also if another job has just made it.

    As safe as the file system's exclusive create, which HDFS does atomically.
    """
    hadoop_path, fs = _file_system(spark, path)
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if not fs.exists(hadoop_path):
            raise
        return False
    return True


def is_folder(spark: SparkSession, path: str) -> bool:
    hadoop_path, fs = _file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def file_stream(spark: SparkSession, schema, folder: str, name: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of Parquet rows from ``folder``.

    ``name`` picks a table in it, stored as one file or as a folder of part
    files, or is a pattern for file names.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if name and "*" not in name and is_folder(spark, f"{folder}/{name}"):
        return reader.parquet(f"{folder}/{name}")
    return (reader.option("pathGlobFilter", name) if name else reader).parquet(folder)


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files below a folder."""
    hadoop_path, fs = _file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def keep(df: DataFrame, label: str) -> DataFrame:
    """The rows of ``df`` written to the shared folder and read back.

    Cuts the lineage: later reads survive lost executors and compute nothing
    again.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_checkpoint(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder."""
    base = shared_dir(spark)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(base)
