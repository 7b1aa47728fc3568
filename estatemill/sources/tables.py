"""Reading stored datasets with their declared schemas, and locating the job's work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from estatemill.schema import PROPERTY_SCHEMA, TABLE_COLUMNS, TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of dataset ``name`` inside ``data_dir`` (one Parquet dataset per name)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored dataset with its declared schema; files are never schema-inferred."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` dealt over as many tasks as ``spark.estatemill.inputPartitions`` says, if that is set.

    Meant for captures that lie in a few large row groups: each is one task, however long its rows take to
    parse.  Leave it unset for inputs of many files, which it would only shuffle.
    """
    tasks = rows.sparkSession.conf.get("spark.estatemill.inputPartitions", None)
    return rows.repartition(int(tasks)) if tasks else rows


def work_dir(spark: SparkSession, explicit: str | None = None) -> str:
    """Shared folder for intermediate tables, stream checkpoints, change sets and quarantines.

    Uses ``explicit`` when given, else the cluster's ``spark.checkpoint.dir``, else a folder in
    the session's warehouse.  Executors share all of these; a machine-local folder is never used.
    """
    if explicit:
        return explicit.rstrip("/")
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    return (configured or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work").rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str, base: str | None = None) -> str:
    """A new, unused folder under the work folder, named for ``purpose``."""
    return f"{work_dir(spark, base)}/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the work folder and read back.

    Later steps read the files instead of repeating the work, also after an executor is lost,
    and the planner knows the table's size.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a one-file glob.

    File streams watch folders; a dataset stored as one file is matched through a glob that
    names only that file, so the same code streams both layouts.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def ensure_property_table(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Create the property namespace and table if absent; an existing table is left untouched.

    ``name`` is ``namespace.table``.  With ``location`` the table is external and reads
    whatever is stored there; otherwise it is a managed, initially empty Parquet table.
    Running it twice changes nothing.
    """
    namespace, _, table = name.rpartition(".")
    if namespace:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=PROPERTY_SCHEMA)
    return spark.table(name).select(*TABLE_COLUMNS)


def ensure_stored_property_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table of ``data_dir`` registered in the catalog (created if absent).

    The catalog name is derived from the location, so tables of different folders stay apart.
    """
    location = table_path(data_dir, "properties_current")
    name = f"listings.properties_{hashlib.md5(location.encode()).hexdigest()[:12]}"
    return ensure_property_table(spark, name, location)
