"""Captured pages as a batch or a stream, always read with the declared page schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatemill.schema import PAGE_SCHEMA
from estatemill.sources.tables import spread, stream_path


def read_pages(
    spark: SparkSession,
    path: str,
    kind: str | None = None,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read captured pages (``crawl_id, kind, url, fetched_at, html``) without schema inference.

    ``kind`` keeps only 'search' or 'detail' pages (both when None); the filter is pushed to
    the scan.  With ``streaming`` the same folder is read as a file stream; new files are picked
    up as they land, and the rows over the whole stream equal a batch read.
    """
    if streaming:
        reader = spark.readStream.schema(PAGE_SCHEMA).format(fmt)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(stream_path(spark, path))
    else:
        df = spark.read.schema(PAGE_SCHEMA).format(fmt).load(path)
    if kind is not None:
        df = df.filter(F.col("kind") == kind)
    return spread(df)


MANIFEST_SCHEMA = "file string, crawl_id bigint, kind string, url string, fetched_at timestamp"


def read_page_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Captured pages stored as one raw HTML file each, described by a manifest table.

    ``manifest`` has ``file, crawl_id, kind, url, fetched_at``; ``file`` is the file's full
    path as Spark reports it.  Each file is read whole (``wholetext``), so a page is never split
    across rows, and joined to its manifest row on the path.  A manifest row whose file is
    missing gives a NULL ``html``, as a failed capture does.
    """
    files = (
        spark.read.text(folder, wholetext=True)
        .select(F.input_file_name().alias("file"), F.col("value").alias("html"))
    )
    joined = manifest.join(files, "file", "left")
    return joined.select(*[F.col(f.name).cast(f.dataType) for f in PAGE_SCHEMA.fields])
