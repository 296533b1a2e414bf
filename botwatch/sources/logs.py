"""Read folders of JSON log files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.sources.decoding import with_request_fields


def read_log_folder(
    spark: SparkSession,
    folder: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Read each `line` under a folder, with its file's `path` and modification time (`arrived_at`).

    In streaming mode, read at most `max_files` new files per micro-batch. Lines are read as text
    because Spark's JSON reader drops the first element of an array file and hides malformed lines.
    """
    reader = spark.readStream if streaming else spark.read
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )


def decode_lines(lines: DataFrame) -> DataFrame:
    """Add `decoded` and the request fields parsed from the `line` column."""
    return with_request_fields(lines, F.col("line"))


def log_partition_column(name: Column) -> Column:
    """Build the partition column that places a log's part files under `log=<name>.parts`."""
    return F.concat(F.url_encode(name), F.lit(".parts")).alias("log")


def log_name(path: Column) -> Column:
    """Extract the log name from the partition folder in `path`, falling back to the file name."""
    folder_name = F.regexp_extract(path, r"/log=([^/]*)\.parts/[^/]+$", 1)
    # Undo the extra percent-encoding added by partition naming and by the path's URI form.
    folder_name = F.regexp_replace(folder_name, "%(25){1,2}", "%")
    file_name = F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(
        F.when(path.rlike(r"/log=[^/]*\.parts/[^/]+$"), folder_name).otherwise(
            file_name
        )
    )
