"""File system operations missing from the DataFrame API, implemented with Hadoop so that they work on any storage."""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, or an empty list if the folder doesn't exist."""
    file_system, hadoop_path = get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of each input file of a scan, including empty files, using Spark's JVM-side file listing."""
    spark = scan_df.sparkSession
    paths = spark._jvm.org.apache.spark.sql.functions.lit(scan_df._jdf.inputFiles())
    return spark.range(1, numPartitions=1).select(
        F.explode(Column(paths)).alias("path")
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the total size of all files under a folder."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()
