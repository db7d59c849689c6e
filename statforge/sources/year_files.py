"""Datasets kept as one Parquet file for each year and table, in a folder named after the year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statforge.schemas import STORED
from statforge.sources.dataset import Change, Dataset

#: Folder and file name of each table: FOLDER/YEAR/FILE.
FILES = {
    "match_results": ("results", "matches.parquet"),
    "map_results": ("results", "maps.parquet"),
    "player_lines": ("results", "player_stats.parquet"),
    "team_board": ("team_stats", "team_stats.parquet"),
    "player_board": ("player_stats", "player_stats.parquet"),
}


def read_year_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All years of a table. The year is the folder's; columns that a file lacks are null in its rows.

    A table without any file is empty.
    """
    schema = STORED[table]
    top, file = FILES[table]
    pattern = f"{folder.rstrip('/')}/{top}/*/{file}"
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path):
        return spark.createDataFrame([], schema)
    own = StructType([f for f in schema.fields if f.name != "year"])
    year = F.regexp_extract("_metadata.file_path", f"/([^/]+)/{file}", 1).cast(schema["year"].dataType)
    return spark.read.schema(own).parquet(pattern).withColumn("year", year).select(*schema.names)


def import_year_files(spark: SparkSession, folder: str, dataset: Dataset) -> None:
    """Take over all five tables, row for row, in place of what the dataset has of them."""
    dataset.publish({table: Change(read_year_files(spark, folder, table)) for table in FILES})
