"""Saved page files and match references.

Pages saved for manual inspection are files named ``{match_id}.html``; a
match reference given by a person is either a match URL or a bare id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.config import SITE


def write_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, in whatever store its path names; one that is there is replaced."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    file = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        file.write(bytearray(text.encode()))
    finally:
        file.close()


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file named digits + '.html': match_id from the name, html = the whole file, unchanged.

    Spark's file sources skip zero-length files, so an empty saved page gives no row.
    """
    # text() sets wholetext itself, so the whole-file mode is passed to it, not as an earlier option.
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.html")
    name = F.col("_metadata.file_name")
    return files.where(name.rlike(r"^[0-9]+\.html$")).select(
        F.regexp_extract(name, r"^([0-9]+)\.html$", 1).cast("bigint").alias("match_id"),
        F.col("value").alias("html"),
    )


def resolve_refs(refs: DataFrame, site: str = SITE) -> DataFrame:
    """Match references (URL or bare id, column ``ref``) to (ref, url, match_id, ok)."""
    ref = F.col("ref")
    is_url = ref.startswith("http")
    url_id = F.regexp_extract(ref, r"/matches/([0-9]+)/", 1).try_cast("bigint")
    bare = F.regexp_replace(ref, r"(?U)^\s+|\s+$", "")
    bare_ok = bare.rlike(r"^[0-9]+$")
    match_id = F.when(is_url, url_id).when(bare_ok, bare.try_cast("bigint"))
    url = F.when(is_url & url_id.isNotNull(), ref).when(~is_url & bare_ok, F.concat(F.lit(site + "/matches/"), bare))
    ok = match_id.isNotNull() & url.isNotNull()
    return refs.select(
        "ref", F.when(ok, url).alias("url"), F.when(ok, match_id).alias("match_id"), F.coalesce(ok, F.lit(False)).alias("ok")
    )
