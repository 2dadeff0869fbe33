"""Read raw downloads, saved as one file each, into the landing table schemas.

A file's ID is a hash of its path, and its fetch time is its modification time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.sources.responses import HTTP_OK


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `.html` files recursively as `doc_pages`. Same-named files are fetches of one page."""
    return _read_files(spark, folder, "*.html").select(
        F.col("id").alias("page_id"),
        F.substring_index("path", "/", -1).alias("url"),
        "fetched_at",
        F.col("text").alias("html"),
    )


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read `.json` files recursively as `billing_responses`.

    The subscription ID is the name of each file's parent folder.
    """
    return _read_files(spark, folder, "*.json").select(
        F.col("id").alias("response_id"),
        F.element_at(F.split("path", "/"), -2).alias("subscription_id"),
        "fetched_at",
        F.lit(None).cast("string").alias("request_link"),
        F.lit(HTTP_OK).alias("http_status"),
        F.col("text").alias("body"),
    )


DOWNLOAD_READERS = {
    "doc_pages": read_page_files,
    "billing_responses": read_response_files,
}


def _read_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    text = F.make_valid_utf8(F.col("content").cast("string"))
    byte_order_mark = r"\A\x{FEFF}"
    return files_df.select(
        "path",
        F.xxhash64("path").alias("id"),
        F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias("fetched_at"),
        F.regexp_replace(text, byte_order_mark, "").alias("text"),
    )
