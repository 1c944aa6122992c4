"""Reader for date-partitioned JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.session import create_empty_df


def read_dated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under `<path>/ingest_date=YYYY-MM-DD/` as `payload`, with date and file name.

    Lines are read as text and parsed later, because Spark's JSON reader would explode a
    top-level array into records and mark a line as corrupt if one field had the wrong type.
    """
    if spark.read.text(path).isEmpty():
        # Without a partition folder, the reader would look for `ingest_date` inside the files.
        return create_empty_df(
            spark, "ingest_date DATE, file_name STRING, payload STRING"
        )
    lines_df = spark.read.schema("value STRING, ingest_date DATE").text(path)
    return lines_df.select(
        "ingest_date",
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("payload"),
    )
