"""Sinks for the monitoring report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txgate.operators.windows import REPORT_SCHEMA
from txgate.sources.versioned_table import UpdateId, VersionedTable


class ReportTable(VersionedTable):
    """A table that stores the latest complete report."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, REPORT_SCHEMA)

    def publish(self, df: DataFrame, batch_id: int) -> None:
        self.replace(df, UpdateId("report", batch_id))


class PrintedReport(ReportTable):
    """A `ReportTable` that also prints every window of each report, oldest first."""

    def publish(self, df: DataFrame, batch_id: int) -> None:
        super().publish(df, batch_id)
        report_df = self.read().orderBy("window_start")
        formatted_df = report_df.select(
            *(F.col(name).cast("string") for name in report_df.columns)
        )
        print(f"Report {batch_id}")
        print(*report_df.columns, sep="\t")
        for row in formatted_df.toLocalIterator():
            print(*row, sep="\t")
