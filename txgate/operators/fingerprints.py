"""Table content fingerprints that are independent of row order and file layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMPTY_FINGERPRINT = "0"


def rows_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate to a string containing the row count and the sum of the 64-bit row hashes."""
    return F.concat_ws(
        ":", F.count("*"), F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    )


def fingerprint(df: DataFrame) -> str:
    return df.agg(rows_fingerprint(df.columns)).first()[0]
