"""Text helpers that modify only ASCII, so results don't depend on locale or Unicode tables."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(column: str) -> Column:
    """Replace empty strings in the column with null."""
    return F.when(F.col(column) != "", F.col(column))


def fold_label(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs, and lowercase ASCII letters."""
    trimmed = F.btrim(text, F.lit(" \t"))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)


def shape(text: Column | str) -> Column:
    """Return the text's format pattern by masking digits as 9 and letters as A or a."""
    return F.translate(
        text,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )
