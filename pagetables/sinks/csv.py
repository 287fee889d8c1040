"""Writing listings in the legacy CSV dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.numbering import number_rows

FILE_RECORDS = 100_000


def write_listing_csv(df: DataFrame, path: str, order: list[str], index_name: str = "") -> None:
    """Write ``df`` as headed CSV whose first, unnamed column is the 0-based row
    number in ``order``.

    Fields holding a comma, quote or line break are quoted with doubled
    quotes, leading and trailing spaces are kept, and null is an empty field.
    """
    # Readers take a file as a whole, so files stay small however many rows there are.
    numbered = number_rows(df, order, name="_index", start=-1)
    out = numbered.select(F.col("_index").alias(index_name), *df.columns)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", FILE_RECORDS)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("lineSep", "\n")
        .option("emptyValue", "")
        .csv(path)
    )
