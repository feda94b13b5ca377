"""String predicates and normalisation."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, regexp_replace, trim


def is_blank(text: Column | str) -> Column:
    """Check whether the string is empty or contains only spaces. Return null for null input."""
    return trim(text) == ""


def normalize_name(name: Column | str) -> Column:
    """Convert a name to lowercase Unicode NFC, then collapse and trim whitespace."""

    # Spark has no Unicode normalisation. The UDF is nested so it is pickled by value for the executors.
    @pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC")

    return trim(regexp_replace(lower(normalize_nfc(name)), r"[ \t\r\n]+", " "))
