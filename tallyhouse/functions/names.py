"""Normalise product names for comparison."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, line feed, carriage return and no-break space.
_WHITESPACE_PATTERN = "[ \t\n\r\u00a0]+"


def normal_name(name: Column) -> Column:
    """Normalise a name to Unicode NFC and lowercase, then collapse and trim whitespace.

    Spark has no built-in Unicode normalisation, so this uses a pandas UDF. Apply it to distinct names.
    """

    @F.pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return F.trim(F.regexp_replace(to_nfc_lowercase(name), _WHITESPACE_PATTERN, " "))
