"""Normalisation for matching area names whose spelling varies slightly between scanners."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(name_col: str) -> Column:
    """Trim and lowercase a name column and normalise it to Unicode NFC.

    Spark has no Unicode normalisation, so this uses a pandas UDF: apply it to distinct names, not to every scan.
    """

    @F.pandas_udf("string")
    def to_lowercase_nfc(names: pd.Series) -> pd.Series:
        return names.str.lower().str.normalize("NFC")

    return to_lowercase_nfc(F.trim(name_col))
