"""Text normalisation for dimension values.

City names arrive with trailing spaces, in upper case or with accents in
decomposed Unicode form. Spark has no built-in Unicode normalisation, so the
NFC step runs as an Arrow-batched pandas UDF. It is applied to the shop
directory, never to the event logs, and is a one-line helper per batch.

The UDF body is built inside a function so that it is shipped to executors by
value and does not need this package installed on them.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_folder(lower: bool):
    def fold(values: pd.Series) -> pd.Series:
        import unicodedata

        names = values.map(lambda s: unicodedata.normalize("NFC", s).strip(), na_action="ignore")
        return names.map(lambda s: s.lower(), na_action="ignore") if lower else names

    return F.pandas_udf(fold, T.StringType())


def normalized_name(column: Column | str) -> Column:
    """NFC-normalised, trimmed, lower-cased form of a name; NULL stays NULL."""
    return _name_folder(lower=True)(F.col(column) if isinstance(column, str) else column)


def composed_name(column: Column | str) -> Column:
    """NFC-normalised, trimmed form of a name in its own case; NULL stays NULL."""
    return _name_folder(lower=False)(F.col(column) if isinstance(column, str) else column)
