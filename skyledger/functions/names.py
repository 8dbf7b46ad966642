"""Loose comparison of place names.

Source files spell the same area with trailing spaces, other case or decomposed accents. The
loose form trims spaces, folds case and composes accents (Unicode NFC), so near misses can be
reported beside the exact, byte-for-byte join. Spark has no Unicode normalisation function, so
this runs as an Arrow-batched pandas UDF; callers apply it to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def loose_name_text(name: str | None) -> str | None:
    if name is None:
        return None
    return unicodedata.normalize("NFC", name.strip(" ").casefold())


@F.pandas_udf(StringType())
def _loose_name(names: pd.Series) -> pd.Series:
    return names.map(loose_name_text, na_action="ignore")


def loose_name(name: Column | str) -> Column:
    """Trimmed, case-folded, NFC-composed form of a name."""
    return _loose_name(F.col(name) if isinstance(name, str) else name)
