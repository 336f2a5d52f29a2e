"""Text folding for spelling audits.

Spark has no Unicode normalisation function, so the two folds below are
vectorised pandas UDFs (Arrow batches, no per-row JVM round trip). They run
only on distinct values after aggregation, never on raw hits.
"""

from __future__ import annotations

import unicodedata
from urllib.parse import unquote, urlsplit

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_value(value: str | None) -> str | None:
    """Trim white space, Unicode NFC, lower-case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


def url_normal_form(page: str | None) -> str | None:
    """Drop the fragment, decode percent-escapes as UTF-8, Unicode NFC,
    lower-case, and remove one trailing ``/`` unless the path is just ``/``."""
    if page is None:
        return None
    s = page.split("#", 1)[0]
    s = unquote(s, encoding="utf-8", errors="replace")
    s = unicodedata.normalize("NFC", s).lower()
    if s.endswith("/"):
        try:
            path = urlsplit(s).path
        except ValueError:
            path = s
        if path != "/":
            s = s[:-1]
    return s


@F.pandas_udf(StringType())
def fold_text(values: pd.Series) -> pd.Series:
    return values.map(fold_value, na_action="ignore")


@F.pandas_udf(StringType())
def normalise_url(values: pd.Series) -> pd.Series:
    return values.map(url_normal_form, na_action="ignore")
