"""User-written functions over the ordered rows of a key, with any number of result rows.

The function is a class with ``eval(row)`` and ``terminate()``, both of which may yield tuples of
``schema``. Spark makes a new object for each key, hands it the key's rows one by one in order and then
calls ``terminate``. Whatever the object keeps between rows is all the memory that a key needs, so a
key may have any number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str], function: type, schema: str) -> DataFrame:
    """All rows that ``function`` yields for the rows of each key, sorted by ``order``."""
    return F.udtf(function, returnType=schema)(df.asTable().partitionBy(*keys).orderBy(*order))
