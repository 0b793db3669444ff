"""An index from three-letter pieces to rows, for searches of text inside longer text.

Every position of a text starts a piece of ``SIZE`` letters, filled up at the end. A text that holds a query therefore has all pieces of the query or, if the
query is shorter than a piece, one that starts with it. The index narrows a search down to candidates; the search condition itself still
decides, so pieces of texts that have changed since do no harm.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 3
_FILL = "\x03" * (SIZE - 1)


def pieces_of(rows: DataFrame, key: str, texts: list[Column]) -> DataFrame:
    """``piece`` and ``key`` for every piece in the ``texts`` of a row, each once."""
    def pieces(text: Column) -> Column:
        starts = F.when(F.length(text) > 0, F.sequence(F.lit(1), F.length(text)))
        return F.coalesce(F.transform(starts, lambda i: F.substring(F.concat(text, F.lit(_FILL)), i, F.lit(SIZE))), F.array().cast("array<string>"))

    return rows.select(key, F.explode(F.array_distinct(F.concat(*map(pieces, texts)))).alias("piece")).select("piece", key)


def candidates(index: DataFrame, key: str, parts: list[str]) -> DataFrame | None:
    """The keys whose texts may hold all of ``parts``; None if every row may, because no part has a letter.

    The conditions on ``piece`` reach the scan; an index sorted by piece is read only where they can hold.
    """
    wanted = {part[i:i + SIZE] for part in parts for i in range(max(1, len(part) - SIZE + 1))} - {""}
    if not wanted:
        return None
    tests = [F.col("piece") == w if len(w) == SIZE else F.col("piece").startswith(w) for w in sorted(wanted)]
    found = index.where(reduce(Column.__or__, tests)).groupBy(key).agg(*(F.max(test).alias(f"_{i}") for i, test in enumerate(tests)))
    return found.where(reduce(Column.__and__, (F.col(f"_{i}") for i in range(len(tests))))).select(key)
