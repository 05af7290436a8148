"""Column naming, typing and stamping of table rows."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import functions as F

from transitstar.functions.keys import instant
from transitstar.functions.text import normalize_name


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column by the bronze naming rule; raise when two collide.

    A rename only touches the plan, never the rows.
    """
    names = [normalize_name(c) for c in df.columns]
    names = [n if n else f"_c{i}" for i, n in enumerate(names)]
    clashes = sorted(n for n, k in Counter(names).items() if k > 1)
    if clashes:
        raise ValueError(f"column names collide after normalisation: {clashes}")
    return df.toDF(*names)


def stamp(df: DataFrame, name: str, at: datetime | None = None) -> DataFrame:
    """Add an audit column holding the processing instant (``at``, or now)."""
    return df.withColumn(name, instant(at))


def conform(df: DataFrame, columns: Mapping[str, Column | str]) -> DataFrame:
    """Typed projection: one output column per entry, in order; nothing else kept.

    No row is dropped. Values are plain column names or expressions such as
    :func:`transitstar.functions.lenient_int`.
    """
    return df.select(*[
        (F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()
    ])


def computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are computed once for each row, however many filters follow.

    Spark copies the expression of an ordinary column into every filter on it, and once more for each use there, down to
    the scan. That multiplies the cost of reading texts. Filters on a generated column stay behind the generator.
    """
    return df.select("*", F.inline(F.array(F.struct(*[v.alias(k) for k, v in columns.items()]))))
