"""Give a result exactly the column names, order and types it promises."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PARSED: dict[str, StructType] = {}


def schema_of(ddl: str) -> StructType:
    if ddl not in _PARSED:
        _PARSED[ddl] = StructType.fromDDL(ddl)
    return _PARSED[ddl]


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(ddl).fields])
