"""Zero filling of published reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType, T.ShortType, T.ByteType)


def zero_fill(df: DataFrame) -> DataFrame:
    """Replace NULL with 0 in every numeric column, keys included; text stays NULL.

    Written as one ``select`` of ``coalesce(c, 0)``. Unlike ``na.fill`` it leaves NaN alone.
    Coalescing with an integer 0 widens narrow decimals the way a numeric sink would.
    """
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, _NUMERIC):
            cols.append(F.coalesce(F.col(field.name), F.lit(0)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)
