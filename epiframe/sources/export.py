"""Writing nested results as JSON.

Every field is cleaned recursively inside Spark: non-finite doubles become
null at any depth (inside structs, arrays and map values), dates become ISO
text and timestamps ISO text without a zone.  Null fields are written as
JSON ``null`` rather than dropped, so every record has every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epiframe.functions.columns import finite_or_null


def json_ready(c: Column, dtype: T.DataType) -> Column:
    """``c`` with every nested double made finite-or-null and every date ISO text."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return finite_or_null(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.StructType):
        fields = [json_ready(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(c.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(c, lambda x: json_ready(x, dtype.elementType))
    if isinstance(dtype, T.MapType):
        return F.transform_values(c, lambda _k, v: json_ready(v, dtype.valueType))
    return c


def clean_for_json(df: DataFrame) -> DataFrame:
    """Apply ``json_ready`` to every column of ``df``."""
    return df.select(*[json_ready(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def export_json(df: DataFrame, location: str) -> str:
    """Write ``df`` as JSON lines at ``location`` (replacing it) and return the path."""
    (clean_for_json(df).write.mode("overwrite")
        .option("ignoreNullFields", "false").json(location))
    return location
