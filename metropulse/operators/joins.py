"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A side is broadcast only when it has at most this many rows and, measured
# on those rows, at most this many bytes of values.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_FIXED_WIDTH = 8


def _value_bytes(df: DataFrame):
    """Bytes of one row's values: the length of text and binary data, eight for the rest."""
    sizes = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            sizes.append(F.coalesce(F.octet_length(f.name), F.lit(0)))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(f.name)), F.lit(0)))
        else:
            sizes.append(F.lit(_FIXED_WIDTH))
    total = F.lit(0).cast("long")
    for s in sizes:
        total = total + s
    return total


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_bytes: int = DEFAULT_BROADCAST_BYTES,
    materialize: bool = False,
) -> DataFrame:
    """Broadcast ``df`` only when its row count and value bytes are both under the limits.

    The check reads at most ``max_rows + 1`` rows in one small job. A larger
    side is returned unhinted and Spark plans a shuffle join for it.

    For a side computed from large inputs (an aggregate, a ranking), pass
    ``materialize=True``: it is computed once into a reliable checkpoint
    under the session's shared folder, and both the check and the join read
    that, instead of the check computing the side a second time.
    """
    if materialize:
        from metropulse.session import work_root

        work_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    probe = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(_value_bytes(df)).alias("b")).first()
    if probe["n"] <= max_rows and (probe["b"] or 0) <= max_bytes:
        return F.broadcast(df)
    return df
