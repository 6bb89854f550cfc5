"""Message key and value encodings for published statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickforge.schema import SERIES

# Fields of a statistics message, in order.
MESSAGE_FIELDS = (
    "base", "target", "market_name", "avg_volume", "avg_last_price",
    "percent_change_volume", "percent_change_last_price",
)


def message_key(keys: Sequence[str] = SERIES, sep: str = "|") -> Column:
    """``base|target|market_name`` with a NULL part written as ``None``."""
    return F.concat_ws(sep, *[F.coalesce(F.col(k).cast("string"), F.lit("None")) for k in keys])


def message_value(fields: Sequence[str] = MESSAGE_FIELDS) -> Column:
    """JSON object of ``fields``; numbers as floats, NULLs kept as ``null``."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
