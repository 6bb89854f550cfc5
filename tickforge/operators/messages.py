"""Route statistics rows to topics as keyed JSON messages.

Every row goes to the main topic; rows with a price or volume alert also go
to that alert's topic, so a row yields one to three messages.  Routing is an
``explode`` over a per-row array of topic names: no join, no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.messages import message_key, message_value
from tickforge.schema import SERIES

DEFAULT_PREFIX = "ticker_stats"


def topic_names(prefix: str = DEFAULT_PREFIX) -> dict[str, str]:
    return {
        "main": prefix,
        "price": f"{prefix}_price_anomalies",
        "volume": f"{prefix}_volume_anomalies",
    }


def route_messages(stats: DataFrame, prefix: str = DEFAULT_PREFIX,
                   keys: Sequence[str] = SERIES, keep: Sequence[str] = ()) -> DataFrame:
    """``(topic, key, value)`` rows for statistics rows, plus ``keep`` columns."""
    names = topic_names(prefix)
    topics = F.array_compact(F.array(
        F.lit(names["main"]),
        F.when(F.col("price_alert"), F.lit(names["price"])),
        F.when(F.col("volume_alert"), F.lit(names["volume"])),
    ))
    return stats.select(
        *keep,
        F.explode(topics).alias("topic"),
        message_key(keys).alias("key"),
        message_value().alias("value"),
    )
