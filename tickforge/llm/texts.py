"""What the text operators share: words, bounded batches and worker state."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

#: Rows and bytes of text that one Arrow batch hands to a Python worker at most.
BATCH_ROWS = 1000
BATCH_BYTES = 8 << 20


def bound_batches(spark: SparkSession) -> None:
    """Let Python workers receive texts in batches bounded by bytes.

    The default of 10,000 rows a batch does not bound memory when some texts
    are very long.  A single text is never split.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text``: runs of anything but space and ``\\t \\n \\v \\f \\r``."""
    return text.encode("utf-8", "replace").split() if text else []


def once_per_worker(make: Callable[[str], T], path: str) -> T:
    """``make(path)``, made once in each Python worker and kept for later tasks.

    Functions travel to workers by value, so a module's own globals are new
    for every task; loaded vocabularies belong here.
    """
    name = "tickforge_worker_state"
    state = sys.modules.setdefault(name, types.ModuleType(name)).__dict__
    key = f"{make.__module__}.{make.__qualname__} {path}"
    if key not in state:
        state[key] = make(path)
    return state[key]
