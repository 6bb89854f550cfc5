"""URL lists applied to pages: a blocked Bloom filter, then an exact join.

A list entry covers its host with all subdomains, and every path that starts
with the entry's; or exactly one canonical URL.  A URL can match under many
names, each parent domain with each path length that the list uses.  A Bloom
filter of the listed names discards nearly all of them where the page is read.
The few possible hits are joined with the list, which removes the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a block: one cache line.  All bits of an entry lie in one block.
BLOCK_BITS = 512
#: The filter never outgrows this; with longer lists more false hits reach the join.
MAX_FILTER_BYTES = 32 << 20
BITS_PER_ENTRY = 16
PROBES = 6


def url_host(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; empty without it."""
    host = F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One name for a page's addresses: no scheme, ``www.``, port, query or closing slash."""
    return F.concat(F.regexp_replace(F.regexp_replace(host, ":[0-9]*$", ""), "^www\\.", ""),
                    F.regexp_replace(path, "/+$", ""))


def _probes(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions and bit masks of each hash, one row per probe."""
    block = (hashes >> np.uint64(44)) % np.uint64(blocks)
    step = np.arange(PROBES, dtype=np.uint64)[:, None]
    bit = ((hashes & np.uint64(0xFFFF)) + step * (hashes >> np.uint64(16) & np.uint64(0xFFFF)
                                                  | np.uint64(1))) % np.uint64(BLOCK_BITS)
    return (block * np.uint64(BLOCK_BITS // 8) + (bit >> np.uint64(3)),
            np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))


def build_filter(hashes: DataFrame, entries: int) -> np.ndarray:
    """Blocked Bloom filter of the long column ``hash``.

    Tasks build partial filters, each cut into pieces, and the pieces are
    merged by a group of their own; the driver gets the finished filter, whose
    size is bounded.
    """
    blocks = int(min(MAX_FILTER_BYTES * 8, max(1, entries) * BITS_PER_ENTRY)) // BLOCK_BITS + 1
    piece = 1 << 16

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(blocks * BLOCK_BITS // 8, np.uint8)
        for batch in batches:
            at, mask = _probes(batch.column(0).to_numpy().view(np.uint64), blocks)
            np.bitwise_or.at(bits, at.ravel(), mask.ravel())
        used = [k for k in range(0, len(bits), piece) if bits[k:k + piece].any()]
        yield pa.record_batch([pa.array(used, pa.int64()),
                               pa.array([bits[k:k + piece].tobytes() for k in used], pa.binary())],
                              names=["at", "bits"])

    def merge(parts: pa.Table) -> pa.Table:
        whole = np.bitwise_or.reduce([np.frombuffer(x.as_py(), np.uint8) for x in parts["bits"]])
        return pa.table({"at": parts["at"][:1], "bits": [whole.tobytes()]})

    out = np.zeros(blocks * BLOCK_BITS // 8, np.uint8)
    schema = "at long, bits binary"
    for row in hashes.mapInArrow(partial, schema).groupBy("at").applyInArrow(merge, schema).collect():
        part = np.frombuffer(row["bits"], np.uint8)
        out[row["at"]:row["at"] + len(part)] = part
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, listed: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` (starting with a slash) and ``verdict``
    (``allow`` or ``block``).  The longest fitting rule, host and path
    together, decides; ``rule`` names it.  Where none fits, ``rule`` is NULL and a
    URL is blocked if its canonical form is in ``listed`` (``canonical``).
    NULL URLs and those without ``://`` have an empty host and path and are
    allowed.  Repeated rows each get a row.
    """
    spark = pages.sparkSession
    entries = rules.select(F.concat(F.lit("rule "), "host", F.lit(" "), "path").alias("name"),
                           F.concat("host", "path").alias("rule"), "verdict",
                           F.length("path").alias("path_length"))
    if listed is not None:
        entries = entries.unionByName(listed.select(
            F.concat(F.lit("url "), "canonical").alias("name"), F.lit("block").alias("verdict"))
            .where("name is not null"), allowMissingColumns=True)
    entries = entries.dropDuplicates(["name"]).withColumn("hash", F.xxhash64("name")).checkpoint()
    lengths = [r[0] for r in entries.select("path_length").distinct().collect() if r[0] is not None]
    bits = spark.sparkContext.broadcast(build_filter(entries.select("hash"), entries.count()))

    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    labels = F.split("host", "\\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(
        F.slice(labels, k, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.substring("path", 1, n) for n in sorted(lengths)])
                      if lengths else F.array().cast("array<string>"), lambda x: x != "")
    names = F.concat(
        F.flatten(F.transform(parents, lambda h: F.transform(starts, lambda p: F.concat(
            F.lit("rule "), h, F.lit(" "), p)))),
        F.array(F.concat(F.lit("url "), canonical_url(F.col("host"), F.col("path")))))
    asked = (urls.where("host != ''").select("host", "path").distinct()
             .select("host", "path", F.explode(names).alias("asked"))
             .withColumn("asked_hash", F.xxhash64("asked")))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = bits.value
        for batch in batches:
            at, mask = _probes(batch.column(3).to_numpy().view(np.uint64),
                               len(own) * 8 // BLOCK_BITS)
            yield batch.filter(pa.array((own[at] & mask != 0).all(axis=0)))

    hits = asked.mapInArrow(possible, asked.schema).join(
        entries, (F.col("asked_hash") == F.col("hash")) & (F.col("asked") == F.col("name")))
    best = hits.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(
        F.max(F.struct(F.coalesce(F.length("rule"), F.lit(-1)), "rule", "verdict")).alias("best"))
    return urls.join(best, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")),
                     "left").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
