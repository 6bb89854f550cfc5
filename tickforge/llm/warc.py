"""Web archive revisit records resolved to the responses they stand for.

A crawler that is told "not modified" stores a revisit record without a body.
Its body is that of the latest earlier full response under the same URL, if the
validators agree; its headers are the stored ones, updated by those that a
"not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.llm.url_filter import url_host
from tickforge.operators.ordered import range_segments

#: Headers of a "not modified" answer that describe the answer itself or a body it lacks.
KEPT_FROM_RESPONSE = [
    "connection", "content-encoding", "content-length", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-authentication-info", "proxy-authorization",
    "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade"]


def decode_plain(text: Column) -> Column:
    """``text`` with escaped letters, digits and ``-._~`` written out, other escapes in upper case."""
    def part(x: Column) -> Column:
        char = F.char(F.conv(F.substring(x, 2, 2), 16, 10).cast("long"))
        return F.when(~x.rlike("^%[0-9A-Fa-f]{2}$"), x).when(
            char.rlike("^[A-Za-z0-9._~-]$"), char).otherwise(F.upper(x))

    parts = F.regexp_extract_all(text, F.lit("(?s)%[0-9A-Fa-f]{2}|%|[^%]+"), F.lit(0))
    return F.array_join(F.transform(parts, part), "")


def without_dots(path: Column) -> Column:
    """A path that starts with a slash, its ``.`` and ``..`` segments resolved."""
    segments = F.split(F.substring(path, 2, 1 << 30), "/")
    last = F.element_at(segments, -1).isin(".", "..")  # these end in a folder

    def step(kept: Column, x: Column) -> Column:
        return F.when(x == ".", kept).when(x == "..", F.slice(
            kept, 1, F.greatest(F.size(kept) - 1, F.lit(0)))).otherwise(F.array_append(kept, x))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    return F.when(~path.contains("/."), path).otherwise(F.concat(
        F.lit("/"), F.array_join(kept, "/"), F.when(last & (F.size(kept) > 0), "/").otherwise("")))


def archived_url(url: Column) -> Column:
    """A canonical URL without scheme, default port and fragment; NULL without ``://``.

    The host is in lower case, needless escapes are decoded, and ``.`` and ``..``
    in the path are resolved.
    """
    rest = decode_plain(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^#]*)", 1))
    path = F.regexp_extract(rest, r"(?s)^([^?]*)", 1)
    query = F.regexp_extract(rest, r"(?s)^[^?]*(.*)$", 1)
    path = without_dots(F.when(path == "", "/").otherwise(path))
    scheme, host = F.lower(F.substring_index(url, "://", 1)), url_host(url)
    host = (F.when(scheme == "http", F.regexp_replace(host, ":(80)?$", ""))
            .when(scheme == "https", F.regexp_replace(host, ":(443)?$", "")).otherwise(host))
    return F.when(F.contains(url, F.lit("://")),
                  F.concat(host, path, query))


def plain_headers(headers: Column) -> Column:
    """Header map with lower-case names; of names that differ in case only, the first stays."""
    names = F.transform(F.map_keys(headers), F.lower)
    pairs = F.transform(F.map_entries(headers), lambda e, i: F.struct(
        F.lower(e["key"]).alias("key"), e["value"].alias("value"), i.alias("i")))
    first = F.filter(pairs, lambda e: F.array_position(names, e["key"]) == e["i"] + 1)
    none = F.array().cast("array<string>")
    return F.coalesce(F.map_from_entries(F.transform(first, lambda e: F.struct(e["key"], e["value"]))),
                      F.map_from_arrays(none, none))


def resolve_revisits(records: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per revisit record, with the response that it stands for.

    ``records`` has ``record_id``, ``warc_type`` (``response`` or ``revisit``;
    others are ignored), ``target_uri``, ``warc_date`` and ``http_headers``, a
    string map.  Returns ``record_id``, ``url``, ``warc_date``, ``response_id``,
    ``status`` and ``headers``.  The status is

    * ``resolved``: the entity tags are equal, or where one lacks, the dates of
      last modification;
    * ``unchecked``: the two records have no validator in common;
    * ``changed``: they differ, so the body is not that of the revisit;
    * ``missing``: there is no earlier response, or the URL or date is NULL.

    ``headers`` are merged if the status is ``resolved`` or ``unchecked``, else
    the revisit's own.  A response of the same instant is not earlier; of
    several latest ones, that with the largest id counts.  Repeated revisits
    each get a row.
    """
    rows = records.where("warc_type in ('response', 'revisit')").select(
        "record_id", archived_url(F.col("target_uri")).alias("url"), "warc_date",
        (F.col("warc_type") == "response").alias("full"), "http_headers")
    timed = F.col("url").isNotNull() & F.col("warc_date").isNotNull()
    slim = rows.where(timed).select("record_id", "url", F.unix_micros("warc_date").alias("at"),
                                    "full")
    # A URL may have any number of records: they are cut into runs of consecutive dates.
    runs = range_segments(slim, ["url", "at"], partitions, "run").checkpoint()
    answer = F.when(F.col("full"), F.struct("at", "record_id"))
    own = F.max(answer).over(Window.partitionBy("url", "run").orderBy("at")
                             .rangeBetween(Window.unboundedPreceding, -1))
    last = runs.groupBy("url", "run").agg(F.max(answer).alias("last"))
    carried = last.select(F.col("url").alias("_url"), F.col("run").alias("_run"), F.max("last").over(
        Window.partitionBy("url").orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
        .alias("carried")).where("carried is not null")
    found = (runs.withColumn("own", own).where("not full")
             .join(carried, (F.col("url") == F.col("_url")) & (F.col("run") == F.col("_run")), "left")
             .select(F.col("record_id").alias("_id"), F.col("url").alias("_url"),
                     F.col("at").alias("_at"),
                     F.coalesce("own.record_id", "carried.record_id").alias("response_id"))
             .where("response_id is not null").distinct())
    stored = (rows.where(F.col("full") & timed)
              .select(F.col("record_id").alias("_response"), F.col("http_headers").alias("_stored"))
              .dropDuplicates(["_response"]))
    revisits = rows.where("not full").drop("full")
    joined = (revisits.join(found, F.col("record_id").eqNullSafe(F.col("_id"))
                            & (F.col("url") == F.col("_url"))
                            & (F.unix_micros("warc_date") == F.col("_at")), "left")
              .join(stored, F.col("response_id") == F.col("_response"), "left")
              .withColumns({"new": plain_headers(F.col("http_headers")),
                            "old": plain_headers(F.col("_stored"))}))

    def agree(name: str, clean=lambda x: x) -> Column:
        return clean(F.col("new")[name]) == clean(F.col("old")[name])

    same = F.coalesce(agree("etag", lambda x: F.regexp_replace(x, "^W/", "")),
                      agree("last-modified"))
    status = (F.when(F.col("response_id").isNull(), "missing").when(same, "resolved")
              .when(~same, "changed").otherwise("unchecked"))
    changes = F.map_filter("new", lambda k, v: ~k.isin(KEPT_FROM_RESPONSE))
    merged = F.map_concat(F.map_filter("old", lambda k, v: ~F.array_contains(F.map_keys(changes), k)),
                          changes)
    return joined.withColumn("status", status).select(
        "record_id", "url", "warc_date", "response_id", "status",
        F.when(F.col("status").isin("resolved", "unchecked"), merged).otherwise(F.col("new"))
        .alias("headers"))
