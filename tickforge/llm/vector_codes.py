"""Compressing vectors to short codes: a small codebook for each part of a vector.

Codebooks are fitted by k-means in exact integers.  Each round needs the
nearest entry of every part, but hardly ever a full search: an entry and the
parts it had before form a ball, and only entries whose distance from it is at
most twice the ball's radius are its neighbours.  A part nearer to its entry
than half the way to the next neighbour lies in the ball's stable core and
keeps its entry.  The rings around the core limit the exact comparisons of the
other parts to the neighbours that could be as near.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.operators.ordered import materialize

#: Largest component, after scaling, whose squared distances fit into 64 bits.
LARGEST = 1 << 28
#: Parts that are compared with a whole codebook at a time.
SEARCH_ROWS = 4096


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances along the last axis."""
    return np.square(a - b).sum(axis=-1)


def search(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part and its squared distance, by comparing with all."""
    code, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for k in range(0, len(parts), SEARCH_ROWS):
        found = squares(parts[k:k + SEARCH_ROWS, None], book[None])
        code[k:k + SEARCH_ROWS], error[k:k + SEARCH_ROWS] = found.argmin(axis=1), found.min(axis=1)
    return code, error


def research(parts: np.ndarray, book: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same result as ``search``, from the entries that the parts had before."""
    between = squares(book[:, None], book[None])
    np.fill_diagonal(between, np.iinfo(np.int64).max)
    order = np.argsort(between, axis=1, kind="stable")
    between = np.take_along_axis(between, order, axis=1)
    own = squares(parts, book[code])
    # Balls: entries more than twice the radius away are no neighbours.
    radius = np.zeros(len(book), np.int64)
    np.maximum.at(radius, code, own)
    neighbours = (between <= 4 * radius[:, None]).sum(axis=1)
    best, error = code.copy(), own.copy()
    at = np.arange(len(parts))
    for ring in range(int(neighbours.max(initial=0))):
        # Whoever is nearer than half the way to this neighbour is done with all further ones.
        at = at[between[code[at], ring] <= 4 * own[at]]
        other = order[code[at], ring]
        found = squares(parts[at], book[other])
        better = (found < error[at]) | ((found == error[at]) & (other < best[at]))
        best[at[better]], error[at[better]] = other[better], found[better]
    return best, error


def nearest_entries(vectors: np.ndarray, books: np.ndarray,
                    codes: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's entry per part, and its squared distances summed over the parts."""
    found, error = np.zeros((len(vectors), len(books)), np.uint8), np.zeros(len(vectors), np.int64)
    for k, book in enumerate(books):
        parts = vectors[:, k * book.shape[1]:(k + 1) * book.shape[1]]
        best, off = search(parts, book) if codes is None else research(
            parts, book, codes[:, k].astype(np.int64))
        found[:, k] = best
        error += off
    return found, error


def unpack(batch: pa.RecordBatch, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors (column 0) and codes (column 1) of a batch as matrices."""
    vectors = batch.column(0).flatten().to_numpy().astype(np.int64)
    codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8)
    return vectors.reshape(batch.num_rows, -1), codes.reshape(-1, parts)


def assign(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """``rows`` with ``code`` and ``error`` for these codebooks, written as a table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors, codes = unpack(batch, len(books))
                found, error = nearest_entries(vectors, books, codes if len(codes) else None)
                yield pa.record_batch(
                    [batch.column(0), pa.array([x.tobytes() for x in found], pa.binary()),
                     pa.array(error), *batch.columns[3:]], names=batch.schema.names)

    return materialize(rows.mapInArrow(run, rows.schema), "codes")


def member_sums(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part and entry: how many vectors have it, and their componentwise sums."""
    shape = (*books.shape[:2], books.shape[2] + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            vectors, codes = unpack(batch, len(books))
            for k in range(len(books)):
                part = vectors[:, k * books.shape[2]:(k + 1) * books.shape[2]]
                np.add.at(sums[k], codes[:, k], np.column_stack((np.ones(len(part), np.int64), part)))
        place = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(place), pa.array(sums.ravel()[place])], names=["place", "n"])

    found = rows.select("v", "code").mapInArrow(run, "place long, n long")
    total = np.zeros(shape, np.int64)
    for place, n in found.groupBy("place").agg(F.sum("n")).collect():  # as many as the codebooks have
        total.flat[place] = n
    return total


def compress_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks that they refer to.

    Each component ``x`` counts as the integer ``floor(scale * x)``.  Vectors
    are cut into ``parts`` equal parts, each with a codebook of up to 256
    ``entries``; the first codebooks are the parts of the vectors with the
    smallest ids.  In each of ``rounds`` rounds, an entry becomes the rounded
    down mean of the parts nearest to it; an entry without parts stays.  Of
    equally near entries the first one counts.

    Returns rows ``vec_id``, ``label``, ``code`` (one byte per part) and
    ``error`` (squared distances, summed over the parts), and an integer array
    (part, entry, component).  Vectors that are NULL or hold a NULL or
    non-finite component are left out.  Repeated rows and NULL ids keep their
    own row; NULL ids never start a codebook before others.  Vectors of
    different lengths, of a length that ``parts`` does not divide, or with a
    scaled component beyond 2^28 raise an error.  An empty table gives no rows
    and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x * scale).cast("long"))
    kept = embeddings.where(sound).select(scaled.alias("v"), "vec_id", "label")
    first = kept.select("v").orderBy(F.asc_nulls_last("vec_id"), "v").limit(entries).collect()
    width = len(first[0]["v"]) if first else 0
    fits = (F.size("v") == width) & F.forall("v", lambda x: x.between(-LARGEST, LARGEST))
    checked = F.when(fits, F.col("v")).otherwise(
        F.raise_error(F.lit(f"vectors need {width} components of at most {LARGEST / scale}")))
    rows = kept.select(checked.cast("array<int>").alias("v"), F.lit(b"").alias("code"),
                       F.lit(0).cast("long").alias("error"), "vec_id", "label")
    if width % parts:
        raise ValueError(f"{width} components cannot be cut into {parts} equal parts")
    if any(len(r["v"]) != width for r in first):
        raise ValueError(f"vectors need {width} components each")
    books = np.array([r["v"] for r in first], np.int64).reshape(
        len(first), parts, width // parts).swapaxes(0, 1)
    for _ in range(rounds if first else 0):
        rows = assign(rows, books)
        sums = member_sums(rows, books)
        used = sums[:, :, 0] > 0
        books = books.copy()
        books[used] = sums[used][:, 1:] // sums[used][:, :1]
    if first:
        rows = assign(rows, books)
    return rows.select("vec_id", "label", "code", "error"), books
