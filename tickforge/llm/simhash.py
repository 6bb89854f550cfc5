"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint summarises a text's word shingles in 64 bits; similar texts
differ in few of them.  The join walks a binary trie of all fingerprints
against itself: it holds pairs of trie nodes, adds up the bits in which their
paths differ and drops a pair once the sum exceeds the error budget.

The trie is spread over tasks by its top levels.  With a budget of ``k`` bits
and the 64 bits cut into ``k + 1`` blocks, two linked fingerprints agree on at
least one block.  One trie per block, with that block on top, finds them below
one node at the end of the block, and no pair crosses from one such node to
another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.components import connected_components
from tickforge.llm.texts import bound_batches

BITS = 64
#: Shingles hashed at a time, and node pairs held at a time.
HASH_BLOCK = 1 << 15
PAIR_BLOCK = 1 << 18
#: Two trie nodes with so many pairs of values are leaves: their values are compared.
LEAF_PAIRS = 128


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """SimHash of a text's shingles, each hashed by XXH64, repeats included.

    ASCII letters count as lower case.  A text with fewer words than a shingle
    is one shingle; a text without words has fingerprint 0.
    """
    found = text.encode("utf-8", "replace").lower().split() if text else []
    if not found:
        return 0
    size = min(shingle_words, len(found))
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(found) - size + 1]
    ends, digest, ones = ends[size - 1:], xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, len(starts), HASH_BLOCK):
        ones += bit_counts(np.array([
            digest(joined[a:b], seed) for a, b in zip(starts[k:k + HASH_BLOCK].tolist(),
                                                      ends[k:k + HASH_BLOCK].tolist())], "<u8"))
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def bit_counts(values: np.ndarray) -> np.ndarray:
    """How many of ``values`` have each bit set, from the lowest bit on.

    Every eighth bit is added up at once in the eight bytes of one number,
    255 values at a time so that no byte overflows.
    """
    lanes, blocks = np.uint64(0x0101010101010101), np.arange(0, len(values), 255)
    return np.stack([
        np.add.reduceat(values >> np.uint64(bit) & lanes, blocks).view(np.uint8)
        .reshape(-1, 8).sum(axis=0, dtype=np.int64) for bit in range(8)], axis=1).ravel()


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fp``, the fingerprint as a signed long, of every row."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64)
                                                             .view(np.int64))],
                                  names=["doc_id", "fp"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fp long")


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` after the elements ``a`` and ``b`` are joined pairwise.

    Labels are the smallest element of each set.
    """
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return labels
        low = np.minimum(x, y)
        np.minimum.at(labels, x, low)
        np.minimum.at(labels, y, low)
        while (deeper := labels[labels] != labels).any():
            labels = np.where(deeper, labels[labels], labels)


def trie_links(values: np.ndarray, depth: int, budget: int) -> np.ndarray:
    """For each of the sorted distinct ``values`` the smallest index it is linked to.

    Values are linked, directly or through others, if they agree on the top
    ``depth`` bits and differ in at most ``budget`` of the rest.  A trie node
    is a range of ``values``.  A pair of nodes is also dropped when all their
    values are known to be linked already, which keeps dense groups cheap.
    """
    n = len(values)
    labels = np.arange(n)
    near = np.flatnonzero((np.bitwise_count(values[1:] ^ values[:-1]) <= budget)
                          & _same_top(values, depth))
    labels = merge_labels(labels, near, near + 1)
    tops = np.concatenate(([0], np.flatnonzero(~_same_top(values, depth)) + 1, [n]))
    zeros = [np.concatenate(([0], np.cumsum((values >> np.uint64(BITS - 1 - d)) & np.uint64(1) == 0)))
             for d in range(depth, BITS)]
    lo, hi = tops[:-1][np.diff(tops) > 1], tops[1:][np.diff(tops) > 1]
    stack = [(depth, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        level, pairs = stack.pop()
        steps = np.concatenate(([0], np.cumsum(labels[1:] != labels[:-1])))
        a0, a1, b0, b1, _ = pairs
        known = ((steps[a0] == steps[a1 - 1]) & (steps[b0] == steps[b1 - 1])
                 & (labels[a0] == labels[b0]))
        pairs = pairs[:, ~known]
        if pairs.shape[1] > PAIR_BLOCK:
            half = pairs.shape[1] // 2
            stack += [(level, pairs[:, :half]), (level, pairs[:, half:])]
            continue
        leaf = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= LEAF_PAIRS
        a, b = _value_pairs(*pairs[:4, leaf])
        close = np.bitwise_count(values[a] ^ values[b]) <= budget
        labels = merge_labels(labels, a[close], b[close])
        pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        a0, a1, b0, b1, spent = pairs
        zero = zeros[level - depth]
        a, b = a0 + zero[a1] - zero[a0], b0 + zero[b1] - zero[b0]
        two = a0 != b0  # below one node, the two mixed pairs are the same
        children = np.concatenate([
            np.stack([a0, a, b0, b, spent]), np.stack([a, a1, b, b1, spent]),
            np.stack([a0, a, b, b1, spent + 1]), np.stack([a, a1, b0, b, spent + 1])[:, two]], axis=1)
        stack.append((level + 1, children[:, (children[0] < children[1])
                                          & (children[2] < children[3]) & (children[4] <= budget)]))
    return labels


def _value_pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray,
                 b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of every value below the first node of a pair with every one below the second."""
    wide, count = b1 - b0, (a1 - a0) * (b1 - b0)
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    wide = np.repeat(wide, count)
    return np.repeat(a0, count) + nth // wide, np.repeat(b0, count) + nth % wide


def _same_top(values: np.ndarray, depth: int) -> np.ndarray:
    shift = np.uint64(BITS - depth)
    return (values[1:] >> shift) == (values[:-1] >> shift)


def trie_self_join(prints: DataFrame, budget: int = 4) -> DataFrame:
    """Links ``a`` - ``b`` that connect all distinct ``fp`` within ``budget`` bits.

    Returns at most one link per fingerprint and block: enough to reach every
    linked fingerprint, without the pairs of dense groups.
    """
    blocks = budget + 1
    width = BITS // blocks

    def turned(k: int):
        left = k * width
        value = F.col("fp")
        return value if not left else F.shiftleft(value, left).bitwiseOR(
            F.shiftrightunsigned(value, BITS - left))

    top = F.shiftrightunsigned("turned", BITS - width)
    tries = (prints.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("block"), turned(k).alias("turned")) for k in range(blocks)]))
        .alias("x")).select("x.*")
        .repartition("block", top).sortWithinPartitions("block", top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_block, held = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            held_block = np.concatenate((held_block, batch.column(0).to_numpy()))
            held = np.concatenate((held, batch.column(1).to_numpy().view(np.uint64)))
            # What shares the last row's node may go on in the next batch.
            node = held >> np.uint64(BITS - width)
            whole = int(np.flatnonzero((node == node[-1]) & (held_block == held_block[-1]))[0]) \
                if len(held) else 0
            if whole >= (1 << 14):
                yield from links(held_block[:whole], held[:whole])
                held_block, held = held_block[whole:], held[whole:]
        yield from links(held_block, held)

    def links(block: np.ndarray, values: np.ndarray) -> Iterator[pa.RecordBatch]:
        for k in np.unique(block):
            own = np.sort(values[block == k])
            labels = trie_links(own, width, budget)
            linked = np.flatnonzero(labels != np.arange(len(own)))
            a, b = own[linked], own[labels[linked]]
            if k:
                left, right = np.uint64(k * width), np.uint64(BITS - k * width)
                a, b = (x >> left | x << right for x in (a, b))
            yield pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                                  names=["a", "b"])

    return tries.mapInArrow(run, "a long, b long")


def simhash_components(documents: DataFrame, shingle_words: int = 4,
                       budget: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``budget`` bits are linked;
    ``component_id`` is the smallest id reachable by links, the document's own
    included.  NULL and empty texts have fingerprint zero and are linked like
    any other.  Repeated rows each get a row.  A NULL id never names a
    component unless all ids of the component are NULL.
    """
    prints = fingerprints(documents, shingle_words).checkpoint()
    groups = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    nodes = connected_components(trie_self_join(groups, budget))
    named = groups.join(nodes, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("component", "fp").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    members = named.join(smallest, "component").select("fp", "component_id")
    return (prints.join(members, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))
