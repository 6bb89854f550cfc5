"""Packing token sequences into training sequences of fixed capacity.

Documents become pieces of at most ``capacity`` tokens, and pieces are packed
by length alone.  Each group of pieces is packed by best-fit decreasing; a
lower bound from dual feasible functions tells how many sequences the group
needs at least.  Groups then hand over the documents of their emptiest
sequences, more of them the farther they are from their bound, and these are
packed again in fewer groups, until one group is left.  What is handed over is
a few sequences a group, so the last group stays small for any corpus.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import bound_batches, once_per_worker

#: Words whose tokens a worker remembers.
CACHED_WORDS = 1_500_000
#: A word with one token that no other word has: it marks where words end.
MARK = "\x00"


class WordTokens:
    """Token ids, as little-endian unsigned 32-bit bytes, of texts by their words.

    The tokenizer splits at white space and drops it, so a text's tokens are
    those of its words in turn; most words of a corpus are repeats.  With a
    tokenizer that keeps white space, texts are encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        self.mark = self.ids(MARK)
        self.by_word = (len(self.mark) == 1
                        and np.array_equal(self.ids("a b\na"), np.concatenate(
                            [self.ids("a"), self.ids("b"), self.ids("a")])))

    def ids(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, "<u4")

    def learn(self, found: set[str]) -> None:
        """Encode words in one go."""
        plain = [w for w in found if w and MARK not in w]
        ids = self.ids(f" {MARK} ".join(plain))
        ends = np.flatnonzero(ids == self.mark[0]).tolist()
        data = ids.tobytes()
        self.known.update((w, data[4 * a:4 * b]) for w, a, b in zip(
            plain, [0, *(x + 1 for x in ends)], [*ends, len(ids)]))
        self.known.update((w, self.ids(w).tobytes()) for w in found if not w or MARK in w)

    def encode(self, texts: Sequence[str]) -> Iterator[bytes]:
        """Token ids of each text."""
        if not self.by_word:
            yield from (self.ids(x).tobytes() for x in texts)
            return
        for text in texts:
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            found = text.replace("\n", " ").split(" ")
            if new := set(found).difference(self.known):
                self.learn(new)
            yield b"".join(map(self.known.__getitem__, found))


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = 4096,
                 end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Every document's tokens and ``end_id``, cut only where longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    unless ``with_ids`` is false, ``ids``.  NULL and empty texts consist of
    ``end_id`` alone.  Repeated rows give repeated pieces.
    """
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = once_per_worker(WordTokens, tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, texts = [], [x or "" for x in batch.column(1).to_pylist()]
            for k, ids in enumerate(tokens.encode(texts)):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((k, piece, at // 4, len(part) // 4, zlib.crc32(part),
                                 np.frombuffer(part, "<u4").astype(np.int32) if with_ids else None))
            columns = list(zip(*rows)) if rows else [[]] * 6
            arrays = [batch.column(0).take(pa.array(columns[0], pa.int64())),
                      pa.array(columns[1], pa.int32()),
                      *[pa.array(c, pa.int64()) for c in columns[2:5]]]
            if with_ids:
                arrays.append(pa.array(columns[5], pa.list_(pa.int32())))
            yield pa.record_batch(arrays, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][:6 if with_ids else 5]
    kinds = [documents.schema["doc_id"].dataType.simpleString(), "int", "long", "long", "long",
             "array<int>"]
    return documents.select("doc_id", "text").mapInArrow(
        run, ", ".join(map(" ".join, zip(names, kinds))))


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that ``lengths`` need at least.

    A dual feasible function maps lengths to weights such that whatever fits a
    sequence weighs at most 1.  For each threshold ``t`` up to half the
    capacity, one function gives lengths over ``capacity - t`` weight 1, those
    below ``t`` weight 0 and the rest their share of the capacity.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number = np.concatenate(([0], np.cumsum(counts)))
    total = np.concatenate(([0], np.cumsum(counts * np.arange(capacity + 1))))
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t + 1]
    middle = total[capacity - t + 1] - total[t]
    return int((large + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and room left there before each piece, for ``lengths``.

    Longest first, each piece goes to the fullest sequence that still has room.
    """
    bins, room_before = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], room_before[i] = chosen, room
        left = room - need
        if left:
            with_room[left].append(chosen)
            rooms |= 1 << left
    return bins, room_before


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_rows: int = 50_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences.

    ``pieces`` needs ``length``, from 1 to ``capacity``; its other columns are
    kept.  Offsets of a sequence run from 0 without gaps.  Pieces are dealt to
    groups of about ``group_rows`` by a hash of the row, so a rerun packs alike.
    Repeated rows are packed each for itself.
    """
    if clash := {"sequence_id", "offset", "_group", "_open"} & set(pieces.columns):
        raise ValueError(f"pieces already have the columns {sorted(clash)}")
    spark, columns = pieces.sparkSession, pieces.columns
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long").add("_open", "boolean")

    def packer(step: int, last: bool):
        def pack(rows: pd.DataFrame) -> pd.DataFrame:
            group = int(rows["_group"].iat[0])
            rows = rows.drop(columns="_group").sort_values(order, kind="stable", ignore_index=True)
            lengths = rows["length"].to_numpy(np.int64)
            bins, room = best_fit_decreasing(lengths, capacity)
            fill = np.bincount(bins, lengths).astype(np.int64)
            gap = len(fill) - lower_bound(lengths, capacity)
            emptiest = np.argsort(fill, kind="stable")[:0 if last else 2 * gap + 2]
            handed = np.isin(bins, emptiest[fill[emptiest] < capacity])
            return rows.assign(sequence_id=(step << 56) + (group << 28) + bins,
                               offset=capacity - room, _open=handed)
        return pack

    order = [c for c in ("length", "doc_id", "piece") if c in columns]
    count, step, done, rest = pieces.count(), 0, [], pieces
    while True:
        groups = max(1, -(-count // group_rows))
        last = groups == 1
        salt = F.pmod(F.xxhash64(F.lit(step), *order), F.lit(groups))
        packed = rest.select(*columns, salt.alias("_group")).groupBy("_group").applyInPandas(
            packer(step, last), schema).checkpoint()
        done.append(packed.where("not _open"))
        if last:
            break
        rest, step = packed.where("_open"), step + 1
        count, before = rest.count(), count
        if count >= before:
            group_rows *= 2
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(*columns, "sequence_id", "offset")


def join_sequences(packed: DataFrame, end_id: int = 1) -> DataFrame:
    """``sequence_id`` and ``tokens`` of each sequence, from packed pieces with ``ids``.

    A sequence has at most the packing capacity of tokens.
    """
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(F.transform(parts, lambda x: x["ids"])).alias("tokens"))
