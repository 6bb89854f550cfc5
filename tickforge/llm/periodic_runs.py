"""Stretches of text that repeat a few words again and again.

A run is a stretch of words with period ``q``: words ``q`` apart are the same.
Where a run repeats its period at least three times, two equal word groups of a
guaranteed length lie ``q`` words apart in it.  So groups of a few fixed
lengths are indexed, each occurrence is paired with the next one in the same
document, and a pair is extended along its lag as far as the words agree.  For
each lag, the furthest word covered so far keeps one run from being extended
twice.  A group that is as long as the lag or longer recurs first after
exactly one smallest period, so every run is found with its smallest period,
and the pairs never outnumber the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickforge.llm.texts import bound_batches, words

#: Words compared at first when a pair is extended; doubled while they agree.
FIRST_STEP = 32


def group_lengths(least_words: int, least_repeats: int, longest: int) -> list[tuple[int, int]]:
    """(lag, length): groups of ``length`` words find all runs with periods ``lag`` to ``length``.

    A run of period ``q`` has at least ``max(least_words, least_repeats * q)``
    words, and all but its last ``q`` recur ``q`` words later.
    """
    found, lag = [], 1
    while max(least_words, least_repeats * lag) <= longest:
        lags = range(lag, max(lag, least_words // least_repeats) + 2)
        found.append((lag, min(max(least_words, least_repeats * q) - q for q in lags)))
        lag = found[-1][1] + 1
    return found


def joined(left: np.ndarray, right: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of longer groups, and the pairs of each occurrence with the next one.

    ``left`` and ``right`` hold a code for the word group that starts at each
    word, or -1 for a group that occurs once.  The new group is the left one
    and the right one ``shift`` words on, which may overlap.
    """
    codes = np.full(len(left), -1, np.int64)
    at = np.flatnonzero((left[:max(0, len(left) - shift)] >= 0) & (right[shift:] >= 0))
    if not len(at):
        return codes, np.zeros((0, 2), np.int64)
    keys = left[at] * (len(left) + 1) + right[at + shift]
    order = np.argsort(keys, kind="stable")
    at, keys = at[order], keys[order]
    same = keys[1:] == keys[:-1]
    repeated = np.concatenate((same, [False])) | np.concatenate(([False], same))
    codes[at[repeated]] = np.cumsum(np.concatenate(([True], ~same)))[repeated]
    return codes, np.stack((at[:-1][same], at[1:][same]), axis=1)


def agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many words at the start of both arrays agree."""
    done, step, end = 0, FIRST_STEP, min(len(left), len(right))
    while done < end:
        until = min(done + step, end)
        differs = left[done:until] != right[done:until]
        if differs.any():
            return done + int(differs.argmax())
        done, step = until, step * 2
    return end


def find_runs(codes: np.ndarray, longest: int, least_words: int, least_repeats: int) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start and period.

    ``codes`` numbers the words of many documents, one after the other; equal
    words of one document share a code that no other document uses.
    ``longest`` is the length of the longest document.
    """
    runs, have, groups = [], 1, codes
    for lag, length in group_lengths(least_words, least_repeats, longest):
        pairs = np.zeros((0, 2), np.int64)
        while have < length:
            longer = min(2 * have, length)
            groups, pairs = joined(groups, groups, longer - have)
            have = longer
        if not len(pairs):
            break
        lags = pairs[:, 1] - pairs[:, 0]
        near = (lags >= lag) & (lags <= length)
        seeds, lags = pairs[near, 0], lags[near]
        order = np.lexsort((seeds, lags))
        seeds, lags = seeds[order], lags[order]
        # Seeds in a row on one lag lie in one run: only the first is extended.
        first = np.ones(len(seeds), bool)
        first[1:] = (np.diff(seeds) != 1) | (np.diff(lags) != 0)
        covered: dict[int, int] = {}
        for seed, q in zip(seeds[first].tolist(), lags[first].tolist()):
            if seed < covered.get(q, 0):
                continue
            begin = seed - agreeing(codes[:seed][::-1], codes[:seed + q][::-1])
            end = seed + agreeing(codes[seed:], codes[seed + q:])
            covered[q] = end
            if end + q - begin >= max(least_words, least_repeats * q):
                runs.append((begin, end + q - begin, q))
    return np.array(sorted(runs, key=lambda x: (x[0], x[2])), np.int64).reshape(-1, 3)


def collapse_runs(documents: DataFrame, least_words: int = 6, least_repeats: int = 4) -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    Returns ``doc_id``, ``runs`` (an array of ``start``, ``length`` and
    ``period``, counted in words from 0, by start and then period) and
    ``collapsed``, the words that no run repeats, joined by single spaces.  A
    run has ``least_words`` words and ``least_repeats`` (3 or more) of its
    smallest period at least, and no neighbouring word continues it.  A NULL,
    empty or blank text has no runs and collapses to an empty text.  Repeated
    rows and NULL ids keep their own row; further columns are ignored.
    """
    if least_repeats < 3:
        raise ValueError("least_repeats must be 3 or more")
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            codes: list[int] = []
            ends = [0]
            for text in batch.column(1).to_pylist():
                own = words(text)
                # The place of a word's last occurrence in its document is its code.
                last = {word: k for k, word in enumerate(own, len(found))}
                codes += map(last.__getitem__, own)
                found += own
                ends.append(len(found))
            bounds = np.array(ends)
            runs = find_runs(np.array(codes, np.int64), int(np.diff(bounds).max(initial=0)),
                             least_words, least_repeats)
            repeats = np.zeros(len(found) + 1, np.int64)
            np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
            np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
            dropped = np.cumsum(repeats) > 0
            texts = []
            for begin, end in zip(ends, ends[1:]):
                own = found[begin:end]
                if dropped[begin:end].any():
                    own = [own[k] for k in np.flatnonzero(~dropped[begin:end])]
                texts.append(b" ".join(own).decode("utf-8", "replace"))
            of_run = np.searchsorted(bounds, runs[:, 0], "right") - 1
            parts = [pa.array(x) for x in (runs[:, 0] - bounds[of_run], runs[:, 1], runs[:, 2])]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(runs[:, 0], bounds), pa.int32()),
                pa.StructArray.from_arrays(parts, ["start", "length", "period"]))
            yield pa.record_batch([batch.column(0), lists, pa.array(texts, pa.string())],
                                  names=["doc_id", "runs", "collapsed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, "
             "collapsed string")
