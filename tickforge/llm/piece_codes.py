"""Encoding texts with a sentencepiece model, and decoding them again.

Byte-pair merges of one word never depend on its neighbours if no piece of the
vocabulary reaches from a word into the white-space marker of the next.  Each
worker therefore keeps a table of distinct marked words: a word is segmented
when it first occurs, and the ids of a text are gathered from the table in the
order of its words.  No text is shuffled, and the table's size is bounded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickforge.llm.texts import bound_batches, once_per_worker

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
#: A word with the white space before it, or the white space that ends a text.
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
#: Characters of distinct words that a worker keeps before it starts a new table.
TABLE_CHARS = 4 << 20


def load_model(path: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=path)


def words_are_independent(model) -> bool:
    """Whether the ids of a text are those of its marked words, one after the other.

    They are if no piece has a marker after another character, and if the
    model marks the start of a text and leaves all characters as they are.
    """
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return (model.normalize(" a  ﬁ ") == f"{MARKER * 2}a{MARKER * 2}ﬁ{MARKER}"
            and not any(re.search(f"[^{MARKER}]{MARKER}", x) for x in pieces))


def marked_words(text: str) -> list[str]:
    """The marked words of ``text``, each without its first marker."""
    if "  " in text or MARKER in text or text[0] == " ":
        return [x[1:] for x in MARKED_WORD.findall(" " + text)]
    return text.split(" ")


class Rows(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row


class WordTable:
    """The ids of distinct marked words, kept from batch to batch."""

    def __init__(self, path: str) -> None:
        self.model = load_model(path)
        self.split = marked_words if words_are_independent(self.model) else lambda text: [text]
        self.marker = self.model.encode("a ")[len(self.model.encode("a")):]
        self.clear()

    def clear(self) -> None:
        self.rows, self.chars = Rows(), 0
        self.starts, self.ids = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def segment(self, words: list[str]) -> None:
        """Add new words; the model itself puts the first marker before each."""
        found = [ids if word else self.marker
                 for word, ids in zip(words, self.model.encode(words, num_threads=1))]
        ends = self.starts[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)
        self.starts = np.concatenate((self.starts, ends))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32)))
        self.chars += sum(map(len, words))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin and end."""
        words, ends = [], [0]
        for text in texts:
            if text:
                words += self.split(text)
            ends.append(len(words))
        if self.chars > TABLE_CHARS:
            self.clear()
        known = len(self.rows)
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        if len(self.rows) > known:
            self.segment(list(islice(self.rows, known, None)))
        counts = self.starts[rows + 1] - self.starts[rows]
        before = np.concatenate(([0], np.cumsum(counts)))
        at = np.repeat(self.starts[rows] - before[:-1], counts) + np.arange(before[-1])
        return self.ids[at], before[ends]


class PieceTable:
    """The UTF-8 bytes that each id stands for."""

    def __init__(self, path: str) -> None:
        self.model = load_model(path)
        self.plain = words_are_independent(self.model)
        self.spelled = [self.spell(k) for k in range(self.model.vocab_size())]

    def spell(self, k: int) -> bytes:
        piece = self.model.id_to_piece(k)
        if self.model.is_byte(k):
            return bytes([int(piece[3:-1], 16)])
        if self.model.is_control(k) or self.model.is_unknown(k):
            return b"\xff"  # no part of UTF-8, so that the model decodes these texts
        return piece.replace(MARKER, " ").encode()

    def decode(self, ids: list[int] | None) -> str | None:
        """The text of ``ids`` without the marker of its start."""
        if ids is None:
            return None
        if self.plain:
            try:
                return b"".join(map(self.spelled.__getitem__, ids)).decode().removeprefix(" ")
            except UnicodeDecodeError:
                pass
        return self.model.decode(ids)


def encode_texts(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, as the sentencepiece library gives them.

    No begin or end ids are added, nothing is sampled or cut, and names of
    control pieces inside a text are ordinary text.  A NULL or empty text has
    no ids.  Repeated rows and NULL document ids keep their own row; further
    columns are ignored.  Where a model's pieces do reach across white space,
    whole texts take the place of words.  Executors read ``model_path``.
    """
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = once_per_worker(WordTable, model_path)
        for batch in batches:
            ids, ends = table.encode(batch.column(1).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
            yield pa.record_batch([batch.column(0), lists], names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """The rows of ``encoded`` (``doc_id``, ``ids``) with their ``text``, as the library decodes it.

    No ids give an empty text, NULL gives NULL.  Bytes that form no character
    become replacement characters.  Executors read ``model_path``.
    """
    bound_batches(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = once_per_worker(PieceTable, model_path)
        for batch in batches:
            texts = [table.decode(x) for x in batch.column(1).to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())],
                                  names=["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(
        run, f"doc_id {kind}, ids array<int>, text string")
