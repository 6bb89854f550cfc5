"""Token counts of whole texts, huge ones by overlapping chunks.

A subword encoder's time and memory grow with the length of its input, so a
text longer than ``chunk_chars`` is encoded in chunks that overlap.  Byte-pair
encodings have a property that makes splicing exact: a token sequence is the
encoding of its text if every two neighbouring tokens are the encoding of
their own joint text.  When two overlapping chunks share a token at the same
offsets, the first chunk's tokens up to it and the second chunk's tokens after
it therefore form the encoding of both.  When they share none, the second
chunk starts earlier, until they do or until both chunks are encoded as one.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import bound_batches, once_per_worker

#: (token id, start, end) of each token; the offsets count characters.
Encoder = Callable[[str], list[tuple[int, int, int]]]


def load_counters(path: str) -> tuple[Callable[[list[str]], list[int]], Encoder]:
    """Functions that count tokens of texts, and encode one text with offsets.

    ``path`` names a ``.model`` file for sentencepiece or a ``.json`` file for
    tokenizers.  No begin, end or template tokens are added.
    """
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)

        def count(texts: list[str]) -> list[int]:
            return [len(ids) for ids in model.encode(texts, num_threads=1, return_type="numpy")]

        def encode(text: str) -> list[tuple[int, int, int]]:
            found = model.encode(text, return_type="offset_mapping")
            return [(i, a, b) for i, (a, b) in zip(found["ids"], found["offsets"])]
    else:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def count(texts: list[str]) -> list[int]:
            found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [len(x.ids) for x in found]

        def encode(text: str) -> list[tuple[int, int, int]]:
            found = tokenizer.encode(text, add_special_tokens=False)
            return [(i, a, b) for i, (a, b) in zip(found.ids, found.offsets)]
    return count, encode


def count_spliced(text: str, encode: Encoder, chunk_chars: int, overlap_chars: int) -> int:
    """Tokens of ``text``, encoded in chunks of about ``chunk_chars``.

    Word patterns may look a few characters ahead or back, so tokens in the
    outer quarters of an overlap, next to a cut, do not count as common.
    Where chunks stay without a common token however far they overlap, the
    text is encoded as a whole.
    """
    begin, end, before = 0, min(len(text), chunk_chars), 0
    tokens = [(i, a, b) for i, a, b in encode(text[:end])]
    while end < len(text):
        overlap, following, spliced = overlap_chars, min(len(text), end + chunk_chars), None
        while spliced is None:
            start = end - overlap
            if start <= begin:
                return len(encode(text))
            chunk = [(i, a + start, b + start) for i, a, b in encode(text[start:following])]
            margin = overlap // 4
            inner = {t: k for k, t in enumerate(chunk)
                     if start + margin <= t[1] < t[2] <= end - margin}
            spliced = next(((k + 1, inner[tokens[k]] + 1) for k in range(len(tokens) - 1, -1, -1)
                            if tokens[k] in inner), None)
            overlap *= 4
        before += spliced[0]
        tokens, begin, end = chunk[spliced[1]:], start, following
    return before + len(tokens)


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 4096,
                 chunk_chars: int = 32768, overlap_chars: int = 256) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every text.

    A NULL or empty text has no bytes and no tokens.  Every row is counted by
    itself: repeated rows and NULL ids keep their own result, and further
    columns are ignored.  ``tokenizer_path`` must be readable on executors.
    """
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, encode = once_per_worker(load_counters, tokenizer_path)
        for batch in batches:
            texts = [x or "" for x in batch.column(1).to_pylist()]
            short = [i for i, x in enumerate(texts) if len(x) <= chunk_chars]
            counts = [0] * len(texts)
            for i, n in zip(short, count([texts[i] for i in short])):
                counts[i] = n
            for i, text in enumerate(texts):
                if len(text) > chunk_chars:
                    counts[i] = count_spliced(text, encode, chunk_chars, overlap_chars)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                            .cast("long").alias("n_bytes"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
