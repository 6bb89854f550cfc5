"""Secrets in texts: known forms, and random strings that a vocabulary cannot shorten.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
runs.  Other secrets have no form of their own but are random, and a subword
vocabulary learnt from text covers random characters poorly: few characters per
token expose them.  Strings of a known harmless form, digests of a standard
length, UUIDs, plain numbers and addresses, are no secrets by that test.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickforge.llm.texts import bound_batches, once_per_worker

#: Kinds of spans in the order used for spans that start together.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings the token test looks at: long, with letters and digits.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Harmless forms: MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests, UUIDs, numbers,
#: the alphabet, and short words or numbers joined by hyphens, underscores or slashes.
KNOWN = re.compile(r"(?i:(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}"
                   r"|[0-9a-f]{128})|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})|[0-9_+/=-]+"
                   r"|(?i:abcdefghijklmnopqrstuvwxyz)"
                   r"|(?:[A-Za-z]{1,4}|[0-9]{1,4})(?:[-_/](?:[A-Za-z]{1,4}|[0-9]{1,4}))*")
#: How a text is split before subwords are looked up.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

Span = tuple[str, int, int]


def token_counter(ranks_path: str) -> Callable[[str], int]:
    """Counts tokens under the vocabulary of a ``.tiktoken`` rank file."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: len(encoding.encode_ordinary(text))


def find_secrets(text: str, count_tokens: Callable[[str], int],
                 max_chars_per_token: float = 2.0) -> list[Span]:
    """Spans (kind, start, end) in code points, by start.

    Within a kind, spans do not overlap.  A random string gets no span of its
    own if patterns have found all of it already.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    patterned = sorted((a, b) for _, a, b in spans)
    for m in CANDIDATE.finditer(text):
        if (not KNOWN.fullmatch(m[0])
                and len(m[0]) < max_chars_per_token * count_tokens(m[0])
                and not covered(m.start(), m.end(), patterned)):
            spans.append(("random", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def covered(start: int, end: int, spans: list[tuple[int, int]]) -> bool:
    """Whether ``spans``, in order, leave nothing of ``start`` to ``end`` free."""
    for a, b in spans:
        if a <= start < b:
            start = b
    return start >= end


def redact(text: str, spans: list[Span], mask: str = "[secret]") -> str:
    """``text`` with ``mask`` in place of each run of overlapping spans."""
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(documents: DataFrame, ranks_path: str, with_text: bool = True,
                 max_chars_per_token: float = 2.0) -> DataFrame:
    """Every row's secrets, and its text without them.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access``, ``n_hex`` and
    ``n_random``, ``base_spans`` (those of the patterns) and ``spans`` as
    ``kind:start:end`` joined by commas, and unless ``with_text`` is false the
    ``redacted`` text.  NULL and empty texts have no secrets; a NULL text
    stays NULL.  Repeated rows each get a row.
    """
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = once_per_worker(token_counter, ranks_path)
        for batch in batches:
            columns: list[list] = [[] for _ in names[1:]]
            for cell in batch.column(1):
                text = cell.as_py()
                spans = find_secrets(text or "", count_tokens, max_chars_per_token)
                row = [sum(s[0] == kind for s in spans) for kind in KINDS]
                row += [joined([s for s in spans if s[0] != "random"]), joined(spans)]
                for column, value in zip(columns, [*row, text and redact(text, spans)]):
                    column.append(value)
            yield pa.record_batch([batch.column(0), *[
                pa.array(c, pa.int64() if k < 4 else pa.string()) for k, c in enumerate(columns)]],
                names=names)

    names = ["doc_id", *[f"n_{kind}" for kind in KINDS], "base_spans", "spans", "redacted"]
    names = names if with_text else names[:-1]
    kinds = [documents.schema["doc_id"].dataType.simpleString(), *["long"] * 4, *["string"] * 3]
    return documents.select("doc_id", "text").mapInArrow(
        run, ", ".join(map(" ".join, zip(names, kinds))))


def redact_documents(documents: DataFrame, ranks_path: str) -> DataFrame:
    """``documents`` with secrets masked in ``text``; all columns and rows stay."""
    bound_batches(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_tokens = once_per_worker(token_counter, ranks_path)
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [x and redact(x, find_secrets(x, count_tokens))
                     for x in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return documents.mapInArrow(run, documents.schema)


