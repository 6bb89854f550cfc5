"""Rules that reject broken texts, among them divergence from the text's language.

Base rules look at one text: too few words, or too many words in repeated
passages.  The divergence rule compares two histograms of a text, its character
classes and its language's most common words, with the same histograms averaged
over all texts of that language.  Menus, markup remains, shouting and word salad
lie far from them.  The distance is the Jensen-Shannon distance: 0 for equal
histograms, 1 for histograms without a common class.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.llm.texts import bound_batches, words

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Common words of each language; words in none of them count as one further class.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was with be by on are this from".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas".split(),
    "es": "de la que el en y a los se del las un por con no una para su".split(),
}
#: Classes of the character histogram, one for each byte that starts a character.
CLASSES = ("space", "lower", "upper", "digit", "sentence", "symbol", "control", "other")


def _class_of_byte() -> np.ndarray:
    kind = np.full(256, CLASSES.index("other"), np.uint8)
    for name, chars in (("control", map(chr, range(32))), ("symbol", map(chr, range(33, 128))),
                        ("space", " \t\n\v\f\r"), ("lower", "abcdefghijklmnopqrstuvwxyz"),
                        ("upper", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("digit", "0123456789"),
                        ("sentence", ".,;:'\"()-?")):
        kind[[ord(c) for c in chars]] = CLASSES.index(name)
    kind[0x80:0xC0] = len(CLASSES)  # later bytes of a character
    return kind


BYTE_CLASS = _class_of_byte()


def class_counts(data: bytes) -> np.ndarray:
    """Characters of UTF-8 ``data`` in each of ``CLASSES``."""
    kinds = BYTE_CLASS[np.frombuffer(data, np.uint8)]
    return np.bincount(kinds, minlength=len(CLASSES) + 1)[:len(CLASSES)]


def repeated_words(found: Sequence[bytes], window: int = 5) -> int:
    """Words that lie in a ``window``-word passage found twice or more in the text."""
    n = len(found) - window + 1
    if n < 2:
        return 0
    index: dict[bytes, int] = {}
    ids = np.fromiter((index.setdefault(w, len(index)) for w in found), np.int64, len(found))
    keys, size = ids[:n], len(index)
    for k in range(1, window):
        if size > (1 << 62) // len(index):
            keys, size = np.unique(keys, return_inverse=True)[1].astype(np.int64), n
        keys, size = keys * len(index) + ids[k:n + k], size * len(index)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    steps = np.zeros(len(found) + 1, np.int64)
    starts = np.flatnonzero(again)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + window, -1)
    return int((np.cumsum(steps[:-1]) > 0).sum())


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x and words(x)]
    return len(lines) - len(set(lines))


def text_statistics(documents: DataFrame,
                    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """Word and line counts and both histograms of every row, without its text.

    ``common_counts`` is NULL where the language has no common words listed.
    """
    bound_batches(documents.sparkSession)
    listed = {lang: [w.encode() for w in own] for lang, own in common_words.items()}

    def measure(text: str, lang: str | None) -> tuple:
        data = text.encode("utf-8", "replace")
        found, common = data.split(), listed.get(lang)
        if common:
            common = _count(found, common)
            common.append(len(found) - sum(common))
        letters = class_counts(data)
        return (len(found), len(b"".join(found).decode("utf-8", "replace")),
                sum(map(text.count, SYMBOLS)), duplicate_lines(text), repeated_words(found),
                letters, common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [measure(text.as_py() or "", lang)
                    for text, lang in zip(batch.column(2), batch.column(1).to_pylist())]
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.record_batch(
                [batch.column(0), batch.column(1), *[pa.array(c, pa.int64()) for c in columns[:5]],
                 *[pa.array(c, pa.list_(pa.int64())) for c in columns[5:]]],
                names=names)

    names = ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines",
             "n_repeat_words", "class_counts", "common_counts"]
    kinds = [documents.schema["doc_id"].dataType.simpleString(), "string", *["long"] * 5,
             *["array<long>"] * 2]
    return documents.select("doc_id", F.col("lang").cast("string"), "text").mapInArrow(
        run, ", ".join(map(" ".join, zip(names, kinds))))


def _count(found: list[bytes], common: list[bytes]) -> list[int]:
    counts = dict.fromkeys(common, 0)
    for w in found:
        if w in counts:
            counts[w] += 1
    return list(counts.values())


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x)
    return F.when(total > 0, F.transform(counts, lambda x: x / total))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms given as arrays of shares; NULL if either is NULL."""
    def part(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    terms = F.zip_with(p, q, lambda x, y: (part(x, (x + y) / 2) + part(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)))


def language_references(statistics: DataFrame, bins: int, column: str) -> DataFrame:
    """Mean histogram of each language's texts: ``lang`` and an array named after ``column``.

    Texts weigh alike, so that a few long ones do not decide a language's reference.
    """
    share = _shares(F.col(column))
    means = statistics.select("lang", share.alias("s")).where("s is not null").groupBy("lang").agg(
        *[F.avg(F.col("s")[k]).alias(f"m{k}") for k in range(bins)])
    return means.select("lang", F.array(*[f"m{k}" for k in range(bins)]).alias(f"mean_{column}"))


def judge_documents(documents: DataFrame, min_words: int = 10, max_repeat_percent: int = 20,
                    min_class_words: int = 30, max_class_distance: float = 0.3,
                    min_common_words: int = 100, max_word_distance: float = 0.28,
                    common_words: Mapping[str, Sequence[str]] = COMMON_WORDS) -> DataFrame:
    """Statistics and verdict of every row: ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or with
    more than ``max_repeat_percent`` of them in repeated five-word passages.
    The divergence rule looks at the character classes of texts of
    ``min_class_words`` or more, and at the common words of texts of
    ``min_common_words`` or more, since histograms of short texts are noise.  NULL and empty texts have no words
    and fail.  A NULL language is a language of its own without common words.
    Repeated rows each get a row; further columns are ignored.
    """
    rows = text_statistics(documents, common_words).checkpoint()
    bins = max(map(len, common_words.values()), default=0) + 1
    if any(len(own) + 1 != bins for own in common_words.values()):
        raise ValueError("every language needs the same number of common words")
    references = language_references(rows, len(CLASSES), "class_counts").join(
        language_references(rows, bins, "common_counts"), "lang", "left").withColumnRenamed(
        "lang", "reference_lang")
    unknown = rows.where("lang is null").select("lang", "class_counts")
    references = references.where("reference_lang is not null").unionByName(
        language_references(unknown, len(CLASSES), "class_counts")
        .withColumnRenamed("lang", "reference_lang"), allowMissingColumns=True)
    judged = rows.join(references, F.col("lang").eqNullSafe(F.col("reference_lang")), "left")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    class_distance = jensen_shannon(_shares(F.col("class_counts")), F.col("mean_class_counts"))
    word_distance = jensen_shannon(_shares(F.col("common_counts")), F.col("mean_common_counts"))
    diverges = F.lit(False)
    for least, distance, most in ((min_class_words, "class_distance", max_class_distance),
                                  (min_common_words, "word_distance", max_word_distance)):
        diverges = diverges | (F.col("n_words") >= least) & (F.coalesce(distance, F.lit(0.0)) > most)
    return (judged.withColumns({"class_distance": class_distance, "word_distance": word_distance,
                                "base_failed": failed})
            .withColumn("kept", ~F.col("base_failed") & ~diverges)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"))
