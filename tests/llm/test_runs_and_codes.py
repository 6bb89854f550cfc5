"""Periodic runs, vector codes and subword round trips against slow, plain versions."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tickforge.llm import periodic_runs, piece_codes, queries, vector_codes

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def slow_runs(words, least_words=6, least_repeats=4):
    found = []
    for q in range(1, len(words) // least_repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            run = words[i:j + q]
            if len(run) >= max(least_words, least_repeats * q) and not any(
                    run[d:] == run[:-d] for d in range(1, q)):
                found.append((i, len(run), q))
            i = max(j, i + 1)
    return sorted(found, key=lambda x: (x[0], x[2]))


def repetitive_texts():
    rng = random.Random(7)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a\n" * 5000, "x" * 40000,
             "one two " * 4 + "one", " ".join(map(str, range(300))) * 4]
    for _ in range(150):
        words = []
        while len(words) < rng.choice((5, 60, 200)):
            part = [rng.choice("ab漢éc") for _ in range(rng.choice((1, 2, 3, 5, 6, 7, 19, 20)))]
            words += (part * rng.randint(1, 7))[:rng.randint(1, 120)]
        texts.append(rng.choice((" ", "\n", " \x0b")).join(words))
    return texts + texts[:12]


def test_runs_of_every_text(spark):
    texts = repetitive_texts()
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, runs string").repartition(3)
    full = {r.doc_id: r for r in periodic_runs.collapse_runs(rows).collect()}
    short = {r.doc_id: r for r in queries.collapse_periodic_runs(rows).collect()}
    assert len(full) == len(short) == len(texts)
    for k, text in enumerate(texts):
        words = (text or "").split()
        runs = slow_runs(words)
        dropped = {i for a, n, q in runs for i in range(a + q, a + n)}
        rest = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(x) for x in full[k].runs] == runs
        assert full[k].collapsed == rest
        most = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None,) * 3)
        assert tuple(short[k]) == (
            k, len(runs), *most, runs and 1000 * most[1] // most[2] or None,
            sha("".join(f"{a},{n},{q}\n" for a, n, q in runs)), sha(rest))


def test_other_limits_for_runs(spark):
    rows = spark.createDataFrame([(1, "a b a b a b c")], "doc_id long, text string")
    assert periodic_runs.collapse_runs(rows, 1, 3).first().collapsed == "a b c"
    assert periodic_runs.collapse_runs(rows, 7, 3).first().runs == []
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(rows, 6, 2)


def slow_codes(rows, parts, entries, rounds):
    """Plain k-means in Python integers over (id, vector) rows in order of id."""
    vectors = [[int(np.floor(256.0 * x)) for x in v] for _, v in rows]
    width = len(vectors[0]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            members = {}
            for v in cut:
                members.setdefault(nearest(p, v[p])[1], []).append(v[p])
            for k, own in members.items():
                books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(p, v[p]) for p in range(parts)] for v in cut]
    return ([bytes(k for _, k in f) for f in found], [sum(d for d, _ in f) for f in found], books)


def test_vector_codes(spark):
    rng = random.Random(8)
    near = [rng.gauss(0, 1) for _ in range(8)]
    vectors = [[rng.choice((rng.gauss(0, 1), 0.0, 0.25, -0.001)) for _ in range(8)]
               for _ in range(90)]
    vectors += [[x + rng.gauss(0, 0.01) for x in near] for _ in range(60)] + vectors[:9]
    rows = [(k, v, k % 3 or None, "x") for k, v in enumerate(vectors)]
    odd = [(-5, None, 1, "x"), (-4, [0.5] * 7 + [None], 1, "x"), (-3, [float("nan")] * 8, None, "x"),
           (-2, [float("inf")] + [0.0] * 7, 2, "x")]
    table = spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<float>, label int, v string").repartition(4)
    kept = [(k, np.array(v, np.float32).astype(float)) for k, v, *_ in rows]
    for parts, entries, rounds in ((4, 16, 2), (2, 5, 3), (8, 200, 1), (1, 1, 0)):
        got, books = vector_codes.compress_vectors(table, parts, entries, rounds)
        codes, errors, slow = slow_codes(kept, parts, entries, rounds)
        assert books.tolist() == slow
        assert [(r.vec_id, bytes(r.code), r.error) for r in got.orderBy("vec_id").collect()] == [
            (k, c, e) for (k, _), c, e in zip(kept, codes, errors)]


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows, books = vector_codes.compress_vectors(spark.createDataFrame([(1, None, 1)], schema))
    assert rows.collect() == [] and books.size == 0
    uneven = spark.createDataFrame([(1, [1.0] * 16, 1), (2, [1.0] * 32, 1)], schema)
    with pytest.raises(Exception, match="vectors need 16 components"):
        vector_codes.compress_vectors(uneven)
    with pytest.raises(ValueError, match="cannot be cut into 5"):
        vector_codes.compress_vectors(uneven, parts=5)


def test_embedding_codes_report_errors_per_label(spark, tmp_path):
    rng = random.Random(9)
    rows = [(k, [rng.random() for _ in range(16)], rng.choice((None, 1, 2))) for k in range(200)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    got = queries.compress_embeddings(spark, str(tmp_path)).collect()
    assert len(got) == 200 and len({r.codebooks_sha256 for r in got}) == 1
    label, lost = {k: x for k, _, x in rows}, {}
    for r in got:
        lost[label[r.vec_id]] = lost.get(label[r.vec_id], 0) + r.error
    assert all(r.label_error == lost[label[r.vec_id]] and len(r.code) == 32 for r in got)


def marked_texts():
    rng = random.Random(10)
    return [None, "", " ", "  ", "a ", " a", "▁", "a▁ ▁b", "a\x00b\r\n c\t", "<s> </s> <0x41> <unk>",
            "😀 é漢字 x", "x" * 50000, "ab  " * 9000] + [
        "".join(rng.choices("abcté漢😀 \n▁.1", k=rng.randint(1, 300))) for _ in range(200)]


def test_subword_round_trip(spark):
    texts = marked_texts()
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)],
                                 "doc_id long, text string, ids string").repartition(3)
    encoded = piece_codes.encode_texts(rows, MODEL)
    got = {r.doc_id: r for r in piece_codes.decode_ids(encoded, MODEL).collect()}
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        ids = model.encode(text or "")
        assert (got[k].ids, got[k].text) == (ids, model.decode(ids))
        assert got[k].text == (text or "").replace("▁", " ")


def test_decoding_ids_that_no_text_has(spark):
    lists = [None, [], [0], [1, 300, 2], [200], [228, 184, 300], [259, 259]]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    got = {r.doc_id: r.text for r in piece_codes.decode_ids(rows, MODEL).collect()}
    assert got == {k: None if x is None else model.decode(x) for k, x in enumerate(lists)}


def test_word_table_starts_anew_when_full(monkeypatch):
    monkeypatch.setattr(piece_codes, "TABLE_CHARS", 50)
    table = piece_codes.WordTable(MODEL)
    for k in range(30):
        text = f"word{k} and {k * k} more"
        ids, ends = table.encode([text, None, text])
        assert ids[:ends[1]].tolist() == ids[ends[2]:].tolist() == table.model.encode(text)
        assert table.chars < 100
