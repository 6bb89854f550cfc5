"""The pipeline's stages on a small table with odd rows, and as a whole."""

import os

import corpus_pipeline
from tokenizers import Tokenizer

from tickforge.llm import packing
from tickforge.llm.queries import vocabulary


def test_stages_keep_columns_and_act(spark):
    # The credential is made up for the test.
    words = "stone river the of and green house walks over a hill near seven blue boats in rain".split()
    clean = " ".join(words[k * 7 % 17] + str(k * k % 13) for k in range(60))
    rows = [(1, clean, "en", "a", len(clean)), (2, clean, "en", "a", len(clean)),
            (3, f"{clean[::-1]} password=made-up-secret-1", "en", "b", 0), (4, None, None, None, None),
            (5, "too short", "en", "a", 9), (1, clean, "en", "a", len(clean))]
    # Further columns may have the names of columns that the stages use.
    further = ("id", "copies", "copy", "m", "kept", "text_", "component_id")
    docs = spark.createDataFrame(
        [(*r, *[7] * len(further)) for r in rows],
        "doc_id long, text string, lang string, source string, n_chars long, "
        + ", ".join(f"{c} int" for c in further))
    seen = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").checkpoint()
        seen.append((name, sorted(r.doc_id for r in docs.collect())))
        if name != "packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", *further]
            assert docs.select(*further).distinct().collect() == [(7,) * len(further)]
        if name == "secret scans":
            third = docs.where("doc_id = 3").first()
            assert "made-up" not in third.text and third.n_chars == len(third.text)
        if name == "source mixing":
            texts = [r.text for r in docs.collect()]
    assert [ids for _, ids in seen[:3]] == [[1, 1, 2, 3], [1, 3], [1, 3]]
    assert docs.where("offset = 0").count() == docs.select("sequence_id").distinct().count()
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json", None))
    expected = [tokenizer.encode(x, add_special_tokens=False).ids + [1] for x in texts]
    assert sorted(r.ids for r in docs.collect()) == sorted(expected)
    sequences = [r.tokens for r in packing.join_sequences(docs).collect()]
    assert sum(map(len, sequences)) == sum(map(len, expected)) and max(map(len, sequences)) <= 4096


def test_whole_run(spark):
    packed = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert packed.where("length not between 1 and 4096").count() == 0 and packed.count() > 100
