"""The stages of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.plain_mix import plain_targets


def test_each_stage_keeps_its_promise(spark, root):
    folder = os.path.join(root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before, found = docs, stage(spark, docs, folder)
        docs = spark.createDataFrame(found.toPandas(), found.schema) if number < 4 else found
        assert docs.count() > 0, name
        if number < 4:
            assert docs.columns == columns, name
        if number < 3:
            assert docs.join(before, "doc_id", "left_anti").where("doc_id is not null").count() == 0, name
    lengths = [r[1] for r in docs.groupBy("sequence_id").agg({"length": "sum"}).collect()]
    assert sum(length != 4096 for length in lengths) <= 1 and max(lengths) <= 4096
    assert {"ids", "sequence_id", "offset"} <= set(docs.columns)


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    """Texts made up for this test: copies under several ids, and different texts that share an id or have none."""
    copied = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(5, copied), (3, copied), (3, copied), (None, copied), (None, "a text without any id at all"), (7, "the first text under a shared id"),
         (7, "some second words below that same number"), (8, None), (9, "")], "doc_id long, text string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(3, copied), (None, "a text without any id at all"), (7, "the first text under a shared id"),
         (7, "some second words below that same number"), (8, None), (9, "")], key=str)


def test_the_mix_takes_documents_whole_whatever_their_ids(spark):
    """Texts made up for this test: no document of source b has an id, all of source c share one."""
    rows = [({"a": n, "b": None, "c": 7}[source], f"{source}  text\tnumber {n} " + "word " * (n % 5), source) for source in "abc" for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(r["text"] for r in corpus_pipeline.mixed_sources(spark, docs, "").collect())
    assert set(taken) <= {text for _, text, _ in rows}
    size = {source: sum(len(text.split()) for _, text, s in rows if s == source) for source in "abc"}
    for source, target in plain_targets(size, {"a": 5, "b": 2, "c": 1}, 1.5, 2).items():
        assert abs(sum(len(text.split()) * times for text, times in taken.items() if text[0] == source) - target) <= 5


def test_the_network_decides_which_languages_stay(spark, root):
    """Noise and foreign texts made up for this test go, labelled documents stay; without any label all texts with letters stay."""
    random = np.random.default_rng(12)
    noise = ["".join(random.choice(list("abcdefghijklmnopqrstuvwxyz    "), 600)) for _ in range(20)]
    foreign = ["Это обычный текст о погоде и природе, который никто не размечал. " * 5, "To jest zwykły tekst o pogodzie i przyrodzie, którego nikt nie oznaczył. " * 5]
    docs = spark.read.parquet(os.path.join(root, "sf0.01", "documents.parquet"))
    odd = spark.createDataFrame([(-i, text, None, None, None) for i, text in enumerate([*noise, *foreign, "12 + 3", None], 1)], docs.schema)
    kept = [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs.union(odd), "").select("doc_id").collect()]
    assert sum(i < 0 for i in kept) <= 1 and sum(i >= 0 for i in kept) >= 0.99 * docs.count()
    assert corpus_pipeline.known_language(spark, odd, "").count() == len(noise) + len(foreign)
