"""The whole pipeline on a small corpus with one case for every stage."""

from __future__ import annotations

import random

import corpus_pipeline
from feedsync.llm.tables import stored
from tests.llm.corpus import frame, prose
from tests.llm.test_toxicity import made_up


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(21)
    rows, toxic = made_up(400)
    leak, text = prose(rng, 30), prose(rng, 200).replace("\n", " ")
    boiler = "\n".join(f"boilerplate {k}" for k in range(5))
    extra = [
        (1000, text), (1001, text + " with an end"),
        (1002, prose(rng, 50).replace("\n", " ") + " " + leak.replace("\n", " ")),
        (1003, "start\n" + boiler), (1004, "another start\n" + boiler), (1005, None), (1005, None),
        (1000, text), (None, prose(rng, 50)),
    ]
    folder = str(tmp_path)
    frame(spark, rows + extra).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "test")
        assert docs.columns == columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {k for k, v in toxic.items() if not v}
    assert len(clean - left["toxicity"].keys()) <= 3
    assert len(left["toxicity"].keys() & {k for k, v in toxic.items() if v}) <= 3
    assert left["line dedup"][1003].text == "start\n" + boiler
    assert (left["line dedup"][1004].text, left["line dedup"][1004].n_chars) == ("another start", 13)
    assert {1000, 1001} <= left["line dedup"].keys()
    assert {1000, 1001} & left["near duplicates"].keys() == {1000}
    assert left["near duplicates"].keys() - left["decontamination"].keys() == {1002}

    assert None not in left["toxicity"]

    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "token_ids"]
    assert sorted(r.doc_id for r in found.collect()) == sorted(left["decontamination"])
