"""All stages of the corpus pipeline on a few documents that are made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_out_what_it_should(spark, tmp_path):
    rng = random.Random(4)
    words = ["river", "stone", "market", "winter", "garden", "letter", "window", "silver", "harbour", "evening", "mountain", "paper"]
    good = [" ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(60)) for _ in range(80)]
    poor = ["cheap pills casino winner " * 15 + str(i) for i in range(40)]
    item = "the committee agreed that every delegate should submit a written summary before noon"
    special = {500: good[0], 501: f"{good[1]} {item} {good[2]}", 502: f"{good[3]} write to zed@example.org {good[4]}", 503: None, 504: ""}
    texts = dict(enumerate(good + poor)) | special
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    tables = {
        "documents": ([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], schema),
        "labels": ([(i, int(i < 80), int(i >= 80)) for i in range(120)], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, item), (2, None)], "item_id long, text string"),
    }
    for name, (rows, columns) in tables.items():
        spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, str(tmp_path)).toArrow())
        kept[name] = {r["doc_id"]: r for r in docs.collect()}
    assert not kept["quality classifier"].keys() & set(range(80, 120)) and kept["quality classifier"].keys() >= set(range(80))
    assert 500 not in kept["near duplicates"] and 0 in kept["near duplicates"]
    assert 501 not in kept["benchmark decontamination"] and kept["benchmark decontamination"].keys() >= set(range(80))
    assert "[EMAIL]" in kept["personal data"][502]["text"] and kept["personal data"][5]["text"] == good[5]
    assert kept["token ids"].keys() == kept["personal data"].keys() and len(kept["token ids"][5]["ids"]) > 60
