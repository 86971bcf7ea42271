"""The whole corpus pipeline on a small made-up folder with odd rows."""

import random

import corpus_pipeline


def test_each_stage_takes_effect_and_clean_documents_stay(spark, scratch_dir):
    # Made-up words; "grulk" and "vorp" stand for abuse.  The person and the address are made up, too.
    rng = random.Random(3)
    words = [f"word{i}" for i in range(4000)]
    text = lambda n, *more: " ".join([*rng.sample(words, n), *more])
    clean = {i: text(60) for i in range(60)}
    toxic = {100 + i: text(10, "grulk", "vorp", "grulk") for i in range(60)}
    item = text(30)
    odd = {200: clean[0] + " end", 201: f"{text(20)} {item}", 202: f"{text(60)} write to ann.lee@example.org", 203: "", 204: None}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in (clean | toxic | odd).items()]
    rows += [(None, "no id", None, None, None), rows[5]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i >= 100)) for i in [*clean, *toxic] if i % 10]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {r.doc_id: r for r in got}
    assert set(kept) == {*clean, 202, 203, 204, None}
    assert sum(r.doc_id == 5 for r in got) == 2
    assert all(kept[i].text == t and len(kept[i]["ids"]) == 4 * kept[i].n_tokens > 0 for i, t in clean.items())
    assert "example.org" not in kept[202].text and kept[202].text.startswith(odd[202][:200])
    assert kept[203].n_tokens == kept[204].n_tokens == 0
