"""Every stage of the corpus pipeline hands on columns that aren't its own as they were."""

import random

import corpus_pipeline
from statforge.session import new_work_dir

OTHERS = ["score", "_text", "hit_key", "kept_id", "kept_hash", "own_text_hash", "text_to_map", "toxic_spans", "hits", "copy"]


def sentence(seed, n=40):
    r = random.Random(seed)
    return " ".join(f"w{r.randrange(3000)}" for _ in range(n))


def test_stages_leave_other_columns_alone(spark):
    # Made-up documents: "grub" is the insult, two are copies, one holds a benchmark item.
    item = sentence("item", 12)
    texts = {k: sentence(k) + (" grub" * 5 if k % 5 == 0 else "") for k in range(400)}
    texts |= {401: texts[1], 402: f"{sentence(402)} {item} {sentence(403)}", 403: "write to a.b@example.com", 404: None, 405: ""}
    rows = [(k, t, *[f"{name} {k}" for name in OTHERS]) for k, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in OTHERS))
    folder = new_work_dir(spark, "t-corpus")
    spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, step in corpus_pipeline.STAGES:
        docs = step(spark, docs, folder)
        found = docs.collect()
        kept[name] = {r["doc_id"] for r in found}
        for r in found:
            assert [r[c] for c in OTHERS] == [f"{c} {r['doc_id']}" for c in OTHERS], name
    toxic = {k for k in range(400) if k % 5 == 0}
    assert kept["toxicity"] == texts.keys() - toxic
    assert kept["near duplicates"] == kept["toxicity"] - {401, 405}  # a null text and an empty one are copies
    assert kept["decontamination"] == kept["near duplicates"] - {402}
    assert kept["byte pairs"] == kept["personal data"] == kept["decontamination"]
    assert corpus_pipeline.run(spark, folder).count() == len(kept["byte pairs"])
