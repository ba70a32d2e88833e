"""All stages of the corpus pipeline over made-up documents, each judged on what the one before kept."""

import numpy as np
import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: toxic ones (a made-up insult), copies, a line in common, nulls, blanks and repeated rows."""
    rng, path = np.random.default_rng(2), str(tmp_path_factory.mktemp("pipeline"))
    words = [f"{a}{b}" for a in "bdfglmnprst" for b in ("alo", "eni", "oru", "ilu", "una")]
    rows = []
    for i in range(240):
        text = "\n".join(" ".join(rng.choice(words, 12)) for _ in range(4))
        rows.append((i, text + " grobzling" * (i % 4 == 0) + "\nSubscribe to our letter for more news" * (i % 4 == 1),
                     "en", f"s{i % 3}"))
    rows += [(300 + i, rows[2][1], "en", "s0") for i in range(5)]
    rows += [(400, None, None, None), (401, "", "en", "s1"), (402, " \n", None, "s1"), rows[7], rows[7]]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_build_on_each_other(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        kept[name] = docs.toPandas()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: set(found["doc_id"]) for name, found in kept.items()}
    toxic = {i for i in range(240) if i % 4 == 0}
    assert len(ids["toxicity"] & toxic) <= 3 and len(ids["toxicity"] - toxic) >= 185
    lines = kept["line dedup"]["text"].str.count("Subscribe to our letter").sum()
    assert lines == 1 and ids["line dedup"] >= {i for i in range(240) if i % 4 in (1, 3)} & ids["toxicity"]
    assert len(ids["simhash near-dedup"] & {2, *range(300, 305)}) == 1
    assert kept["simhash near-dedup"]["doc_id"].is_unique
    assert ids["source mix"] <= ids["simhash near-dedup"] and ids["packing"] == ids["source mix"]
    lengths = kept["packing"].groupby("sequence_id")["length"].sum()
    assert lengths.max() <= 2048


def test_empty_tables_give_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
