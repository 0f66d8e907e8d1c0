"""All stages of the corpus pipeline over made-up documents with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from natalis.llm import jaccard_join
from natalis.llm.storage import stored, with_row_key


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents with null and repeated ids, copies, toxic ones, benchmark passages and clashing column names."""
    rng = random.Random(5)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 9))) for _ in range(400)]
    item = " ".join(rng.choice(words) for _ in range(30))
    rows = []
    for i in range(400):
        text = [rng.choice(words) for _ in range(rng.randint(60, 120))]
        if i % 8 == 1:
            text[10:10] = ["zzvile", "zzfoul"]
        rows.append((i, " ".join(text), "en", "s", 0, "keep", 1.5))
    rows[2] = (2, rows[2][1] + " " + item, *rows[2][2:])
    copies = [(None, rows[4][1], *rows[4][2:]), rows[6], rows[6], (500, rows[8][1] + " more", *rows[8][2:])]
    alone = [(None, " ".join(rng.choice(words) for _ in range(80)), None, None, None, "keep", None), (501, None, "en", "s", 0, None, None),
             (502, "", "en", "s", 0, None, None)]
    docs = spark.createDataFrame([*rows, *copies, *alone],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, _row string, row_key double")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 8 == 1)) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("q1", item), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_keeps_clean_rows_and_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, corpus))
        assert kept.schema.names == docs.schema.names
        after[name], docs = [r.asDict() for r in kept.collect()], kept
    ids = {name: sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) for name, rows in after.items()}
    assert set(range(400)) - set(ids["toxicity"]) == {i for i in range(400) if i % 8 == 1}
    # Texts without a letter have no language.
    assert set(ids["toxicity"]) - set(ids["language"]) == {501, 502}
    assert len(after["language"]) == 350 + 5
    assert len(after["near duplicates"]) == 350 + 1 and ids["near duplicates"] == ids["toxicity"][:0] + sorted(set(ids["language"]) - {500})
    assert all(r["_row"] == "keep" for r in after["near duplicates"])
    texts = {r["doc_id"]: r["text"] for r in after["benchmark passages"]}
    before = {r["doc_id"]: r["text"] for r in after["near duplicates"]}
    assert [i for i in before if texts[i] != before[i]] == [2] and len(before[2]) > len(texts[2])


def test_run_gives_token_ids_of_all_that_is_kept(spark, corpus):
    tokens = corpus_pipeline.run(spark, corpus)
    assert tokens.count() == 351 and tokens.where(F.size("token_ids") != F.col("n_tokens")).count() == 0


def test_row_keys_stay_the_same(spark, corpus):
    for docs in (spark.read.parquet(f"{corpus}/documents.parquet"), spark.range(9).withColumnRenamed("id", "row_key")):
        rows, key = with_row_key(docs)
        assert key not in docs.columns
        keys = {r[0] for r in rows.select(key).collect()}
        assert len(keys) == docs.count() and keys == {r[0] for r in rows.select(key, *docs.columns).collect()}


def test_large_sets_sign_few_parts():
    assert jaccard_join.enough_parts(450, 100) < 50 < jaccard_join.enough_parts(100, 100) < 150
