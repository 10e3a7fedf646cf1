"""Every stage of the corpus pipeline on small documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """600 texts of invented words, every fourth rude; then copies, repeated rows, a null and an empty text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(900)]
    rows, labels = [], []
    for k in range(600):
        text = rng.choices(words, k=rng.randint(40, 120))
        if k % 4 == 0:
            text[5::9] = [rng.choice(("zorgle", "quixxan", "wuzzlery")) for _ in text[5::9]]
        rows.append((k, " ".join(text), "en", f"s{k % 3}", k))
        labels.append((k, k % 4 == 0))
    long = " ".join(rng.choices(words, k=3000))
    rows += [(700, rows[1][1].replace(" ", "\n"), "en", None, 0), rows[2], rows[2], (701, None, None, None, None), (702, "", "en", "s1", 1),
             (703, long, "en", "s1", 1), (704, long.replace(words[0], words[1]), "en", "s1", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(t), 1) for k, t in labels], "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    return docs, folder


def ids(docs):
    return sorted(r.doc_id for r in docs.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    docs, folder = corpus
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    left = [k for k in ids(kept) if k < 600]
    assert sum(k % 4 == 0 for k in left) <= 8 and sum(k % 4 != 0 for k in set(left)) >= 440


def test_one_row_of_each_group_of_copies_stays(spark, corpus):
    docs, folder = corpus
    kept = pipeline.drop_exact_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == [*range(600), 701, 703, 704]
    near = pipeline.drop_near_copies(spark, docs, folder)
    assert near.columns == docs.columns
    assert ids(near) == [*range(600), 701, 703]


def test_mix_and_packing_lose_no_token(spark, corpus):
    docs, folder = corpus
    mixed = pipeline.mix(spark, docs, folder)
    assert mixed.columns == docs.columns and mixed.count() > 0
    packed = pipeline.pack(spark, docs, folder).toPandas()
    assert set(packed["doc_id"]) == set(ids(docs))
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 2048


def test_stages_take_an_empty_table(spark, corpus):
    docs, folder = corpus
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
