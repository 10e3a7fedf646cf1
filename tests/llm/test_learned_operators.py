"""Operators that learn, judged on rows they have not seen; all rows are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quakeset.llm import embeddings, quality, secrets, toxicity
from quakeset.llm.samples import held_out


def made_up_documents(seed=3, n=900):
    """Documents of invented words; every fourth is rude, every fifth shouts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(800)]
    rude = [start + end for start in ("zorgle", "quixxa", "wuzzle") for end in ("", "n", "ry")]
    for k in range(n):
        text = rng.choices(words, k=rng.randint(20, 200))
        if k % 4 == 0:
            for _ in range(1 + len(text) // 25):
                text[rng.randrange(len(text))] = rng.choice(rude)
        text = " ".join(text)
        yield k, text.upper() + "!!" if k % 5 == 0 else text, int(k % 4 == 0), int(k % 5 != 0), f"site{k % 5}" if k % 2 else None


@pytest.fixture(scope="module")
def tables(spark):
    rows = list(made_up_documents())
    docs = spark.createDataFrame([(k, t, s) for k, t, _, _, s in rows] + [(5000, None, None), (5001, "", "site1")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(k, a, b) for k, _, a, b, _ in rows] + [(5000, None, None)],
                                   "doc_id long, toxic int, quality int")
    return docs, labels


def test_toxicity_on_held_out_documents(tables):
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels)
    scored = docs.withColumn("score", toxicity.toxicity_score(model, F.col("text")))
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    judged = scored.join(labels, "doc_id").where(held_out(F.col("doc_id"))).dropna(subset=["toxic"]).toPandas()
    assert ((judged["score"] >= 0.5) == judged["toxic"]).mean() > 0.9


def test_toxic_words_count_wherever_they_stand():
    """The texts are random signs and invented words."""
    rows = list(made_up_documents())
    model = toxicity.ToxicityModel([r[1] for r in rows], [r[2] for r in rows])
    calm = rows[1][1].split()[:40]
    rude = ("zorgle", "quixxan", "wuzzle", "zorglery", "quixxa")
    hidden = [calm + [form.format(word) for word in rude] for form in ("({})", "mno-{}", "abc/def_{}", "bcdefghijklm{}")]
    assert model.score([" ".join(calm)])[0] < 0.5 < min(model.score([" ".join(words) for words in hidden]))

    rng = random.Random(5)
    unbroken = ["".join(chr(0x4E00 + rng.randrange(400)) for _ in range(rng.randint(60, 200))) for _ in range(600)]
    rude = "龘靐 齉爩 麤灪 籱驫 鱻龗".split()
    texts = [text[:40] + "".join(sign + word for sign, word in zip(text, rng.sample(rude, 4))) + text[40:] if k % 4 == 0
             else text for k, text in enumerate(unbroken)]
    labels = [int(k % 4 == 0) for k in range(600)]
    scores = toxicity.ToxicityModel(texts[:450], labels[:450]).score(texts[450:])
    assert ((scores >= 0.5) == np.array(labels[450:])).mean() > 0.95


def test_quality_on_held_out_documents_and_sparse_sites(tables):
    docs, labels = tables
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model, F.col("source"), F.lit(None).cast("string"))
    rows = scored.join(labels, "doc_id", "left").toPandas()
    assert len(rows) == docs.count() and rows["score"].between(0, 1).all()
    judged = rows[rows["quality"].notna()]
    assert (judged["kept"] == judged["quality"]).mean() > 0.95


def test_url_sites(spark):
    host, path = quality.site_of(F.col("url"))
    urls = spark.createDataFrame([("https://www.Example.com/en/25?x=1",), ("http://a.org",), (None,)], "url string")
    assert [tuple(r) for r in urls.select(host, path).collect()] == [("example.com", "en"), ("a.org", ""), (None, None)]


def made_up_keys(n, seed=4):
    """Invented credentials of one format."""
    rng = random.Random(seed)
    return ["tk_" + "".join(rng.choices("0123456789ABCDEF", k=24)) for _ in range(n)]


def test_formats_learned_from_assignments_are_found_elsewhere(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("etaoinshr", k=rng.randint(16, 22))) for _ in range(200)]
    keys = made_up_keys(120)
    texts = [f"{rng.choice(words)} token = \"{key}\" {rng.choice(words)}" for key in keys[:100]]
    texts += [f"see {key} here {rng.choice(words)}" for key in keys[100:]] + [" ".join(words), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in secrets.scan_secrets(docs, secrets.learn_formats(docs)).collect()}
    assert all([s.kind for s in found[k]] == ["assign"] for k in range(100))
    for k in range(100, 120):
        assert [(s.kind, texts[k][s.start:s.end]) for s in found[k]] == [("format", keys[k])]
    assert not found[120] and not found[121] and not found[122]


def test_learned_formats_are_found_in_any_context():
    """Keys and words are invented; the keys are none of those learned from."""
    rng = random.Random(8)
    words = ["".join(rng.choices(("en", "ta", "ris", "ho", "lu", "me"), k=rng.randint(4, 7))) for _ in range(900)]
    words += [w.upper() for w in words[:300]] + [str(rng.randrange(10**9, 10**12)) for _ in range(300)]
    formats = secrets.SecretFormats(made_up_keys(300), words[::2])
    access, code = "AKIA" + "Z9" * 6, "0a" * 16
    for context in ("see {} here", "see {}.", "({})", "auth={}", "pwd={}", "x/{}", "u.org/a/{}/b", access + ".{}", "{}/" + code,
                    "token=abcdefgh {}", "語{}語"):
        for key in made_up_keys(50, seed=9):
            text = context.format(key)
            assert [text[a:b] for kind, a, b in secrets.find_secrets(text, formats) if kind == "format"] == [key], text
    assert not secrets.find_secrets(" ".join(words) + "/".join(words), formats)

    rng = random.Random(9)
    short = ["".join(rng.choices("0123456789", k=4)) + "".join(rng.choices("XYZWQK", k=4)) for _ in range(200)]
    formats = secrets.SecretFormats(short[:150], words[::2])
    assert sum(bool(secrets.find_secrets(f"pwd={key};", formats)) for key in short[150:]) >= 45


def test_fixed_patterns_and_their_order():
    """All credentials here are invented."""
    key, code = "AKIA" + "Z9" * 6, "0123456789abcdef" * 2
    text = f"é PassWord: 'abcdefgh' secret=short {key} api-key={code}"
    assert [(k, text[a:b]) for k, a, b in secrets.find_secrets(text)] == [
        ("assign", "PassWord: 'abcdefgh"), ("access", key), ("hex", code)]
    both = secrets.find_secrets(f"token={code}")
    assert both == [("assign", 0, 38), ("hex", 6, 38)]


def test_automaton_merges_states_and_tells_formats_apart():
    automaton = secrets.FormatAutomaton(made_up_keys(200))
    assert automaton.states < 12
    assert automaton.likelihood(made_up_keys(1, seed=9)[0]) > automaton.likelihood("a quite ordinary string") + 1


@pytest.mark.parametrize("block", [4096, 40])
def test_vector_groups_match_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "PER_CELL", 60)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(0)
    base = rng.normal(size=(300, 16))
    near = base[:120] + rng.normal(size=(120, 16)) * 0.06
    hub = base[0] + rng.normal(size=(60, 16)) * 0.08
    vectors = np.concatenate([base, near, hub, base[:20], base[:1].repeat(30, 0) * 3]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(9001, None), (9002, []), (9003, [0.0] * 16), (9004, [float("nan")] * 16), (9005, [None] + [1.0] * 15),
             (9006, [1.0, 2.0]), (9007, [1.0, 2.1]), (9008, [float("inf")] * 16)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = found.toPandas().set_index("vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    reach = linked.copy()
    for _ in range(8):
        reach = reach @ reach
    assert list(found["n_links"][:len(vectors)].sort_index()) == list(linked.sum(1) - 1)
    assert list(found["component_id"].sort_index()[:len(vectors)]) == list(reach.argmax(1))
    odd = found.loc[[9001, 9002, 9003, 9004, 9005, 9008]]
    assert (odd["n_links"] == 0).all() and odd["kept"].all()
    assert found.loc[9007, "component_id"] == 9006
    named = spark.createDataFrame([(f"v{k:04d}", v) for k, v in rows], "vec_id string, embedding array<float>")
    names = {r.vec_id: r.component_id for r in embeddings.near_duplicate_vectors(named).collect()}
    assert names == {f"v{k:04d}": f"v{c:04d}" for k, c in found["component_id"].items()}


def test_no_vector_link_is_missed_across_cells_in_few_dimensions(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "PER_CELL", 40)
    vectors = np.random.default_rng(1).normal(size=(1500, 6))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = embeddings.near_duplicate_vectors(rows).toPandas().set_index("vec_id").sort_index()
    assert list(found["n_links"]) == list((unit @ unit.T >= 0.95).sum(1) - 1)


def made_up_text(rng, fit):
    """Random text of pieces that nearly are or hold credentials."""
    pieces = ["password", "PASSWD", "api_key", "apikey", "token", "secret", '"', "'", " ", ":", "=", " = ", "\n", ".", "/", "é", "ſ", "AKIA",
              "AKIA" + "Z9" * 6, "0a" * 16, "f" * 31, "hunter2x", "short", *made_up_keys(3)]
    return "".join(rng.choices(pieces, k=fit))


def test_fixed_patterns_match_plain_search_in_the_whole_text():
    """Each pattern searched for on its own, as its definition says."""
    rng = random.Random(12)
    assign = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(3000):
        text = made_up_text(rng, 12)
        wanted = {("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 8}
        wanted |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16}
        wanted |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32}
        assert set(secrets.find_secrets(text)) == wanted
