"""Text operators against brute-force versions on small rows made up for the tests."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from quakeset.llm import exact_dedup, lines, mixing, packing, quality, secrets, sharding, simhash, toxicity
from quakeset.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, kept string, size string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty texts, copies, repeated rows, a long text and clashing column names."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts += [None, "", " \t\n", texts[0], texts[1].replace(" ", "\n"), texts[2] + " end", "é" * 50, " ".join(words * 60)]
    rows = [(k, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", "x", "y", "z")
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[3], rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("digest", [exact_dedup.content_hash, lambda text: F.hex(F.length(text) % 3)])
def test_exact_duplicates_match_comparison_of_all_texts(docs, digest):
    """The second digest collides all the time, so only the comparison of bytes can part the texts."""
    rows = docs.select("doc_id", "text").collect()
    found = exact_dedup.exact_duplicates(docs, digest=digest).collect()
    assert len(found) == len(rows)
    text = {r.doc_id: r.text for r in rows}
    for r in found:
        same = [x for x in rows if bare(x.text) == bare(text[r.doc_id])]
        keep = min(same, key=lambda x: (-len(x.text or ""), x.doc_id)).doc_id
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(same), keep == r.doc_id)


def test_simhash_groups_match_comparison_of_all_pairs(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, max_bits=12).collect()}
    prints = {k: r.fingerprint & (1 << 64) - 1 for k, r in found.items()}
    assert all(simhash.fingerprint((r.text or "").encode()) == found[r.doc_id].fingerprint for r in docs.collect())
    for start in prints:
        reached, front = {start}, [start]
        while front:
            at = front.pop()
            new = [k for k in prints if k not in reached and (prints[k] ^ prints[at]).bit_count() <= 12]
            reached.update(new)
            front += new
        assert found[start].component_id == min(reached)


def test_simhash_takes_ids_that_are_text(docs):
    named = docs.withColumn("doc_id", F.format_string("d%03d", "doc_id"))
    found, wanted = ({r.doc_id: r.component_id for r in simhash.near_duplicates(rows, max_bits=12).collect()} for rows in (named, docs))
    assert found == {f"d{k:03d}": f"d{v:03d}" for k, v in wanted.items()}


def test_shards_are_written_in_few_files(spark, docs, tmp_path):
    sharding.write_shards(sharding.place_on_shards(docs.repartition(7), ["a", "b"]), str(tmp_path / "out"), files=2)
    assert all(len(list((tmp_path / "out" / f"shard={s}").glob("*.parquet"))) <= 2 for s in "ab")
    assert spark.read.parquet(str(tmp_path / "out")).count() == docs.count()


def test_bk_tree_finds_all_within_the_radius():
    rng = random.Random(1)
    values = [rng.getrandbits(12) for _ in range(300)]
    tree = simhash.BKTree()
    for value in values:
        tree.add(value)
    for value in values[:40]:
        assert sorted(tree.within(value, 2)) == [k for k, v in enumerate(values) if (v ^ value).bit_count() <= 2]


def test_components_of_a_long_chain_and_of_a_hub(spark):
    chain = [(k, k + 1) for k in range(100, 140)] + [(1, k) for k in range(2, 60)] + [(7, 7), (2, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 1 for k in range(1, 60)}}


def test_packing_restores_every_document(docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    plain = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    marked = docs.limit(1).selectExpr("900L doc_id", "'x <|endoftext|> y<|endoftext|>' text", *docs.columns[2:])
    docs = docs.unionByName(marked)
    pieces = packing.tokenize(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), capacity=64, added={"<|endoftext|>": 50256})
    clash = pieces.selectExpr("*", "1 shard", "2 turn", "3 `offset`")
    most = packing.most_pieces(docs, 64)
    assert most >= pieces.count()
    packed = packing.pack(clash, most, capacity=64).toPandas()
    assert (packed["shard"] == 1).all() and (packed["turn"] == 2).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 64
    assert packed["sequence_id"].nunique() <= packed["length"].sum() / 64 * 1.05 + 1
    for row in docs.dropDuplicates(["doc_id"]).collect():
        own = packed[packed["doc_id"] == row.doc_id].drop_duplicates("piece").sort_values("piece")
        ids = plain.encode(row.text or "", add_special_tokens=False).ids + [0]
        assert b"".join(own["ids"]) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert list(own["length"][1:]) == [64] * (len(own) - 1)


@pytest.mark.parametrize("text", ["a  b", " a", "a ", "x\n y", "a \n b", "it's 12,5", "\n\n", "語 a\x85 b"])
def test_words_encode_like_the_whole_text(text):
    words = packing.word_cache(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert packing.encode_text(text, words) == words.encode(text)


def test_segment_tree_takes_the_tightest_bin():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 50) for _ in range(400)), reverse=True)
    bins, offsets = packing.best_fit_decreasing(lengths, 50)
    room: list[int] = []
    for length, found, offset in zip(lengths, bins, offsets):
        fits = [r for r in room if r >= length]
        if not fits:
            room.append(50)
        assert room[found] == (min(fits) if fits else 50) and offset == 50 - room[found]
        room[found] -= length


def test_mix_reaches_the_targets_and_repeats_itself(spark):
    rows = [(k, "a " * (1 + k * 37 % 211), "big" if k % 2 else "small" if k % 4 else None) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    first = mixed.select("doc.*", "size", "source_size", "target", "copies").toPandas()
    assert len(first) == 3000 and (first["size"] == first["text"].str.split().str.len()).all()
    total = first["size"].sum()
    for place, source in enumerate(["big", "small", None]):
        own = first[first["source"].isna() if source is None else first["source"] == source]
        wanted = {0: total / 6, 1: total / 3, 2: total / 2}[place]
        assert own["target"].iloc[0] == pytest.approx(wanted) and wanted < 3 * own["size"].sum()
        assert (own["size"] * own["copies"]).sum() == pytest.approx(wanted, rel=0.02)
    again = mixing.mix_sources(docs.repartition(5), mixing.word_count(F.col("text"))).select("doc.doc_id", "copies").toPandas()
    assert again.set_index("doc_id")["copies"].to_dict() == first.set_index("doc_id")["copies"].to_dict()
    assert mixing.emit_copies(mixed).count() == first["copies"].sum()


def test_targets_stop_at_the_most_repeats(spark):
    sizes = spark.createDataFrame([("a", 600, 1), ("b", 10, 1), ("c", 20, 1)], "source string, source_size long, documents long")
    found = {r.source: r.target for r in mixing.source_targets(sizes, (1, 2, 3), 3).collect()}
    assert found == pytest.approx({"a": 540, "b": 30, "c": 60})


def test_shared_lines_go_and_others_stay(spark):
    rows = [(k, f"own line number {k} here\n  All rights reserved by all. \nLog in\n\nseen on few sites only {k % 2}", f"s{k % 12}")
            for k in range(60)] + [(60, None, "s1"), (61, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r for r in lines.remove_shared_lines(docs, min_sites=7).collect()}
    assert found[5].text == "own line number 5 here\n\nseen on few sites only 1" and found[5].removed_lines == 2
    assert (found[60].text, found[61].text, found[61].removed_lines) == (None, "", 0)
    near = {r.doc_id: r for r in lines.remove_shared_lines(docs, min_sites=6).collect()}
    assert near[5].removed_lines == 3  # six sites exactly


def test_shard_table_is_even_and_stable():
    names = [f"n{k}" for k in range(7)]
    table = sharding.fill_table(names, 1009)
    counts = [table.count(k) for k in range(7)]
    assert max(counts) - min(counts) <= 1
    less = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, less) if a != 6)
    assert moved < 0.15 * 1009


def test_placement_follows_the_table(spark, docs):
    names = ["a", "b", "c"]
    table = sharding.fill_table(names, 101)
    rows = sharding.place_on_shards(docs, names, size=101).select("doc.doc_id", "slot", "shard").collect()
    assert len(rows) == docs.count() and all(r.shard == names[table[r.slot]] for r in rows)


def test_every_operator_takes_an_empty_table(nothing):
    model = toxicity.ToxicityModel([], [])
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert simhash.near_duplicates(nothing).count() == 0
    assert mixing.mix_sources(nothing, mixing.word_count(F.col("text"))).count() == 0
    assert lines.remove_shared_lines(nothing).count() == 0
    assert sharding.place_on_shards(nothing, ["a"]).count() == 0
    assert secrets.scan_secrets(nothing, secrets.learn_formats(nothing)).count() == 0
    assert quality.score_quality(nothing, None, F.col("source"), F.col("lang")).count() == 0
    assert nothing.select(toxicity.toxicity_score(model, F.col("text"))).count() == 0
