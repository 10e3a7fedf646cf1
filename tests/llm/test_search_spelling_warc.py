"""Ranked search, spelling variants and WARC archives against brute-force versions on rows made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quakeset.llm import search, spelling, warc

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, empty texts, ties, repeated rows, a long text and clashing column names."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé1", k=rng.randint(1, 3))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(120)]
    texts += [None, "", " ,.", texts[0], texts[0].upper(), " ".join(words * 40)]
    rows = [(k, t, "x", 1, 2) for k, t in enumerate(texts)] + [(None, texts[1], "x", 1, 2)]
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, item_id string, rank int, score int").repartition(3)


def ranked(docs, text, top):
    """Ids and scores of the best documents for a text, one document at a time."""
    terms = [(k, Counter(TERM.findall((t or "").encode().lower().decode()))) for k, t in docs]
    n_docs, n_terms = sum(1 for _, c in terms if c), sum(c.total() for _, c in terms)
    found = []
    for doc_id, counts in terms:
        score = 0
        for term in TERM.findall((text or "").encode().lower().decode()):
            if tf := counts[term]:
                held = sum(1 for _, c in terms if term in c)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 8 * (100 - 75 + 75 * counts.total() * n_docs // n_terms)))
        if score:
            found.append((-score, doc_id is None, doc_id))
    return [(doc_id, -score) for score, _, doc_id in sorted(found)[:top]]


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_search_matches_scoring_of_all_pairs(spark, docs, block_bytes):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    texts = {"a": rows[3][1][:60] if rows[3][1] else "ab", "b": "AB ab, ab! é", "c": None, "d": "absent", "e": " ".join(t or "" for _, t in rows[:9])}
    items = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    found = search.rank_documents(docs, items, top=7, block_bytes=block_bytes).collect()
    for item, text in texts.items():
        own = sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [*range(1, len(own) + 1)]
        assert [(r.doc_id, r.score) for r in own] == ranked(rows, text, 7)


def test_search_takes_empty_tables(spark, docs):
    items = spark.createDataFrame([("a", "ab")], "item_id string, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0


def one_edit(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants_match_comparison_of_all_words(spark):
    rng = random.Random(8)
    counts = {}
    for _ in range(60):
        word = "".join(rng.choices("abcdé", k=rng.randint(4, 9)))
        for size in (500, 90, 12, 3):  # each again an edit of the one before
            counts[word] = counts.get(word, 0) + size + rng.randint(0, 3)
            k = rng.randrange(len(word))
            word = word[:k] + rng.choice(["", "a", "ß", word[k] * 2]) + word[k + 1:]
    table = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n long")
    found = {r.word: r for r in spelling.spelling_variants(table, min_letters=5, min_count=5, ratio=4).collect()}
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 5}
    assert found.keys() == words.keys()
    forms = {}
    for word, n in words.items():
        near = [w for w in words if one_edit(w, word)]
        best = min(near, key=lambda w: (-words[w], w), default=None)
        forms[word] = best if best and words[best] >= 4 * n else None
        assert (found[word].n, found[word].n_near, found[word].form) == (n, len(near), forms[word])
        assert found[word].form_n == (words[best] if forms[word] else None)
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root
    assert any(forms[w] and forms[forms[w]] for w in words)


def test_words_are_counted_whole(spark):
    docs = spark.createDataFrame([("Été ÉTÉ ete-x1x", 1), (None, 2), ("", 3), ("ete " * 300_000, 4), ("x", 5), ("x", 5)], "text string, n int")
    found = {r.word: r.n for r in spelling.word_counts(docs).collect()}
    assert found == {"Été": 1, "ÉtÉ": 1, "ete": 300_001, "x": 4}
    assert spelling.spelling_variants(spelling.word_counts(docs.limit(0))).count() == 0


#: Made-up pages whose text looks like the start of a record, like a whole record, or ends like one.
TRAPS = ["a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n",
         "WARC/1.0\r\n\r\n", "\nWARC/1.1\r\nContent-Length: x\r\n\r\n", "tail\r\n\r\n", "tail\r\n", "\nWARC/1.", "\nWARC/1." * 30, "\r\n\r"]


@pytest.mark.parametrize("compression, split", [("gzip", None), ("none", "900")])
def test_archives_return_every_page(spark, tmp_path, compression, split):
    """Also with pages that hold record starts, and with files split into ranges much smaller than a page."""
    texts = [*TRAPS, None, "", "é" * 600, "é" * 600, "é" * 600, "x" * 999, "x" * 999, *(trap * 40 for trap in TRAPS), *(f"page {k} " * k for k in range(60))]
    random.Random(4).shuffle(texts)
    rows = [(k, f"http://a.example/{k}\r\nx" if k % 3 else None, t, "clash") for k, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, header string").repartition(2)
    warc.write_pages(pages, f"{tmp_path}/warc", compression=compression)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        if split:
            spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        records = warc.read_records(spark, f"{tmp_path}/warc").collect()
        found = {int(r.page_id): r for r in warc.read_pages(spark, f"{tmp_path}/warc").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(records) == len(rows) and all(r.complete for r in records)
    stored = Counter(bytes(r.payload) for r in records if "WARC-Type: response" in r.header)
    payloads = {k: (t or "").encode() for k, _, t, _ in rows}
    first = {k: max(j for j in payloads if payloads[j] == p) if len(p) >= 1000 else k for k, p in payloads.items()}
    assert stored == Counter(p for k, p in payloads.items() if first[k] == k)
    for k, payload in payloads.items():
        assert found[k].payload_bytes == len(payload)
        assert found[k].record_type == ("response" if first[k] == k else "revisit")
        assert found[k].refers_to == (None if first[k] == k else str(first[k]))


def test_damage_ends_a_file_but_not_the_others(spark, tmp_path):
    def record(text, length=None):
        return f"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: {len(text) if length is None else length}\r\n\r\n{text}\r\n\r\n"

    files = {"whole": record("one") + record("two"), "short": record("three") + record("four", 9)[:-4], "empty": "",
             "wrong": record("five") + record("six", 2) + record("lost"), "huge": record("seven", 10**12) + record("lost"),
             "other": "no archive at all\n" + record("lost")}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    found = {(r.file.rsplit("/", 1)[1], bytes(r.payload).decode().strip(), r.complete) for r in warc.read_records(spark, str(tmp_path)).collect()}
    assert found == {("whole", "one", True), ("whole", "two", True), ("short", "three", True), ("short", "four", False),
                     ("wrong", "five", True), ("wrong", "si", True), ("huge", "seven", False)}


def test_an_empty_table_gives_archives_without_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_pages(pages, f"{tmp_path}/warc")
    assert warc.read_pages(spark, f"{tmp_path}/warc").count() == 0
