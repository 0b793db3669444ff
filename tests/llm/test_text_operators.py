"""Text operators against brute force over small made-up tables, odd and empty ones included."""

import collections
import itertools
import re

import pytest

from chairside.llm.decontaminate import find_benchmark_text, remove_benchmark_text
from chairside.llm.near_duplicates import near_duplicates
from chairside.llm.repeats import remove_repeats
from tests.llm.rows import ODD, documents, prose

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


TEXTS = [*ODD, *(prose(s, 120) for s in range(6)), edited(prose(1, 120), 60), edited(prose(1, 120), 7), prose(2, 120),
         prose(9, 30) + " " + prose(3, 50) + "\n" + prose(8, 40), "the   the\tthe " * 30]


def brute_repeats(texts, window):
    words = [BLANKS.findall(t or "") for t in texts]
    runs = collections.Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if runs[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)


@pytest.mark.parametrize("window", [12, 35])
def test_repeats_equal_comparing_all_windows(spark, window):
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(spark, documents(spark, TEXTS), window).collect()}
    assert got == dict(enumerate(brute_repeats(TEXTS, window)))


def test_repeated_rows_remove_each_other(spark):
    one = documents(spark, [prose(5, 50)])
    assert [r.n_removed for r in remove_repeats(spark, one.union(one)).collect()] == [50, 50]


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80), (1, 50)])
def test_near_duplicates_equal_comparing_all_pairs(spark, size, percent):
    sets = []
    for text in TEXTS:
        w = BLANKS.findall((text or "").lower())
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(sets)))
    for _ in sets:
        for a, b in itertools.combinations(range(len(sets)), 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark, documents(spark, TEXTS), size, percent).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_large_groups_are_cut_into_blocks_without_losing_links(spark, monkeypatch):
    import chairside.llm.near_duplicates as module

    monkeypatch.setattr(module, "BLOCK_MEMBERS", 4)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", 500)
    original = prose(1, 150).split()
    texts = [" ".join(original[:i] + ["other"] + original[i + 1:]) for i in range(0, 150, 5)]
    assert {r.component_id for r in near_duplicates(spark, documents(spark, texts)).collect()} == {0}


ITEMS = [(1, prose(1, 14)), (2, "Short ITEM, of five words"), (3, None), (4, "..."), (2, prose(3, 12)), (None, prose(4, 15)), (10, prose(1, 14))]


@pytest.mark.parametrize("set_bytes", [1 << 20, 120])
def test_benchmark_hits_equal_comparing_all_windows(spark, set_bytes):
    texts = [*TEXTS, "before " + prose(1, 14).upper() + " after", "a short item of five WORDS b", prose(1, 9), "x " + prose(4, 15)]
    grams = collections.defaultdict(set)
    for item, text in ITEMS:
        w = ALNUM.findall((text or "").lower())
        for i in range(len(w) - min(10, len(w)) + 1) if w else ():
            grams[tuple(w[i:i + 10])].add(item)
    expected = {}
    for d, text in enumerate(texts):
        w, hit, items = ALNUM.findall((text or "").lower()), set(), set()
        for n, i in itertools.product({len(g) for g in grams}, range(len(w))):
            if len(w[i:i + n]) == n and tuple(w[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                items |= grams[tuple(w[i:i + n])]
        expected[d] = (len(w), hit, sorted(str(i) for i in items if i is not None))
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = find_benchmark_text(spark, documents(spark, texts), benchmark, set_bytes=set_bytes).collect()
    assert {r.doc_id: (r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, list(r["items"])) for r in found} == expected


def test_benchmark_text_is_cut_out_and_the_rest_stays(spark):
    passage = prose(1, 14)
    docs = documents(spark, [f"Before, {passage}. After!", passage, "clean", None, ""])
    left = {r.doc_id: (r.text, r.n_chars, r.n_words) for r in
            remove_benchmark_text(spark, docs, spark.createDataFrame(ITEMS, "item_id long, text string")).collect()}
    assert left == {0: ("Before, . After!", 16, "x"), 2: ("clean", 5, "x"), 3: (None, None, "x"), 4: ("", 0, "x")}


def test_empty_tables(spark):
    none = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert remove_repeats(spark, none).count() == near_duplicates(spark, none).count() == find_benchmark_text(spark, none, items).count() == 0
    assert find_benchmark_text(spark, documents(spark, ["a b"]), items).first()["hits"] == []


def test_benchmark_text_is_found_and_cut_by_one_worker_per_task(spark, capsys):
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    remove_benchmark_text(spark, documents(spark, ["a"]), benchmark, set_bytes=20).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_removal_does_not_depend_on_the_size_of_the_benchmark(spark):
    words = prose(31, 40).split()
    # Each item shares words with the next, so that a cut made too early would leave less than a window of it.
    items = [(i, " ".join(words[a:a + 12])) for i, a in enumerate(range(0, 28, 4))]
    docs = documents(spark, [f"Before. {' '.join(words)} After.", *(f"x {t} y" for _, t in items), "clean"])
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    whole, parts = (sorted(map(tuple, remove_benchmark_text(spark, docs, benchmark, set_bytes=n).collect())) for n in (1 << 20, 150))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # batches with and without hits in one task
    try:
        assert sorted(map(tuple, remove_benchmark_text(spark, docs.coalesce(1), benchmark).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert parts == whole and whole[0][1] == f"Before.  {' '.join(words[36:])} After."
