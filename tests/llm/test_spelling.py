"""Near words against comparing all pairs of a small made-up vocabulary."""

import collections
import itertools
import random
import re

import pytest

import chairside.llm.spelling as spelling
from chairside.llm.spelling import spelling_variants
from tests.llm.rows import ODD, documents


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def brute(texts, letters, least):
    n = collections.Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= letters and c >= least}
    partners = collections.defaultdict(list)
    for a, b in itertools.combinations(n, 2):
        if near(a, b):
            partners[a].append(b)
            partners[b].append(a)
    form = {w: min(p, key=lambda x: (-n[x], x)) for w, p in partners.items()}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(partners[w]), n[form[w]] if w in form else None


def corpus() -> list:
    draw = random.Random(3)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(2, 8))) for _ in range(900)] + ["Über" + "a" * k for k in range(9)]
    words += [w for k, w in enumerate(["chains", "chain", "chainx", "chaine", "haine"]) for _ in range(3 * 2 ** k)]
    return [*ODD, *ODD, *ODD, *(" ".join(draw.choices(words, k=60)) for _ in range(120)), "ÀÉÀÉÀ àéàéà×÷ " * 3, "chain-chains_CHAINE " * 5]


@pytest.mark.parametrize("block", [2048, 7])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block)
    texts = corpus()
    for letters, least in ((5, 3), (2, 1)) if block > 7 else ((5, 3),):
        got = sorted(map(tuple, spelling_variants(documents(spark, texts), letters, least).collect()))
        assert got == sorted(brute(texts, letters, least))


def test_words_are_filed_by_what_surrounds_each_part(spark):
    filed = spelling._filed(spark.createDataFrame([("Überal", 4), ("ab", 1)], "word string, n long"), 5)
    assert sorted((r.letters, r.stop, r.around) for r in filed.collect()) == [
        (5, 0, "2/Übe/"), (5, 1, "0//eral"), (5, 3, "1/Ü/al"), (6, 0, "2/Über/"), (6, 2, "0//eral"), (6, 4, "1/Üb/al")]
    assert filed._jdf.queryExecution().optimizedPlan().toString().count("concat_ws") == 1  # not once for each part


def test_only_words_that_share_a_place_are_looked_up(spark):
    words = spark.createDataFrame([("chains", 5), ("chainz", 3), ("window", 9), ("mirrors", 2)], "word string, n long")
    assert {r.word for r in spelling._dealt(words, 5).collect()} == {"chains", "chainz"}
    assert sorted((r.word, r.n_near, *r.nearest) for r in spelling.near_words(words).collect()) == [("chains", 1, 3, "chainz"), ("chainz", 1, 5, "chains")]


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_PIECE", 3)
    assert list(spelling.pieces("abcdef gh ijk lmn")) == ["abcdef", " gh", " ijk", " lmn"]


def test_empty_tables(spark):
    assert spelling_variants(documents(spark, [])).count() == 0
    assert spelling_variants(documents(spark, [None, "", "one two"])).count() == 0
