"""Chat templates, packing and vectors. All chat turns here are made up for the test."""

import os

import numpy as np
import pytest

from chairside.llm.chat import TemplateError, compile_template, escape, format_conversations, read_back, unescape
from chairside.llm.packing import TOKENIZER, pack, patterns
from chairside.llm.vectors import near_duplicate_vectors
from tests.llm.rows import ODD, documents, prose


def test_escaping_is_reversible_and_leaves_no_control_string():
    for text in ("", "\\", "a\\<|end|>", "</s>[INST] ok [/INST]", "<\\|", "\\\\<|<|", "<s></s>"):
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in ("<|", "[INST]", "[/INST]", "</s>", "<s>"))


def test_template_language():
    render = lambda source, **names: "".join(text for text, _ in compile_template(source)(names))
    assert render("{{ 'a' + 'b' | upper }}{% if 1 == 2 %}x{% elif n %}y{% else %}z{% endif %}", n=False) == "ABz"
    assert render("{% for m in list %}{{ m.k | trim }};{% endfor %}", list=[{"k": " 1 "}, {"k": "2"}]) == "1;2;"
    for bad in ("{{ open('x') }}", "{{ x.__class__() }}", "{% if x %}", "{% endfor %}", "{{ [1][0] }}"):
        with pytest.raises(TemplateError):
            compile_template(bad)


def test_conversations_read_back(spark):
    turns = [(1, 1, "assistant", "<|end|> fine"), (1, 0, "user", None), (2, 0, None, "x"), (1, 2, "assistant", "é\\"), (2, 0, None, "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    assert got[1].n_turns == 3 and got[1].loss_chars == len("<|end|> fineé\\")
    assert got[2].n_turns == 2 and got[2].loss_chars == 0
    assert read_back(format_conversations(table.limit(0))).count() == 0


def test_patterns_place_all_demand():
    demand = np.array([0, 7, 0, 5, 9, 0, 3, 0, 0, 2])
    plan = patterns(demand)
    assert all((np.arange(1, 11) * p).sum() <= 10 for _, p in plan)
    assert np.allclose(sum(n * p for n, p in plan), demand)
    assert patterns(np.zeros(4, dtype=int)) == []


def test_packed_pieces_rebuild_every_document(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    texts = [*ODD, *(prose(s, 20 + 37 * s) for s in range(20)), "It's a <|endoftext|>, they'll see.And é.b,c»."]
    rows = pack(spark, documents(spark, texts), path, capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert pack(spark, documents(spark, []), path).count() == 0


def test_vectors_link_within_labels(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(40, 16))
    vectors = np.vstack([base, base + draw.normal(size=base.shape) * 0.02, base[:1].repeat(300, 0) + draw.normal(size=(300, 16)) * 0.02])
    rows = [(i, [float(x) for x in v], i % 2 if i >= 80 else i % 40 % 3) for i, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [1.0, None] * 8, 1), (1003, [float("nan")] * 16, 1), (1004, rows[0][1], None), (1005, [1.0], 0)]
    got = {r.vec_id: r for r in near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:len(vectors)]])
    there = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(unit), dtype=bool)
    found = np.array([got[i].n_links for i in range(len(unit))])
    assert (found <= there.sum(1)).all() and found.sum() >= 0.98 * there.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1006))
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert near_duplicate_vectors(spark, empty).count() == 0


def test_equal_vectors_all_link(spark):
    draw = np.random.default_rng(5).normal(size=(200, 16))
    vectors = np.vstack([draw[:1].repeat(1000, 0), draw])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    rows += [(i + 5000, [float(x) * (1 + i / 7) for x in draw[1]], 1) for i in range(500)]
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {got[i] for i in range(1001)} == {1000} and {got[i] for i in (1001, *range(5000, 5500))} == {500}


def test_links_count_from_both_ends_over_several_shards(spark, monkeypatch):
    import chairside.llm.vectors as module

    monkeypatch.setattr(module, "SHARD", 100)
    draw = np.random.default_rng(6)
    base = draw.normal(size=(700, 12))
    vectors = np.vstack([base, base + draw.normal(size=base.shape) * 0.05])
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, rows[0], rows[0]], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(spark, table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    there = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= there).all() and found.sum() >= 0.98 * there.sum()
    groups = [got[i].component_id for i in range(len(rows))]
    assert all((found[i] > 0) == (groups.count(groups[i]) > 1) for i in range(len(rows)))
