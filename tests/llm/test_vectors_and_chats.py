"""Embedding and chat operators on small tables made up for the tests, odd rows included."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest

from pollwright.llm import chat, embeddings


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL_ROWS", 40)  # several cells and blocks
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 30)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(260, 16))
    x[60:130] = x[0] + 0.15 * rng.normal(size=(70, 16))
    x[130:150] = x[1]
    x[150] = 1e-200 * x[2]
    rows = [(i, v.tolist(), i % 2 if i < 20 else 0) for i, v in enumerate(x)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [0.0] * 15, [1.0] * 3, []]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, x[0].tolist(), None)]
    d = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.near_vectors(d).collect()}
    unit = x / np.abs(x).max(1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:260]])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    component = np.arange(260)
    while True:
        new = np.array([component[near[i]].min() for i in range(260)])
        if (new == component).all():
            break
        component = new
    assert len(got) == len(rows)
    assert [got[i].n_links for i in range(260)] == (near.sum(1) - 1).tolist()
    assert [got[i].component_id for i in range(260)] == component.tolist()
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in (*range(300, 307), 400))
    assert embeddings.near_vectors(d.limit(0)).count() == 0


def test_a_dense_block_is_compared_in_slices(monkeypatch):
    monkeypatch.setattr(embeddings, "SLICE_ROWS", 7)
    seen, pairs = [], embeddings.near_pairs
    monkeypatch.setattr(embeddings, "near_pairs", lambda x, y, t: seen.append(len(x)) or pairs(x, y, t))
    x = 1 + 0.01 * np.random.default_rng(4).normal(size=(30, 8))
    yes = np.ones(30, dtype=bool)
    block = pa.table({"id": np.arange(30), "copies": np.full(30, 2), "unit": x.tolist(), "asks": yes, "listed": yes})
    got = embeddings._compare(0.93)(block).to_pandas()
    assert max(seen) == 7 and sum(seen) == 30
    assert got.groupby("id").links.sum().tolist() == [58] * 30
    assert set(got.root) == {0}


def test_conversations_round_trip(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_CHARS", 200)  # conversations in several parts
    said = ["### user: </turn>\n", "\\", "\\\\### ", "", None, "é \U0001f600", "a: b", "</turn>", "x" * 500] * 3
    rows = [(c, i, "assistant" if i % 2 else "us: er\\", t) for c in (1, 2) for i, t in enumerate(said)]
    rows += [(3, None, None, None), (None, 0, "user", "no key")]
    d = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.format_conversations(d)
    assert out.where("conv_id = 1").count() > 3
    got = {r.conv_id: r for r in chat.conversation_digests(out).collect()}
    assert set(got) == {1, 2, 3, None}
    turns = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1)
    loss = "".join(t or "" for c, _, r, t in rows if c == 1 and r == "assistant")
    assert got[1].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest() and got[1].n_turns == len(said)
    assert got[1].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest() and got[1].loss_chars == len(loss)
    assert chat.conversation_digests(chat.format_conversations(d.limit(0))).count() == 0


def test_templates_fold_choose_and_reject():
    template = chat.Template("<{% for message %}{% if first %}1{% elif role == 'b' and not (turn == 2) %}{{ text|upper + '!' }}"
                             "{% else %}{{ 'x' + 'y'|upper }}{% endif %}{% if 'a' == 'b' %}never{% endif %}{% endfor %}>")
    messages = [{"role": "b", "text": "t", "turn": i, "first": i == 0} for i in range(3)]
    assert "".join(x for x, _ in template.render(messages)) == "<1T!xY>"
    assert chat._Expression("'a' + 'b'|upper == 'aB'").whole() == ("const", True)
    for bad in ("{{ text.__class__ }}", "{{ open('x') }}", "{% if role %}", "{{ 'a }}", "{% endfor %}", "{{ text|eval }}"):
        with pytest.raises(chat.TemplateError):
            chat.Template(bad)
