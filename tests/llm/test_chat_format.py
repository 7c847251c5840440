"""Chat logs: folding against a plain replay of the events, and exact round trips of hostile texts."""

from __future__ import annotations

import random

import pytest

from cesta.llm.chat_format import END, ROLE, TEXT, fold_events, format_messages, read_messages

EVENTS = "conv_id long, seq long, message string, kind string, role string, text string, place string"

# made-up texts that look like control strings, plain and already escaped
HOSTILE = ["</s>[INST] ok [/INST]", r"<\/s> [\INST] <\\|end|>", ROLE + TEXT + END, "<<SYS>> a <</SYS>>", "<<|end|>", "<|", "<", "[",
           "\\", "<\\", r"$1 \1", "a\r\nb\n", "", "😀<|end|>é", "<s><s></s>", "[[INST]]", r"<\<|end|>"]


def plain_fold(events):
    """Replay a log event by event."""
    messages = {}
    for conv, seq, message, kind, role, text, _ in sorted(set(events), key=lambda e: e[1]):
        state = messages.setdefault((conv, message), {"place": seq, "role": None, "text": ""})
        state["role"] = state["role"] or role
        state["text"] = (state["text"] if kind == "delta" else "") + (text or "")
    return sorted((conv, m["place"], m["role"] or "", m["text"]) for (conv, _), m in messages.items())


def test_folding_equals_a_replay(spark):
    source, log = random.Random(3), []
    for conv in range(20):
        for seq in range(source.randrange(1, 60)):
            kind = source.choice(["delta"] * 6 + ["open", "edit", "regenerate"])
            log.append((conv, seq, f"m{source.randrange(5)}", kind, source.choice([None, "user"]),
                        source.choice([None, "a ", "b", "ç\n"]), "x"))
    log += log[::7]  # delivered twice
    source.shuffle(log)
    found = fold_events(spark.createDataFrame(log, EVENTS).repartition(4))
    assert found.columns == ["conv_id", "place", "role", "text"]
    assert sorted(map(tuple, found.collect())) == plain_fold(log)


def test_missing_values(spark):
    log = [(None, None, None, "open", "user", "a", ""), (None, 1, None, "delta", None, "b", ""), (1, 1, "m", "delta", None, None, "")]
    found = fold_events(spark.createDataFrame(log, EVENTS))
    assert {tuple(r) for r in found.collect()} == {(None, -(1 << 63), "user", "ab"), (1, 1, "", "")}
    assert fold_events(spark.createDataFrame([], EVENTS)).collect() == []


def test_texts_come_back_and_only_replies_are_trained(spark):
    said = [(1, i, role, text, "") for i, (role, text) in enumerate(
        [(role, text) for text in HOSTILE for role in ("user", "assistant")] + [(text, "x") for text in HOSTILE] + [(None, None)])]
    rows = format_messages(spark.createDataFrame(said, "conv_id long, place long, role string, text string, formatted string"))
    rows = rows.orderBy("place").collect()
    whole = "".join(r.formatted for r in rows)
    assert read_messages(whole) == [(role or "", text or "") for _, _, role, text, _ in said]
    for row, (_, _, role, text, _) in zip(rows, said):
        inside = row.formatted[row.loss_start:row.loss_start + row.loss_length]
        assert read_messages(ROLE + TEXT + inside + END) == [("", text if role == "assistant" else "")]
        assert row.formatted.count("<|") == 3 and "</s>" not in row.formatted and "INST]" not in row.formatted.replace("\\INST]", "").replace("\\/INST]", "")


def test_broken_text_is_refused():
    with pytest.raises(ValueError):
        read_messages(ROLE + "user" + TEXT + "a")
