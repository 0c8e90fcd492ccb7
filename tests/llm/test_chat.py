"""Formatted conversations read back; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from buzzline.llm import chat

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = [chat.TURN, chat.TEXT, chat.END, "<|endoftext|>", "<", "\\", "|turn|>", "|end|>", " ", "\n", "a", "é", "\U0001f600"]
COLUMNS = "text string, role string, turn long, conv_id long, piece int, learned string"


@pytest.fixture(scope="module")
def template() -> chat.Template:
    with open(TOKENIZER, encoding="utf-8") as file:
        return chat.Template(file.read())


hostile = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)


@given(turns=st.lists(st.tuples(hostile, hostile), min_size=1, max_size=4))
def test_turns_and_masks_are_exact_whatever_a_text_contains(template, turns):
    written, spans, at = [], [], 0
    for role, text in turns:
        turn, start, end = template.write(role, text)
        written.append(turn)
        spans.append((at + start, at + end))
        at += len(turn)
    assert list(template.turns("".join(written))) == turns
    ((tokens, mask),) = template.encode(["".join(written)], [spans])
    assert list(template.masked(tokens.tolist(), mask.tolist())) == [text for _, text in turns if text]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_table_reads_back_as_it_was(spark):
    rows = [(f"Turn {i} of {c}", "assistant" if i % 2 else "user", i, c) for c in range(30) for i in range(c % 5)]
    rows += [(None, "assistant", 1, 90), ("", None, None, 90), ("Again", "user", 2, 90), ("Again", "user", 2, 90)]
    rows += [("No id", "assistant", 0, None), ("No id either", "assistant", 1, None)]
    # Long enough for several pieces.
    rows += [(f"{i} " + "words " * 40_000, "assistant", i, 91) for i in range(12)]
    table = spark.createDataFrame([(*r, 7, "x") for r in rows], COLUMNS).repartition(7)
    formatted = chat.format_conversations(table, TOKENIZER)
    assert formatted.filter("conv_id = 91").count() == 3
    said = defaultdict(list)
    for text, role, turn, conversation in rows:
        said[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    want = {}
    for conversation, turns in said.items():
        turns.sort()
        learned = "".join(text for *_, role, text in turns if role == "assistant")
        together = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        want[conversation] = (len(turns), sha(together), len(learned), sha(learned))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.read_back(formatted, TOKENIZER).collect()}
    assert got == want
    assert chat.read_back(chat.format_conversations(table.limit(0), TOKENIZER), TOKENIZER).count() == 0
