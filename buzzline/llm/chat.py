"""Format conversations for training, with a mask of the tokens to learn from.

A conversation becomes one text in which marks set off each turn's role and text. It is encoded
once, with the offsets of all tokens, and the tokens of a turn are found by binary search of its
ends among these offsets. The marks are tokens of their own, so no token lies across an end.

Control strings that a role or text contains, such as a mark, get a backslash after their first
character. One that has backslashes there already gets one more, so the way back is exact.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"
# A conversation beyond this length is handed on in several pieces of whole turns.
PIECE_CHARS = 1 << 20
# So much text is encoded at once.
BATCH_CHARS = 1 << 22


class Template:
    """Writes turns, finds them again, and encodes them with the tokenizer given as JSON."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the cluster shares out the cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        self.tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, TEXT, END)])
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        control = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        firsts = {c[0] for c in control}
        if any(not firsts.isdisjoint(c[1:]) for c in control):
            raise ValueError("a control string contains the first character of another")
        first = f"([{re.escape(''.join(sorted(firsts)))}])"
        rests = "|".join(re.escape(c[1:]) for c in control)
        self._plain = re.compile(rf"{first}(\\*)(?={rests})")
        self._escaped = re.compile(rf"{first}\\(\\*)(?={rests})")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\1\2\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(r"\1\2", text)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn, and where its text starts and ends."""
        head, text = f"{TURN}{self.escape(role)}{TEXT}", self.escape(text)
        return f"{head}{text}{END}", len(head), len(head) + len(text)

    def turns(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn."""
        for turn in formatted.split(TURN)[1:]:
            role, text = turn.removesuffix(END).split(TEXT)
            yield self.unescape(role), self.unescape(text)

    def encode(self, texts: list[str], spans: list[list[tuple[int, int]]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per text: its tokens, and which of them lie in its ``spans`` (in order, apart)."""
        for encoded, wanted in zip(self.tokenizer.encode_batch(texts, add_special_tokens=False), spans):
            starts = np.array([start for start, _ in encoded.offsets], dtype=np.int64)
            ends = np.searchsorted(starts, np.array(wanted, dtype=np.int64).reshape(-1, 2))
            change = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(change, ends[:, 0], 1)
            np.add.at(change, ends[:, 1], -1)
            yield np.array(encoded.ids, dtype=np.int32), np.cumsum(change[:-1]) > 0

    def masked(self, tokens: list[int], mask: list[bool]) -> Iterator[str]:
        """The text of each run of tokens under the mask."""
        ids, edges = np.array(tokens), np.flatnonzero(np.diff(np.array([0, *mask, 0], dtype=np.int8)))
        for start, end in edges.reshape(-1, 2):
            yield self.unescape(self.tokenizer.decode(ids[start:end].tolist(), skip_special_tokens=False))


def _pieces(batches: Iterable[pa.RecordBatch], template: Template) -> Iterator[tuple[object, int, str, list[tuple[int, int]]]]:
    """Conversation, number of the piece, text and learned spans, from turns in order."""
    current, piece, parts, spans, size = None, 0, [], [], 0
    for batch in batches:
        for conversation, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if parts and (conversation != current or size >= PIECE_CHARS):
                yield current, piece, "".join(parts), spans
                piece = piece + 1 if conversation == current else 0
                parts, spans, size = [], [], 0
            current = conversation
            written, start, end = template.write(role or "", text or "")
            if role == LEARNED_ROLE:
                spans.append((size + start, size + end))
            parts.append(written)
            size += len(written)
    if parts:
        yield current, piece, "".join(parts), spans


def format_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation: ``conv_id, piece, text, token_ids, learned``.

    ``tokenizer`` is the path of a byte-level tokenizer in the JSON format of the ``tokenizers``
    library, read on the driver; the three marks follow its vocabulary. ``learned`` tells for each
    token whether it belongs to an assistant's text. Turns are ordered by ``turn``, NULL first,
    then by role and text. A NULL role or text counts as empty, a repeated row is a turn of its
    own, and rows without ``conv_id`` form one conversation. Turns stream through a task, so a
    conversation of any length fits; beyond ``PIECE_CHARS`` it has several rows, one after the other.
    """
    with open(tokenizer, encoding="utf-8") as file:
        known = conversations.sparkSession.sparkContext.broadcast(file.read())
    kind = conversations.schema["conv_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, waiting, size = Template(known.value), [], 0

        def encoded() -> pa.RecordBatch:
            ids, pieces, texts, spans = zip(*waiting)
            tokens, masks = zip(*template.encode(list(texts), list(spans)))
            names = ["conv_id", "piece", "text", "token_ids", "learned"]
            types = [id_type, pa.int32(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_())]
            columns = [pa.array(c, type=t) for c, t in zip([ids, pieces, texts, tokens, masks], types)]
            return pa.RecordBatch.from_arrays(columns, names=names)

        def typed() -> Iterator[pa.RecordBatch]:
            nonlocal id_type
            for batch in batches:
                id_type = batch.schema.field(0).type
                yield batch

        id_type = None
        for piece in _pieces(typed(), template):
            waiting.append(piece)
            size += len(piece[2])
            if size >= BATCH_CHARS:
                yield encoded()
                waiting, size = [], 0
        if waiting:
            yield encoded()

    turns = conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
    in_order = turns.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    return in_order.mapInArrow(
        encode, f"conv_id {kind}, piece int, text string, token_ids array<int>, learned array<boolean>"
    )


def read_back(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """What the output of ``format_conversations`` says, to check it against its input.

    Per conversation: ``conv_id, n_turns``, ``turns_sha256`` over role, line break, text and line
    break of every turn, ``loss_chars`` and ``loss_sha256`` of the text under the mask, and
    ``formatted_chars``. The pieces of a conversation must follow each other, as they do there.
    """
    with open(tokenizer, encoding="utf-8") as file:
        known = formatted.sparkSession.sparkContext.broadcast(file.read())
    kind = formatted.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        template, open_conversation = Template(known.value), None

        def closed(found: list[list]) -> pa.RecordBatch:
            rows = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in found]
            types = [id_type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            id_type, done = batch.schema.field(0).type, []
            for conversation, piece, text, tokens, mask in zip(*(column.to_pylist() for column in batch.columns)):
                if piece == 0:
                    if open_conversation:
                        done.append(open_conversation)
                    open_conversation = [conversation, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in template.turns(text):
                    open_conversation[1] += 1
                    open_conversation[2].update(f"{role}\n{said}\n".encode())
                for said in template.masked(tokens, mask):
                    open_conversation[3] += len(said)
                    open_conversation[4].update(said.encode())
                open_conversation[5] += len(text)
            if done:
                yield closed(done)
        if open_conversation:
            yield closed([open_conversation])

    columns = formatted.select("conv_id", "piece", "text", "token_ids", "learned")
    return columns.mapInArrow(
        read,
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )
