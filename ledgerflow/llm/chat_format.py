"""Chat transcripts as training text: a declarative template and a finite-state check of turns."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

SEGMENTS = "array<struct<text:string,loss:boolean>>"
_SPLIT_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED_CONTROL = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Break every control string by a backslash after its first character; nothing else changes."""
    return _SPLIT_CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return _ESCAPED_CONTROL.sub(r"<\1|", text)


@dataclass(frozen=True)
class ChatTemplate:
    """How turns are marked, which role may follow which, and which roles are learnt from."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {
        "": frozenset({"system", "user"}), "system": frozenset({"user"}),
        "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})
    learnt: frozenset[str] = frozenset({"assistant"})

    def segments(self, role: str, text: str) -> list[dict]:
        """The turn as text segments; only the words of a learnt role carry loss."""
        return [{"text": f"{self.turn_start}{escape(role)}{self.role_end}", "loss": False},
                {"text": escape(text), "loss": role in self.learnt},
                {"text": self.turn_end, "loss": False}]

    def read(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        role, _, text = formatted[len(self.turn_start):-len(self.turn_end)].partition(self.role_end)
        return unescape(role), unescape(text)


def format_chats(chats: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
                 turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Format every turn of every conversation, in order.

    Returns one row for each turn: the conversation, ``position`` (from 0), ``segments`` (texts with
    loss flags; joined they are the training text) and ``in_order``: whether the state machine allows
    the role at this point. A turn out of order is formatted all the same, and the machine goes on
    from its role. Turns that share a number follow each other by role and text. Null roles and texts
    are empty; line breaks in a role become blanks; rows without a conversation form one. Extra
    columns are left out; an empty table gives an empty result.

    Turns stream through the task that holds their conversation, so its length does not matter; rows
    of a partition stay in order for what reads them next.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, state = object(), 0, ""
        for batch in batches:
            positions, segments, allowed = [], [], []
            for conv, role, text in zip(*[batch.column(k).to_pylist() for k in (0, 2, 3)]):
                if conv != current:
                    current, position, state = conv, 0, ""
                role = " ".join((role or "").splitlines())
                allowed.append(role in template.follows.get(state, ()))
                segments.append(template.segments(role, text or ""))
                positions.append(position)
                position, state = position + 1, role
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(positions, pa.int64()),
                 pa.array(segments, pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))),
                 pa.array(allowed, pa.bool_())], names=[conv_col, "position", "segments", "in_order"])

    kind = chats.schema[conv_col].dataType.simpleString()
    ordered = chats.select(conv_col, turn_col, role_col, text_col).repartition(conv_col) \
        .sortWithinPartitions(conv_col, turn_col, role_col, text_col)
    return ordered.mapInArrow(run, f"`{conv_col}` {kind}, position long, segments {SEGMENTS}, in_order boolean")


def chat_digests(formatted: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What a reader of the output of ``format_chats`` gets back, as one row for each conversation.

    ``turns_sha256`` covers role and text of every turn, each followed by a line feed; ``loss_sha256``
    the unescaped text under the loss mask.
    """
    conv_col = formatted.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv, state = None, None

        def closed() -> tuple:
            return conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4], state[5]

        for batch in batches:
            rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(),
                       batch.column(3).to_pylist())
            for key, turns in groupby(rows, key=lambda r: r[0]):
                for _, position, segments, allowed in turns:
                    if position == 0:
                        if state is not None:
                            done.append(closed())
                        conv, state = key, [0, sha256(), 0, sha256(), 0, True]
                    text = "".join(s["text"] for s in segments)
                    learnt = unescape("".join(s["text"] for s in segments if s["loss"]))
                    state[0] += 1
                    state[1].update("".join(f"{part}\n" for part in template.read(text)).encode())
                    state[2] += len(learnt)
                    state[3].update(learnt.encode())
                    state[4] += len(text)
                    state[5] = state[5] and allowed
            if done:
                yield _digest_rows(done, conv_col, batch.schema.types[0])
                done = []
        if state is not None:
            yield _digest_rows([closed()], conv_col, batch.schema.types[0])

    kind = formatted.schema[conv_col].dataType.simpleString()
    return formatted.mapInArrow(run, f"`{conv_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long, in_order boolean")


def _digest_rows(rows: list[tuple], conv_col: str, kind: pa.DataType) -> pa.RecordBatch:
    kinds = (kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_())
    names = [conv_col, "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
