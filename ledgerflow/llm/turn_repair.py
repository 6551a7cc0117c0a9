"""Repairing the structure of conversations at the least cost.

A conversation should be an optional system turn, then pairs of a user and an assistant turn. Turns may be
kept, deleted or given another role, and empty turns may be inserted, each at a price. Turns count only
by their kind: the initial of the role and whether the turn is to go or is cut short. What one turn does to the cheapest
way to end is a small min-plus matrix over the states of the pattern, so a run of equal turns is a power
of that matrix, built from cached squares. Once the costs are known, the edits are read off from the front.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLANKS = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
NEVER = float("inf")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
ENDS = (0, NEVER, NEVER, 0)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# A turn's kind is its role's initial; in capitals if its text is cut short; GONE if it has to go.
GONE = "-"


def edits(kind: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Letter, cost and next state of everything that can be done with a turn of this kind."""
    yield "D", DELETE, state
    if kind != GONE:
        extra = CUT_SHORT if kind.isupper() else 0
        if (state, kind.lower()) in KEPT:
            yield "K", extra, KEPT[state, kind.lower()]
        yield "R", REROLE + extra, DUE[state]


Matrix = tuple[tuple[float, ...], ...]
Costs = tuple[float, ...]


def _then(first: Matrix, second: Matrix) -> Matrix:
    """The min-plus product: the least cost of ``first`` followed by ``second``."""
    return tuple(tuple(min(first[i][k] + second[k][j] for k in STATES) for j in STATES) for i in STATES)


def _inserted(limit: int = 2) -> Matrix:
    """The cost of getting from state to state by inserted turns alone."""
    steps = [[0 if i == j else NEVER for j in STATES] for i in STATES]
    for i in STATES:
        state, cost = i, 0
        for _ in range(limit):
            state, cost = DUE[state], cost + INSERT
            steps[i][state] = min(steps[i][state], cost)
    return tuple(map(tuple, steps))


@lru_cache(maxsize=None)
def power(kind: str, exponent: int) -> Matrix:
    """What 2 ** ``exponent`` turns of one kind cost from state to state, insertions before each included."""
    if exponent:
        half = power(kind, exponent - 1)
        return _then(half, half)
    own = [[NEVER] * 4 for _ in STATES]
    for i in STATES:
        for _, cost, after in edits(kind, i):
            own[i][after] = min(own[i][after], cost)
    return _then(_inserted(), tuple(map(tuple, own)))


def _before(matrix: Matrix, ahead: Costs) -> Costs:
    return tuple(min(matrix[i][j] + ahead[j] for j in STATES) for i in STATES)


@lru_cache(maxsize=1 << 16)
def _back(kind: str, exponent: int, ahead: Costs) -> tuple[float, Costs]:
    """Costs before 2 ** ``exponent`` equal turns: the least of them, and how much more each state costs.

    Differences repeat where costs do not, so that equal situations are found in the cache.
    """
    costs = _before(power(kind, exponent), ahead)
    return min(costs), tuple(c - min(costs) for c in costs)


@lru_cache(maxsize=1 << 16)
def unrolled(kind: str, exponent: int, state: int, ahead: Costs) -> tuple[str, int]:
    """The first of the cheapest edits of 2 ** ``exponent`` equal turns, and the state they lead to."""
    if exponent:
        letters, middle = unrolled(kind, exponent - 1, state, _back(kind, exponent - 1, ahead)[1])
        more, last = unrolled(kind, exponent - 1, middle, ahead)
        return letters + more, last
    least = _before(power(kind, 0), ahead)
    letters = ""
    while True:
        best = [(letter, after) for letter, cost, after in edits(kind, state) if cost + ahead[after] == least[state]]
        if INSERT + least[DUE[state]] == least[state]:
            best.append(("I", None))
        letter, after = min(best, key=lambda b: b[0])
        letters += letter
        if letter != "I":
            return letters, after
        state = DUE[state]


@lru_cache(maxsize=1 << 12)
def _blocks(kind: str, n: int) -> tuple[tuple[str, int], ...]:
    """A run of ``n`` equal turns as blocks of powers of two."""
    return tuple((kind, bit) for bit in range(n.bit_length()) if n >> bit & 1)


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost and edits for turns of these kinds: K(eep), R(ole), D(elete), I(nsert).

    Among equally cheap repairs the one whose letters come first in the alphabet.
    """
    blocks = [block for kind, run in groupby(kinds) for block in _blocks(kind, sum(1 for _ in run))]
    costs, total, ahead = _before(_inserted(), ENDS), 0, []
    for kind, exponent in reversed(blocks):
        ahead.append(costs)
        least, costs = _back(kind, exponent, costs)
        total += least
    total, state, letters = total + costs[START], START, []
    for kind, exponent in blocks:
        part, state = unrolled(kind, exponent, state, ahead.pop())
        letters.append(part)
    while ENDS[state]:
        state = DUE[state]
        letters.append("I")
    return int(total), "".join(letters)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "position long, role string, text string, edit string"
_ORDER = ["turn", "role", "head", "mark"]


def _marked(chats: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under fixed names with what orders turns of one number and tells texts apart."""
    text = F.coalesce(text_col, F.lit(""))
    return chats.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.substring(text, 1, 64).alias("head"),
                        F.unhex(F.sha2(text, 256)).alias("mark"), text.alias("text"))


def _kind(role: Column, text: Column) -> Column:
    initial = F.when(F.substring(role, 1, 1).isin("s", "u", "a"), F.substring(role, 1, 1)).otherwise("x")
    last = F.right(F.rtrim(text, F.lit(BLANKS)), F.lit(1))
    return F.when(last == "", GONE).when(last.isin(".", "!", "?"), initial).otherwise(F.upper(initial))


def plan_repairs(chats: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """Count the faults of every conversation and find its cheapest repair.

    Returns one row for each conversation: ``gaps`` (missing turn numbers), turns that are ``blank``, a
    ``duplicate`` of an earlier one or ``truncated`` (each turn counts for the first that applies), ``illegal``
    neighbours, and ``cost`` and letters (``audit``) of the repair. Turns come by number, null first; those of one number by
    role, the first 64 characters, then the digest of the text. Null roles and texts are empty; a
    role that is not a system, user or assistant turn's cannot be kept. Rows without a conversation form one. Extra columns are
    left out; an empty table gives an empty result.

    Texts stay behind: their digests show repeats, whose first turn is found by grouping, and a task keeps one letter for
    each turn of its conversation.
    """
    turns = _marked(chats, conv_col, turn_col, role_col, text_col)
    key = ["conv", "role", "head", "mark"]
    rows = turns.select("conv", *_ORDER, _kind(F.col("role"), F.col("text")).alias("kind"))
    first = turns.groupBy(*key).agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first")) \
        .select("conv", F.col("first.turn").alias("turn"), "role", "head", "mark", F.lit("").alias("kind"))
    ordered = rows.unionByName(first).repartition("conv").sortWithinPartitions("conv", *_ORDER, "kind")
    names = f"`{conv_col}` {chats.schema[conv_col].dataType.simpleString()}, {PLAN}"
    schema = to_arrow_schema(T.StructType.fromDDL(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Conversation | None = None
        for batch in batches:
            done = []
            for conv, turn, role, _, mark, letter in zip(*[column.to_pylist() for column in batch.columns]):
                if found is None or conv != found.conv:
                    if found is not None:
                        done.append(found.result())
                    found = Conversation(conv)
                found.add(turn, role, mark, letter)
            yield _batch(done, schema)
        if found is not None:
            yield _batch([found.result()], schema)

    return ordered.mapInArrow(run, names)


class Conversation:
    """The faults of one conversation, gathered turn by turn."""

    def __init__(self, conv):
        self.conv, self.kinds = conv, bytearray()
        self.fresh = self.lowest = self.latest = self.before = None
        self.numbers = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, role: str, mark: bytes, kind: str) -> None:
        """Take the next turn; one without a kind announces that the next is the first of its text."""
        if not kind:
            self.fresh = (role, mark)
            return
        if turn is not None and turn != self.latest:
            self.lowest = turn if self.lowest is None else self.lowest
            self.latest, self.numbers = turn, self.numbers + 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        if kind == GONE:
            self.blank += 1
        elif self.fresh != (role, mark):
            self.duplicate, kind = self.duplicate + 1, GONE
        elif kind.isupper():
            self.truncated += 1
        self.fresh = None
        self.kinds += kind.encode()

    def result(self) -> tuple:
        gaps = 0 if self.latest is None else self.latest - self.lowest + 1 - self.numbers
        return (self.conv, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(self.kinds.decode()))


def repaired_turns(chats: DataFrame, plans: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits that ``plan_repairs`` found for them.

    Returns the turns that are left or new: conversation, ``position`` (from 0), ``role``, ``text`` and ``edit``. Rows
    of a partition stay in order for what reads them next.
    """
    turns = _marked(chats, conv_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(True))
    plan = plans.select(F.col(conv_col).alias("conv"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    ordered = turns.unionByName(plan, allowMissingColumns=True).repartition("conv") \
        .sortWithinPartitions("conv", "is_turn", *_ORDER).select("conv", "is_turn", "role", "text")
    names = f"`{conv_col}` {chats.schema[conv_col].dataType.simpleString()}, {TURN}"
    schema = to_arrow_schema(T.StructType.fromDDL(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, position = None, "", 0, START, 0
        for batch in batches:
            made = []
            for key, is_turn, role, text in zip(*[column.to_pylist() for column in batch.columns]):
                if not is_turn:
                    conv, audit, at, state, position = key, text, 0, START, 0
                else:
                    letter, at = audit[at], at + 1
                    if letter != "D":
                        state = KEPT[state, role[:1]] if letter == "K" else DUE[state]
                        made.append((conv, position, role if letter == "K" else ROLES[state], text, letter))
                        position += 1
                while audit[at:at + 1] == "I":
                    state = DUE[state]
                    made.append((conv, position, ROLES[state], "", "I"))
                    position, at = position + 1, at + 1
            yield _batch(made, schema)

    return ordered.mapInArrow(run, names)


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, from the ordered rows of ``repaired_turns``."""
    conv_col = turns.columns[0]
    names = f"`{conv_col}` {turns.schema[conv_col].dataType.simpleString()}, repaired_sha256 string"
    schema = to_arrow_schema(T.StructType.fromDDL(names))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = digest = None
        for batch in batches:
            done = []
            for key, position, role, text, _ in zip(*[column.to_pylist() for column in batch.columns]):
                if position == 0:
                    if digest is not None:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = key, sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _batch(done, schema)
        if digest is not None:
            yield _batch([(conv, digest.hexdigest())], schema)

    return turns.mapInArrow(run, names)
