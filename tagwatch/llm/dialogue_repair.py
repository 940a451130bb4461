"""Repair the role structure of conversations at the least cost, by block tables.

A sound conversation is an optional system turn and then pairs of user and assistant turns. Turns may be
kept, given another role, deleted or inserted, each at a price. What the rest of a conversation costs
depends only on the role that came last, so it is a vector of four numbers; less its smallest number,
very few such vectors exist. One table holds, for every block of three turn codes and every such vector
behind the block, the vector before it. Conversations are read from their end, one look-up per block.
Then the edits are traced from the start: a block is expanded with the vector behind it, which tells
every cheapest way through it, and the alphabetically first one is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, islice, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.llm import common

# What came last: nothing, a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# What may follow, by what came last, and the only turn that can be put in or made of another one.
FOLLOWS = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
NEXT = (USER, USER, ASSISTANT, USER)
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
# A turn's code is 4 * role + fault; role 0 is none of the three.
FINE, CUT, BLANK, DUPLICATE = range(4)
DELETED, NO_TURN = 16, 17
# Codes by hexadecimal digit; turns that must go are one code whatever their role.
CODES = {ord(f"{c:x}"): c if c % 4 in (FINE, CUT) else DELETED for c in range(16)}
ALPHABET = sorted({*CODES.values(), NO_TURN})
BLOCK = 3
# Turn numbers whose rows are sorted together before a conversation's codes are joined.
SPAN = 4_096
SPACES = " \t\n\x0b\x0c\r"

Vector = tuple[int, int, int, int]


def before(code: int, after: Vector) -> Vector:
    """Least cost from each state in front of a turn, given the least costs behind it."""
    if code == NO_TURN:
        return after
    role, fault = divmod(code, 4)
    cost = [DELETE + after[s] for s in range(4)]
    if code != DELETED:
        extra = TRUNCATED * (fault == CUT)
        for s in range(4):
            cost[s] = min(cost[s], extra + REROLE + after[NEXT[s]])
            if (s, role) in FOLLOWS:
                cost[s] = min(cost[s], extra + after[role])
    for _ in range(2):  # an inserted turn may need a second one
        cost = [min(cost[s], INSERT + cost[NEXT[s]]) for s in range(4)]
    return tuple(cost)


class BlockTables:
    """Transitions of the normalised cost vectors over every block of codes."""

    END: Vector = (0, 2 * INSERT, INSERT, 0)

    def __init__(self):
        self.vectors, self.number = [self.END], {self.END: 0}
        step: dict[tuple[int, int], tuple[int, int]] = {}
        for v, vector in enumerate(self.vectors):  # grows while new vectors turn up
            for code in ALPHABET:
                found = before(code, vector)
                least = min(found)
                normal = tuple(x - least for x in found)
                if normal not in self.number:
                    self.number[normal] = len(self.vectors)
                    self.vectors.append(normal)
                step[code, v] = self.number[normal], least
        self.blocks: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for block in product(ALPHABET, repeat=BLOCK):
            row = []
            for v in range(len(self.vectors)):
                total = 0
                for code in reversed(block):
                    v, more = step[code, v]
                    total += more
                row.append((v, total))
            self.blocks[block] = row
        self.traces: dict[tuple, tuple[str, int]] = {}  # no more than states times the entries of the table

    def expand(self, block: tuple[int, ...], v: int, state: int) -> tuple[str, int]:
        """The alphabetically first cheapest edits of a block with vector ``v`` behind it, and the state they lead to."""
        behind = [self.vectors[v]]
        for code in reversed(block):
            behind.append(before(code, behind[-1]))
        edits = ""
        for code in block:
            here, after = behind.pop(), behind[-1]
            if code == NO_TURN:
                continue
            while here[state] != DELETE + after[state] and here[state] == INSERT + here[NEXT[state]]:
                edits, state = edits + "I", NEXT[state]
            role, fault = divmod(code, 4)
            if here[state] == DELETE + after[state]:
                edits += "D"
            elif (state, role) in FOLLOWS and here[state] == TRUNCATED * (fault == CUT) + after[role]:
                edits, state = edits + "K", role
            else:
                edits, state = edits + "R", NEXT[state]
        return edits, state

    def repair(self, codes: list[int]) -> tuple[int, str]:
        """Least cost and the alphabetically first edits (Delete, Insert, Keep, Rerole) for the codes of a conversation."""
        codes = [NO_TURN] * (-len(codes) % BLOCK) + codes
        blocks = [tuple(codes[i:i + BLOCK]) for i in range(0, len(codes), BLOCK)]
        v, cost, behind = 0, 0, []
        for block in reversed(blocks):
            behind.append(v)
            v, more = self.blocks[block][v]
            cost += more
        state, edits = START, []
        for block in blocks:
            key = block, behind.pop(), state
            if key not in self.traces:
                self.traces[key] = self.expand(*key)
            part, state = self.traces[key]
            edits.append(part)
        return cost + self.vectors[v][START], "".join(edits) + "I" * (self.END[state] // INSERT)


def _ordered(turns: DataFrame, id_col: str) -> DataFrame:
    """The turns with their place in the conversation: by ``turn``, nulls first, then role and the text's digest."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("turn", F.lit(-2**63)).cast("long").alias("at"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.sha2(text, 256).alias("digest"))


def _code(role: Column, last: Column, copy: Column) -> Column:
    """A turn's code as a hexadecimal digit; ``last`` is its last character that is no white space."""
    initial = F.left(role, F.lit(1))
    number = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    fault = F.when(last == "", BLANK).when(copy > 1, DUPLICATE).when(last.isin(".", "!", "?"), FINE).otherwise(CUT)
    return F.lower(F.hex(number * 4 + fault))


def diagnose(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation: its faults, the least cost of repairing it, and the edits in order (``audit``).

    ``turns`` has ``turn``, ``role`` and ``text`` beside the id. A turn has one fault at most: it is blank, repeats
    role and text of an earlier one, or does not end like a sentence (``truncated``). ``gaps`` are the turn numbers
    missing between the first and the last; ``illegal`` counts neighbours whose roles may not follow each other.
    Null texts and roles count as empty. Turns of one number are ordered by role and digest. A conversation's rows
    are sorted in spans of turn numbers, and only one character per turn comes together, as in the audit itself.
    """
    rows = _ordered(turns, id_col)
    last = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    copy = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("at"))
    spans = (rows.select("id", "turn", "at", "role", "digest", last.alias("last")).withColumn("copy", copy)
             .withColumn("code", _code(F.col("role"), F.col("last"), F.col("copy")))
             .groupBy("id", F.expr(f"at DIV {SPAN}").alias("span"))
             .agg(F.sort_array(F.collect_list(F.struct("at", "role", "digest", "copy", "code"))).alias("rows"),
                  F.min("turn").alias("first"), F.max("turn").alias("last"), F.collect_set("turn").alias("turns"))
             .select("id", "span", "first", "last", F.size("turns").alias("turns"),
                     F.array_join("rows.code", "").alias("codes")))
    whole = spans.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("span", "codes"))).alias("spans"),
        F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("turns"), F.lit(0)).cast("long").alias("gaps"))
    kind = rows.schema["id"].dataType.simpleString()
    tables = BlockTables()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        initials = {ord(f"{c:x}"): " sua"[c // 4] for c in range(16)}
        for b in batches:
            found = []
            for codes in b.column(2).to_pylist():
                roles = codes.translate(initials)
                cost, audit = tables.repair([CODES[ord(c)] for c in codes])
                found.append((*(sum(codes.count(f"{4 * r + fault:x}") for r in range(4)) for fault in (BLANK, DUPLICATE, CUT)),
                              sum(x + y not in ("su", "ua", "au") for x, y in zip(roles, roles[1:])), cost, audit))
            columns = zip(*found) if found else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(1), *(pa.array(c, pa.string() if k == 5 else pa.int64()) for k, c in enumerate(columns))],
                ["id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    return (whole.select("id", "gaps", F.array_join("spans.codes", "").alias("codes"))
            .mapInArrow(run, f"id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")
            .withColumnRenamed("id", id_col))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, str, str, str]]:
    """(id, position, edit, role, text) of every turn left, from rows that follow their conversation's audit."""
    names = {USER: "user", ASSISTANT: "assistant"}
    known = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
    owner, edits, at, state, place = None, "", 0, START, 0

    def inserted() -> Iterator[tuple[object, int, str, str, str]]:
        nonlocal at, state, place
        while edits[at:at + 1] == "I":
            at, state, place = at + 1, NEXT[state], place + 1
            yield owner, place, "I", names[state], ""

    for b in batches:
        for key, audit, role, text in zip(*(b.column(k).to_pylist() for k in range(4))):
            if audit is not None:
                yield from inserted()
                owner, edits, at, state, place = key, audit, 0, START, 0
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                state = known[role[0]] if edit == "K" else NEXT[state]
                place += 1
                yield owner, place, edit, role if edit == "K" else names[state], text
    yield from inserted()


def _with_audits(turns: DataFrame, audits: DataFrame, id_col: str) -> DataFrame:
    """Every conversation's audit, followed by its turns in order; a conversation lies in one partition and is streamed."""
    heads = audits.select(F.col(id_col).alias("id"), F.col("audit"), F.lit(None).cast("string").alias("role"),
                          F.lit(None).cast("string").alias("text"), F.lit(None).cast("long").alias("at"), F.lit("").alias("digest"))
    rows = _ordered(turns, id_col).select("id", F.lit(None).cast("string").alias("audit"), "role", "text", "at", "digest")
    return (heads.unionByName(rows).repartition("id").sortWithinPartitions("id", "at", "role", "digest")
            .select("id", "audit", "role", "text"))


def repaired(turns: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns after the edits in ``audits`` (see ``diagnose``): id, ``position`` from 1, ``edit``, ``role`` and ``text``."""
    rows = _with_audits(turns, audits, id_col)
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        kinds = first.schema.field(0).type, pa.int32(), pa.string(), pa.string(), pa.string()
        left = _edited(chain([first], batches))
        while part := list(islice(left, 1_000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), kinds)],
                                             ["id", "position", "edit", "role", "text"])

    return rows.mapInArrow(run, f"id {kind}, position int, edit string, role string, text string").withColumnRenamed("id", id_col)


def digests(changed: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``repaired_sha256`` per conversation of ``repaired``: its ``role:text`` lines, joined by newlines.

    Reads the rows as ``repaired`` leaves them, in order, and keeps no text longer than a row.
    """
    kind = changed.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, owner, names = None, None, ["id", "repaired_sha256"]
        for b in batches:
            done = []
            for key, position, role, text in zip(*(b.column(k).to_pylist() for k in range(4))):
                if position == 1:
                    if state:
                        done.append((owner, state.hexdigest()))
                    state, owner = hashlib.sha256(), key
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
            kind_of_id = b.schema.field(0).type
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind_of_id), pa.array([d for _, d in done], pa.string())], names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([owner], kind_of_id), pa.array([state.hexdigest()])], names)

    return (changed.select(id_col, "position", "role", "text").mapInArrow(run, f"id {kind}, repaired_sha256 string")
            .withColumnRenamed("id", id_col))


def repair(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``diagnose`` with the digest of every repaired conversation; one from which nothing is left has that of an empty text."""
    report = common.store(diagnose(turns, id_col), "dialogue-audits")
    done = digests(repaired(turns, report, id_col), id_col).withColumnRenamed(id_col, "_id")
    empty = F.sha2(F.lit(""), 256)
    return report.join(done, report[id_col].eqNullSafe(done["_id"]), "left").select(
        *report.columns, F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
