"""Repair of conversations whose turns are missing, repeated, empty, cut off or in the wrong role.

A sound conversation may begin with a system turn; then user and assistant
take turns, and an assistant has the last word. The cheapest edits that make
a conversation sound depend on each turn's role and fault alone, so a
conversation is reduced to a signature, one letter per turn.

Signatures that end alike are repaired alike from there on. Read from their
ends and sorted, they form an automaton in which common endings are shared:
each node holds, for every state the grammar can be in, the least cost to
the end and the edits to take. It is solved once for all conversations that
pass through it, and only the path of the current signature is in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.session import fresh_dir
from farebox.tables import write_parquet

WHITE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# Costs of the edits Rerole, Delete and Insert; Keep is free. What a cut-off turn costs unless deleted.
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What came last: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = {NOTHING: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
AFTER_ROLE = {"user": USER, "assistant": ASSISTANT}

# Signature letters: a role's initial, upper case if the turn is cut off; other roles; turns that must go.
OTHER, MUST_GO = "o", "-"
SOUND_PAIRS = {"su", "ua", "au"}

FAULTS = ("blank", "duplicate", "truncated")
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string"
PLAN = REPORT.replace("signature string", "cost long, audit string")
TURNS = "conv_id long, place long, edit string, role string, text string, sha256 string"


class Choice(NamedTuple):
    cost: int
    edits: str
    state: int


# The end of a conversation, by state: what is still to be inserted.
END = [Choice(0, "", NOTHING), Choice(2 * INSERT, "II", ASSISTANT), Choice(INSERT, "I", ASSISTANT),
       Choice(0, "", ASSISTANT)]


def _prepared(turns: DataFrame) -> DataFrame:
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
                        ).withColumn("digest", F.md5("text"))


def _order() -> list[Column]:
    """Turns by number, those without one first; of one number, by role and the text's checksum."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("digest")]


def choose(letter: str, after: list[Choice]) -> list[Choice]:
    """The best edits for a turn in each state, given the best for what follows.

    A turn is kept, reroled or deleted, possibly behind an inserted one. Of
    equally cheap ways the first in the alphabet counts; the letters of a
    single turn always tell two ways apart.
    """
    def ways(state: int, cost: int, edits: str) -> Iterator[Choice]:
        yield Choice(cost + DELETE + after[state].cost, edits + "D", state)
        if letter != MUST_GO:
            cost += CUT_OFF if letter.isupper() else 0
            role = NEXT_ROLE[state]
            yield Choice(cost + REROLE + after[AFTER_ROLE[role]].cost, edits + "R", AFTER_ROLE[role])
            if letter.lower() == role[0]:
                yield Choice(cost + after[AFTER_ROLE[role]].cost, edits + "K", AFTER_ROLE[role])
            elif letter.lower() == "s" and state == NOTHING:
                yield Choice(cost + after[SYSTEM].cost, edits + "K", SYSTEM)

    return [min([*ways(state, 0, ""), *ways(AFTER_ROLE[NEXT_ROLE[state]], INSERT, "I")]) for state in range(4)]


class Endings:
    """The automaton's path for one signature, from its end; the next signature keeps what both share."""

    def __init__(self):
        self._signature, self._nodes = "", [END]

    def solve(self, reversed_signature: str) -> tuple[int, str]:
        """Least cost and edits of a signature that is given back to front."""
        shared = next((i for i, (a, b) in enumerate(zip(reversed_signature, self._signature)) if a != b),
                      min(len(reversed_signature), len(self._signature)))
        del self._nodes[shared + 1:]
        for letter in reversed_signature[shared:]:
            self._nodes.append(choose(letter, self._nodes[-1]))
        self._signature = reversed_signature
        state, edits = NOTHING, []
        for node in reversed(self._nodes):
            edits.append(node[state].edits)
            state = node[state].state
        return self._nodes[-1][NOTHING].cost, "".join(edits)


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order."""
    current, own = None, None

    def finished() -> dict:
        numbered = own["last"] is not None
        return {"conv_id": current, "gaps": own["last"] - own["first"] + 1 - own["numbers"] if numbered else 0,
                "signature": "".join(reversed(own["letters"])), **{k: own[k] for k in FAULTS}, "illegal": own["illegal"]}

    schema = pa.schema([(n, pa.string() if n == "signature" else pa.int64()) for n in _names(REPORT)])
    for batch in batches:
        out = []
        for conv_id, turn, initial, fault in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault")]):
            if own is None or conv_id != current:
                if own is not None:
                    out.append(finished())
                current = conv_id
                own = dict.fromkeys([*FAULTS, "illegal", "numbers"], 0) | {
                    "first": None, "last": None, "before": None, "letters": []}
            if initial is None:
                continue
            if turn is not None and turn != own["last"]:
                own["first"] = turn if own["first"] is None else own["first"]
                own["last"] = turn
                own["numbers"] += 1
            if own["before"] is not None and own["before"] + initial not in SOUND_PAIRS:
                own["illegal"] += 1
            own["before"] = initial
            if fault:
                own[fault] += 1
            letter = initial if initial in ("s", "u", "a") else OTHER
            own["letters"].append(
                MUST_GO if fault in ("blank", "duplicate") else letter.upper() if fault else letter)
        yield pa.RecordBatch.from_pylist(out, schema)
    if own is not None:
        yield pa.RecordBatch.from_pylist([finished()], schema)


def _names(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endings, last, found = Endings(), None, None
    for batch in batches:
        costs, audits = [], []
        for signature in batch.column("signature").to_pylist():
            if signature != last:
                last, found = signature, endings.solve(signature)
            costs.append(found[0])
            audits.append(found[1])
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c) for c in _names(PLAN)[:-2]], pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
            _names(PLAN))


def repair_plans(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and the cheapest edits that repair it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role or text
    counts as a space. Turns follow by number, those without one first.
    A turn counts for its first fault: blank, duplicate (role and text came
    before) or truncated (no full stop, exclamation or question mark at the
    end). Returns conv_id, gaps (numbers missing between the first and the
    last turn), the number of turns with each fault, illegal (neighbours
    whose roles can't follow each other), cost and audit: the initials of the
    edits Keep, Rerole, Delete and Insert in order. Of equally cheap ways the
    first in the alphabet counts.

    ``conversations`` may name further ones (``conv_id``) that have lost all
    turns; they get zeros. Turns without a conv_id are one conversation.
    """
    turns = _prepared(turns)
    shown = F.rtrim("text", F.lit(WHITE))
    turns = turns.select("conv_id", "turn", "role", "digest", F.substring("role", 1, 1).alias("initial"),
                         F.when(shown == "", "blank").when(~F.substring(shown, -1, 1).isin(*SENTENCE_ENDS), "truncated")
                         .alias("fault"))
    if conversations is not None:
        turns = turns.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct(),
                                  allowMissingColumns=True)
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())) > 1
    reports = (turns.repartition("conv_id")
               .withColumn("fault", F.when(F.col("fault") == "blank", "blank").when(again, "duplicate").otherwise(F.col("fault")))
               .sortWithinPartitions("conv_id", *_order())
               .select("conv_id", "turn", "initial", "fault").mapInArrow(_reports, REPORT))
    folder = fresh_dir(turns.sparkSession, "repairs")
    reports = write_parquet(reports, f"{folder}/reports")
    # The conversation's id splits a signature that very many share.
    return write_parquet(reports.repartitionByRange("signature", "conv_id").sortWithinPartitions("signature", "conv_id")
                         .mapInArrow(_plans, PLAN), f"{folder}/plans")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry out each conversation's edits; its audit comes before its turns."""
    schema = pa.schema([(n, pa.int64() if n in ("conv_id", "place") else pa.string()) for n in _names(TURNS)])
    audit, at, place, length, role, digest = "", 0, 0, 0, None, None
    for batch in batches:
        out = []

        def add(conv_id: int | None, edit: str, own_role: str, text: str) -> None:
            nonlocal place, role
            digest.update(f"{chr(10) if place else ''}{own_role}:{text}".encode())
            place, role = place + 1, own_role
            out.append((conv_id, place, edit, own_role, text, digest.hexdigest() if place == length else None))

        def insert(conv_id: int | None) -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                add(conv_id, "I", expected(), "")
                at += 1

        def expected() -> str:
            return "assistant" if role and role[0] == "u" else "user"

        for conv_id, plan, own_role, text in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")]):
            if plan is not None:
                audit, at, place, role, digest = plan, 0, 0, None, hashlib.sha256()
                length, end = len(audit) - audit.count("D"), len(audit.rstrip("I"))
                continue
            insert(conv_id)
            edit = audit[at]
            at += 1
            if edit != "D":
                add(conv_id, edit, own_role if edit == "K" else expected(), text)
            if at == end:
                insert(conv_id)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, field.type) for column, field in zip(zip(*out) if out else [[]] * len(schema), schema)],
            schema=schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of ``repair_plans`` after their edits, with new places from 1 on.

    Inserted turns have an empty text. ``sha256`` stands in a conversation's
    last turn only: the digest of its ``role:text`` lines. A conversation is
    read in one go, since its digest can't be split; only one turn of it is
    in memory at a time.
    """
    turns = _prepared(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .select("conv_id", "audit", "role", "text").mapInArrow(_edited, TURNS))
