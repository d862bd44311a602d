"""Repairs the structure of chat transcripts with the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user's and an assistant's turn.  One pass over the turns keeps, for each role that
the conversation may have reached, the cheapest list of edits so far (its audit).
Audits grow by one letter at a time and share their beginnings as linked nodes.

Of equally cheap audits the first in ASCII order wins.  Every node knows a rolling
hash of its letters and the nodes 1, 2, 4, ... letters before it, so the place where
two audits part is found in a few jumps; letters are compared where hashes agree.
"""

from __future__ import annotations

import hashlib
import os.path
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.session import ensure_importable

#: Costs of the edits, and what a truncated turn costs that is not deleted.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: What a conversation has reached: nothing, its system turn, a user's turn or an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow each of them (besides the system turn at the start).
NEXT = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
IN_ORDER = {"su", "ua", "au"}
WHITE = " \t\n\x0b\x0c\r"
#: The rolling hash, and the letters of an audit from which on its settled part is put aside.
FACTOR, PRIME = 1_000_003, (1 << 61) - 1
SETTLED = 4096


class Audit:
    """A list of edits: its last letter, and links to the audits that it continues."""

    __slots__ = ("back", "hash", "length", "letter")

    def __init__(self, before: Audit | None = None, letter: str = ""):
        self.letter, self.back = letter, []
        self.length = self.hash = 0
        if before is not None:
            self.length = before.length + 1
            self.hash = (before.hash * FACTOR + ord(letter)) % PRIME
            while before is not None:  # 1, 2, 4, ... letters back
                self.back.append(before)
                k = len(self.back) - 1
                before = before.back[k] if k < len(before.back) else None

    def first(self, length: int) -> Audit:
        """The audit of the first letters."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def __str__(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))

    def same(self, other: Audit) -> bool:
        """Whether two audits of one length and hash have the same letters; reads back to where they are one."""
        one, two = self, other
        while one is not two:
            if one.letter != two.letter:
                return False
            one, two = one.back[0], two.back[0]
        return True

    def __lt__(self, other: Audit) -> bool:
        """ASCII order: that of the letters after the longest common beginning."""
        shared = min(self.length, other.length)
        one, two = self.first(shared), other.first(shared)
        if one is not two and one.hash != two.hash:
            for k in reversed(range(len(one.back))):
                if k < len(one.back) and one.back[k].hash != two.back[k].hash:
                    one, two = one.back[k], two.back[k]
            if one.back[0].same(two.back[0]):
                return one.letter < two.letter
        elif one.same(two):
            return self.length < other.length
        return str(self) < str(other)  # equal hashes of different letters


class Path:
    """The cheapest edits that lead to a role, and the digest of what they leave."""

    __slots__ = ("audit", "cost", "digest", "empty")

    def __init__(self, cost: int, audit: Audit, digest, empty: bool):
        self.cost, self.audit, self.digest, self.empty = cost, audit, digest, empty


def cheapest(ways: list[tuple[int, Path, str, str | None]]) -> Path:
    """The best of some edits, each given as cost, path before, letter and the line that it leaves."""
    cost = min(way[0] for way in ways)
    tied = [(Audit(path.audit, letter), path, line) for own, path, letter, line in ways if own == cost]
    audit, path, line = min(tied, key=lambda way: way[0])
    if line is None:
        return Path(cost, audit, path.digest, path.empty)
    digest = path.digest.copy()
    digest.update(("" if path.empty else "\n").encode() + line.encode("utf-8", "surrogatepass"))
    return Path(cost, audit, digest, False)


class Conversation:
    """Repairs one conversation, whose turns are added in order."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.turns: list[int] = []  # the first and the last
        self.different_turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial: str | None = None
        self.settled: list[str] = []
        self.limit = SETTLED
        self.paths = {START: Path(0, Audit(), hashlib.sha256(), True)}
        self._insert()

    def add(self, turn: int | None, role: str, text: str, again: bool) -> None:
        """Add a turn; ``again`` says that an earlier one has the same role and text."""
        if turn is not None and self.turns[-1:] != [turn]:
            self.turns = [*self.turns[:1], turn]
            self.different_turns += 1
        if self.initial is not None and self.initial + role[:1] not in IN_ORDER:
            self.illegal += 1
        self.initial = role[:1]
        seen = text.rstrip(WHITE)
        cut = bool(seen) and not again and seen[-1] not in ".!?"
        self.blank += not seen
        self.duplicate += bool(seen) and again
        self.truncated += cut
        self._edit(role, text, bool(seen) and not again, TRUNCATED if cut else 0)
        self._insert()
        if max(path.audit.length for path in self.paths.values()) >= self.limit:
            self._settle()

    def _edit(self, role: str, text: str, may_stay: bool, extra: int) -> None:
        found: dict[int, list[tuple[int, Path, str, str | None]]] = {}
        for reached, path in self.paths.items():
            found.setdefault(reached, []).append((path.cost + DELETE, path, "D", None))
            if may_stay:
                own, following = INITIALS.get(role[:1]), NEXT[reached]
                if own == following or (own == SYSTEM and reached == START):
                    found.setdefault(own, []).append((path.cost + extra, path, "K", f"{role}:{text}"))
                line = f"{NAMES[following]}:{text}"
                found.setdefault(following, []).append((path.cost + REROLE + extra, path, "R", line))
        self.paths = {reached: cheapest(ways) for reached, ways in found.items()}

    def _insert(self) -> None:
        """Insert empty turns wherever that is the cheapest way to a role."""
        changed = True
        while changed:
            changed = False
            for reached, path in list(self.paths.items()):
                following, cost = NEXT[reached], path.cost + INSERT
                held = self.paths.get(following)
                if held is None or cost < held.cost or (cost == held.cost and Audit(path.audit, "I") < held.audit):
                    self.paths[following] = cheapest([(cost, path, "I", f"{NAMES[following]}:")])
                    changed = True

    def _settle(self) -> None:
        """Put aside the letters that all audits begin with, which can't change any more."""
        audits = {reached: str(path.audit) for reached, path in self.paths.items()}
        shared = len(os.path.commonprefix(list(audits.values())))
        self.settled.append(next(iter(audits.values()))[:shared])
        start, nodes = Audit(), {}
        for reached, letters in audits.items():
            node = start
            for letter in letters[shared:]:
                node = nodes.setdefault((node, letter), Audit(node, letter))
            self.paths[reached].audit = node
        self.limit = SETTLED + 2 * max(path.audit.length for path in self.paths.values())

    def result(self) -> tuple:
        """One row of the report."""
        ends = [self.paths[reached] for reached in (START, ASSISTANT) if reached in self.paths]
        best = min(ends, key=lambda path: (path.cost, path.audit))
        gaps = self.turns[-1] - self.turns[0] + 1 - self.different_turns if self.turns else 0
        audit = "".join([*self.settled, str(best.audit)])
        faults = self.blank, self.duplicate, self.truncated, self.illegal
        return self.conv_id, gaps, *faults, best.cost, audit, best.digest.hexdigest()


COLUMNS = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Report the faults of every conversation and its cheapest repair.

    ``turns`` needs conv_id, turn, role and text; other columns are not read.  Rows
    go by turn, null ones first, then by role and text; a null role or text reads
    as one space.  Keeping a turn costs nothing (K), giving it the role user or
    assistant 3 (R), deleting it 4 (D) and inserting an empty turn 3 (I).  Blank
    turns and those that repeat the role and text of an earlier one must go; a
    truncated one, which lacks its final ``.``, ``!`` or ``?``, costs 3 if it stays.

    Returns per conversation: conv_id; gaps (missing numbers between the first and
    the last turn); how many turns are blank, duplicate or truncated (each counts
    for its first fault); illegal (neighbours whose roles can't follow each other);
    cost and audit (the edits' letters in order, the first in ASCII order of the
    cheapest); repaired_sha256 (of the repaired ``role:text`` lines).  ``conv_ids``
    names conversations to report even if they have no turn: with zeros and an empty
    audit.  A null conv_id is a conversation of its own, and an empty table gives an
    empty result.

    The digest of a conversation depends on all its text in order, so one task reads
    it as a stream; of its turns it holds one letter each and the unsettled edits.
    """
    ensure_importable(turns.sparkSession)

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            for conv_id, turn, role, text, again in batch.itertuples(index=False, name=None):
                conv_id = None if pd.isna(conv_id) else conv_id
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        done.append(current.result())
                    current = Conversation(conv_id)
                current.add(None if pd.isna(turn) else int(turn), role, text, again)
            yield pd.DataFrame(done, columns=COLUMNS)
            done = []
        if current is not None:
            yield pd.DataFrame([current.result()], columns=COLUMNS)

    id_type = turns.schema["conv_id"].dataType
    text = [F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]
    # One shuffle by conversation serves the search for repeats and the repair.
    dealt = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *text).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = dealt.withColumn("again", F.row_number().over(earlier) > 1).sortWithinPartitions(
        "conv_id", "turn", "role", "text"
    )
    # As text, ids and turns are exact in pandas.
    rows = ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "again")
    counts = ", ".join(f"{c} long" for c in COLUMNS[1:7])
    repaired = rows.mapInPandas(repair, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    repaired = repaired.withColumn("conv_id", F.col("conv_id").cast(id_type))
    if conv_ids is None:
        return repaired
    wanted = conv_ids.select(F.col("conv_id").alias("wanted")).distinct()
    joined = wanted.join(repaired, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
    nothing = {**dict.fromkeys(COLUMNS[1:7], 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return joined.withColumn("conv_id", F.col("wanted")).select(*COLUMNS).na.fill(nothing, COLUMNS[1:])
