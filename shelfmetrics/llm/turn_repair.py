"""Repair of damaged conversations by the cheapest edits.

A conversation is in order when its roles are an optional system turn and then user and
assistant in turn. Rows are kept, given another role or deleted, and empty turns inserted,
at least total cost; blank rows and repeats always go. Of equally cheap repairs the one
whose audit, the edits' letters in order, sorts first is made.

Costs come from a dynamic program over (row, what the last kept turn was). Its optimal edits
are then ranked by the audits that begin with them: first by one letter, then by 2, 4, 8
letters, each time from the ranks and pointers of half the length. The least rank opens the
repair and the doubled pointers collect it. All conversations of a task go through these
steps at once, and a long one takes as many steps as the logarithm of its length.

Rows are dealt to tasks by ranges of (conversation, turn), so one very long conversation is
shared by many tasks. Where a range cuts a conversation, the tasks hand on costs and roles
through the driver: a few numbers for each task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmetrics.llm.tables import BLANKS, stored

#: The last turn so far: none, system, user or assistant; also the numbers of the role initials s, u and a.
NONE, SYSTEM, USER, ASSISTANT = range(4)
#: The only turn that can be inserted, or given to a row, after each of these.
NEXT = np.array([USER, USER, ASSISTANT, USER])
#: Which turns may follow which.
FOLLOWS = np.array([[False, True, True, False], [False, False, True, False], [False, False, False, True], [False, False, True, False]])
FINE, BLANK, DUPLICATE, TRUNCATED = range(4)
DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their letters
LETTERS = np.array(["D", "I", "K", "R"])
COSTS = np.array([2, 5, 0, 1])
UNFINISHED = 5
NEVER = 1 << 40
#: Cost of ending after each last turn: a lone system or user turn needs more turns.
END = np.array([0, 2 * COSTS[INSERT], COSTS[INSERT], 0])


def least_sums(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Costs over two stretches from the costs over each, by first and last state."""
    return np.min([x[:, :, j, None] + y[:, j, None, :] for j in range(4)], axis=0).clip(max=NEVER)


@dataclass
class Turns:
    """The rows of one task in order. ``role`` and ``fault``: codes as above. ``first``: where each conversation begins."""

    role: np.ndarray
    fault: np.ndarray
    first: np.ndarray

    def __post_init__(self) -> None:
        n = len(self.role)
        self.last = np.append(self.first[1:], n)
        kept = np.isin(self.fault, (FINE, TRUNCATED))
        extra = np.where(self.fault == TRUNCATED, UNFINISHED, 0)
        #: Cost of each edit of a row after each last turn, and the last turn then.
        self.cost = np.full((4, n, 4), NEVER)
        self.cost[DELETE], self.cost[INSERT] = COSTS[DELETE], COSTS[INSERT]
        self.cost[KEEP] = np.where(kept[:, None] & FOLLOWS[:, self.role].T, extra[:, None], NEVER)
        self.cost[REROLE] = np.where(kept, extra + COSTS[REROLE], NEVER)[:, None]
        self.after = np.stack([np.tile(np.arange(4), (n, 1)), np.tile(NEXT, (n, 1)), np.tile(self.role[:, None], (1, 4)), np.tile(NEXT, (n, 1))])

    def costs_to_end(self) -> np.ndarray:
        """For each row, the least cost from each state before it to each state at its conversation's end."""
        n = len(self.role)
        row, inserts = np.full((n, 4, 4), NEVER), np.full((1, 4, 4), NEVER)
        for edit in (DELETE, KEEP, REROLE):
            for state in range(4):
                at = np.arange(n), state, self.after[edit, :, state]
                row[at] = np.minimum(row[at], self.cost[edit, :, state])
        inserts[0, range(4), range(4)] = 0
        inserts[0, range(4), NEXT] = COSTS[INSERT]
        total = least_sums(least_sums(inserts, inserts), row)
        ends, step = np.repeat(self.last, self.last - self.first), 1
        while len(more := np.flatnonzero(np.arange(n) + step < ends)):
            total[more] = least_sums(total[more], total[more + step])
            step *= 2
        return total

    def repairs(self, ends: np.ndarray, begins: np.ndarray, cut: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The least cheapest repair of each conversation.

        ``ends``: cost of each state after its last row; ``begins``: state before its first
        row; ``cut``: whether it goes on in another task. Returns for each edit, in order, the
        conversation's number, the row before or on which it is done, the edit and the state
        after it; and the last state of each conversation.
        """
        n, own = len(self.role), np.repeat(np.arange(len(self.first)), self.last - self.first)
        # a place for each row and one after each conversation; a node is a place and a state
        place, closing = np.arange(n) + own, self.last + np.arange(len(self.first))
        left = np.empty((n + len(self.first), 4), np.int64)
        left[place] = (self.costs_to_end() + ends[own][:, None]).min(axis=2)
        left[closing] = ends
        cost = np.full((4, *left.shape), NEVER)
        head = np.zeros((4, *left.shape), np.int64)
        cost[:, place], cost[INSERT, closing] = self.cost, np.where(cut, NEVER, COSTS[INSERT])[:, None]
        head[:, place] = (place + 1)[None, :, None] * 4 + self.after
        head[INSERT] = np.arange(len(left))[:, None] * 4 + NEXT
        best = (cost < NEVER) & (cost + left.reshape(-1)[head] == left) & (left < NEVER)
        # the optimal edits by node and letter; after them one that stands for the end
        node, letter = np.nonzero(best.reshape(4, -1).T)
        head = head.reshape(4, -1)[letter, node]
        opening = np.full(left.size, len(node))
        opening[node[::-1]] = np.arange(len(node))[::-1]  # edits of a node differ in their letter, so the first is least
        after, rank = np.append(opening[head], len(node)), np.append(letter + 1, 0)
        start = np.flatnonzero(np.isin(node, (self.first + np.arange(len(self.first))) * 4 + begins))
        jumps = [after]
        while True:
            longer = np.unique(rank * (len(rank) + 1) + rank[jumps[-1]], return_inverse=True)[1]
            rank = longer
            if (jumps[-1] == len(node)).all():
                break
            jumps.append(jumps[-1][jumps[-1]])
        start = start[np.lexsort((rank[start], node[start]))]
        path = start[np.append(True, node[start][1:] != node[start][:-1])[: len(start)]]
        for jump in jumps:
            path = np.append(path, jump[path])
            path = path[path < len(node)]
        # in order: by place, and by what is left to do among edits at one place
        path = path[np.lexsort((letter[path] != INSERT, -left.reshape(-1)[node[path]], node[path] // 4))]
        at = node[path] // 4
        conversation = np.searchsorted(closing, at)
        final = begins.copy()
        final[conversation] = head[path] % 4  # the last one stays
        return conversation, at - conversation, letter[path], head[path] % 4, final


def placed(turns: DataFrame) -> DataFrame:
    """The rows in order: ``part`` numbers ranges of them, ``at`` all rows."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")), F.monotonically_increasing_id().alias("received"))
    order = "conv_id", F.asc_nulls_first("turn"), "role", "text", "received"
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("received")
    return stored(ranged.select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"), "*"), "ordered-turns")


def faults(rows: DataFrame) -> DataFrame:
    """part, at, conv_id, role (its code) and fault of each row: the first of blank, seen earlier, or without a final mark."""
    said = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    marked = rows.select("part", "at", "conv_id", "role", said.alias("said"), (~F.col("text").rlike(BLANKS.replace("[", "[^"))).alias("blank"), F.col("text").rlike(rf"[.!?]{BLANKS}*\z").alias("ended"))
    earliest = marked.groupBy("conv_id", "said").agg(F.min("at").alias("earliest"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("at") > F.col("earliest"), DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(FINE)
    role = F.greatest(F.instr(F.lit("sua"), F.substring("role", 1, 1)) * (F.length("role") > 0).cast("int"), F.lit(0))
    return stored(marked.join(earliest, ["conv_id", "said"]).select("part", "at", "conv_id", role.cast("int").alias("role"), fault.cast("int").alias("fault")), "turn-faults")


@dataclass
class Edge:
    """What a task must know of its neighbours. ``before``: role of the row before its first
    one, or -1; ``begins``: state there; ``ends``: costs after its last row; ``cut``: whether
    its last conversation goes on."""

    before: int = -1
    begins: int = NONE
    ends: tuple[int, ...] = tuple(END.tolist())
    cut: bool = False


def _turns(table: pa.Table, only: slice = slice(None)) -> tuple[Turns, np.ndarray]:
    """The rows of a part and their conversations; with ``only``, of its first or last conversation."""
    conv, role, fault = (table.column(c).to_numpy() for c in ("conv_id", "role", "fault"))
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    bounds = np.append(first, len(conv))[only]
    inside = slice(bounds[0], bounds[-1])
    return Turns(role[inside], fault[inside], bounds[:-1] - bounds[0]), conv[inside]


def _edges(rows: DataFrame) -> dict[int, Edge]:
    """The edge of each part whose first or last conversation is cut."""
    def summary(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        (head, a), (tail, b) = _turns(table, slice(0, 2)), _turns(table, slice(-2, None))
        return pa.table({"part": table.column("part")[:1], "first": a[:1], "last": b[:1], "whole": [len(a) == len(table)], "role": tail.role[-1:],
                         "costs": [head.costs_to_end()[0].ravel().tolist()]})

    parts = rows.groupBy("part").applyInArrow(summary, "part int, first long, last long, whole boolean, role int, costs array<long>").orderBy("part").collect()  # a row for each task
    edges = {p.part: Edge() for p in parts}
    for p, after in zip(parts[-2::-1], parts[:0:-1]):
        if p.last == after.first:
            ends = np.array(edges[after.part].ends if after.whole else END)
            costs = (np.array(after.costs).reshape(4, 4) + ends).min(axis=1)
            edges[p.part].ends, edges[p.part].cut = tuple(costs.tolist()), True
            edges[after.part].before = p.role

    def last_states(table: pa.Table) -> pa.Table:
        edge = edges[table.column("part")[0].as_py()]
        tail, _ = _turns(table.sort_by("at"), slice(-2, None))
        found = [int(tail.repairs(np.array([edge.ends]), np.array([s]), np.array([edge.cut]))[-1][0]) for s in range(4)]
        return pa.table({"part": table.column("part")[:1], "states": [found]})

    cut = [k for k, e in edges.items() if e.cut]
    if cut:
        states = {r.part: r.states for r in rows.groupBy("part").applyInArrow(last_states, "part int, states array<long>").collect()}  # a row for each task
        for p, after in zip(parts, parts[1:]):
            if edges[p.part].cut:
                edges[after.part].begins = states[p.part][edges[p.part].begins if p.whole else NONE]
    return edges


def repairs(turns: DataFrame) -> DataFrame:
    """The edits that put each conversation in order.

    ``turns``: conv_id, turn, role, text; other columns play no part. Rows go by turn, nulls
    first, then role and text; null roles and texts are empty, rows without conv_id are left
    out. One row for each edit: conv_id, part and step (their order), edit (D, I, K, R),
    role and text after it (null if deleted), cost, fault of the row (0 none, 1 blank,
    2 seen earlier, 3 truncated) and illegal, whether its role may not follow the one before
    it; both null for inserted turns. Only the first letter of a role counts.
    """
    rows = placed(turns)
    codes = faults(rows)
    edges = _edges(codes)

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        edge = edges[table.column("part")[0].as_py()]
        part, conv = _turns(table)
        ends, begins, cut = np.tile(END, (len(part.first), 1)), np.zeros(len(part.first), np.int64), np.zeros(len(part.first), bool)
        ends[-1], begins[0], cut[-1] = edge.ends, edge.begins, edge.cut
        number, row, edit, state, _ = part.repairs(ends, begins, cut)
        before = np.append(edge.before, part.role[:-1])
        before[part.first[1:]] = -1
        if edge.before < 0:
            before[0] = -1
        illegal = (before >= 0) & ~(FOLLOWS[before, part.role] & (before != NONE))
        own = edit != INSERT
        row = np.minimum(row, len(conv) - 1)
        fault = part.fault[row]
        cost = COSTS[edit] + np.where((fault == TRUNCATED) & ((edit == KEEP) | (edit == REROLE)), UNFINISHED, 0)
        role = np.where((edit == INSERT) | (edit == REROLE), np.array(["", "system", "user", "assistant"])[state], "")
        return pa.table({
            "conv_id": pa.array(conv[part.first][number]), "part": pa.array(np.full(len(row), table.column("part")[0].as_py()), pa.int32()), "step": pa.array(np.arange(len(row))),
            "edit": pa.array(LETTERS[edit]), "new_role": pa.array(role, mask=role == ""), "cost": pa.array(cost),
            "fault": pa.array(fault.astype(np.int32), mask=~own), "illegal": pa.array(illegal[row], mask=~own), "at": pa.array(table.column("at").to_numpy()[row], mask=~own)})

    edits = codes.groupBy("part").applyInArrow(run, "conv_id long, part int, step long, edit string, new_role string, cost long, fault int, illegal boolean, at long")
    texts = rows.select("at", F.col("role").alias("old_role"), "text")
    stays = F.col("edit") != "D"
    return edits.join(texts, "at", "left").select(
        "conv_id", "part", "step", "edit", F.when(stays, F.coalesce("new_role", "old_role")).alias("role"), F.when(stays, F.coalesce("text", F.lit(""))).alias("text"), "cost", "fault", "illegal")


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: what was wrong with it, the audit of its repair and a hash of the result.

    conv_id; gaps (missing turn numbers between the first and the last); blank, duplicate and
    truncated rows; illegal neighbours; cost; audit; repaired_sha256 of the ``role:text``
    lines. The hash needs a whole conversation in one place; ``repairs`` doesn't.
    """
    steps = repairs(turns)
    count = lambda condition: F.count_if(condition)
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    found = steps.groupBy("conv_id").agg(
        *(count(F.col("fault") == code).alias(name) for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))),
        count(F.col("illegal")).alias("illegal"), F.sum("cost").alias("cost"), F.sort_array(F.collect_list(F.struct("part", "step", "edit", line.alias("line")))).alias("steps"))
    numbers = turns.groupBy(F.col("conv_id").alias("of")).agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    lines = F.array_compact(F.col("steps")["line"])
    return found.join(numbers, F.col("conv_id") == F.col("of")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.array_join(F.col("steps")["edit"], "").alias("audit"), F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
