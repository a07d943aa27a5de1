"""Chat formatting: repair the order of roles at least cost, then render.

Templates accept a system turn only first, then user and assistant in turn.
For each conversation, dynamic programming over these rules finds the cheapest
mix of merging a turn into the one before, giving it another role, and putting
an empty turn in between. Conversations of equal roles share one solution.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "bot": "assistant", "gpt": "assistant",
           "model": "assistant", "ai": "assistant", "developer": "system"}
#: What may follow what; None is the start. A conversation may end after any turn but system.
FOLLOWS = {None: ("system", "user"), "system": ("user",), "user": ("assistant",),
           "assistant": ("user",)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 2, 3, 5, 1

START, END = "<|", "|>"


@lru_cache(maxsize=100_000)
def repair(roles: tuple[str, ...]) -> tuple[int, tuple[tuple[str, tuple[int, ...]], ...]]:
    """Least cost, and the repaired turns: role and numbers of the turns in it (none: empty)."""
    # by role of the last turn so far: cost, and the steps as a linked list
    best: dict = {None: (0, None)}
    for number, role in enumerate(roles):
        after: dict = {}
        for last, (cost, steps) in best.items():
            for new in ROLES:
                price = cost + (0 if new == role else RELABEL if role in ROLES else NAME_UNKNOWN)
                if new == last:
                    moves = [(price + MERGE, (steps, (None, number)))]
                elif new in FOLLOWS[last]:
                    moves = [(price, (steps, (new, number)))]
                else:
                    moves = [(price + INSERT, ((steps, (between, None)), (new, number)))
                             for between in FOLLOWS[last] if new in FOLLOWS[between]]
                for move in moves:
                    if new not in after or move[0] < after[new][0]:
                        after[new] = move
        best = after
    if "system" in best:  # never the end: an empty user turn follows
        cost, steps = best.pop("system")
        if "user" not in best or cost + INSERT < best["user"][0]:
            best["user"] = (cost + INSERT, (steps, ("user", None)))
    cost, steps = min(best.values(), key=lambda x: x[0])
    back = []
    while steps:
        steps, step = steps
        back.append(step)
    turns: list[tuple[str, list[int]]] = []
    for role, number in reversed(back):
        if role:
            turns.append((role, []))
        if number is not None:
            turns[-1][1].append(number)
    return cost, tuple((role, tuple(numbers)) for role, numbers in turns)


def render(turns: list[tuple[str, str]]) -> str:
    """Turns as text, with marks that the turns' own texts can't imitate."""
    return "".join(f"{START}{role}{END}\n{text.replace(START, '< |')}\n{START}end{END}\n"
                   for role, text in turns)


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """A row for each conversation: its key, rendered text, cost of repair, turns before and after.

    Exact repeats of a turn count once; other turns with the same number, and
    those without one (last), follow in order of role and text. Null texts are
    empty, roles that are null or unknown take the role that fits. Rows without
    a conversation's key are left out. A conversation becomes one text, so it
    has to fit in one task.
    """
    name = F.lower(F.trim(F.coalesce(role, F.lit(""))))
    known = F.create_map(*[F.lit(x) for pair in ALIASES.items() for x in pair])
    rows = turns.select(
        F.col(conversation).alias("c"),
        F.struct(F.col(turn).isNull().alias("last"), F.col(turn).alias("turn"),
                 F.coalesce(known[name], name).alias("role"),
                 F.coalesce(text, F.lit("")).alias("text")).alias("t")).filter("c is not null")
    grouped = rows.groupBy("c").agg(F.sort_array(F.collect_set("t")).alias("t")).select(
        "c", F.col("t.role").alias("roles"), F.col("t.text").alias("texts"))

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for roles, texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                cost, plan = repair(tuple(roles))
                out.append((render([(r, "\n\n".join(texts[i] for i in own)) for r, own in plan]),
                            cost, len(roles), len(plan)))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.string()),
                 *[pa.array(c, pa.int32()) for c in columns[1:]]],
                ["c", "chat", "cost", "turns_in", "turns_out"])

    return grouped.mapInArrow(repaired, f"c {dict(turns.dtypes)[conversation]}, chat string, "
                              "cost int, turns_in int, turns_out int"
                              ).withColumnRenamed("c", conversation)


def formatted_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """``format_chats`` of all conversations."""
    return format_chats(spark.read.parquet(f"{base_dir}/conversations.parquet"))
