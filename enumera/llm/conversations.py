"""Conversations as prefix trees: turns that several conversations begin with are stored once.

The conversations of a tree lie in one sequence, depth first.  Every turn is a
node with its token ids, its position ids (as if its own conversation stood
alone) and the intervals of the sequence that it attends to: its ancestors.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enumera.llm.text import map_frames
from enumera.llm.tokens import Encoder, tokenizer_dir
from enumera.session import ship_by_value

ship_by_value(__name__)

OPEN, CLOSE = "### ", "</turn>\n"
#: Tokens and conversation ends that a sequence may hold before the next conversation opens another one.
SEQUENCE_SIZE = 65_536

SEQUENCES = (
    "sequence_id long, ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<parent:int,start:int,end:int,attends:array<struct<start:int,end:int>>>>, "
    "ends array<struct<conv_id:long,node:int>>"
)


def escape(text: str) -> str:
    """Break every control string of the template inside ``text``; :func:`unescape` restores it."""
    return re.sub(r"\\|(?<=#)#|(?<=<)/(?=turn>)", lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return re.sub(r"(?s)\\(.)", r"\1", text)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Header, body and end of a turn, which reads ``### role: text</turn>`` and a line feed."""
    return f"{OPEN}{escape(role).replace(':', chr(92) + ':')}: ", escape(text), CLOSE


def parse_turn(formatted: str) -> tuple[str, str]:
    """The role and the text of a formatted turn."""
    role, body = re.fullmatch(r"(?s)### ((?:[^\\:]|\\.)*): (.*)</turn>\n", formatted).groups()
    return unescape(role), unescape(body)


class _Tree:
    """The sequence being filled: token ids so far, its nodes and the path to the last conversation."""

    def __init__(self):
        self.ids, self.positions, self.mask = [], [], []
        self.size, self.nodes, self.ends, self.path = 0, [], [], []

    def add(self, turn: tuple[str, str], encoder: Encoder) -> None:
        header, body, end = (np.frombuffer(encoder.encode(x), "<u2") for x in format_turn(*turn))
        ids = np.concatenate([header, body, end])
        attends, position = [], 0
        for _, above in self.path:
            start, stop = self.nodes[above]["start"], self.nodes[above]["end"]
            position += stop - start
            if attends and attends[-1]["end"] == start:
                attends[-1]["end"] = stop
            else:
                attends.append({"start": start, "end": stop})
        self.nodes.append({"parent": self.path[-1][1] if self.path else -1, "start": self.size,
                           "end": self.size + len(ids), "attends": attends})
        self.path.append((turn, len(self.nodes) - 1))
        mask = np.zeros(len(ids), bool)
        mask[len(header) : len(header) + len(body)] = turn[0] == "assistant"
        self.ids.append(ids.astype(np.int32))
        self.positions.append(np.arange(position, position + len(ids), dtype=np.int32))
        self.mask.append(mask)
        self.size += len(ids)


def _build(folder: str):
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, tree, done, held = Encoder(folder), _Tree(), [], 0
        sequence = TaskContext.get().partitionId() << 33

        def frame() -> pd.DataFrame:
            return pd.DataFrame([(sequence + k, np.concatenate(t.ids), np.concatenate(t.positions),
                                  np.concatenate(t.mask), t.nodes, t.ends) for k, t in enumerate(done)],
                                columns=["sequence_id", "ids", "position_ids", "loss_mask", "nodes", "ends"])

        for batch in batches:
            for conv_id, roles, texts in zip(batch["conv_id"], batch["roles"], batch["texts"]):
                turns = list(zip(roles, texts))
                shared = 0
                while shared < min(len(turns), len(tree.path)) and tree.path[shared][0] == turns[shared]:
                    shared += 1
                if tree.ends and (not shared or tree.size + len(tree.ends) >= SEQUENCE_SIZE):
                    done.append(tree)
                    held += tree.size
                    tree, shared = _Tree(), 0
                del tree.path[shared:]
                for turn in turns[shared:]:
                    tree.add(turn, encoder)
                tree.ends.append({"conv_id": conv_id, "node": tree.path[-1][1]})
                if held >= 16 * SEQUENCE_SIZE:
                    yield frame()
                    sequence, done, held = sequence + len(done), [], 0
        if tree.ends:
            done.append(tree)
        if done:
            yield frame()

    return build


def prefix_trees(turns: DataFrame, folder: str | None = None) -> DataFrame:
    """Merge conversations that begin with the same turns and write each shared turn once.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Conversations are sorted by their path of turns over range
    partitions, so those with shared beginnings follow each other, and even a
    first turn that a third of them share spreads over many tasks.  A
    sequence holds one tree.  Where a tree goes on in another sequence, the
    turns above the cut open that one again, as nothing attends across
    sequences.

    Null roles and texts count as empty.  Repeated rows stay, ties in
    ``turn`` go by role and text, and rows without ``conv_id`` form one
    conversation.  An empty table gives no rows.
    """
    conversations = (
        turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                                         F.coalesce("text", F.lit("")).alias("text")).alias("row"))
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
        .select("conv_id", F.col("rows.role").alias("roles"), F.col("rows.text").alias("texts"),
                F.transform("rows", lambda t: F.md5(F.concat_ws("\0", t["role"], t["text"]).cast("binary"))).alias("path"))
    )
    ordered = conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return map_frames(ordered.drop("path"), _build(folder or tokenizer_dir()), SEQUENCES)


def _read(folder: str):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(folder)
        for batch in batches:
            out = []
            for ids, mask, nodes, ends in zip(batch["ids"], batch["loss_mask"], batch["nodes"], batch["ends"]):
                seen = []
                for node in nodes:
                    at = slice(node["start"], node["end"])
                    formatted = encoder.decode(ids[at].tolist())
                    role, text = parse_turn(formatted)
                    loss = unescape(encoder.decode(ids[at][mask[at].astype(bool)].tolist()))
                    above = seen[node["parent"]] if node["parent"] >= 0 else (0, hashlib.sha256(), 0, hashlib.sha256(), 0)
                    whole, lost = above[1].copy(), above[3].copy()
                    whole.update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                    lost.update(loss.encode("utf-8", "surrogatepass"))
                    seen.append((above[0] + 1, whole, above[2] + len(loss), lost, above[4] + len(formatted)))
                for end in ends:
                    n, whole, chars, lost, length = seen[end["node"]]
                    out.append((end["conv_id"], n, whole.hexdigest(), chars, lost.hexdigest(), length))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"], dtype=object)

    return read


def conversation_digests(trees: DataFrame, folder: str | None = None) -> DataFrame:
    """Read every conversation back out of its tree: turns, and the text under the loss mask, as digests."""
    return map_frames(
        trees, _read(folder or tokenizer_dir()),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
