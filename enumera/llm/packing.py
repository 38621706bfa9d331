"""Pack documents into fixed-length sequences that keep every source at its share of the tokens.

The sources are queues of token ids.  Deficit round-robin serves them: every
window adds a source's share to its credit, and the source with the most credit
places its next piece.  Credit or debt passes on to the next window, and to the
next block of windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from enumera.llm.text import map_frames, stored
from enumera.llm.tokens import Encoder, tokenizer_dir
from enumera.session import ship_by_value

ship_by_value(__name__)

#: Tokens of a sequence, of the shortest piece that a source places while it has more, and of a block.
WINDOW, LEAST_PIECE, BLOCK = 2048, 256, 1_000_000
#: The id that ends a document.
END = np.array([1], "<u2").tobytes()

TOKENS = "doc_id long, source string, queue string, ids binary, task int, before long"
PIECES = ("doc_id long, source string, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def _tokenize(folder: str):
    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, task, before = Encoder(folder, special=True), TaskContext.get().partitionId(), {}
        for batch in batches:
            ids = [encoder.encode(text or "") + END for text in batch["text"]]
            at = []
            for queue, x in zip(batch["queue"], ids):
                at.append(before.get(queue, 0))
                before[queue] = at[-1] + len(x) // 2
            yield pd.DataFrame({"doc_id": batch["doc_id"], "source": batch["source"], "queue": batch["queue"], "ids": ids, "task": task, "before": at})

    return tokenize


def _serve(block: int, docs: list, credit: np.ndarray, share: np.ndarray, window: int, least: int) -> Iterator[tuple]:
    """Pieces ``(document, start, end, sequence, offset)`` of one block; ``docs``: (source, tokens) in queue order."""
    queues = [[] for _ in share]
    for k in range(len(docs) - 1, -1, -1):
        queues[docs[k][0]].append(k)
    waiting, placed = np.array([bool(q) for q in queues]), [0] * len(docs)
    sequence, room, credit = block << 24, 0, credit.copy()
    while waiting.any():
        if not room:
            sequence, room = sequence + 1, window
            # Sources that have run out leave their part to the others.
            credit += np.where(waiting, share, 0) * window / share[waiting].sum()
        s = int(np.argmax(np.where(waiting, credit, -np.inf)))
        k = queues[s][-1]
        start = placed[k]
        piece = min(docs[k][1] - start, room, max(least, int(credit[s])))
        yield k, start, start + piece, sequence, window - room
        placed[k], room = start + piece, room - piece
        credit[s] -= piece
        if placed[k] == docs[k][1]:
            queues[s].pop()
            waiting[s] = bool(queues[s])


def _pack(window: int, least: int):
    wanted = to_arrow_schema(StructType.fromDDL(PIECES))

    def pack(key: tuple, rows: pa.Table) -> pa.Table:
        docs = rows.to_pandas(integer_object_nulls=True).sort_values(["at", "doc_id"], kind="stable").reset_index(drop=True)
        names, first = np.unique(docs["queue"].to_numpy(str), return_index=True)
        codes = np.searchsorted(names, docs["queue"].to_numpy(str))
        tokens = docs["ids"].map(len).to_numpy() // 2
        share = docs["share"].to_numpy()[first]
        # What the earlier blocks should have taken of each source, less what they took.
        credit = docs["due"].to_numpy()[first] - docs["at"].to_numpy()[first]
        doc_ids, sources, ids, out = docs["doc_id"].tolist(), docs["source"].tolist(), docs["ids"].tolist(), []
        queue = list(zip(codes.tolist(), tokens.tolist()))
        for k, start, end, sequence, offset in _serve(key[0].as_py(), queue, credit.astype(float), share, window, least):
            piece = ids[k][2 * start : 2 * end]
            crc = zlib.crc32(np.frombuffer(piece, "<u2").astype("<u4").tobytes())
            out.append((doc_ids[k], sources[k], start, end - start, piece, crc, tokens[k], sequence, offset))
        return pa.Table.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), wanted.types)], schema=wanted)

    return pack


def _course(sizes: dict[str, int], shares: dict[str, float]) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """How far the packing is when queues are served to a level, and the level at a point of the packing.

    At level ``v`` every queue has given its share times ``v`` tokens, or all
    that it had.
    """
    levels = sorted({0.0, *(sizes[q] / shares[q] for q in sizes)})
    points = [sum(min(sizes[q], shares[q] * v) for q in sizes) for v in levels]
    legs = list(zip(points, points[1:], levels, levels[1:]))

    def point(level: Column) -> Column:
        return sum((F.least(F.lit(float(sizes[q])), level * shares[q]) for q in sizes), F.lit(0.0))

    def level(point: Column) -> Column:
        return sum((F.least(F.greatest((point - a) / (b - a), F.lit(0.0)), F.lit(1.0)) * (v - u) for a, b, u, v in legs), F.lit(0.0))

    return point, level


def pack_documents(docs: DataFrame, shares: dict[str, float] | None = None, folder: str | None = None,
                   window: int = WINDOW, least_piece: int = LEAST_PIECE, block_tokens: int = BLOCK) -> DataFrame:
    """Cut documents into pieces and lay them into sequences of ``window`` tokens.

    ``shares`` gives each source's part of the tokens; without it every source
    keeps its part of the corpus, so all queues last to the end.  A source that
    runs out leaves its part to the others, down to the last document.  Sources
    not named in ``shares`` form one queue, which gets what the named ones leave
    of the whole, a thousandth at least.

    Each source's documents form one queue.  A document's place in it tells
    which block of about ``block_tokens`` tokens takes it, so blocks are packed
    in parallel, and each begins with the credit that the earlier ones left.
    Only the last sequence of a block is padded.

    Returns one row per piece: its document, its place there (``start``,
    ``length``), its ``ids`` (little-endian 16 bits) with their checksum, and
    its place in the sequence.  A null text counts as empty and packs as one
    end token, and the string of the vocabulary's special token gives that token,
    as its tokenizer has it; null sources share a queue.  An empty table gives no rows.
    """
    source = F.coalesce("source", F.lit(""))
    queue = source if shares is None else F.when(source.isin(list(shares)), source).otherwise("")
    tokens = stored(
        map_frames(docs.select("doc_id", source.alias("source"), queue.alias("queue"), "text"), _tokenize(folder or tokenizer_dir()), TOKENS), "tokens")
    sizes = tokens.groupBy("queue", "task").agg((F.sum(F.octet_length("ids")) / 2).cast("long").alias("n"))
    whole = Window.partitionBy("queue")
    starts = sizes.select("queue", "task", (F.sum("n").over(whole.orderBy("task")) - F.col("n")).alias("base"),
                          F.sum("n").over(whole).alias("all"))
    at = F.col("before") + F.col("base")
    if shares is None:
        total = sizes.agg(F.sum("n")).first()[0] or 1
        starts = starts.withColumn("share", F.col("all") / total)
        # All queues last to the end, so each has given its share at any point.
        block = F.floor(at / F.col("share") / block_tokens)
        due = F.col("block") * F.col("share") * block_tokens
    else:
        parts = {"": max(0.001, 1 - sum(shares.values())), **shares}
        starts = starts.withColumn("share", F.element_at(F.create_map(*[F.lit(x) for item in parts.items() for x in item]), F.col("queue")))
        point, level = _course({r["queue"]: r["n"] for r in sizes.groupBy("queue").agg(F.sum("n").alias("n")).collect()}, parts)
        block = F.floor(point(at / F.col("share")) / block_tokens)
        due = F.least(F.col("all"), F.col("share") * level(F.col("block") * block_tokens))
    # Written first, so that Spark knows its size when it plans the join and needn't shuffle the ids for it.
    starts = stored(starts, "queue-starts")
    placed = tokens.join(starts, ["queue", "task"]).withColumn("at", at).withColumn("block", block).withColumn("due", due)
    return (placed.select("block", "doc_id", "source", "queue", "ids", "at", "due", "share")
            .groupBy("block").applyInArrow(_pack(window, least_piece), PIECES))
