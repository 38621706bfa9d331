"""Token ids as ORC files: sorted by document, with run-length encoded integers, row indexes and Bloom filters.

A reader splits the files at their stripes, and finds single documents by the
stripes' statistics and Bloom filters without reading the others.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, CharDelimiterSplit

from enumera.llm.tokens import tokenizer_dir
from enumera.session import ship_by_value

ship_by_value(__name__)

VOCABULARY = "word_bpe_49k.json"
#: Letters of plain words: each is one character in every normal form but for its case.
WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: A piece before a space: the plain word that it begins with, if an ASCII character follows that, and the rest.
PIECE = re.compile(rf"(?:({WORD.pattern}+)(?=[\0-\x7f]))?([^ ]*) ")
#: The id that ends a document, and pieces of text remembered by one task.
END, REMEMBERED_PIECES = 1, 500_000
#: Bytes of text that a task splits at once, and new words that it encodes together.
SLICE_BYTES, TOGETHER = 8 << 20, 10_000
#: Bytes of a stripe, rows between two entries of its index, and columns with a Bloom filter.
ORC = {"compression": "zstd", "orc.stripe.size": str(64 << 20), "orc.create.index": "true", "orc.row.index.stride": "10000",
       "orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01"}


COLUMNS = "doc_id long, ids array<int>, part int, upto long"


class WordEncoder(dict):
    """Token ids of texts in the word vocabulary, as 16-bit integers (it has 49,408 entries).

    No token spans white space, nor the end of a run of letters and an ASCII
    character behind it.  So each distinct piece of many texts is looked at
    once, apart from the punctuation that follows its letters; words are
    remembered in lower case, and new ones are encoded together.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        # How the vocabulary writes each letter of a plain word, which needs no other normalisation.
        self.letters = {ord(c): spelled.pre_tokenize_str(c)[0][0] for c in map(chr, range(256)) if WORD.fullmatch(c)}
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = CharDelimiterSplit(" ")
        # The tokens that end a word.
        self.last = np.zeros(1 << 16, bool)
        self.last[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = array("H", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return ids

    def _learn(self, words: set[str]) -> None:
        """Encode those of the plain words in lower case that aren't remembered."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > REMEMBERED_PIECES:
            known = {w: self[w] for w in words if w in self}
            self.clear()
            self.update(known)
        for k in range(0, len(new), TOGETHER):
            some = new[k : k + TOGETHER]
            ids = np.array(self.plain.encode_batch_fast([" ".join(some).translate(self.letters)], add_special_tokens=False)[0].ids, np.uint16)
            ends, ids = (2 * np.flatnonzero(self.last[ids]) + 2).tolist(), ids.tobytes()
            self.update(zip(some, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))

    def encode_all(self, texts: pa.Array, behind: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
        """``(ids of all texts, where each text's ids end)``; the ids ``behind`` follow every text, and null texts are empty."""
        parts = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = pc.list_flatten(parts).dictionary_encode()
        pieces = [(word.lower(), rest) for word, rest in PIECE.findall(" ".join(coded.dictionary.to_numpy(zero_copy_only=False)) + " ")]
        self._learn({word for word, _ in pieces if word})
        ids = [self[word] + self[rest] if rest else self[word] for word, rest in pieces] + [array("H", behind).tobytes()]
        last = np.cumsum(pc.list_value_length(parts).to_numpy(), dtype=np.int64)
        order = np.insert(coded.indices.to_numpy(), last, len(ids) - 1)
        bounds = np.cumsum([0, *map(len, ids)]) // 2
        spelled = pa.LargeListArray.from_arrays(bounds, np.frombuffer(b"".join(ids), np.uint16)).take(pa.array(order))
        return pc.list_flatten(spelled).to_numpy(), spelled.offsets.to_numpy()[last + np.arange(1, len(last) + 1)]

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text]))[0].tobytes()


def _encode(path: str, kept: Broadcast):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker keeps its copy of a broadcast value, so the pieces that one task has encoded serve the next one.
        if "encoder" not in kept.value:
            kept.value["encoder"] = WordEncoder(path)
        encoder, part, before = kept.value["encoder"], TaskContext.get().partitionId(), 0
        for batch in batches:
            size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(size // SLICE_BYTES)) + 1).tolist(), len(size)]
            for first, last in zip(cuts, cuts[1:]):
                ids, ends = encoder.encode_all(batch["text"][first:last], (END,))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"][first:last], lists, pa.array(np.full(len(ends), part, np.int32)), pa.array(before + ends)],
                                                 ["doc_id", "ids", "part", "upto"])
                before += len(ids)

    return encode


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> str:
    """Write the token ids of every text to ORC files below ``path``, in the order of ``doc_id``.

    Files have the columns ``doc_id``, ``ids`` (with :data:`END` behind each
    text), ``part`` (the file's number) and ``upto`` (ids in the file up to the
    document's end).  Each task writes one range of documents.

    ``vocabulary`` is the path of a tokenizer file.  Null texts count as empty,
    repeated rows are written each, rows without ``doc_id`` come first, other
    columns are left out, and texts may have any length.
    """
    order = ["doc_id", F.xxhash64("text")]
    encode = _encode(vocabulary or os.path.join(tokenizer_dir(), VOCABULARY), docs.sparkSession.sparkContext.broadcast({}))
    encoded = (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInArrow(encode, COLUMNS))
    encoded.write.options(**ORC).orc(path)
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)``: every document's ids, and how many ids lie before it in all files.

    A condition on ``doc_id`` reads only the stripes that may hold it.
    """
    rows = spark.read.schema(COLUMNS).orc(path)
    # One row per file.
    sizes = rows.groupBy("part").agg(F.max("upto").alias("n"))
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    return rows.join(F.broadcast(starts), "part").select("doc_id", (F.col("base") + F.col("upto") - F.size("ids")).alias("start"), "ids")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["ids"]
        values, at = np.asarray(ids.values, "<u4"), ids.offsets.to_numpy()
        crc = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["start"], pa.array(np.diff(at).astype(np.int64)), pa.array(crc, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_digests(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by their number and the checksum of them as little-endian 32-bit integers."""
    return tokens.select("doc_id", "start", "ids").mapInArrow(_digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
