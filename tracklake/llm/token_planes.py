"""Token ids in a compact binary table: byte planes, compressed per block.

Documents are encoded in id order and their token ids, each document closed
by an end id, form one long stream.  The stream is cut into segments of whole
documents and those into blocks of 65,536 ids.  A block of 32-bit ids is
transposed into four byte planes (all low bytes, then all second bytes, ...),
and each plane is compressed on its own with zstandard: the high planes are
almost constant and vanish, the low ones compress better than mixed bytes.

A token table is a folder of two Parquet tables, which Spark commits, so a
lost task is simply written again:

* ``segments``: part, segment, offset (ids before it in its part), doc_ids,
  n_tokens (per document) and blocks, each with n_ids and its four planes;
* ``index``: one row per segment with its part, first and last id, and
  ``start``, the number of ids before it in the whole stream.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 19
END_ID = 2
# Encoded pieces that a worker remembers, about 120 MB.
REMEMBERED = 600_000

# White space after a space, or a space that ends the text.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_BLOCKS = "array<struct<n_ids int, planes array<binary>>>"


class Encoder:
    """Encodes texts by a ``tokenizers`` definition, remembering repeated pieces.

    The byte-level vocabulary's split pattern always starts a new token at a
    space that no white space follows, so a text cut before each single space
    encodes piece by piece to the same ids.  Pieces not met before are joined
    and encoded together; the tokens that begin with a space tell them apart.
    Where white space runs on after a space, the text is encoded whole.  A
    control token's name inside a text gets that token's id, as in a plain call.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        # The byte-level alphabet writes a space as this letter.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.known: dict[str, bytes] = {}

    def whole(self, text: str) -> np.ndarray:
        """Return the ids of one text, encoded in one go."""
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that each follow a space."""
        ids = self.whole(" " + " ".join(pieces))
        starts = (4 * np.flatnonzero(self.begins[ids])).tolist()
        data = ids.tobytes()
        self.known.update(zip(pieces, map(data.__getitem__, map(slice, starts, starts[1:] + [len(data)]))))

    def __call__(self, text: str) -> np.ndarray:
        """Return the ids of one text."""
        if _SPACE_RUN.search(text):
            return self.whole(text)
        first, *pieces = text.split(" ")
        missing = set(pieces).difference(self.known)
        if len(self.known) + len(missing) > REMEMBERED:
            self.known.clear()
            missing = set(pieces)
        if missing:
            self.learn(list(missing))
        return np.concatenate([self.whole(first), np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4")])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The worker's encoder, which later tasks find with what it remembers."""
    return Encoder(definition)


def pack(ids: np.ndarray) -> list[dict]:
    """Cut ids into blocks and compress each block's four byte planes."""
    compress = zstandard.ZstdCompressor(level=3).compress
    blocks = []
    for i in range(0, len(ids), BLOCK_IDS):
        block = np.ascontiguousarray(ids[i : i + BLOCK_IDS].astype("<u4"))
        planes = block.view(np.uint8).reshape(-1, 4).T
        blocks.append({"n_ids": len(block), "planes": [compress(p.tobytes()) for p in planes]})
    return blocks


def unpack(blocks: list[dict]) -> np.ndarray:
    """Return the ids of packed blocks."""
    expand = zstandard.ZstdDecompressor().decompress
    parts = [
        np.stack([np.frombuffer(expand(p), np.uint8) for p in b["planes"]], axis=1).reshape(-1).view("<u4")
        for b in blocks
    ]
    return np.concatenate(parts) if parts else np.empty(0, "<u4")


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text: str = "text",
    end_id: int = END_ID,
) -> None:
    """Encode every text and write the token table to ``path``.

    Null and empty texts hold the end id alone, and bytes that aren't UTF-8
    count as replacement characters.  Null ids come first, and
    repeated ids keep a fixed order by text.  No rows write an empty table.
    The tokenizer file is shipped to the tasks as bytes.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        shipped = spark.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = T.StructType.fromDDL(
        f"part int, segment int, offset bigint, n_ids bigint, doc_ids array<{id_type}>, n_tokens array<bigint>, blocks {_BLOCKS}"
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shipped.value)
        part = TaskContext.get().partitionId()
        segment = offset = held = 0
        ids: list[np.ndarray] = []
        names: list = []

        def close() -> pa.RecordBatch:
            row = {
                "part": part, "segment": segment, "offset": offset, "n_ids": held, "doc_ids": names,
                "n_tokens": [len(x) for x in ids], "blocks": pack(np.concatenate(ids)),
            }
            return pa.RecordBatch.from_pylist([row], schema=arrow)

        for batch in batches:
            for name, value in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                ids.append(np.append(encode((value.as_py() or b"").decode(errors="replace")), np.uint32(end_id)))
                names.append(name.as_py())
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield close()
                    segment, offset, held, ids, names = segment + 1, offset + held, 0, [], []
        if ids:
            yield close()

    ordered = docs.select(id_col, text).repartitionByRange(id_col).sortWithinPartitions(id_col, text)
    ordered.mapInArrow(run, schema).write.parquet(f"{path}/segments")
    rows = spark.read.parquet(f"{path}/segments").select(
        "part", "segment", "offset", "n_ids",
        F.element_at("doc_ids", 1).alias("first_id"), F.element_at("doc_ids", -1).alias("last_id"),
    )
    rows.join(F.broadcast(_part_starts(rows)), "part").select(
        "part", "segment", (F.col("part_start") + F.col("offset")).alias("start"), "n_ids", "first_id", "last_id"
    ).write.parquet(f"{path}/index")


def _part_starts(segments: DataFrame) -> DataFrame:
    """Ids before each part: one row per written partition, so always small."""
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table: doc_id, start, n_tokens and the ids as an array.

    ``start`` is the number of ids of all documents before this one.
    """
    return _read(spark, path, "ids array<int>", lambda ids: ids.astype(np.int32))


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table: doc_id, start, n_tokens and ids_crc32.

    The checksum covers the document's ids as little-endian 32-bit integers.
    """
    return _read(spark, path, "ids_crc32 bigint", lambda ids: zlib.crc32(ids.astype("<u4").tobytes()))


def _read(spark: SparkSession, path: str, field: str, value) -> DataFrame:
    segments = spark.read.parquet(f"{path}/segments")
    index = spark.read.parquet(f"{path}/index")
    starts = index.where("segment = 0").select("part", F.col("start").alias("part_start"))
    id_type = segments.schema["doc_ids"].dataType.elementType.simpleString()
    schema = T.StructType.fromDDL(f"doc_id {id_type}, start bigint, n_tokens bigint, {field}")
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = np.cumsum(row["n_tokens"])
                parts = np.split(unpack(row["blocks"]), ends[:-1])
                starts = row["part_start"] + row["offset"] + ends - row["n_tokens"]
                columns = [row["doc_ids"], starts, row["n_tokens"], [value(p) for p in parts]]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, arrow)], schema=arrow)

    # One small row per written partition.
    return (
        segments.join(F.broadcast(starts), "part")
        .select("part_start", "offset", "doc_ids", "n_tokens", "blocks")
        .mapInArrow(run, schema)
    )


def tokens_table(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the token table to ``path`` and return its digests, read back."""
    write_tokens(docs, path, tokenizer_file, id_col, text)
    return read_digests(docs.sparkSession, path)
