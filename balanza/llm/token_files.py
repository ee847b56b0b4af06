"""Token ids in binary blocks, with document boundaries in Elias-Fano code.

A stored table holds blocks in document order.  Each block has the ids of many
documents as one array of 16-bit integers (32-bit where the vocabulary is
larger), and two increasing sequences, the ends of the documents and their
ids, in Elias-Fano code: a few bits for each document in place of 64.  Spark
writes and commits the files, so they may lie in any store that it reaches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balanza.llm.units import encode_texts, new_memory

BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = (
    "part int, base long, n_ids long, n_docs int, wide boolean, ids binary, end_bits int, end_low binary, end_high binary, "
    "null_docs int, first_doc long, doc_bits int, doc_low binary, doc_high binary"
)


class EliasFano:
    """A sequence of ascending integers from 0 up, in about ``2 + log2(last / n)`` bits each."""

    SAMPLE = 64

    def __init__(self, bits: int, low: bytes, high: bytes, size: int):
        self.bits, self.size = bits, size
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self.high).astype(np.uint32)
        self.before = np.concatenate([[0], np.cumsum(np.add.reduceat(ones, np.arange(0, len(ones), self.SAMPLE)))]).astype(np.uint32) if len(ones) else np.zeros(1, np.uint32)

    @staticmethod
    def encode(values: np.ndarray) -> tuple[int, bytes, bytes]:
        """Number of low bits, packed low bits, and the high parts in unary."""
        if not len(values):
            return 0, b"", b""
        values = values.astype(np.uint64)
        bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
        low = (values[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
        places = (values >> np.uint64(bits)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(places[-1]) + 1, np.uint8)
        high[places] = 1
        return bits, np.packbits(low.astype(np.uint8)).tobytes(), np.packbits(high).tobytes()

    def select(self, i: int) -> int:
        """The value at place ``i``, read from the bits around it."""
        group = int(np.searchsorted(self.before, i, "right")) - 1
        ones = np.flatnonzero(np.unpackbits(self.high[group * self.SAMPLE : (group + 1) * self.SAMPLE]))
        high = group * self.SAMPLE * 8 + int(ones[i - int(self.before[group])]) - i
        first = i * self.bits
        some = np.unpackbits(self.low[first // 8 : (first + self.bits + 7) // 8])[first % 8 : first % 8 + self.bits]
        return (high << self.bits) | sum(int(x) << k for k, x in enumerate(some))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        if not self.size:
            return np.zeros(0, np.uint64)
        high = np.flatnonzero(np.unpackbits(self.high))[: self.size] - np.arange(self.size)
        low = np.unpackbits(self.low, count=self.size * self.bits).reshape(self.size, self.bits).astype(np.uint64)
        return (high.astype(np.uint64) << np.uint64(self.bits)) | (low << np.arange(self.bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


def _block(part: int, base: int, ids: list[bytes], docs: list[int | None]) -> dict:
    body = np.frombuffer(b"".join(ids), np.uint32)
    wide = bool(len(body) and body.max() > 0xFFFF)
    ends = EliasFano.encode(np.cumsum([len(x) // 4 for x in ids]))
    real = np.array([x for x in docs if x is not None], np.int64)
    first = int(real[0]) if len(real) else 0
    own = EliasFano.encode(real.view(np.uint64) - np.int64(first).view(np.uint64))
    return {
        "part": part, "base": base, "n_ids": len(body), "n_docs": len(docs), "wide": wide,
        "ids": body.astype("<u4" if wide else "<u2").tobytes(), "end_bits": ends[0], "end_low": ends[1], "end_high": ends[2],
        "null_docs": len(docs) - len(real), "first_doc": first, "doc_bits": own[0], "doc_low": own[1], "doc_high": own[2],
    }


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Encode every whole text with a ``tokenizers`` file, add ``end_id`` and write the ids in ascending ``doc_id``.

    NULL and empty texts have only the end id.  Documents with a NULL id come first; those with the same id are
    ordered by text.  Other columns are left out.  ``path`` must not exist.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        state = documents.sparkSession.sparkContext.broadcast({"json": file.read(), "memory": new_memory()})
    schema = pa.schema([
        ("part", pa.int32()), ("base", pa.int64()), ("n_ids", pa.int64()), ("n_docs", pa.int32()), ("wide", pa.bool_()), ("ids", pa.binary()),
        ("end_bits", pa.int32()), ("end_low", pa.binary()), ("end_high", pa.binary()), ("null_docs", pa.int32()), ("first_doc", pa.int64()),
        ("doc_bits", pa.int32()), ("doc_low", pa.binary()), ("doc_high", pa.binary()),
    ])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(state.value["json"])
        tokenizer.encode_special_tokens = True
        end = np.uint32(end_id).tobytes()

        spaced = np.zeros(tokenizer.get_vocab_size(), bool)
        spaced[[i for token, i in tokenizer.get_vocab().items() if token.startswith("\u0120")]] = True  # how byte-level vocabularies write a space

        def encode_text(text: str) -> bytes:
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes() if text else b""

        def encode_stretches(stretches: list[str]) -> list[bytes]:
            body = np.array(tokenizer.encode_batch_fast([" " + " ".join(stretches)], add_special_tokens=False)[0].ids, np.uint32)
            starts = (4 * np.flatnonzero(spaced[body])).tolist()
            packed = body.tobytes()
            return [packed[a:b] for a, b in zip(starts, [*starts[1:], len(packed)], strict=True)]

        base = held = part = 0
        ids: list[bytes] = []
        docs: list[int | None] = []
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                some = batch.slice(low, 1000)
                part = some.column("part")[0].as_py()
                new = encode_texts([x or "" for x in some.column("text").to_pylist()], state.value["memory"], encode_text, encode_stretches)
                ids += [x + end for x in new]
                docs += some.column("doc_id").to_pylist()
                held += sum(map(len, new)) // 4 + len(new)
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_block(part, base, ids, docs)], schema)
                    base, held, ids, docs = base + held, 0, [], []
        if docs:
            yield pa.RecordBatch.from_pylist([_block(part, base, ids, docs)], schema)

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.withColumn("part", F.spark_partition_id()).mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: ``doc_id``, ``start`` (ids before it in the whole corpus) and ``ids``, 32-bit packed."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row for each part, as many as the files had partitions.
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("part", F.coalesce(before, F.lit(0)).alias("offset"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
                ends = EliasFano(x["end_bits"], x["end_low"], x["end_high"], x["n_docs"]).values().astype(np.int64)
                starts = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
                real = EliasFano(x["doc_bits"], x["doc_low"], x["doc_high"], x["n_docs"] - x["null_docs"]).values()
                docs = [None] * x["null_docs"] + (real + np.int64(x["first_doc"]).view(np.uint64)).view(np.int64).tolist()
                body = np.frombuffer(x["ids"], "<u4" if x["wide"] else "<u2").astype("<u4")
                packed = [body[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(starts + x["base"] + x["offset"]), pa.array(packed, pa.binary())], ["doc_id", "start", "ids"]
                )

    return blocks.join(F.broadcast(offsets), "part").mapInArrow(rows, "doc_id long, start long, ids binary")
