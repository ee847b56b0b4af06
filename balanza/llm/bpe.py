"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece has exactly one token that can end its encoding: the
one that stays apart from the last token of the shorter prefix when merges run
in rank order.  Storing that token for each prefix gives the encoding of all
prefixes at once, so text can be appended, or edited, without encoding what
stands before it again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from balanza.llm.units import encode_texts, new_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
JUDGED_PAIRS = 500_000
KNOWN_PIECES = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_tables(ranks: dict[bytes, int]) -> dict:
    """What the encoder needs beside the ranks: each token's bytes and the two tokens that its last merge joined.

    The tables are plain data, so they can be broadcast; their size is that of the vocabulary.
    """
    halves: dict[int, tuple[int, int] | None] = {}
    for token, rank in ranks.items():
        if len(token) == 1:
            halves[rank] = None
            continue
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            joins = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:], strict=False)]
            least = min(joins)
            if least >= rank:
                break
            at = joins.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            halves[rank] = ranks[parts[0]], ranks[parts[1]]
    # A trie of the tokens by node and byte, built level by level.  Each node knows the node of its longest proper
    # suffix and the longest token that ends with it, each token the next shorter token that ends it.
    steps: dict[int, int] = {}
    suffixes, ends, shorter = [0], [None], {}
    open_tokens, depth = [(token, rank, 0) for token, rank in ranks.items() if rank in halves], 0
    while open_tokens:
        longer = []
        for token, rank, node in open_tokens:
            byte = token[depth]
            child = steps.get(node << 8 | byte)
            if child is None:
                suffix = suffixes[node]
                while suffix and suffix << 8 | byte not in steps:
                    suffix = suffixes[suffix]
                suffixes.append(steps.get(suffix << 8 | byte, 0) if node else 0)
                child = steps[node << 8 | byte] = len(ends)
                ends.append(ends[suffixes[child]])
            if len(token) > depth + 1:
                longer.append((token, rank, child))
            else:
                ends[child], shorter[rank] = rank, ends[suffixes[child]]
        open_tokens, depth = longer, depth + 1
    return {
        "ranks": ranks, "tokens": {rank: token for token, rank in ranks.items()}, "halves": halves, "longest": depth,
        "steps": steps, "suffixes": suffixes, "ends": ends, "shorter": shorter, "apart": {}, "pieces": {}, "memory": new_memory(),
    }


class PrefixEncoder:
    """Encodes pieces of text; ``tables`` come from ``merge_tables``."""

    def __init__(self, tables: dict, pattern: str = SPLIT_PATTERN):
        self.tables, self.ranks, self.tokens, self.halves = tables, tables["ranks"], tables["tokens"], tables["halves"]
        self.split = regex.compile(pattern)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether BPE leaves the bytes of two neighbouring tokens as these two tokens.

        Walks back through the merges beside the boundary, latest first; an earlier merge across it would have won.
        """
        ranks, tokens, halves, limit = self.ranks, self.tokens, self.halves, 1 << 62
        while True:
            if ranks.get(tokens[left] + tokens[right], limit) < limit:
                return False
            later = left if left > right else right
            if halves[later] is None:
                return True
            if left > right:
                limit, left = left, halves[left][1]
            else:
                limit, right = right + 1, halves[right][0]

    def extend(self, last: list[int], piece: bytes) -> list[int]:
        """Fill in the last token of every prefix of ``piece``, given those of its first ``len(last)`` prefixes."""
        steps, suffixes, ends, shorter, apart = (self.tables[x] for x in ("steps", "suffixes", "ends", "shorter", "apart"))
        tokens, known, node = self.tokens, len(last), 0
        if len(apart) > JUDGED_PAIRS:
            apart.clear()
        for end in range(max(0, known - self.tables["longest"]) + 1, len(piece) + 1):
            byte = piece[end - 1]
            while node and node << 8 | byte not in steps:
                node = suffixes[node]
            node = steps.get(node << 8 | byte, 0)
            if end <= known:
                continue
            token = ends[node]  # the longest that ends here; shorter ones follow until one fits
            while begin := end - len(tokens[token]):
                pair = last[begin - 1] << 32 | token
                fits = apart.get(pair)
                if fits is None:
                    fits = apart[pair] = self.stay_apart(last[begin - 1], token)
                if fits:
                    break
                token = shorter[token]
            last.append(token)
        return last

    def trace(self, piece: bytes, last: list[int]) -> list[int]:
        """The ids of a piece, read back from its last tokens."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ids, end = [], len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        return [x for piece in self.split.findall(text) for x in self.encode_piece(piece.encode())]

    def encode_packed(self, text: str) -> bytes:
        return array("i", self.encode(text)).tobytes()

    def encode_stretches(self, stretches: list[str]) -> list[bytes]:
        """Packed ids of strings without spaces that each follow a space, split together."""
        pieces, out = self.tables["pieces"], []
        if len(pieces) > KNOWN_PIECES:
            pieces.clear()
        for piece in self.split.findall(" " + " ".join(stretches)):
            ids = pieces.get(piece)
            if ids is None:
                ids = pieces[piece] = array("i", self.encode_piece(piece.encode())).tobytes()
            if piece[0] == " ":
                out.append(ids)
            else:
                out[-1] += ids
        return out

    def encode_piece(self, piece: bytes) -> list[int]:
        return [self.ranks[piece]] if piece in self.ranks else self.trace(piece, self.extend([], piece))


class EncodedText:
    """A text with the last tokens of all its prefixes, for exact appends and edits."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.text, self.pieces = encoder, "", []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of characters ``start`` to ``stop``; only pieces near the edit are encoded again."""
        old, shift = self.pieces, len(new) - (stop - start)
        self.text = self.text[:start] + new + self.text[stop:]
        # The split looks at most two characters past a piece.
        kept = [x for x in old if x[0] + len(x[1]) + 2 <= start]
        later = {x[0] + shift: i for i, x in enumerate(old) if x[0] >= stop}
        beside = old[len(kept)] if len(kept) < len(old) else (0, "", [])
        position = kept[-1][0] + len(kept[-1][1]) if kept else 0
        for match in self.encoder.split.finditer(self.text, position):
            if match.start() >= start + len(new) and match.start() in later:
                kept += [(at + shift, piece, last) for at, piece, last in old[later[match.start()] :]]
                break
            piece = match.group()
            body, before = piece.encode(), beside[1].encode() if beside[0] == match.start() else b""
            same = next((i for i, (a, b) in enumerate(zip(body, before, strict=False)) if a != b), min(len(body), len(before)))
            kept.append((match.start(), piece, self.encoder.extend(beside[2][:same] if same else [], body)))
        self.pieces = kept

    def ids(self) -> list[int]:
        return [x for _, piece, last in self.pieces for x in self.encoder.trace(piece.encode(), last)]


def encode_documents(documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``ids array<int>`` of every whole text, each match of ``pattern`` encoded separately.

    NULL and empty texts have no ids; strings of special tokens are ordinary text.  Other columns are left out.
    """
    tables = documents.sparkSession.sparkContext.broadcast(merge_tables(read_ranks(ranks_path)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(tables.value, pattern)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                packed = encode_texts([x or "" for x in part.column("text").to_pylist()], tables.value["memory"], encoder.encode_packed, encoder.encode_stretches)
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the bytes that the ids stand for, as ``decoded binary``; NULL ids decode to nothing."""
    ranks = {rank: token for token, rank in read_ranks(ranks_path).items()}
    tokens = encoded.sparkSession.sparkContext.broadcast([ranks.get(rank) for rank in range(max(ranks) + 1)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(tokens.value, pa.binary())
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                doc, ids = batch.slice(low, 1000).select(["doc_id", "ids"]).columns
                pieces = known.take(ids.flatten())
                if pieces.null_count:
                    raise ValueError("the ids hold tokens that the vocabulary lacks")
                ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).astype(np.int32)
                decoded = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), pieces), b"")
                yield pa.RecordBatch.from_arrays([doc, ids, decoded], ["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(rows, f"doc_id {kind}, ids array<int>, decoded binary")
