"""Scoring texts with a probabilistic suffix tree over words.

A state is a context of one to three words.  It is kept when it stands more than
once in the training texts and the distribution of the word that follows it
diverges enough from the root's.  A word is predicted by the longest kept state
that its history ends in, smoothed with the shorter ones and at last with the
root, which is the add-one distribution of single words.

Each token travels once, with the three words before it, to the part of the
corpus that has all tokens with the same last word before them.  So a part can
judge all states of its tokens, and only sums for each document come back.
Contexts of common words alone are followed by so many words that their tokens
are dealt by a longer context; what decides on them is counted beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balanza.llm.text import BASE, mix, text_slices, word_hashes, words
from balanza.sources.staging import staged

# Text whose tokens leave together, whose tokens are judged together, and whose tokens make a part.  A part has several
# shelves of tokens, one judged after the other, so that a document has its tokens in few parts.
BLOCK_BYTES = 4 << 20
SHELF_BYTES = 2 << 20
PART_BYTES = 16 << 20
PARTS = 24
COMMON_SHARE = 1 / 200
DIVERGENCE = 2.0
DISCOUNT = 0.75
CONTEXT_WORDS = 3
END = np.uint64(0x5851F42D4C957F2D)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# The most frequent words travel as their rank in up to three bytes, others as a hash: of 32 bits where they are part of
# a context, and of 48 bits where they are counted.
RANKED = (1 << 18) - 2
RARE, ABSENT = 0, 1
CONTEXT_SHIFT, WORD_SHIFT = np.uint64(32), np.uint64(16)
# Chances are rounded in their logarithm, so that scores stay comparable with those of earlier models.
LEVELS = 32
# What a part tells of the documents of a block: their rows, and sums over their tokens.
SUMS = {"rows": np.int64, "known": np.int64, "base": np.float64, "chance": np.float64}


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of each row, each row closed by an end, and where rows begin."""
    data = LOWER[data]
    starts, ends, firsts = words(data, offsets)
    return np.insert(word_hashes(data, starts, ends), firsts[1:], END), firsts + np.arange(len(firsts))


def histories(symbols: np.ndarray, edges: np.ndarray, absent: int = 0) -> np.ndarray:
    """The last, second last and third last symbol before each token of its row, ``absent`` where there is none."""
    age = np.arange(len(symbols)) - np.repeat(edges[:-1], np.diff(edges))
    before = np.full((CONTEXT_WORDS, len(symbols)), absent, symbols.dtype)
    for size in range(1, CONTEXT_WORDS + 1):
        before[size - 1, size:] = np.where(age[size:] >= size, symbols[:-size], absent)
    return before


def contexts(before: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states of one, two and three words before each token, 0 where there is none, and which hold common words only."""
    states, code = np.zeros_like(before), np.zeros(before.shape[1], np.uint64)
    for size, word in enumerate(before):
        code = mix(code * np.uint64(BASE) + word)
        states[size] = np.where(word > 0, code | np.uint64(1), 0)
    return states, np.logical_and.accumulate(np.isin(before, common), axis=0)


def _events(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """State and next word in one number of 48 bits."""
    return mix(states * np.uint64(BASE) + symbols) >> WORD_SHIFT


def pack(numbers: np.ndarray) -> bytes:
    """High bytes apart from low ones: small once Spark compresses the shuffle."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def pack_steps(ascending: np.ndarray) -> bytes:
    return pack(np.diff(ascending, prepend=ascending.dtype.type(0)))


def unpack_steps(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint64), dtype=np.uint64)


def _cuts(ascending: np.ndarray) -> list[tuple[int, int]]:
    """Where each run of equal values begins and ends."""
    first = np.flatnonzero(np.diff(ascending, prepend=-1)).tolist()
    return list(zip(first, [*first[1:], len(ascending)], strict=False))


def _summed(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct names, the sum of their counts, and the place among them of each name."""
    distinct, place = np.unique(names, return_inverse=True)
    return distinct, np.bincount(place, counts, len(distinct)).astype(np.int64), place


class Ranks:
    """Words by their rank in the training texts, the most frequent first."""

    def __init__(self, ranked: np.ndarray):
        self.hashes = np.concatenate([np.zeros(2, np.uint64), ranked])
        self.order = np.argsort(self.hashes)

    def codes(self, symbols: np.ndarray) -> np.ndarray:
        at = self.order[np.minimum(np.searchsorted(self.hashes, symbols, sorter=self.order), len(self.order) - 1)]
        return np.where(self.hashes[at] == symbols, at, RARE).astype(np.uint32)

    def pack(self, codes: np.ndarray, before: np.ndarray, symbols: np.ndarray) -> list[bytes]:
        """Tokens and the words before them; ``codes`` has a row for each place before and one for the tokens."""
        planes = codes.ravel().view(np.uint8).reshape(-1, 4).T[:3]
        rare = (symbols[codes[-1] == RARE] >> WORD_SHIFT).view(np.uint8).reshape(-1, 8)[:, :6]
        return [*(pa.compress(x.tobytes(), "zstd", asbytes=True) for x in planes), before[codes[:-1] == RARE].astype(np.uint32).tobytes(), rare.tobytes()]

    def unpack(self, packed: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
        """What ``pack`` was given: the words before, by 32 bits, and the tokens, by 48."""
        codes = np.zeros((CONTEXT_WORDS + 1, size), np.uint32)
        for place, plane in enumerate(packed[:3]):
            codes |= np.frombuffer(pa.decompress(plane, codes.size, "zstd"), np.uint8).reshape(codes.shape).astype(np.uint32) << np.uint32(8 * place)
        found = self.hashes[codes]
        before, symbols = found[:-1] >> CONTEXT_SHIFT, found[-1] >> WORD_SHIFT
        before[codes[:-1] == RARE] = np.frombuffer(packed[3], np.uint32)
        rare = np.frombuffer(packed[4], np.uint8).reshape(-1, 6)
        symbols[codes[-1] == RARE] = np.pad(rare, ((0, 0), (0, 2))).view(np.uint64).ravel()
        return before, symbols


def _followers(states: np.ndarray, symbols: np.ndarray, learnt: np.ndarray, base: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each token: how often it follows its state in training, how many words do, how many different ones, and if the state is kept."""
    _, first, place = np.unique(_events(states, symbols), return_index=True, return_inverse=True)
    seen = np.bincount(place, learnt, len(first))
    _, of = np.unique(states[first], return_inverse=True)
    total, kinds = np.bincount(of, seen), np.bincount(of, seen > 0)
    gain = np.bincount(of, seen * (np.log(np.maximum(seen, 1)) + np.rint(-np.log(base[first]) * LEVELS) / LEVELS))
    kept = (total > 1) & (gain - total * np.log(np.maximum(total, 1)) - (kinds - 1) / 2 >= DIVERGENCE)
    return seen[place], *(x[of][place] for x in (total, kinds, kept))


def _by_document(block: np.ndarray, rows: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums of each document, in order of block and row."""
    order = np.lexsort((rows, block))
    block, rows = block[order], rows[order]
    first = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    return block[first], rows[first], *(np.add.reduceat(x[order], first) for x in values)


def _rounded(chance: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore"):
        return 10.0 ** np.log10(chance).astype(np.float16).astype(float)


def score_texts(documents: DataFrame, held_out) -> DataFrame:
    """Score every whole text; the model learns from documents for which ``held_out`` isn't true.

    Returns ``doc_id, held_out, n_tokens, n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (by
    single words) and ``score`` (by the tree), both log10 probabilities of the text.  NULL texts are empty and have
    one token, their end.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(size // SHELF_BYTES + 1, max(size // PART_BYTES + 1, PARTS))
    shelves = size // (parts * SHELF_BYTES) + 1
    texts = documents.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = texts.where("NOT held_out").select("text")

    def learnt_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(tokens(data, offsets)[0], return_counts=True) for _, _, data, offsets in text_slices(batch.column("text"))]
            if found:
                words_found, counts_found = (np.concatenate(x) for x in zip(*found, strict=True))
                distinct, place = np.unique(words_found, return_inverse=True)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(np.bincount(place, counts_found).astype(np.int64))], ["word", "n"])

    counts = staged(training.mapInArrow(learnt_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("count")))
    total, distinct = counts.agg(F.sum("count"), F.count("*")).first()
    total, distinct = total or 0, distinct or 0
    ranked = counts.orderBy(F.desc("count"), "word").limit(RANKED).toArrow()
    hashes = ranked.column("word").to_numpy().view(np.uint64)
    ranks = Ranks(hashes)
    # At most 1 / COMMON_SHARE words can be this common.
    common = hashes[ranked.column("count").to_numpy() >= max(total * COMMON_SHARE, 2)] >> CONTEXT_SHIFT

    def plain_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                symbols, edges = tokens(data, offsets)
                states, plain = contexts(histories(symbols >> CONTEXT_SHIFT, edges), common)
                state, word = states[plain], np.broadcast_to(symbols, states.shape)[plain]
                _, first, n = np.unique(_events(state, word), return_index=True, return_counts=True)
                columns = (state[first] >> CONTEXT_SHIFT).view(np.int64), word[first].view(np.int64), n.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["state", "word", "n"])

    # At most (1 / COMMON_SHARE) ** CONTEXT_WORDS states, whatever the size of the corpus.
    followed = training.mapInArrow(plain_events, "state long, word long, n long").groupBy("state", "word").agg(F.sum("n").alias("n"))
    gain = F.col("n") * (F.log("n") - F.log((F.col("count") + 1) / F.lit(total + distinct + 1.0)))
    judged = followed.join(counts, "word").groupBy("state").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"), F.sum(gain).alias("gain"))
    diverges = F.expr(f"total > 1 AND gain - total * ln(total) - (kinds - 1) / 2 >= {DIVERGENCE}")
    rows = judged.select("state", "total", "kinds", diverges.cast("long")).orderBy("state").collect() if len(common) else []
    usual = np.array([tuple(x) for x in rows], np.int64).reshape(-1, 4)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send each token to the part of its shortest context that isn't common, and the documents of a block with one of its messages."""
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, last, data, offsets in text_slices(batch.column("text"), BLOCK_BYTES):
                symbols, edges = tokens(data, offsets)
                before, codes = histories(symbols >> CONTEXT_SHIFT, edges), ranks.codes(symbols)
                codes = np.vstack([histories(codes, edges, ABSENT), codes[None]])
                states, plain = contexts(before, common)
                owner = _events(states[-1], symbols)
                for state, usual_words in zip(states[::-1], plain[::-1], strict=True):
                    owner = np.where((state > 0) & ~usual_words, state, owner)
                asks = batch.column("held_out").slice(first, last - first)
                rows = np.repeat(np.arange(last - first), np.diff(edges))
                target = (mix(owner) % np.uint64(parts * shelves)).astype(np.int64) * 2 + asks.to_numpy(zero_copy_only=False)[rows]
                order = np.argsort(target, kind="stable")
                target, rows, symbols, before, codes = target[order], rows[order].view(np.uint64), symbols[order], before[:, order], codes[:, order]
                cuts = _cuts(target)
                target = target[[a for a, _ in cuts]]
                members = pa.StructArray.from_arrays([batch.column("doc_id").slice(first, last - first), asks, pa.array(np.diff(edges))], ["doc_id", "held_out", "n_tokens"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(target // 2 // shelves), pa.array(target // 2 % shelves), pa.array(target % 2 == 0), pa.array(np.full(len(cuts), block)),
                    pa.array([pack_steps(rows[a:b]) for a, b in cuts], pa.binary()),
                    pa.array([ranks.pack(codes[:, a:b], before[:, a:b], symbols[a:b]) for a, b in cuts], pa.list_(pa.binary())),
                    pa.ListArray.from_arrays(pa.array([0] + [len(members)] * len(cuts), pa.int32()), members),
                ], ["part", "shelf", "learnt", "block", "rows", "words", "documents"])
                block += 1

    def shelf_tokens(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        """Block and row of the tokens of each shelf, the words before them, the tokens, and whether they are learnt."""
        shelf = table.column("shelf").to_numpy()
        for number in np.unique(shelf):
            found = []
            for message in table.take(np.flatnonzero(shelf == number)).select(["block", "rows", "words", "learnt"]).to_pylist():
                rows = unpack_steps(message["rows"])
                found.append((np.full(len(rows), message["block"]), rows.view(np.int64), *ranks.unpack(message["words"], len(rows)), np.full(len(rows), message["learnt"])))
            yield tuple(np.concatenate(x, axis=-1) for x in zip(*found, strict=True))

    def ask_counts(key: tuple, table: pa.Table) -> pa.Table:
        """Distinct words of a part, and words after common ones, with their counts in it; those of held-out documents only ask."""
        found = []
        for _, _, before, symbols, learnt in shelf_tokens(table):
            states, plain = contexts(before, common)
            after = [(_events(state[some], symbols[some]), learnt[some]) for state, some in zip(states, plain, strict=True)]
            asked, counted = (np.concatenate(x) for x in zip((symbols, learnt), *after, strict=True))
            asked, place = np.unique(asked, return_inverse=True)
            found.append((asked, np.bincount(place, counted)))
        asked, seen = _summed(*(np.concatenate(x) for x in zip(*found, strict=True)))[:2]
        holder = (asked % np.uint64(parts)).astype(np.int64)
        order = np.argsort(holder, kind="stable")
        cuts = _cuts(holder[order])
        return pa.table({
            "holder": holder[order][[a for a, _ in cuts]], "part": np.full(len(cuts), key[0].as_py()),
            "names": pa.array([pack_steps(asked[order[a:b]]) for a, b in cuts], pa.binary()), "counts": pa.array([pack(seen[order[a:b]]) for a, b in cuts], pa.binary()),
        })

    def answer_counts(table: pa.Table) -> pa.Table:
        """The corpus count of everything that a part asked for."""
        asked = [unpack_steps(x) for x in table.column("names").to_pylist()]
        _, seen, place = _summed(np.concatenate(asked), np.concatenate([unpack(x, np.int64) for x in table.column("counts").to_pylist()]))
        answers = np.split(seen[place], np.cumsum([len(x) for x in asked])[:-1])
        return pa.table({"part": table.column("part"), "names": table.column("names"), "counts": pa.array([pack(x) for x in answers], pa.binary())})

    def chances(before: np.ndarray, symbols: np.ndarray, learnt: np.ndarray, asked: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, ...]:
        """Count of each token in training, its probability by single words, and by the tree."""
        count = counted[np.searchsorted(asked, symbols)]
        chance = base = (count + 1) / (total + distinct + 1)
        states, plain = contexts(before, common)
        again = np.ones(len(symbols), bool)
        for state, some in zip(states, plain, strict=True):
            seen, all_seen, kinds, kept = facts = np.zeros((4, len(symbols)))
            if some.any():
                name = (state[some] >> CONTEXT_SHIFT).view(np.int64)
                at = np.minimum(np.searchsorted(usual[:, 0], name), len(usual) - 1)
                facts[1:, some] = np.where(usual[at, 0] == name, usual[at, 1:].T, 0)
                seen[some] = counted[np.searchsorted(asked, _events(state[some], symbols[some]))]
            # A context stands no more often than its end.
            some = (state > 0) & ~some & again
            facts[:, some] = _followers(state[some], symbols[some], learnt[some], base[some])
            again, told = all_seen > 1, kept > 0
            own, back = np.maximum(seen[told] - DISCOUNT, 0) / all_seen[told], DISCOUNT * kinds[told] / all_seen[told]
            chance = chance.copy()
            chance[told] = _rounded(own) + _rounded(back) * chance[told]
        return count, base, chance

    def score(table: pa.Table, found: pa.Table) -> pa.Table:
        """Sums over the tokens that a part has of each document, by block."""
        asked, counted = (np.concatenate([x(y) for y in found.column(name).to_pylist()]) for name, x in (("names", unpack_steps), ("counts", lambda y: unpack(y, np.int64))))
        order = np.argsort(asked)
        asked, counted, sums = asked[order], counted[order], []
        for block, rows, before, symbols, learnt in shelf_tokens(table):
            count, base, chance = chances(before, symbols, learnt, asked, counted)
            sums.append(_by_document(block, rows, (count > 0).astype(np.int64), np.log10(base), np.log10(chance)))
        block, *columns = _by_document(*(np.concatenate(x) for x in zip(*sums, strict=True)))
        cuts = _cuts(block)
        heads = table.filter(pa.compute.greater(pa.compute.list_value_length(table.column("documents")), 0)).select(["block", "documents"])
        answers = pa.table({"block": block[[a for a, _ in cuts]]} | {
            name: pa.array([pack(x[a:b]) for a, b in cuts], pa.binary()) for name, x in zip(SUMS, columns, strict=True)
        })
        return pa.concat_tables([heads, answers], promote_options="default").select(["block", "documents", *SUMS])

    def add_up(table: pa.Table) -> pa.Table:
        """The documents of a block with the sums of all parts."""
        heads = table.column("documents").combine_chunks().flatten()
        doc_id, asks, n_tokens = heads.flatten()
        rows, known, base, chance = (
            np.concatenate([unpack(x, kind) for x in table.column(name).drop_null().to_pylist()]) for name, kind in SUMS.items()
        )
        return pa.table({
            "doc_id": doc_id, "held_out": asks, "n_tokens": n_tokens, "n_known": np.bincount(rows, known, len(heads)).astype(np.int64),
            "train_tokens": np.full(len(heads), total), "base_score": np.bincount(rows, base, len(heads)), "score": np.bincount(rows, chance, len(heads)),
        })

    members = f"documents array<struct<doc_id:{kind},held_out:boolean,n_tokens:bigint>>"
    dealt = texts.mapInArrow(deal, f"part long, shelf long, learnt boolean, block long, rows binary, words array<binary>, {members}").groupBy("part")
    counted = dealt.applyInArrow(ask_counts, "holder long, part long, names binary, counts binary").groupBy("holder").applyInArrow(answer_counts, "part long, names binary, counts binary")
    sums = dealt.cogroup(counted.groupBy("part")).applyInArrow(score, f"block long, {members}, " + ", ".join(f"{x} binary" for x in SUMS))
    return sums.groupBy("block").applyInArrow(
        add_up, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
