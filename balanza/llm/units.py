"""Encoding whole texts by the stretches between single spaces, which recur far more often than texts do.

A byte-level split pattern always starts a new piece at a single space between
two characters that aren't white space, and what follows is split alike
wherever it stands.  So each such stretch is encoded once and remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Together these bound what a Python worker remembers.
REMEMBERED, LONGEST = 200_000, 64


def new_memory() -> dict[str, dict[str, bytes]]:
    """Stretches used lately, and those used before them.  Broadcast, it lasts as long as a Python worker."""
    return {"recent": {}, "older": {}}


def encode_texts(
    texts: Sequence[str], memory: dict[str, dict[str, bytes]],
    encode_text: Callable[[str], bytes], encode_stretches: Callable[[list[str]], list[bytes]],
) -> list[bytes]:
    """Packed ids of each text.

    ``encode_stretches`` encodes strings that each follow one space and hold none; ``encode_text`` any text.
    """
    if len(memory["recent"]) > REMEMBERED:
        memory["older"], memory["recent"] = memory["recent"], {}
    recent, older = memory["recent"], memory["older"]
    parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    edges, coded = parts.offsets.to_numpy(), parts.values.dictionary_encode()
    names, place = coded.dictionary.to_pylist(), coded.indices.to_numpy().copy()
    firsts = [names[i] for i in place[edges[:-1]]]
    place[edges[:-1]] = len(names)  # what follows no space adds nothing here
    packed = [*map(recent.get, names), b""]
    used = np.bincount(place, minlength=len(packed)) > 0
    odd, unseen = np.zeros(len(packed), bool), []
    for i in (i for i, x in enumerate(packed) if x is None):
        name = names[i]
        if not name or name[0].isspace() or name[-1].isspace():
            odd[i] = True
        elif name in older:
            packed[i] = recent[name] = older[name]
        elif used[i]:
            unseen.append(i)
    for i, ids in zip(unseen, encode_stretches([names[i] for i in unseen]) if unseen else (), strict=True):
        packed[i] = ids
        if len(names[i]) <= LONGEST:
            recent[names[i]] = ids
    joined = pa.array([x or b"" for x in packed], pa.large_binary()).take(pa.array(place))
    ends, body = np.frombuffer(joined.buffers()[1], np.int64)[edges], joined.buffers()[2]
    body = body.to_pybytes() if body else b""
    # Longer runs of white space are split by what surrounds them.
    strange = np.diff(np.concatenate([[0], np.cumsum(odd[place])])[edges]) > 0
    return [
        encode_text(text) if whole or first[-1:].isspace() else encode_text(first) + body[a:b]
        for text, first, whole, a, b in zip(texts, firsts, strange.tolist(), ends[:-1].tolist(), ends[1:].tolist(), strict=True)
    ]
