"""Rewrite documents so that a model learns to fill in a missing middle.

A text is cut at two places that a hash of its id picks, and its three parts are put in another order with a marker
before each.  Cuts are drawn in lines or code points but taken in UTF-8 bytes.  A sparse index converts between the
two: it records only characters of more than one byte, so plain ASCII costs nothing but arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balanza.llm.text import text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("lines", "characters")


class CharacterIndex:
    """Places and excess bytes of the characters that take more than one byte of a UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.bytes = np.flatnonzero(data >= 0xC0)
        lead = data[self.bytes]
        self.excess = np.concatenate([[0], np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))])
        self.characters = self.bytes - self.excess[:-1]

    def characters_before(self, byte: np.ndarray) -> np.ndarray:
        """Number of code points before a byte at which a character starts."""
        return byte - self.excess[np.searchsorted(self.bytes, byte)]

    def byte_of(self, character: np.ndarray) -> np.ndarray:
        """First byte of a code point, given by its number."""
        return character + self.excess[np.searchsorted(self.characters, character)]


def _line_cuts(data: np.ndarray, offsets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines of each row, and the byte after the drawn number of them (one row of ``numbers`` for each cut)."""
    breaks = np.flatnonzero(data == 10)
    first = np.searchsorted(breaks, offsets)
    full = np.diff(first)
    ends = offsets[1:]
    open_end = (ends > offsets[:-1]) & (full == 0)
    some = full > 0
    open_end[some] = breaks[first[1:][some] - 1] + 1 < ends[some]
    units = full + open_end
    after = np.concatenate([breaks + 1, [len(data)]])
    drawn = np.sort(numbers % (units + 1), axis=0)
    at = np.where(drawn > full, ends, after[np.clip(first[:-1] + drawn - 1, 0, len(breaks))])
    return units, np.where(drawn == 0, offsets[:-1], at)


def _character_cuts(index: CharacterIndex, offsets: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``_line_cuts``, counting code points."""
    edges = index.characters_before(offsets)
    units = np.diff(edges)
    return units, index.byte_of(edges[:-1] + np.sort(numbers % (units + 1), axis=0))


def fill_in_middle(documents: DataFrame, rate: int = 100, suffix_first: int = 50, seed: int = 7, units: str = "lines") -> DataFrame:
    """Each whole row as ``document``, with ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``rate`` percent of the texts are rewritten, and ``suffix_first`` percent of those have the suffix first (form
    ``spm``), the others the prefix (``psm``).  ``units`` says what cuts count: ``lines`` or ``characters``.

    Form ``plain`` leaves a text as it is: those not drawn, empty texts, and texts that hold a marker themselves, which
    could not be restored.  NULL texts are empty.  Equal ids are cut by the same draw, so repeated rows give repeated
    results; NULL ids share one draw.  Very long texts are cut whole; each needs a few times its size in memory.
    """
    if units not in UNITS:
        raise ValueError(f"units must be one of {UNITS}")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    whole = documents.select(F.struct(*(F.col(f"`{x}`") for x in documents.columns)).alias("document"), draws.alias("draws"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = pc.struct_field(batch.column("document"), "text")
            drawn = np.asarray(batch.column("draws").flatten()).reshape(-1, 4)
            for first, last, data, offsets in text_slices(column):
                numbers = drawn[first:last].T
                index = CharacterIndex(data)
                n_units, cuts = _line_cuts(data, offsets, numbers[:2]) if units == "lines" else _character_cuts(index, offsets, numbers[:2])
                plain = (np.diff(offsets) == 0) | (numbers[2] % 100 >= rate)
                for marker in (PREFIX, SUFFIX, MIDDLE):
                    plain |= np.asarray(pc.fill_null(pc.match_substring(column[first:last], marker), False))
                spm = numbers[3] % 100 < suffix_first
                lengths = np.diff(index.characters_before(np.stack([offsets[:-1], *cuts])), axis=0)
                text = data.tobytes()
                p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
                out = []
                for low, one, two, high, same, back in zip(offsets[:-1].tolist(), *cuts.tolist(), offsets[1:].tolist(), plain.tolist(), spm.tolist(), strict=True):
                    if same:
                        out.append(text[low:high])
                    elif back:
                        out.append(b"".join((s, text[two:high], p, text[low:one], m, text[one:two])))
                    else:
                        out.append(b"".join((p, text[low:one], s, text[two:high], m, text[one:two])))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("document")[first:last], pa.array(n_units), pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                        *(pa.array(x, mask=plain) for x in lengths), pa.array(out, pa.binary()).view(pa.string()),
                    ],
                    ["document", "n_units", "form", "prefix_chars", "middle_chars", "output"],
                )

    kind = whole.schema["document"].dataType.simpleString()
    return whole.mapInArrow(rewrite, f"document {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made of."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), 4)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
