"""Fingerprints of documents that survive shifts and partial edits.

A text is cut where a rolling gear hash of its last bytes meets a mask, so the
cuts move with the text. Below the normal chunk length a stricter mask applies
and above it a looser one, which keeps lengths close together. The fingerprint
lists the digests of the chunks with their lengths; the share of one text found
in another is the length of its chunks that the other has too.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from ratebook.llm.batches import text_slices

#: Chunk lengths in bytes: none is shorter than the first (but for the last of a text) or longer than the third.
SHORTEST, NORMAL, LONGEST = 16, 48, 192
STRICT, LOOSE = np.uint32(0xFC000000), np.uint32(0xF0000000)
#: Hexadecimal digits of a chunk in a fingerprint: eight of its digest and two of its length.
ENTRY = 10
WINDOW = 32
PAD = b"\xff" * WINDOW


def gear_table() -> np.ndarray:
    """A fixed random number for each byte; the padding byte, which no text has, counts as nothing."""
    gear = np.random.Generator(np.random.PCG64(1)).integers(0, 1 << 32, 256, np.uint32)
    gear[0xFF] = 0
    return gear


def gear_hashes(data: np.ndarray, gear: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the gear numbers of the last 32 bytes, each shifted by its distance."""
    hashes, span = gear[data], 1
    while span < WINDOW:
        shifted = hashes[:-span] << np.uint32(span)
        hashes[span:] += shifted
        span *= 2
    return hashes


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text; the empty text has an empty one."""
    encoded = [t.encode() for t in texts]
    data = PAD.join([b"", *encoded])
    hashes = gear_hashes(np.frombuffer(data, np.uint8), gear_table())
    # A cut comes after the byte whose hash meets the mask.
    loose = np.flatnonzero((hashes & LOOSE) == 0) + 1
    strict = loose[(hashes[loose - 1] & STRICT) == 0].tolist() + [len(data) + LONGEST]
    loose = loose.tolist() + [len(data) + LONGEST]
    out, end = [], 0
    for text in encoded:
        start, end = end + WINDOW, end + WINDOW + len(text)
        entries = set()
        while start < end:
            cut = strict[bisect_left(strict, start + SHORTEST)]
            if cut >= start + NORMAL:
                cut = min(loose[bisect_left(loose, start + NORMAL)], start + LONGEST)
            cut = min(cut, end)
            entries.add(xxh32_intdigest(data[start:cut]) << 8 | cut - start)
            start = cut
        out.append("".join([f"{e:010x}" for e in sorted(entries)]))
    return out


def share(one: str, other: str) -> float:
    """The part of a text, by length of its different chunks, whose chunks the other has; 1 for an empty text in an empty one."""
    if one == other:
        return 1.0
    mine = {one[i : i + ENTRY] for i in range(0, len(one), ENTRY)}
    common = mine.intersection([other[i : i + ENTRY] for i in range(0, len(other), ENTRY)])
    return sum(int(e[8:], 16) for e in common) / sum(int(e[8:], 16) for e in mine) if common else 0.0


def _fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        for part in text_slices(batch):
            yield pa.array(fingerprints(part), pa.string())


def _shares(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for ones, others in batches:
        pairs = zip(ones, others, strict=True)
        yield pa.array([share(a.as_py() or "", b.as_py() or "") for a, b in pairs], pa.float64())


def fingerprint(text: Column) -> Column:
    """The fingerprint of the whole text, a string; null counts as the empty text."""
    return F.arrow_udf(_fingerprints, "string")(text)


def contained(one: Column, other: Column) -> Column:
    """How much of the text with fingerprint ``one`` the text with fingerprint ``other`` has, from 0 to 1."""
    return F.arrow_udf(_shares, "double")(one, other)
