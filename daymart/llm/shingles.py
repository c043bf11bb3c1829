"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

#: A-Z to a-z, and every ASCII white space to a space.
PLAIN = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes of text hashed together; about forty times as much memory is in use meanwhile.
TOGETHER = 2_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of a splitmix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def factors(n: int, series: int) -> np.ndarray:
    """The first ``n`` fixed odd multipliers of a series."""
    return mixed(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(series)) | np.uint64(1)


def hashed(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    data = b" " + b" ".join(texts).translate(PLAIN)
    letters = np.frombuffer(data, np.uint8)
    inside = letters != 32
    starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    at = np.flatnonzero(inside)
    if not len(at):
        yield from (np.empty(0, np.uint64) for _ in texts)
        return
    first = np.searchsorted(at, starts)
    lengths = np.diff(first, append=len(at))
    place = at - np.repeat(starts, lengths)
    words = mixed(np.add.reduceat((letters[at].astype(np.uint64) + np.uint64(1)) * factors(int(lengths.max()), 1)[place], first))
    by_place = factors(width, 2)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * by_place[k]
    runs = mixed(runs)
    ends = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]) + 1)
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        if b - a >= width:
            yield np.unique(runs[a : b - width + 1])
        elif b > a:  # too short for a window: the whole sequence, apart from longer ones
            yield mixed((words[a:b] * by_place[: b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            yield np.empty(0, np.uint64)


def shingle_sets(texts: Iterable[bytes | None], width: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``width`` words,
    with A-Z lower-cased. A text with fewer words gives its whole sequence; a NULL,
    empty or blank text gives nothing."""
    some: list[bytes] = []
    size = 0
    for text in texts:
        some.append(text or b"")
        size += len(some[-1])
        if size >= TOGETHER:
            yield from hashed(some, width)
            some, size = [], 0
    if some:
        yield from hashed(some, width)
