"""Vectorised polynomial hashes of substrings and of runs of words.

All arithmetic is modulo 2**64. A prefix sum over ``value[i] * BASE**i`` gives
the hash of any slice in constant time, so every window of a text is hashed
in a few array passes.
"""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word, so that any part of the hash can be compared."""
    out = values ^ (values >> np.uint64(32))
    out = out * np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _up_to(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers), 4096)
        _powers, _inverses = np.full(size, BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
        _powers[0] = _inverses[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        np.multiply.accumulate(_inverses, out=_inverses)


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``slices`` takes the hash of any slice of ``values``."""
    _up_to(len(values) + 1)
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers[: len(values)], out=out[1:])
    return out


def slices(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the slices [start, end); ``mix`` them before hashing them again or comparing a part of them."""
    return (sums[ends] - sums[starts]) * _inverses[starts]


def windows(sums: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every slice of the given width, by start."""
    n = len(sums) - width
    if n <= 0:
        return np.zeros(0, np.uint64)
    return (sums[width:] - sums[:n]) * _inverses[:n]


def repeats(hashes: np.ndarray) -> np.ndarray:
    """For each position, whether the same hash stands at an earlier one."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = ranked[1:] == ranked[:-1]
    return out


def covered(marks: np.ndarray, width: int, length: int) -> np.ndarray:
    """Which of ``length`` positions lie in a window of ``width`` whose start is marked."""
    steps = np.zeros(length + 1, np.int32)
    starts = np.flatnonzero(marks)
    steps[starts] += 1
    np.subtract.at(steps, starts + width, 1)
    return np.cumsum(steps[:length]) > 0


def words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash and length of every word of a text: every run of characters that are not blanks."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return mix(slices(prefix_sums(codes), starts, ends)), ends - starts
