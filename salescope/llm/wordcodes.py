"""Fixed-width fingerprints of words and word sequences, computed a text at a time.

A word is a run of bytes other than ASCII white space (0x20 and 0x09 to 0x0D), with A-Z
lower-cased. Its code is a 64-bit polynomial hash over random byte values, so equal words
have equal codes on every machine and two different words share one with a chance near
2**-64. Texts are read as UTF-8 bytes; everything runs on whole numpy arrays.
"""

from __future__ import annotations

import numpy as np

#: Bytes hashed at once; longer texts are cut at white space, which changes no code.
PIECE = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
_VALUE[_SPACE] = 0
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(int(_BASE), 4096)
_DOWN = _powers(pow(int(_BASE), -1, 2**64), 4096)


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of each code over all 64 bits (a bijection)."""
    codes = (codes ^ (codes >> np.uint64(32))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def _piece_codes(data: np.ndarray) -> np.ndarray:
    global _UP, _DOWN
    if len(data) > len(_UP):
        size = 1 << int(len(data) - 1).bit_length()
        _UP, _DOWN = _powers(int(_BASE), size), _powers(pow(int(_BASE), -1, 2**64), size)
    filled = ~_SPACE[data]
    first = filled.copy()
    first[1:] &= ~filled[:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    return mix(np.add.reduceat(_VALUE[data] * _UP[: len(data)], starts) * _DOWN[starts])


def word_codes(text: bytes) -> np.ndarray:
    """The codes of the words of a UTF-8 text, in order; repeated words repeat."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= PIECE:
        return _piece_codes(data)
    parts, at = [], 0
    while at < len(data):
        end = min(at + PIECE, len(data))
        while end < len(data):  # move the cut to the next white space
            gap = np.flatnonzero(_SPACE[data[end : end + PIECE]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + PIECE, len(data))
        parts.append(_piece_codes(data[at:end]))
        at = end
    return np.concatenate(parts)


def shingle_codes(words: np.ndarray, size: int = 5) -> np.ndarray:
    """The codes of all runs of ``size`` words; of the whole sequence if it is shorter."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * _BASE + words[k : k + n]
    return mix(total + np.uint64(size))


def byte_planes(numbers: np.ndarray) -> bytes:
    """64-bit numbers that aren't negative, first their highest bytes. Bytes that are zero in all of them are left
    out; the first byte says how many are kept. So a number takes little memory in Spark, too."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    planes = numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T
    return bytes([width]) + planes.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    """The numbers of ``byte_planes``, as unsigned integers."""
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    numbers = np.zeros((planes.shape[1], 8), np.uint8)
    numbers[:, 8 - data[0] :] = planes.T
    return numbers.view(">u8").ravel().astype(np.uint64)


def packed(numbers: np.ndarray) -> bytes:
    """Sorted 64-bit numbers, at least one, as the first one and the bytes of their differences."""
    numbers = numbers.view(np.uint64)
    return numbers[:1].astype(">u8").tobytes() + byte_planes(np.diff(numbers))


def unpacked(data: bytes) -> np.ndarray:
    """The numbers of ``packed``, as unsigned integers."""
    first = np.frombuffer(data, ">u8", 1).astype(np.uint64)
    return np.cumsum(np.concatenate([first, from_planes(data[8:])]), dtype=np.uint64)
