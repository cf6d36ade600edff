"""Word shingles of texts as 64-bit hashes, and MinHash signatures of them, with NumPy over whole texts."""

from __future__ import annotations

import numpy as np

_random = np.random.default_rng(20_231)
#: A random number for each byte, and an odd base whose powers mark positions; all sums wrap at 2**64.
BYTE_CODES = _random.integers(1, 2**63, 256, dtype=np.uint64)
BASE = int(_random.integers(2**40, 2**62)) | 1
_powers: dict[str, np.ndarray] = {}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and BASE ** -i modulo 2**64 for i up to ``size`` at least."""
    if len(_powers.get("up", ())) < size:
        length = 1 << max(16, size.bit_length())
        for name, base in (("up", BASE), ("down", pow(BASE, -1, 2**64))):
            table = np.full(length, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def shingle_set(text: bytes | None, size: int = 4) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a UTF-8 text.

    A-Z count as a-z; words are parted by ASCII white space. A text of fewer words is
    one shingle; one without words has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    joined = np.frombuffer(b" ".join(words), dtype=np.uint8)
    up, down = _power_tables(len(joined) + 1)
    sums = np.empty(len(joined) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_CODES[joined] * up[: len(joined)], out=sums[1:])
    spaces = np.flatnonzero(joined == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(joined))
    last = min(size, len(words)) - 1
    starts, ends = starts[: len(starts) - last], ends[last:]
    return np.unique(_mixed((sums[ends] - sums[starts]) * down[starts]))


class MinHasher:
    """Signatures of ``bands * rows`` minima over linear permutations of 32-bit hashes."""

    def __init__(self, bands: int, rows: int):
        random = np.random.default_rng(977)
        self.bands, self.rows = bands, rows
        self.factor = random.integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offset = random.integers(0, 2**32, bands * rows, dtype=np.uint32)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """The minima; sets are worked through in parts, so that memory stays small for the longest texts."""
        low = (hashes >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factor), 2**32 - 1, dtype=np.uint32)
        for start in range(0, len(low), 512):
            part = self.factor[:, None] * low[None, start : start + 512]
            part += self.offset[:, None]
            np.minimum(least, part.min(axis=1), out=least)
        return least

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """One 64-bit key for each band of a signature, or of each row of them; a key holds the band's number."""
        rows = signatures.reshape(*signatures.shape[:-1], self.bands, self.rows)
        keys = np.broadcast_to(np.arange(1, self.bands + 1, dtype=np.uint64), rows.shape[:-1])
        for i in range(self.rows):
            keys = _mixed(keys * np.uint64(0x9E3779B97F4A7C15) + rows[..., i].astype(np.uint64))
        return keys.view(np.int64)
