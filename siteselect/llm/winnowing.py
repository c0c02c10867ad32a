"""Document fingerprints by winnowing.

Every run of ``gram`` characters has a rolling hash. Of each ``window`` successive hashes the smallest
is picked, of equal ones the rightmost. So two texts that share a passage of ``gram + window - 1``
characters share a pick inside it, wherever the passage stands, while only about two in ``window``
hashes are kept. Picks keep their positions, which tell where the shared passages lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The base of the rolling hash (odd, so that no character is lost), and a multiplier that mixes its bits.
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
LOW = np.uint64(0xFFFFFFFF)
# Characters hashed at once, which bounds the memory of a long text.
BLOCK = 1 << 20
# A pick as stored: how far it lies behind the pick before it (never more than a window), and its hash.
PICK = np.dtype([("gap", "u1"), ("hash", "<u4")])


def _rolling(codes: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit hash of every run of ``gram`` characters, put together from runs of half the length."""
    runs, size = codes.astype(np.uint64) + np.uint64(1), 1
    power, whole, length = BASE, None, 0
    while True:
        if gram & size:
            if whole is None:
                whole, length = runs, size
            else:
                n = len(codes) - length - size + 1
                whole, length = whole[:n] * power + runs[length:length + n], length + size
        if size * 2 > gram:
            break
        runs = runs[:-size] * power + runs[size:]
        power, size = np.uint64(int(power) ** 2 % (1 << 64)), size * 2
    mixed = (whole ^ (whole >> np.uint64(32))) * MIX
    return mixed >> np.uint64(32)


def _least(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of every ``window`` successive values."""
    size = 1
    while size * 2 <= window:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return values if size == window else np.minimum(values[:size - window], values[window - size:])


@dataclass(frozen=True)
class Winnowing:
    """The lengths of a gram and of a window."""

    gram: int = 12
    window: int = 24

    def __post_init__(self) -> None:
        if self.gram < 1 or not 1 <= self.window < 256:
            raise ValueError("a gram has at least 1 character, and a window 1 to 255 hashes")

    def picks(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the picks of a text, in order.

        Texts shorter than a gram are hashed whole, null and empty ones have no picks. If there are
        fewer hashes than a window, the smallest of them is picked.
        """
        codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4")
        if not len(codes):
            return np.array([], np.int64), np.array([], np.uint32)
        gram = min(self.gram, len(codes))
        found: list[np.ndarray] = []
        for at in range(0, max(1, len(codes) - gram - self.window + 2), BLOCK):
            hashes = _rolling(codes[at:at + BLOCK + gram + self.window - 2], gram)
            # Under equal hashes, the larger position is the smaller value.
            keyed = hashes << np.uint64(32) | (LOW - np.arange(len(hashes), dtype=np.uint64))
            least = _least(keyed, min(self.window, len(keyed)))
            least = least[np.concatenate([[True], least[1:] != least[:-1]])]
            found.append(np.stack([(LOW - (least & LOW)).astype(np.int64) + at, (least >> np.uint64(32)).astype(np.int64)]))
        position, hashes = np.concatenate(found, axis=1)
        fresh = np.concatenate([[True], position[1:] != position[:-1]])  # a pick can be that of two blocks
        return position[fresh], hashes[fresh].astype(np.uint32)

    def fingerprint(self, text: str | None) -> bytes:
        """The picks as bytes: for each a gap and a hash."""
        position, hashes = self.picks(text)
        out = np.empty(len(position), PICK)
        out["gap"], out["hash"] = np.diff(position, prepend=0), hashes
        return out.tobytes()


def picks_of(fingerprint: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of a stored fingerprint."""
    held = np.frombuffer(fingerprint, PICK)
    return np.cumsum(held["gap"], dtype=np.int64), held["hash"]


def likeness(a: bytes, b: bytes) -> float:
    """The share of the distinct hashes of two fingerprints that both hold; 1 if both are empty."""
    one, other = np.unique(picks_of(a)[1]), np.unique(picks_of(b)[1])
    both = len(np.intersect1d(one, other, assume_unique=True))
    return both / (len(one) + len(other) - both) if len(one) or len(other) else 1.0


def shared_places(a: bytes, b: bytes) -> list[tuple[int, int]]:
    """Where two texts agree: for each pick of ``a`` that ``b`` holds, its place in ``a`` and the first in ``b``."""
    (places, hashes), (others, held) = picks_of(a), picks_of(b)
    values, first = np.unique(held, return_index=True)
    at = np.searchsorted(values, hashes)
    found = np.flatnonzero(at < len(values))
    found = found[values[at[found]] == hashes[found]]
    return list(zip(places[found].tolist(), others[first[at[found]]].tolist(), strict=True))


def fingerprinted(text: str, winnowing: Winnowing = Winnowing()) -> Column:
    """The fingerprint (binary) of a text column; empty for null and empty texts."""
    @F.arrow_udf("binary")
    def of(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            yield pa.array([winnowing.fingerprint(t) for t in batch.to_pylist()], pa.binary())

    return of(F.col(text))


def alike(a: str, b: str) -> Column:
    """The likeness of two fingerprint columns, from 0 to 1; null counts as empty."""
    @F.arrow_udf("double")
    def of(pairs: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for one, other in pairs:
            yield pa.array([likeness(x or b"", y or b"") for x, y in zip(one.to_pylist(), other.to_pylist(), strict=True)], pa.float64())

    return of(F.col(a), F.col(b))
