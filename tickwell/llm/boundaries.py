"""Where the characters of a UTF-8 text begin, as a compressed set of byte offsets.

The offsets are kept in containers of 65,536 bytes each. A container stores whichever is
smallest: the offsets themselves, one bit per byte, or runs of neighbouring offsets (plain
ASCII text is a single run). The characters before each container are counted, so the
offset of any character takes one search for its container and one selection within.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CONTAINER_BYTES = 1 << 16
_BIT_COUNTS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(axis=1)


@dataclass
class ArrayContainer:
    """Offsets in order, two bytes each."""

    offsets: np.ndarray

    def select(self, rank: int) -> int:
        return int(self.offsets[rank])


@dataclass
class BitmapContainer:
    """One bit per byte of text, with the number of offsets before each group of eight."""

    bits: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        group = int(np.searchsorted(self.before, rank, side="right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bits[group : group + 1]))
        return 8 * group + int(inside[rank - self.before[group]])


@dataclass
class RunContainer:
    """First offsets of runs, with the number of offsets before each run."""

    first: np.ndarray
    before: np.ndarray

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.first[run]) + rank - int(self.before[run])


def container(begins: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for the true places of ``begins``."""
    edges = np.flatnonzero(np.diff(begins, prepend=False, append=False))
    first, after = edges[::2], edges[1::2]
    count = int((after - first).sum())
    sizes = {RunContainer: 4 * len(first), ArrayContainer: 2 * count, BitmapContainer: CONTAINER_BYTES // 8}
    kind = min(sizes, key=sizes.get)
    if kind is RunContainer:
        return RunContainer(first.astype(np.uint16), np.cumsum(after - first) - (after - first))
    if kind is ArrayContainer:
        return ArrayContainer(np.flatnonzero(begins).astype(np.uint16))
    bits = np.packbits(begins)
    held = _BIT_COUNTS[bits]
    return BitmapContainer(bits, np.cumsum(held) - held)


class CharacterBoundaries:
    """The offsets at which a text's characters begin, and its end."""

    def __init__(self, text: bytes) -> None:
        begins = (np.frombuffer(text, np.uint8) & 0xC0) != 0x80
        blocks = [begins[at : at + CONTAINER_BYTES] for at in range(0, len(begins), CONTAINER_BYTES)]
        self.containers = [container(block) for block in blocks]
        self.before = np.cumsum([0, *map(np.count_nonzero, blocks)])  # characters before each container, and in all
        self.end = len(text)

    def __len__(self) -> int:
        return int(self.before[-1])

    def offset(self, character: int) -> int:
        """The byte at which a character begins; the text's end for the one after the last."""
        if character == len(self):
            return self.end
        at = int(np.searchsorted(self.before, character, side="right")) - 1
        return at * CONTAINER_BYTES + self.containers[at].select(character - int(self.before[at]))
