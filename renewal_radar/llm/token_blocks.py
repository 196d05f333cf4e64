"""Token ids in blocks by patched frame of reference.

A block holds 256 ids. Its smallest id is subtracted and the rest packed with as many
bits as nine tenths of the ids need. The few larger ones are exceptions: their full
values stand in a list behind the packed part. Any block can be read on its own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: The share of ids, in percent, that the packed width must hold.
PERCENTILE = 90
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2"), ("ids", "<u2")])


def pack(ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The blocks of an array of unsigned 32-bit ids, and the size of each in bytes. Only the last may hold fewer than 256."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return b"", np.empty(0, np.int64)
    table = np.full(n * BLOCK, ids[-1], dtype=np.uint32)
    table[: len(ids)] = ids
    table = table.reshape(n, BLOCK)
    head = np.zeros(n, dtype=HEAD)
    head["least"], head["ids"] = table.min(axis=1), BLOCK
    head["ids"][-1] = len(ids) - (n - 1) * BLOCK
    rest = table - head["least"][:, None]
    rank = BLOCK * PERCENTILE // 100
    usual = np.partition(rest, rank, axis=1)[:, rank]
    head["width"] = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    large = rest.astype(np.uint64) >> head["width"][:, None].astype(np.uint64) > 0
    head["exceptions"] = large.sum(axis=1)
    sizes = HEAD.itemsize + head["width"].astype(np.int64) * (BLOCK // 8) + head["exceptions"].astype(np.int64) * 5
    parts: list[bytes] = [b""] * n
    for width in np.unique(head["width"]).tolist():
        same = np.flatnonzero(head["width"] == width)
        bits = np.unpackbits(rest[same].astype("<u4").view(np.uint8).reshape(len(same), BLOCK, 4), axis=2, count=width, bitorder="little")
        packed = np.packbits(bits.reshape(len(same), -1), axis=1, bitorder="little")
        for k, row in zip(same.tolist(), packed):
            parts[k] = row.tobytes()
    ends = np.cumsum(head["exceptions"].astype(np.int64))
    place, value = np.nonzero(large)[1].astype(np.uint8), rest[large]
    for k in range(n):
        low, high = ends[k] - head["exceptions"][k], ends[k]
        parts[k] = head[k].tobytes() + parts[k] + place[low:high].tobytes() + value[low:high].astype("<u4").tobytes()
    return b"".join(parts), sizes


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    if not len(starts):
        return np.empty(0, np.uint32)
    raw = np.frombuffer(data, dtype=np.uint8)
    head = raw[starts[:, None] + np.arange(HEAD.itemsize)].copy().view(HEAD)[:, 0]
    table = np.zeros((len(starts), BLOCK), dtype=np.uint32)
    body = starts + HEAD.itemsize
    for width in np.unique(head["width"]).tolist():
        same = np.flatnonzero(head["width"] == width)
        packed = raw[body[same][:, None] + np.arange(width * BLOCK // 8)]
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(same), BLOCK, width)
        wide = np.zeros((len(same), BLOCK, 32), dtype=np.uint8)
        wide[:, :, :width] = bits
        table[same] = np.packbits(wide, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for k in np.flatnonzero(head["exceptions"]).tolist():
        low, count = int(body[k]) + int(head["width"][k]) * BLOCK // 8, int(head["exceptions"][k])
        table[k, raw[low : low + count]] = np.frombuffer(data, dtype="<u4", count=count, offset=low + count)
    table += head["least"][:, None]
    return table.ravel()[(np.arange(BLOCK) < head["ids"][:, None]).ravel()]
