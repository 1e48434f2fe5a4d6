"""Range asymmetric numeral system for token ids, with many interleaved coders.

The ids of a group share one static frequency table.  They are cut into blocks; each
block has its own coders, which take turns over its ids and share one stream of words.
A block's coder states and stream are all that is needed to decode it, so blocks decode
independently, here all at once with one NumPy operation for a step of every coder.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Coders in a block, ids in a full block, and bits of the frequency table's total.
LANES = 64
BLOCK_IDS = 1 << 16
SCALE = 20

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE)


def frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, at least 1 each and ``2 ** SCALE`` in total."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError("too many distinct ids for the frequency table")
    share = 1 + counts * ((1 << SCALE) - len(symbols)) // counts.sum()
    share[np.argmax(counts)] += (1 << SCALE) - share.sum()
    return symbols.astype(np.uint32), share.astype(np.uint32)


def encode(ids: np.ndarray) -> dict:
    """Code at least one id; returns the table and, for each block, states, words and a checksum."""
    symbols, share = frequencies(ids)
    n_blocks = -(-len(ids) // BLOCK_IDS)
    lanes = n_blocks * LANES
    steps = -(-len(ids) // lanes)
    place = np.full(steps * lanes, np.argmax(share), np.int64)
    place[:len(ids)] = np.searchsorted(symbols, ids)
    # block after block; within a block, step after step
    place = place.reshape(n_blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, lanes)
    size, low = share.astype(np.uint64), np.cumsum(share, dtype=np.uint64) - share
    state = np.full(lanes, _LOW)
    words, sent = np.zeros((steps, lanes), np.uint32), np.zeros((steps, lanes), bool)
    for step in range(steps - 1, -1, -1):
        f = size[place[step]]
        full = state >= f << np.uint64(63 - SCALE)
        words[step], sent[step] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> _WORD, state)
        times = state // f
        state = (times << _BITS) + (state - times * f) + low[place[step]]
    streams, crcs = [], []
    for b in range(n_blocks):
        own = slice(b * LANES, (b + 1) * LANES)
        streams.append(words[:, own][sent[:, own]].astype("<u4").tobytes())
        crcs.append(zlib.crc32(ids[b * steps * LANES:(b + 1) * steps * LANES].astype("<u4").tobytes()))
    return {"n_ids": len(ids), "symbols": symbols.astype("<u4").tobytes(), "shares": share.astype("<u4").tobytes(),
            "states": [s.astype("<u8").tobytes() for s in state.reshape(n_blocks, LANES)],
            "words": streams, "checksums": crcs}


def decode(group: dict) -> np.ndarray:
    """The ids of a group; raises ValueError if a block does not match its checksum."""
    symbols, share = np.frombuffer(group["symbols"], "<u4"), np.frombuffer(group["shares"], "<u4")
    n_blocks, n = len(group["states"]), group["n_ids"]
    lanes = n_blocks * LANES
    steps = -(-n // lanes)
    size, low = share.astype(np.uint64), np.cumsum(share, dtype=np.uint64) - share
    at_slot = np.repeat(np.arange(len(symbols), dtype=np.int32), share)
    state = np.frombuffer(b"".join(group["states"]), "<u8").copy()
    streams = [np.frombuffer(words, "<u4") for words in group["words"]]
    stream = np.concatenate([*streams, np.zeros(1, np.uint32)]).astype(np.uint64)
    length = np.array([len(s) for s in streams])
    read = np.cumsum(length) - length
    out = np.empty((steps, lanes), np.int32)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        out[step] = place = at_slot[slot]
        state = size[place] * (state >> _BITS) + slot - low[place]
        short = (state < _LOW).reshape(n_blocks, LANES)
        taken = np.cumsum(short, axis=1)
        at = np.minimum(read[:, None] + taken - 1, len(stream) - 1).ravel()
        state = np.where(short.ravel(), state << _WORD | stream[at], state)
        read = read + taken[:, -1]
    ids = symbols[out.reshape(steps, n_blocks, LANES).transpose(1, 0, 2).ravel()[:n]]
    for b, crc in enumerate(group["checksums"]):
        if zlib.crc32(ids[b * steps * LANES:(b + 1) * steps * LANES].tobytes()) != crc:
            raise ValueError(f"block {b} does not match its checksum")
    return ids
