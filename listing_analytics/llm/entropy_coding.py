"""Range asymmetric numeral systems (rANS) over arrays of token ids, with numpy.

An id of frequency f in 2**SCALE costs about SCALE - log2(f) bits.  The ids are
cut into blocks, each coded by LANES interleaved states that share one stream
of 32-bit words, and numpy steps all blocks at once.  Every SECTION steps the
states are kept as a checkpoint, so that a reader can start there: sections
decode independently and side by side.  A checksum guards each block.
"""

from __future__ import annotations

import zlib

import numpy as np

SCALE = 20
LANES = 32
SECTION = 256
BLOCK_STEPS = 512
BLOCK = LANES * BLOCK_STEPS
#: States stay at or above this; a state that would reach 2**63 gives off a word first.
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)


def shared_frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, whole numbers above 0 that sum to 2**SCALE.

    Ids are those of a vocabulary: an array up to the largest one is made.
    """
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    if len(symbols) > 1 << (SCALE - 1):
        raise ValueError(f"more than {1 << (SCALE - 1)} distinct ids")
    if not len(symbols):
        return symbols, counts.astype(np.uint32)
    spare = (1 << SCALE) - len(symbols)
    frequencies = 1 + counts * spare // counts.sum()
    frequencies[np.argmax(counts)] += (1 << SCALE) - frequencies.sum()
    return symbols, frequencies.astype(np.uint32)


def encode(ids: np.ndarray) -> dict[str, bytes]:
    """The parts of a segment's file record; see ``decode``."""
    ids = np.ascontiguousarray(ids, dtype="<u4")
    symbols, frequencies = shared_frequencies(ids)
    blocks = -(-len(ids) // BLOCK)
    checksums = np.array([zlib.crc32(ids[b * BLOCK:(b + 1) * BLOCK]) for b in range(blocks)], dtype="<u4")
    if not blocks:
        return {"symbols": b"", "frequencies": b"", "states": b"", "positions": b"", "words": b"", "checksums": b""}
    place_of = np.zeros(int(symbols[-1]) + 1, dtype=np.int32)
    place_of[symbols] = np.arange(len(symbols))
    # The last block is filled up with the commonest id, which costs next to nothing.
    filled = np.full(blocks * BLOCK, np.argmax(frequencies), dtype=np.int32)
    filled[: len(ids)] = place_of[ids]
    steps = filled.reshape(blocks, BLOCK_STEPS, LANES)
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    limit = frequency << np.uint64(63 - SCALE)

    state = np.full((blocks, LANES), LOWEST, dtype=np.uint64)
    given = np.zeros((BLOCK_STEPS, blocks, LANES), dtype=bool)
    words = np.zeros((BLOCK_STEPS, blocks, LANES), dtype=np.uint32)
    states = np.empty((BLOCK_STEPS // SECTION, blocks, LANES), dtype="<u8")
    for step in range(BLOCK_STEPS - 1, -1, -1):  # the last id goes in first, to come out last
        symbol = steps[:, step]
        f = frequency[symbol]
        full = state >= limit[symbol]
        given[step] = full
        words[step] = state.astype(np.uint32)
        state = np.where(full, state >> WORD, state)
        quotient = state // f
        state = (quotient << np.uint64(SCALE)) + (state - quotient * f) + start[symbol]
        if step % SECTION == 0:
            states[step // SECTION] = state
    # Words in reading order, block by block; the reader takes those of a step after its ids.
    given = given.transpose(1, 0, 2)
    in_section = given.reshape(blocks, -1, SECTION * LANES).sum(axis=2)
    positions = (np.cumsum(in_section) - in_section.ravel()).astype("<u4")
    return {
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": frequencies.astype("<u4").tobytes(),
        "states": np.ascontiguousarray(states.transpose(1, 0, 2)).tobytes(),
        "positions": positions.tobytes(),
        "words": words.transpose(1, 0, 2)[given].astype("<u4").tobytes(),
        "checksums": checksums.tobytes(),
    }


def decode(record: dict[str, bytes], count: int) -> np.ndarray:
    """The ``count`` ids of a record; all sections of all blocks step together."""
    if not count:
        return np.zeros(0, dtype="<u4")
    symbols = np.frombuffer(record["symbols"], "<u4")
    frequencies = np.frombuffer(record["frequencies"], "<u4")
    of_slot = np.repeat(np.arange(len(symbols), dtype=np.uint32), frequencies)
    frequency = frequencies.astype(np.uint64)
    start = np.cumsum(frequency) - frequency
    words = np.concatenate([np.frombuffer(record["words"], "<u4"), np.zeros(LANES, "<u4")])
    state = np.frombuffer(record["states"], "<u8").reshape(-1, LANES).copy()
    at = np.frombuffer(record["positions"], "<u4").astype(np.int64)
    out = np.empty((len(state), SECTION, LANES), dtype="<u4")
    mask = np.uint64((1 << SCALE) - 1)
    for step in range(SECTION):
        slot = state & mask
        symbol = of_slot[slot]
        out[:, step] = symbols[symbol]
        state = frequency[symbol] * (state >> np.uint64(SCALE)) + slot - start[symbol]
        low = state < LOWEST
        taken = np.cumsum(low, axis=1)
        word = words[np.minimum(at[:, None] + taken - 1, len(words) - 1)]
        state = np.where(low, (state << WORD) | word, state)
        at += taken[:, -1]
    ids = out.reshape(-1)[:count]
    checksums = np.frombuffer(record["checksums"], "<u4")
    for block, expected in enumerate(checksums):
        if zlib.crc32(np.ascontiguousarray(ids[block * BLOCK:(block + 1) * BLOCK])) != expected:
            raise ValueError(f"checksum of block {block} does not match")
    return ids
