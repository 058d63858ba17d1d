"""Compression of token ids by an adaptive context-mixing range coder, many blocks at a time.

A frame of ids is split into blocks of ``BLOCK_IDS``.  Every block has a coder and a model of its own that start from
nothing, so a block can be decoded alone; numpy advances all blocks of a frame in step, one id each.  Three predictions
are mixed for every id: the id that last followed the same two ids (order 2), the one that last followed the same id
(order 1), and how often each id occurs in the frame (order 0, stored in its head).  How far orders 2 and 1 are trusted
adapts to how often they were right in the block so far.

Frame: magic, CRC-32 of the head; the head: number of ids, number of distinct ids, the distinct ids and their 16-bit
frequencies, the length and CRC-32 of each block; the blocks.  All integers are little-endian.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = 0x31584D54
BLOCK_IDS = 2048
#: Slots per block for what followed an id and a pair of ids: few enough that those of a whole frame stay in the cache.
CONTEXT_BITS = 8
#: Least and greatest trust in a guess, in parts of 2**16.
DOUBT, FAITH = 256, (1 << 16) - 4096
ONE = 1 << 16
_U = np.uint64
_DOUBT, _FAITH = np.int32(DOUBT), np.int32(FAITH)
_MIX_ONE, _MIX_TWO, _CONTEXT_SHIFT = np.uint32(2654435761), np.uint32(2246822519), np.uint32(32 - CONTEXT_BITS)
_WORD, _TOP, _ONE = _U(16), _U(48), _U(ONE)
_NONE, _FIXED, _NARROW = _U(0), _U(1 << 48), _U(1 << 42)


class _Model:
    """What all blocks expect next, as places among the distinct ids; coding and decoding make the same calls in the same order.

    Steps keep to one kind of number, of 32 bits or less where they can, as numpy is much slower when kinds are mixed.
    """

    def __init__(self, blocks: int, place_kind: type):
        self.base = np.arange(blocks, dtype=np.uint32) << CONTEXT_BITS
        self.after_one, self.after_two = np.zeros((2, blocks << CONTEXT_BITS), place_kind)
        self.last = self.before = np.zeros(blocks, np.uint32)
        #: By block: share of right guesses of order 2 where order 1 differs and where both agree, and of order 1 among the rest.
        self.trust_apart, self.trust_agreed, self.trust_one = (np.full(blocks, ONE // 4, np.int32) for _ in range(3))

    def expect(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(guess of order 2, guess of order 1, the share of the range of order 2, and that of both)"""
        one = self.last * _MIX_ONE
        self.at_one = (self.base + (one >> _CONTEXT_SHIFT)).astype(np.int64)
        self.at_two = (self.base + ((one ^ self.before) * _MIX_TWO >> _CONTEXT_SHIFT)).astype(np.int64)
        first, second = self.after_two.take(self.at_two, mode="clip"), self.after_one.take(self.at_one, mode="clip")
        self.differ = first != second
        self.two = np.where(self.differ, self.trust_apart, self.trust_agreed)
        rest = (self.trust_one.view(np.uint32) * (ONE - self.two).view(np.uint32) >> 16).view(np.int32)
        both = np.where(self.differ, self.two + rest, self.two)
        return first, second, self.two.astype(_U), both.astype(_U)

    def learn(self, ids: np.ndarray, hit_two: np.ndarray, hit_one: np.ndarray) -> None:
        two = self.two + (np.where(hit_two, _FAITH, _DOUBT) - self.two >> 5)
        self.trust_apart = np.where(self.differ, two, self.trust_apart)
        self.trust_agreed = np.where(self.differ, self.trust_agreed, two)
        one = self.trust_one + (np.where(hit_one, _FAITH, _DOUBT) - self.trust_one >> 5)
        self.trust_one = np.where(self.differ & ~hit_two, one, self.trust_one)
        self.after_one[self.at_one] = ids
        self.after_two[self.at_two] = ids
        self.before, self.last = self.last, ids.astype(np.uint32)


def _shares(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, their frequencies (1 at least, ``_total`` together), and the place of each id among them."""
    if ids.max() < 1 << 22:  # counting is faster than sorting where ids are as small as those of tokenizers
        count = np.bincount(ids)
        known = np.flatnonzero(count)
        place, count = (np.cumsum(count > 0) - 1).astype(np.uint32)[ids], count[known]
    else:
        known, place, count = np.unique(ids, return_inverse=True, return_counts=True)
    total = _total(len(known))
    share = 1 + (count * (total - len(known)) // count.sum())
    share[np.argmax(share)] += total - share.sum()
    return known.astype("<u4"), share.astype("<u4"), place.astype(np.uint32, copy=False)


def _least_kind(count: int) -> type:
    """The smallest kind of number that tells ``count`` things apart."""
    return np.uint16 if count <= 1 << 16 else np.uint32


def _total(distinct: int) -> int:
    return 1 << max(16, int(distinct).bit_length() + 1)


def encode(ids: np.ndarray) -> bytes:
    """The frame of an array of unsigned 32-bit ids; ``decode`` gives them back."""
    ids = np.ascontiguousarray(ids, np.uint32)
    if not len(ids):
        return _framed(np.array([0, 0], "<u4").tobytes(), [])
    known, share, places = _shares(ids)
    bits = _U(_total(len(known)).bit_length() - 1)
    begin = np.cumsum(share, dtype=np.uint64) - share
    share = share.astype(_U)
    blocks = -(-len(ids) // BLOCK_IDS)
    place_kind = _least_kind(len(known))
    padded = np.full(blocks * BLOCK_IDS, places[-1], place_kind)
    padded[:len(ids)] = places
    steps = np.ascontiguousarray(padded.reshape(blocks, BLOCK_IDS)[:, :len(ids)].T)
    model, low, width = _Model(blocks, place_kind), np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    # 16-bit words in the order in which they are fixed, and the block of each
    words, owners = [], []
    owner_kind = _least_kind(blocks)
    for now in steps:
        first, second, high, both = model.expect()
        hit_two = now == first
        hit_one = (now == second) & ~hit_two
        model.learn(now, hit_two, hit_one)
        unit = width >> _WORD
        # every id as if no guess were right, then the few that were guessed
        part = unit * (_ONE - both) >> bits
        hits = np.flatnonzero(hit_two | hit_one)
        own_unit, own_high, own_both, by_two = (x.take(hits, mode="clip") for x in (unit, high, both, hit_two))
        own_low = low.take(hits, mode="clip") + own_unit * np.where(by_two, _NONE, own_high)
        place = now.astype(np.int64)
        low += unit * both
        low += part * begin.take(place, mode="clip")
        width = part * share.take(place, mode="clip")
        low[hits] = own_low
        width[hits] = own_unit * np.where(by_two, own_high, own_both - own_high)
        ready = np.flatnonzero(_settled(low, width))
        while len(ready):
            own_low, own_width = low.take(ready, mode="clip"), width.take(ready, mode="clip") << _WORD
            words.append((own_low >> _TOP).astype("<u2"))
            owners.append(ready.astype(owner_kind))
            own_low <<= _WORD
            low[ready] = own_low
            more = _settled(own_low, own_width)
            width[ready] = own_width
            ready = ready[more]
    for shift in (48, 32, 16, 0):
        words.append((low >> _U(shift)).astype("<u2"))
        owners.append(np.arange(blocks, dtype=owner_kind))
    owner = np.concatenate(owners)
    body = memoryview(np.concatenate(words)[np.argsort(owner, kind="stable")].tobytes())
    ends = 2 * np.cumsum(np.bincount(owner))
    parts = [body[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    checks = np.array([[len(p), zlib.crc32(p)] for p in parts], "<u4")
    return _framed(b"".join([np.array([len(ids), len(known)], "<u4").tobytes(), known.tobytes(), share.astype("<u4").tobytes(), checks.tobytes()]), [body])


def _framed(head: bytes, blocks: list[bytes]) -> bytes:
    return b"".join([np.array([MAGIC, zlib.crc32(head)], "<u4").tobytes(), head, *blocks])


def _settled(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Which blocks' next 16 bits are fixed; a range that is too narrow across a carry is cut short to fix them."""
    same = (low ^ (low + width)) < _FIXED
    narrow = np.flatnonzero((width < _NARROW) & ~same)
    if len(narrow):
        cut = (~low[narrow] + _U(1)) & _U((1 << 42) - 1)
        width[narrow] = np.where(cut == 0, _U((1 << 42) - 1), cut)
        same[narrow] = True
    return same


class DamagedBlock(ValueError):
    """A block or the head of a frame doesn't match its checksum."""


def decode(frame: bytes) -> np.ndarray:
    """The ids of a frame; raises ``DamagedBlock`` if any part of it was changed."""
    if len(frame) < 16 or int.from_bytes(frame[:4], "little") != MAGIC:
        raise DamagedBlock("not a frame of token ids")
    check, total, distinct = (int(x) for x in np.frombuffer(frame, "<u4", 3, 4))
    if zlib.crc32(frame[8:16 + 8 * (distinct - (-total // BLOCK_IDS))]) != check:
        raise DamagedBlock("head of the frame")
    if not total:
        return np.empty(0, np.uint32)
    known, share = np.frombuffer(frame, "<u4", 2 * distinct, 16).reshape(2, -1)
    bits = _U(_total(distinct).bit_length() - 1)
    begin = np.cumsum(share, dtype=np.uint64) - share
    wide = share.astype(_U)
    place_kind = _least_kind(distinct)
    slots = np.repeat(np.arange(distinct, dtype=place_kind), share)
    blocks = -(-total // BLOCK_IDS)
    at = 16 + 8 * distinct
    checks = np.frombuffer(frame, "<u4", 2 * blocks, at).reshape(-1, 2)
    at += 8 * blocks
    ends = at + np.cumsum(checks[:, 0], dtype=np.int64)
    whole = memoryview(frame)
    for i, (end, (size, check)) in enumerate(zip(ends.tolist(), checks.tolist())):
        part = whole[end - size:end]
        if len(part) != size or zlib.crc32(part) != check:
            raise DamagedBlock(f"block {i} of {blocks}")
    words, read = np.frombuffer(frame, "<u2", (int(ends[-1]) - at) // 2, at), (ends - checks[:, 0] - at) // 2
    steps = np.empty((min(BLOCK_IDS, total), blocks), place_kind)
    model, low, width = _Model(blocks, place_kind), np.zeros(blocks, _U), np.full(blocks, (1 << 64) - 1, _U)
    code = np.zeros(blocks, _U)
    for _ in range(4):
        code = (code << _WORD) | words[read]
        read += 1
    last_slot = _U(len(slots) - 1)
    for now in steps:
        first, second, high, both = model.expect()
        unit = width >> _WORD
        ahead = code - low
        to_two, to_both = unit * high, unit * both
        hit_two = ahead < to_two
        hit = ahead < to_both
        # every id as if no guess were right, then the few that were guessed
        part = unit * (_ONE - both) >> bits
        slots.take(np.minimum((ahead - to_both) // part, last_slot).view(np.int64), out=now, mode="clip")
        hits = np.flatnonzero(hit)
        by_two, own_two = hit_two.take(hits, mode="clip"), to_two.take(hits, mode="clip")
        own_low = low.take(hits, mode="clip") + np.where(by_two, _NONE, own_two)
        now[hits] = np.where(by_two, first.take(hits, mode="clip"), second.take(hits, mode="clip"))
        place = now.astype(np.int64)
        low += to_both
        low += part * begin.take(place, mode="clip")
        width = part * wide.take(place, mode="clip")
        low[hits] = own_low
        width[hits] = np.where(by_two, own_two, to_both.take(hits, mode="clip") - own_two)
        model.learn(now, hit_two, hit & ~hit_two)
        ready = np.flatnonzero(_settled(low, width))
        while len(ready):
            own_low, own_width = low.take(ready, mode="clip") << _WORD, width.take(ready, mode="clip") << _WORD
            at = read.take(ready, mode="clip")
            code[ready] = (code.take(ready, mode="clip") << _WORD) | words.take(at, mode="clip")
            read[ready] = at + 1
            more = _settled(own_low, own_width)
            low[ready] = own_low
            width[ready] = own_width
            ready = ready[more]
    return known[steps.T.reshape(-1)[:total]]
