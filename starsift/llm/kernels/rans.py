"""Token id block compression with a static range asymmetric numeral system (rANS; Duda, 2013).

Token ``i`` of a block belongs to lane ``i % lanes``. Each lane has a 64-bit state, and all lanes
share one stream of 32-bit words (Giesen, 2014), so one array operation advances them all. Each
segment of ``steps`` tokens per lane has a checkpoint that lets it be decoded independently.

A block is laid out as follows, with all numbers little-endian:

    header        "RANS", table checksum u32, tokens u64, lanes u32, steps u32
    checkpoints   per segment: first word u64, CRC-32 of its ids as u32, a state u64 per lane
    words         u32 each
    trailer       CRC-32 of everything before it, u32
"""

import struct
import zlib

import numpy as np

_MAGIC = b"RANS"
_HEADER_FORMAT = "<4sIQII"
_TRAILER_FORMAT = "<I"

# States stay in [2**31, 2**63).
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)

_MAX_LANES = 1024
_TOKENS_PER_LANE = 1024
SEGMENT_STEPS = 512


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalize counts to frequencies that sum to a power of two. Non-zero counts stay non-zero."""
    used = counts > 0
    num_slots = 1 << max(16, int(used.sum()).bit_length() + 4)
    probabilities = counts / max(1, counts.sum())
    frequencies = (
        np.floor(probabilities * (num_slots - used.sum())).astype(np.int64) + used
    )
    frequencies[counts.argmax()] += num_slots - frequencies.sum()
    return frequencies


def _checkpoint_dtype(lanes: int) -> np.dtype:
    return np.dtype([("word", "<u8"), ("checksum", "<u4"), ("states", "<u8", (lanes,))])


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class BlockCoder:
    """Encodes and decodes blocks using a frequency table from ``scale_counts``."""

    def __init__(self, frequencies: np.ndarray):
        self._frequencies = frequencies.astype(np.uint64)
        self._starts = np.cumsum(self._frequencies) - self._frequencies
        self._bits = np.uint64(int(frequencies.sum()).bit_length() - 1)
        self._owners = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), frequencies
        )
        self._table_checksum = _checksum(frequencies)

    def encode(self, ids: np.ndarray, steps: int = SEGMENT_STEPS) -> bytes:
        """Encode ``ids`` as one block, with a checkpoint every ``steps`` tokens per lane."""
        lanes = min(_MAX_LANES, len(ids) // _TOKENS_PER_LANE + 1)
        segment_size = lanes * steps
        checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(lanes))
        states = np.full(lanes, _STATE_LOWER_BOUND)
        # rANS is LIFO: tokens are encoded last to first, and words are emitted in reverse order.
        segments = []
        for i in reversed(range(len(checkpoints))):
            segment = ids[i * segment_size : (i + 1) * segment_size]
            segments.insert(0, self._push(segment, states))
            checkpoints[i] = (0, _checksum(segment), states)
        checkpoints["word"][1:] = np.cumsum([len(words) for words in segments[:-1]])

        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, self._table_checksum, len(ids), lanes, steps
        )
        body = b"".join(
            [header, checkpoints.tobytes(), *(words.tobytes() for words in segments)]
        )
        return body + struct.pack(_TRAILER_FORMAT, zlib.crc32(body))

    def decode(
        self, block: bytes, start: int = 0, stop: int | None = None
    ) -> np.ndarray:
        """Return the ids in ``[start, stop)``, decoding only the segments that contain them.

        Raises ``ValueError`` if the block is corrupt or was encoded with another frequency table.
        """
        body = memoryview(block)[: -struct.calcsize(_TRAILER_FORMAT)]
        if block[:4] != _MAGIC or block[len(body) :] != struct.pack(
            _TRAILER_FORMAT, zlib.crc32(body)
        ):
            raise ValueError("a token block fails its checksum")
        _, table_checksum, count, lanes, steps = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        if table_checksum != self._table_checksum:
            raise ValueError("a token block was coded with another frequency table")
        segment_size = lanes * steps
        stop = count if stop is None else stop
        if not 0 <= start <= stop <= count:
            raise ValueError(
                f"a block of {count} tokens has no range {start} to {stop}"
            )

        body = body[struct.calcsize(_HEADER_FORMAT) :]
        checkpoints = np.frombuffer(
            body, _checkpoint_dtype(lanes), -(-count // segment_size)
        )
        words = np.frombuffer(body[checkpoints.nbytes :], "<u4")
        ids = np.empty(count, "<u4")
        for i in range(start // segment_size, -(-stop // segment_size)):
            first_word, checksum, states = checkpoints[i]
            segment = ids[i * segment_size : (i + 1) * segment_size]
            self._pop(segment, states.copy(), words[first_word:])
            if _checksum(segment) != checksum:
                raise ValueError("decoded tokens fail their checksum")
        return ids[start:stop]

    def _push(self, ids: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Encode a segment into ``states`` in place and return the emitted words in read order."""
        frequencies = self._frequencies.take(ids)
        starts = self._starts.take(ids)
        if not frequencies.all():
            raise ValueError("an id has no frequency in the table")
        limits = frequencies << (np.uint64(63) - self._bits)
        complements = (np.uint64(1) << self._bits) - frequencies
        emitted = []
        for offset in reversed(range(0, len(ids), len(states))):
            step = slice(offset, offset + len(states))
            active = states[: len(ids) - offset]
            renorm_lanes = (active >= limits[step]).nonzero()[0]
            emitted.append(active[renorm_lanes])
            active[renorm_lanes] = emitted[-1] >> _WORD_BITS
            active += active // frequencies[step] * complements[step] + starts[step]
        return np.concatenate(emitted[::-1]).astype("<u4")

    def _pop(self, ids: np.ndarray, states: np.ndarray, words: np.ndarray) -> None:
        """Decode a segment into ``ids`` in place, starting from the given states and words."""
        slot_mask = (np.uint64(1) << self._bits) - np.uint64(1)
        cursor = 0
        for offset in range(0, len(ids), len(states)):
            active = states[: len(ids) - offset]
            slots = active & slot_mask
            symbols = self._owners.take(slots.view(np.int64)).astype(np.intp)
            ids[offset : offset + len(states)] = symbols
            active >>= self._bits
            active *= self._frequencies.take(symbols)
            active += slots - self._starts.take(symbols)
            renorm_lanes = (active < _STATE_LOWER_BOUND).nonzero()[0]
            active[renorm_lanes] = (
                active[renorm_lanes] << _WORD_BITS
                | words[cursor : cursor + len(renorm_lanes)]
            )
            cursor += len(renorm_lanes)
