"""Store a shard of token ids as a compressed wavelet matrix (Claude, Navarro and Ordóñez, 2015).

Token ids are mapped to *codes* in descending order of frequency, so the high bits of the codes are mostly 0. Bit plane
0 holds the most significant bit of every code. Each subsequent plane holds the next bit, after the codes have been
stably partitioned by the previous plane's bit, zeros first. Planes are split into independently compressed blocks, and
a rank directory stores the number of ones before each block, so rank and select decompress only the blocks they need.

File layout: ``MAGIC``, the token count, the block size in bits, the frame count and the frame offsets, followed by the
zstd frames: document ids, document lengths, the code-to-token-id table, the rank directory, and the blocks in plane
order. All integers are 64-bit little-endian.
"""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard

from playshelf.llm.arrays import lengths_to_offsets

MAGIC = b"WAVELET1"
BLOCK_BITS = 2**16

_HEADER_FORMAT = "<8sqqq"
_DOC_IDS, _LENGTHS, _ALPHABET, _DIRECTORY, _FIRST_BLOCK = range(5)


def serialize_shard(
    doc_ids: np.ndarray,
    doc_lengths: np.ndarray,
    token_ids: np.ndarray,
    block_bits: int = BLOCK_BITS,
) -> bytes:
    """Serialize the documents' concatenated ``token_ids`` as a shard file. ``block_bits`` must be a multiple of 64."""
    token_counts = np.bincount(token_ids)
    alphabet = np.argsort(-token_counts, kind="stable")[
        : np.count_nonzero(token_counts)
    ]
    token_to_code = np.zeros(len(token_counts), np.min_scalar_type(len(alphabet) - 1))
    token_to_code[alphabet] = np.arange(len(alphabet))

    codes, blocks, directory = token_to_code[token_ids], [], []
    for shift in reversed(range(_plane_count(alphabet))):
        bits = (codes & (1 << shift)) != 0
        plane = np.zeros((len(token_ids) // block_bits + 1, block_bits // 8), np.uint8)
        plane.ravel()[: (len(token_ids) + 7) // 8] = np.packbits(
            bits, bitorder="little"
        )
        blocks += list(plane)
        directory.append(
            lengths_to_offsets(np.bitwise_count(plane.view("<u8")).sum(axis=1))
        )
        codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])

    tables = [
        np.asarray(table, "<i8")
        for table in (doc_ids, doc_lengths, alphabet, directory)
    ]
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frames = [compressor.compress(payload.tobytes()) for payload in tables + blocks]
    offsets = lengths_to_offsets([len(frame) for frame in frames]).astype("<i8")
    return b"".join(
        [
            struct.pack(_HEADER_FORMAT, MAGIC, len(token_ids), block_bits, len(frames)),
            offsets.tobytes(),
            *frames,
        ]
    )


def _plane_count(alphabet: np.ndarray) -> int:
    return max(len(alphabet) - 1, 1).bit_length()


class ShardReader:
    """Random-access reader for a shard file. Token positions are zero-based. A corrupt frame raises when it is read."""

    def __init__(self, file: pa.NativeFile):
        header_size = struct.calcsize(_HEADER_FORMAT)
        magic, self.size, self._block_bits, num_frames = struct.unpack(
            _HEADER_FORMAT, file.read_at(header_size, 0)
        )
        if magic != MAGIC:
            raise ValueError("Not a wavelet matrix shard")
        self._file, self._blocks, offset_table_size = (
            file,
            self.size // self._block_bits + 1,
            8 * (num_frames + 1),
        )
        self._offsets = (
            header_size
            + offset_table_size
            + np.frombuffer(file.read_at(offset_table_size, header_size), "<i8")
        ).tolist()
        self._alphabet = self._table(_ALPHABET)
        self._planes = range(_plane_count(self._alphabet))
        self._ones_before = self._table(_DIRECTORY).reshape(len(self._planes), -1)
        self._zeros = self.size - self._ones_before[:, -1]

    @cached_property
    def doc_ids(self) -> np.ndarray:
        return self._table(_DOC_IDS)

    @cached_property
    def doc_offsets(self) -> np.ndarray:
        """The start offset of each document, followed by the end offset of the last one."""
        return lengths_to_offsets(self._table(_LENGTHS))

    def tokens(self) -> np.ndarray:
        """Decode all token ids in order by inverting each plane's permutation, from the last plane to the first."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self._alphabet) - 1))
        for shift, plane in enumerate(reversed(self._planes)):
            bits = self._bits(plane, range(self._blocks))[: self.size]
            restored_codes = np.empty_like(codes)
            restored_codes[np.flatnonzero(~bits)] = codes[: self._zeros[plane]]
            restored_codes[np.flatnonzero(bits)] = codes[self._zeros[plane] :] | (
                1 << shift
            )
            codes = restored_codes
        return self._alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self._planes:
            ranks, inclusive_ranks = self._rank(
                plane, np.concatenate([positions, positions + 1])
            ).reshape(2, -1)
            codes = 2 * codes + inclusive_ranks - ranks
            positions = np.where(
                inclusive_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def count(self, token_id: int, start: int, stop: int) -> int:
        """Count the occurrences of ``token_id`` in ``[start, stop)``."""
        return len(self._descend(token_id, start, stop)[1])

    def occurrences(self, token_id: int, start: int, stop: int) -> np.ndarray:
        """Return the positions of ``token_id`` in ``[start, stop)``, in ascending order."""
        bits, match_range = self._descend(token_id, start, stop)
        positions = np.arange(match_range.start, match_range.stop)
        for plane in reversed(self._planes if match_range else ()):
            positions = self._select(
                plane, bits[plane], positions - bits[plane] * self._zeros[plane]
            )
        return positions

    def _descend(self, token_id: int, start: int, stop: int) -> tuple[list[int], range]:
        """Return the token's code bits and the range its occurrences in ``[start, stop)`` map to after the last plane."""
        codes = np.flatnonzero(self._alphabet == token_id)
        if not len(codes):
            return [], range(0)
        bits = [int(codes[0]) >> shift & 1 for shift in self._planes[::-1]]
        bounds = np.clip([start, stop], 0, self.size)
        for plane, bit in enumerate(bits):
            ranks = self._rank(plane, bounds)
            bounds = self._zeros[plane] + ranks if bit else bounds - ranks
        return bits, range(*bounds)

    def _rank(self, plane: int, positions: np.ndarray) -> np.ndarray:
        """Count the ones before each position in a plane."""
        block_ids, bit_offsets = np.divmod(positions, self._block_bits)
        unique_blocks, inverse = np.unique(block_ids, return_inverse=True)
        words = self._unpacked(plane, unique_blocks).view("<u8")
        word_ranks = lengths_to_offsets(np.bitwise_count(words))
        first_word = inverse * (self._block_bits // 64)
        word_idx = first_word + bit_offsets // 64
        mask = (np.uint64(1) << (bit_offsets % 64).astype(np.uint64)) - np.uint64(1)
        return (
            self._ones_before[plane, block_ids]
            + word_ranks[word_idx]
            - word_ranks[first_word]
            + np.bitwise_count(words[word_idx] & mask)
        )

    def _select(self, plane: int, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` in a plane, for each zero-based k in ``ranks``."""
        ones_before = self._ones_before[plane]
        block_ranks = (
            ones_before
            if bit
            else np.arange(len(ones_before)) * self._block_bits - ones_before
        )
        block_ids = np.searchsorted(block_ranks, ranks, "right") - 1
        unique_blocks, inverse = np.unique(block_ids, return_inverse=True)
        matches = np.flatnonzero(self._bits(plane, unique_blocks) == bit)
        selected = matches[
            lengths_to_offsets(np.diff(block_ranks)[unique_blocks])[inverse]
            + ranks
            - block_ranks[block_ids]
        ]
        return block_ids * self._block_bits + selected % self._block_bits

    def _bits(self, plane: int, block_ids: np.ndarray | range) -> np.ndarray:
        return np.unpackbits(self._unpacked(plane, block_ids), bitorder="little").view(
            bool
        )

    def _unpacked(self, plane: int, block_ids: np.ndarray | range) -> np.ndarray:
        first_frame = _FIRST_BLOCK + plane * self._blocks
        return np.frombuffer(
            b"".join(self._frame(first_frame + block_id) for block_id in block_ids),
            np.uint8,
        )

    def _table(self, frame_index: int) -> np.ndarray:
        return np.frombuffer(self._frame(frame_index), "<i8")

    def _frame(self, frame_index: int) -> bytes:
        start, stop = self._offsets[frame_index : frame_index + 2]
        return zstandard.decompress(self._file.read_at(stop - start, start))
