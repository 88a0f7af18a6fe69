"""Binary file format for token id shards. All numbers are little-endian.

    header       magic bytes, then the table entry, document and token counts
    table        distinct token ids, then their frequencies; shared by all blocks in the file
    documents    each document's id, token count, and a flag for whether the id is non-null
    checkpoints  each block's length, word and id checksums, and lane states
    checksum     CRC-32 of all of the above
    blocks       the rANS words of each block

Each file is self-contained and supports random access: reading a range of ids decodes only the blocks it overlaps.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa

from tidegauge.llm import rans
from tidegauge.llm.batches import sizes_to_offsets
from tidegauge.llm.files import resolve_filesystem

MAGIC = b"TGRANS01"
HEADER = "<8sQQQ"
HEADER_BYTES = struct.calcsize(HEADER)
DOCUMENT = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("has_id", "?")])


def write_shard(
    path: str, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
) -> int:
    """Write consecutive documents and return the file size in bytes. ``lengths`` must sum to ``len(token_ids)``."""
    table = rans.FrequencyTable.fit(token_ids)
    checkpoints, blocks = rans.encode(token_ids, table)
    documents = np.zeros(len(lengths), DOCUMENT)
    documents["doc_id"], documents["n_tokens"] = (
        doc_ids.fill_null(0).to_numpy(),
        lengths,
    )
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    sections = [
        section.tobytes()
        for section in (table.ids, table.frequencies, documents, checkpoints)
    ]
    index = b"".join(
        [
            struct.pack(HEADER, MAGIC, len(table.ids), len(documents), len(token_ids)),
            *sections,
        ]
    )

    filesystem, fs_path = resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    with filesystem.open_output_stream(fs_path, compression=None) as file:
        file.write(index + zlib.crc32(index).to_bytes(4, "little"))
        for words in blocks:
            file.write(words.tobytes())
        return file.tell()


class Shard:
    """Reader for a single token shard. Raises ``ValueError`` if any data it reads is corrupt."""

    def __init__(self, path: str) -> None:
        self.path = path
        header = self._read(0, HEADER_BYTES)
        magic, n_entries, n_docs, self.n_tokens = struct.unpack(HEADER, header)
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        n_blocks = -(-self.n_tokens // rans.BLOCK_SIZE)
        table_end = 8 * n_entries
        documents_end = table_end + n_docs * DOCUMENT.itemsize
        index = self._read(
            HEADER_BYTES, documents_end + n_blocks * rans.CHECKPOINT.itemsize + 4
        )
        if zlib.crc32(index[:-4], zlib.crc32(header)) != int.from_bytes(
            index[-4:], "little"
        ):
            raise ValueError(f"The index of {path} does not match its checksum")

        documents = np.frombuffer(index, DOCUMENT, n_docs, table_end)
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.lengths = documents["n_tokens"].astype(np.int64)
        self.table = rans.FrequencyTable(
            *np.frombuffer(index, "<u4", 2 * n_entries).reshape(2, -1)
        )
        self._checkpoints = np.frombuffer(
            index, rans.CHECKPOINT, n_blocks, documents_end
        )
        self._block_offsets = (
            HEADER_BYTES
            + len(index)
            + 4 * sizes_to_offsets(self._checkpoints["n_words"])
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in this shard."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"{self.path} has no ids from {start} to {stop}")
        first_block = start // rans.BLOCK_SIZE
        end_block = -(-stop // rans.BLOCK_SIZE)
        byte_offset = int(self._block_offsets[first_block])
        words = np.frombuffer(
            self._read(byte_offset, int(self._block_offsets[end_block]) - byte_offset),
            "<u4",
        )
        n_skipped = first_block * rans.BLOCK_SIZE
        n_ids = min(end_block * rans.BLOCK_SIZE, self.n_tokens) - n_skipped
        try:
            return rans.decode(
                self._checkpoints[first_block:end_block], words, self.table, n_ids
            )[start - n_skipped : stop - n_skipped]
        except ValueError as error:
            raise ValueError(f"{self.path} is damaged. {error}") from error

    def _read(self, offset: int, size: int) -> bytes:
        filesystem, fs_path = resolve_filesystem(self.path)
        with filesystem.open_input_file(fs_path) as file:
            if offset + size > file.size():
                raise ValueError(f"{self.path} is cut off")
            return file.read_at(size, offset)
