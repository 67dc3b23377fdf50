"""A lookup table from 64-bit hashes to rows of counts, stored as sorted arrays that workers memory-map.

Each shard of the hash range is one file holding its distinct rows, one sorted entry per hash, and a sparse index
of the entries. Few rows are distinct, so they are dictionary encoded, with the code in an entry's low bits. This
discards the same number of high hash bits, which are mostly redundant with the shard id. The sparse index narrows
a lookup to about one page of entries.
"""

import os
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from clearshelf.llm.arrays import (
    GOLDEN_RATIO,
    distinct,
    lengths_to_offsets,
    pack_bytes,
    run_offsets,
    unpack_bytes,
)
from clearshelf.llm.exchange import assign_shards
from clearshelf.sources.folders import resolve_file_system, atomic_write

# Operating systems limit the number of memory mappings per process.
_MAP_BATCH_SIZE = 16_384

_ENTRIES_PER_PART = 20
_SEARCH_STEPS = (16, 8, 4, 2, 1)


class Shard(NamedTuple):
    """A dictionary of packed rows (``palette``), sorted ``entries``, and offsets of equal-width buckets (``guide``)."""

    palette: np.ndarray
    entries: np.ndarray
    guide: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, rows: np.ndarray) -> "Shard":
        """Build a shard from distinct hashes and their rows."""
        flat_values = np.ascontiguousarray(rows, "<f8").ravel()
        row_bytes = 8 * rows.shape[1]
        dictionary, codes = distinct(
            pack_bytes(flat_values.view(np.uint8), np.arange(len(keys) + 1) * row_bytes)
        )
        entries = np.sort(
            _base_entries(keys, len(dictionary)) | codes.astype(np.uint64)
        )
        num_buckets = len(entries) // _ENTRIES_PER_PART + 1
        bucket_offsets = lengths_to_offsets(
            np.bincount(assign_shards(entries, num_buckets), minlength=num_buckets)
        ).astype("<i4")
        return cls(
            unpack_bytes(dictionary)[0].view(f"V{row_bytes}"), entries, bucket_offsets
        )

    @classmethod
    def view(cls, buffer: pa.Buffer, width: int) -> "Shard":
        """Return a zero-copy view of the shard stored in a buffer."""
        lengths = np.frombuffer(buffer, "<i8", 3)
        offset = 24
        arrays = []
        for dtype, length in zip((f"V{8 * width}", "<u8", "<i4"), lengths):
            arrays.append(np.frombuffer(buffer, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(*arrays)

    def serialised(self) -> list[bytes]:
        """Serialize the shard as a header with the three array lengths, followed by the arrays."""
        return [
            array.tobytes() for array in (np.array(list(map(len, self)), "<i8"), *self)
        ]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the keys present in the shard, and their rows."""
        if not len(self.entries):
            return np.zeros(0, np.intp), self.palette
        search_keys = _base_entries(keys, len(self.palette))
        positions = self.guide.take(
            assign_shards(search_keys, len(self.guide) - 1)
        ).astype(np.intp)
        for step in _SEARCH_STEPS:
            positions += step * (
                self.entries.take(positions + (step - 1), mode="clip") < search_keys
            )
        candidates = self.entries.take(positions, mode="clip")
        # Fall back to a full binary search for the rare bucket that is too large for the fixed steps.
        unresolved = np.flatnonzero(candidates < search_keys)
        candidates[unresolved] = self.entries.take(
            np.searchsorted(self.entries, search_keys[unresolved]), mode="clip"
        )
        codes = candidates ^ search_keys
        match_indices = np.flatnonzero(codes < len(self.palette))
        return match_indices, self.palette.take(codes[match_indices].view(np.int64))


class HashArrays(NamedTuple):
    """Handle to a stored table: its fully qualified folder path, number of shards, and number of counts per row."""

    folder: str
    shards: int
    width: int

    def write_shard(self, shard_id: int, keys: np.ndarray, rows: np.ndarray) -> None:
        """Write the distinct hashes of one shard with their rows. The write is idempotent."""
        with atomic_write(self.folder, _file_name(shard_id)) as stream:
            for chunk in Shard.of(keys, rows).serialised():
                stream.write(chunk)

    def share(self, spark: SparkSession) -> None:
        """Distribute the files to every executor for memory mapping. A mounted folder is mapped in place."""
        if not self._is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def open(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that looks up rows by hash, for use in a task. Unknown hashes get a row of zeros."""
        return partial(self._find, lru_cache(_MAP_BATCH_SIZE)(self._map))

    def _is_mounted(self) -> bool:
        return self.folder.startswith("file:")

    def _map(self, shard_id: int) -> Shard:
        folder = (
            resolve_file_system(self.folder)[1]
            if self._is_mounted()
            else SparkFiles.get(os.path.basename(self.folder))
        )
        with pa.memory_map(f"{folder}/{_file_name(shard_id)}") as file:
            return Shard.view(file.read_buffer(), self.width)

    def _find(
        self, load_shard: Callable[[int], Shard], hashes: np.ndarray
    ) -> np.ndarray:
        shard_ids = assign_shards(hashes, self.shards).astype(
            np.min_scalar_type(self.shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        keys = hashes[order]
        shard_ids = shard_ids[order]
        rows = np.zeros(len(hashes), f"V{8 * self.width}")
        for start, stop in pairwise(run_offsets(shard_ids)):
            match_indices, values = load_shard(int(shard_ids[start])).find(
                keys[start:stop]
            )
            rows.put(order[start + match_indices], values)
        return rows.view("<f8").reshape(-1, self.width)


def _base_entries(keys: np.ndarray, num_codes: int) -> np.ndarray:
    """Convert hashes to entries with low bits reserved for the code. The odd multiplier mixes evenly and losslessly."""
    return keys * GOLDEN_RATIO << np.uint64(num_codes.bit_length())


def _file_name(shard_id: int) -> str:
    return f"shard-{shard_id:06d}.bin"
