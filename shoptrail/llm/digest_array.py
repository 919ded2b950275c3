"""A large read-only map from strings to flags, stored as sorted digests that executors mmap."""

from __future__ import annotations

import os
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, xxhash64
from xxhash import xxh64_intdigest

from shoptrail.llm import arrays
from shoptrail.llm.tasks import map_batches
from shoptrail.storage.filesystem import Location
from shoptrail.storage.scratch import Scratch, scratch_path

# Each executor keeps one copy on disk, and its workers share the memory-mapped pages.
MAX_BYTES = 4 << 30

# Must match the seed of Spark's `xxhash64`.
_SEED = 42

_FILES = {
    "digests": np.int64,
    "flags": np.bool_,
    "strings": np.uint8,
    "offsets": np.int64,
}
_BYTES_PER_KEY = 17


class BroadcastTooLargeError(ValueError):
    """Raised when the entries exceed the size limit for distribution to every executor."""


@dataclass(frozen=True)
class DigestArray:
    """A handle to four files: sorted 64-bit xxHash digests, flags, key bytes and key offsets."""

    name: str

    @classmethod
    def build(cls, entries: DataFrame, max_bytes: int = MAX_BYTES) -> DigestArray:
        """Store the `flag` of each distinct, non-null `key`, and send the files to all executors.

        Spark sorts the entries, which are written one partition at a time. The files persist for
        the application's lifetime. Raises `BroadcastTooLargeError` if the size exceeds `max_bytes`.
        """
        spark = entries.sparkSession
        base_path = scratch_path(spark)
        files = {kind: Location(spark, f"{base_path}.{kind}") for kind in _FILES}
        with Scratch(spark) as scratch, ExitStack() as stack:
            entries = scratch.keep(
                entries.select(xxhash64("key").alias("digest"), "flag", "key")
            )
            size = (
                entries.agg(F.sum(octet_length("key") + _BYTES_PER_KEY)).first()[0] or 0
            )
            if size > max_bytes:
                raise BroadcastTooLargeError(
                    f"the entries take {size} bytes; the limit is {max_bytes}"
                )

            writers = {
                kind: stack.enter_context(file.create()) for kind, file in files.items()
            }
            end_offset = np.int64(0)
            writers["offsets"](end_offset.tobytes())
            schema = ", ".join(f"{kind} binary" for kind in _FILES)
            for block in map_batches(
                entries.orderBy("digest"), _serialize_block, schema
            ).toLocalIterator():
                offsets = np.frombuffer(block.offsets, np.int64) + end_offset
                for kind, content in (
                    block.asDict() | {"offsets": offsets.tobytes()}
                ).items():
                    writers[kind](content)
                end_offset = offsets[-1]
        for file in files.values():
            spark.sparkContext.addFile(str(file))
        return cls(base_path.rsplit("/", 1)[1])

    def look_up(self, keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `keys` that are present in the map, and their flags."""
        digests = self._mapped("digests")
        stored_keys = arrays.binary_array(
            self._mapped("strings"), self._mapped("offsets")
        )
        keys = keys.cast(pa.large_binary())
        probes = np.array(
            [xxh64_intdigest(key, _SEED) for key in keys.to_pylist()], np.uint64
        )
        key_idx, entry_idx = find_keys(
            digests, stored_keys, probes.view(np.int64), keys
        )
        return key_idx, self._mapped("flags")[entry_idx]

    def _mapped(self, kind: str) -> np.ndarray:
        path = SparkFiles.get(f"{self.name}.{kind}")
        if not os.path.getsize(path):
            return np.empty(0, _FILES[kind])
        return np.memmap(path, _FILES[kind], "r")


def find_keys(
    digests: np.ndarray, stored_keys: pa.Array, probes: np.ndarray, keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return matching indices in `keys` and `stored_keys`, resolving hash collisions by key."""
    starts = np.searchsorted(digests, probes, "left")
    sizes = np.searchsorted(digests, probes, "right") - starts
    key_idx = np.arange(len(keys)).repeat(sizes)
    entry_idx = arrays.concat_ranges(starts, sizes)
    is_equal = pc.equal(keys.take(key_idx), stored_keys.take(entry_idx)).to_numpy(
        zero_copy_only=False
    )
    return key_idx[is_equal], entry_idx[is_equal]


def _serialize_block(entries: pa.RecordBatch) -> list[pa.RecordBatch]:
    key_bytes, offsets = arrays.to_bytes_and_offsets(entries["key"])
    parts = entries["digest"], entries["flag"], key_bytes, offsets[1:]
    return [
        pa.record_batch([[np.asarray(part).tobytes()] for part in parts], list(_FILES))
    ]
