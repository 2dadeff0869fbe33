"""Count tables keyed by 64-bit hash, stored as sorted arrays in shared, memory-mapped files."""

import mmap
import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs

from meterbook.llm.tokens import run_starts


@dataclass(frozen=True)
class ShardedCountTable:
    """A table of `width` counts per key, partitioned into `shards` equal key ranges.

    Each shard is an Arrow file whose URI starts with `prefix`. Files on a mounted file system are
    memory-mapped in place, so all workers on a machine share their pages. For any other file
    system, a worker maps an anonymous temporary copy of each shard it needs.
    """

    prefix: str
    shards: int
    width: int
    _mapped: dict[int, list[np.ndarray]] = field(
        default_factory=dict, repr=False, compare=False
    )

    def split(self, sorted_keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Partition `sorted_keys` by shard, yielding (shard, slice) for each non-empty slice."""
        shard_ids = (sorted_keys >> np.uint64(32)) * np.uint64(
            self.shards
        ) >> np.uint64(32)
        for start, stop in pairwise([*run_starts(shard_ids), len(shard_ids)]):
            yield int(shard_ids[start]), slice(start, stop)

    def write(self, shard: int, sorted_keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard atomically, so failed or duplicate task attempts are safe."""
        downcast = [
            col.astype(np.min_scalar_type(col.max(initial=0))) for col in counts.T
        ]
        batch = pa.record_batch(
            [sorted_keys, *downcast], ["key", *map(str, range(self.width))]
        )
        filesystem, path = self._file(shard)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, path)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return one row of counts per key, with zeros for missing keys."""
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        result = np.zeros((len(unique_keys), self.width))
        for shard, key_slice in self.split(unique_keys):
            if shard not in self._mapped:
                self._mapped[shard] = self._map(shard)
            stored_keys, *columns = self._mapped[shard]
            if len(stored_keys):
                positions = np.minimum(
                    np.searchsorted(stored_keys, unique_keys[key_slice]),
                    len(stored_keys) - 1,
                )
                is_match = stored_keys[positions] == unique_keys[key_slice]
                for col_index, counts in enumerate(columns):
                    result[key_slice, col_index] = counts[positions] * is_match
        return result.take(inverse, axis=0)

    def _map(self, shard: int) -> list[np.ndarray]:
        """Memory-map a shard and return its key column followed by its count columns."""
        filesystem, path = self._file(shard)
        if isinstance(filesystem, fs.LocalFileSystem):
            with pa.memory_map(path) as file:
                buffer = file.read_buffer()
        else:
            with filesystem.open_input_stream(
                path
            ) as stream, tempfile.TemporaryFile() as temp_file:
                shutil.copyfileobj(stream, temp_file)
                temp_file.flush()
                buffer = pa.py_buffer(
                    mmap.mmap(temp_file.fileno(), 0, access=mmap.ACCESS_READ)
                )
        return [
            column.to_numpy()
            for column in pa.ipc.open_file(buffer).get_batch(0).columns
        ]

    def _file(self, shard: int) -> tuple[fs.FileSystem, str]:
        uri = f"{self.prefix}-{shard}.arrow"
        if uri.startswith("file:"):
            return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
        return fs.FileSystem.from_uri(uri)
