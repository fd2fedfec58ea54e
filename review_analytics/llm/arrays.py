"""Numpy arrays in files that tasks write to the shared folder and workers map into memory."""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs

from review_analytics.sources.files import make_dirs, resolve


def save_arrays(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write the arrays to a new file in ``folder`` and return its path.

    Each attempt of a task writes a file of its own; callers use the paths
    that successful tasks return, so a retried task does no harm.
    """
    columns = [pa.LargeListArray.from_arrays([0, len(a)], pa.array(a)) for a in arrays.values()]
    batch = pa.RecordBatch.from_arrays(columns, list(arrays))
    make_dirs(folder)
    path = f"{folder}/{uuid.uuid4().hex}.arrow"
    filesystem, inner = resolve(path)
    with filesystem.open_output_stream(inner) as out, pa.ipc.new_file(out, batch.schema) as writer:
        writer.write_batch(batch)
    return path


@lru_cache(maxsize=4096)
def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file, memory-mapped: only pages that are read take memory, shared by all workers.

    A file that isn't on a mounted file system is first copied to an
    unnamed temporary file, which is gone when the worker ends.
    """
    filesystem, inner = resolve(path)
    if isinstance(filesystem, pafs.LocalFileSystem):
        source = pa.memory_map(inner)
    else:
        with filesystem.open_input_stream(inner) as remote, tempfile.NamedTemporaryFile() as copy:
            while chunk := remote.read(1 << 22):
                copy.write(chunk)
            copy.flush()
            source = pa.memory_map(copy.name)
    batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy(zero_copy_only=True) for name in batch.schema.names}
