"""Sorted arrays of hashes in files that workers map into memory, and packed rows to build them from.

The files lie in a folder that every machine mounts at the same path.
"""

from __future__ import annotations

import functools
import mmap
import os
import sys
import uuid
from urllib.parse import urlparse

import numpy as np
import pandas as pd


def mounted_folder(folder: str) -> str:
    """Creates the folder and returns its local path."""
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"{folder}: workers map files of this folder into memory, so it must be a mounted one")
    os.makedirs(place.path, exist_ok=True)
    return place.path


def shard_of(values: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each hash; shards are equal ranges of hashes, in order."""
    return (((values >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)).astype(np.int64)


def packed(shard: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """One row per shard with its part of the columns, laid end to end as bytes."""
    order = np.argsort(shard, kind="stable")
    used, starts = np.unique(shard[order], return_index=True)
    columns = [c[order] for c in columns]
    ends = [*starts[1:], len(order)]
    return pd.DataFrame({"shard": used, "data": [b"".join(c[a:b].tobytes() for c in columns) for a, b in zip(starts, ends, strict=True)]})


def unpacked(rows: pd.Series, count: int) -> list[np.ndarray]:
    """The columns of 8-byte integers that packed laid end to end, over all rows."""
    parts = [np.frombuffer(data, np.uint64).reshape(count, -1) for data in rows]
    return [np.concatenate([p[i] for p in parts]) for i in range(count)]


def store(folder: str, name: str, values: np.ndarray) -> None:
    """Writes an array under a name of its own first, so that repeated and killed tasks leave whole files only."""
    own = os.path.join(folder, f".{name}-{uuid.uuid4().hex}")
    with open(own, "wb") as file:
        np.save(file, values)
    os.replace(own, os.path.join(folder, f"{name}.npy"))


@functools.lru_cache(maxsize=100_000)
def mapped(path: str) -> np.ndarray:
    """The array of a file, not read but mapped into memory (an empty one can't be).

    The map keeps no open file, so the number of maps isn't bound by the limit of open files.
    """
    if os.path.getsize(path) <= 128:
        return np.load(path)
    with open(path, "rb") as file:
        np.lib.format.read_magic(file)
        shape, _, kind = np.lib.format.read_array_header_1_0(file)
        untracked = {"trackfd": False} if sys.version_info >= (3, 13) else {}
        data = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, **untracked)
        return np.frombuffer(data, kind, offset=file.tell()).reshape(shape)
