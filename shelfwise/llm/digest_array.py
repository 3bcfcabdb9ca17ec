"""An on-disk string set, indexed by sorted 64-bit digests stored alongside the strings.

The data is an uncompressed, memory-mapped Arrow file, so all workers on a machine share one copy
and only the pages accessed by a lookup are read.
"""

from __future__ import annotations

from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def write_digest_array(file: BinaryIO, entries: pa.Table) -> None:
    """Write a non-empty table of ``digest``, ``key`` and any extra columns, sorted by digest."""
    with pa.ipc.new_file(file, entries.schema) as writer:
        writer.write_table(entries.sort_by("digest").combine_chunks())


class DigestArray:
    def __init__(self, path: str) -> None:
        self.entries = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._digests = self.entries["digest"].to_numpy(zero_copy_only=True)

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return the row index of each key in ``entries``, or -1 if it is missing.

        Keys are compared as well as digests to rule out hash collisions.
        """
        result = np.full(len(digests), -1)
        probes = np.arange(len(digests))
        rows = np.searchsorted(self._digests, digests)
        while len(probes):
            digest_matches = self._digests.take(rows, mode="clip") == digests[probes]
            digest_matches &= rows < len(self._digests)
            probes = probes[digest_matches]
            rows = rows[digest_matches]
            key_matches = np.asarray(
                pc.equal(self.entries["key"].take(rows), keys.take(probes))
            )
            result[probes[key_matches]] = rows[key_matches]
            probes = probes[~key_matches]
            rows = rows[~key_matches] + 1
        return result
