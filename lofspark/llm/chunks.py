"""Token ids of texts through a table of distinct chunks.

Where a tokenizer's merges cannot cross certain positions, a text's ids are the
ids of its chunks in order. Words repeat far more often than texts do, so each
worker encodes a chunk when it first meets it and looks it up from then on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

# Chunks a worker remembers; a full table is emptied and fills again, with the same results.
TABLE_SIZE = 500_000
# Characters handled at once, which bounds a worker's memory.
SLICE_CHARS = 1_000_000


class ChunkTable(dict):
    """Ids of each distinct chunk, as the bytes of 32-bit numbers; ``encode`` gives them for new chunks."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]]):
        super().__init__()
        self.encode = encode

    def joined(self, chunks: list[str]) -> bytes:
        """The ids of ``chunks`` in a row."""
        found = list(map(self.get, chunks))
        if None in found:
            if len(self) > TABLE_SIZE:
                self.clear()
            new = list({c for c, ids in zip(chunks, found, strict=True) if ids is None})
            known = dict(zip(new, self.encode(new), strict=True))
            self.update(known)
            found = [known[c] if ids is None else ids for c, ids in zip(chunks, found, strict=True)]
        return b"".join(found)


def id_lists(texts: Iterable[bytes]) -> pa.Array:
    """An ``array<int>`` for each run of 32-bit numbers."""
    texts = list(texts)
    ends = np.cumsum([0, *map(len, texts)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(texts), np.int32)))


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterable[list[str]]:
    """``texts`` (null: empty) in runs of about ``chars`` characters, one text at least."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run
