"""Token ids of distinct text pieces, found once and remembered."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distinct pieces that a worker remembers at most.  Those seen first, mostly
#: the common ones, are kept.
MEMORY = 700_000


class PieceTable:
    """Looks up Arrow arrays of distinct pieces and tokenizes only the new ones."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words = pa.array([], pa.string())
        self.ids = np.empty(0, dtype=np.int32)
        self.lengths = np.empty(0, dtype=np.int64)

    def find(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An array of ids, and where each piece's ids start in it and how many they are."""
        at = pc.index_in(pieces, value_set=self.words)
        unseen = at.is_null().to_numpy(zero_copy_only=False)
        new = pieces.filter(pa.array(unseen))
        found = []
        for i in range(0, len(new), 10_000):
            part = new.slice(i, 10_000).to_pylist()
            found += [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
        lengths = np.append(self.lengths, np.fromiter(map(len, found), dtype=np.int64, count=len(found)))
        ids = np.append(self.ids, np.array([x for own in found for x in own], dtype=np.int32))

        codes = at.fill_null(0).to_numpy().copy()
        codes[unseen] = len(self.words) + np.arange(len(new))
        if len(self.words) < MEMORY:
            self.words, self.ids, self.lengths = pa.concat_arrays([self.words, new]), ids, lengths
        return ids, (np.cumsum(lengths) - lengths)[codes], lengths[codes]
