"""Pairwise document comparison within a tile, a size-bounded group of near-duplicate candidates.

A tile has the columns ``doc, root, n_shingles, signature``, where ``root`` identifies a document's
current connected component. Neither candidate filtering nor linking increases the row count.
"""

import numpy as np
import pyarrow as pa

from callgauge.llm.minhash import MinHash
from callgauge.llm.words import to_object_array, concat_ranges


class Tile:
    def __init__(self, rows: pa.Table, minhash: MinHash):
        roots = np.column_stack([field.to_numpy() for field in rows["root"].flatten()])
        _, self._first_rows, self._labels = np.unique(roots, True, True, axis=0)
        signatures = b"".join(to_object_array(rows["signature"]))
        self._signatures = np.frombuffer(signatures, np.uint8).reshape(len(rows), -1)
        self._sizes = rows["n_shingles"].to_numpy()
        self._rows, self._minhash = rows, minhash

    def suspects(self) -> pa.Table:
        """Return the rows whose MinHash signature is similar to one in another component."""
        is_candidate = np.zeros(len(self._rows), bool)
        for row in range(len(self._rows) - 1):
            if len(candidates := self._candidates(row)):
                is_candidate[row] = is_candidate[candidates] = True
        return self._rows.filter(is_candidate)

    def links(self) -> pa.Table:
        """Return edges ``a, b`` between roots to merge, verified on the full ``text`` shingle sets."""
        hashes, offsets = self._minhash.shingle_hashes(
            self._rows["text"].combine_chunks()
        )
        unique_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        last_seen_row = np.full(len(unique_hashes), -1, np.int32)
        labels = self._labels
        sizes = self._sizes
        for row in range(len(self._rows) - 1):
            if not len(candidates := self._candidates(row)):
                continue
            last_seen_row[shingle_ids[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            n_shared = np.add.reduceat(
                is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=int
            )
            is_similar = self._minhash.reaches(
                n_shared, sizes[row] + sizes[candidates] - n_shared
            )
            labels_to_merge = np.append(labels[candidates[is_similar]], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()

        roots = self._rows["root"].take(self._first_rows)
        root_labels = labels[self._first_rows]
        merged_idx = np.flatnonzero(root_labels != np.arange(len(root_labels)))
        return pa.table(
            {"a": roots.take(root_labels[merged_idx]), "b": roots.take(merged_idx)}
        )

    def _candidates(self, row: int) -> np.ndarray:
        """Return indices of later rows in other components that pass size and signature filters."""
        candidates = row + np.flatnonzero(self._labels[row:] != self._labels[row])
        sizes = self._sizes[candidates], self._sizes[row]
        candidates = candidates[
            self._minhash.reaches(np.minimum(*sizes), np.maximum(*sizes))
        ]
        mismatches = self._signatures[candidates] != self._signatures[row]
        return candidates[
            mismatches.sum(axis=1, dtype=np.uint16) <= self._minhash.max_mismatches
        ]
