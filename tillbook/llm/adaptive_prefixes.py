"""Adaptive prefix filtering for Jaccard similarity (Wang, Li and Feng, 2012), inside a task.

Shingles are ordered from the rarest to the commonest. If a set of size n shares at least a
shingles with another, the first m shared ones lie among its first n - a + m. So a document may
lengthen its prefix, and in return ask that m shingles of it match before a pair is verified.

Shingles that no other document has come first and match nothing. They are not stored: a document
has a ``size`` and its shared ``shingles``, which are the last ones of its order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillbook.llm.common.batches import (
    lengths_to_offsets,
    to_int64_arrays,
    ranges,
    iter_key_runs,
)

RANKED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "matches": pa.int64(),
        "centrality": pa.float64(),
        "shingles": pa.list_(pa.int64()),
    }
)
LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "similarity": pa.float64()}
)

# Looking at one entry of an inverted list costs as much as verifying this many shingles.
_PROBE_COST = 32


@dataclass(frozen=True)
class PrefixFilter:
    """The filter for a similarity ``threshold``, with up to ``max_matches`` required matches."""

    threshold: Fraction
    max_matches: int

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """What a set must share with any set that it links to."""
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def needed_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """What sets of these sizes must share to link."""
        above, below = self.threshold.as_integer_ratio()
        return -(-(size + other_sizes) * above // (above + below))

    def cheapest_matches(self, size: int, frequencies: np.ndarray) -> int:
        """The number of matches to require of a document, given its shared shingles' frequencies.

        Each further match adds an inverted list to probe. A candidate must be on m of the lists, so
        their total length over m estimates the candidates, each of which costs a verification.
        """
        least = self.least_overlap(size)
        matches = np.arange(1, min(self.max_matches, least) + 1)
        probed = np.cumsum(frequencies - 1)[len(frequencies) - least + matches - 1]
        return int(matches[np.argmin(probed * (_PROBE_COST + size / matches))])

    def rank(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Gather shared shingles, given by document, into one row per document that can link."""
        doc_ids, sizes, shingles, frequencies = to_int64_arrays(
            batch, "doc_id", "size", "shingle", "frequency"
        )
        rows = []
        for start, end in iter_key_runs(doc_ids):
            size = int(sizes[start])
            if end - start >= self.least_overlap(size):
                order = start + np.lexsort(
                    (shingles[start:end], frequencies[start:end])
                )
                rows.append(
                    {
                        "doc_id": doc_ids[start],
                        "size": size,
                        "matches": self.cheapest_matches(size, frequencies[order]),
                        # Highest for the text that a group of near copies was made from.
                        "centrality": np.log(frequencies[order]).sum() / size,
                        "shingles": shingles[order],
                    }
                )
        return pa.RecordBatch.from_pylist(rows, RANKED_SCHEMA)


class Block:
    """A bounded number of indexed documents, and of documents that probe them."""

    def __init__(self, table: pa.Table, prefixes: PrefixFilter) -> None:
        # A fixed order makes a task that is run again choose the same links.
        table = table.sort_by([("doc_id", "ascending"), ("is_probe", "ascending")])
        self._prefixes = prefixes
        self._doc_ids, self._sizes, self._matches, self._families, family_sizes = (
            to_int64_arrays(table, "doc_id", "size", "matches", "family", "family_size")
        )
        pairs = np.column_stack((family_sizes, self._families))
        self._standings = np.unique(pairs, axis=0, return_inverse=True)[1].ravel()
        lists = table["shingles"].combine_chunks()
        self._shingles = lists.flatten().to_numpy()
        self._lengths = lists.value_lengths().to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self._lengths)
        self._is_probe = table["is_probe"].to_numpy()

        indexed = np.flatnonzero(~self._is_probe)
        counts = self._prefix_lengths(indexed, prefixes.max_matches)
        places = ranges(self._offsets[indexed], counts)
        order = np.argsort(self._shingles[places])
        self._postings = places[order]
        self._owners = np.repeat(indexed, counts)[order]
        self._posted = self._shingles[self._postings]

    def links(self, every_link: bool) -> pa.Table:
        """The verified links: all of them, or only those that join two groups not yet joined."""
        return pa.Table.from_pylist(list(self._links(every_link)), LINKS_SCHEMA)

    def _links(self, every_link: bool) -> Iterator[dict[str, float]]:
        groups = self._families.copy()
        for probe in np.flatnonzero(self._is_probe):
            others = self._candidates(probe)
            others = others[groups[others] != groups[probe]]
            others, similarities = self._verified(probe, others)
            if len(others) and not every_link:
                joined, firsts = np.unique(groups[others], return_index=True)
                groups[np.isin(groups, joined)] = groups[probe]
                others = others[firsts]
                similarities = similarities[firsts]
            doc_id = self._doc_ids[probe]
            for other_id, similarity in zip(
                self._doc_ids[others], similarities, strict=True
            ):
                yield {"doc_id": doc_id, "other_id": other_id, "similarity": similarity}

    def _prefix_lengths(self, rows: np.ndarray | int, matches: int) -> np.ndarray:
        least = self._prefixes.least_overlap(self._sizes[rows])
        return self._lengths[rows] - np.maximum(least - matches, 0)

    def _candidates(self, probe: int) -> np.ndarray:
        """The indexed documents of higher standing that match enough of the probe's prefix."""
        matches = self._matches[probe]
        places = self._offsets[probe] + np.arange(self._prefix_lengths(probe, matches))
        firsts = np.searchsorted(self._posted, self._shingles[places])
        counts = np.searchsorted(self._posted, self._shingles[places], "right") - firsts
        hits = ranges(firsts, counts)
        others = self._owners[hits]
        left = np.minimum(
            self._offsets[probe + 1] - np.repeat(places, counts),
            self._offsets[others + 1] - self._postings[hits],
        )
        needed = self._prefixes.needed_overlap(self._sizes[probe], self._sizes[others])
        others = np.flatnonzero(np.bincount(others[left + matches > needed]) >= matches)
        return others[self._standings[others] > self._standings[probe]]

    def _verified(
        self, probe: int, others: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``others`` that reach the threshold with the probe, and their similarities."""
        if not len(others):
            return others, np.zeros(0)
        own = np.sort(self._shingles[self._offsets[probe] : self._offsets[probe + 1]])
        theirs = self._shingles[ranges(self._offsets[others], self._lengths[others])]
        is_shared = own.take(np.searchsorted(own, theirs), mode="clip") == theirs
        shared = np.add.reduceat(
            is_shared, lengths_to_offsets(self._lengths[others])[:-1], dtype=np.int64
        )
        size = self._sizes[probe]
        sizes = self._sizes[others]
        linked = shared >= self._prefixes.needed_overlap(size, sizes)
        return others[linked], (shared / (size + sizes - shared))[linked]
