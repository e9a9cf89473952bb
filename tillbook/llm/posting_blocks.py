"""Executor-side routines for building and searching the blocked posting lists of a document segment.

Terms are ranked by descending document frequency within a segment. A search visits a query's posting lists rarest
first, so an unseen document contains none of the rarer query terms. A block summary therefore only needs the dimensions
of its own term and more frequent ones. It stores the first ``summary_terms`` of these, quantized to one byte each and
rounded up. Other dimensions are bounded by the maximum impact in the term's list. Bounds never underestimate a score.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Sentinel for the header row, which holds a segment's document IDs and length norms. Real terms are never empty.
HEADER_TERM = ""

_MAX_IMPACT = 10**6
_SUMMARY_STEP = -(-_MAX_IMPACT // 255)
_PROJECTION_DIMS = 32

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


@dataclass(frozen=True)
class BM25Params:
    """Fixed-point BM25 parameters: ``k1`` in tenths and ``b`` in percent."""

    k1_tenths: int = 8
    b_percent: int = 75

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 can't be negative, and b lies between 0 and 100 percent."
            )

    def norm(self, length: int, doc_count: int, total_terms: int) -> int:
        """Return the length norm: document length as a percentage of the corpus mean, damped by ``b``."""
        return 100 - self.b_percent + self.b_percent * length * doc_count // total_terms

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each term frequency's score contribution per unit of term weight, at most ``_MAX_IMPACT``."""
        term_freqs = term_freqs.astype(np.int64)
        return (
            1000
            * _MAX_IMPACT
            * term_freqs
            // (1000 * term_freqs + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class IndexLayout:
    """Segment, block and summary sizes. These bound task memory and control block skipping, but never affect results."""

    segment_docs: int = 8192
    segment_bytes: int = 2**23
    block_docs: int = 32
    summary_terms: int = 512


def split_terms(text: bytes | None) -> list[bytes]:
    """Tokenize UTF-8 text into terms, preserving order."""
    return (text or b"").translate(_CASE_FOLD_TABLE).split()


def build_posting_blocks(
    doc_ids: pa.Array,
    term_freqs: Sequence[Counter],
    norms: Sequence[int],
    scoring: BM25Params,
    layout: IndexLayout,
) -> list[dict[str, pa.Array]]:
    """Build the columns for a segment's header row and term rows. Postings use segment-local document indices."""
    terms = pa.array(
        [term for freqs in term_freqs for term in freqs], pa.binary()
    ).dictionary_encode()
    counts = np.fromiter(
        (count for freqs in term_freqs for count in freqs.values()), np.int32
    )
    doc_indices = np.repeat(
        np.arange(len(term_freqs), dtype=np.int32), [len(freqs) for freqs in term_freqs]
    )
    doc_freqs = np.bincount(terms.indices)
    term_order = np.argsort(-doc_freqs, kind="stable")
    ranks = np.argsort(term_order)[terms.indices]
    doc_freqs = doc_freqs[term_order]

    quantized_impacts = np.zeros((len(term_freqs), layout.summary_terms), np.uint8)
    in_summary = ranks < layout.summary_terms
    impacts = scoring.impacts(
        counts[in_summary], np.array(norms)[doc_indices[in_summary]]
    )
    quantized_impacts[doc_indices[in_summary], ranks[in_summary]] = -(
        -impacts // _SUMMARY_STEP
    )
    unit_vectors = _project_to_unit_vectors(quantized_impacts)

    postings = np.argsort(ranks, kind="stable")
    offsets = np.r_[0, np.cumsum(doc_freqs)].astype(np.int32)
    block_starts = [None] * len(doc_freqs)
    summaries = [None] * len(doc_freqs)
    for rank in np.flatnonzero(doc_freqs > layout.block_docs):
        term_postings = postings[offsets[rank] : offsets[rank + 1]]
        order, block_starts[rank] = _cluster_postings(
            unit_vectors[doc_indices[term_postings]], layout.block_docs
        )
        term_postings[:] = term_postings[order]
        summaries[rank] = np.maximum.reduceat(
            quantized_impacts[doc_indices[term_postings], : rank + 1],
            block_starts[rank],
        ).tobytes()
    header = {
        "term": pa.array([HEADER_TERM]),
        "doc_ids": _to_single_list_array(doc_ids),
        "norms": _to_single_list_array(pa.array(norms)),
    }
    posting_lists = {
        "term": terms.dictionary.take(term_order).view(pa.string()),
        "rank": pa.array(np.arange(len(doc_freqs), dtype=np.int32)),
        "holders": pa.array(doc_freqs.astype(np.int32)),
        "docs": pa.ListArray.from_arrays(offsets, doc_indices[postings]),
        "counts": pa.ListArray.from_arrays(offsets, counts[postings]),
        "block_starts": pa.array(block_starts, pa.list_(pa.int32())),
        "summaries": pa.array(summaries, pa.binary()),
    }
    return [header, posting_lists]


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _project_to_unit_vectors(quantized_impacts: np.ndarray) -> np.ndarray:
    """Apply a fixed random projection and normalize, so that dot products approximate document cosine similarity."""
    projection = np.random.default_rng(0).standard_normal(
        (quantized_impacts.shape[1], _PROJECTION_DIMS), np.float32
    )
    projected = quantized_impacts.astype(np.float32) @ projection
    return projected / np.maximum(
        np.linalg.norm(projected, axis=1, keepdims=True), 1e-9
    )


def _cluster_postings(
    unit_vectors: np.ndarray, block_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each document to the nearest sampled centroid, and return the sort order and block start offsets.

    Clusters larger than ``2 * block_docs``, such as those formed by duplicates, are split into multiple blocks.
    """
    cluster_ids = np.argmax(unit_vectors @ unit_vectors[::block_docs].T, axis=1)
    order = np.argsort(cluster_ids, kind="stable")
    position_in_cluster = np.arange(len(order)) - np.searchsorted(
        cluster_ids[order], cluster_ids[order]
    )
    return order, np.flatnonzero(position_in_cluster % (2 * block_docs) == 0).astype(
        np.int32
    )


def _get_block_metadata(
    length: int, starts: list[int] | None, summaries: bytes | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return block sizes and summaries. A posting list too short to cluster is a single block with an empty summary."""
    starts = starts or [0]
    return np.diff([*starts, length]), np.frombuffer(
        summaries or b"", np.uint8
    ).reshape(len(starts), -1)


class Segment:
    """A searchable subset of a segment's posting lists, sorted by term rank. Counts the blocks considered and read."""

    def __init__(
        self, posting_lists: pa.RecordBatch, norms: np.ndarray, scoring: BM25Params
    ) -> None:
        self.blocks_met = self.blocks_read = 0
        self._ranks = posting_lists["rank"].to_numpy()
        doc_freqs = posting_lists["holders"].to_numpy()
        self._offsets = np.r_[0, np.cumsum(doc_freqs)]
        self._docs = posting_lists["docs"].flatten().to_numpy()
        impacts = scoring.impacts(
            posting_lists["counts"].flatten().to_numpy(), norms[self._docs]
        )
        self._maxima = np.maximum.reduceat(impacts, self._offsets[:-1])
        self._blocks = list(
            map(
                _get_block_metadata,
                doc_freqs,
                posting_lists["block_starts"].to_pylist(),
                posting_lists["summaries"].to_pylist(),
            )
        )
        doc_order = np.argsort(self._docs, kind="stable")
        self._vector_lists = np.repeat(np.arange(len(doc_freqs)), doc_freqs)[doc_order]
        self._vector_impacts = impacts[doc_order]
        self._vector_offsets = np.searchsorted(
            self._docs[doc_order], np.arange(len(norms) + 1)
        )

    def best(
        self, list_indices: np.ndarray, weights: np.ndarray, top: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the segment-local indices and scores of the ``top`` documents for a query.

        ``list_indices`` must be in ascending order, and their ``weights`` must be positive.
        """
        query = np.zeros(len(self._ranks), np.int64)
        query[list_indices] = weights
        ranks = self._ranks[list_indices]
        cumulative_bounds = np.r_[0, np.cumsum(weights * self._maxima[list_indices])]
        is_unseen = np.ones(len(self._vector_offsets) - 1, bool)
        doc_indices = np.zeros(0, np.int64)
        scores = np.zeros(0, np.int64)
        for i in reversed(range(len(list_indices))):
            block_sizes, summaries = self._blocks[list_indices[i]]
            num_summarized = np.searchsorted(ranks, summaries.shape[1])
            summary_bounds = (
                summaries[:, ranks[:num_summarized]]
                @ weights[:num_summarized]
                * _SUMMARY_STEP
            )
            should_read = summary_bounds + cumulative_bounds[i + 1] - cumulative_bounds[
                num_summarized
            ] >= (scores[-1] if len(scores) == top else 1)
            self.blocks_met += len(should_read)
            self.blocks_read += np.count_nonzero(should_read)
            postings = self._docs[
                self._offsets[list_indices[i]] : self._offsets[list_indices[i] + 1]
            ]
            candidates = postings[
                np.repeat(should_read, block_sizes) & is_unseen[postings]
            ]
            is_unseen[postings] = False
            if len(candidates):
                doc_indices = np.concatenate([doc_indices, candidates])
                scores = np.concatenate([scores, self._scores(candidates, query)])
                top_indices = np.lexsort((doc_indices, -scores))[:top]
                doc_indices = doc_indices[top_indices]
                scores = scores[top_indices]
        return doc_indices[scores > 0], scores[scores > 0]

    def _scores(self, doc_indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        lengths = (
            self._vector_offsets[doc_indices + 1] - self._vector_offsets[doc_indices]
        )
        starts = np.cumsum(lengths) - lengths
        entry_indices = np.arange(lengths.sum()) + np.repeat(
            self._vector_offsets[doc_indices] - starts, lengths
        )
        return np.add.reduceat(
            query[self._vector_lists[entry_indices]]
            * self._vector_impacts[entry_indices],
            starts,
        )
