"""Top-k search over one shard using the Best Position Algorithm (Akbarinia, Pacitti and Valduriez, 2007).

Each term has a posting list sorted by descending impact, and a document's score is the sum of its impacts. Scoring a
document also reveals its position in every other list. A list's *best position* is the end of the longest prefix seen
through either direct or random access. The sum of the impacts at the best positions is an upper bound on the score of
any unseen document. This bound is at least as tight as the Threshold Algorithm's, which tracks only the scan depth.
Direct access resumes just after each list's best position, so no posting is read twice.
"""

from typing import NamedTuple

import numpy as np

from quotesieve.llm.arrays import Ragged, concat_ranges


class Ranking(NamedTuple):
    """The current top documents, ordered by descending score and then by id."""

    doc_ids: np.ndarray = np.empty(0, np.int64)
    scores: np.ndarray = np.empty(0, np.int64)

    def bar(self, k: int) -> int:
        """Return the score threshold for the top ``k``: the k-th score, or 1 if there are fewer than ``k`` results."""
        return self.scores[k - 1] if len(self.scores) >= k else 1

    def offered(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> "Ranking":
        """Merge the given documents with this ranking and return the top ``k``."""
        is_candidate = scores >= self.bar(k)
        doc_ids = np.append(self.doc_ids, doc_ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return Ranking(doc_ids[top_k], scores[top_k])


class ImpactLists:
    """Impact-ordered posting lists stored contiguously, so a position identifies both a list and an offset in it."""

    def __init__(
        self,
        doc_ids: np.ndarray,
        terms: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        n_terms: int,
    ):
        """Index postings given in any order. ``terms`` are ids below ``n_terms``; ``docs`` index into ``doc_ids``."""
        order = np.lexsort((-impacts, terms))
        self._doc_ids = doc_ids
        self._terms = terms[order]
        self._docs = docs[order]
        self._impacts = impacts[order]
        self._bounds = np.searchsorted(self._terms, np.arange(n_terms + 1))
        doc_order = np.argsort(self._docs, kind="stable")
        self._positions = Ragged.from_sizes(
            doc_order, np.bincount(docs, minlength=len(doc_ids))
        )
        self.n_scored = 0

    def search(self, terms: np.ndarray, k: int, ranking: Ranking) -> Ranking:
        """Return the top ``k`` documents from this shard and ``ranking`` for a query's distinct terms.

        The search terminates early only if the upper bound is strictly below the k-th score, as ties are broken by id.
        """
        is_query_term = np.zeros(len(self._bounds) - 1, bool)
        is_query_term[terms] = True
        seen_buffer = bytearray(len(self._docs))
        seen = np.frombuffer(seen_buffer, bool)
        # For each list not yet exhausted, track a cursor just after its best position, and its end offset.
        cursors, ends = _drop_exhausted_lists(
            self._bounds[terms], self._bounds[terms + 1]
        )
        # Grow the batch size on each iteration to keep the number of NumPy calls low.
        batch_size = 1
        while len(cursors):
            positions = concat_ranges(cursors, np.minimum(batch_size, ends - cursors))
            docs = np.unique(self._docs[positions[~seen[positions]]])
            ranking = ranking.offered(
                self._doc_ids[docs], self._score(docs, is_query_term, seen), k
            )
            first_unseen = [
                seen_buffer.find(0, *span)
                for span in zip(cursors.tolist(), ends.tolist(), strict=True)
            ]
            cursors, ends = _drop_exhausted_lists(np.array(first_unseen), ends)
            if self._impacts[cursors - 1].sum() < ranking.bar(k):
                break
            batch_size += (batch_size + 1) // 2
        return ranking

    def _score(
        self, docs: np.ndarray, is_query_term: np.ndarray, seen: np.ndarray
    ) -> np.ndarray:
        """Score documents by random access to the query terms' lists, and mark the matching postings as seen."""
        offsets = self._positions.offsets
        sizes = offsets[docs + 1] - offsets[docs]
        positions = self._positions.values[concat_ranges(offsets[docs], sizes)]
        is_match = is_query_term[self._terms[positions]]
        seen[positions[is_match]] = True
        self.n_scored += len(docs)
        return Ragged.from_sizes(self._impacts[positions] * is_match, sizes).sums()


def _drop_exhausted_lists(
    cursors: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop exhausted lists. They contain no unseen documents, so they do not contribute to the upper bound."""
    has_more = (cursors >= 0) & (cursors < ends)
    return cursors[has_more], ends[has_more]
