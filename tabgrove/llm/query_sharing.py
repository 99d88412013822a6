"""Build a DAG of term sets shared between queries so that each partial score is computed only once."""

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from tabgrove.llm.batches import lengths_to_offsets

# Merge candidates per term set, taken from the next most widely shared sets. Affects performance only, not scores.
_MAX_PAIR_CANDIDATES = 12


class SharingGraph(NamedTuple):
    """A directed acyclic graph whose nodes are sets of terms.

    The first `n_leaves` nodes partition the terms, and `leaf_of` maps each term to its leaf. Each entry
    in `layers` adds nodes, each defined as the union of two earlier nodes. Query i's score is the sum
    of the nodes `parts[offsets[i]:offsets[i + 1]]`, weighted by `repeats`.
    """

    leaf_of: np.ndarray
    n_leaves: int
    layers: list[np.ndarray]
    parts: np.ndarray
    repeats: np.ndarray
    offsets: np.ndarray

    @property
    def n_nodes(self) -> int:
        """The number of nodes, which equals the number of partial sums per document."""
        return self.n_leaves + sum(map(len, self.layers))

    def scores(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Compute the query-by-document score matrix from (term, document, impact) postings."""
        accumulators = np.zeros((self.n_nodes, n_documents), np.int64)
        np.add.at(
            accumulators.ravel(),
            self.leaf_of[terms] * n_documents + documents,
            impacts.view(np.int64),
        )
        offset = self.n_leaves
        for layer in self.layers:
            np.add(
                accumulators[layer[:, 0]],
                accumulators[layer[:, 1]],
                out=accumulators[offset : offset + len(layer)],
            )
            offset += len(layer)
        scores = np.zeros((len(self.offsets) - 1, n_documents), np.int64)
        sizes = np.diff(self.offsets)
        for step in range(sizes.max(initial=0)):
            queries = np.flatnonzero(sizes > step)
            edges = self.offsets[queries] + step
            scores[queries] += (
                accumulators[self.parts[edges]] * self.repeats[edges, None]
            )
        return scores


def mine_shared_sets(
    queries: Sequence[Mapping[int, int]], n_terms: int
) -> SharingGraph:
    """Build the sharing graph for queries given as mappings from term id to term frequency.

    Terms with the same frequency in a query form a *clause*. Terms that appear in exactly the same
    clauses form a leaf. Pairs of sets that co-occur in multiple clauses are then greedily replaced by
    their union in those clauses, highest support first, until no such pair remains.
    """
    clauses_by_term = [set() for _ in range(n_terms)]
    for query_id, query in enumerate(queries):
        for term, repeats in query.items():
            clauses_by_term[term].add((query_id, repeats))
    leaves = {}
    leaf_of = np.array(
        [
            leaves.setdefault(frozenset(clauses), len(leaves))
            for clauses in clauses_by_term
        ],
        np.int64,
    )
    clauses_by_node = [set(clauses) for clauses in leaves]
    layers = []
    while unions := _merge_shared_pairs(clauses_by_node):
        layers.append(np.array(unions))
    edges = sorted(
        (query_id, node, repeats)
        for node, clauses in enumerate(clauses_by_node)
        for query_id, repeats in clauses
    )
    query_ids, parts, repeats = np.array(edges, np.int64).reshape(-1, 3).T
    offsets = lengths_to_offsets(np.bincount(query_ids, minlength=len(queries)))
    return SharingGraph(leaf_of, len(leaves), layers, parts, repeats, offsets)


def _merge_shared_pairs(clauses_by_node: list[set]) -> list[tuple[int, int]]:
    """Add one layer of union nodes and return the merged pairs.

    `clauses_by_node` holds the clauses that directly reference each node and is updated in place.
    """
    nodes_by_clause = defaultdict(list)
    shared_nodes = [
        node for node, clauses in enumerate(clauses_by_node) if len(clauses) > 1
    ]
    for node in sorted(shared_nodes, key=lambda node: -len(clauses_by_node[node])):
        for clause in clauses_by_node[node]:
            nodes_by_clause[clause].append(node)
    supports = Counter(
        (node, candidate)
        for nodes in nodes_by_clause.values()
        for i, node in enumerate(nodes, start=1)
        for candidate in nodes[i : i + _MAX_PAIR_CANDIDATES]
    )
    unions = []
    for _, left, right in sorted(
        (-support, *pair) for pair, support in supports.items() if support > 1
    ):
        if len(common_clauses := clauses_by_node[left] & clauses_by_node[right]) > 1:
            clauses_by_node[left] -= common_clauses
            clauses_by_node[right] -= common_clauses
            clauses_by_node.append(common_clauses)
            unions.append((left, right))
    return unions
