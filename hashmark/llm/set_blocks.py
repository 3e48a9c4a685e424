"""Delta-encode similar sets against a pivot set and compare them without decoding.

Each set is represented as its pivot plus a signed delta: x = P + dx and y = Q + dy. Their overlap
is then P.Q + dx.Q + P.dy + dx.dy, so the pivots are intersected once and each member's overlaps are
derived from the few tokens in its delta.

The overlap of two sets is at most the overlap of their pivots plus the tokens either set adds. A
block pair can therefore be pruned if the margin of the pivot overlap plus each block's maximum
margin of added tokens is negative.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Maximum number of cells in a dense delta matrix.
_MAX_MATRIX_CELLS = 1 << 21

BLOCK_SCHEMA = """
    pivot_id long, core boolean, slice long, slices long, has_indexed boolean, margin long,
    members struct<set_ids array<long>, copies array<long>, sizes array<long>,
                   pivot binary, changed binary, owners binary>,
    prefix struct<token array<long>, size array<long>, reach array<long>>
"""
COMPARISON_SCHEMA = """
    families array<long>, pivots_margin long, cores_link boolean,
    edges array<struct<a long, b long>>, degrees array<struct<set_id long, links long>>
"""


class JaccardThreshold(NamedTuple):
    """Minimum Jaccard similarity, in percent, for two sets to match. Uses integer arithmetic."""

    percent: int

    def margin(self, overlap, sizes):
        """Return the scaled overlap surplus for sets of this combined size. Margins are additive."""
        return (100 + self.percent) * overlap - self.percent * sizes

    def links(self, overlap, size, other_size):
        return self.margin(overlap, size + other_size) >= 0

    def least_overlap(self, size):
        """Return the minimum overlap a set of this size needs to match any other set."""
        return -(-self.percent * size // 100)

    def reach(self, size, remaining):
        """Return the maximum match size, given ``remaining`` tokens from the first shared one on."""
        return remaining * (100 + self.percent) // self.percent - size


def encode_blocks(threshold: JaccardThreshold, rows: Iterator[dict]) -> Iterator[dict]:
    """Encode a pivot (the first row) and one slice of its cluster into at most two blocks.

    The core block holds the members that match the pivot and are therefore known to be connected.
    The non-core block holds the members whose similarity to the pivot is below the threshold.
    """
    pivot_row = next(rows)
    pivot = np.sort(_unpack_tokens(pivot_row["tokens"]))
    groups = {
        True: [(pivot_row, pivot[:0])] if pivot_row["slice"] == 0 else [],
        False: [],
    }
    for row in rows:
        tokens = _unpack_tokens(row["tokens"])
        delta = np.setxor1d(tokens, pivot, assume_unique=True)
        overlap = (len(tokens) + len(pivot) - len(delta)) // 2
        groups[threshold.links(overlap, row["size"], pivot_row["size"])].append(
            (row, delta)
        )
    for is_core, members in groups.items():
        if members:
            metadata = {
                name: pivot_row[name] for name in ("pivot_id", "slice", "slices")
            }
            yield {
                **metadata,
                "core": is_core,
                **_build_block(threshold, pivot, *zip(*members)),
            }


def _unpack_tokens(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.int64)


def _build_block(
    threshold: JaccardThreshold, pivot: np.ndarray, rows: tuple, deltas: tuple
) -> dict:
    member_indices = np.repeat(
        np.arange(len(rows), dtype=np.int32), [len(delta) for delta in deltas]
    )
    prefix = _build_prefix_entries(threshold, rows)
    added_counts = (np.count_nonzero(~_isin_sorted(delta, pivot)) for delta in deltas)
    return {
        "members": {
            "set_ids": [row["set_id"] for row in rows],
            "copies": [row["copies"] for row in rows],
            "sizes": [row["size"] for row in rows],
            "pivot": pivot.tobytes(),
            "changed": np.concatenate(deltas).tobytes(),
            "owners": member_indices.tobytes(),
        },
        "prefix": prefix,
        "margin": max(
            threshold.margin(int(n), row["size"]) for n, row in zip(added_counts, rows)
        ),
        "has_indexed": bool((prefix["reach"] >= prefix["size"]).any()),
    }


def _build_prefix_entries(threshold: JaccardThreshold, rows: tuple) -> dict:
    """Return the minimum set size and maximum match size (``reach``) per prefix-filter token."""
    entries = []
    for row in rows:
        tokens = _unpack_tokens(row["tokens"])
        size = row["size"]
        remaining = np.arange(len(tokens), threshold.least_overlap(size) - 1, -1)
        sizes = np.full_like(remaining, size)
        entries.append(
            [tokens[: len(remaining)], sizes, threshold.reach(size, remaining)]
        )
    stacked = np.concatenate(entries, axis=1)
    tokens, sizes, max_match_sizes = stacked[:, np.argsort(stacked[0])]
    group_starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
    return {
        "token": tokens[group_starts],
        "size": np.minimum.reduceat(sizes, group_starts),
        "reach": np.maximum.reduceat(max_match_sizes, group_starts),
    }


class _UnpackedBlock:
    """A block deserialized into NumPy arrays."""

    def __init__(self, block: dict):
        members = block["members"]
        self.set_ids, self.copies, self.sizes = (
            np.array(members[name], np.int64) for name in ("set_ids", "copies", "sizes")
        )
        self.pivot = _unpack_tokens(members["pivot"])
        self.changed = _unpack_tokens(members["changed"])
        self.owners = np.frombuffer(members["owners"], np.int32)
        self.signs = np.where(_isin_sorted(self.changed, self.pivot), -1, 1)
        # All members of a core block are represented by the pivot's node in the graph.
        self.nodes = np.where(block["core"], block["pivot_id"], self.set_ids)

    def change_against(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted ``tokens``, minus the pivot's overlap."""
        deltas = self.signs * _isin_sorted(self.changed, tokens)
        return np.bincount(self.owners, deltas, len(self.sizes)).astype(np.int64)

    def change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's delta over the sorted ``tokens``: 1 added, -1 removed, else 0."""
        matrix = np.zeros((len(self.sizes), len(tokens)), np.float32)
        mask = _isin_sorted(self.changed, tokens)
        matrix[self.owners[mask], np.searchsorted(tokens, self.changed[mask])] = (
            self.signs[mask]
        )
        return matrix


def _isin_sorted(tokens: np.ndarray, sorted_tokens: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, tokens), mode="clip")
        == tokens
    )


def compare_blocks(
    threshold: JaccardThreshold, pairs: Iterator[dict]
) -> Iterator[dict]:
    """For each block pair, yield spanning edges over its matches and each set's match count."""
    for pair in pairs:
        blocks = pair["left"], pair["right"]
        left, right = map(_UnpackedBlock, blocks)
        pivot_overlap = int(_isin_sorted(left.pivot, right.pivot).sum())
        adjacency = threshold.links(
            pivot_overlap + _overlap_deltas(left, right),
            left.sizes[:, None],
            right.sizes,
        )
        if left.set_ids[0] == right.set_ids[0]:
            adjacency = np.triu(adjacency, 1)
        set_ids = np.append(left.set_ids, right.set_ids)
        degrees = np.append(adjacency @ right.copies, left.copies @ adjacency)
        yield {
            "families": [block["family"] for block in blocks],
            "pivots_margin": threshold.margin(pivot_overlap, 0),
            "cores_link": all(block["core"] for block in blocks)
            and bool(adjacency.any()),
            "edges": _spanning_edges(adjacency, np.append(left.nodes, right.nodes)),
            "degrees": list(
                zip(set_ids[degrees > 0].tolist(), degrees[degrees > 0].tolist())
            ),
        }


def _overlap_deltas(left: _UnpackedBlock, right: _UnpackedBlock) -> np.ndarray:
    """Return the overlap of each pair of members, minus the overlap of their pivots."""
    deltas = left.change_against(right.pivot)[:, None] + right.change_against(
        left.pivot
    )
    shared_delta_tokens = np.intersect1d(left.changed, right.changed)
    chunk_size = _MAX_MATRIX_CELLS // max(deltas.shape)
    for start in range(0, len(shared_delta_tokens), chunk_size):
        tokens = shared_delta_tokens[start : start + chunk_size]
        deltas += (left.change_matrix(tokens) @ right.change_matrix(tokens).T).astype(
            np.int64
        )
    return deltas


def _spanning_edges(adjacency: np.ndarray, nodes: np.ndarray) -> list[tuple[int, int]]:
    """Link each node to the first in its connected component. ``nodes`` lists rows, then columns."""
    labels, prev_labels, n_rows = np.arange(len(nodes)), None, len(adjacency)
    while not np.array_equal(labels, prev_labels):
        prev_labels = labels
        row_labels = np.where(adjacency, labels[n_rows:], len(nodes)).min(axis=1)
        column_labels = np.where(adjacency, labels[:n_rows, None], len(nodes)).min(
            axis=0
        )
        labels = np.minimum(labels, np.append(row_labels, column_labels))
        labels = labels[labels]
    return sorted(
        {(a, b) for a, b in zip(nodes.tolist(), nodes[labels].tolist()) if a != b}
    )
