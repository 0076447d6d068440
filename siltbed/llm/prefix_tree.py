"""Set similarity search using a prefix tree of ordered sets.

Each set is an integer bitset whose most significant bit is the first element in the global order,
so sorting the integers makes sets with a common prefix adjacent. The tree is a compressed binary
trie: an edge holds the prefix elements shared by all sets in its subtree, and a node splits the
sets by whether they contain the next element.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np


def to_bitsets(elements: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Encode the sets delimited by ``offsets`` as bitsets, omitting elements unique to one set."""
    _, inverse, counts = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    n_shared = int(is_shared.sum())
    bit_positions = np.where(is_shared, np.cumsum(is_shared) - 1, n_shared)[inverse]
    bitsets = []
    for start, end in pairwise(offsets.tolist()):
        bits = np.zeros(n_shared + 1, bool)
        bits[bit_positions[start:end]] = True
        bitsets.append(int.from_bytes(np.packbits(bits[:-1]).tobytes()))
    return bitsets


@dataclass(slots=True)
class _Node:
    edge: int
    undecided: int
    most_left: int
    least_size: int
    last_member: int
    members: Sequence[int] = ()
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """Prefix tree over the ``bitsets`` at ``stored_indices``.

    ``sizes`` holds the full set sizes, including elements omitted from the bitsets.
    """

    def __init__(
        self,
        bitsets: Sequence[int],
        sizes: Sequence[int],
        stored_indices: Sequence[int],
    ) -> None:
        self._sets, self._sizes = bitsets, sizes
        self._roots: list[_Node] = []
        members = sorted(stored_indices, key=bitsets.__getitem__)
        sorted_bitsets = [bitsets[member] for member in members]
        bit_counts = [bits.bit_count() for bits in sorted_bitsets]
        member_sizes = [sizes[member] for member in members]

        stack = [(self._roots, 0, len(members), -1)] if members else []
        while stack:
            siblings, low, high, parent_suffix_mask = stack.pop()
            level = (sorted_bitsets[low] ^ sorted_bitsets[high - 1]).bit_length()
            prefix = sorted_bitsets[low] >> level << level
            node = _Node(
                edge=prefix & parent_suffix_mask,
                undecided=(1 << level) - 1,
                most_left=max(bit_counts[low:high]) - prefix.bit_count(),
                least_size=min(member_sizes[low:high]),
                last_member=max(members[low:high]),
            )
            siblings.append(node)
            if level:
                split = bisect_left(sorted_bitsets, prefix | 1 << level - 1, low, high)
                stack.append((node.children, low, split, node.undecided))
                stack.append((node.children, split, high, node.undecided))
            else:
                node.members = members[low:high]

    def similar(
        self, probes: Sequence[int], threshold: Fraction
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(probe, member, overlap)`` for pairs with Jaccard similarity >= ``threshold``.

        A probe only matches stored sets with a higher index. All probes traverse the tree together,
        and the overlap with an edge is computed once for its whole subtree. A subtree is pruned for
        a probe when even a full match of the shorter remaining suffix could not reach the overlap
        required by the smallest set in that subtree.
        """
        sizes = self._sizes
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator
        initial_states = [(probe, self._sets[probe], 0) for probe in probes]
        stack = [(root, initial_states) for root in self._roots]
        while stack:
            node, probe_states = stack.pop()
            candidates = []
            for probe, suffix, overlap in probe_states:
                if probe < node.last_member:
                    overlap += (suffix & node.edge).bit_count()
                    suffix &= node.undecided
                    max_overlap = overlap + min(suffix.bit_count(), node.most_left)
                    if max_overlap * overlap_weight >= size_weight * (
                        sizes[probe] + node.least_size
                    ):
                        candidates.append((probe, suffix, overlap))
            if candidates:
                stack.extend((child, candidates) for child in node.children)
            for member in node.members:
                for probe, _, overlap in candidates:
                    is_similar = overlap * overlap_weight >= size_weight * (
                        sizes[probe] + sizes[member]
                    )
                    if is_similar and probe < member:
                        yield probe, member, overlap
