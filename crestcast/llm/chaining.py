"""Seed-chain-extend alignment: chain exact matches between two texts and align their words."""

import bisect
import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

# Chain score penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.05
# Maximum gap between consecutive matches in a chain, in words.
MAX_GAP = 64
# Floating-point tolerance: a fifth of 50 words can evaluate to just under 10 edits.
EPSILON = 1e-9

# Extension score penalty per edit. Each word scores 1.
_EDIT_COST = 3


@dataclass(frozen=True)
class PassageSpec:
    """Length and identity thresholds. A passage starts and ends with `end_words` unedited words."""

    min_words: int = 50
    min_identity: float = 0.8

    @cached_property
    def seed_words(self) -> int:
        """Length of the longest exact match guaranteed in a passage, wherever its edits fall."""
        budgets = {
            length: self.max_edits(length)
            for length in range(self.min_words, self.reach)
        }
        return min(
            math.ceil((length - edits) / (edits + 1))
            for length, edits in budgets.items()
        )

    @cached_property
    def end_words(self) -> int:
        """Number of matching words needed to offset one edit, capped at the seed length."""
        return min(_EDIT_COST, self.seed_words)

    @property
    def reach(self) -> int:
        """Search distance on each side of a match: twice the minimum passage length."""
        return 2 * self.min_words

    @property
    def context_words(self) -> int:
        """Length of a seed plus `reach` words of context on each side."""
        return 2 * self.reach + self.seed_words

    def max_edits(self, n_words: int) -> int:
        """Return the maximum number of edits allowed in a passage of `n_words` words."""
        return math.floor((1 - self.min_identity) * n_words + EPSILON)


class Match(NamedTuple):
    """An exact match of consecutive words between a text and its source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    """Aligned spans of a text and its source, with the number of word edits between them."""

    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (value, id) pairs."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        """Update the entry at a zero-based index if the new entry is greater."""
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], entry)
            node += node & -node

    def best(self, prefix_length: int) -> tuple[float, int]:
        """Return the maximum of the first `prefix_length` entries."""
        max_entry = self._nodes[0]
        while prefix_length:
            max_entry = max(max_entry, self._nodes[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return max_entry


def score_chains(matches: list[Match]) -> list[tuple[float, int]]:
    """Return the score and predecessor index of the best chain ending at each sorted match.

    The gap cost splits into one term per endpoint, so the best predecessor is a prefix maximum
    over source end positions, among the matches that have already ended in the text.
    """
    source_ends = sorted({match.source_start + match.length for match in matches})
    pending = sorted(
        ((m.start + m.length, i) for i, m in enumerate(matches)), reverse=True
    )
    tree = MaxFenwickTree(len(source_ends))
    scores = []
    for match in matches:
        while pending[-1][0] <= match.start:
            end, i = pending.pop()
            source_end = matches[i].source_start + matches[i].length
            entry = (scores[i][0] + GAP_COST * (end + source_end), i)
            tree.offer(bisect.bisect_left(source_ends, source_end), entry)
        value, predecessor = tree.best(
            bisect.bisect_right(source_ends, match.source_start)
        )
        gain = value - GAP_COST * (match.start + match.source_start)
        scores.append(
            (match.length + gain, predecessor) if gain > 0 else (match.length, -1)
        )
    return scores


def chains(matches: list[Match]) -> Iterator[list[Match]]:
    """Greedily yield disjoint chains, best first, splitting them at gaps over `MAX_GAP`."""
    scores, visited = score_chains(matches), {-1}
    for i in sorted(range(len(matches)), key=lambda i: -scores[i][0]):
        chain: list[Match] = []
        while i not in visited:
            if chain and _gap(matches[i], chain[-1]) > MAX_GAP:
                yield chain[::-1]
                chain = []
            visited.add(i)
            chain.append(matches[i])
            i = scores[i][1]
        if chain:
            yield chain[::-1]


def cover_remaining_words(
    selected: list[Match], matches: list[Match]
) -> Iterator[Match]:
    """Yield the fewest sorted `matches` that cover every matched word missing from `selected`."""
    covered = bytearray(
        max((match.start + match.length for match in matches), default=0) + 1
    )
    for start, _, length in selected:
        covered[start : start + length] = b"\1" * length
    pos, pending = 0, matches[::-1]
    while pending:
        pos = covered.index(0, max(pos, pending[-1].start))
        candidates = []
        while pending and pending[-1].start <= pos:
            candidates.append(pending.pop())
        furthest = max(candidates, key=lambda match: match.start + match.length)
        if furthest.start + furthest.length > pos:
            pos = furthest.start + furthest.length
            yield furthest


def align(
    words: list[int], source: list[int], chain: Iterable[Match], spec: PassageSpec
) -> list[Passage]:
    """Return the passages along a chain that meet the length and identity thresholds.

    Matches are verified against the words, and neighbours are merged if the edit distance of their
    gap allows. Each passage is then extended to maximise its score, or to reach the minimum length.
    """
    exact = [
        Passage(start, start + length, source_start, source_start + length, 0)
        for start, source_start, length in chain
        if start + length <= len(words)
        and words[start : start + length]
        == source[source_start : source_start + length]
    ]
    merged: list[Passage] = []
    for passage in exact:
        if merged:
            last = merged[-1]
            edit_budget = spec.max_edits(passage.end - last.start) - last.edits
            gaps = (
                words[last.end : passage.start],
                source[last.source_end : passage.source_start],
            )
            edits = edit_distance(*gaps, min(edit_budget, spec.max_edits(spec.reach)))
            if edits is not None:
                ends = {"end": passage.end, "source_end": passage.source_end}
                passage = merged.pop()._replace(**ends, edits=last.edits + edits)
        merged.append(passage)
    results: list[Passage] = []

    def is_uncovered(inner: Passage) -> bool:
        return not any(_contains(passage, inner) for passage in results)

    # If a full match does not extend to a passage, retry from each of its seeds.
    seeds = (
        seed
        for m in filter(is_uncovered, exact)
        for seed in _iter_seeds(m, spec.seed_words)
    )
    for inner in filter(is_uncovered, itertools.chain(merged, seeds)):
        outer = _extend_passage(words, source, inner, spec)
        if outer.end - outer.start >= spec.min_words:
            results = [
                *(passage for passage in results if not _contains(outer, passage)),
                outer,
            ]
    return results


def edit_distance(left: list[int], right: list[int], max_edits: int) -> int | None:
    """Return the Levenshtein distance between two lists, or None if it exceeds `max_edits`."""
    for edits, wavefront in zip(
        range(max_edits + 1), _iter_wavefronts(left, right), strict=False
    ):
        if wavefront.get(len(right) - len(left)) == len(left):
            return edits
    return None


def _gap(first: Match, second: Match) -> int:
    return (
        max(second.start - first.start, second.source_start - first.source_start)
        - first.length
    )


def _iter_wavefronts(left: list[int], right: list[int]) -> Iterator[dict[int, int]]:
    """Yield each diagonal's furthest offset in `left` for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    wavefront = {0: 0}
    while True:
        for diag, pos in wavefront.items():
            end = min(len(left), len(right) - diag)
            while pos < end and left[pos] == right[pos + diag]:
                pos += 1
            wavefront[diag] = min(pos, end)
        yield wavefront
        get_pos = wavefront.get
        diags = range(
            max(min(wavefront) - 1, -len(left)), min(max(wavefront) + 1, len(right)) + 1
        )
        wavefront = {
            diag: max(
                get_pos(diag, -1) + 1, get_pos(diag + 1, -1) + 1, get_pos(diag - 1, 0)
            )
            for diag in diags
        }


def _contains(outer: Passage, inner: Passage) -> bool:
    return outer.start <= inner.start and inner.end <= outer.end


def _iter_seeds(run: Passage, size: int) -> Iterator[Passage]:
    for source_start, start in enumerate(
        range(run.start, run.end - size + 1), run.source_start
    ):
        yield Passage(start, start + size, source_start, source_start + size, 0)


def _extend_passage(
    words: list[int], source: list[int], anchor: Passage, spec: PassageSpec
) -> Passage:
    """Extend both ends jointly, since matches at one end raise the edit budget of the other."""
    start, end, source_start, source_end, edits = anchor
    left_extensions = _iter_extensions(
        words[:start][::-1], source[:source_start][::-1], spec
    )
    right_extensions = _iter_extensions(words[end:], source[source_end:], spec)
    candidates = (
        Passage(start - a, end + x, source_start - b, source_end + y, edits + c + z)
        for (a, b, c), (x, y, z) in itertools.product(left_extensions, right_extensions)
    )

    def rank_key(passage: Passage) -> tuple:
        size = passage.end - passage.start
        in_budget = passage.edits <= spec.max_edits(size)
        return (
            in_budget,
            size >= spec.min_words,
            size - _EDIT_COST * passage.edits,
            -passage.edits,
        )

    return max(candidates, key=rank_key)


def _iter_extensions(
    left: list[int], right: list[int], spec: PassageSpec
) -> Iterator[tuple[int, int, int]]:
    """Yield the longest valid extension per edit count as (left length, right length, edits)."""
    n = spec.end_words
    right_ngrams = set(zip(*(right[i:] for i in range(n)), strict=False))
    left_ngrams = enumerate(zip(*(left[i:] for i in range(n)), strict=False), n)
    candidate_ends = {end for end, ngram in left_ngrams if ngram in right_ngrams}
    wavefronts = _iter_wavefronts(left, right)
    prev_wavefront, max_end = next(wavefronts), max(candidate_ends, default=0)
    furthest = prev_wavefront[0]
    yield furthest, furthest, 0
    for edits in range(1, spec.max_edits(spec.reach) + 1):
        if furthest >= max_end:
            return
        wavefront = next(wavefronts)
        endpoints = [
            (pos, -abs(diag), pos + diag)
            for diag, end in wavefront.items()
            for pos in range(prev_wavefront.get(diag, 0) + 1, end + 1)
            if pos in candidate_ends
            and left[pos - n : pos] == right[pos + diag - n : pos + diag]
        ]
        prev_wavefront = wavefront
        if endpoints and max(endpoints)[0] > furthest:
            furthest, _, source_pos = max(endpoints)
            yield furthest, source_pos, edits
