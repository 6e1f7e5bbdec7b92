"""Match each seed occurrence to its partner: the first earlier one it shares a passage with.

Candidates are tested in order until one matches or none remain. Pruning only skips those that
cannot match: a passage has matching n-grams at both endpoints, and these are too far apart to fit
in one shorter window. Each query therefore ignores its most frequent window, such as a line of
boilerplate, and is compared only with candidates that share a possible endpoint outside it. An
endpoint is ruled out if too much of the text between it and the seed is previously unseen.

Neighbouring occurrences in a document are grouped into a bundle. A bundle's words are indexed once,
and the whole bundle is rejected if it lacks too many of the words around the seed. A pair is
aligned only if it has enough words in common but is not an exact match.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from crestcast.llm import chaining
from crestcast.llm.chaining import PassageSpec
from crestcast.llm.words import mix64

_PAIRS_AT_ONCE = 2048
# Aligning this many pairs takes little longer than aligning one.
_FEW_PAIRS = 256
_BUNDLE_ROWS = 64
# Number of hash bins for counting the words on each side of a seed.
_BINS = 256
# Interval, in words, at which alignments that exceed the edit budget are pruned.
_WORDS_PER_SWEEP = 8

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Contexts:
    """Windows of `width` words, one per start offset in `froms`, materialized on access."""

    words: np.ndarray
    froms: np.ndarray
    width: int

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        return sliding_window_view(self.words, self.width)[self.froms[rows]]


class _Bundles(NamedTuple):
    """Inverted index over bundles of rows. Word offsets refer to the concatenated bundles.

    Attributes:
        bounds: the first row of each bundle, followed by the total row count.
        lacking: for each bundle, a mask of the bins that contain none of its words.
        places: for each row, the word offset at which its context starts.
        holders: concatenated posting lists of the bundles containing each `end_words`-gram.
        begins: for each word, the posting list offset of the n-gram that starts there.
        loads: for each word, how many of those postings come from earlier documents.
    """

    bounds: np.ndarray
    lacking: np.ndarray
    places: np.ndarray
    holders: np.ndarray
    begins: np.ndarray
    loads: np.ndarray


def find_first_partners(
    groups: np.ndarray,
    doc_ids: np.ndarray,
    contexts: Contexts | np.ndarray,
    spec: PassageSpec,
    query_mask: np.ndarray | bool = True,
) -> np.ndarray:
    """Return the row index of each row's partner, or -1 if it has none.

    Rows and their words must be sorted by group and document id. A context is the seed with
    `spec.reach` words on either side. Only rows in `query_mask` are assigned a partner, but any row
    can be a candidate.
    """
    indices = np.arange(len(groups))
    partners = np.full(len(groups), -1)
    if isinstance(contexts, np.ndarray):
        contexts = Contexts(
            contexts.ravel(), indices * spec.context_words, spec.context_words
        )

    def is_exact_match(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        return _has_exact_match(contexts[queries], contexts[candidates], spec)

    group_starts = indices - _offsets_within_groups(changes(groups))
    is_eligible = (doc_ids != doc_ids[group_starts]) & query_mask
    duplicates, originals = _filter_pairs(
        is_exact_match, indices[is_eligible], group_starts[is_eligible]
    )
    partners[duplicates] = originals
    is_unmatched = is_eligible & (partners < 0)
    last_unmatched = np.full(len(groups), -1)
    np.maximum.at(last_unmatched, group_starts[is_unmatched], indices[is_unmatched])
    if len(rows := np.flatnonzero(indices <= last_unmatched[group_starts])):
        contexts = Contexts(contexts.words, contexts.froms[rows], contexts.width)
        bundles = _build_bundles(groups[rows], doc_ids[rows], contexts, spec)
        query_rows = np.flatnonzero(
            is_unmatched[rows] & _has_enough_shared_ngrams(bundles, spec)
        )
        for start in range(0, len(query_rows), _PAIRS_AT_ONCE):
            batch = query_rows[start : start + _PAIRS_AT_ONCE]
            matches = _search_partners(batch, bundles, contexts, spec)
            partners[rows[batch[matches >= 0]]] = rows[matches[matches >= 0]]
    return partners


def equal_words(ours: np.ndarray, theirs: np.ndarray, spec: PassageSpec) -> Pairs:
    """Return each context pair's exact match length before the seed and from its first word on."""
    equal = np.zeros((len(ours), spec.context_words + 2), bool)
    np.equal(ours, theirs, out=equal[:, 1:-1])
    return equal[:, spec.reach :: -1].argmin(axis=1), equal[:, spec.reach + 1 :].argmin(
        axis=1
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _search_partners(
    query_rows: np.ndarray, bundles: _Bundles, contexts: Contexts, spec: PassageSpec
) -> np.ndarray:
    """Return each query row's partner, or -1. Queries are indexed by position in `query_rows`."""
    query_contexts = contexts[query_rows]
    postings = bundles.holders
    partners = np.full(len(query_rows), -1)
    bins = _word_bins(query_contexts, spec)
    counts = _count_bins(bins)

    def bundle_may_match(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        is_missing = bundles.lacking.take(
            2 * _BINS * candidates[:, None] + bins[queries]
        )
        return _within_edit_budget(is_missing, spec)

    def has_enough_overlap(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(candidates, return_inverse=True)
        candidate_counts = _count_bins(_word_bins(contexts[distinct], spec))[inverse]
        overlap = np.minimum(counts[queries], candidate_counts).sum(
            axis=1, dtype=counts.dtype
        )
        return overlap >= spec.min_words - spec.max_edits(spec.min_words)

    def shares_passage(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        ours = query_contexts[queries]
        theirs = contexts[candidates]
        is_match = _has_exact_match(ours, theirs, spec)
        if not is_match.all():
            is_match[~is_match] = _give_passages(
                ours[~is_match], theirs[~is_match], spec
            )
        return is_match

    rows, cursors, stops = _find_shared_endpoints(
        bundles.places[query_rows], bundles, spec
    )
    bundles_per_query = 1
    while len(rows):
        queries = candidates = rows[:0]
        # Queries that remain unmatched try exponentially more bundles per round.
        for _ in range(bundles_per_query):
            query_starts = np.flatnonzero(changes(rows))
            next_bundles = np.minimum.reduceat(postings[cursors], query_starts)
            queries, candidates = np.append(queries, rows[query_starts]), np.append(
                candidates, next_bundles
            )
            cursors += postings[cursors] == np.repeat(
                next_bundles, np.diff(query_starts, append=len(rows))
            )
            is_pending = cursors < stops
            rows = rows[is_pending]
            cursors = cursors[is_pending]
            stops = stops[is_pending]
            if not len(rows) or len(queries) >= _PAIRS_AT_ONCE:
                break
        pairs = _expand_candidate_pairs(
            *_filter_pairs(bundle_may_match, queries, candidates), bundles.bounds
        )
        _assign_first_matches(
            partners, *_filter_pairs(has_enough_overlap, *pairs), shares_passage
        )
        is_pending = partners[rows] < 0
        bundles_per_query = min(2 * bundles_per_query, _PAIRS_AT_ONCE)
        rows = rows[is_pending]
        cursors = cursors[is_pending]
        stops = stops[is_pending]
    return partners


def _assign_first_matches(
    partners: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    fit: Callable[..., np.ndarray],
) -> None:
    """Store each query's first candidate that passes `fit` in `partners`. Pairs must be sorted."""
    candidates_per_query = 1
    while len(queries):
        in_batch = (_offsets_within_groups(changes(queries)) < candidates_per_query) | (
            len(queries) <= _FEW_PAIRS
        )
        matched_queries, matches = _filter_pairs(
            fit, queries[in_batch], candidates[in_batch]
        )
        partners[matched_queries[changes(matched_queries)]] = matches[
            changes(matched_queries)
        ]
        is_pending = ~in_batch & (partners[queries] < 0)
        candidates_per_query = 2 * candidates_per_query
        queries = queries[is_pending]
        candidates = candidates[is_pending]


def _filter_pairs(
    test: Callable[..., np.ndarray], queries: np.ndarray, candidates: np.ndarray
) -> Pairs:
    """Return the pairs that satisfy the predicate `test`, evaluating it in batches."""
    passed = np.zeros(len(queries), bool)
    for start in range(0, len(queries), _PAIRS_AT_ONCE):
        batch = slice(start, start + _PAIRS_AT_ONCE)
        passed[batch] = test(queries[batch], candidates[batch])
    return queries[passed], candidates[passed]


def _expand_candidate_pairs(
    queries: np.ndarray, bundle_ids: np.ndarray, bounds: np.ndarray
) -> Pairs:
    """Expand (query, bundle) pairs into sorted (query, candidate row) pairs."""
    order = np.lexsort((bundle_ids, queries))
    ends = bounds[bundle_ids[order] + 1]
    sizes = ends - bounds[bundle_ids[order]]
    candidates = np.arange(sizes.sum()) + np.repeat(ends - sizes.cumsum(), sizes)
    return np.repeat(queries[order], sizes), candidates


def _build_bundles(
    groups: np.ndarray, doc_ids: np.ndarray, contexts: Contexts, spec: PassageSpec
) -> _Bundles:
    """Bundle and index the rows. Words in overlapping contexts are processed once per bundle."""
    is_start = (
        _offsets_within_groups(changes(groups) | changes(doc_ids)) % _BUNDLE_ROWS == 0
    )
    bounds = np.flatnonzero(np.append(is_start, True))
    sizes = contexts.froms[bounds[1:] - 1] + contexts.width - contexts.froms[is_start]
    ends = sizes.cumsum()
    bundle_ids = np.repeat(np.arange(len(sizes)), sizes)
    shifts = contexts.froms[is_start] - (ends - sizes)
    positions = np.arange(ends[-1])
    words = contexts.words[positions + np.repeat(shifts, sizes)]

    empty_bins = np.ones((len(sizes), 2 * _BINS), bool)
    bins = 2 * _BINS * bundle_ids + words % _BINS
    empty_bins.put(
        bins[positions >= np.repeat(ends - sizes + spec.reach, sizes)], False
    )
    empty_bins.put(
        bins[positions < np.repeat(ends - contexts.width + spec.reach, sizes)] + _BINS,
        False,
    )

    keys = np.repeat(mix64(groups[is_start]), sizes)
    for offset in range(spec.end_words):
        keys += np.roll(words, -offset)
        keys *= np.uint64(0x9E3779B97F4A7C15)
    # Pack the position into each key's low bits so that a single sort builds all posting lists.
    low_bits = len(words).bit_length()
    keys = np.sort(keys >> low_bits << low_bits | positions.view(np.uint64)).view(
        np.int64
    )
    is_duplicate = np.diff(keys >> low_bits) == 0
    keys = keys[np.append(is_duplicate, False) | np.append(False, is_duplicate)]
    shared_positions = keys & ((1 << low_bits) - 1)

    postings = bundle_ids[shared_positions]
    new_ngram = changes(keys >> low_bits) | changes(groups[is_start][postings])
    new_bundle = new_ngram | changes(postings)
    new_doc = new_ngram | changes(doc_ids[is_start][postings])
    posting_idx, (posting_starts, posting_counts) = new_bundle.cumsum() - 1, np.zeros(
        (2, len(words)), np.int32
    )
    posting_starts[shared_positions] = list_starts = np.maximum.accumulate(
        posting_idx * new_ngram
    )
    posting_counts[shared_positions] = (
        np.maximum.accumulate(posting_idx * new_doc) - list_starts
    )
    context_starts = contexts.froms - np.repeat(shifts, np.diff(bounds))
    return _Bundles(
        bounds,
        empty_bins,
        context_starts,
        postings[new_bundle],
        posting_starts,
        posting_counts,
    )


def _has_enough_shared_ngrams(bundles: _Bundles, spec: PassageSpec) -> np.ndarray:
    """Check whether each row shares enough n-grams with earlier documents to contain a passage."""
    sizes = range(spec.min_words, spec.context_words + 1)
    ngram_size = spec.end_words
    min_shared = min(
        size - ngram_size + 1 - ngram_size * spec.max_edits(size) for size in sizes
    )
    shared_cumsum = np.append(0, (bundles.loads > 0).cumsum())
    return (
        shared_cumsum[bundles.places + spec.context_words]
        - shared_cumsum[bundles.places]
        >= min_shared
    )


def _find_shared_endpoints(
    context_starts: np.ndarray, bundles: _Bundles, spec: PassageSpec
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context index and posting range (start, stop) of each candidate endpoint."""
    num_ngrams = spec.context_words - spec.end_words + 1
    span = spec.min_words - spec.end_words
    posting_counts = np.zeros((len(context_starts), num_ngrams + 1), np.int32)
    posting_counts[:, 1:] = sliding_window_view(bundles.loads, num_ngrams)[
        context_starts
    ]
    is_candidate = _candidate_endpoint_mask(posting_counts[:, 1:] > 0, spec)
    posting_counts[:, 1:] *= is_candidate
    posting_counts.cumsum(axis=1, out=posting_counts)
    # The ignored window must contain the seed, which all rows of a group share.
    window_starts = np.arange(
        spec.reach + spec.seed_words - spec.min_words + 1, spec.reach + 1
    )
    ignored_starts = window_starts[
        (
            posting_counts[:, window_starts + span] - posting_counts[:, window_starts]
        ).argmax(axis=1)
    ]
    sliding_window_view(is_candidate, span, 1, writeable=True)[
        np.arange(len(context_starts)), ignored_starts
    ] = False
    rows, offsets = np.divmod(np.flatnonzero(is_candidate), num_ngrams)
    positions = context_starts[rows] + offsets
    endpoint_keys = rows * len(bundles.holders) + bundles.begins[positions]
    unique_idx = np.flatnonzero(changes(endpoint_keys))
    unique_idx = unique_idx[np.unique(endpoint_keys[unique_idx], return_index=True)[1]]
    posting_starts = bundles.begins[positions[unique_idx]]
    return (
        rows[unique_idx],
        posting_starts,
        posting_starts + bundles.loads[positions[unique_idx]],
    )


def _candidate_endpoint_mask(is_seen: np.ndarray, spec: PassageSpec) -> np.ndarray:
    """Mark the n-grams that could start or end a passage, given those seen in earlier rows.

    Every unseen n-gram in a passage contains an edit, and an edit affects at most `end_words`
    n-grams.
    """
    sides = np.vstack(
        [is_seen[:, spec.reach :: -1], is_seen[:, -spec.reach - 1 :]]
    ).T.copy()
    edits = np.ceil(_column_cumsum(~sides) / spec.end_words)
    edits[~sides | (edits > spec.max_edits(spec.reach))] = np.inf
    before, after = np.hsplit(edits, 2)
    is_candidate = np.zeros_like(is_seen)
    is_candidate[:, spec.reach :: -1] = _can_complete_passage(before, after, spec).T
    is_candidate[:, -spec.reach - 1 :] |= _can_complete_passage(after, before, spec).T
    return is_candidate


def _within_edit_budget(is_missing: np.ndarray, spec: PassageSpec) -> np.ndarray:
    """Check whether a passage could span each context's seed, counting missing words as edits."""
    sides = np.pad(_split_contexts_at_seed(is_missing, spec), ((1, 0), (0, 0)))
    edits = _column_cumsum(sides)
    edits[sides | (edits > spec.max_edits(spec.reach))] = np.inf
    return _can_complete_passage(*np.hsplit(edits, 2), spec).any(axis=0)


def _column_cumsum(marks: np.ndarray) -> np.ndarray:
    """Return each column's cumulative sum. Adding whole rows is much faster than `cumsum` here."""
    counts = marks.astype(np.float32)
    for prev_row, row in itertools.pairwise(counts):
        row += prev_row
    return counts


def _can_complete_passage(
    edits: np.ndarray, opposite_edits: np.ndarray, spec: PassageSpec
) -> np.ndarray:
    """Check whether the endpoint at each offset forms a passage with one across the seed."""
    max_edit_rate = 1 - spec.min_identity
    offsets = np.arange(spec.reach + 1)
    slack = max_edit_rate * (offsets[:, None] + spec.seed_words) - opposite_edits
    for i in offsets[:0:-1]:
        np.maximum(slack[i - 1], slack[i], out=slack[i - 1])
    min_opposite_words = np.maximum(spec.min_words - spec.seed_words - offsets, 0)
    return edits <= slack[min_opposite_words] + (
        max_edit_rate * offsets[:, None] + chaining.EPSILON
    )


def _word_bins(contexts: np.ndarray, spec: PassageSpec) -> np.ndarray:
    """Return each word's hash bin, using a separate range of bins for words before the seed."""
    bins = (contexts % _BINS).astype(np.uint16)
    bins[:, : spec.reach] += _BINS
    return bins


def _count_bins(bins: np.ndarray) -> np.ndarray:
    """Count the words in each bin for every row."""
    num_rows, width = bins.shape
    flat_bins = 2 * _BINS * np.arange(num_rows)[:, None] + bins
    counts = np.bincount(flat_bins.ravel(), minlength=2 * _BINS * num_rows)
    return counts.astype(np.min_scalar_type(width)).reshape(num_rows, -1)


def _has_exact_match(
    ours: np.ndarray, theirs: np.ndarray, spec: PassageSpec
) -> np.ndarray:
    """Check whether each pair of contexts shares an identical passage spanning the seed."""
    return sum(equal_words(ours, theirs, spec)) >= spec.min_words


def _offsets_within_groups(is_start: np.ndarray) -> np.ndarray:
    """Return each element's offset within its group, given a mask of group starts."""
    positions = np.arange(len(is_start))
    return positions - np.maximum.accumulate(positions * is_start)


def _split_contexts_at_seed(contexts: np.ndarray, spec: PassageSpec) -> np.ndarray:
    """Return all left sides, then all right sides, as columns ordered outward from the seed."""
    sides = (contexts[:, spec.reach - 1 :: -1], contexts[:, -spec.reach :])
    return np.ascontiguousarray(np.concatenate(sides).T)


def _give_passages(
    ours: np.ndarray, theirs: np.ndarray, spec: PassageSpec
) -> np.ndarray:
    """Check whether each pair of contexts shares a passage spanning the seed, allowing edits."""
    edits = _banded_edit_distances(
        _split_contexts_at_seed(ours, spec), _split_contexts_at_seed(theirs, spec), spec
    )
    return _can_complete_passage(*np.hsplit(edits, 2), spec).any(axis=0)


def _banded_edit_distances(
    left: np.ndarray, right: np.ndarray, spec: PassageSpec
) -> np.ndarray:
    """Return each column pair's minimum edit distance to a valid endpoint at every word offset.

    Uses the standard dynamic programming table, limited to a diagonal band and vectorized across
    pairs.
    """
    max_edits = spec.max_edits(spec.reach)
    diagonals = np.arange(-max_edits, max_edits + 1)
    dtype = np.min_scalar_type(spec.reach + 3 * max_edits + 3)
    costs = np.repeat(
        np.where(diagonals < 0, max_edits + 1, diagonals).astype(dtype)[:, None],
        len(left.T),
        1,
    )
    match_lengths = np.zeros_like(costs)
    distances = np.full((len(left) + 1, len(left.T)), max_edits + 1, dtype)
    match_lengths[max_edits], distances[0] = spec.end_words, 0
    pairs = np.arange(len(left.T))
    for i in range(len(left)):
        if (
            not i % _WORDS_PER_SWEEP
            and (is_active := costs.min(axis=0) <= max_edits).mean() < 0.75
        ):
            arrays = (pairs, left, right, costs, match_lengths)
            pairs, left, right, costs, match_lengths = (
                array.compress(is_active, axis=-1) for array in arrays
            )
            if not len(pairs):
                break
        equal = np.zeros(costs.shape, bool)
        band_start = max(max_edits - i, 0)
        right_window = right[max(i - max_edits, 0) : i + max_edits + 1]
        equal[band_start : band_start + len(right_window)] = right_window == left[i]
        prev_costs = costs
        costs = costs + ~equal
        match_lengths = (match_lengths + 1) * equal
        np.minimum(costs[:-1], prev_costs[1:] + 1, out=costs[:-1])
        for step in (1 << bit for bit in range(max_edits.bit_length())):
            np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
        distances[i + 1, pairs] = (
            costs + (match_lengths < spec.end_words) * dtype.type(max_edits + 1)
        ).min(axis=0)
    return np.where(distances > max_edits, np.inf, distances)
