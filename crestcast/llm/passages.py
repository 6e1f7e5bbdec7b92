"""Detect exact and near-duplicate passages across documents using collinear chaining.

1. Match every n-gram of `min_words` words to its first occurrence, which finds all exact repeats.
2. Use every short n-gram as a seed. Where the contexts of a seed diverge, compare each occurrence
   with the earlier ones in order, stopping at the first that yields a passage. A passage shared by
   a million documents therefore produces a million pairs rather than a quadratic number.
3. Chain the matches of each document pair in order, with a gap penalty.
4. Fetch the words spanned by each chain from both documents and align them.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crestcast.llm import chaining
from crestcast.llm.batches import (
    Batches,
    iter_rows,
    rows_to_batches,
    rebatch_by_text_size,
    text_slices,
    rebatch_by_key,
)
from crestcast.llm.bloom import build_bloom_filter, probe_bloom_filter
from crestcast.llm.chaining import PassageSpec
from crestcast.llm.corpus import stored, text_column_updates, select_texts
from crestcast.llm.partners import Contexts, changes, equal_words, find_first_partners
from crestcast.llm.words import Words, mix64, split_on_whitespace
from crestcast.operators.joins import SAMPLE_FRACTION, salted_join
from crestcast.session import overridden, get_shuffle_partitions
from crestcast.settings import SEED

_BASE = 0x9E3779B97F4A7C15
_PAIR = {"doc_id": pa.int64(), "source_doc_id": pa.int64()}
_STRETCHES = dict.fromkeys(["start", "end", "source_start", "source_end"], pa.int32())
_CHAINS = pa.schema(_PAIR | _STRETCHES | {"matches": pa.binary()})
_PASSAGES = pa.schema(_PAIR | _STRETCHES | {"edits": pa.int32()})
_MATCHES = pa.schema(_PAIR | dict.fromkeys([*chaining.Match._fields, "at"], pa.int32()))
_PLACES = "doc_id bigint, seed bigint, starts array<int>"
_OCCURRENCE = np.dtype(
    [
        ("seed", "<i8"),
        ("start", "<i4"),
        ("blocks", "<i4"),
        ("parts", "<i4"),
        ("opens", "?"),
    ]
)

# Occurrences of a seed within a segment of this many words are shuffled as a single row.
_DEALT_WORDS = 128
# Rows of a hot seed are hashed into blocks of this size, and every pair of blocks is compared.
BLOCK_ROWS = 4096
# A block with more occurrences than this is replicated across tasks, each querying a subset.
_ASKING_AT_ONCE = 8192
_CONTEXTS_AT_ONCE = 2048
# The large seed shuffles run in this many sequential waves, with only one on disk at a time.
_WAVES = 4
# Other steps cap each wave at a fraction of the corpus size or at this size, whichever is larger.
_MIN_WAVE_BYTES = 256 << 20
# Exact matching gets the full disk budget. Later waves share it with the stored word hashes.
_EXACT_SHARE = 1
_SEEDED_SHARE = 0.6
# Total shuffle bytes per candidate n-gram and per row of seed positions.
_RUN_BYTES = 54
_PLACE_BYTES = 48
# Bytes of text whose seeds a task compares at once, and the number of seeds it buckets per batch.
_BUCKET_BYTES = 4 << 20
_SEEDS_AT_ONCE = 1 << 19


def find_repeated_passages(
    docs: DataFrame, spec: PassageSpec = PassageSpec(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return one row per passage of `doc_id` that also occurs under a lower id, `source_doc_id`.

    The passage spans words [`start`, `end`) and is `edits` word edits away from the source span
    [`source_start`, `source_end`); `identity` is 1 minus the edits per word. Passages from
    different sources may overlap. Text is split on ASCII whitespace, and A-Z is lowercased.

    Null texts, short texts and rows with a null id are ignored. Repeats within a single id are not
    reported, and duplicate rows yield their passages once. If different texts share an id, every
    reported passage does occur in one of them, but some passages may be missed.
    """
    texts = select_texts(docs).dropna(subset="doc_id")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    exact = _find_exact_repeats(texts, spec, text_bytes)
    matches = exact.unionByName(_find_seed_matches(texts, spec, block_rows, text_bytes))
    chains = _build_chains(_merge_adjacent_matches(matches), spec)
    numbered = _materialize(
        chains.withColumn("chain_no", F.monotonically_increasing_id()), "chains"
    )

    def align(batches: Batches) -> Batches:
        passages = (
            passage for row in iter_rows(batches) for passage in _align_chain(row, spec)
        )
        return rows_to_batches(passages, _PASSAGES)

    aligned = _with_word_hashes(numbered, texts).mapInArrow(
        align, from_arrow_schema(_PASSAGES)
    )
    identity = 1 - F.col("edits") / (F.col("end") - F.col("start"))
    return aligned.distinct().withColumn("identity", identity)


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove passages and their trailing whitespace from `text`, keeping all rows and columns."""

    @F.arrow_udf("string")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        cleaned = [None] * len(texts)
        for row in np.flatnonzero(texts.is_valid()):
            data = np.frombuffer(texts[row].as_buffer(), np.uint8)
            starts = np.append(
                split_on_whitespace(texts[row : row + 1]).starts, len(data)
            )
            keep_mask = np.ones(len(data), bool)
            for span in spans[row].as_py():
                keep_mask[
                    slice(*starts.take([span["start"], span["end"]], mode="clip"))
                ] = False
            cleaned[row] = data[keep_mask].tobytes()
        return pa.array(cleaned, pa.string())

    spans = passages.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "end")).alias("cuts")
    )
    wrapped = docs.select("doc_id", F.struct("*").alias("row"))
    joined = salted_join(wrapped, spans, ["doc_id"], "left")
    affected_text = F.when(F.col("cuts").isNotNull(), F.col("row.text"))
    updates = text_column_updates(
        docs, remove_spans(affected_text, "cuts"), within="row."
    )
    return joined.select(
        *(updates.get(c, F.col("row")[c]).alias(c) for c in docs.columns)
    )


def _materialize(rows: DataFrame, label: str) -> DataFrame:
    """Store the rows as a table and have Spark delete the upstream shuffle files after the write."""
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with overridden(rows.sparkSession, cleanup_key, "true"):
        return stored(rows, label)


def _materialize_in_waves(
    build_wave: Callable[[int], DataFrame], label: str, count: int = _WAVES
) -> DataFrame:
    """Materialize `count` waves sequentially and return their union."""
    waves = (_materialize(build_wave(wave), label) for wave in range(count))
    return functools.reduce(DataFrame.unionByName, waves)


def _estimate_wave_count(shuffle_bytes: int, budget_bytes: float) -> int:
    return max(1, math.ceil(shuffle_bytes / max(budget_bytes, _MIN_WAVE_BYTES)))


def _ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling hash of every n-gram of `size` words."""
    powers, inverses = (
        np.full(len(hashes), base, np.uint64).cumprod()
        for base in (_BASE, pow(_BASE, -1, 1 << 64))
    )
    prefix_sums = np.pad((hashes * powers).cumsum(), (1, 0))
    window_sums = prefix_sums[size:] - prefix_sums[:-size]
    return mix64(window_sums * inverses[: len(window_sums)]).view(np.int64)


def _compute_minimizers(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return each n-gram's minimizer, based on the smallest hash of its half-length n-grams.

    Identical n-grams share a minimizer, as do most adjacent ones.
    """
    covered = half_size = (size + 1) // 2
    minima = _ngram_hashes(hashes, half_size)
    while covered < size:
        step = min(covered - half_size + 1, size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return mix64(minima).view(np.int64)


def _ngram_starts(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and document index of every n-gram of `size` words."""
    doc_idx = words.owners()
    pos = np.flatnonzero(words.bounds[doc_idx + 1] - np.arange(len(doc_idx)) >= size)
    return pos, doc_idx[pos]


def _build_shared_minimizer_filter(
    texts: DataFrame, size: int
) -> tuple[Broadcast, int]:
    """Return a Bloom filter of the minimizers shared across documents, and their n-gram count."""

    def extract_minimizers(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            words = split_on_whitespace(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            pos, doc_idx = _ngram_starts(words, size)
            minimizers = _compute_minimizers(words.hashes(), size)[pos]
            is_first = changes(minimizers) | changes(doc_idx)
            run_lengths = np.diff(np.flatnonzero(is_first), append=len(is_first))
            columns = [ids[doc_idx[is_first]], minimizers[is_first], run_lengths]
            yield pa.record_batch(columns, ["doc_id", "anchor", "runs"])

    minimizer_df = texts.mapInArrow(
        extract_minimizers, "doc_id bigint, anchor bigint, runs bigint"
    )
    stats = minimizer_df.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("shared"), F.sum("runs").alias("runs")
    )
    shared = _materialize(stats.where("shared").drop("shared"), "shared-anchors")
    num_minimizers, num_ngrams = shared.agg(F.count("*"), F.sum("runs")).first()
    return build_bloom_filter(shared, "anchor", num_minimizers), num_ngrams or 0


def _select_ngrams_by_minimizer(
    texts: DataFrame, size: int, bloom: Broadcast, wave: int, num_waves: int
) -> DataFrame:
    """Return the hash (`seed`) of each n-gram in this wave whose minimizer passes the filter."""

    def extract_ngrams(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            words = split_on_whitespace(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            hashes, (pos, doc_idx) = words.hashes(), _ngram_starts(words, size)
            minimizers = _compute_minimizers(hashes, size)[pos]
            hits = probe_bloom_filter(bloom.value, minimizers)
            hits = hits[minimizers[hits] % num_waves == wave]
            pos, doc_idx = pos[hits], doc_idx[hits]
            starts = (pos - words.bounds[doc_idx]).astype(np.int32)
            seeds = _ngram_hashes(hashes, size)[pos]
            yield pa.record_batch(
                {"doc_id": ids[doc_idx], "start": starts, "seed": seeds}
            )

    return texts.mapInArrow(extract_ngrams, "doc_id bigint, start int, seed bigint")


def _find_exact_repeats(
    texts: DataFrame, spec: PassageSpec, text_bytes: int
) -> DataFrame:
    """Find exact repeats, returned as fragments that may overlap.

    Identical n-grams share a minimizer, so they always fall in the same wave.
    """
    bloom, num_ngrams = _build_shared_minimizer_filter(texts, spec.min_words)
    num_waves = _estimate_wave_count(num_ngrams * _RUN_BYTES, _EXACT_SHARE * text_bytes)

    def match_wave(wave: int) -> DataFrame:
        matches = _merge_adjacent_matches(
            _find_exact_matches(texts, spec, bloom, wave, num_waves)
        )
        return matches.select(*_PAIR, *chaining.Match._fields)

    return _materialize_in_waves(match_wave, "exact-matches", num_waves)


def _find_exact_matches(
    texts: DataFrame, spec: PassageSpec, bloom: Broadcast, wave: int, num_waves: int
) -> DataFrame:
    """Join a wave's n-grams of `min_words` words to their first occurrence in an earlier document."""
    ngrams = _select_ngrams_by_minimizer(texts, spec.min_words, bloom, wave, num_waves)
    # Pack the ordering into a single decimal so this stays a hash aggregation with no sort.
    order_key = F.col("doc_id").cast("decimal(20, 0)") * (1 << 31) + F.col("start")
    first_seen = ngrams.groupBy("seed").agg(
        F.min("doc_id").alias("source_doc_id"),
        F.min_by("start", order_key).alias("source_start"),
    )
    # The sample is only used to detect hot keys for the salted join.
    sample = _select_ngrams_by_minimizer(
        texts.sample(SAMPLE_FRACTION, SEED), spec.min_words, bloom, wave, num_waves
    )
    joined = salted_join(
        ngrams, first_seen.hint("merge"), ["seed"], "inner", sample
    ).drop("seed")
    return joined.where("doc_id > source_doc_id").withColumn(
        "length", F.lit(spec.min_words)
    )


def _find_seed_matches(
    texts: DataFrame, spec: PassageSpec, block_rows: int, text_bytes: int
) -> DataFrame:
    """Extend each seed to an exact match with the first earlier occurrence that yields a passage.

    Seeds whose flanking words never vary are skipped: they lie inside longer matches, which are
    found through the seeds at their ends.
    """

    def match_partition(batches: Batches) -> Batches:
        step = _CONTEXTS_AT_ONCE
        chunks = (
            batch[i : i + step] for batch in batches for i in range(0, len(batch), step)
        )
        return (
            result
            for tiles in rebatch_by_key(chunks, "tile")
            for result in _match_tiles(tiles, spec)
        )

    def match_wave(wave: int) -> DataFrame:
        segment = F.floor(F.col("starts")[0] / _DEALT_WORDS)
        blocked = _with_contexts(seeded_texts, wave, num_waves, spec).withColumns(
            {
                "own": F.pmod(F.xxhash64("doc_id", segment), "blocks"),
                "other": F.explode(
                    F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
                ),
            }
        )
        replicated = blocked.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        tile = F.xxhash64(
            "seed", F.least("own", "other"), F.greatest("own", "other"), "part"
        )
        is_query = F.pmod(F.xxhash64("seed", "doc_id", segment), "parts") == F.col(
            "part"
        )
        wave_df = replicated.where(
            F.expr("blocks * parts = 1") | (F.pmod(tile, F.lit(num_waves)) == wave)
        )
        tiled = wave_df.select(
            tile.alias("tile"), "doc_id", "starts", "words", is_query.alias("asks")
        )
        partitioned = tiled.repartition(
            get_shuffle_partitions(texts.sparkSession), "tile"
        )
        sorted_df = partitioned.sortWithinPartitions(
            "tile", "doc_id", F.col("starts")[0]
        )
        return sorted_df.mapInArrow(match_partition, from_arrow_schema(_MATCHES))

    seeded_texts = _build_seeded_texts(texts, spec, block_rows, text_bytes)
    context_bytes = seeded_texts.agg(F.sum("context_bytes")).first()[0] or 1
    num_waves = _estimate_wave_count(context_bytes, _SEEDED_SHARE * text_bytes)
    matches = _materialize_in_waves(match_wave, "seed-matches", num_waves)
    # Each tile reports its own earliest match, so keep the earliest across all tiles.
    shift = (F.col("source_start") - F.col("start")).alias("shift")
    earliest = F.min(F.struct("source_doc_id", shift, *chaining.Match._fields)).alias(
        "first"
    )
    return (
        matches.groupBy("doc_id", "at")
        .agg(earliest)
        .select("doc_id", "first.*")
        .drop("shift")
    )


def _find_branching_seeds(
    texts: DataFrame, size: int, wave: int, buckets: int
) -> DataFrame:
    """Return the hash (`seed`) of each n-gram in this wave whose flanking words vary.

    There are as many seeds as words, so each hash range is packed into one row for the shuffle.
    """

    def extract_seeds(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            words = split_on_whitespace(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            hashes, (pos, doc_idx) = words.hashes(), _ngram_starts(words, size)
            seeds = _ngram_hashes(hashes, size)
            selected = np.flatnonzero(seeds[pos] % _WAVES == wave)
            pos, doc_idx = pos[selected], doc_idx[selected]
            flanks = 3 * hashes[pos - 1] + hashes.take(pos + size, mode="clip")
            at_boundary = (pos == words.bounds[doc_idx]) | (
                pos + size == words.bounds[doc_idx + 1]
            )
            flanks[at_boundary] = mix64(ids[doc_idx[at_boundary]])
            yield pa.record_batch(
                {"seed": seeds[pos], "flanks": flanks.astype(np.int32)}
            )

    def bucket_seeds(batches: Batches) -> Batches:
        for batch in _coalesce_batches(extract_seeds(batches), _SEEDS_AT_ONCE):
            seeds, flanks = _keep_two_flanks_per_seed(
                *(column.to_numpy() for column in batch.columns)
            )
            bucket_ids = (seeds >> 32) * buckets >> 32
            is_first = changes(bucket_ids)
            columns = [
                bucket_ids[is_first],
                _to_binary_array(seeds, is_first),
                _to_binary_array(flanks, is_first),
            ]
            yield pa.record_batch(columns, ["bucket", "seeds", "flanks"])

    def select_branching(bucket: pa.Table) -> pa.Table:
        unpacked = _concat_binary_values(
            bucket["seeds"], np.int64
        ), _concat_binary_values(bucket["flanks"], np.int32)
        seeds, _ = _keep_two_flanks_per_seed(*unpacked)
        return pa.table({"seed": seeds[~changes(seeds)]})

    bucketed = texts.mapInArrow(
        bucket_seeds, "bucket bigint, seeds binary, flanks binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(select_branching, "seed bigint")


def _keep_two_flanks_per_seed(
    seeds: np.ndarray, flanks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by seed and deduplicate, keeping at most two distinct flank hashes per seed."""
    order = seeds.argsort()
    order = order[changes(seeds[order]) | changes(flanks[order])]
    is_first = changes(seeds[order])
    order = order[is_first | np.roll(is_first, 1)]
    return seeds[order], flanks[order]


def _coalesce_batches(batches: Batches, rows: int) -> Batches:
    """Concatenate batches so that all but the last have at least `rows` rows."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= rows:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.concat_batches(buffer)


def _find_seed_positions(texts: DataFrame, size: int, bloom: Broadcast) -> DataFrame:
    """Return the `starts` of each `seed` that passes the filter, one row per seed and segment."""

    def extract_positions(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            words = split_on_whitespace(chunk["text"])
            ids = chunk["doc_id"].to_numpy()
            pos, doc_idx = _ngram_starts(words, size)
            seeds = _ngram_hashes(words.hashes(), size)[pos]
            hits = probe_bloom_filter(bloom.value, seeds)
            hits = hits[seeds[hits].argsort(kind="stable")]
            seeds, doc_idx = seeds[hits], doc_idx[hits]
            starts = (pos[hits] - words.bounds[doc_idx]).astype(np.int32)
            is_first = (
                changes(seeds) | changes(doc_idx) | changes(starts // _DEALT_WORDS)
            )
            columns = [
                ids[doc_idx[is_first]],
                seeds[is_first],
                _to_list_array(starts, is_first),
            ]
            yield pa.record_batch(columns, ["doc_id", "seed", "starts"])

    return texts.mapInArrow(extract_positions, _PLACES)


def _to_list_array(values: np.ndarray, is_first: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.flatnonzero(np.append(is_first, True)), values)


def _to_binary_array(values: np.ndarray, is_first: np.ndarray) -> pa.Array:
    return _split_to_binary(values, np.flatnonzero(is_first)[1:])


def _split_to_binary(values: np.ndarray, splits: np.ndarray) -> pa.Array:
    return pa.array([part.tobytes() for part in np.split(values, splits)], pa.binary())


def _concat_binary_values(
    parts: pa.Array | pa.ChunkedArray, kind: type | np.dtype
) -> np.ndarray:
    """Concatenate a binary column into a flat array of dtype `kind`."""
    return np.frombuffer(b"".join(parts.to_numpy(zero_copy_only=False)), kind)


def _build_seeded_texts(
    texts: DataFrame, spec: PassageSpec, block_rows: int, text_bytes: int
) -> DataFrame:
    """Materialize the hashed texts with the branching seeds they share with other documents."""
    size = spec.seed_words
    buckets = math.ceil(text_bytes / (_WAVES * _BUCKET_BYTES))
    branching = _materialize_in_waves(
        lambda wave: _find_branching_seeds(texts, size, wave, buckets), "forking-seeds"
    )
    positions = stored(
        _find_seed_positions(
            texts, size, build_bloom_filter(branching, "seed", branching.count())
        ),
        "seed-places",
    )
    counts = positions.groupBy("seed").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"),
        F.sum(F.array_size("starts")).alias("occurrences"),
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
    )
    parts = F.ceil(F.col("occurrences") / F.col("blocks") / _ASKING_AT_ONCE).cast("int")
    shared = counts.where("shared").select("seed", "blocks", parts.alias("parts"))
    seeds = _materialize(
        shared.join(branching.hint("merge"), "seed", "left_semi"), "shared-seeds"
    )
    num_waves = _estimate_wave_count(
        text_bytes + positions.count() * _PLACE_BYTES, _SEEDED_SHARE * text_bytes
    )

    def join_wave(wave: int) -> DataFrame:
        in_wave = F.pmod(F.xxhash64("doc_id"), F.lit(num_waves)) == wave
        wave_df = salted_join(
            positions.where(in_wave), seeds.hint("merge"), ["seed"], "inner"
        )
        position_set = F.collect_set(
            F.struct("seed", "starts", "blocks", "parts")
        ).alias("places")
        by_doc = wave_df.groupBy("doc_id").agg(position_set).hint("merge")
        return _hash_texts(
            salted_join(texts.where(in_wave), by_doc, ["doc_id"], "inner"), spec
        )

    return _materialize_in_waves(join_wave, "seeded-texts", num_waves)


def _hash_texts(texts_with_positions: DataFrame, spec: PassageSpec) -> DataFrame:
    """Pack each text's `words` (as 32-bit hashes) and seed `occurrences` for every wave to read.

    `opens` marks the first occurrence in each row of seed positions. `context_bytes` is the total
    size of the contexts of the text's occurrences.
    """

    def pack(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches):
            words = split_on_whitespace(chunk["text"])
            seeds, start_lists, *split_counts = chunk["places"].flatten().flatten()
            starts, rows = start_lists.flatten().to_numpy(), _list_parent_indices(
                start_lists
            )
            doc_idx = _list_parent_indices(chunk["places"])[rows]
            in_bounds = starts + spec.seed_words <= np.diff(words.bounds)[doc_idx]
            starts, rows, doc_idx = (
                starts[in_bounds],
                rows[in_bounds],
                doc_idx[in_bounds],
            )
            seeds, blocks, parts = (
                column.to_numpy()[rows] for column in (seeds, *split_counts)
            )
            occurrences = np.rec.fromarrays(
                [seeds, starts, blocks, parts, changes(rows)], _OCCURRENCE
            )
            added_words = np.where(
                occurrences["opens"], spec.context_words, np.diff(starts, prepend=0)
            )
            sizes = 4 * blocks * parts * added_words
            splits = doc_idx.searchsorted(np.arange(1, len(chunk)))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "words": _split_to_binary(
                        words.hashes().astype(np.uint32), words.bounds[1:-1]
                    ),
                    "occurrences": _split_to_binary(
                        np.frombuffer(occurrences, np.uint8),
                        splits * occurrences.itemsize,
                    ),
                    "context_bytes": np.bincount(doc_idx, sizes, len(chunk)).astype(
                        np.int64
                    ),
                }
            )

    schema = "doc_id bigint, words binary, occurrences binary, context_bytes bigint"
    return texts_with_positions.mapInArrow(pack, schema)


def _with_contexts(
    seeded_texts: DataFrame, wave: int, num_waves: int, spec: PassageSpec
) -> DataFrame:
    """Return a wave's seed positions with their `words`, plus `reach` words on each side.

    A seed with multiple tiles appears in every wave, because its tiles are spread across waves.
    """

    def extract_contexts(batches: Batches) -> Batches:
        for chunk in (
            batch[part] for batch in batches for part in text_slices(batch["words"])
        ):
            ids = chunk["doc_id"].to_numpy()
            occurrences = _concat_binary_values(chunk["occurrences"], _OCCURRENCE)
            is_multi_tile = (occurrences["blocks"] > 1) | (occurrences["parts"] > 1)
            selected = np.flatnonzero(
                is_multi_tile | (occurrences["seed"] % num_waves == wave)
            )
            counts = (
                pc.binary_length(chunk["occurrences"]).to_numpy()
                // occurrences.itemsize
            )
            occurrences = occurrences[selected]
            doc_idx = counts.cumsum().searchsorted(selected, "right")
            # Pad both ends of each text with a sentinel word unique to the document.
            padding = np.repeat(
                mix64(ids).astype(np.uint32)[:, None], spec.reach, axis=1
            )
            texts = chunk["words"].to_numpy(zero_copy_only=False)
            padded = b"".join(
                buf for row in zip(padding, texts, padding, strict=True) for buf in row
            )
            sizes = pc.binary_length(chunk["words"]).to_numpy() // 4 + 2 * spec.reach
            offsets = (sizes.cumsum() - sizes)[doc_idx] + occurrences["start"]
            is_first = occurrences["opens"]
            spans = (
                4
                * np.c_[
                    offsets[is_first],
                    offsets[np.roll(is_first, -1)] + spec.context_words,
                ]
            )
            positions = pa.record_batch(
                {
                    "doc_id": ids[doc_idx[is_first]],
                    "seed": occurrences["seed"][is_first],
                    "starts": _to_list_array(occurrences["start"].copy(), is_first),
                    "blocks": occurrences["blocks"][is_first].astype(np.int64),
                    "parts": occurrences["parts"][is_first],
                }
            )
            for i in range(0, len(positions), _CONTEXTS_AT_ONCE):
                row_slice = slice(i, i + _CONTEXTS_AT_ONCE)
                contexts = [
                    padded[start:end] for start, end in spans[row_slice].tolist()
                ]
                yield positions[row_slice].append_column(
                    "words", pa.array(contexts, pa.binary())
                )

    return seeded_texts.mapInArrow(
        extract_contexts, f"{_PLACES}, blocks bigint, parts int, words binary"
    )


def _list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each flattened value."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _match_tiles(tiles: pa.RecordBatch, spec: PassageSpec) -> Batches:
    """Yield the exact match between each occurrence and its first partner, given complete tiles."""
    starts = tiles["starts"].flatten().to_numpy()
    rows = _list_parent_indices(tiles["starts"])
    groups, ids = (tiles[name].to_numpy()[rows] for name in ("tile", "doc_id"))
    words = _concat_binary_values(tiles["words"], np.uint32)
    sizes = pc.binary_length(tiles["words"]).to_numpy() // words.itemsize
    offsets = sizes.cumsum() - sizes - starts[changes(rows)]
    contexts = Contexts(words, starts + offsets[rows], spec.context_words)
    is_query = tiles["asks"].to_numpy(zero_copy_only=False)[rows]
    partners = find_first_partners(groups, ids, contexts, spec, is_query)
    matched = np.flatnonzero(partners >= 0)
    for i in range(0, len(matched), _CONTEXTS_AT_ONCE):
        queries = matched[i : i + _CONTEXTS_AT_ONCE]
        sources = partners[queries]
        left, right = np.array(
            equal_words(contexts[queries], contexts[sources], spec), np.int32
        )
        match_cols = [starts[queries] - left, starts[sources] - left, left + right]
        yield pa.record_batch(
            [ids[queries], ids[sources], *match_cols, starts[queries]], schema=_MATCHES
        )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches on the same diagonal for each document pair."""
    shift = (F.col("source_start") - F.col("start")).alias("shift")
    spans = matches.select(
        *_PAIR, shift, "start", (F.col("start") + F.col("length")).alias("end")
    )
    diagonal = Window.partitionBy(*_PAIR, "shift").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        diagonal.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_pair = spans.repartition(get_shuffle_partitions(matches.sparkSession), *_PAIR)
    flagged = by_pair.withColumn("after_gap", F.col("start") > prev_max_end)
    numbered = flagged.withColumn("run_no", F.count_if("after_gap").over(diagonal))
    return numbered.groupBy(*_PAIR, "shift", "run_no").agg(
        F.min("start").alias("start"),
        (F.min("start") + F.col("shift")).alias("source_start"),
        (F.max("end") - F.min("start")).alias("length"),
    )


def _build_chains(merged_matches: DataFrame, spec: PassageSpec) -> DataFrame:
    """Build candidate chains, each with the word windows needed to align it.

    Periodic text produces overlapping matches that cannot be chained. Chains that overlap
    higher-scoring ones are split up, and their matches are kept individually where needed to cover
    a word.
    """

    def chain_pair(pair: dict) -> Iterator[tuple]:
        matches = sorted(chaining.Match(**run) for run in pair["runs"])
        covered, selected = np.zeros(pair["end"], bool), []
        for chain in chaining.chains(matches):
            span_covered = covered[chain[0].start : chain[-1].start + chain[-1].length]
            # Below this threshold, the uncovered words fall within the better chain's extension.
            if (~span_covered).sum() >= min(len(span_covered), spec.reach):
                for match in chain:
                    covered[match.start : match.start + match.length] = True
                selected.append(chain)
        # Only a match of at least `min_words` is guaranteed to lie entirely within a passage.
        for min_length in (spec.min_words, 1):
            chained = [
                match
                for chain in selected
                for match in chain
                if match.length >= min_length
            ]
            extra = chaining.cover_remaining_words(
                chained, [m for m in matches if m.length >= min_length]
            )
            selected += [[match] for match in extra]
        for chain in selected:
            yield pair["doc_id"], pair["source_doc_id"], *_get_chain_windows(
                chain, spec.reach
            )

    def chain_partition(batches: Batches) -> Batches:
        return rows_to_batches(
            (row for pair in iter_rows(batches) for row in chain_pair(pair)), _CHAINS
        )

    # The list is bounded: a pair has at most two matches per word of its later document.
    pairs = merged_matches.groupBy(*_PAIR).agg(
        F.collect_list(F.struct(*chaining.Match._fields)).alias("runs"),
        F.max(F.col("start") + F.col("length")).alias("end"),
    )
    return pairs.mapInArrow(chain_partition, from_arrow_schema(_CHAINS))


def _get_chain_windows(chain: list[chaining.Match], margin: int) -> tuple:
    """Return a chain's window in both documents, and its matches relative to the window starts."""
    matches = np.array(chain, np.int32)
    starts = np.maximum(matches[0, :2] - margin, 0)
    ends = matches[-1, :2] + matches[-1, 2] + margin
    matches[:, :2] -= starts
    return starts[0], ends[0], starts[1], ends[1], matches.tobytes()


def _with_word_hashes(chains: DataFrame, texts: DataFrame) -> DataFrame:
    """Add both windows of each materialized chain as 32-bit hashes, in `words` and `source_words`.

    A Bloom filter prunes nearly all unreferenced documents before the join.
    """
    stack_args = (
        "true, doc_id, start, end, false, source_doc_id, source_start, source_end"
    )
    windows = chains.selectExpr(
        "chain_no", f"stack(2, {stack_args}) AS (later, doc_id, start, end)"
    )
    bloom = build_bloom_filter(
        windows.select(F.xxhash64("doc_id").alias("key")), "key", windows.count()
    )

    def hash_words(batches: Batches) -> Batches:
        filtered = (
            batch.take(probe_bloom_filter(bloom.value, batch["key"].to_numpy()))
            for batch in batches
        )
        for chunk in rebatch_by_text_size(filtered):
            words = split_on_whitespace(chunk["text"])
            doc_hashes = np.split(words.hashes().astype(np.uint32), words.bounds[1:-1])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "words": [*map(bytes, doc_hashes)]}
            )

    keyed = texts.withColumn("key", F.xxhash64("doc_id"))
    words = keyed.mapInArrow(hash_words, "doc_id bigint, words binary")
    word_slice = F.substring(
        "words", 4 * F.col("start") + 1, 4 * (F.col("end") - F.col("start"))
    )
    sliced = salted_join(windows, words, ["doc_id"], "inner").withColumn(
        "words", word_slice
    )
    by_chain = (
        sliced.repartition(get_shuffle_partitions(chains.sparkSession), "chain_no")
        .groupBy("chain_no")
        .agg(
            F.max(F.when(F.col("later"), F.col("words"))).alias("words"),
            F.max(F.when(~F.col("later"), F.col("words"))).alias("source_words"),
        )
    )
    return by_chain.join(chains, "chain_no")


def _align_chain(row: dict, spec: PassageSpec) -> Iterator[tuple]:
    """Align a chain and yield the passages that meet the minimum length, in document offsets."""
    words, source = (
        np.frombuffer(row[c], np.uint32).tolist() for c in ("words", "source_words")
    )
    chain = np.frombuffer(row["matches"], np.int32).reshape(-1, 3).tolist()
    offsets = (row["start"], row["start"], row["source_start"], row["source_start"], 0)
    for passage in chaining.align(words, source, chain, spec):
        yield row["doc_id"], row["source_doc_id"], *map(
            sum, zip(passage, offsets, strict=True)
        )
