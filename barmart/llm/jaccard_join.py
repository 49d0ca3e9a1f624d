"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

1. The n-gram hash space is range-partitioned into fragments, and each set is split into matching
   segments. A task receives all segments of one fragment, so no n-gram is shuffled twice.
2. Each fragment counts its partial overlaps. N-grams that occur in the same sets are merged into
   one `term`, whose `weight` is the n-gram count; unshared n-grams are dropped. A passage found in
   a million documents therefore produces a million rows rather than one row per pair.
3. Partial counts are summed across fragments. Candidate pairs come from each set's rarest terms,
   and their overlap is counted per frequency bucket and summed per pair.

N-grams and sets are compared by 64-bit hashes.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    lit,
    log,
    map_from_entries,
    map_values,
    map_zip_with,
    struct,
    when,
)

from barmart.llm import linking
from barmart.llm.batches import (
    to_binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    lengths_to_offsets,
    run_offsets,
    splitmix64,
    segment_sum,
)
from barmart.llm.shingles import ShingleSets, build_shingle_sets
from barmart.operators.memory import release_memory_after, small_transfers
from barmart.operators.skew import HOT_KEY_THRESHOLD, salted_join
from barmart.sources.scratch import materialize_and_count, materialize_as_parquet

_MIN_FRAGMENTS = 64

# An n-gram outside the top million accounts for less than a millionth of all occurrences.
_MAX_HOT_SHINGLES = 1_000_000
_SAMPLED_ROWS_PER_HOT_SHINGLE = 100

_SEGMENT_DTYPE = np.dtype([("node", "i8"), ("size", "i4"), ("length", "i4")])
_PACKED_SEGMENTS_SCHEMA = "fragment int, segments binary, shingles binary"
_TERMS_SCHEMA = "node long, size long, term long, frequency long, weight long"


class JoinSettings(NamedTuple):
    """Sets of `width`-word shingles match when their Jaccard similarity is at least `threshold`.

    The other settings only affect performance: `fragment_shingles` is the target fragment size,
    and n-grams found in more than `hot_rows` documents are salted across all fragments.
    """

    width: int = 5
    threshold: float = 0.75
    fragment_shingles: int = 2_000_000
    hot_rows: int = HOT_KEY_THRESHOLD


class SimilarSets(NamedTuple):
    """`members` has each row's `node`; `pairs` has `node`, `other`, `overlap` and `similarity`."""

    members: DataFrame
    pairs: DataFrame


class _FragmentPlan(NamedTuple):
    """The fragment count, and the sorted hot n-grams with their estimated counts."""

    count: int
    hot_shingles: np.ndarray
    hot_counts: np.ndarray


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Null texts and texts without words have empty sets and match nothing. Texts are never
    truncated. Duplicate rows are preserved and share a component. A null id can belong to a
    component, but is used as `component_id` only if the component has no other id.
    """
    members, postings, verify = _prepare_join(docs, settings)
    return linking.with_component_id(members, linking.linked_roots(postings, verify))


def jaccard_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> SimilarSets:
    """Return all similar pairs of distinct sets, and the mapping from rows to sets.

    Duplicates share a node, which is null for an empty set. A large group of near-duplicates
    produces very many pairs; `jaccard_components` finds the groups without enumerating the pairs.
    """
    members, postings, verify = _prepare_join(docs, settings)
    return SimilarSets(members, linking.find_similar_pairs(postings, verify))


def _prepare_join(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, DataFrame, linking.Verifier]:
    threshold = linking.exact_threshold(settings.threshold)
    members, plan = _plan_fragments(docs, settings)
    split_segments = partial(_split_into_segments, settings.width, plan)
    count_overlaps = partial(_count_partial_overlaps, plan)
    partial_overlaps = (
        docs.select("text")
        .mapInArrow(
            lambda batches: release_memory_after(split_segments(batches)),
            _PACKED_SEGMENTS_SCHEMA,
        )
        .repartitionById(plan.count, "fragment")
        .mapInArrow(
            lambda batches: release_memory_after(count_overlaps(batches)), _TERMS_SCHEMA
        )
    )
    # Fragments are already pre-aggregated, so the sum and the window can share one shuffle.
    term_weights = (
        partial_overlaps.repartition("node")
        .groupBy("node", "size", "term", "frequency")
        .agg(F.sum("weight").alias("weight"))
    )
    with small_transfers(docs.sparkSession):
        terms = materialize_as_parquet(
            linking.apply_prefix_filter(term_weights, threshold)
        )
    postings = terms.filter("reach IS NOT NULL").select("term", "node", "size", "reach")
    return (
        members,
        postings,
        partial(_verify_candidates, _bucket_terms_by_frequency(terms), threshold),
    )


def _plan_fragments(
    docs: DataFrame, settings: JoinSettings
) -> tuple[DataFrame, _FragmentPlan]:
    """Materialize each row's set size and node, and plan the fragments from shingle statistics."""
    stride = max(1, settings.hot_rows // _SAMPLED_ROWS_PER_HOT_SHINGLE)

    @arrow_udf("struct<n_shingles: long, node: long, sample: array<long>>")
    def summarize_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_offset = 0
        for texts in release_memory_after(rebatch_by_bytes(batches)):
            shingles, sizes, nodes = build_shingle_sets(texts, settings.width)
            is_sampled = (row_offset + np.arange(len(texts))) % stride == 0
            row_offset += len(texts)
            sampled_shingles = shingles[np.repeat(is_sampled, sizes)].view(np.int64)
            sample = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes * is_sampled), sampled_shingles
            )
            fields = [sizes, pa.array(nodes, mask=sizes == 0), sample]
            yield pa.StructArray.from_arrays(fields, ["n_shingles", "node", "sample"])

    summaries = docs.select("doc_id", summarize_sets("text").alias("set")).select(
        "doc_id", "set.*"
    )
    with small_transfers(docs.sparkSession):
        members, n_shingles = materialize_and_count(summaries, col("n_shingles"))
    hot_stats = (
        members.select(explode("sample").alias("shingle"))
        .groupBy("shingle")
        .agg((F.count("*") * stride).alias("count"))
        .filter(col("count") > settings.hot_rows)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    hot_shingles = hot_stats["shingle"].to_numpy().view(np.uint64)
    order = hot_shingles.argsort()
    n_fragments = max(_MIN_FRAGMENTS, n_shingles // settings.fragment_shingles + 1)
    plan = _FragmentPlan(
        n_fragments, hot_shingles[order], hot_stats["count"].to_numpy()[order]
    )
    return members.drop("sample"), plan


def _deduplicate_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[ShingleSets]:
    """Yield each distinct set once per task, so heavily duplicated texts cannot skew a fragment."""
    seen_nodes = np.empty(0, np.int64)
    for texts in rebatch_by_bytes(batch["text"] for batch in batches):
        shingles, sizes, nodes = build_shingle_sets(texts, width)
        is_new = np.zeros(len(nodes), bool)
        is_new[np.unique(nodes, return_index=True)[1]] = True
        is_new &= ~np.isin(nodes, seen_nodes)
        seen_nodes = np.append(seen_nodes, nodes[is_new])
        yield ShingleSets(
            shingles[np.repeat(is_new, sizes)], sizes[is_new], nodes[is_new]
        )


def _split_into_segments(
    width: int, plan: _FragmentPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split sets into segments and pack them into one row per text batch and fragment."""
    for shingles, sizes, nodes in _deduplicate_sets(batches, width):
        set_indices = np.repeat(np.arange(len(sizes)), sizes)
        is_hot = np.isin(shingles, plan.hot_shingles)
        partition_keys = np.where(
            is_hot, shingles ^ nodes.view(np.uint64)[set_indices], shingles
        )
        fragment_ids = (partition_keys >> 32) * plan.count >> 32
        order = fragment_ids.astype(np.min_scalar_type(plan.count)).argsort(
            kind="stable"
        )
        fragment_ids = fragment_ids[order].astype(np.int32)
        set_indices = set_indices[order]

        segment_offsets = run_offsets(fragment_ids, set_indices)
        segment_sets = set_indices[segment_offsets[:-1]]
        fragment_ids = fragment_ids[segment_offsets[:-1]]
        fields = nodes[segment_sets], sizes[segment_sets], np.diff(segment_offsets)
        fragment_offsets = run_offsets(fragment_ids)
        yield pa.record_batch(
            {
                "fragment": fragment_ids[fragment_offsets[:-1]],
                "segments": to_binary_array(
                    np.rec.fromarrays(fields, _SEGMENT_DTYPE), fragment_offsets
                ),
                "shingles": to_binary_array(
                    shingles[order], segment_offsets[fragment_offsets]
                ),
            }
        )


def _count_partial_overlaps(
    plan: _FragmentPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one fragment's terms by counting the n-grams that occur in exactly the same sets."""
    if not (batches := list(batches)):
        return
    segments, shingles = (
        np.concatenate([flatten_bytes(batch[name])[0] for batch in batches]).view(dtype)
        for name, dtype in (("segments", _SEGMENT_DTYPE), ("shingles", np.uint64))
    )
    shingles, postings = _build_inverted_lists(shingles, segments, plan.hot_shingles)
    offsets = run_offsets(shingles)
    shingles = shingles[offsets[:-1]]
    n_postings = np.diff(offsets)
    terms = segment_sum(splitmix64(postings["node"].astype(np.uint64)), offsets)
    frequencies = n_postings.copy()
    # No fragment has the full posting list of a hot n-gram, so it remains a separate term.
    is_hot = np.isin(shingles, plan.hot_shingles)
    terms[is_hot] = shingles[is_hot]
    frequencies[is_hot] = plan.hot_counts[
        np.searchsorted(plan.hot_shingles, shingles[is_hot])
    ]

    _, first_indices, counts = np.unique(terms, return_index=True, return_counts=True)
    weights = np.zeros(len(terms), np.int64)
    weights[first_indices] = counts
    term_indices = np.repeat(np.arange(len(terms)), n_postings)
    keep_mask = ((weights > 0) & (frequencies > 1))[term_indices]
    term_indices = term_indices[keep_mask]
    yield pa.record_batch(
        {
            "node": postings["node"][keep_mask],
            "size": postings["size"][keep_mask].astype(np.int64),
            "term": terms[term_indices].view(np.int64),
            "frequency": frequencies[term_indices],
            "weight": weights[term_indices],
        }
    )


def _build_inverted_lists(
    shingles: np.ndarray, segments: np.ndarray, hot_shingles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (n-gram, set) postings for n-grams that are hot or repeated."""
    order = shingles.argsort()
    shingles = shingles[order]
    occurrences = np.diff(run_offsets(shingles))
    is_shared = np.repeat(occurrences > 1, occurrences) | np.isin(
        shingles, hot_shingles
    )
    segment_indices = np.repeat(
        np.arange(len(segments), dtype=np.int32), segments["length"]
    )
    shingles = shingles[is_shared]
    postings = segments[segment_indices[order[is_shared]]]
    order = np.lexsort((postings["node"], shingles))
    unique_indices = order[run_offsets(shingles[order], postings["node"][order])[:-1]]
    return shingles[unique_indices], postings[unique_indices]


def _bucket_terms_by_frequency(terms: DataFrame) -> DataFrame:
    """Build a term-to-weight map per set and frequency bucket, with boundaries at powers of 16."""
    weights = map_from_entries(collect_list(struct("term", "weight"))).alias("weights")
    frequency_bucket = floor(log(16.0, "frequency")).alias("stretch")
    return materialize_as_parquet(terms.groupBy("node", frequency_bucket).agg(weights))


def _verify_candidates(
    term_buckets: DataFrame, threshold: Fraction, candidates: DataFrame
) -> DataFrame:
    """Sum each pair's overlap across frequency buckets and keep pairs that meet the threshold."""
    other_buckets = term_buckets.selectExpr(
        "node AS other", "stretch", "weights AS other_weights"
    )
    shared_weights = map_zip_with(
        "weights", "other_weights", lambda _, a, b: when(a == b, a).otherwise(0)
    )
    partial_overlap = aggregate(
        map_values(shared_weights), lit(0).cast("long"), lambda acc, x: acc + x
    )
    union_size = expr("size + other_size - overlap")
    return (
        salted_join(candidates, term_buckets, ["node"], "inner")
        .join(other_buckets, ["other", "stretch"])
        .groupBy("node", "size", "other", "other_size")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(linking.meets_threshold(col("overlap"), union_size, threshold))
        .select(
            "node",
            "other",
            "overlap",
            (col("overlap") / union_size).alias("similarity"),
        )
    )
