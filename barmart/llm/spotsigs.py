"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word (the anchor) plus the chain of content words that follows it. Stop
words are frequent in prose but rare in menus and banners, so a page's signatures capture its main
content and little of its boilerplate. Signature sets are compared by Jaccard similarity.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    coalesce,
    count,
    exists,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract_all,
    sha2,
    sort_array,
    to_json,
    transform,
    try_divide,
    when,
    xxhash64,
)

from barmart.llm import linking
from barmart.llm.columns import bind, null_to_empty
from barmart.operators.skew import salted_join
from barmart.sources.scratch import materialize_as_parquet

# The most common function words of English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be by for from in is it of on that the this to was with
    auf das den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les pas pour que qui sur un une
    al con del el las los no para por se su una y
    """.split())


class SpotSettings(NamedTuple):
    """A chain takes every `spacing`-th non-anchor word after an anchor, up to `chain_length`."""

    anchors: Sequence[str] = ANCHORS
    chain_length: int = 2
    spacing: int = 1


def spot_signatures(
    text: Column | str, settings: SpotSettings = SpotSettings()
) -> Column:
    """Return the full text's sorted, distinct 64-bit signatures, ignoring case and punctuation.

    Chains truncated by the end of the text are kept. If the text has no anchors, every word starts
    a chain. If it has no letters or digits, its hash is the only signature. Null or empty text has
    no signatures.
    """
    text = null_to_empty(text)
    offsets = [settings.spacing * i - 1 for i in range(1, settings.chain_length + 1)]

    def hash_chain(anchor: Column, content: Column, start: Column) -> Column:
        return xxhash64(anchor, *(get(content, start + offset) for offset in offsets))

    def hash_anchor_chains(words: Column, positions: Column, content: Column) -> Column:
        # Anchor i is preceded by i anchors, and therefore by pos - i content words.
        return transform(
            positions, lambda pos, i: hash_chain(words[pos], content, pos - i)
        )

    def extract_signatures(words: Column) -> Column:
        markers = transform(
            words, lambda word, pos: when(word.isin(*settings.anchors), pos)
        )
        return bind(markers, lambda col: build_signatures(words, col))

    def build_signatures(words: Column, markers: Column) -> Column:
        content = F.filter(words, lambda _, pos: markers[pos].isNull())
        anchored = bind(
            content, lambda col: hash_anchor_chains(words, array_compact(markers), col)
        )
        fallback = transform(words, lambda word, pos: hash_chain(word, words, pos + 1))
        return (
            when(exists(markers, lambda marker: marker.isNotNull()), anchored)
            .when((F.size(words) == 0) & (text != ""), array(xxhash64(text)))
            .otherwise(fallback)
        )

    words = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(bind(words, extract_signatures)))


def fingerprint(signatures: Column | str) -> Column:
    """Return a hex digest that uniquely identifies a signature set."""
    return sha2(to_json(signatures), 256)


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Compute the Jaccard similarity of two signature sets; two empty sets have similarity 1.

    If the set sizes alone put it below `threshold`, skip the computation and return null.
    """
    sizes = F.size(left), F.size(right)
    overlap = F.size(array_intersect(left, right))
    similarity = bind(
        overlap, lambda n: coalesce(try_divide(n, sum(sizes) - n), lit(1.0))
    )
    if not threshold:
        return similarity
    min_similarity = linking.exact_threshold(threshold)
    return when(
        linking.meets_threshold(least(*sizes), greatest(*sizes), min_similarity),
        similarity,
    )


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that sets similar at `threshold` get the same or adjacent partitions."""
    return floor(log(greatest(size, lit(1))) / (0.01 - math.log(threshold)))


def spotsig_components(
    docs: DataFrame, threshold: float = 0.75, settings: SpotSettings = SpotSettings()
) -> DataFrame:
    """Return `doc_id`, `n_signatures` and `component_id` (the component's minimum id) per row.

    Documents are connected if their similarity is at least `threshold`. Each length partition has
    an inverted index of the rarest signatures of its own sets and those of the preceding
    partition. Only sets that share an indexed signature are compared.

    A text without signatures matches nothing. Duplicate rows are preserved and share a component.
    The component id is null only if the component has no non-null id.
    """
    min_similarity = linking.exact_threshold(threshold)
    doc_signatures = materialize_as_parquet(
        docs.select(
            "doc_id", spot_signatures("text", settings).alias("signatures")
        ).selectExpr(
            "*", "bigint(size(signatures)) AS size", "xxhash64(signatures) AS node"
        )
    )
    sets = materialize_as_parquet(
        doc_signatures.drop("doc_id").dropDuplicates(["node"])
    )
    terms = sets.select("node", "size", explode("signatures").alias("term"))
    shared_terms = (
        terms.groupBy("term").agg(count("*").alias("frequency")).filter("frequency > 1")
    )
    weighted = salted_join(terms, shared_terms, ["term"], "inner").withColumn(
        "weight", lit(1)
    )
    partition = length_partition(F.col("size"), threshold)
    postings = materialize_as_parquet(
        linking.apply_prefix_filter(weighted, min_similarity)
        .filter("reach IS NOT NULL")
        .withColumn("partition", explode(array(partition, partition + 1)))
        .selectExpr("xxhash64(term, partition) AS term", "node", "size", "reach")
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        others = sets.selectExpr("node AS other", "signatures AS other_signatures")
        pairs = salted_join(candidates, sets.drop("size"), ["node"], "inner").join(
            others, "other"
        )
        similarity = jaccard_similarity(
            F.col("signatures"), F.col("other_signatures"), threshold
        )
        return pairs.filter(similarity >= threshold).select("node", "other")

    doc_nodes = doc_signatures.selectExpr(
        "doc_id", "size AS n_signatures", "IF(size > 0, node, NULL) node"
    )
    return linking.with_component_id(
        doc_nodes, linking.linked_roots(postings, verify_candidates)
    )
