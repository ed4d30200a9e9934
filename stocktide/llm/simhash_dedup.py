"""Near-duplicate document detection using SimHash over shingles and BK-tree search.

Fingerprints are deduplicated, then partitioned so that any two within the Hamming radius share a
shard. A BK-tree is built for each shard and joined to blocks of probes. Each task emits only the
edges needed to keep its matches connected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm import bk_tree
from stocktide.llm.batches import map_values, sanitize_text
from stocktide.llm.components import (
    EDGE_SCHEMA,
    find_component_roots,
    with_component_ids,
    with_roots,
)
from stocktide.llm.frames import document_key, filter_documents_by_keys
from stocktide.llm.hamming import (
    BUCKET_ROWS,
    RADIUS,
    build_candidate_buckets,
    compute_simhash,
)
from stocktide.llm.words import shingle_hashes
from stocktide.operators.joins import fits_broadcast
from stocktide.session import checkpoint_reliably

SHINGLE_WORDS = 3

# Probe blocks per shard. Probes are split because searching a tree costs far more than building it.
_PROBE_BLOCKS = 2


def shingle_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the full text's SimHash: a long with the bits set in over half its shingle hashes.

    Repeated shingles count once per occurrence. Returns zero if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes = [shingle_hashes(text, shingle_words) for text in texts.to_pylist()]
        text_indices = np.repeat(
            np.arange(len(texts)), [len(text_hashes) for text_hashes in hashes]
        )
        return pa.array(
            compute_simhash(np.concatenate(hashes), text_indices, len(texts))
        )

    return map_values(sanitize_text(text), compute_fingerprints, "long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Group near-duplicates into connected components as (doc_id, fingerprint, component_id) rows.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Documents
    without words all have fingerprint zero, so they are connected too. Sharing a doc_id does not
    connect rows. The component id is the component's smallest doc_id, or null if all are null.
    Every row is returned, including duplicates and rows with null ids. Other columns are ignored,
    and empty input gives an empty result.
    """
    node = shingle_fingerprint("text", shingle_words).alias("node")
    fingerprints = checkpoint_reliably(docs.select("doc_id", node))
    grouped = with_component_ids(
        fingerprints, link_fingerprints(fingerprints, radius), "doc_id"
    )
    return grouped.select("doc_id", F.col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest id is kept, with nulls sorted last and ties broken by text hash.
    """
    node = shingle_fingerprint("text", shingle_words).alias("node")
    fingerprints = checkpoint_reliably(docs.select("doc_id", document_key(), node))
    components = with_roots(
        fingerprints, link_fingerprints(fingerprints, radius), "doc_id"
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "key"))
    return filter_documents_by_keys(
        docs, components.groupBy("root").agg(representative["key"].alias("key"))
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int, shard_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Build edges between ``node`` fingerprints with the same connectivity as all in-radius pairs.

    Each shard holds about ``shard_rows`` fingerprints. Trees are joined to their probes with a
    broadcast join if their measured size allows it, or a sort-merge join otherwise. Neither the
    shard size nor the join strategy affects the connected components.
    """
    deduplicated = checkpoint_reliably(
        fingerprints.select(F.col("node").alias("fingerprint")).distinct()
    )
    buckets = checkpoint_reliably(
        build_candidate_buckets(deduplicated, radius, shard_rows)
    )
    n_entries = buckets.agg(F.sum(F.size("members"))).first()[0] or 1
    shard = F.pmod("bucket", F.lit(math.ceil(n_entries / shard_rows))).alias("shard")
    entries = buckets.select(shard, F.explode("members").alias("fingerprint"))
    members = F.collect_set("fingerprint").alias("members")

    shards = entries.groupBy("shard").agg(members)
    tree = map_values("members", _build_trees, "binary").alias("tree")
    trees = checkpoint_reliably(shards.select("shard", tree))
    block = F.pmod(F.xxhash64("fingerprint"), F.lit(_PROBE_BLOCKS))
    probes = entries.groupBy("shard", block).agg(members)
    joined = probes.join(
        F.broadcast(trees) if fits_broadcast(trees) else trees.hint("merge"), "shard"
    )
    return joined.select("members", "tree").mapInArrow(
        lambda batches: _search_trees(batches, radius), EDGE_SCHEMA
    )


def _build_trees(shards: pa.Array) -> pa.Array:
    sorted_shards = (
        np.sort(shard.values.to_numpy().view(np.uint64)) for shard in shards
    )
    return pa.array(
        [bk_tree.build_tree(members).tobytes() for members in sorted_shards],
        pa.binary(),
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, tree_bytes in zip(batch["members"], batch["tree"]):
            tree = np.frombuffer(tree_bytes.as_buffer(), bk_tree.NODE_DTYPE)
            probes = members.values.to_numpy().view(np.uint64)
            probe_indices, match_indices = bk_tree.search(tree, probes, radius)
            probe_node_indices = np.searchsorted(tree["fingerprint"], probes)
            nodes = tree["fingerprint"].astype(np.int64)
            roots = nodes[
                find_component_roots(
                    len(tree), probe_node_indices[probe_indices], match_indices
                )
            ]
            if (is_non_root := roots != nodes).any():
                yield pa.record_batch(
                    {"node": nodes[is_non_root], "root": roots[is_non_root]}
                )
