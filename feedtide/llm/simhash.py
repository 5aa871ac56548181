"""SimHash near-duplicate detection using the anchor-point join of Afrati et al. (2012).

If two fingerprints are within Hamming distance d, one pair of their halves is within d // 2. Each half
is covered by the perfect Hamming code of length 31: every value is within one bit of exactly one
codeword, its home anchor. Each fingerprint is replicated to every anchor within the covering radius
plus d // 2, so it reaches the home anchor of every near duplicate, where all 64 bits are compared.

For d = 3 the replication factor is about 31, spread over 2^27 anchors. A code with an equally small
radius over the full fingerprint would need a replication factor of about 10,000.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.arrays import slice_by_size, expand_ranges, rebatch_by_key
from feedtide.llm.columns import utf8_bytes
from feedtide.operators.graphs import connected_components
from feedtide.operators.skew import broadcast_if_small, skew_join
from feedtide.sinks.scratch import ScratchTables, materialize

SHINGLE_SEED = 42
_CODE_BITS = 31
_COVERING_RADIUS = 1
# Maximum number of shingles counted, or pairs compared, per chunk.
_STEP_SIZE = 1 << 18


def cluster_near_duplicates(
    documents: DataFrame, shingle_size: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near duplicates, returning each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the minimum ``doc_id`` in the connected component. Null and blank texts get fingerprint 0, which is
    matched like any other. Duplicate rows are preserved. A row with a null id can connect other rows but
    never supplies the component id. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_size).alias("fingerprint")
    )
    return cluster_fingerprints(materialize(fingerprints), max_distance)


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_tile_rows: int = 4096
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id, fingerprint`` rows.

    Fingerprints are deduplicated before the join. Anchors with more than ``max_tile_rows`` fingerprints
    are split into tiles of about that many rows per side. Tasks emit spanning trees instead of all edges.
    """
    with ScratchTables(fingerprints.sparkSession) as scratch:
        deduped = scratch.store(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
        )
        replicas = _assign_anchors(deduped.select("fingerprint"), max_distance // 2)
        tiles = (
            _assign_tiles(replicas, max_tile_rows, scratch)
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        edges = tiles.mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "a long, b long"
        )
        roots = connected_components(edges.distinct()).toDF("fingerprint", "root")
        members = deduped.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
        component_ids = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        clusters = materialize(
            skew_join(members, component_ids, ["root"]).select(
                "fingerprint", "component_id"
            )
        )
    return fingerprints.join(clusters, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def simhash(text_col: str, shingle_size: int = 3) -> Column:
    """Compute a text column's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_size`` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_size) for text in texts],
            pa.int64(),
        )

    return fingerprint_udf(utf8_bytes(text_col))


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_size, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        "<u8",
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _STEP_SIZE):
        bits = np.unpackbits(hashes[start : start + _STEP_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def _assign_anchors(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each fingerprint to every ``anchor`` in range, flagging its home anchors with ``is_home``.

    A value is a codeword if the 1-based positions of its set bits XOR to zero. Nearby codewords are
    therefore found by applying only the flip masks that have the same syndrome as the value.
    """
    bit_positions = range(1, _CODE_BITS + 1)
    flip_masks: list[list[int]] = [[] for _ in range(_CODE_BITS + 1)]
    for num_flips in range(_COVERING_RADIUS + threshold + 1):
        for flipped_bits in combinations(bit_positions, num_flips):
            flip_masks[reduce(xor, flipped_bits, 0)].append(_bit_mask(flipped_bits))
    masks_by_syndrome = F.from_json(F.lit(str(flip_masks)), "array<array<long>>")

    # Tag the upper half with a leading bit so that the two halves never share an anchor.
    lower = F.col("fingerprint").bitwiseAND(_bit_mask(bit_positions))
    upper = F.shiftrightunsigned("fingerprint", 64 - _CODE_BITS) + (1 << _CODE_BITS)
    half = F.col("half")
    syndrome = sum(
        F.bit_count(
            half.bitwiseAND(_bit_mask(pos for pos in bit_positions if pos & parity_bit))
        )
        % 2
        * parity_bit
        for parity_bit in (1 << bit for bit in range(_CODE_BITS.bit_length()))
    )
    return (
        fingerprints.withColumn("half", F.explode(F.array(lower, upper)))
        .withColumn("flip", F.explode(F.get(masks_by_syndrome, syndrome)))
        .select(
            "fingerprint",
            half.bitwiseXOR(F.col("flip")).alias("anchor"),
            (F.bit_count("flip") <= _COVERING_RADIUS).alias("is_home"),
        )
    )


def _bit_mask(bit_positions) -> int:
    return sum(1 << (pos - 1) for pos in bit_positions)


def _assign_tiles(
    replicas: DataFrame, max_rows: int, scratch: ScratchTables
) -> DataFrame:
    """Assign each anchor's rows to tiles so that every build/probe pair shares a ``tile``.

    The build side (``hosts``) is the anchor's ``is_home`` rows; the probe side (``visits``) is all its rows.
    Both sides are hash-bucketed, and a tile pairs one bucket from each. Nearly all anchors need only one tile.
    """
    bucket_counts = replicas.groupBy("anchor").agg(
        F.ceil(F.count_if("is_home") / max_rows).alias("homes"),
        F.ceil(F.count("*") / max_rows).alias("visitors"),
    )
    skewed_anchors = broadcast_if_small(
        scratch.store(bucket_counts.filter("visitors > 1"))
    )
    num_build_buckets = F.greatest("homes", F.lit(1))
    num_probe_buckets = F.greatest("visitors", F.lit(1))
    build_bucket, probe_bucket = (
        F.pmod(F.xxhash64("fingerprint"), n)
        for n in (num_build_buckets, num_probe_buckets)
    )
    probe_cells = F.sequence(
        probe_bucket,
        (num_build_buckets - 1) * num_probe_buckets + probe_bucket,
        num_probe_buckets,
    )
    build_cells = F.sequence(
        build_bucket * num_probe_buckets, (build_bucket + 1) * num_probe_buckets - 1
    )
    cells = F.when(F.col("is_home"), F.array_union(probe_cells, build_cells)).otherwise(
        probe_cells
    )
    cell = F.col("cell")
    return (
        replicas.join(skewed_anchors, "anchor", "left")
        .withColumn("cell", F.explode(cells))
        .select(
            (F.shiftleft(cell, 32) + F.col("anchor")).alias("tile"),
            "fingerprint",
            (
                F.col("is_home") & (F.floor(cell / num_probe_buckets) == build_bucket)
            ).alias("hosts"),
            (cell % num_probe_buckets == probe_bucket).alias("visits"),
        )
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tiles, fingerprints, is_build, is_probe = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        build_side = fingerprints[is_build]
        probe_side = fingerprints[is_probe]
        probe_starts = np.searchsorted(tiles[is_probe], tiles[is_build])
        probe_counts = (
            np.searchsorted(tiles[is_probe], tiles[is_build], "right") - probe_starts
        )
        edges = np.empty((2, 0), np.int64)
        for chunk in slice_by_size(probe_counts, _STEP_SIZE):
            build_idx, probe_idx = expand_ranges(
                probe_starts[chunk], probe_counts[chunk]
            )
            pairs = np.stack([build_side[chunk][build_idx], probe_side[probe_idx]])
            distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
            # Each pair is compared at both fingerprints' home anchors, so keep only one direction.
            edges = _to_star_edges(
                np.hstack(
                    [
                        edges,
                        pairs[:, (distances <= max_distance) & (pairs[0] > pairs[1])],
                    ]
                )
            )
        yield pa.record_batch(list(edges), names=["a", "b"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with an edge from every other node to its minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.stack([nodes, nodes[roots]]).compress(nodes != nodes[roots], axis=1)
