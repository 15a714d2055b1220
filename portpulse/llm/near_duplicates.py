"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Documents with identical sets are first deduplicated to one representative. Representatives are then bucketed by LSH
banding of their HyperMinHash registers and compared in two passes, which avoids enumerating all pairs in a cluster:

1. Each member of a bucket is compared with the bucket's first member, which connects nearly all duplicates.
2. Members outside their bucket's largest component are compared with all members of other components, in tiles.

Every pair that shares a bucket is therefore either compared or already connected. A comparison first filters on a
similarity bound from the parity bitmaps and an estimate from the registers, then computes the exact Jaccard similarity
of the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.llm.buffers import ragged_from_binary, slice_batches, rebatch_by_key
from portpulse.llm.documents import (
    nest_document,
    prepare_texts_for_arrow,
    unnest_document,
)
from portpulse.llm.hyperminhash import (
    REGISTER_DTYPE,
    compute_band_keys,
    estimate_jaccard,
    build_parity_bitmaps,
    build_shingle_sets,
    build_sketches,
)
from portpulse.operators.graph import connected_components
from portpulse.sources.scratch import Materializer, with_join_hint, store, workspace

_Batches = Iterator[pa.RecordBatch]
_PAIRS = "a BIGINT, b BIGINT"
_PAIRS_AT_ONCE = 2_048


class _SketchBatch(NamedTuple):
    """A batch of sketches as NumPy arrays, with one row per shingle set."""

    n_shingles: np.ndarray
    registers: np.ndarray
    parities: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, *prefixes: str) -> _SketchBatch:
        """Build a batch by concatenating the sketch columns for each prefix, in order."""
        sizes, registers, parities = (
            pa.concat_arrays([batch[p + name] for p in prefixes])
            for name in cls._fields
        )
        registers = ragged_from_binary(registers, REGISTER_DTYPE).values
        parities = ragged_from_binary(parities, "<u8").values
        return cls(
            sizes.to_numpy(),
            registers.reshape(len(sizes), -1),
            parities.reshape(len(sizes), -1),
        )


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold misses all 51 bands with a probability of about 1 in 100,000, and
    a pair at 80% about 1 in 100 million. ``slack`` is more than five standard deviations of the Jaccard estimate.
    """

    percent: int = 75
    """Minimum Jaccard similarity, in percent, for two documents to be near-duplicates."""
    shingle_words: int = 5
    band_width: int = 5
    slack: float = 0.15
    """How far an estimate may fall below the threshold before the pair is pruned without exact verification."""
    tile_rows: int = 512
    """Approximate number of bucket members per side of a tile. Affects only the execution plan."""

    def sketches(self, batches: _Batches) -> _Batches:
        """Compute each text's shingle count, 128-bit set digest, registers, parity bitmap and band keys."""
        for batch in slice_batches(batches, "text"):
            shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
            registers = build_sketches(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(shingle_sets.offsets),
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets.rows()
                    ],
                    "registers": [row.tobytes() for row in registers],
                    "parities": [
                        row.tobytes() for row in build_parity_bitmaps(shingle_sets)
                    ],
                    "buckets": list(compute_band_keys(registers, self.band_width)),
                }
            )

    def _plausible(self, sketches: _SketchBatch, pairs: np.ndarray) -> np.ndarray:
        """Return the row index pairs that pass the set size, parity and estimated Jaccard filters."""
        (sizes, registers, parities), candidates = sketches, [pairs[:0]]
        pairs = pairs[
            100 * sizes[pairs].min(axis=1) >= self.percent * sizes[pairs].max(axis=1)
        ]
        for start in range(0, len(pairs), _PAIRS_AT_ONCE):
            chunk = pairs[start : start + _PAIRS_AT_ONCE]
            hamming = np.bitwise_count(
                parities[chunk[:, 0]] ^ parities[chunk[:, 1]]
            ).sum(axis=1, dtype=np.int64)
            chunk = chunk[
                (100 + self.percent) * hamming
                <= (100 - self.percent) * sizes[chunk].sum(axis=1)
            ]
            if len(chunk):
                estimates = estimate_jaccard(*registers[chunk.T], *sizes[chunk.T])
                candidates.append(chunk[estimates >= self.percent / 100 - self.slack])
        return np.concatenate(candidates)

    def plausible_pairs(self, batches: _Batches) -> _Batches:
        """Filter pairs joined to their sketches down to the candidates for exact verification."""
        for batch in batches:
            pairs = self._plausible(
                _SketchBatch.of(batch, "a_", "b_"),
                np.arange(2 * len(batch)).reshape(2, -1).T,
            )
            yield batch.select(["a", "b"]).take(pairs[:, 0])

    def plausible_in_tiles(self, batches: _Batches) -> _Batches:
        """Yield the probe-target pairs in each tile that span different components and pass the sketch filters.

        Each pair is emitted once, in one direction, from the bucket of the first band it shares.
        """
        for batch in rebatch_by_key(batches, "tile"):
            columns = ("tile", "bucket", "seeks", "outside", "component", "doc_id")
            tile, bucket, is_probe, outside_largest, component, doc_ids = (
                np.asarray(batch[name]) for name in columns
            )
            sketches = _SketchBatch.of(batch, "")
            band_keys = compute_band_keys(sketches.registers, self.band_width)
            for start, end in pairwise(
                [0, *np.flatnonzero(tile[1:] != tile[:-1]) + 1, len(tile)]
            ):
                probes, targets = (
                    start + np.flatnonzero(is_probe[start:end] == side)
                    for side in (True, False)
                )
                i, j = np.nonzero(
                    ~outside_largest[targets]
                    | (component[probes, None] < component[targets])
                )
                a, b = self._plausible(
                    sketches, np.column_stack([probes[i], targets[j]])
                ).T
                for band in range(bucket[start] & 0xFF):
                    if not len(a):
                        break
                    band_differs = band_keys[a, band] != band_keys[b, band]
                    a, b = a[band_differs], b[band_differs]
                if len(a):
                    yield pa.record_batch({"a": doc_ids[a], "b": doc_ids[b]})

    def confirmed(self, batches: _Batches) -> _Batches:
        """Filter pairs joined to their texts down to those whose exact Jaccard similarity meets the threshold."""
        for batch in slice_batches(batches, "a_text", "b_text"):
            texts = pa.concat_arrays(
                [batch["a_text"], batch["b_text"]]
            ).dictionary_encode()
            shingle_sets = build_shingle_sets(
                texts.dictionary, self.shingle_words
            ).rows()
            is_match = []
            for a, b in texts.indices.to_numpy().reshape(2, -1).T.tolist():
                n_common = len(
                    np.intersect1d(shingle_sets[a], shingle_sets[b], assume_unique=True)
                )
                is_match.append(
                    100 * n_common
                    >= self.percent
                    * (len(shingle_sets[a]) + len(shingle_sets[b]) - n_common)
                )
            yield batch.select(["a", "b"]).filter(is_match)


def _with_both_ends(pairs: DataFrame, per_document: DataFrame) -> DataFrame:
    """Join ``per_document`` to both sides of ``pairs``, prefixing its columns with ``a_`` and ``b_``."""
    for side in "ab":
        columns = (
            side if name == "doc_id" else f"{side}_{name}"
            for name in per_document.columns
        )
        pairs = pairs.join(per_document.toDF(*columns), side)
    return pairs


def _with_component_id(
    rows: DataFrame, node_col: str, components: DataFrame, name: str
) -> DataFrame:
    """Add the component id of ``node_col`` as column ``name``. Nodes missing from ``components`` use their own id."""
    joined = rows.join(
        components.toDF("member", "label"), F.col(node_col) == F.col("member"), "left"
    )
    return joined.withColumn(name, F.coalesce("label", node_col)).drop(
        "member", "label"
    )


def _tile_buckets(
    members: DataFrame, tile_rows: int, materialize: Materializer
) -> DataFrame:
    """Partition the members of multi-component buckets into tiles of bounded size.

    Members ``outside`` a bucket's largest component are probes (``seeks`` is true), and all members are targets. Each
    probe block is paired with each target block, so a huge duplicate cluster costs one row per member per probe block.
    """
    component_sizes = members.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil(F.sum("count") / tile_rows).alias("target_blocks"),
        F.ceil((F.sum("count") - F.max("count")) / tile_rows).alias("seeker_blocks"),
    )
    multi_component = members.join(
        with_join_hint(materialize(buckets.where("seeker_blocks > 0"))), "bucket"
    )
    outside_largest = F.col("component") != F.col("largest")
    is_probe = F.col("seeks")
    with_roles = multi_component.withColumn(
        "seeks", F.explode(F.array_distinct(F.array(F.lit(False), outside_largest)))
    )
    n_opposite_blocks = F.when(is_probe, F.col("target_blocks")).otherwise(
        F.col("seeker_blocks")
    )
    replicated = with_roles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_opposite_blocks - 1))
    )

    def block_index(n_blocks_col: str, is_own_side: Column) -> Column:
        return F.when(
            is_own_side, F.pmod(F.xxhash64("doc_id"), n_blocks_col)
        ).otherwise(F.col("other"))

    tile = F.xxhash64(
        "bucket",
        block_index("seeker_blocks", is_probe),
        block_index("target_blocks", ~is_probe),
    )
    return replicated.select(
        tile.alias("tile"),
        "bucket",
        "seeks",
        outside_largest.alias("outside"),
        "component",
        "doc_id",
    )


def _link_near_duplicates(
    representatives: DataFrame,
    texts: DataFrame,
    duplicates: DataFrame,
    config: SimilarityConfig,
    materialize: Materializer,
) -> list[DataFrame]:
    """Return the first-pass components and a mapping that merges them using second-pass and ``duplicates`` edges."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    members = materialize(
        members.join(
            with_join_hint(materialize(id_ranges.where("first < last").drop("last"))),
            "bucket",
        )
    )
    candidate_ids = with_join_hint(materialize(members.select("doc_id").distinct()))
    sketches = materialize(
        representatives.select("doc_id", *_SketchBatch._fields).join(
            candidate_ids, "doc_id"
        )
    )
    texts = materialize(texts.join(candidate_ids, "doc_id").distinct())

    def verify_pairs(candidates: DataFrame) -> DataFrame:
        return _with_both_ends(materialize(candidates), texts).mapInArrow(
            config.confirmed, _PAIRS
        )

    star_pairs = (
        members.where("first < doc_id")
        .selectExpr("first AS a", "doc_id AS b")
        .distinct()
    )
    edges = verify_pairs(
        _with_both_ends(star_pairs, sketches).mapInArrow(config.plausible_pairs, _PAIRS)
    )
    star_components = with_join_hint(connected_components(edges, materialize))

    tiles = _tile_buckets(
        _with_component_id(members, "doc_id", star_components, "component"),
        config.tile_rows,
        materialize,
    )
    tiles = (
        tiles.join(sketches, "doc_id").repartition("tile").sortWithinPartitions("tile")
    )
    edges = verify_pairs(tiles.mapInArrow(config.plausible_in_tiles, _PAIRS)).union(
        duplicates
    )
    for side in "ab":
        edges = _with_component_id(edges, side, star_components, side)
    return [star_components, with_join_hint(connected_components(edges, materialize))]


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true when it equals
    ``doc_id``. Null texts and texts without words have no shingles and no edges. A row with a null id also has no
    edges; its component is null and it is kept. Rows that share an id form one node with the edges of all their texts.
    Other columns are ignored.
    """
    texts = prepare_texts_for_arrow(docs)
    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, registers BINARY, parities BINARY, buckets ARRAY<BIGINT>"
    with workspace(docs.sparkSession) as materialize:
        sketches = texts.mapInArrow(config.sketches, schema)
        sketches = materialize(
            sketches.withColumn("row", F.monotonically_increasing_id())
        )
        eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        by_digest = eligible.groupBy("digest").agg(
            F.count("*").alias("n"), F.min(F.struct("doc_id", "row")).alias("first")
        )
        duplicates = eligible.join(
            with_join_hint(materialize(by_digest.where("n > 1"))), "digest"
        ).where("row != first.row")
        duplicates = materialize(
            duplicates.select("row", "doc_id", F.col("first.doc_id").alias("original"))
        )
        representatives = eligible.join(
            with_join_hint(duplicates.select("row")), "row", "left_anti"
        )

        groups = sketches.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        for components in _link_near_duplicates(
            representatives, texts, duplicates.drop("row"), config, materialize
        ):
            groups = _with_component_id(
                groups, "component_id", components, "component_id"
            )
        return store(
            groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicate_groups``, with all columns, deduplicated on id and text."""
    groups = find_near_duplicate_groups(docs, config)
    id_counts = groups.groupBy(F.struct("doc_id").alias("id"), "kept").count()
    flagged_ids = store(id_counts.where("count > 1 OR NOT kept"))
    rows = nest_document(
        docs,
        id=F.struct(F.col("doc_id").cast("long").alias("doc_id")),
        text=F.col("text"),
    )
    retained = rows.join(with_join_hint(flagged_ids), "id", "left_anti")
    if not (repeated_ids := flagged_ids.where("kept")).isEmpty():
        deduplicated = rows.join(
            with_join_hint(repeated_ids), "id", "left_semi"
        ).dropDuplicates(["id", "text"])
        retained = retained.unionByName(deduplicated)
    return unnest_document(retained)
