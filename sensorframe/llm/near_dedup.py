"""Near-duplicate detection with SetSketch registers.

1. Sketch every text and keep one representative per distinct shingle set.
2. Split the registers into locality-sensitive hashing (LSH) bands. Texts that match on a band share a bucket.
3. Within each bucket, connect the candidate pairs whose joint likelihood does not rule out a match. Oversized
   (``crowded``) buckets use prefix filtering on the rarest shingles instead, which adds no false negatives.
4. Within each connected component of candidates (a ``family``), verify the matches on the full shingle sets.

Tasks compare bounded blocks and emit spanning forests rather than all pairs. With a 75 percent threshold, the false
negative rate is about one in a million for a pair exactly at the threshold, and one in a billion at 80 percent.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    array_remove,
    array_sort,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from sensorframe.llm.arrays import (
    CHUNK_BYTES,
    byte_lengths,
    slice_by_size,
    segment_offsets,
    segment_ids,
    iter_text_chunks,
)
from sensorframe.llm.bloom import build_bloom_filter
from sensorframe.llm.components import (
    EDGE_SCHEMA,
    Forest,
    connected_components,
    with_component_root,
)
from sensorframe.llm.documents import text_hash, select_text_columns
from sensorframe.llm.runtime import (
    Batches,
    Columns,
    map_batches,
    allow_skew_join,
    stored,
    materialize_with_cleanup,
)
from sensorframe.llm.setsketch import (
    REGISTER_DTYPE,
    N_REGISTERS,
    JointLikelihood,
    sketch_sets,
)
from sensorframe.llm.shingles import ShingleSets, build_shingle_sets, find_similar_pairs
from sensorframe.session import get_shuffle_partitions

_SKETCH_SCHEMA = (
    "doc_id long, text_key long, n_shingles long, set_key binary, registers binary"
)
_BLOCK_SHINGLES = 500_000
_SCREEN_ROWS = 20_000
_VISITS_PER_ROW = 256


def find_near_duplicates(
    docs: DataFrame,
    percent: int = 75,
    width: int = 5,
    band_registers: int = 5,
    block_texts: int = 256,
) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    in the connected component) and ``kept`` (whether this row is that document). A text that is null or has no words
    has no shingles or matches, and is kept. Rows are matched on their text regardless of ``doc_id``; null IDs sort
    last, and identical rows get the same result. Other columns are ignored. Shingles are compared as 64-bit hashes.

    When lowering ``percent``, also lower ``band_registers`` to maintain recall. ``block_texts`` limits how many texts
    a task compares at a time and does not affect the result.
    """
    search = _NearDuplicateSearch(percent, width, band_registers, block_texts)
    return materialize_with_cleanup(
        docs.sparkSession,
        "near-duplicates",
        lambda: search.run(select_text_columns(docs, text_key=text_hash())),
    )


@dataclass(frozen=True)
class _NearDuplicateSearch:
    percent: int
    width: int
    band_registers: int
    block_texts: int

    def run(self, texts: DataFrame) -> DataFrame:
        sketches = stored(map_batches(texts, self._sketch, _SKETCH_SCHEMA), "sketches")
        distinct = sketches.filter("n_shingles > 0").groupBy("set_key", "n_shingles")
        distinct = distinct.agg(
            F.min(_survivor_sort_key()).alias("identity"),
            any_value("registers").alias("registers"),
        )
        sets = stored(
            distinct.withColumn("node", monotonically_increasing_id()), "sets"
        )

        candidate_edges = stored(
            map_batches(self._buckets(sets), self._screen, EDGE_SCHEMA), "screened"
        )
        candidates = stored(
            _select_candidates(texts, sets, candidate_edges), "suspects"
        )
        families = connected_components(
            candidate_edges.union(
                self._share_rare_shingles(candidates.filter("crowded"))
            )
        )
        edges = self._verify_families(
            with_component_root(candidates, families, "family")
        )
        return _build_dedup_decisions(
            sketches,
            sets,
            with_component_root(candidates, connected_components(edges), "component"),
        )

    def _sketch(self, batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], self.width)
            yield {
                "doc_id": chunk["doc_id"],
                "text_key": chunk["text_key"],
                "n_shingles": sets.sizes,
                "set_key": list(
                    map(
                        xxhash.xxh3_128_digest,
                        np.split(sets.elements, np.cumsum(sets.sizes)[:-1]),
                    )
                ),
                "registers": [registers.tobytes() for registers in sketch_sets(*sets)],
            }

    def _buckets(self, sets: DataFrame) -> DataFrame:
        """Return the ``members`` of each LSH bucket with multiple sets, splitting oversized buckets into singletons."""
        band_bytes = self.band_registers * REGISTER_DTYPE.itemsize
        band_starts = lit(
            [
                1 + band * band_bytes
                for band in range(N_REGISTERS // self.band_registers)
            ]
        )
        bucket_key = xxhash64("start", substring("registers", col("start"), band_bytes))
        banded = sets.withColumn("start", explode(band_starts)).select(
            "node", bucket_key.alias("bucket")
        )
        collisions = banded.join(
            stored(banded.groupBy("bucket").count().filter("count > 1"), "shared"),
            "bucket",
        )
        buckets = collisions.groupBy(
            struct("bucket", when(col("count") > self.block_texts, col("node")))
        )
        # Similar texts collide in many bands, so deduplicate buckets with the same members before screening.
        distinct = (
            buckets.agg(array_sort(collect_list("node")).alias("nodes"))
            .select("nodes")
            .distinct()
        )
        members = distinct.select(
            xxhash64("nodes").alias("bucket"), explode("nodes").alias("node")
        )
        sketches_by_bucket = members.join(sets, "node").groupBy("bucket")
        return sketches_by_bucket.agg(
            collect_list(struct("node", "n_shingles", "registers")).alias("members")
        )

    def _screen(self, batches: Batches) -> Iterator[Columns]:
        """Yield spanning edges for the candidate pairs, plus a null-root edge for each text in an oversized bucket."""
        for batch in batches:
            lengths = batch["members"].value_lengths().to_numpy()
            for part in slice_by_size(lengths, _SCREEN_ROWS):
                members = batch["members"][part].flatten()
                nodes, sizes, registers = (
                    field.to_numpy(False) for field in members.flatten()
                )
                registers = np.frombuffer(b"".join(registers), REGISTER_DTYPE).reshape(
                    -1, N_REGISTERS
                )
                forest = Forest(nodes)
                buckets = segment_ids(lengths[part])
                for offset in range(1, lengths[part].max()):
                    left = np.flatnonzero(buckets[:-offset] == buckets[offset:])
                    if len(left := left[forest.apart(left, left + offset)]):
                        right = left + offset
                        likelihood = JointLikelihood(
                            registers[left], registers[right], sizes[left], sizes[right]
                        )
                        is_candidate = likelihood.may_reach(self.percent / 100)
                        forest.connect(left[is_candidate], right[is_candidate])
                yield forest.edges()
                yield _build_unresolved_edges(nodes[lengths[part][buckets] == 1])

    def _share_rare_shingles(self, texts: DataFrame) -> DataFrame:
        """Connect all matching pairs by prefix filtering, without connecting texts that only share boilerplate.

        Matching texts share at least ``percent`` of each text's shingles. With shingles ranked by descending document
        frequency, their rarest shared shingle is therefore at least that far down both rankings, and both texts get
        an edge to the smallest node containing it.
        """
        shingles = stored(
            map_batches(
                texts, self._list_shingles, "node long, n_shingles long, shingle long"
            ),
            "runs",
        )
        doc_freqs = shingles.groupBy("shingle").agg(
            count("*").alias("n_holders"), F.min("node").alias("root")
        )
        shared = shingles.join(
            allow_skew_join(doc_freqs.filter("n_holders > 1")), "shingle"
        )
        rank = (
            row_number()
            .over(Window.partitionBy("node").orderBy(desc("n_holders"), "shingle"))
            .cast("long")
        )
        rare_shingles = shared.withColumn(
            "rare", 100 * rank >= self.percent * col("n_shingles")
        ).filter("rare")
        return rare_shingles.select("node", "root")

    def _list_shingles(self, batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(chunk["text"], self.width)
            row_indices = segment_ids(sets.sizes)
            shingles = sets.elements.view(np.int64)
            yield {
                "node": chunk["node"].take(row_indices),
                "n_shingles": sets.sizes[row_indices],
                "shingle": shingles,
            }

    def _verify_families(self, members: DataFrame) -> DataFrame:
        """Return spanning edges for the verified matches. Takes linear time for a family of near-identical texts.

        The first pass probes every block of a family with the texts in its block 0, which connects most texts to one
        of those probes. Only the unresolved texts then need to be compared against the remaining blocks.
        """
        members = self._deal(
            members.select("family", "node", "n_shingles", "text"), "block", "n_blocks"
        )
        initial_probes = members.filter("block = 0").withColumn("party", lit(0))
        edges = stored(
            self._compare(members.withColumn("n_parties", lit(1)), initial_probes),
            "links",
        )

        targets = members.filter("n_blocks > 2 AND block > 0")
        unresolved = targets.join(edges.filter("root IS NULL"), "node", "left_semi")
        if unresolved.isEmpty():
            return edges
        probes = self._deal(unresolved, "party", "n_parties")
        targets = targets.join(
            allow_skew_join(probes.select("family", "n_parties").distinct()), "family"
        )
        return edges.union(self._compare(targets, probes))

    def _deal(self, members: DataFrame, id_col: str, count_col: str) -> DataFrame:
        """Hash-partition each family's texts into numbered blocks with bounded text and shingle counts."""
        weight = greatest(
            col("n_shingles") / _BLOCK_SHINGLES, lit(1 / self.block_texts)
        )
        counts = members.groupBy("family").agg(
            ceil(F.sum(least(weight, lit(1)))).cast("int").alias(count_col)
        )
        assigned = members.join(allow_skew_join(counts), "family").withColumn(
            id_col, pmod(F.hash("node"), col(count_col))
        )
        return stored(assigned, id_col)

    def _compare(self, targets: DataFrame, probes: DataFrame) -> DataFrame:
        """Verify matches in tiles, each pairing one block of ``targets`` with one group (``party``) of ``probes``."""
        replicated_targets = targets.withColumn(
            "party", explode(sequence(lit(0), col("n_parties") - 1))
        )

        # A probe may be replicated to a very large number of blocks, so spread the explode across many tasks.
        starts = sequence(lit(0), col("n_blocks") - 1, lit(_VISITS_PER_ROW))
        probe_ranges = probes.filter("n_blocks > 1").withColumn(
            "start", explode(starts)
        )
        probe_ranges = probe_ranges.repartition(
            get_shuffle_partitions(probes.sparkSession), "node", "start"
        )
        block_ids = sequence(
            "start", least(col("start") + _VISITS_PER_ROW, "n_blocks") - 1
        )
        replicated_probes = probe_ranges.withColumn(
            "block", explode(array_remove(block_ids, col("block")))
        )

        keys = ["family", "block", "party"]
        left, right = (
            side.select(
                *keys,
                struct("node", "text", lit(is_probe).alias("is_guest")).alias("member"),
            )
            for side, is_probe in (
                (replicated_targets, False),
                (replicated_probes, True),
            )
        )
        tiles = (
            left.union(right)
            .repartition(*keys)
            .groupBy(*keys)
            .agg(collect_list("member").alias("members"))
        )
        return map_batches(tiles.select("members"), self._verify, EDGE_SCHEMA)

    def _verify(self, batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            tiles = batch["members"]
            lengths = tiles.value_lengths().to_numpy()
            tile_bytes = np.add.reduceat(
                byte_lengths(tiles.flatten().field("text")),
                segment_offsets(lengths)[:-1],
            )
            for part in slice_by_size(tile_bytes, CHUNK_BYTES):
                nodes, texts, is_probe = tiles[part].flatten().flatten()
                sets = build_shingle_sets(texts, self.width)
                ends = np.cumsum(lengths[part])[:-1]
                by_tile = (
                    sets.split(ends),
                    np.split(nodes.to_numpy(), ends),
                    np.split(is_probe.to_numpy(False), ends),
                )
                edge_batches = [
                    edges
                    for tile_edges in map(self._verify_tile, *by_tile)
                    for edges in tile_edges
                ]
                yield {
                    name: [value for edges in edge_batches for value in edges[name]]
                    for name in ("node", "root")
                }

    def _verify_tile(
        self, sets: ShingleSets, nodes: np.ndarray, is_probe: np.ndarray
    ) -> list[Columns]:
        """Return a tile's components and unresolved nodes. Row order has no effect, so retries are deterministic."""
        forest, (left, right) = Forest(nodes), find_similar_pairs(sets, self.percent)
        forest.connect(left, right)
        is_unresolved = ~is_probe
        if is_probe.any():
            # Anchor on the probe with the most edges to other probes, which is the same in every tile of its group.
            is_probe_pair = is_probe[left] & is_probe[right]
            degrees = np.bincount(
                np.append(left[is_probe_pair], right[is_probe_pair]),
                minlength=len(nodes),
            )
            anchor = np.lexsort((nodes, degrees, is_probe))[-1]
            is_unresolved &= forest.apart(np.arange(len(nodes)), anchor)
        return [forest.edges(), _build_unresolved_edges(nodes[is_unresolved])]


def _build_unresolved_edges(nodes: np.ndarray) -> Columns:
    return {"node": nodes, "root": [None] * len(nodes)}


def _survivor_sort_key() -> Column:
    """Return the sort key that selects which duplicate to keep: ``doc_id`` with nulls last, then ``text_key``."""
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")


def _select_candidates(
    texts: DataFrame, sets: DataFrame, candidate_edges: DataFrame
) -> DataFrame:
    """Return the sets that are in a candidate pair or an oversized (``crowded``) bucket, joined with their text."""
    endpoints = candidate_edges.select(
        explode(array_compact(array("node", "root"))).alias("node"), "root"
    )
    nodes = endpoints.groupBy("node").agg(
        bool_or(col("root").isNull()).alias("crowded")
    )
    candidates = stored(nodes.join(sets.drop("registers"), "node"), "wanted")
    prefiltered = texts.filter(
        build_bloom_filter(candidates, "identity")(_survivor_sort_key())
    ).select(_survivor_sort_key().alias("identity"), "text")
    return prefiltered.dropDuplicates(["identity"]).join(candidates, "identity")


def _build_dedup_decisions(
    sketches: DataFrame, sets: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Label each row using its component's survivor, falling back to its shingle set's representative."""
    survivors = allow_skew_join(
        candidates.groupBy("component").agg(F.min("identity").alias("keeper"))
    )
    node_survivors = candidates.join(survivors, "component").select("node", "keeper")
    set_survivors = sets.join(node_survivors, "node", "left").select(
        "set_key", "keeper", "identity"
    )
    survivor = coalesce("keeper", "identity", _survivor_sort_key())
    decision_cols = survivor["doc_id"].alias("component_id"), (
        survivor == _survivor_sort_key()
    ).alias("kept")
    return sketches.join(set_survivors, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", *decision_cols
    )
