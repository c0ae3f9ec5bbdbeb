"""Jaccard similarity self-join on word shingles, using MinHash LSH with Bayesian candidate pruning.

1. Documents with identical shingle sets are deduplicated into one distinct *text*.
2. Texts that match on a band of their MinHash signatures share an LSH *bucket*. Each candidate
   pair is generated only in the first bucket that its texts share.
3. Signatures are compared incrementally. A pair is pruned as soon as its posterior probability
   of reaching the threshold falls below the tolerance.
4. Only texts in a remaining candidate pair are read again, to verify the exact similarity.

Candidate pairs are never shuffled. Each text is assigned to a *block* of bounded size, usually with its
likely matches, and step 3 records only which blocks to compare it with. Large buckets and pairs of blocks
are compared in `tiles`, which distributes the work for a large group across the cluster.

Texts that share a large bucket only because of a common passage are removed from it and matched on their
`rare_shingles` instead. A near-duplicate group that exceeds one block is first compared with its common
shingles. Texts that these `cores` prove to be linked are *settled*: they are compared only with texts
outside their core.

Null is treated as empty text, and all texts without words are duplicates of each other. A text shorter than
the shingle width forms a single shingle. Every row counts as a document, including duplicates and null ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.arrays import sizes_to_bounds, to_bytes, to_lists
from tallyrank.llm.batches import map_groups, struct_column, make_text_udf
from tallyrank.llm.cores import (
    Resolver,
    all_connected,
    all_linked,
    compute_core_deviations,
    compute_majority_cores,
)
from tallyrank.llm.documents import fetch_texts, with_doc_key
from tallyrank.llm.minhash import SIGNATURE_TYPE, Similarity
from tallyrank.llm.rare_shingles import build_prefix_buckets, prune_large_buckets
from tallyrank.llm.shingles import shingle_sets
from tallyrank.llm.tiles import (
    find_candidate_pairs,
    label_components,
    find_verified_pairs,
)
from tallyrank.operators.components import component_roots
from tallyrank.operators.joins import Lookup, salted_join
from tallyrank.scratch import (
    Materializer,
    materialize_with_metrics,
    workspace,
    write_table,
)
from tallyrank.settings import Setting

# Approximate maximum number of texts per tile part. A long text counts once per thousand shingles.
TILE_TEXTS = Setting("spark.tallyrank.tileTexts", 256)

_TEXT = ("node", "core_id", "n_shingles", "signature")
_TILE = ("least(part, other) AS low", "greatest(part, other) AS high", "part", *_TEXT)


def _hash_range_sql(n_ranges: str) -> str:
    """Return SQL that assigns a node to an equal-width hash range, so a bucket part overlaps few blocks per home."""
    return f"((xxhash64(node) >>> 33) * {n_ranges} >> 31)"


class _SimilarityJoin:
    """The materialized intermediate tables of one similarity join.

    ``rows`` has every input row, and ``texts`` has one ``node`` per distinct text. ``buckets`` has the size of
    each shared bucket, and ``members`` lists each text's shared buckets and its ``home`` group. ``crowded`` has the
    home groups that span multiple blocks, and ``settled`` has the texts that ``resolver`` selects from them, if any.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        store: Materializer,
        resolver: Resolver | None = None,
    ):
        self.docs = with_doc_key(docs)
        self.similarity, self.store = similarity, store
        self.tile_texts = TILE_TEXTS.of(docs.sparkSession)
        self.rows = store(self._signed())
        digest_aggs = (
            F.any_value(name).alias(name) for name in ("n_shingles", "signature")
        )
        texts = self.rows.groupBy("digest").agg(
            F.expr("min(doc) AS doc"), F.expr("count(*) AS n_copies"), *digest_aggs
        )
        self.texts = store(texts.withColumn("node", F.monotonically_increasing_id()))
        self.buckets, self.members = self._bucketed()
        n_blocks = F.expr(
            f"ceil(sum(ceil(n_shingles / 1000)) / {self.tile_texts}) AS n_blocks"
        )
        home_sizes = self.members.groupBy("home").agg(
            n_blocks, F.expr("count(*) AS count")
        )
        self.crowded = Lookup.of(home_sizes.where("n_blocks > 1"))
        self.settled = (
            self._settled(resolver) if resolver and self.crowded.n_rows else None
        )

    def _signed(self) -> DataFrame:
        similarity = self.similarity

        def compute_signatures(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, similarity.shingle_words)
            return struct_column(
                digest=pa.array(
                    [xxhash.xxh3_128_digest(shingles) for shingles in sets]
                ),
                n_shingles=np.array([len(shingles) for shingles in sets]),
                signature=to_bytes(
                    similarity.signatures(sets),
                    np.arange(len(sets) + 1) * similarity.n_hashes,
                ),
            )

        signature_col = make_text_udf(
            compute_signatures, "digest binary, n_shingles bigint, signature binary"
        )("row.text")
        return self.docs.select("doc", signature_col.alias("signed")).select(
            "doc", "signed.*"
        )

    def _bucketed(self) -> tuple[DataFrame, DataFrame]:
        width = self.similarity.band_width
        n_bytes = width * SIGNATURE_TYPE.itemsize
        n_bands = self.similarity.n_hashes // width
        bands = self.texts.selectExpr(
            "node", "signature", f"explode(sequence(0, {n_bands - 1})) AS band"
        )
        bucket_key = (
            f"xxhash64(band, substring(signature, band * {n_bytes} + 1, {n_bytes}))"
        )
        shared_buckets, entries, max_size = self._shared(
            bands.selectExpr("node", "band", f"{bucket_key} AS bucket")
        )
        if max_size > self.tile_texts:
            shared_buckets, entries, _ = self._shared(
                self._thinned(self.store(entries))
            )

        # Texts whose buckets have the same leader are likely matches, so assign them to the same home group.
        bucket_list = F.expr("collect_list(struct(band, bucket, count)) AS buckets")
        members = (
            entries.groupBy("node")
            .agg(bucket_list, F.expr("min(leader) AS home"))
            .hint("merge")
        )
        return shared_buckets, self.store(
            members.join(self.texts.drop("digest"), "node")
        )

    def _shared(self, entries: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return multi-text buckets and their entries, both with ``count`` and ``leader``, and the maximum count."""
        buckets = entries.groupBy("bucket").agg(
            F.expr("count(*) AS count"), F.expr("min(node) AS leader")
        )
        shared_buckets, metrics = materialize_with_metrics(
            buckets.where("count > 1"), self.store, largest="coalesce(max(count), 0)"
        )
        return (
            shared_buckets,
            salted_join(entries, shared_buckets, ["bucket"], shared_buckets),
            metrics["largest"],
        )

    def _thinned(self, entries: DataFrame) -> DataFrame:
        """Apply `prune_large_buckets` to materialized entries, reading only texts in buckets over the tile size."""
        large_bucket_nodes = (
            entries.where(f"count > {self.tile_texts}")
            .select("node")
            .distinct()
            .hint("merge")
        )
        to_fetch = self.store(
            self.texts.select("node", "doc", "n_shingles").join(
                large_bucket_nodes, "node"
            )
        )
        prefix_buckets = build_prefix_buckets(
            self._with_shingles(to_fetch), self.similarity.threshold, self.store
        )
        return self.store(prune_large_buckets(entries, prefix_buckets, self.tile_texts))

    def _with_shingles(self, to_fetch: DataFrame) -> DataFrame:
        """Add ``shingles`` to materialized rows that identify each text by its first ``doc``."""
        width = self.similarity.shingle_words

        def compute_shingles(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(texts, width)
            return to_lists(
                np.concatenate(sets),
                sizes_to_bounds([len(shingles) for shingles in sets]),
            )

        shingles = make_text_udf(compute_shingles, "array<bigint>")("text")
        return (
            fetch_texts(self.docs, to_fetch)
            .withColumn("shingles", shingles)
            .drop("text")
        )

    def _in_blocks(self, how: str) -> DataFrame:
        """Return members with their ``block_no`` per home. A left join keeps all, an inner only multi-block homes."""
        block_counts = self.crowded.bounding(self.crowded.rows.drop("count"))
        members = block_counts.join_to(self.members, ["home"], how, self.crowded.rows)
        return members.withColumn(
            "block_no", F.expr(_hash_range_sql("coalesce(n_blocks, 1)"))
        )

    def _settled(self, resolver: Resolver) -> DataFrame | None:
        """Return ``node``, ``n_copies`` and ``core_id`` of settled texts. Cores come from each home's first block."""
        threshold = self.similarity.threshold
        members = self.store(
            self._in_blocks("inner").select(
                "node", "doc", "n_copies", "home", "block_no"
            )
        )
        sample = members.where("block_no = 0")
        sample_sizes = self.crowded.bounding(
            sample.groupBy("home").agg(F.expr("count(*) AS n_texts"))
        )
        cores = Lookup.of(
            compute_majority_cores(
                self._with_shingles(sample).join(sample_sizes.join_side, "home")
            )
        )
        if not cores.n_rows:
            return None
        with_cores = cores.join_to(
            self._with_shingles(members), ["home"], key_counts=self.crowded.rows
        )
        deviations = self.store(
            compute_core_deviations(with_cores, threshold).select(
                "node", "n_copies", "core_id", "deviation"
            )
        )
        settled, metrics = materialize_with_metrics(
            resolver(deviations, threshold).drop("deviation"),
            self.store,
            n_texts="count(*)",
        )
        return settled if metrics["n_texts"] else None

    def _candidates(self) -> DataFrame:
        """Return members with their ``block`` and ``core_id``. An unsettled text uses its own node as ``core_id``."""
        members = self._in_blocks("left").withColumn(
            "block", F.xxhash64("home", "block_no")
        )
        if self.settled is None:
            return members.withColumn("core_id", F.col("node"))
        members = members.join(
            self.settled.select("node", "core_id").hint("merge"), "node", "left"
        )
        return self.store(members.withColumn("core_id", F.coalesce("core_id", "node")))

    def bucket_tiles(self) -> DataFrame:
        """Return the rows of one tile for each pair of parts to compare within a bucket.

        The texts of a bucket's largest core go into separate *inner* parts, which are compared only with outer parts.
        """
        entries = self._candidates().selectExpr("block", *_TEXT, "inline(buckets)")
        if self.settled is None:
            entries = entries.selectExpr(
                "*", "0L AS n_inside", "bigint(NULL) AS inner_core"
            )
        else:
            core_sizes = (
                entries.where("core_id < 0")
                .groupBy("bucket", "core_id")
                .agg(F.expr("count(*) AS n_inside"))
            )
            largest_cores = core_sizes.groupBy("bucket").agg(
                F.expr("max(struct(n_inside, core_id AS inner_core)) AS largest")
            )
            largest_cores = Lookup.of(largest_cores.select("bucket", "largest.*"))
            entries = largest_cores.join_to(
                entries, ["bucket"], "left", self.buckets
            ).fillna({"n_inside": 0})
        parts = entries.selectExpr(
            "*",
            "core_id <=> inner_core AS is_inside",
            f"ceil((count - n_inside) / {self.tile_texts}) AS n_outer",
            f"ceil(n_inside / {self.tile_texts}) AS n_inner",
            f"IF(is_inside, n_outer + {_hash_range_sql('n_inner')}, {_hash_range_sql('n_outer')}) AS part",
        )
        other_parts = (
            "explode(sequence(0L, n_outer + IF(is_inside, 0, n_inner) - 1)) AS other"
        )
        return (
            parts.where("n_outer > 0")
            .selectExpr("*", other_parts)
            .selectExpr("band", "bucket", "block", *_TILE)
        )

    def _meetings(self) -> DataFrame:
        """Return each candidate ``node`` with its ``core_id``, ``block`` and the blocks to compare (``others``)."""
        similarity = self.similarity
        keys = ["node", "core_id", "block"]

        def find_candidate_blocks(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            texts = pa.table(batch.select(keys))
            block = batch["block"]
            for left, right in find_candidate_pairs(
                batch, bounds, similarity, batch["band"].to_numpy()
            ):
                src = np.concatenate([left, right])
                dst = np.concatenate([right, left])
                candidate_blocks = texts.take(src).append_column(
                    "other", block.take(dst)
                )
                block_lists = candidate_blocks.group_by(
                    keys, use_threads=False
                ).aggregate([("other", "distinct")])
                yield from block_lists.rename_columns(
                    {"other_distinct": "others"}
                ).to_batches()

        schema = "node bigint, core_id bigint, block bigint, others array<bigint>"
        candidate_blocks = map_groups(
            self.bucket_tiles(),
            ["bucket", "low", "high"],
            find_candidate_blocks,
            schema,
            ["part"],
        )
        return candidate_blocks.groupBy(*keys).agg(
            F.expr("array_distinct(flatten(collect_list(others))) AS others")
        )

    def _block_tiles(self) -> DataFrame:
        """Return the rows of one tile for each pair of blocks to compare, including their ``shingles``."""
        to_fetch = self.store(
            self.texts.drop("digest").join(self._meetings().hint("merge"), "node")
        )
        rows = self._with_shingles(to_fetch).selectExpr(
            "*", "block AS part", "explode(others) AS other"
        )
        return rows.selectExpr(*_TILE, "doc.doc_id", "n_copies", "shingles")

    def pairs(self) -> DataFrame:
        """Return the verified pairs of similar texts, identifying each text by the id of its first document."""
        similarity = self.similarity

        def emit_pairs(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            ids = batch["doc_id"]
            for left, right, jaccard in find_verified_pairs(batch, bounds, similarity):
                yield pa.record_batch(
                    {"a": ids.take(left), "b": ids.take(right), "jaccard": jaccard}
                )

        schema = "a bigint, b bigint, jaccard double"
        pairs = map_groups(
            self._block_tiles(), ["low", "high"], emit_pairs, schema, ["part"]
        )
        ordered_pairs = pairs.selectExpr("sort_array(array(a, b)) AS ids", "jaccard")
        return ordered_pairs.selectExpr(
            "ids[0] AS left_id", "ids[1] AS right_id", "jaccard"
        )

    def _link_summaries(self) -> DataFrame:
        """Return each linked ``node`` per tile batch, with its linked document count and local component ``hub``."""
        similarity = self.similarity

        def summarize_links(
            batch: pa.RecordBatch, bounds: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            node = batch["node"].to_numpy()
            n_copies = batch["n_copies"].to_numpy()
            for left, right, _ in find_verified_pairs(batch, bounds, similarity):
                nodes, endpoints = np.unique(
                    node[np.concatenate([left, right])], return_inverse=True
                )
                n_linked = np.bincount(
                    endpoints, n_copies[np.concatenate([right, left])]
                ).astype(np.int64)
                hubs = nodes[label_components(len(nodes), *np.split(endpoints, 2))]
                yield pa.record_batch(
                    {"node": nodes, "hub": hubs, "n_linked": n_linked}
                )

        schema = "node bigint, hub bigint, n_linked bigint"
        return map_groups(
            self._block_tiles(), ["low", "high"], summarize_links, schema, ["part"]
        )

    def _settled_links(self) -> DataFrame:
        """Return the links within each core in the schema of `_link_summaries`, using ``core_id`` as the hub."""
        core_totals = Lookup.of(
            self.settled.groupBy("core_id").agg(F.expr("sum(n_copies) AS n_documents"))
        )
        members = core_totals.join_to_stored(self.settled, ["core_id"])
        return members.selectExpr(
            "node", "core_id AS hub", "n_documents - n_copies AS n_linked"
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc`` key, the ``first`` key in its class (connected component), and its ``n_links``.

        If texts were settled by `all_connected`, the classes are exact but ``n_links`` is an upper bound.
        """
        links = self._link_summaries()
        links = self.store(
            links if self.settled is None else links.union(self._settled_links())
        )
        linked = links.groupBy("node").agg(
            F.expr("sum(n_linked) AS n_linked"), F.expr("min(hub) AS root")
        )
        linked = self.store(
            self.texts.select("node", "digest", "doc").join(linked, "node")
        )
        # Most classes have a single hub. Only texts with multiple hubs add edges between local components.
        hub_edges = (
            links.join(linked, "node")
            .where("hub <> root")
            .selectExpr("hub AS a", "root AS b")
            .distinct()
        )
        hub_edges, metrics = materialize_with_metrics(
            hub_edges, self.store, n_edges="count(*)"
        )
        linked = component_roots(linked, hub_edges, metrics["n_edges"])
        components = self.store(
            linked.groupBy("root").agg(
                F.expr("min(doc) AS first"), F.expr("count(*) AS count")
            )
        )
        linked = salted_join(linked, components, ["root"], components).select(
            "digest", "first", "n_linked"
        )
        texts = self.texts.join(linked.hint("merge"), "digest", "left")
        output_exprs = (
            "coalesce(first, doc) AS first",
            "n_copies - 1 + coalesce(n_linked, 0) AS n_links",
        )
        return self.for_rows(self.store(texts.selectExpr("digest", *output_exprs)))

    def for_rows(self, texts: DataFrame) -> DataFrame:
        """Join materialized per-text results back to each input row's ``doc`` key on ``digest``."""
        digest_counts = self.texts.selectExpr("digest", "n_copies AS count")
        return salted_join(
            self.rows.select("doc", "digest"), texts, ["digest"], digest_counts
        )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of distinct texts and a mapping from documents to texts.

    A text is identified by its smallest document id. The pairs have ``left_id``, ``right_id`` and the
    exact ``jaccard`` similarity. The mapping has each row's ``doc_id`` and ``text_id``.
    """
    with workspace(docs.sparkSession) as store:
        similarity_join = _SimilarityJoin(docs, similarity, store)
        members = similarity_join.for_rows(
            similarity_join.texts.selectExpr("digest", "doc.doc_id AS text_id")
        )
        return write_table(similarity_join.pairs()), write_table(
            members.select("doc.doc_id", "text_id")
        )


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` to other rows, and ``class_id`` (the smallest id in its component)."""
    with workspace(docs.sparkSession) as store:
        classes = _SimilarityJoin(docs, similarity, store, all_linked).classes()
        return write_table(
            classes.selectExpr("doc.doc_id", "first.doc_id AS class_id", "n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one unchanged row per similarity class: the one with the smallest id, with nulls first."""
    with workspace(docs.sparkSession) as store:
        classes = _SimilarityJoin(docs, similarity, store, all_connected).classes()
        duplicates = write_table(classes.where("doc <> first").select("doc"))
    return (
        with_doc_key(docs)
        .dropDuplicates(["doc"])
        .join(duplicates, "doc", "left_anti")
        .select("row.*")
    )
