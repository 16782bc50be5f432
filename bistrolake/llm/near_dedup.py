"""Near-duplicate detection using circulant MinHash LSH, verified by exact Jaccard similarity.

Documents with identical shingle sets collapse into one *node*, and only nodes that share an LSH
bucket become candidates. Buckets are never expanded into all pairs:

1. Each node is compared with one central node from its buckets. This connects a large cluster of
   near duplicates with one comparison per member.
2. Buckets that still span several components are split into tiles of bounded size, where members
   outside the largest component are compared with the rest. Sketches filter out almost all of
   these pairs with no false negatives. A few spanning forests of the remaining pairs are verified,
   and more are tried only where those fail.
3. Before a bucket is split into very many tiles, as happens with templated pages, its shingles are
   counted. Nodes with too many unique shingles cannot match each other, so their pairs are skipped.
"""

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from bistrolake.llm.batches import as_list, text_slices
from bistrolake.llm.frames import (
    DOC_KEY_COLUMNS,
    SaltedGroups,
    pack_with_doc_key,
    limit_arrow_batch_size,
    materialize,
    unpack_rows,
)
from bistrolake.llm.shingles import CirculantMinHash, Similarity, Sketch
from bistrolake.primitives.components import connected_components, with_component
from bistrolake.primitives.joins import skew_join
from bistrolake.primitives.parallel import spread
from bistrolake.primitives.ranking import top_k_per_group

TILE_SIDE = 256

# Initial limit on spanning forests per tile, and its growth factor on each later pass.
_FORESTS_FACTOR = 16
# Beyond this many tiles, counting the shingles of a bucket is cheaper than comparing its members.
_MANY_TILES = 32
_OUTLIER_GROUP = -1


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row.

    `component_id` is the minimum id in the connected component, with nulls sorted last. `kept`
    marks exactly one row with that id per component, even if the row is duplicated. Null texts and
    texts with no words never match. `tile_side` bounds the work per task without affecting results.
    """
    return _build_groups(docs, similarity, tile_side).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks as `kept`, deduplicated by id and text."""
    kept_keys = materialize(
        _build_groups(docs, similarity, TILE_SIDE)
        .filter("kept")
        .select(*DOC_KEY_COLUMNS)
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    unique_docs = top_k_per_group(
        pack_with_doc_key(docs), DOC_KEY_COLUMNS, [tiebreaker], 1
    )
    return unpack_rows(unique_docs.join(kept_keys, DOC_KEY_COLUMNS, "left_semi"))


def _build_groups(docs: DataFrame, similarity: Similarity, tile_side: int) -> DataFrame:
    texts = pack_with_doc_key(docs).selectExpr(
        *DOC_KEY_COLUMNS, "bigint(row.doc_id) AS doc_id", "row.text"
    )
    by_digest = SaltedGroups(
        materialize(_compute_signatures(texts, similarity)), ["digest"], "row_no"
    )
    nodes = by_digest.summary(
        f"min(struct({', '.join(DOC_KEY_COLUMNS)}, row_no, doc_id)) AS head",
        "count(*) AS n_copies",
        "first(n_shingles) AS size",
        "first(buckets) AS buckets",
    )
    nodes = materialize(
        nodes.filter("digest IS NOT NULL").withColumn("node", col("head.row_no"))
    )
    candidates = materialize(_find_candidates(nodes, texts, similarity))

    components = SaltedGroups(
        _label_components(candidates, similarity, tile_side), ["component"], "node"
    )
    canonical = components.attach(components.summary("min(head) AS winner")).select(
        "node", "winner"
    )
    assignments = nodes.join(canonical, "node", "left").filter(
        "n_copies > 1 OR winner IS NOT NULL"
    )
    assignments = assignments.selectExpr(
        "digest", "salts", "coalesce(winner, head) AS winner"
    )
    return by_digest.attach(assignments, "left").selectExpr(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_shingles",
        "coalesce(winner.doc_id, doc_id) AS component_id",
        "coalesce(winner.row_no = row_no, true) AS kept",
    )


def _compute_signatures(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each text with the size, digest and LSH buckets of its shingle set."""
    limit_arrow_batch_size(texts.sparkSession)

    @arrow_udf("n_shingles long, digest binary, buckets array<long>")
    def compute_signature(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        minhash = CirculantMinHash(similarity)
        for chunk in text_slices(batches):
            shingle_sets = list(similarity.hashed_sets(chunk))
            digests = [
                xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets
            ]
            buckets = [minhash.buckets(s) if len(s) else None for s in shingle_sets]
            columns = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "buckets": pa.array(buckets, pa.list_(pa.int64())),
            }
            yield pa.record_batch(columns).to_struct_array()

    row_no = monotonically_increasing_id().alias("row_no")
    return texts.withColumn("signed", compute_signature("text")).select(
        *DOC_KEY_COLUMNS, "doc_id", "signed.*", row_no
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the nodes that have shared `buckets`, with their `text`, `sketch` and `centrality`."""

    @arrow_udf("binary")
    def compute_bitmap(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_slices(batches):
            yield pa.array(
                map(Sketch.bitmap, similarity.hashed_sets(chunk)), pa.binary()
            )

    members = nodes.selectExpr("node", "explode(buckets) AS bucket")
    colliding_nodes = (
        SaltedGroups(members, ["bucket"], "node")
        .shared()
        .groupBy("node")
        .agg(expr("collect_list(bucket) AS buckets"), expr("sum(n_rows) AS centrality"))
        .join(
            nodes.select(
                "node", "head", "size", *(f"head.{name}" for name in DOC_KEY_COLUMNS)
            ),
            "node",
        )
    )
    candidates = texts.join(
        materialize(colliding_nodes), DOC_KEY_COLUMNS
    ).dropDuplicates(["node"])
    sketch = struct("size", compute_bitmap("text").alias("bitmap")).alias("sketch")
    return candidates.select("node", "head", "buckets", "centrality", "text", sketch)


def _label_components(
    candidates: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    """Label each candidate with its connected component, returning `(node, head, component)`."""
    matches = _verify_pairs(
        _central_pairs(candidates, similarity), candidates, similarity
    )
    edges = matches.selectExpr("node AS a", "partner AS b")
    labels = materialize(with_component(candidates.drop("text"), "node", edges))
    max_forests, pending_buckets = 1, None
    while pending_buckets is None or not pending_buckets.isEmpty():
        max_forests *= _FORESTS_FACTOR
        members = labels.selectExpr(
            "node",
            "component",
            "component AS party",
            "sketch",
            "explode(buckets) AS bucket",
        )
        if pending_buckets is not None:
            members = skew_join(members, pending_buckets, ["bucket"], "left_semi")
        bucket_splits = _split_buckets(members, tile_side)
        oversized_buckets = bucket_splits.filter(
            f"n_outer * (n_outer + n_main) > {_MANY_TILES}"
        )
        if not oversized_buckets.isEmpty():
            members = _separate_outliers(
                members, oversized_buckets, candidates, similarity
            )
            bucket_splits = _split_buckets(members, tile_side)
        pairs = materialize(
            _select_candidate_pairs(
                _tiles(members, bucket_splits), similarity, max_forests
            )
        )
        matches = _verify_pairs(
            pairs.drop("bucket", "is_last").distinct(), candidates, similarity
        )

        component_map = connected_components(matches)
        labels = _relabel_components(labels, component_map, "component")
        last_forests = _relabel_components(
            pairs.filter("is_last"), component_map, "a", "b"
        )
        pending_buckets = last_forests.filter("a != b").select("bucket").distinct()
    return materialize(labels.select("node", "head", "component"))


def _relabel_components(
    df: DataFrame, component_map: DataFrame, *columns: str
) -> DataFrame:
    for column in columns:
        joined = skew_join(df, component_map.toDF(column, "merged"), [column], "left")
        df = joined.withColumn(column, coalesce("merged", column)).drop("merged")
    return df


def _central_pairs(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each `node` with at most one `partner` from the central nodes of its buckets.

    The partner is the most central of those that pass the sketch filter.
    """

    @arrow_udf("boolean")
    def may_match(sketches: pa.Array, other_sketches: pa.Array) -> pa.Array:
        scores = map(
            similarity.closeness,
            _decode_sketches(sketches),
            _decode_sketches(other_sketches),
        )
        return pa.array([score > 0 for score in scores], pa.bool_())

    members = candidates.selectExpr("node", "centrality", "explode(buckets) AS bucket")
    buckets = SaltedGroups(members, ["bucket"], "node")
    pairs = (
        buckets.attach(buckets.summary("max(struct(centrality, node)) AS centre"))
        .filter("node != centre.node")
        .selectExpr("node", "centre.node AS partner", "centre.centrality")
        .distinct()
    )
    with_sketches = _join_pair_values(pairs, candidates, "sketch")
    filtered_pairs = with_sketches.filter(may_match("sketch", "other")).drop(
        "sketch", "other"
    )
    return top_k_per_group(
        filtered_pairs, ["node"], [desc("centrality"), desc("partner")], 1
    )


def _separate_outliers(
    members: DataFrame,
    crowded: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """In oversized (`crowded`) buckets, group outliers into one `party` and drop unmatchable nodes.

    A node's unique shingles bound the size of any set it can match. An *outlier* can only match a
    set smaller than its own, so two outliers never match.
    """

    @arrow_udf("array<long>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in text_slices(batches):
            shingle_sets = [
                hashes.view(np.int64) for hashes in similarity.hashed_sets(chunk)
            ]
            yield pa.array(shingle_sets, pa.list_(pa.int64()))

    oversized, regular = (
        skew_join(members, crowded, ["bucket"], how) for how in ("semi", "anti")
    )
    unique_shingle_counts = materialize(
        spread(candidates.join(oversized.select("node").distinct(), "node"), "node")
        .select(
            "node", explode(hash_shingles.asNondeterministic()("text")).alias("shingle")
        )
        .groupBy("shingle")
        .agg(expr("min(node) AS node"), expr("count(*) AS n_nodes"))
        .filter("n_nodes = 1")
        .groupBy("node")
        .agg(expr("count(*) AS n_own"))
    )
    percent = similarity.percent
    max_size = f"{100 + percent} * (sketch.size - coalesce(n_own, 0)) DIV {percent} - sketch.size"
    oversized = (
        oversized.join(unique_shingle_counts, "node", "left")
        .withColumn("largest_partner", expr(max_size))
        .withColumn(
            "party", expr(f"IF(largest_partner < sketch.size, {_OUTLIER_GROUP}, party)")
        )
    )
    buckets = SaltedGroups(oversized, ["bucket"], "node")
    min_sizes = buckets.summary(
        f"min(IF(party = {_OUTLIER_GROUP}, NULL, sketch.size)) AS smallest"
    )
    matchable = buckets.attach(min_sizes).filter("largest_partner >= smallest")
    return materialize(matchable.select(*members.columns)).unionByName(regular)


def _split_buckets(members: DataFrame, side: int) -> DataFrame:
    """Compute block counts for buckets that contain more than one group (`party`).

    Members of the same group need no comparison. A small bucket is a single block. In a larger one,
    the largest group (`main`) gets `n_main` blocks, after the `n_outer` blocks for all others.
    """
    return materialize(
        SaltedGroups(members, ["bucket"], "node")
        .summary("count(*) AS n_rows", split_by=["party"])
        .groupBy("bucket")
        .agg(
            expr("bit_or(salts) AS salts"),
            expr("max(struct(n_rows, party)) AS main"),
            expr("sum(n_rows) AS n_rows"),
        )
        .filter("n_rows > main.n_rows")
        .selectExpr(
            "bucket",
            "salts",
            "main.party AS main",
            f"ceil((n_rows - main.n_rows) / {side}) AS n_outer",
            f"IF(n_rows > {side}, ceil(main.n_rows / {side}), 0) AS n_main",
        )
    )


def _tiles(members: DataFrame, divided: DataFrame) -> DataFrame:
    """Collect `members` into one row per pair of a bucket's blocks that may contain a new match."""
    block = "IF(party = main AND n_main > 0, n_outer + pmod(lot, n_main), pmod(lot, n_outer))"
    paired_block = "explode(sequence(0, n_outer - 1 + IF(block < n_outer, n_main, 0)))"
    member = "struct(node, component, party, block, facing, sketch)"
    return (
        SaltedGroups(members, ["bucket"], "node")
        .attach(divided)
        .withColumn("lot", F.hash("node"))
        .withColumn("block", expr(block))
        .withColumn("facing", expr(paired_block))
        .withColumn(
            "tile", expr("struct(least(block, facing), greatest(block, facing))")
        )
        .transform(spread, "bucket", "tile")
        .groupBy("bucket", "tile")
        .agg(expr(f"collect_list({member}) AS members"))
        .drop("tile")
    )


def _select_candidate_pairs(
    tiles: DataFrame, similarity: Similarity, max_forests: int
) -> DataFrame:
    """Select each tile's most likely pairs as spanning forests over their components `a` and `b`.

    The forest flagged `is_last` connects the endpoints of every omitted pair, so those pairs are
    redundant once the endpoints of each of its edges are in the same component.
    """
    column_names = ["bucket", "node", "partner", "a", "b", "is_last"]

    def generate_tile_pairs(bucket: int, members: pa.StructArray) -> Iterator[tuple]:
        *columns, sketches = members.flatten()
        nodes, components, groups, blocks, paired_blocks = (
            column.to_numpy() for column in columns
        )
        pair_mask = (groups[:, None] < groups) & (paired_blocks[:, None] == blocks)
        forests: list[dict] = []
        for i, j in similarity.likely_pairs(_decode_sketches(sketches), pair_mask):
            a, b = components[i], components[j]
            forest_index = (
                _add_forest_edge(forests, max_forests, a, b) if a != b else None
            )
            if forest_index is not None:
                yield bucket, nodes[i], nodes[j], a, b, forest_index == max_forests - 1

    def generate_pair_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, members in zip(
                as_list(batch["bucket"]), batch["members"], strict=True
            ):
                if pairs := list(generate_tile_pairs(bucket, members.values)):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*pairs))), column_names
                    )

    schema = "bucket long, node long, partner long, a long, b long, is_last boolean"
    return tiles.mapInArrow(generate_pair_batches, schema)


def _add_forest_edge(
    forests: list[dict], max_forests: int, a: int, b: int
) -> int | None:
    """Add an edge to the first forest where it creates no cycle; return that index, or None."""

    def find(parents: dict, node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    index = bisect_left(
        forests, True, key=lambda parents: find(parents, a) != find(parents, b)
    )
    if index == max_forests:
        return None
    if index == len(forests):
        forests.append({})
    forests[index][find(forests[index], a)] = find(forests[index], b)
    return index


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the similarity threshold."""

    @arrow_udf("boolean")
    def is_match(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        text_lists = (
            as_list(column.cast(pa.binary())) for column in (texts, other_texts)
        )
        return pa.array(map(similarity.links, *text_lists), pa.bool_())

    return (
        _join_pair_values(pairs, candidates, "text")
        .filter(is_match("text", "other"))
        .drop("text", "other")
    )


def _join_pair_values(
    pairs: DataFrame, candidates: DataFrame, column: str
) -> DataFrame:
    """Join `column` onto both sides of each pair, aliasing the partner's value as `other`."""
    values = candidates.select("node", column)
    with_node_value = skew_join(pairs, values, ["node"])
    return skew_join(with_node_value, values.toDF("partner", "other"), ["partner"])


def _decode_sketches(column: pa.StructArray) -> list[Sketch]:
    return list(map(Sketch, *map(as_list, column.flatten())))
