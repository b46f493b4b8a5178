"""Near-duplicate document detection with MinHash LSH banding.

Documents with identical shingle sets are first deduplicated to one representative. Representatives that share a band
are compared in bounded-size tiles: first by signature, then by full shingle set, fetching only the candidates' texts.
Tiles emit spanning edges rather than all pairs, and alternating large-star and small-star steps find the components.

Buckets are never truncated. A bucket too large for one tile is first compared within random blocks, which connects
large clusters of near-duplicates in linear time. Counting each member's group-exclusive shingles then prunes, exactly
and also in linear time, documents that only share boilerplate. The remaining pairs are compared block against block.
Joins on potentially skewed keys get a dedicated shuffle on both sides so that adaptive query execution can split them.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymart import folders
from tallymart.llm.minhash import SHINGLE_STATS_SCHEMA, SKETCH_SCHEMA, MinHash
from tallymart.llm.stars import find_connected_components
from tallymart.llm.workers import map_texts
from tallymart.scaling.staging import materialize

BLOCK_SIZE = 256
# Blocks are assigned independently for each band, so two per document are enough to connect them all.
SAMPLED_BUCKETS = 2
MAX_DOC_ID = 2**63 - 1


def find_near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its connected component).

    Null texts and texts without words never match. Rows with duplicate ids are each matched on their own text.
    Null ids sort last, so ``component_id`` is null only if every id in the group is null. Other columns are
    ignored. The result does not depend on ``block_size``.
    """
    assignments = _assign_components(docs, method, block_size)
    return assignments.select(
        "doc_id",
        "n_shingles",
        F.nullif("component.id", F.lit(MAX_DOC_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = MinHash(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`, with all its columns.

    Ties between different texts are broken by hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    duplicates = (
        _assign_components(docs, method, block_size)
        .filter("node != component")
        .select("node.*")
    )
    keyed_docs = docs.select(
        _node_key().alias("node"), F.struct("*").alias("row")
    ).select("node.*", "row")
    return (
        keyed_docs.join(duplicates, ["id", "key"], "left_anti")
        .dropDuplicates(["id", "key"])
        .select("row.*")
    )


def _node_key() -> Column:
    """Build a composite key that identifies a row and orders it within its group, even with null or duplicate ids."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("doc_id", "text").alias("key"))


def _assign_components(docs: DataFrame, method: MinHash, block_size: int) -> DataFrame:
    """Materialize each row's ``node`` and ``component``, and clean up all other scratch data."""
    spark = docs.sparkSession
    result_folder = folders.scratch(spark, "near-duplicates")
    with folders.scratch_scope():
        sketch = map_texts(spark, method.sketches, SKETCH_SCHEMA).alias("sketch")
        doc_sketches = materialize(
            docs.select("doc_id", _node_key().alias("node"), sketch).select(
                "doc_id", "node", "sketch.*"
            )
        )
        # Downstream tables are smaller than the corpus, so none needs more files than the corpus scan had tasks.
        files = max(
            len(doc_sketches.inputFiles()), spark.sparkContext.defaultParallelism
        )
        first_doc = F.min(F.struct("node", "n_shingles", "signature")).alias("first")
        distinct_sets = (
            doc_sketches.filter("n_shingles > 0")
            .groupBy("set_key")
            .agg(first_doc, F.count("*").alias("copies"))
        )
        representatives = materialize(
            distinct_sets.select(
                "set_key", "copies", "first.node.key", "first.*"
            ).coalesce(files)
        )

        components = _find_components(docs, representatives, method, block_size, files)
        duplicate_sets = representatives.join(components, "node", "left").filter(
            "copies > 1 OR component IS NOT NULL"
        )
        assignments = doc_sketches.join(
            duplicate_sets.select(
                "set_key", F.coalesce("component", "node").alias("leader")
            ),
            "set_key",
            "left",
        )
        component = F.coalesce("leader", "node").alias("component")
        return materialize(
            assignments.select("doc_id", "n_shingles", "node", component).coalesce(
                files
            ),
            result_folder,
        )


def _find_components(
    docs: DataFrame,
    representatives: DataFrame,
    method: MinHash,
    block_size: int,
    files: int,
) -> DataFrame:
    """Return the ``component`` of each representative ``node`` that is connected to a smaller node."""
    banded = representatives.select(
        "key", F.posexplode(method.band_keys("signature")).alias("band", "bucket")
    )
    bucket_sizes = (
        banded.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    block_counts = materialize(
        bucket_sizes.select(
            "bucket", F.ceil(F.col("size") / block_size).alias("blocks")
        ).coalesce(files)
    )
    members = materialize(banded.join(block_counts, "bucket").coalesce(files))
    large_bucket_members = members.filter("blocks > 1")

    signatures = representatives.select("key", "n_shingles", "signature")
    candidates = materialize(
        _screen_candidates(
            _build_initial_tiles(members).join(signatures, "key"), method
        ).coalesce(files)
    )
    keys_to_fetch = (
        candidates.select("key").union(large_bucket_members.select("key")).distinct()
    )
    texts = docs.select(_node_key().alias("node"), "text").withColumn(
        "key", F.col("node.key")
    )
    texts = materialize(
        texts.join(keys_to_fetch, "key", "left_semi")
        .dropDuplicates(["key", "node"])
        .coalesce(files)
    )
    components = find_connected_components(
        _verify_candidates(candidates, texts, method), files
    )
    if large_bucket_members.isEmpty():
        return components

    unresolved = materialize(
        large_bucket_members.join(
            _find_unresolved_members(
                large_bucket_members, components, representatives, texts, method
            ),
            "key",
        ).coalesce(files)
    )
    remaining_candidates = _screen_candidates(
        _remaining_tiles(unresolved, signatures, block_size, files), method
    )
    return find_connected_components(
        components.union(_verify_candidates(remaining_candidates, texts, method)), files
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small bucket, and one per random block of each document's first few large buckets."""
    bucket_rank = F.row_number().over(Window.partitionBy("key").orderBy("band"))
    sampled = (
        members.filter("blocks > 1")
        .withColumn("nth", bucket_rank)
        .filter(F.col("nth") <= SAMPLED_BUCKETS)
        .drop("nth")
    )
    # Assign sampled rows to band 0, because a pair that shares an earlier band may not have shared a block in it.
    tile_members = members.filter("blocks = 1").unionByName(
        sampled.withColumn("band", F.lit(0))
    )
    block = F.pmod(F.xxhash64("key", "bucket"), "blocks").alias("block")
    tiles = tile_members.groupBy("band", "bucket", block).agg(
        F.sort_array(F.collect_list("key")).alias("keys")
    )
    # Deduplicate tiles, since the same few documents usually collide in many bands.
    distinct_tiles = tiles.groupBy("keys").agg(F.min("band").alias("band"))
    tile_rows = distinct_tiles.select(
        F.xxhash64("keys").alias("tile"), "band", F.explode("keys").alias("key")
    )
    return tile_rows.withColumns({"side": F.col("key"), "group": F.col("key")})


def _find_unresolved_members(
    large_bucket_members: DataFrame,
    components: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    method: MinHash,
) -> DataFrame:
    """Return the ``key`` and ``group`` of large-bucket members that could still match another group.

    Shingles exclusive to one group cannot contribute to a cross-group intersection. A member is ``distinctive`` if it
    has too many of them to match another distinctive member, and is dropped if it has too many to match any member.
    """
    known_groups = components.select("node.key", F.col("component.key").alias("group"))
    members = (
        representatives.select("key", "n_shingles")
        .join(large_bucket_members.select("key").distinct(), "key")
        .join(known_groups, "key", "left")
    )
    members = members.withColumn("group", F.coalesce("group", "key"))
    shingle_stats = members.join(texts, "key").select("group", "text")
    shingle_stats = shingle_stats.mapInArrow(
        lambda batches: chain.from_iterable(map(method.holders, batches)),
        SHINGLE_STATS_SCHEMA,
    )
    shingle_groups = shingle_stats.groupBy("shingle").agg(
        F.min("group_min").alias("group"),
        F.max("group_max").alias("last"),
        F.sum("group_count").alias("count"),
    )
    exclusive_counts = (
        shingle_groups.filter("group = last")
        .groupBy("group", "count")
        .agg(F.count("*").alias("private"))
    )
    group_wide_counts = exclusive_counts.join(
        members.groupBy("group").count(), ["group", "count"]
    )

    max_overlap = F.col("n_shingles") - F.zeroifnull("private")
    size = F.col("n_shingles")
    percent = method.percent
    candidates = members.join(group_wide_counts, "group", "left").filter(
        100 * max_overlap >= percent * size
    )
    return candidates.select(
        "key",
        "group",
        ((100 + percent) * max_overlap < 2 * percent * size).alias("distinctive"),
    )


def _remaining_tiles(
    members: DataFrame, signatures: DataFrame, block_size: int, files: int
) -> DataFrame:
    """Build tiles for all pairs in each large bucket, except within its largest group or between distinctive members."""
    group_sizes = members.groupBy("bucket", "group", "distinctive").agg(
        F.count("*").alias("size")
    )
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.expr("max(if(distinctive, NULL, struct(size, group))) AS core"),
        F.expr("sum(if(distinctive, 0, size)) AS plain"),
        F.expr("sum(if(distinctive, size, 0)) AS distinctive"),
    )
    unresolved_buckets = bucket_stats.filter(
        "plain + distinctive > core.size"
    ).selectExpr(
        "bucket",
        "core.group AS core",
        f"ceil(core.size / {block_size}) AS core_blocks",
        f"ceil((plain - core.size) / {block_size}) AS stray_blocks",
        f"ceil(distinctive / {block_size}) AS distinctive_blocks",
    )

    # Block id order: the largest group (negative ids), other non-distinctive members, then distinctive members.
    block = F.expr(
        """CASE WHEN distinctive THEN stray_blocks + pmod(xxhash64(key, bucket), distinctive_blocks)
                WHEN group = core THEN -1 - pmod(xxhash64(key, bucket), core_blocks)
                ELSE pmod(xxhash64(key, bucket), stray_blocks) END"""
    )
    last_paired_block = F.expr(
        "stray_blocks + if(distinctive, 0, distinctive_blocks) - 1"
    )
    paired_blocks = F.sequence(
        F.expr("if(block < 0, 0, -core_blocks)"), last_paired_block
    )
    block_members = members.join(
        materialize(unresolved_buckets.coalesce(files)), "bucket"
    ).withColumn("block", block)
    # Join signatures before exploding members into tiles, so that the replicated rows are shuffled only once.
    tile_rows = block_members.join(signatures, "key").withColumn(
        "opposite", F.explode(paired_blocks)
    )
    return tile_rows.select(
        F.xxhash64(
            "bucket", F.least("block", "opposite"), F.greatest("block", "opposite")
        ).alias("tile"),
        "band",
        "key",
        F.expr("if(block = opposite, key, block) AS side"),
        "group",
        "n_shingles",
        "signature",
    )


def _screen_candidates(tiles: DataFrame, method: MinHash) -> DataFrame:
    return tiles.groupBy("tile", "band").applyInArrow(
        lambda tile: method.screen(tile), tiles.schema
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    node_type = texts.schema["node"].dataType
    edge_schema = StructType().add("node", node_type).add("partner", node_type)
    return (
        tiles.join(texts, "key")
        .groupBy("tile", "band")
        .applyInArrow(lambda tile: method.confirm(tile), edge_schema)
    )
