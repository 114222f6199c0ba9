"""Near-duplicate clustering using an exact Jaccard similarity join on word shingles.

This is a grouped prefix-filter join (Bouros, Ge and Mamoulis, 2012). Shingles are ordered by corpus
frequency, and sets with the same size and prefix are grouped. Pairs of groups are pruned by length,
positional and bit-sketch filters, and only the remaining candidates are expanded to member pairs
and verified.

Clustering needs no edge between documents that are already connected. Each group is therefore first
compared with a single hub, which resolves large clusters of near duplicates in linear time. The
join then covers every pair that still spans two clusters.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm import components, corpus
from starsift.llm.kernels.prefixes import (
    SKETCH_WORDS,
    count_tokens,
    grade_tokens,
    profile_sets,
)
from starsift.llm.steps import IntermediateStore
from starsift.plans.joins import replicate_for_salts
from starsift.plans.sizing import task_count
from starsift.plans.top import top_n_per_group

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80

# Target bytes of text per document shard (the ``sheet`` column) and per shingle bucket.
SHEET_BYTES = 3 * 1024 * 1024
BUCKET_BYTES = 12 * 1024 * 1024

# The self-join on each token is salted into tiles of about this many groups per side.
TILE_ROWS = 512

# Candidates verified per set in the first iteration. The limit is squared until none remain.
FIRST_PARTNERS = 32

_COUNTS_SCHEMA = "sheet long, bucket long, keys binary, counts binary"
_GRADES_SCHEMA = "sheet long, bucket long, grades binary"
_SETS_SCHEMA = (
    "set_id long, digest binary, doc_id long, size long, blanks long, group binary, "
    "prefix array<long>, sketch array<long>, shared array<long>"
)


def cluster_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its
    set of shingles, identified by 64-bit hashes; a text shorter than ``shingle_size`` words is one
    shingle. Two documents are connected if their Jaccard similarity is at least ``percent``
    percent. ``component_id`` is the smallest ``doc_id`` in the connected component.

    Null, empty and blank texts have no shingles and match nothing. Texts are not truncated. Rows
    with duplicate ids are separate documents. Null ids are ignored when taking the minimum, so
    ``component_id`` is null only if every id in the cluster is null. Other columns are ignored.
    """
    return _compute_clusters(docs, shingle_size, percent).drop("digest")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep one copy of the document with the smallest id in each cluster, preserving all columns.

    See ``cluster_near_duplicates``. A cluster with only null ids keeps one row per distinct text.
    """
    clusters = _compute_clusters(docs, shingle_size, percent)
    join_key = F.struct("doc_id", "digest").alias("key")
    canonical_keys = clusters.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select(join_key)
    keyed_docs = docs.select(
        F.struct(corpus.doc_id(), corpus.text_digest()).alias("key"),
        F.struct("*").alias("row"),
    )
    deduplicated = top_n_per_group(
        keyed_docs, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(canonical_keys.distinct(), "key", "semi").select("row.*")


def _compute_clusters(docs: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    if not 0 < percent <= 100 or shingle_size < 1:
        raise ValueError(
            "percent must lie between 1 and 100, and a shingle needs a word"
        )
    with IntermediateStore(docs.sparkSession) as steps:
        sets = _build_set_profiles(docs, shingle_size, percent, steps)
        roots = _find_connected_components(
            sets.filter(F.col("group").isNotNull()), percent, steps
        )
        texts = sets.select("set_id", "digest", "doc_id", "size")
        texts = components.with_root(texts, "set_id", roots, "root")
        min_doc_ids = steps.store(
            texts.groupBy("root").agg(F.min("doc_id").alias("smallest"))
        )
        clusters = texts.drop("doc_id").join(min_doc_ids, "root")
        component_id = F.when(F.col("size") > 0, F.col("smallest")).otherwise(
            F.col("doc_id")
        )
        clustered_docs = docs.select(corpus.doc_id(), corpus.text_digest()).join(
            clusters, "digest"
        )
        columns = {"n_shingles": F.col("size"), "component_id": component_id}
        return steps.keep(
            clustered_docs.withColumns(columns).select("doc_id", *columns, "digest")
        )


def _build_set_profiles(
    docs: DataFrame, shingle_size: int, percent: int, steps: IntermediateStore
) -> DataFrame:
    """Build one shingle-set profile per distinct text. See ``profile_sets`` for the columns."""
    texts = docs.select(corpus.doc_id(), corpus.text_digest(), corpus.text_bytes())
    texts = top_n_per_group(texts, ["digest"], [F.asc_nulls_last("doc_id")], 1).drop(
        "place"
    )
    texts, total_bytes = steps.store_and_measure(
        texts, F.sum(F.length("text") + F.length("digest"))
    )
    num_shards, num_buckets = (
        max(1, math.ceil(total_bytes / target_bytes))
        for target_bytes in (SHEET_BYTES, BUCKET_BYTES)
    )

    sharded = texts.withColumn("sheet", F.pmod(F.xxhash64("digest"), F.lit(num_shards)))
    sharded = sharded.repartition(
        min(num_shards, task_count(docs.sparkSession)), "sheet"
    ).groupBy("sheet")
    counts = sharded.applyInArrow(
        lambda shard: count_tokens(shard, shingle_size, num_buckets), _COUNTS_SCHEMA
    )
    grades = counts.groupBy("bucket").applyInArrow(grade_tokens, _GRADES_SCHEMA)
    return steps.store(
        sharded.cogroup(grades.groupBy("sheet")).applyInArrow(
            lambda shard, shard_grades: profile_sets(
                shard, shard_grades, shingle_size, num_buckets, percent
            ),
            _SETS_SCHEMA,
        )
    )


def _find_connected_components(
    sets: DataFrame, percent: int, steps: IntermediateStore
) -> DataFrame:
    """Return the node-to-root mapping for the connected components of the similarity graph."""
    edges = _verify_pairs(_hub_candidates(sets, percent, steps), sets, percent)
    roots = components.merge_components(
        components.empty_roots(sets.sparkSession), edges, steps
    )
    members = components.with_root(sets.drop("shared"), "set_id", roots, "root")
    group_pairs = steps.store(
        _find_candidate_group_pairs(
            _cross_cluster_postings(members, percent, steps), percent
        )
    )
    candidate_limit = FIRST_PARTNERS
    while True:
        pairs = _expand_to_member_pairs(
            group_pairs.filter("root_a != root_b"), members, percent
        )
        candidates = top_n_per_group(
            pairs, ["set_a"], ["differing", "set_b"], candidate_limit
        )
        candidates, max_rank = steps.store_and_measure(candidates, F.max("place"))
        if max_rank:
            roots = components.merge_components(
                roots, _verify_pairs(candidates, sets, percent), steps
            )
        if max_rank < candidate_limit:
            return roots
        candidate_limit **= 2
        for root_col in ("root_a", "root_b"):
            group_pairs = components.with_root(group_pairs, root_col, roots, root_col)


def _build_postings(groups: DataFrame, *columns: str) -> DataFrame:
    """Build an inverted index with one row per group and prefix token.

    ``previous`` is the preceding token, and ``rest`` counts the shingles from this token onward.
    """
    previous_tokens = F.concat(F.array(F.lit(None).cast("long")), "prefix")
    tokens = F.arrays_zip(
        F.col("prefix").alias("token"), previous_tokens.alias("previous")
    )
    suffix_size = F.col("size") - F.col("blanks") - F.col("pos")
    exploded = groups.select("*", F.posexplode(tokens)).filter(
        F.col("col.token").isNotNull()
    )
    return exploded.select(
        *columns, "col.token", "col.previous", suffix_size.alias("rest")
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    """Return whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
    return (100 + percent) * overlap >= percent * (size_a + size_b)


def _symmetric_difference_lower_bound() -> Column:
    """Return a lower bound on the symmetric difference of any set in ``a`` and any set in ``b``.

    Shingles counted in ``blanks`` never match. Each sketch bit that is set for all sets on one side
    (``in_all``) and for none on the other (``in_any``) implies at least one more differing shingle.
    """
    bit_counts = (
        F.bit_count(
            F.expr(
                f"a.in_all[{word}] & ~b.in_any[{word}] | b.in_all[{word}] & ~a.in_any[{word}]"
            )
        )
        for word in range(SKETCH_WORDS)
    )
    return reduce(operator.add, bit_counts, F.col("a.blanks") + F.col("b.blanks"))


def _passes_sketch_filter(percent: int) -> Column:
    return (100 + percent) * _symmetric_difference_lower_bound() <= (100 - percent) * (
        F.col("a.size") + F.col("b.size")
    )


def _hub_candidates(
    sets: DataFrame, percent: int, steps: IntermediateStore
) -> DataFrame:
    """Pair each set with its group's leader (smallest ``set_id``) and most frequent hub.

    A token's hub is the set with the fewest shingles rarer than that token. Among near duplicates,
    this is the original document.
    """
    groups = sets.groupBy("group", "size", "blanks", "prefix").agg(
        F.min("set_id").alias("leader")
    )
    postings = _build_postings(groups, "leader", "size")
    hub = F.struct(
        (F.col("size") - F.col("rest")).alias("rarer"), "leader", "size", "rest"
    )
    hubs = steps.store(postings.groupBy("token").agg(F.min(hub).alias("hub")))
    passes_position_filter = _meets_jaccard_threshold(
        F.least("rest", "hub.rest"), F.col("size"), F.col("hub.size"), percent
    )
    top_hubs = (
        postings.join(hubs, "token")
        .filter((F.col("leader") != F.col("hub.leader")) & passes_position_filter)
        .groupBy("leader", F.col("hub.leader").alias("hub"))
        .count()
        .groupBy("leader")
        .agg(F.max(F.struct("count", "hub"))["hub"].alias("hub"))
    )
    group_candidates = groups.select("group", "leader").join(top_hubs, "leader", "left")
    endpoints = {
        "a": F.greatest("set_id", "partner"),
        "b": F.least("set_id", "partner"),
    }
    return (
        sets.join(group_candidates, "group")
        .select("set_id", F.explode(F.array("leader", "hub")).alias("partner"))
        .filter("set_id != partner")
        .select(
            [
                node.alias(name)
                for side, node in endpoints.items()
                for name in (side, f"set_{side}")
            ]
        )
        .distinct()
    )


def _cross_cluster_postings(
    members: DataFrame, percent: int, steps: IntermediateStore
) -> DataFrame:
    """Return the postings, per group and cluster, that could produce a cross-cluster edge.

    Each posting includes its token's largest cluster (``main``) and the size of the salt grid
    (``rows`` by ``columns``) used to join the token's postings outside that cluster with all of its
    postings.
    """

    def merge_sketches(agg_func) -> Column:
        return F.array(
            [agg_func(F.col("sketch")[word]) for word in range(SKETCH_WORDS)]
        )

    groups = steps.store(
        members.groupBy("group", "root", "size", "blanks", "prefix").agg(
            F.min("set_id").alias("leader"),
            merge_sketches(F.bit_and).alias("in_all"),
            merge_sketches(F.bit_or).alias("in_any"),
        )
    )
    postings = _build_postings(groups, "leader", "root", "size")
    suffix_size = F.col("rest")
    size = F.col("size")
    # The smaller set of a similar pair must have a suffix long enough to match a set of equal size.
    eligible_size = F.when(
        _meets_jaccard_threshold(suffix_size, size, size, percent), size
    )
    token_stats = steps.store(
        postings.groupBy("token", "root")
        .agg(F.count("*").alias("count"), F.min(eligible_size).alias("smallest"))
        .groupBy("token")
        .agg(
            F.max(F.struct("count", "root")).alias("main"),
            F.sum("count").alias("total"),
            F.min("smallest").alias("smallest"),
        )
        .filter("total > main.count AND smallest IS NOT NULL")
        .select(
            "token",
            "smallest",
            F.col("main.root").alias("main"),
            F.ceil((F.col("total") - F.col("main.count")) / TILE_ROWS).alias("rows"),
            F.ceil(F.col("total") / TILE_ROWS).alias("columns"),
        )
    )
    candidates = postings.join(token_stats, "token").filter(
        _meets_jaccard_threshold(suffix_size, size, F.col("smallest"), percent)
    )
    return steps.store(candidates.join(groups.drop("root", "size", "prefix"), "leader"))


def _find_candidate_group_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return the cross-cluster group pairs that pass the length, positional and sketch filters."""
    salt_hash = F.xxhash64("leader")
    non_main_postings = postings.filter("root != main").withColumn(
        "row", F.pmod(salt_hash, "rows")
    )
    all_postings = postings.withColumn("column", F.pmod(salt_hash, "columns"))
    a = replicate_for_salts(
        non_main_postings, "leader", F.col("columns"), "column"
    ).alias("a")
    b = replicate_for_salts(all_postings, "leader", F.col("rows"), "row").alias("b")

    is_cross_cluster = F.expr("b.root = b.main OR a.root < b.root")
    # Groups that also share the previous token were already paired on that token.
    is_first_match = F.expr("(a.previous = b.previous) IS NOT TRUE")
    passes_position_filter = _meets_jaccard_threshold(
        F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size"), percent
    )
    return (
        a.join(b, ["token", "row", "column"])
        .filter(
            is_cross_cluster
            & is_first_match
            & passes_position_filter
            & _passes_sketch_filter(percent)
        )
        .select(
            [
                F.struct(f"{side}.group", f"{side}.root").alias(f"of_{side}")
                for side in "ab"
            ]
        )
        .distinct()
        .withColumns({f"root_{side}": F.col(f"of_{side}.root") for side in "ab"})
    )


def _expand_to_member_pairs(
    group_pairs: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    """Expand group pairs into the member pairs that pass the sketch filter."""
    pairs = group_pairs
    for side in "ab":
        sketch_cols = [F.col("sketch").alias(name) for name in ("in_all", "in_any")]
        member_profiles = members.select(
            F.struct("group", "root").alias(f"of_{side}"),
            F.struct("set_id", "size", "blanks", *sketch_cols).alias(side),
        )
        pairs = pairs.join(member_profiles, f"of_{side}")
    return pairs.filter(_passes_sketch_filter(percent)).select(
        _symmetric_difference_lower_bound().alias("differing"),
        *(F.col(f"{side}.set_id").alias(f"set_{side}") for side in "ab"),
        *(F.col(f"root_{side}").alias(side) for side in "ab"),
    )


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return roots ``a`` and ``b`` where ``set_a`` and ``set_b`` pass the exact Jaccard check."""
    for side in "ab":
        join_key, *profile_cols = (
            f"{name}_{side}" for name in ("set", "size", "shared")
        )
        pairs = pairs.join(
            sets.select("set_id", "size", "shared").toDF(join_key, *profile_cols),
            join_key,
        )
    overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
    return pairs.filter(
        _meets_jaccard_threshold(overlap, F.col("size_a"), F.col("size_b"), percent)
    ).select("a", "b")
