"""Group near-duplicate documents using an exact Jaccard join with adaptive prefix filtering.

With shingles ordered from rare to common, two sets that overlap in at least `a` shingles share at
least `m` of their first `size - a + m`. A longer prefix probes more documents but requires more
matches, leaving fewer candidates to verify. Each document uses the `m` with the lowest estimated
cost (Wang, Li and Feng, 2012).

Identical sets are deduplicated before the join. Shingles that occur in few prefixes are self-joined
into candidate pairs. Frequent shingles would produce too many pairs, so the `crowds` module handles
them as dense blocks. Both paths verify against the full sets, so no connection is missed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)

from platewatch.llm.components import connected_components
from platewatch.llm.crowds import link_dense_blocks
from platewatch.llm.documents import doc_key, filter_by_keys, join_with_auto_broadcast
from platewatch.llm.shingles import shingle_prefixes, shingle_sets
from platewatch.operators.joins import lookup_join, salted_join
from platewatch.session import Setting
from platewatch.sources.scratch import materialize, materialize_and_clean_up

# A shingle in more prefixes than this counts as frequent and is excluded from the pairwise join.
MAX_PAIRWISE_DOC_FREQ = Setting("spark.platewatch.llm.pairedHolders", 16)

_MAX_MATCHES = 6


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for each row.

    Each document is represented as a set of 64-bit hashes of its `shingle_words`-word shingles,
    after ASCII lower-casing; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least `min_percent` percent. `component_id` is the smallest `doc_id` in
    the connected component.

    A null or wordless text has an empty set and matches nothing. Rows with null or duplicate IDs
    are treated as separate documents, and `component_id` is null only if no member has an ID. Other
    columns are ignored, and empty input gives an empty result.
    """
    groups = materialize_and_clean_up(
        lambda: _assign_groups(docs, shingle_words, min_percent), "groups"
    )
    return groups.selectExpr(
        "doc_key.doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_key.doc_id, doc_key.doc_id) AS component_id",
        "coalesce(members, 1) AS component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep exactly one full row per `near_duplicate_groups` group: the one with the smallest ID.

    Null IDs sort last, and ties are broken by a hash of the text.
    """
    groups = materialize_and_clean_up(
        lambda: _assign_groups(docs, shingle_words, min_percent), "groups"
    )
    duplicates = groups.filter("node != leader.node")
    deduplicated = filter_by_keys(docs, duplicates, "left_anti")
    leader_duplicates = duplicates.filter("doc_key = leader.doc_key")
    if leader_duplicates.isEmpty():
        return deduplicated
    # The anti-join also drops any leader that shares its key with a duplicate, so restore one copy.
    return deduplicated.union(
        filter_by_keys(docs, leader_duplicates, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _assign_groups(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """Assign each row a `node`, its group's `leader` and `members` count (null for singletons)."""
    texts = docs.select(doc_key().alias("doc_key"), "text")
    prefixes = shingle_prefixes(texts, shingle_words, 100 - min_percent, _MAX_MATCHES)
    nodes = materialize(
        prefixes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    exact_edges = _exact_duplicate_edges(nodes)
    postings = _shared_postings(
        join_with_auto_broadcast(nodes, exact_edges, "node", "left_anti"), min_percent
    )
    roots = connected_components(
        exact_edges.union(
            _verified_edges(texts, nodes, postings, shingle_words, min_percent)
        )
    )

    with_roots = join_with_auto_broadcast(
        nodes.select("node", "doc_key", "size"), roots, "node", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "node"))
    leader = F.min(
        struct(isnull("doc_key.doc_id").alias("lacks_id"), "doc_key", "node")
    )
    leaders = with_roots.groupBy("root").agg(
        leader.alias("leader"), count("*").alias("members")
    )
    leaders = materialize(leaders.filter("members > 1"), "leaders")
    return lookup_join(with_roots, leaders, "root", spread_by="node")


def _exact_duplicate_edges(nodes: DataFrame) -> DataFrame:
    """Return an edge from each duplicate `node` to the smallest node with the same shingle set."""
    signatures = nodes.filter("size > 0").select("node", "signature")
    roots = signatures.groupBy("signature").agg(
        F.min("node").alias("root"), count("*").alias("n")
    )
    roots = materialize(roots.filter("n > 1"), "originals")
    duplicates = lookup_join(signatures, roots, "signature", "inner", "node").filter(
        "node != root"
    )
    return materialize(duplicates.select("node", "root"), "copies")


def _shared_postings(nodes: DataFrame, min_percent: int) -> DataFrame:
    """Return postings for shingles in multiple prefixes, with per-document filter parameters.

    `matches` is the selected m. The cost of an m is the number of postings its prefix probes, plus
    the set size for each candidate. There is at most one candidate per m postings probed.
    """
    postings = nodes.select(
        "node", "size", posexplode("prefix").alias("place", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("size").alias("smallest")
    )
    shingle_stats = materialize(shingle_stats.filter("holders > 1"), "lists")
    key_counts = shingle_stats.selectExpr("shingle", "holders AS row_count")
    shared = salted_join(
        postings, shingle_stats, "shingle", "inner", "node", key_counts
    )

    doc_window = Window.partitionBy("node")
    size, position = col("size"), col("place")
    max_unmatched = expr(f"size * {100 - min_percent} div 100")
    is_frequent = col("holders") > MAX_PAIRWISE_DOC_FREQ.get(nodes.sparkSession)

    def estimate_cost(matches: int) -> Column:
        probes = when(position < max_unmatched + matches, col("holders") - 1)
        total_probes = coalesce(F.sum(probes).over(doc_window), lit(0))
        candidates = when(
            count(probes).over(doc_window) >= matches, total_probes / matches
        )
        cost = total_probes + size * candidates.otherwise(0)
        estimate = struct(cost.alias("cost"), lit(matches).alias("m"))
        return when(size - max_unmatched >= matches, estimate)

    with_filter_params = shared.select(
        "*",
        is_frequent.alias("is_crowded"),
        least(*map(estimate_cost, range(1, _MAX_MATCHES + 1)))["m"].alias("matches"),
        count_if(is_frequent).over(doc_window).alias("crowded"),
        F.min("place").over(doc_window).alias("private"),
    )
    return materialize(
        with_filter_params.filter(col("private") <= max_unmatched), "postings"
    )


def _verified_edges(
    texts: DataFrame,
    nodes: DataFrame,
    postings: DataFrame,
    shingle_words: int,
    min_percent: int,
) -> DataFrame:
    """Return verified edges, building full sets only for documents that pass the prefix filter."""
    pairs = materialize(
        _candidate_pairs(postings.filter("NOT is_crowded"), min_percent), "pairs"
    )
    members = materialize(
        _dense_block_members(postings.filter("is_crowded"), min_percent), "members"
    )
    candidate_nodes = members.select("node").union(
        pairs.selectExpr("explode(array(node, other))")
    )
    keys = nodes.select("node", "doc_key").join(candidate_nodes, "node", "left_semi")
    keys = materialize(keys, "keys")
    candidate_texts = join_with_auto_broadcast(texts, keys, "doc_key", "inner").select(
        "node", "text"
    )
    sets = materialize(
        shingle_sets(candidate_texts.dropDuplicates(["node"]), shingle_words), "sets"
    )

    overlap = F.size(array_intersect("shingles", "other_shingles"))
    verified = (
        join_with_auto_broadcast(sets, pairs, "node", "inner")
        .join(sets.toDF("other", "other_shingles"), "other")
        .filter(
            overlap
            >= _min_overlap(F.size("shingles"), F.size("other_shingles"), min_percent)
        )
    )
    return verified.select("node", "other").union(
        link_dense_blocks(members, sets, min_percent)
    )


def _min_overlap(size: Column, other_size: Column, min_percent: int) -> Column:
    """Return the minimum overlap for sets of these sizes to meet the Jaccard threshold."""
    numerator = (size.cast("long") + other_size) * min_percent
    return call_function("div", numerator + (99 + min_percent), lit(100 + min_percent))


def _candidate_pairs(postings: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs that have enough prefix matches and may first overlap on an infrequent shingle.

    Each pair uses the larger document's `matches` threshold. Frequent shingles are excluded from
    the join, so the smaller of the two documents' frequent-shingle counts is assumed to match.
    """
    other = postings.selectExpr(
        "shingle",
        "node AS other",
        *(f"{c} AS other_{c}" for c in ("size", "place", "crowded")),
    )
    overlap = _min_overlap(col("size"), col("other_size"), min_percent)
    # Positional filter: similar sets must share at least this many shingles before this one.
    min_prior_matches = overlap - expr("least(size - place, other_size - other_place)")
    return (
        postings.join(other, "shingle")
        .filter(f"100 * other_size >= {min_percent} * size")
        .filter("other_size < size OR (other_size = size AND other < node)")
        .filter(min_prior_matches < col("matches"))
        .groupBy(
            "node", "other", expr("matches - least(crowded, other_crowded) AS required")
        )
        .agg(count("*").alias("found"), F.min(min_prior_matches).alias("lateness"))
        .filter("found >= required AND lateness <= 0")
        .select("node", "other")
    )


def _dense_block_members(postings: DataFrame, min_percent: int) -> DataFrame:
    """Group documents that may first overlap on a frequent shingle into dense blocks.

    Among the documents containing a shingle, its `hub` is the one with the fewest unshared
    shingles. Shingles from one near-duplicate cluster therefore share a hub and form one block.
    """
    min_other_size = greatest("smallest", expr(f"(size * {min_percent} + 99) div 100"))
    overlap = _min_overlap(col("size"), min_other_size, min_percent)
    eligible_postings = postings.filter(col("size") - col("place") >= overlap)
    hubs = eligible_postings.groupBy("shingle").agg(
        F.min(struct("private", "node"))["node"].alias("hub"), count("*").alias("early")
    )
    hubs = materialize(hubs.filter("early > 1"), "hubs")
    members = lookup_join(eligible_postings, hubs, "shingle", "inner", "node")
    return members.select("hub", "node", "size").distinct()
