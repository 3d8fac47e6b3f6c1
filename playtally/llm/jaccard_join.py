"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using a grouped prefix-filter join.

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Documents with
the same size and prefix are grouped, and pairs of groups are filtered before their members are paired and verified
(Bouros, Ge and Mamoulis, 2012).

Only the connected components are needed, so documents already known to be connected are never paired. The first pass
compares each member with one pivot per prefix shingle, which connects a large cluster of near duplicates in linear
work. The second pass verifies every candidate pair that is still disconnected, so no edge that could change a
component is missed.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.corpus import let, store, row_struct, sanitize_text
from playtally.operators.graphs import connected_components

WORD = r"[^\x20\x09-\x0D]+"

# Groups that share a prefix shingle are compared in blocks of about this size to spread skewed keys across tasks.
GROUPS_PER_BLOCK = 256


def near_duplicate_components(
    docs: DataFrame, *, words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the component's smallest id) for each row of `docs`.

    Two documents share an edge if the Jaccard similarity of their shingles is at least `min_percent` percent. A text
    that is null or has no words has no shingles and no edges. Rows with the same id form one node with the edges of
    all their texts. A row with a null id has no edges and a null `component_id`.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    texts = docs.select("doc_id", sanitize_text().alias("text")).withColumn(
        "digest", F.unhex(F.md5("text"))
    )
    shingles = shingle_hashes(F.col("text"), words)
    summaries = store(
        texts.select("doc_id", "digest", shingles.alias("shingles")).select(
            "doc_id",
            "digest",
            F.size("shingles").cast("long").alias("size"),
            _screening_shingles(min_percent),
        )
    )

    valid_docs = summaries.filter("doc_id IS NOT NULL AND size > 0")
    distinct_texts = store(_distinct_texts(valid_docs, min_percent))
    exact_edges = valid_docs.join(
        distinct_texts.selectExpr("digest", "doc_id AS other"), "digest"
    ).selectExpr("doc_id AS id", "other")
    shingle_sets = store(
        texts.join(distinct_texts.filter("may_link"), ["doc_id", "digest"], "left_semi")
        .dropDuplicates(["doc_id", "digest"])
        .select(
            F.col("doc_id").alias("id"),
            F.hash("digest").alias("version"),
            shingles.alias("shingles"),
        )
    )

    members = store(_with_prefixes(shingle_sets, min_percent))
    postings = store(_build_postings(members))
    components = _find_components(
        exact_edges.union(_links_to_pivots(members, postings, min_percent))
    )
    remaining_edges = store(
        _remaining_links(members, postings, components, min_percent)
    )
    if not remaining_edges.isEmpty():
        components = _find_components(
            remaining_edges.union(components.select("node", "parent"))
        )
    return summaries.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).selectExpr(
        "doc_id", "size AS n_shingles", "coalesce(parent, doc_id) AS component_id"
    )


def drop_near_duplicates(docs: DataFrame, **similarity_options) -> DataFrame:
    """Deduplicate `docs`, keeping the rows with the smallest id in each component and preserving all columns.

    Rows with the same id and text are reduced to one. Rows with a null id belong to no component and are all kept.
    """
    canonical_ids = (
        near_duplicate_components(docs, **similarity_options)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    dedup_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated = (
        docs.select(row_struct(docs), "doc_id", F.xxhash64("text").alias("text_hash"))
        .join(canonical_ids, "doc_id", "left_semi")
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter("copy = 1")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def shingle_hashes(text: Column, words: int = 5) -> Column:
    """Return the distinct 64-bit hashes of the text's word n-grams (n = `words`), with A-Z lowercased.

    A text with at least one word but fewer than `words` produces a single shingle.
    """

    def hash_word(word: Column) -> Column:
        ascii_lowered = F.translate(
            word, string.ascii_uppercase, string.ascii_lowercase
        )
        return F.xxhash64(
            F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
                ascii_lowered
            )
        )

    def hash_shingles(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - words, F.lit(0)))
        shingles = F.transform(
            starts,
            lambda start: F.xxhash64(*[F.get(hashes, start + i) for i in range(words)]),
        )
        return F.when(F.size(hashes) > 0, F.array_distinct(shingles)).otherwise(hashes)

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(WORD), 0), hash_word),
        hash_shingles,
    )


def _prefix_length(min_percent: int) -> Column:
    """Return the prefix length: the maximum number of a set's shingles that a similar set can lack, plus one."""
    return F.expr(f"size * {100 - min_percent} div 100 + 1")


def _meets_threshold(overlap: Column, min_percent: int) -> Column:
    """Check whether sets of sizes `a.size` and `b.size` sharing `overlap` shingles meet the Jaccard threshold."""
    return 100 * overlap.cast("long") >= min_percent * (
        F.col("a.size") + F.col("b.size") - overlap
    )


def _is_verified_match(min_percent: int) -> Column:
    return _meets_threshold(
        F.size(F.array_intersect("a.shared", "b.shared")), min_percent
    )


def _may_match(min_percent: int) -> Column:
    """Build the size and positional filter: overlap cannot exceed the shorter suffix from the first common shingle."""
    return _meets_threshold(F.least("a.rest", "b.rest"), min_percent)


def _screening_shingles(min_percent: int) -> Column:
    """Sample the shingles in a fixed set of hash buckets, giving about 1.5 times the prefix length."""
    return F.filter(
        "shingles", lambda shingle: F.pmod(shingle, 200) < 3 * (100 - min_percent)
    ).alias("screened")


def _distinct_texts(summaries: DataFrame, min_percent: int) -> DataFrame:
    """Return each distinct text's digest, its smallest id, and whether it may have a near duplicate.

    A text cannot match another if the number of shingles unique to it reaches its prefix length. Counting them in a
    hash-based sample prunes most texts at a fraction of the shuffle cost, with no false negatives.
    """
    text_key = F.xxhash64("digest").alias("holder")
    unique_shingle_counts = (
        summaries.select(text_key, F.explode("screened").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("holder").alias("holder"), F.max("holder").alias("last_holder"))
        .filter("holder = last_holder")
        .groupBy("holder")
        .count()
    )
    texts = (
        summaries.groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("*", text_key)
    )
    may_link = F.coalesce("count", F.lit(0)) < _prefix_length(min_percent)
    return texts.join(unique_shingle_counts, "holder", "left").select(
        "digest", "doc_id", may_link.alias("may_link")
    )


def _with_prefixes(shingle_sets: DataFrame, min_percent: int) -> DataFrame:
    """Compute each set's `shared` shingles (rarest first), the subset in its `prefix`, and its `group` key.

    Shingles unique to one set count towards its size and prefix length but are omitted from the arrays, so near
    duplicates that differ only in those shingles fall into the same group.
    """
    exploded = shingle_sets.select(
        "id", "version", F.size("shingles").alias("size"), "shingles"
    ).select(
        "id",
        "version",
        F.col("size").cast("long"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = store(exploded.groupBy("shingle").count().filter("count > 1"))
    shared_prefix_length = _prefix_length(min_percent) - (
        F.col("size") - F.size("shared")
    )
    return (
        exploded.join(frequencies, "shingle")
        .repartition("id")
        .groupBy("id", "version", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .filter(shared_prefix_length > 0)
        .select(
            "id",
            "size",
            "shared",
            F.slice("shared", 1, shared_prefix_length.cast("int")).alias("prefix"),
        )
        .withColumn("group", F.xxhash64("size", "prefix"))
    )


def _build_postings(members: DataFrame) -> DataFrame:
    """Build an inverted index with one row per group and prefix shingle.

    `leader` is the member with the most shared shingles, and `rest` is its suffix length starting at that shingle.
    """
    groups = members.groupBy("group", "size", "prefix").agg(
        F.max_by("id", F.size("shared")).alias("leader"),
        F.max(F.size("shared")).alias("listed"),
    )
    return groups.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).selectExpr("shingle", "group", "leader", "size", "listed - place AS rest")


def _links_to_pivots(
    members: DataFrame, postings: DataFrame, min_percent: int
) -> DataFrame:
    """Return verified edges from each member to its group leader and to the pivot of each of its prefix shingles.

    A shingle's pivot is the leader with the fewest rarer shingles, which makes it the most likely original in a
    cluster of near duplicates.
    """
    best_pivot = F.min(
        F.struct(F.col("size") - F.col("rest"), "leader", "size", "rest")
    )
    pivots = store(postings.groupBy("shingle").agg(best_pivot.alias("b")))
    pivot_pairs = (
        postings.alias("a").join(pivots, "shingle").filter(_may_match(min_percent))
    )
    targets = store(
        postings.select("group", "leader")
        .union(pivot_pairs.select("group", "b.leader"))
        .distinct()
    )
    candidate_pairs = (
        members.join(targets, "group")
        .selectExpr("id", "leader AS other")
        .filter("id != other")
    )
    shingle_set = F.struct("size", "shared")
    return (
        candidate_pairs.join(members.select("id", shingle_set.alias("a")), "id")
        .join(
            members.select(F.col("id").alias("other"), shingle_set.alias("b")), "other"
        )
        .filter(_is_verified_match(min_percent))
        .select("id", "other")
    )


def _remaining_links(
    members: DataFrame, postings: DataFrame, components: DataFrame, min_percent: int
) -> DataFrame:
    """Find edges between components by verifying the cross-component member pairs of candidate groups."""
    labelled = store(
        members.join(components, F.col("id") == F.col("node"), "left").select(
            "group", F.coalesce("parent", "id").alias("class"), "size", "shared"
        )
    )
    group_components = store(labelled.select("group", "class").distinct())
    shingle_set = F.struct("size", "shared")
    return (
        _candidate_groups(postings, group_components, min_percent)
        .join(labelled.select("group", "class", shingle_set.alias("a")), "group")
        .join(group_components.toDF("other_group", "other"), "other_group")
        .filter("class < other OR class > other AND group != other_group")
        .join(
            labelled.select("group", "class", shingle_set).toDF(
                "other_group", "other", "b"
            ),
            ["other_group", "other"],
        )
        .filter(_is_verified_match(min_percent))
        .selectExpr("class AS id", "other")
        .distinct()
    )


def _candidate_groups(
    postings: DataFrame, group_components: DataFrame, min_percent: int
) -> DataFrame:
    """Return the group pairs that pass the filters and span more than one component.

    A group that spans several components is also paired with itself. For a given shingle, every such pair has a group
    outside that shingle's largest component. Only those groups go on the probe side of the join, so the largest
    component is never joined with itself.
    """
    single_component = F.when(F.count("*") == 1, F.min("class")).alias("class")
    postings = store(
        postings.join(group_components.groupBy("group").agg(single_component), "group")
    )
    cross_component_shingles = store(
        postings.groupBy("shingle", "class")
        .count()
        .groupBy("shingle")
        .agg(
            F.max_by("class", "count").alias("largest"),
            F.ceil(F.sum("count") / GROUPS_PER_BLOCK).alias("blocks"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1 OR largest IS NULL")
    )
    postings = postings.join(cross_component_shingles, "shingle")
    probe_postings = postings.filter("(class = largest) IS NOT TRUE")
    salted_probes = probe_postings.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return store(
        salted_probes.alias("a")
        .join(
            postings.withColumn("block", F.pmod("group", "blocks")).alias("b"),
            ["shingle", "block"],
        )
        .filter(F.expr("(a.class = b.class) IS NOT TRUE") & _may_match(min_percent))
        .selectExpr(
            "least(a.group, b.group) AS group",
            "greatest(a.group, b.group) AS other_group",
        )
        .distinct()
    )


def _find_components(edges: DataFrame) -> DataFrame:
    oriented_edges = edges.filter("id != other").selectExpr(
        "greatest(id, other) AS node", "least(id, other) AS parent"
    )
    return connected_components(store(oriented_edges))
