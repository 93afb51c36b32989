"""Remove exact and near-duplicate lines across a corpus using built-in Spark functions.

Occurrences are reduced to distinct lines and then to distinct fingerprints, so even a line that
appears in a third of all documents is one row in the search. Text is fetched only for lines with a
nearby fingerprint or a shared anchor bucket. Each is compared with a few candidates, which clusters
its variants in linear time. After that, only pairs that could still merge two groups are compared:
growing samples of them in large buckets, and finally all remaining ones, so no match between
candidates is missed. Dissimilar lines that share a long passage are therefore compared pairwise.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.anchors import NUM_ANCHORS, build_anchor_buckets
from tierlake.llm.frames import join_lookup, evaluate_once
from tierlake.llm.pigeonhole import (
    BUCKET_SIZE,
    within_hamming_distance,
    build_hamming_buckets,
    simhash_rows,
)
from tierlake.llm.similarity import (
    max_edit_distance,
    is_edit_similar,
    edit_distance_lower_bound,
    passes_length_filter,
    letter_counts,
)
from tierlake.operators.graphs import connected_components
from tierlake.operators.joins import skew_join, deduplicate
from tierlake.session import materialise, materialise_measured, repartition_small_scan

MAX_DISTANCE = 3
MIN_SIMILARITY = 0.8
# For up to this many lines, broadcast their positions to avoid shuffling the document texts.
BROADCAST_LINES = 1 << 18
# Approximate cap on candidates per line in the first pass over a large bucket, and its multiplier
# for each later pass until all pairs are covered. Both affect processing order, never the result.
INITIAL_CANDIDATES_PER_LINE = 256
CANDIDATE_GROWTH_FACTOR = 16
WORD_CHARACTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
# Runs of word characters and spaces. Java matches a plain list much faster than Unicode classes.
WORDS_AND_SPACES_PATTERN = (
    f"(?:[{string.ascii_lowercase} ]++|{WORD_CHARACTER_PATTERN})++"
)
LINE_KEY_COLUMNS = ["fingerprint", "digest"]


def _document_key() -> Column:
    """Return a key that identifies and orders documents, even with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("tie"))


def _split_words(line: Column) -> Column:
    matches = F.regexp_extract_all(F.lower(line), F.lit(WORDS_AND_SPACES_PATTERN), 0)
    return F.array_remove(F.split(F.concat_ws(" ", matches), " "), "")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each `line` that contains words as a word array, with its exact-match `digest`."""
    numbered_lines = F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    return (
        docs.select(_document_key().alias("document"), "text")
        .select("document.*", numbered_lines)
        .filter(F.col("line").rlike(WORD_CHARACTER_PATTERN))
        .withColumn("line", _split_words(F.col("line")))
        .withColumn("digest", F.xxhash64("line"))
    )


def _find_occurrences(docs: DataFrame) -> DataFrame:
    """Return the position (`place`), `fingerprint` and `digest` of each line containing words."""
    position = F.struct(F.struct("doc_id", "tie").alias("document"), "number")
    return simhash_rows(_explode_lines(docs), "line").select(
        position.alias("place"), *LINE_KEY_COLUMNS
    )


def _aggregate_by_document(lines: DataFrame, place: str, value: Column) -> DataFrame:
    """Group lines by `document` and collect `value` into the sorted array `own`."""
    return lines.groupBy(f"{place}.document").agg(
        F.sort_array(F.collect_list(value)).alias("own")
    )


def _fetch_line_texts(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Add a unique id to each line, and the normalised `text` of its `first` occurrence."""

    def with_text(line: Column) -> Column:
        words = _split_words(F.col("all")[line["first"]["number"]])
        return line.withField("text", F.array_join(words, " "))

    lines_by_doc, metrics = materialise_measured(
        _aggregate_by_document(lines, "first", F.struct(*LINE_KEY_COLUMNS, "first")),
        lines=F.sum(F.size("own")),
    )
    lines_by_doc = (
        F.broadcast(lines_by_doc)
        if (metrics["lines"] or 0) <= BROADCAST_LINES
        else lines_by_doc
    )
    texts = docs.select(_document_key().alias("document"), "text").join(
        lines_by_doc, "document"
    )
    split_texts = texts.select(
        "own", F.explode_outer(F.array(F.split("text", "\n"))).alias("all")
    )
    line_texts = split_texts.select(F.inline_outer(F.transform("own", with_text)))
    return line_texts.withColumn("line", F.monotonically_increasing_id())


def _initial_simhash_pairs(
    lines: DataFrame, hamming_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Pair each line with its fingerprint's first line, and that with one neighbour per bucket.

    Neighbours are chosen pseudo-randomly. A few random edges per member connect a dense cluster,
    whereas edges to the smallest neighbours would leave it fragmented.
    """
    buckets = hamming_buckets.groupBy("bucket").agg(
        F.collect_list("fingerprint").alias("prints")
    )

    def pick_neighbour(fp: Column) -> Column:
        neighbours = F.filter(
            "prints",
            lambda other: (other != fp)
            & within_hamming_distance(fp, other, max_distance),
        )
        hashed_neighbours = F.transform(
            neighbours,
            lambda other: F.struct(
                F.xxhash64("bucket", fp, other), other.alias("partner")
            ),
        )
        return F.struct(
            fp.alias("fingerprint"),
            F.array_min(hashed_neighbours)["partner"].alias("partner"),
        )

    fingerprint_pairs = buckets.select(
        F.inline_outer(F.transform("prints", pick_neighbour))
    )
    representatives = lines.groupBy("fingerprint").agg(F.min("line").alias("head"))
    same_fingerprint_pairs = skew_join(lines, representatives, ["fingerprint"]).select(
        "line", "head"
    )
    with_representative = fingerprint_pairs.join(representatives, "fingerprint")
    cross_fingerprint_pairs = skew_join(
        with_representative, representatives.toDF("partner", "line"), ["partner"]
    )
    return same_fingerprint_pairs.union(cross_fingerprint_pairs.select("line", "head"))


def _unresolved_simhash_pairs(
    grouped: DataFrame, hamming_buckets: DataFrame, max_distance: int
) -> DataFrame:
    """Return line pairs with equal or nearby fingerprints that are still in different groups."""
    fingerprint_groups = grouped.select("fingerprint", "group").distinct()
    left = skew_join(fingerprint_groups, hamming_buckets, ["fingerprint"]).unionByName(
        fingerprint_groups.withColumn("bucket", F.col("fingerprint"))
    )
    right = left.select("bucket", "fingerprint", "group").toDF(
        "bucket", "near", "rival"
    )
    is_cross_group = F.col("group") < F.col("rival")
    within_distance = within_hamming_distance(
        F.col("fingerprint"), F.col("near"), max_distance
    )
    matches = skew_join(left, right, ["bucket"]).filter(
        is_cross_group & within_distance
    )
    pairs = skew_join(
        matches.drop("bucket").distinct(), grouped, ["fingerprint", "group"]
    )
    right_lines = grouped.select("line", "fingerprint", "group").toDF(
        "other", "near", "rival"
    )
    return skew_join(pairs, right_lines, ["near", "rival"]).select("line", "other")


def _initial_anchor_pairs(
    anchor_buckets: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair each line with the shortest line in each of its anchor buckets."""
    representatives = anchor_buckets.groupBy("bucket").agg(
        F.min(F.struct("length", "line")).alias("head")
    )
    length_ok = passes_length_filter(
        F.col("length"), F.col("head.length"), min_similarity
    )
    pairs = skew_join(anchor_buckets, representatives, ["bucket"]).filter(length_ok)
    return pairs.select("line", F.col("head.line").alias("head"))


def _find_multi_group_buckets(
    grouped: DataFrame, anchor_buckets: DataFrame, lines: DataFrame
) -> tuple[DataFrame, int]:
    """Return the lines of each `bucket` with multiple groups, and the largest such bucket's size.

    Buckets are ranked by descending size, so a line's variants mostly share their `earlier` ones.
    """
    bucket_groups = skew_join(anchor_buckets, grouped.select("line", "group"), ["line"])
    is_multi_group = (F.min("group") != F.max("group")).alias("mixed")
    bucket_sizes = (
        bucket_groups.groupBy("bucket")
        .agg(F.count("*").alias("members"), is_multi_group)
        .filter("mixed")
    )
    sorted_buckets = F.sort_array(
        F.collect_list(F.struct("members", "bucket")), asc=False
    ).alias("buckets")
    buckets_by_line = (
        skew_join(anchor_buckets, bucket_sizes, ["bucket"])
        .groupBy("line")
        .agg(sorted_buckets)
    )
    stat_columns = F.length("text").alias("length"), letter_counts(F.col("text")).alias(
        "letters"
    )
    line_stats = buckets_by_line.join(lines, "line").select(
        "line", "buckets", *stat_columns
    )
    memberships = line_stats.select("*", F.posexplode("buckets").alias("rank", "seat"))
    earlier_buckets = F.slice("buckets.bucket", 1, F.col("rank")).alias("earlier")
    multi_group_buckets, metrics = materialise_measured(
        memberships.select("line", "length", "letters", "seat.*", earlier_buckets),
        largest=F.max("members"),
    )
    return multi_group_buckets.drop("members"), metrics["largest"] or 0


def _build_sampling_schedule(largest: int) -> list[int]:
    """Return decreasing shard counts, ending in 1, for buckets of up to `largest` lines."""
    shard_counts = [1]
    while largest > shard_counts[0] * INITIAL_CANDIDATES_PER_LINE:
        shard_counts.insert(0, shard_counts[0] * CANDIDATE_GROWTH_FACTOR)
    return shard_counts


def _unresolved_anchor_pairs(
    grouped: DataFrame,
    multi_group_buckets: DataFrame,
    num_shards: int,
    min_similarity: float,
) -> DataFrame:
    """Sample one in `num_shards` pairs that share an anchor bucket and could merge two groups.

    Two lines are paired only in the first bucket they share. Group members with the same earlier
    buckets are joined as a single span, which avoids pairing a group with itself. The two sides are
    sharded by independent hashes, since a shared hash would split a cluster into one part per shard.
    """

    def shard_id(line: str) -> Column:
        return F.pmod(F.xxhash64(line, F.lit(line)), F.lit(num_shards))

    left = materialise(
        multi_group_buckets.join(grouped.select("line", "group"), "line")
    )
    left = left.select("bucket", "line", "length", "group", "letters", "earlier")
    right = left.toDF(
        "bucket", "other", "size", "rival", "rival_letters", "rival_earlier"
    )
    span_keys = ["bucket", "lot", "rival", "rival_earlier"]
    right = right.withColumn("lot", shard_id("other")).withColumn(
        "span", F.xxhash64(*span_keys)
    )
    spans = right.groupBy("span", *span_keys).agg(
        F.min("size").alias("shortest"), F.max("size").alias("longest")
    )
    closest_length = F.greatest(F.least("length", "longest"), "shortest")
    span_length_ok = passes_length_filter(
        F.col("length"), closest_length, min_similarity
    )
    # A group's id is its lowest line id, so this mostly joins single lines to large spans.
    is_cross_group = F.col("group") > F.col("rival")
    is_first_shared_bucket = ~F.arrays_overlap("earlier", "rival_earlier")
    line_spans = skew_join(
        left.withColumn("lot", shard_id("line")), spans, ["bucket", "lot"]
    )
    line_spans = line_spans.filter(
        is_cross_group & span_length_ok & is_first_shared_bucket
    ).select("line", "length", "letters", "span")
    length_ok = passes_length_filter(F.col("length"), F.col("size"), min_similarity)
    max_edits = max_edit_distance(F.greatest("length", "size"), min_similarity)
    letter_counts_ok = (
        edit_distance_lower_bound(F.col("letters"), F.col("rival_letters")) <= max_edits
    )
    return (
        skew_join(line_spans, right, ["span"])
        .filter(length_ok & letter_counts_ok)
        .select("line", "other")
    )


def _each_once(pairs: DataFrame) -> DataFrame:
    """Order each pair as `a` < `b`, and drop self-pairs and duplicates."""
    left_col, right_col = pairs.columns
    pairs = pairs.select(
        F.least(left_col, right_col).alias("a"),
        F.greatest(left_col, right_col).alias("b"),
    )
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def _merge(
    grouped: DataFrame, pairs: DataFrame, lines: DataFrame, min_similarity: float
) -> DataFrame:
    """Merge the groups of line pairs whose edit similarity is at least `min_similarity`."""
    line_texts = grouped.select("line", "group").join(
        lines.select("line", "text"), "line"
    )
    pairs = repartition_small_scan(pairs)
    for side in "ab":
        pairs = skew_join(
            pairs, line_texts.toDF(side, f"{side}_group", f"{side}_text"), [side]
        )
    is_similar = is_edit_similar(F.col("a_text"), F.col("b_text"), min_similarity)
    components = connected_components(
        pairs.filter(is_similar).select("a_group", "b_group")
    )
    relabelled = skew_join(
        grouped, components.toDF("group", "merged"), ["group"], "left"
    )
    return materialise(
        relabelled.withColumn("group", F.coalesce("merged", "group")).drop("merged")
    )


def _find_group_first_occurrences(
    candidates: DataFrame,
    hamming_buckets: DataFrame,
    anchor_buckets: DataFrame,
    max_distance: int,
    min_similarity: float,
) -> DataFrame:
    """Group similar candidate lines and return each with its group's `first` occurrence."""
    grouped = candidates.select("line", "fingerprint", F.col("line").alias("group"))
    line_ids = candidates.select("digest", "line")
    anchor_buckets = materialise(
        skew_join(anchor_buckets, line_ids, ["digest"]).drop("digest")
    )
    pairs = _initial_simhash_pairs(grouped, hamming_buckets, max_distance)
    compared_pairs = materialise(
        _each_once(pairs.union(_initial_anchor_pairs(anchor_buckets, min_similarity)))
    )
    grouped = _merge(grouped, compared_pairs, candidates, min_similarity)
    multi_group_buckets, max_bucket_size = _find_multi_group_buckets(
        grouped, anchor_buckets, candidates
    )
    for num_shards in _build_sampling_schedule(max_bucket_size):
        pairs = _unresolved_anchor_pairs(
            grouped, multi_group_buckets, num_shards, min_similarity
        )
        if num_shards == 1:
            pairs = pairs.union(
                _unresolved_simhash_pairs(grouped, hamming_buckets, max_distance)
            )
        new_pairs, metrics = materialise_measured(
            _each_once(pairs).join(compared_pairs, ["a", "b"], "anti"),
            pairs=F.count("*"),
        )
        if metrics["pairs"]:
            grouped = _merge(grouped, new_pairs, candidates, min_similarity)
            compared_pairs = compared_pairs.union(new_pairs)
    grouped_candidates = candidates.join(grouped.select("line", "group"), "line")
    first_occurrences = grouped_candidates.groupBy("group").agg(
        F.min("first").alias("first")
    )
    return skew_join(
        grouped_candidates.drop("first"), first_occurrences, ["group"]
    ).select(*LINE_KEY_COLUMNS, "first")


def _find_duplicate_occurrences(
    docs: DataFrame,
    max_distance: int,
    min_similarity: float,
    bucket_size: int,
    anchors: int,
) -> DataFrame:
    """Return the position (`place`) of every occurrence except the first in each group."""
    occurrences = materialise(_find_occurrences(docs))
    has_variants = (F.min("digest") != F.max("digest")).alias("varies")
    is_repeated = (F.count("*") > 1).alias("recurs")
    fingerprints = materialise(
        occurrences.groupBy("fingerprint").agg(is_repeated, has_variants)
    )
    hamming_buckets = materialise(
        build_hamming_buckets(fingerprints, max_distance, bucket_size)
    )
    line_words = _explode_lines(docs).select("digest", F.col("line").alias("words"))
    anchor_buckets = materialise(
        build_anchor_buckets(line_words, min_similarity, anchors)
    )
    anchor_matches = skew_join(
        occurrences, anchor_buckets.select("digest").distinct(), ["digest"], "left_semi"
    )
    candidate_fingerprints = materialise(
        hamming_buckets.select("fingerprint")
        .union(anchor_matches.select("fingerprint"))
        .distinct()
    )

    def filter_candidate_or_flagged(flag_col: str, df: DataFrame) -> DataFrame:
        selected = candidate_fingerprints.union(
            fingerprints.filter(flag_col).select("fingerprint")
        )
        return skew_join(df, selected.distinct(), ["fingerprint"], "left_semi")

    possible_duplicates = materialise(
        filter_candidate_or_flagged("recurs", occurrences)
    )
    lines = materialise(
        possible_duplicates.groupBy(*LINE_KEY_COLUMNS).agg(
            F.min("place").alias("first")
        )
    )
    candidates = materialise(
        _fetch_line_texts(docs, filter_candidate_or_flagged("varies", lines))
    )
    first_occurrences = _find_group_first_occurrences(
        candidates, hamming_buckets, anchor_buckets, max_distance, min_similarity
    )
    canonical = (
        lines.union(first_occurrences)
        .groupBy(*LINE_KEY_COLUMNS)
        .agg(F.min("first").alias("keeper"))
    )
    return skew_join(possible_duplicates, canonical, LINE_KEY_COLUMNS).filter(
        F.col("place") != F.col("keeper")
    )


def dedup_lines(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    bucket_size: int = BUCKET_SIZE,
    anchors: int = NUM_ANCHORS,
) -> DataFrame:
    """Keep one occurrence from each group of similar lines and remove the rest from `text`.

    A line is normalised to its lower-case runs of letters and digits, joined by spaces. Two lines
    match if their edit similarity is at least `min_similarity`. In each connected component, the
    occurrence with the lowest document id is kept (nulls first), with ties broken by text hash and
    then line number. `removed_lines` lists the zero-based numbers of the removed lines.

    Lines are compared if the SimHashes of their words differ in at most `max_distance` bits, or if
    they share a bucket from `build_anchor_buckets`. This can miss a pair whose edits are spread
    over many words; increasing `anchors` makes that less likely.

    Lines without words are always kept, so null and empty texts are unchanged. No row is dropped,
    even if all its lines are removed. Rows with the same id and text are treated as one document
    and get identical results.
    """
    unique_docs = deduplicate(docs.select("doc_id", "text"), ["doc_id"], also=["text"])
    duplicates = _find_duplicate_occurrences(
        unique_docs, max_distance, min_similarity, bucket_size, anchors
    )
    removals = materialise(
        _aggregate_by_document(duplicates, "place", F.col("place.number"))
    )

    def remove_lines(removed_indices: Column) -> dict[str, Column]:
        def join_remaining_lines(text_lines: Column) -> Column:
            kept_indices = F.array_except(
                F.sequence(F.lit(0), F.size(text_lines) - 1), removed_indices
            )
            return F.array_join(
                F.transform(kept_indices, lambda index: text_lines[index]), "\n"
            )

        deduplicated_text = evaluate_once(F.split("text", "\n"), join_remaining_lines)
        return {
            "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
                deduplicated_text
            ),
            "removed_lines": F.coalesce(removed_indices, F.array()),
        }

    return join_lookup(docs, _document_key(), removals, remove_lines)
