"""Candidate buckets for texts within a small edit distance, regardless of SimHash distance.

Changing one word in a short text flips more SimHash bits than block-based search can cover, but
leaves most characters unchanged. Texts are therefore also bucketed by content-based blocking keys:

- Very short texts use their deletion variants within the allowed edit distance. This is exact.
- Short texts use their prefix and suffix. A single contiguous edit always leaves one unchanged.
- All texts use pairs of front and back anchors: the word trigrams with the lowest hashes in each
  half, which similar texts are very likely to share. Requiring a match in both halves separates
  texts that only share a phrase. Short texts and very long words yield too few trigrams, so their
  character snippets are also used as anchors.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.frames import evaluate_once
from tierlake.llm.similarity import max_edit_distance, passes_length_filter
from tierlake.session import materialise

NUM_ANCHORS = 7
LONG_WORD_BYTES = 24
SNIPPET_CHARACTERS = 8
# Code points from Thai onwards. Many of these scripts do not separate words with spaces.
UNSPACED_SCRIPT_RANGE = r"\x{e00}-\x{10ffff}"
# Snippets start at each word, at fixed intervals in long words, and at each unspaced character.
SNIPPET_PATTERN = f"(?=(.{{{SNIPPET_CHARACTERS}}}))(?:[^ {UNSPACED_SCRIPT_RANGE}]{{1,{SNIPPET_CHARACTERS}}}+|[^ ]) ?"
SHORT_TEXT_CHARACTERS = 15
# Prefix and suffix widths. The last is an exclusive bound: texts that reach it are not short.
AFFIX_WIDTHS = (6, 8, 10, 13, 16, 20, 32)
TEXT_KEY_COLUMNS = ["digest", "length"]


def _hash_snippets(text: Column) -> Column:
    suffix = F.array_remove(F.array(F.right(text, F.lit(SNIPPET_CHARACTERS))), "")
    snippets = F.concat(F.regexp_extract_all(text, F.lit(SNIPPET_PATTERN), 1), suffix)
    return F.transform(snippets, lambda snippet: F.hash(snippet))


def _hash_word_trigrams(words: Column) -> Column:
    """Hash the trigram centred on each word, skipping trigrams of a single repeated word."""

    def hash_trigram(word: Column, index: Column) -> Column:
        before = F.get(words, index - 1)
        after = F.get(words, index + 1)
        return F.when((before == word) & (word == after), 0).otherwise(
            F.hash(before, word, after)
        )

    return F.array_remove(F.transform(words, hash_trigram), 0)


def _min_hashes_by_half(hashes: Column, num_anchors: int) -> Column:
    middle = F.shiftright(F.size(hashes), 1)
    halves = F.slice(hashes, 1, middle), F.slice(hashes, middle + 1, middle + 1)
    front, back = (
        F.slice(F.sort_array(F.array_distinct(half)), 1, num_anchors) for half in halves
    )
    return F.struct(front.alias("fronts"), back.alias("backs"))


def _filter_colliding_members(
    members: DataFrame, keys: list[str], min_similarity: float
) -> DataFrame:
    """Keep rows that share `keys` with another row whose `length` allows `min_similarity`."""
    length = F.col("length")
    window = Window.partitionBy(*keys).orderBy("length")
    # Checking adjacent rows is enough: if any row passes the length filter, an adjacent one does.
    neighbours = {
        "shorter": F.lag(length).over(window),
        "longer": F.lead(length).over(window),
    }
    prev_ok, next_ok = (
        passes_length_filter(length, F.col(name), min_similarity) for name in neighbours
    )
    return members.withColumns(neighbours).filter(prev_ok | next_ok).drop(*neighbours)


def _assign_buckets(
    members: DataFrame, keys: list[str], min_similarity: float
) -> DataFrame:
    """Assign rows that collide on `keys` a `bucket` id derived from the members' digests."""
    digest_sum = F.sum(F.col("digest").cast("decimal(20)")).over(
        Window.partitionBy(*keys)
    )
    colliding = _filter_colliding_members(members, keys, min_similarity)
    return colliding.select(*TEXT_KEY_COLUMNS, F.xxhash64(digest_sum).alias("bucket"))


def _bucket_by_anchors(
    anchors: DataFrame, min_similarity: float, num_anchors: int
) -> DataFrame:
    """Bucket texts by (front, back) anchor pairs whose ranks sum to less than `num_anchors`.

    The first shared pair usually meets this bound. Most front anchors have no collision, so none
    of their pairs can collide. Each front anchor is therefore shuffled once with its array of back
    anchors, and only the colliding ones are exploded into pairs.
    """
    ranked = anchors.select(
        *TEXT_KEY_COLUMNS, "backs", F.posexplode("fronts").alias("rank", "front")
    )
    backs = F.slice("backs", 1, num_anchors - F.col("rank")).alias("backs")
    fronts = _filter_colliding_members(
        ranked.select(*TEXT_KEY_COLUMNS, "front", backs), ["front"], min_similarity
    )
    pairs = fronts.select(*TEXT_KEY_COLUMNS, "front", F.explode("backs").alias("back"))
    return _assign_buckets(pairs, ["front", "back"], min_similarity)


def _affix_keys(text: Column, length: Column, min_similarity: float) -> Column:
    """Hash the prefix and suffix at this text's width and at those of possible longer matches."""
    keys = [
        F.when(
            (2 * width <= length) & (length * min_similarity < 2 * next_width),
            F.xxhash64(F.lit(side), take_affix(text, F.lit(width))),
        )
        for width, next_width in pairwise(AFFIX_WIDTHS)
        for side, take_affix in enumerate((F.left, F.right))
    ]
    return F.array_compact(F.array(*keys))


def _deletion_keys(text: Column, max_edits: Column) -> Column:
    def delete_at_most_one_char(variant: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(variant) + 1)
        return F.transform(
            positions, lambda position: F.overlay(variant, F.lit(""), position, 1)
        )

    def expand_variants(acc: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(acc, delete_at_most_one_char)))

    variants = F.aggregate(
        F.array_repeat(F.lit(0), max_edits), F.array(text), expand_variants
    )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def build_anchor_buckets(
    texts: DataFrame, min_similarity: float, num_anchors: int = NUM_ANCHORS
) -> DataFrame:
    """Return a (`digest`, `length`, `bucket`) row for each bucket a `words` array collides in.

    Collisions only count if the lengths allow `min_similarity`. Each half of a text has at most
    `num_anchors` anchors. Bucket size is unbounded. Buckets with the same members are deduplicated.
    """
    words = F.col("words")
    text = F.col("text")
    length = F.col("length")
    long_words = F.filter(words, lambda word: F.octet_length(word) >= LONG_WORD_BYTES)
    with_text = texts.withColumn("text", F.concat_ws(" ", words)).withColumn(
        "length", F.length(text)
    )
    hashed = with_text.withColumns(
        {
            "triples": _hash_word_trigrams(words),
            "snippets": _hash_snippets(F.concat_ws(" ", long_words)),
        }
    )
    sketches = hashed.select(
        *TEXT_KEY_COLUMNS,
        _min_hashes_by_half(F.col("triples"), num_anchors).alias("triples"),
        _min_hashes_by_half(F.col("snippets"), num_anchors).alias("snippets"),
        F.when(length * min_similarity < 2 * AFFIX_WIDTHS[-1], text)
        .otherwise("")
        .alias("text"),
    )
    sketches = materialise(sketches.distinct())
    anchor_sets = F.array(
        "triples", "snippets", _min_hashes_by_half(F.col("short"), num_anchors)
    )
    anchors = sketches.withColumn("short", _hash_snippets(text)).select(
        *TEXT_KEY_COLUMNS, F.inline(anchor_sets)
    )
    deletion_keys = _deletion_keys(text, max_edit_distance(length, min_similarity))
    blocking_keys = F.concat(
        _affix_keys(text, length, min_similarity),
        F.when(length < SHORT_TEXT_CHARACTERS, deletion_keys).otherwise(F.array()),
    )
    members = sketches.select(*TEXT_KEY_COLUMNS, F.explode(blocking_keys).alias("key"))
    char_buckets = _assign_buckets(members, ["key"], min_similarity)
    return (
        _bucket_by_anchors(anchors, min_similarity, num_anchors)
        .union(char_buckets)
        .distinct()
    )
