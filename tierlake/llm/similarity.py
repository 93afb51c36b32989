"""An exact edit-similarity check that rarely needs to compute the full distance.

Levenshtein distance takes quadratic time. The cost of any alignment is an upper bound on it, so
cheap alignments are tried first when the texts share most of their words. These resolve nearly all
similar pairs. Letter counts give a lower bound. For the remaining pairs, the distance is computed
without the common prefix and suffix, starting from the end likely to exhaust the edit budget first.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlake.llm.frames import evaluate_once

SEGMENT_CHARACTERS = 256
# Up to this many segments, the exact distance is cheaper because it exits early at the edit budget.
COARSE_SEGMENT_COUNT = 4
# Above this many segments, the exact distance is so expensive that every bound is worth trying.
FINE_SEGMENT_COUNT = 16
# Matches a few whole words. The prefix of each chunk is searched for in the other text.
CHUNK_PATTERN = r"(?s).{1,16}[^ ]{0,16} ?"
PROBE_CHARACTERS = 8
SLACK_BYTES = 32
# Heuristics that affect evaluation order, never the result. Unrelated texts have at most this many
# characters per edit, and similar texts rarely have more characters per edit in unshared words.
UNRELATED_CHARACTERS_PER_EDIT = 1.6
UNSHARED_CHARACTERS_PER_EDIT = 1.1
COUNTED_LETTERS = string.ascii_lowercase + " "


def _sum_costs(costs: Column) -> Column:
    return F.aggregate(
        costs, F.lit(0), lambda total, cost: total + F.nvl(cost, F.lit(0))
    )


def _wordwise_edit_cost(left: Column, right: Column) -> Column:
    """Sum the edit distances of words at the same position, replacing very long words outright."""

    def word_cost(a: Column, b: Column) -> Column:
        max_length = F.greatest(F.length(a), F.length(b))
        distance = F.when(max_length <= SEGMENT_CHARACTERS, F.levenshtein(a, b))
        return F.when(~a.eqNullSafe(b), F.coalesce(distance, max_length + 1))

    return _sum_costs(F.zip_with(F.split(left, " "), F.split(right, " "), word_cost))


def _within_aligned_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether a greedy chunk alignment of the texts costs at most `max_edits`.

    Chunks of `left` are buffered until the next chunk's prefix is found in a lookahead window of
    `right`. The buffer is then compared with the text before that match. Offsets are in bytes to
    avoid scanning for character positions.
    """

    def make_state(offset: Column, pending: Column, budget: Column) -> Column:
        return F.struct(
            offset.alias("done"), pending.alias("waiting"), budget.alias("spare")
        )

    def remaining_budget(state: Column, segment: Column) -> Column:
        def deduct(distance: Column) -> Column:
            return F.when(distance < 0, -1).otherwise(state["spare"] - distance)

        distance = F.call_function(
            "levenshtein", state["waiting"], segment, state["spare"]
        )
        return F.when(state["waiting"] == segment, state["spare"]).otherwise(
            evaluate_once(distance, deduct)
        )

    def align(right_bytes: Column) -> Column:
        def advance(state: Column, chunk: Column) -> Column:
            offset = state["done"]
            pending = state["waiting"]
            budget = state["spare"]
            window_size = F.least(
                2 * F.octet_length(pending) + SLACK_BYTES,
                F.octet_length(right_bytes) - offset,
            )
            lookahead = F.substr(right_bytes, offset + 1, window_size).cast("string")

            def next_state(segment: Column) -> Column:
                size = F.octet_length(segment)
                matched_state = make_state(
                    offset + size, chunk, remaining_budget(state, segment)
                )
                unmatched_state = make_state(offset, F.concat(pending, chunk), budget)
                return F.when(size < window_size, matched_state).otherwise(
                    unmatched_state
                )

            probe = F.substring(chunk, 1, PROBE_CHARACTERS)
            before_match = F.call_function(
                "substring_index", lookahead, probe, F.lit(1)
            )
            return F.when(budget < 0, state).otherwise(
                evaluate_once(before_match, next_state)
            )

        def finish(state: Column) -> Column:
            remainder = F.substr(right_bytes, state["done"] + 1).cast("string")
            return F.when(state["spare"] < 0, False).otherwise(
                remaining_budget(state, remainder) >= 0
            )

        chunks = F.regexp_extract_all(left, F.lit(CHUNK_PATTERN), 0)
        return F.aggregate(
            chunks, make_state(F.lit(0), F.lit(""), max_edits), advance, finish
        )

    return evaluate_once(right.cast("binary"), align)


def _segmentwise_edit_cost(left: Column, right: Column, num_segments: Column) -> Column:
    """Split both texts into `num_segments` segments and sum the per-segment edit distances."""

    def split_segments(text: Column) -> Column:
        size = F.greatest(F.ceil(F.length(text) / num_segments), F.lit(1))
        return F.regexp_extract_all(text, F.format_string("(?s).{1,%d}", size), 0)

    def segment_cost(a: Column, b: Column) -> Column:
        return F.levenshtein(F.nvl(a, F.lit("")), F.nvl(b, F.lit("")))

    return _sum_costs(
        F.zip_with(split_segments(left), split_segments(right), segment_cost)
    )


def letter_counts(text: Column) -> Column:
    """Count each of `COUNTED_LETTERS` in `text`, then append the count of all other characters."""

    def count_letter(letter: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, letter))

    counts = F.transform(F.split(F.lit(COUNTED_LETTERS), ""), count_letter)
    return evaluate_once(
        counts,
        lambda values: F.array_append(values, F.length(text) - _sum_costs(values)),
    )


def edit_distance_lower_bound(left_counts: Column, right_counts: Column) -> Column:
    """Return the larger surplus between two `letter_counts`. An edit reduces it by at most one."""

    def max_surplus(diffs: Column) -> Column:
        left_surplus = _sum_costs(F.filter(diffs, lambda diff: diff > 0))
        return F.greatest(left_surplus, left_surplus - _sum_costs(diffs))

    return evaluate_once(
        F.zip_with(left_counts, right_counts, lambda a, b: a - b), max_surplus
    )


def _unshared_words_length(left: Column, right: Column) -> Column:
    """Return the space-joined length of the distinct words in `left` but not in `right`."""
    return F.length(
        F.concat_ws(" ", F.array_except(F.split(left, " "), F.split(right, " ")))
    )


def _strip_common_prefix(pair: Column) -> Column:
    """Strip the longest common prefix, found by binary search, from a pair of texts."""

    def extend_prefix(matched_length: Column, exponent: Column) -> Column:
        candidate_length = matched_length + F.call_function(
            "shiftleft", F.lit(1), exponent
        )
        left_prefix, right_prefix = (
            F.substr(pair[side], F.lit(1), candidate_length) for side in (0, 1)
        )
        return F.when(left_prefix == right_prefix, candidate_length).otherwise(
            matched_length
        )

    exponents = F.sequence(F.log2(F.octet_length(pair[0]) + 1).cast("int"), F.lit(0))
    prefix_length = F.aggregate(exponents, F.lit(0), extend_prefix)
    return evaluate_once(
        prefix_length,
        lambda size: F.transform(pair, lambda text: F.substr(text, size + 1)),
    )


def _within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Check whether two texts that pass the length filter are at most `max_edits` apart.

    Stripping a common prefix or suffix, or reversing both texts, preserves the distance, and
    dropping the same number of characters from both never increases it. The less similar end is
    therefore checked on its own first, which already exceeds the budget for most dissimilar texts.
    """

    def reverse_texts(pair: Column) -> Column:
        return F.transform(pair, lambda text: F.reverse(text))

    def is_within_budget(texts: list[Column]) -> Column:
        return F.call_function("levenshtein", *texts, max_edits) >= 0

    def check_distance(pair: Column) -> Column:
        texts = [pair[0], pair[1]]
        trim_length = F.greatest(*map(F.length, texts)) - probe_length
        prefixes = [
            F.substr(text, F.lit(1), F.length(text) - trim_length) for text in texts
        ]
        return ((trim_length <= 0) | is_within_budget(prefixes)) & is_within_budget(
            texts
        )

    probe_length = (max_edits * UNRELATED_CHARACTERS_PER_EDIT).cast("int")
    prefix_diff, suffix_diff = (
        _unshared_words_length(take(left, probe_length), take(right, probe_length))
        for take in (F.left, F.right)
    )
    pair = F.array(left, right)
    pair = evaluate_once(
        F.when(prefix_diff > suffix_diff, reverse_texts(pair)).otherwise(pair),
        _strip_common_prefix,
    )
    return evaluate_once(
        evaluate_once(reverse_texts(pair), _strip_common_prefix), check_distance
    )


def max_edit_distance(max_length: Column, min_similarity: float) -> Column:
    """Return the largest distance that meets `min_similarity`, given the longer text's length."""
    return F.floor(max_length * (1 - min_similarity) + 1e-9).cast("int")


def passes_length_filter(
    left_length: Column, right_length: Column, min_similarity: float
) -> Column:
    """Check whether texts of these lengths can reach `min_similarity`."""
    return F.abs(left_length - right_length) <= max_edit_distance(
        F.greatest(left_length, right_length), min_similarity
    )


def is_edit_similar(left: Column, right: Column, min_similarity: float) -> Column:
    """Check whether 1 - Levenshtein distance / longer length is at least `min_similarity`."""
    max_length = F.greatest(F.length(left), F.length(right))
    max_edits = max_edit_distance(max_length, min_similarity)
    num_segments = F.greatest(F.ceil(max_length / SEGMENT_CHARACTERS), F.lit(1))
    is_long = num_segments > COARSE_SEGMENT_COUNT
    shares_words = (
        _unshared_words_length(left, right) <= max_edits * UNSHARED_CHARACTERS_PER_EDIT
    )
    should_try_bounds = (num_segments > FINE_SEGMENT_COUNT) | shares_words
    passes_segment_bound = is_long & (
        _segmentwise_edit_cost(left, right, num_segments) <= max_edits
    )
    return (
        F.when(
            ~passes_length_filter(F.length(left), F.length(right), min_similarity),
            False,
        )
        .when(is_long & (_wordwise_edit_cost(left, right) <= max_edits), True)
        .when(
            is_long
            & (
                edit_distance_lower_bound(letter_counts(left), letter_counts(right))
                > max_edits
            ),
            False,
        )
        .when(
            should_try_bounds
            & (_within_aligned_distance(left, right, max_edits) | passes_segment_bound),
            True,
        )
        .otherwise(
            evaluate_once(
                max_edits, lambda budget: _within_edit_distance(left, right, budget)
            )
        )
    )
