"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

import string


def _split_words_sql(text: str) -> str:
    lowered = (
        f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return rf"regexp_extract_all(coalesce({lowered}, ''), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _windows(length: str) -> str:
    ngram = f"array_to_string(words[first : first + {length} - 1], ' ')"
    return f"list_transform(range(1, len(words) - {length} + 2), lambda first: {ngram})"


BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_split_words_sql("text")} AS words FROM documents),
items AS (SELECT item_id, {_split_words_sql("text")} AS words, least(len(words), 10) AS size FROM benchmark),
wanted AS (SELECT item_id, unnest({_windows("size")}) AS phrase FROM items WHERE size > 0),
sized AS (
    SELECT *, unnest((SELECT list(DISTINCT size) FROM items WHERE size > 0)) AS size FROM texts),
present AS (
    SELECT doc_id, size, unnest({_windows("size")}) AS phrase,
        unnest(range(len(words) - size + 1)) AS place
    FROM sized),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + size)) AS word
    FROM present JOIN wanted USING (phrase))
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""
