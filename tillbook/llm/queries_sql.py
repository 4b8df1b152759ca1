"""DuckDB reference SQL for two of the queries, without candidate filtering or fingerprinting."""

from string import ascii_lowercase, ascii_uppercase


def _words(pattern: str) -> str:
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{pattern}')"


def _word_ngrams_sql(ngram_size: int) -> str:
    starts = f"range(1, greatest(len(words) - {ngram_size} + 1, sign(len(words))) + 1)"
    return f"[array_to_string(words[i : i + {ngram_size} - 1], ' ') FOR i IN {starts}]"


_LETTERS_AND_DIGITS = _words(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_ALL_BUT_SPACES = _words(r"[^\x20\x09-\x0D]+")

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
    SELECT doc_id, {_LETTERS_AND_DIGITS} AS words FROM documents
), windows AS (
    SELECT item_id::VARCHAR AS item, least(len(words), 10) AS n, unnest({_word_ngrams_sql(10)}) AS phrase
    FROM (SELECT item_id, {_LETTERS_AND_DIGITS} AS words FROM benchmark)
), stretches AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS start,
           unnest([array_to_string(words[i : i + n - 1], ' ')
                   FOR i IN range(1, len(words) - n + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item, unnest(range(start, start + n)) AS place
          FROM stretches JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_sort(list_distinct({_word_ngrams_sql(5)})) AS shingles, len(shingles) AS size,
           if(size = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS original_id
    FROM (SELECT doc_id, {_ALL_BUT_SPACES} AS words FROM documents)
), held AS (
    SELECT doc_id, size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id FROM held a JOIN held b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached (doc_id, origin) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, size AS n_shingles, min(origin) AS component_id, original_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""
