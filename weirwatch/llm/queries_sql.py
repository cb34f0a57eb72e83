"""DuckDB reference SQL for the corpus queries. Assumes that ids are unique in each table."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS last_place
    FROM worded
)"""

# Maximum fraction of a text's word characters allowed in repeated n-grams, by n-gram length.
_NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
_SHARE_LIMITS = {"dup_line": 0.20} | {
    f"dup_{n}gram": limit for n, limit in _NGRAM_LIMITS.items()
}


def _build_coverage_sql(length: int, condition: str) -> str:
    """Build a subquery flagging words in any ``length``-word ``passage`` meeting ``condition``."""
    return f"""(
    WITH passages AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
        ) AS passage
        FROM placed
    ),
    judged AS (SELECT *, place + {length - 1} <= last_place AND {condition} AS meets FROM passages)
    SELECT doc_id, place, word, {length} AS passage_words, bool_or(meets) OVER (
        PARTITION BY doc_id ORDER BY place ROWS {length - 1} PRECEDING
    ) AS covered
    FROM judged
)"""


def _build_shingles_sql(table: str, key: str) -> str:
    """Build a subquery of each text's distinct five-word shingles. Shorter texts yield one."""
    return rf"""(
    SELECT {key}, unnest(list_distinct([
        array_to_string(words[place:place + 4], ' ')
        FOR place IN generate_series(1, greatest(len(words) - 4, 1))
    ])) AS shingle
    FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\p{{Nd}}]+') AS words FROM {table})
    WHERE len(words) > 0
)"""


BENCHMARK_CONTAINMENT = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size
    FROM {_build_shingles_sql("(SELECT DISTINCT item_id, text FROM benchmark)", "item_id, text")}
),
contained AS (
    SELECT doc_id, item_id, count(*) / size AS share
    FROM {_build_shingles_sql("documents", "doc_id")} JOIN items USING (shingle)
    GROUP BY doc_id, item_id, text, size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS is_contaminated, coalesce(max(share), 0) AS containment,
       coalesce(list_sort(list(DISTINCT item_id) FILTER (share > 0), 'ASC', 'NULLS FIRST'), [])
           AS item_ids
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
"""

PAYLOAD_REVISITS = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referring
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH {_WORDS_CTE}
SELECT doc_id, count(word) AS n_words, count(*) FILTER (covered) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT covered), ''))
           AS kept_sha256
FROM documents
LEFT JOIN {_build_coverage_sql(50, "doc_id > min(doc_id) OVER (PARTITION BY passage)")} USING (doc_id)
GROUP BY doc_id
"""

_REPEATED_NGRAMS = " UNION ALL ".join(
    _build_coverage_sql(length, "count(*) OVER (PARTITION BY doc_id, passage) > 1")
    for length in _NGRAM_LIMITS
)
_NGRAM_CHARS = ", ".join(
    f"sum(length(word)) FILTER (passage_words = {length}) AS dup_{length}gram_chars"
    for length in _NGRAM_LIMITS
)
_SHARES = ", ".join(
    f"coalesce({metric}_chars / chars, 0) AS {metric}_share" for metric in _SHARE_LIMITS
)
_BREACHES = ", ".join(
    f"IF({metric}_share > {limit}, '{metric}_share', NULL)"
    for metric, limit in _SHARE_LIMITS.items()
)

REPETITION_COVERAGE = rf"""
WITH {_WORDS_CTE},
sizes AS (SELECT doc_id, count(*) AS words, sum(length(word)) AS chars FROM placed GROUP BY doc_id),
ngrams AS (
    SELECT doc_id, count(*) FILTER (passage_words = 5) AS repeat_words, {_NGRAM_CHARS}
    FROM ({_REPEATED_NGRAMS})
    WHERE covered
    GROUP BY doc_id
),
distinct_lines AS (
    SELECT doc_id, count(*) - 1 AS repeats,
           length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS line_chars
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
    GROUP BY doc_id, line
),
lines AS (
    SELECT doc_id, sum(repeats) AS dup_lines, sum(repeats * line_chars) AS dup_line_chars
    FROM distinct_lines
    WHERE line_chars > 0
    GROUP BY doc_id
),
measured AS (
    SELECT doc_id, coalesce(words, 0) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
           coalesce(len(regexp_extract_all(text, '[#*$%&|<>]')), 0) AS n_symbols,
           coalesce(dup_lines, 0)::BIGINT AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words, {_SHARES}
    FROM documents
    LEFT JOIN sizes USING (doc_id) LEFT JOIN ngrams USING (doc_id) LEFT JOIN lines USING (doc_id)
),
ruled AS (
    SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           [breach FOR breach IN [{_BREACHES}] IF breach IS NOT NULL] AS broken_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND len(broken_rules) = 0 AS kept, COLUMNS('_share$'), broken_rules
FROM ruled
"""
