"""DuckDB reference queries for the exact corpus jobs, using their default parameters.

The queries enumerate every window and every pair, so they are only suitable for small corpora.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"
_NON_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _tokenize_sql(table: str, text: str, pattern: str) -> str:
    """Build SQL that adds a ``words`` array and a row ID ``doc`` to distinguish duplicate rows."""
    return f"""
        SELECT row_number() OVER () AS doc, *, regexp_extract_all({text}, '{pattern}') AS words
        FROM {table}"""


def _ngram_positions_sql(tokenized_table: str, n: int) -> str:
    """Build SQL that returns the ``phrase`` of up to ``n`` words starting at each word position."""
    return f"""
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING
        ) AS phrase
        FROM (
            SELECT doc, len(words) AS n_words, unnest(range(len(words))) AS place,
                unnest(words) AS word
            FROM {tokenized_table}
        )"""


BENCHMARK_CONTAMINATION = f"""
    WITH docs AS MATERIALIZED ({_tokenize_sql("documents", _LOWER_TEXT, _ALPHANUMERIC)}),
    items AS MATERIALIZED ({_tokenize_sql("benchmark", _LOWER_TEXT, _ALPHANUMERIC)}),
    wanted AS (
        SELECT DISTINCT item_id::VARCHAR AS item_id, word, phrase, least(n_words, 10) AS width
        FROM ({_ngram_positions_sql("items", 10)}) JOIN items USING (doc)
        WHERE place + least(n_words, 10) <= n_words
    ),
    hits AS (
        SELECT doc, item_id, unnest(range(place, place + width)) AS place
        FROM ({_ngram_positions_sql("docs", 10)}) found JOIN wanted USING (word)
        WHERE starts_with(found.phrase || ' ', wanted.phrase || ' ')
    )
    SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
        count(place) > 0 AS contaminated
    FROM docs LEFT JOIN hits USING (doc)
    GROUP BY doc, doc_id
"""

REPEATED_BYTES = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS doc, doc_id, encode({_TEXT}) AS bytes,
            octet_length(encode({_TEXT})) AS n_bytes
        FROM documents
    ),
    strings AS (
        SELECT doc, place, md5_number(bytes[place + 1 : place + 200]) AS digest
        FROM (SELECT doc, bytes, unnest(range(n_bytes - 199)) AS place FROM docs)
    ),
    cuts AS (
        SELECT doc, place, false AS is_end FROM strings
        QUALIFY count(*) OVER (PARTITION BY digest) > 1
        UNION ALL
        SELECT doc, n_bytes, true FROM docs
    ),
    gaps AS (
        SELECT *, lag(place + 200) OVER (PARTITION BY doc ORDER BY place) AS since FROM cuts
        QUALIFY since IS NULL OR since < place
    )
    SELECT doc_id, n_bytes, (n_bytes - sum(place - coalesce(since, 0)))::BIGINT AS n_removed,
        count(*) FILTER (NOT is_end) AS n_spans,
        sha256(unhex(string_agg(hex(bytes[coalesce(since, 0) + 1 : place]), '' ORDER BY place)))
            AS kept_sha256
    FROM docs JOIN gaps USING (doc)
    GROUP BY doc, doc_id, n_bytes
"""

COPIED_PASSAGES = f"""
    WITH docs AS MATERIALIZED ({_tokenize_sql("documents", _TEXT, _NON_SPACE)}),
    ids AS (SELECT doc, doc_id FROM docs),
    places AS ({_ngram_positions_sql("docs", 50)}),
    copies AS (
        SELECT doc, place FROM places JOIN ids USING (doc)
        WHERE place + 50 <= n_words
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
    ),
    removed AS (SELECT DISTINCT doc, unnest(range(place, place + 50)) AS place FROM copies)
    SELECT doc_id, count(word) AS n_words, count(removed.doc) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (removed.doc IS NULL), ''))
            AS kept_sha256
    FROM ids LEFT JOIN places USING (doc) LEFT JOIN removed USING (doc, place)
    GROUP BY ids.doc, doc_id
"""

NEAR_DUPLICATES = f"""
    WITH RECURSIVE docs AS MATERIALIZED ({_tokenize_sql("documents", _LOWER_TEXT, _NON_SPACE)}),
    shingles AS MATERIALIZED (
        SELECT DISTINCT doc, phrase FROM ({_ngram_positions_sql("docs", 5)})
        WHERE place + least(n_words, 5) <= n_words
    ),
    sizes AS MATERIALIZED (
        SELECT doc, doc_id, count(phrase) AS n_shingles
        FROM docs LEFT JOIN shingles USING (doc) GROUP BY ALL
    ),
    pairs AS (
        SELECT a.doc, b.doc AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (phrase) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT pairs.doc, other FROM pairs JOIN sizes a USING (doc) JOIN sizes b ON b.doc = other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
    ),
    reach AS (
        SELECT doc, doc AS other FROM sizes
        UNION
        SELECT reach.doc, links.other FROM reach JOIN links ON links.doc = reach.other
    )
    SELECT a.doc_id, a.n_shingles, min(b.doc_id) AS component_id, count(*) AS component_size
    FROM reach JOIN sizes a USING (doc) JOIN sizes b ON b.doc = other
    GROUP BY a.doc, a.doc_id, a.n_shingles
"""
