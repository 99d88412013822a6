"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT
    doc_id,
    max(doc_id) OVER copies AS keep_id,
    count(*) OVER copies AS group_size,
    row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

FILTER_INTERACTIONS_SQL = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders, letters WHERE NOT contains(filter_order, letter)
),
steps AS (
    SELECT filter_order, letter, strpos(filter_order, letter)::INT AS step
    FROM orders, letters WHERE length(filter_order) = 5
),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
),
judged AS (SELECT doc_id, bool_or(quality = 1) AS good, bool_or(toxic = 1) AS toxic FROM labels GROUP BY doc_id),
fates AS (
    SELECT *, contains(failed, letter) AS fails,
        translate(failed, left(filter_order, step - 1), '') <> failed AS gone
    FROM verdicts LEFT JOIN judged USING (doc_id), steps
),
counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (NOT fails AND NOT gone) AS kept,
        count(*) FILTER (fails AND NOT gone) AS removed,
        count(*) FILTER (fails AND gone) AS redundant,
        count(*) FILTER (failed = letter) AS unique_fails,
        count(*) FILTER (fails AND NOT gone AND good) AS good_lost,
        count(*) FILTER (fails AND NOT gone AND toxic) AS toxic_lost
    FROM fates GROUP BY ALL
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')"""

BENCHMARK_SEARCH_SQL = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS doc_no, doc_id, {_TERMS_SQL} AS terms FROM documents),
items AS MATERIALIZED (SELECT row_number() OVER () AS item_no, item_id, {_TERMS_SQL} AS terms FROM benchmark),
corpus AS (SELECT count(*) AS n_documents, sum(len(terms))::BIGINT AS total_length FROM texts WHERE len(terms) > 0),
postings AS (
    SELECT doc_no, doc_id, n, term, count(*) AS tf
    FROM (SELECT doc_no, doc_id, len(terms) AS n, unnest(terms) AS term FROM texts) GROUP BY ALL
),
impacts AS (
    SELECT doc_no, doc_id, term,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
            * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * n_documents) // total_length))) AS impact
    FROM postings, corpus
),
scores AS (
    SELECT item_no, item_id, doc_no, doc_id, sum(impact)::BIGINT AS score
    FROM (SELECT item_no, item_id, unnest(terms) AS term FROM items) JOIN impacts USING (term) GROUP BY ALL
)
SELECT item_id, (row_number() OVER best_first)::INT AS rank, doc_id, score
FROM scores WHERE score > 0
WINDOW best_first AS (PARTITION BY item_no ORDER BY score DESC, doc_id NULLS LAST)
QUALIFY rank <= 10
"""
