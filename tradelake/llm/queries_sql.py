"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT DISTINCT coalesce(CAST(item_id AS VARCHAR), '') AS item_id, {_WORDS_SQL} AS words FROM benchmark),
item_places AS (
    SELECT *, least(len(words), 10) AS size, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS item_place
    FROM items WHERE len(words) > 0
),
windows AS (
    SELECT item_id, hash(words) AS item_text, size, item_place, words[item_place] AS word,
        words[item_place : item_place + size - 1] AS wanted
    FROM item_places
),
doc_words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS found
    FROM doc_words
),
occurrences AS (
    SELECT doc_id, place, size, item_id, item_text, place - item_place AS shift
    FROM ahead JOIN windows USING (word) WHERE found[1 : size] = wanted
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY doc_id, item_id, item_text, shift ORDER BY place) AS run
    FROM occurrences
),
matches AS (
    SELECT doc_id, item_id, range(min(place), max(place + size)) AS places
    FROM runs GROUP BY doc_id, item_id, item_text, shift, run
),
hits AS (
    SELECT doc_id, len(list_distinct(flatten(list(places)))) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids, max(len(places)) AS longest_match
    FROM matches GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256, item_ids IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM docs LEFT JOIN hits USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (SELECT *, max(page_id) OVER (PARTITION BY payload) AS original FROM payloads),
records AS (SELECT *, coalesce(strlen(payload) >= 1000 AND page_id < original, false) AS is_revisit FROM originals)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN is_revisit THEN original END AS refers_to
FROM records
"""
