"""DuckDB SQL equivalents of ``queries``, limited to the results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

ARCHIVED_PAGES = """
    SELECT page_id, payload_bytes, payload_digest,
           CASE WHEN original = page_id THEN 'response' ELSE 'revisit' END AS record_type,
           nullif(original, page_id) AS refers_to
    FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
                 CASE WHEN payload_bytes < 1000 THEN page_id ELSE max(page_id) OVER (PARTITION BY payload) END original
          FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
         items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
         windows AS (
             SELECT item_id, least(len(words), 10) AS size,
                    unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1:i + 10])) AS phrase
             FROM items WHERE len(words) > 0),
         places AS (
             SELECT doc_id, place,
                    list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) ahead
             FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)),
         hits AS (
             SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
             FROM (SELECT doc_id, place, ahead[1:size] AS phrase, size FROM places, (SELECT DISTINCT size FROM windows))
             JOIN windows USING (phrase, size))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
           n_hit > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

LICENSE_KEY_PHRASES = f"""
    WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
         places AS (
             SELECT doc_id, place, word || ' ' || lead(word) OVER w AS two, lead(word, 2) OVER w AS third,
                    CASE WHEN two = 'cc by' THEN 'cc-by'
                         WHEN two = 'general public' AND third = 'license' THEN 'gpl'
                         WHEN two = 'all rights' AND third = 'reserved' THEN 'reserved' END AS label
             FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
             WINDOW w AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM docs)
    LEFT JOIN (SELECT * FROM places WHERE label IS NOT NULL) USING (doc_id)
    GROUP BY doc_id, n_words"""
