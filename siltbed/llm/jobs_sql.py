"""DuckDB reference queries for corpus jobs with exactly specified results, intended for small tables."""

from string import ascii_lowercase, ascii_uppercase

# Base32-encode the digest: every five hex digits map to four base32 digits.
ARCHIVED_PAGES = f"""
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
           min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))
SELECT page_id, payload_bytes,
       array_to_string([
           '{ascii_uppercase}234567'[
               (CAST('0x' || substr(digest, n // 4 * 5 + 1, 5) AS INT) >> 15 - n % 4 * 5) % 32 + 1]
           FOR n IN range(32)], '') AS payload_digest,
       if(page_id > first_id, 'revisit', 'response') AS record_type,
       if(page_id > first_id, first_id, NULL) AS refers_to
FROM payloads
"""

NEAR_DUPLICATES = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
               concat_ws(' ', words[n], words[n + 1], words[n + 2])
               FOR n IN generate_series(1, greatest(len(words) - 2, 1))]) AS shingle
    FROM texts WHERE len(words) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE doc_id = documents.doc_id) AS n_shingles,
       (SELECT min(other) FROM reached WHERE doc_id = documents.doc_id) AS component_id
FROM documents
"""

REPEATED_PASSAGES = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents),
windows AS (
    SELECT doc_id, place, content[place:place + 49] AS ahead
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM texts)),
judged AS (
    SELECT doc_id, place, hex(ahead[1:1]) AS digits,
           octet_length(ahead) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS is_repeat
    FROM windows),
covered AS (
    SELECT *,
           bool_or(is_repeat) OVER (along ROWS 49 PRECEDING) AS is_cut,
           bool_or(is_repeat) OVER (along ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS follows_cut
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_bytes,
       count(*) FILTER (is_cut) AS n_removed,
       count(*) FILTER (is_cut AND follows_cut IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT is_cut), '')))
           AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
