"""Brute-force DuckDB implementations of the corpus queries expressible in SQL. They assume unique document ids."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM words
), shingles AS (
    SELECT DISTINCT doc_id,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           AS shingle
    FROM numbered QUALIFY place <= greatest(n - 5, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

REPEATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts)))::INTEGER AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), filled AS (
    SELECT doc_id, place, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, place, lead(place, 2) OVER w AS last_place,
           [content, lead(content, 1) OVER w, lead(content, 2) OVER w] AS contents
    FROM filled WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY last_place IS NOT NULL
), later AS (
    SELECT * FROM windows QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, place) > 1
), marked AS (
    SELECT *, EXISTS (FROM later r WHERE r.doc_id = l.doc_id AND l.place BETWEEN r.place AND r.last_place) AS removed
    FROM lines l
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT removed), '') END
       AS text,
       coalesce(list(place ORDER BY place) FILTER (removed), []) AS removed_lines,
       count(*) FILTER (removed)::INTEGER AS n_removed
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""
