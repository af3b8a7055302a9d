"""What two corpus queries return, stated as brute-force DuckDB SQL over the documents. The tests compare the two."""

_WORDS = (
    "regexp_extract_all(translate(coalesce({0}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
    r"'[^\x20\x09-\x0D]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
words AS (
    SELECT doc_id, len(items) AS n_words, unnest(items) AS word, generate_subscripts(items, 1) AS place
    FROM (SELECT doc_id, {_WORDS.format("text")} AS items FROM documents)),
shingles AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id,
                 string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
          FROM words QUALIFY place >= least(n_words, 5))),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT other_id, reached FROM reach JOIN links USING (doc_id))
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
       (SELECT min(reached) FROM reach r WHERE r.doc_id = d.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = d.doc_id) AS n_links
FROM documents d
"""

DEDUPLICATED_LINES = f"""
WITH lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place, list_distinct({_WORDS.format("line")}) AS items
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS line_no
          FROM documents)),
words AS MATERIALIZED (SELECT place, len(items) AS size, unnest(items) AS word FROM lines),
repeats AS (
    SELECT a.place
    FROM (SELECT *, unnest(generate_series((4 * size + 4) // 5, 5 * size // 4)) AS other_size FROM words) a
    JOIN words b ON a.word = b.word AND a.other_size = b.size AND a.place > b.place
    GROUP BY a.place, b.place, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
marked AS (SELECT *, place IN (FROM repeats) AS is_repeat FROM lines)
SELECT doc_id,
       if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_repeat), '')) AS text,
       count(line) AS n_lines, count(line) FILTER (is_repeat) AS n_removed
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
