"""Straightforward DuckDB SQL reference implementations of selected corpus queries."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents),
pieces AS (
    SELECT is_item, id, unnest(runs) AS piece, generate_subscripts(runs, 1) AS piece_no
    FROM (SELECT *, regexp_extract_all(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+|[\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS runs
          FROM texts)),
placed AS (
    SELECT *, sum(length(piece)) OVER (PARTITION BY is_item, id ORDER BY piece_no) AS stop
    FROM pieces),
words AS (
    SELECT is_item, id, piece AS word, stop - length(piece) AS start, stop,
           row_number() OVER (PARTITION BY is_item, id ORDER BY piece_no) AS place,
           count(*) OVER (PARTITION BY is_item, id) AS n_words,
           list(piece) OVER (PARTITION BY is_item, id ORDER BY piece_no
                             ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed WHERE regexp_matches(piece, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]')),
windows AS (
    SELECT id AS item_id, ahead, len(ahead) AS size
    FROM words WHERE is_item AND len(ahead) = least(n_words, 10)),
occurrences AS (
    SELECT d.id, w.item_id, d.place AS first, d.place + w.size - 1 AS last
    FROM (SELECT id, place, ahead[:size] AS run
          FROM words, (SELECT DISTINCT size FROM windows) WHERE NOT is_item) d
    JOIN windows w ON d.run = w.ahead),
hits AS (
    SELECT w.id, w.place, w.start, w.stop, bool_and(o.first = w.place) AS opens
    FROM words w JOIN occurrences o ON w.id = o.id AND w.place BETWEEN o.first AND o.last
    WHERE NOT w.is_item GROUP BY ALL),
spans AS (
    SELECT id, count(*) AS n_hit, min(start) AS start, max(stop) AS stop
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY place) AS span_no FROM hits)
    GROUP BY id, span_no)
SELECT doc_id,
       coalesce(n_words, 0) AS n_words,
       coalesce(n_hit, 0)::BIGINT AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated,
       coalesce(spans, '') AS spans
FROM documents
LEFT JOIN (SELECT DISTINCT id AS doc_id, n_words FROM words WHERE NOT is_item) USING (doc_id)
LEFT JOIN (SELECT id AS doc_id, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
           FROM occurrences GROUP BY id) USING (doc_id)
LEFT JOIN (SELECT id AS doc_id, sum(n_hit) AS n_hit,
                  string_agg(start || ':' || stop, ',' ORDER BY start) AS spans
           FROM spans GROUP BY id) USING (doc_id)
"""

EXACT_COPIES = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""

NEAR_COPIES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS place FROM split)
    QUALIFY place <= greatest(n_words - 4, 1)),
sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.n + y.n - common)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id,
       min(other) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id, n
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS MATERIALIZED (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
              translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)),
counts AS MATERIALIZED (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([x, x || ' ' || y, x || ' ' || y || ' ' || z]) AS phrase
          FROM (SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z
                FROM pieces))
    WHERE phrase IS NOT NULL GROUP BY ALL HAVING f >= 10),
cuts AS MATERIALIZED (
    SELECT lang, phrase, f AS a, k,
           array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS tail
    FROM (SELECT *, unnest(range(1, len(words))) AS k
          FROM (SELECT *, string_split(phrase, ' ') AS words FROM counts))),
scored AS (
    SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r,
           (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.phrase = head
    JOIN counts y ON y.lang = c.lang AND y.phrase = tail
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1),
longer AS (
    SELECT lang, phrase, max(a) AS f_longer
    FROM (SELECT lang, unnest([head, tail]) AS phrase, a FROM cuts) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
LEFT JOIN longer USING (lang, phrase)
WHERE 100 * coalesce(f_longer, 0) < 50 * a
QUALIFY rank <= 2000
"""
