"""Brute-force DuckDB SQL reference implementations of seven queries, used by the tests to verify their results."""

EXACT_DEDUP_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), grouped AS (
    SELECT *, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size
    FROM hashed
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""

TOP_K_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

URL_FILTER_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER in_text, lead(word, 2) OVER in_text) AS shingle
    FROM placed
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
    GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n_shingles + y.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

FILL_IN_MIDDLE_SQL = r"""
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
           [('0x' || substr(sha256('7:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
           coalesce(array_to_string(lines[1:a], ''), '') AS head,
           coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
           coalesce(array_to_string(lines[b + 1:n], ''), '') AS tail,
           CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

FILTER_AUDIT_SQL = r"""
WITH RECURSIVE letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), beginnings(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM beginnings JOIN letters ON NOT contains(filter_order, letter)
), worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS MATERIALIZED (
    SELECT part, quality, toxic,
           if(len(words) < 100, 'A', '') || if(100 * len(list_distinct(words)) < 80 * len(words), 'B', '')
           || if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 10 * length(whole), 'C', '')
           || if(regexp_matches(whole, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '') AS failed
    FROM worded LEFT JOIN labels USING (doc_id)
), followed AS (
    SELECT *, coalesce(list_min([place FOR place IN range(1, 6) IF contains(failed, filter_order[place])]), 6) AS gone
    FROM judged, beginnings
    WHERE length(filter_order) = 5
), counted AS (
    SELECT part, filter_order, step::INTEGER AS step,
           count(*) FILTER (gone > step) AS kept,
           count(*) FILTER (gone = step) AS removed,
           count(*) FILTER (gone < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (gone = step AND quality = 1) AS good_lost,
           count(*) FILTER (gone = step AND toxic = 1) AS toxic_lost
    FROM followed, range(1, 6) AS steps(step)
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counted
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), pairs AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b, list_cosine_similarity(x.vector, y.vector) AS cosine
    FROM vectors x JOIN vectors y ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.vec_id != y.vec_id
), links AS (
    SELECT a, b FROM pairs WHERE cosine >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, b FROM reached JOIN links ON other = a
)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links, min(other) AS component_id,
       vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
"""
