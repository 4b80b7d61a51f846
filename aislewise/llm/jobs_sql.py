"""DuckDB reference queries that define the expected output of the exact corpus jobs."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""

NEAR_COPIES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 1) + 1),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3]))) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
), reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON member = one
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

DEDUPLICATED_TEXTS = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), worded AS (
    SELECT * FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), ahead AS (
    SELECT doc_id, line_no, list(line) OVER three AS texts, list(line_no) OVER three AS numbers
    FROM worded
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, numbers[1:n] AS numbers
    FROM ahead JOIN range(1, 4) lengths(n) ON n <= len(texts)
    WHERE n = 3 OR length(array_to_string(texts[1:n], '')) >= 200
    QUALIFY row_number() OVER (PARTITION BY texts[1:n] ORDER BY doc_id, line_no) > 1
), originals AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY content) AS original
    FROM (SELECT doc_id, list(line ORDER BY line_no) AS content FROM worded GROUP BY doc_id)
), boilerplate AS (
    SELECT line, count(DISTINCT original) AS n FROM worded JOIN originals USING (doc_id)
    GROUP BY line
    HAVING n >= 5 AND len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) >= 3
        OR n >= 100 AND 100 * n >= (SELECT count(DISTINCT original) FROM originals)
), later_boilerplate AS (
    SELECT doc_id, line_no FROM worded JOIN boilerplate USING (line)
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no) > 1
), removed AS (
    SELECT doc_id, unnest(numbers) AS line_no, true AS is_removed FROM later_runs
    UNION
    SELECT doc_id, line_no, true FROM later_boilerplate
    UNION
    SELECT doc_id, line_no, true FROM worded JOIN originals USING (doc_id) WHERE doc_id > original
)
SELECT doc_id,
    CASE WHEN count(line) > 0 THEN coalesce(
        string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') END AS text,
    count(is_removed) AS n_removed
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
"""
