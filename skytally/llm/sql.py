"""DuckDB SQL equivalents of the corpus queries, or of the parts that plain SQL can express."""

TEXTS_WITHOUT_BOILERPLATE = r"""
    WITH lines AS (
             SELECT *, trim(line, E' \t\r\f' || chr(11)) AS content
             FROM (SELECT doc_id, source, unnest(parts) AS line,
                          generate_subscripts(parts, 1) AS position
                   FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents))),
         judged AS (
             SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5
                       AS widespread
             FROM lines)
    SELECT doc_id,
           CASE WHEN text IS NOT NULL THEN coalesce(
               string_agg(line, chr(10) ORDER BY position) FILTER (NOT widespread), '') END AS text,
           count(*) FILTER (widespread)::INTEGER AS removed_lines
    FROM documents LEFT JOIN judged USING (doc_id)
    GROUP BY doc_id, documents.text
"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]))
    SELECT query_id,
           row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
           vec_id, score
    FROM (SELECT asked.vec_id AS query_id, other.vec_id,
                 list_inner_product(asked.vector, other.vector)::BIGINT AS score
          FROM vectors AS asked JOIN vectors AS other ON asked.vec_id <> other.vec_id
          WHERE asked.vec_id % 100 = 0)
    QUALIFY rank <= 10
"""

LISTED_URL_RULES = """
    WITH entries(domain, prefix) AS (
             VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
                    ('net', '/es/'), ('net', '/fr/')),
         parts AS (
             SELECT page_id,
                    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
                    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
             FROM pages)
    SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
    FROM parts
    LEFT JOIN entries ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY page_id, host, path
"""
