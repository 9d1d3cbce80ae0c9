"""Reference DuckDB SQL for the query results, to the extent that SQL can express them."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+')"

EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
           sha256(lowered) AS text_sha256
    FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
    WINDOW copies AS (PARTITION BY lowered)"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id, {_WORDS} AS words FROM documents
    ), sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[i + 1:i + 5], ' ')
            FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))]) AS shingles
        FROM words
    ), members AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT a.doc_id AS one, b.doc_id AS other
        FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION
        SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
    )
    SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(other) AS component_id,
           count(*) AS group_size
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id"""

URL_RULES_SQL = f"""
    WITH rules(rule_host, rule_path) AS (
        VALUES ('com', '/'), ('example.com', '/en/'), ('www.example.com', '/en/'),
               ('net', '/es/'), ('net', '/fr/')
    ), parts AS (
        SELECT page_id, regexp_extract(url, '://([^/?#]*)', 1) AS text,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, (
        SELECT max_by(rule_host || rule_path, length(rule_host || rule_path)) FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    ) AS rule
    FROM (SELECT page_id, {_LOWERED} AS host, path FROM parts)"""

DOCUMENT_SIZES_SQL = f"""
    SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
    FROM (SELECT doc_id, source, len({_WORDS}) AS size FROM documents)"""

# A space is used as the end-of-text token because no word can contain one.
UNIGRAM_SCORES_SQL = f"""
    WITH RECURSIVE checksums(doc_id, step, crc) AS (
        SELECT doc_id, 0, 4294967295 FROM documents
        UNION ALL
        SELECT doc_id, step + 1, xor(fed >> 1, (fed & 1) * 3988292384)
        FROM (SELECT *, xor(crc, if(step % 8 = 0, ascii((doc_id::TEXT)[step // 8 + 1]), 0)) AS fed
              FROM checksums WHERE step < 8 * length(doc_id::TEXT))
    ), folds AS (
        SELECT doc_id, xor(max_by(crc, step), 4294967295) % 5 = 1 AS held_out
        FROM checksums GROUP BY doc_id
    ), tokens AS MATERIALIZED (
        SELECT doc_id, held_out, unnest(list_append({_WORDS}, ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS MATERIALIZED (
        SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT sum(seen)::BIGINT AS train_tokens, sum(seen) + (count(*) + 1) / 2 AS mass FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
           sum(log10((coalesce(seen, 0) + 0.5) / mass)) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL"""
