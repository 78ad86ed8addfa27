"""Reference DuckDB SQL for the exactly specified columns of the corpus queries. Not designed to scale."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_TEXT = "coalesce(text, '')"


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _shingles_sql(width: int, last_start: str) -> str:
    return f"list_distinct([array_to_string(words[i:i + {width - 1}], ' ') FOR i IN generate_series(1, {last_start})])"


_LINE_KEY = _ascii_lower_sql(
    r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"
)

DEDUPLICATED_LINES = f"""
WITH lines AS (
    SELECT *, {_LINE_KEY} AS key
    FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT doc_id, string_split({_TEXT}, chr(10)) AS parts FROM documents))),
repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
           AS kept_sha256
FROM lines LEFT JOIN repeated USING (key) GROUP BY doc_id"""

_LETTER_WORDS = r"regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words"

CONTAINED_ITEMS = f"""
WITH held AS (
    SELECT doc_id, unnest({_shingles_sql(5, "len(words) - 4")}) AS shingle FROM (SELECT *, {_LETTER_WORDS} FROM documents)),
sought AS (
    SELECT item_id, len(shingles) AS item_shingles, unnest(shingles) AS shingle
    FROM (SELECT item_id, {_shingles_sql(5, "len(words) - 4")} AS shingles FROM (SELECT *, {_LETTER_WORDS} FROM benchmark)))
SELECT doc_id, item_id, item_shingles, count(*) AS shared_shingles, shared_shingles / item_shingles AS containment
FROM held JOIN sought USING (shingle) GROUP BY 1, 2, 3 HAVING containment >= 0.5"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, {_shingles_sql(3, "greatest(len(words) - 2, least(len(words), 1))")} AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower_sql(_TEXT)}, {_WORD}) AS words FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS here, b.doc_id AS there FROM members a JOIN members b USING (shingle)
    GROUP BY 1, 2, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT there, origin FROM reached JOIN links ON here = doc_id WHERE origin < there)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id, component_id = doc_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2"""
