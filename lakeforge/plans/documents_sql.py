"""Reference SQL (DuckDB dialect) stating what the document similarity queries return."""

_TOKENS = r"""
toks AS (
  SELECT doc_id,
         list_filter(string_split_regex(regexp_replace(lower(text), '[^\p{L}\s]', '', 'g'),
                                        '\s+'), lambda x: x <> '') AS tokens
  FROM documents
),
words AS (SELECT DISTINCT doc_id, unnest(tokens) AS word FROM toks),
sizes AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
pairs AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, count(*) AS shared
  FROM words a JOIN words b ON a.word = b.word AND a.doc_id < b.doc_id
  GROUP BY 1, 2
),
scored AS (
  SELECT doc_a, doc_b, CAST(shared AS BIGINT) AS shared,
         shared / sqrt(na.n * nb.n) AS cosine
  FROM pairs JOIN sizes na ON na.doc_id = doc_a JOIN sizes nb ON nb.doc_id = doc_b
)"""

TOKENIZE_DOCUMENTS_SQL = f"WITH {_TOKENS} SELECT doc_id, tokens FROM toks"

VOCABULARY_SQL = f"""WITH {_TOKENS}
SELECT CAST(row_number() OVER (ORDER BY word) - 1 AS BIGINT) AS term_id, word
FROM (SELECT DISTINCT word FROM words)"""

COSINE_PAIRS_SQL = f"WITH {_TOKENS} SELECT * FROM scored"

TOP_SIMILAR_SQL = f"""WITH {_TOKENS},
both_ AS (
  SELECT doc_a AS doc_id, doc_b AS similar_id, round(cosine, 6) AS c FROM scored
  UNION ALL SELECT doc_b, doc_a, round(cosine, 6) FROM scored
),
cands AS (
  SELECT d.doc_id, o.doc_id AS similar_id, coalesce(b.c, 0.0) AS cosine
  FROM documents d JOIN documents o ON d.doc_id <> o.doc_id
  LEFT JOIN both_ b ON b.doc_id = d.doc_id AND b.similar_id = o.doc_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY cosine DESC, similar_id) AS r
  FROM cands
)
SELECT doc_id, CAST(r AS INTEGER) AS rank, similar_id, cosine FROM ranked WHERE r <= 3"""

TOP_SIMILAR_FOR_IDS_SQL = f"""SELECT * FROM ({TOP_SIMILAR_SQL})
WHERE doc_id IN (SELECT doc_id FROM labels)"""
