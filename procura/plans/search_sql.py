"""Reference SQL (DuckDB dialect) for the unstemmed searches.

The word pattern is the library's own (no look-around, so RE2 runs it).
Searches with Russian stemming have no SQL here: DuckDB has no stemmer
without its full-text extension, so their tests use a brute-force scorer.
"""

from procura.constants import BM25_B, BM25_K1
from procura.functions.text import FORMAT_PATTERN, SINGLE_PATTERN, WORD_PATTERN
from procura.plans.table_sql import CLASSIFIER

_PATTERN = WORD_PATTERN.replace("'", "''")


def tokens(col: str) -> str:
    """Lower-cased word tokens holding a letter or digit."""
    visible = f"regexp_replace(lower({col}), '{FORMAT_PATTERN}', '', 'g')"
    return (
        f"list_filter(regexp_extract_all(regexp_replace({visible}, '{SINGLE_PATTERN}', ' \\1 ', 'g'), '{_PATTERN}'), "
        "lambda t: regexp_matches(t, '[\\p{L}\\p{Nd}]'))"
    )


LEDGER_ITEM_QUERIES = """
queries AS (
  SELECT DISTINCT item_name AS query FROM (
    SELECT item_name FROM ledger_101 UNION ALL SELECT item_name FROM ledger_105
    UNION ALL SELECT item_name FROM ledger_21
  ) WHERE item_name IS NOT NULL
),
query_terms AS (
  SELECT query, term, count(*) AS qtf
  FROM (SELECT query, unnest(""" + tokens("query") + """) AS term FROM queries)
  GROUP BY query, term
)"""


def field_scores(name: str, field: str) -> str:
    """CTEs scoring every document (``docs``: doc, field) against ``query_terms`` on one field."""
    return f"""
{name}_docs AS (SELECT doc, {tokens(field)} AS terms FROM docs WHERE {field} IS NOT NULL),
{name}_stats AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM {name}_docs),
{name}_post AS (
  SELECT doc, term, count(*) AS tf, max(dl) AS dl
  FROM (SELECT doc, len(terms) AS dl, unnest(terms) AS term FROM {name}_docs)
  GROUP BY doc, term
),
{name}_df AS (SELECT term, count(*) AS df FROM {name}_post GROUP BY term),
{name}_weights AS (
  SELECT p.doc, p.term,
    ln(1 + (s.n - d.df + 0.5) / (d.df + 0.5)) * p.tf * {BM25_K1 + 1}
      / (p.tf + {BM25_K1} * ({1 - BM25_B} + {BM25_B} * p.dl / s.avgdl)) AS w
  FROM {name}_post p JOIN {name}_df d ON p.term = d.term, {name}_stats s
),
{name}_scores AS (
  SELECT q.query, w.doc, round(sum(q.qtf * w.w), 9) AS s
  FROM query_terms q JOIN {name}_weights w ON q.term = w.term
  GROUP BY q.query, w.doc
)"""


SEARCH_CATEGORIES = (
    "WITH "
    + CLASSIFIER
    + """,
docs AS (
  SELECT row_number() OVER () AS doc, kpgz_code, kpgz_name, spgz_code, spgz_name FROM classifier
),"""
    + LEDGER_ITEM_QUERIES
    + ","
    + field_scores("kpgz", "kpgz_name")
    + ","
    + field_scores("spgz", "spgz_name")
    + """,
scored AS (
  SELECT query, doc, max(s) AS score FROM (
    SELECT query, doc, s FROM kpgz_scores UNION ALL SELECT query, doc, 2 * s FROM spgz_scores
  ) GROUP BY query, doc
),
ranked AS (
  SELECT s.query,
    row_number() OVER (PARTITION BY s.query
      ORDER BY s.score DESC, d.spgz_code ASC NULLS LAST, d.kpgz_code ASC NULLS LAST) AS rank,
    d.kpgz_code, d.kpgz_name, d.spgz_code, d.spgz_name, s.score
  FROM scored s JOIN docs d ON s.doc = d.doc
  WHERE s.score > 0
)
SELECT query, CAST(rank AS INTEGER) AS rank, kpgz_code, kpgz_name, spgz_code, spgz_name, score
FROM ranked WHERE rank <= 5"""
)

TOKENIZE_POSTINGS = f"""
WITH docs AS (
  SELECT global_id, {tokens("spgzname")} AS terms FROM positions WHERE spgzname IS NOT NULL
),
stats AS (SELECT count(*) AS n_docs, avg(len(terms)) AS avgdl FROM docs),
post AS (
  SELECT global_id, term, CAST(count(*) AS INTEGER) AS tf, CAST(max(dl) AS INTEGER) AS doc_len
  FROM (SELECT global_id, len(terms) AS dl, unnest(terms) AS term FROM docs)
  GROUP BY global_id, term
)
SELECT p.global_id, p.term, p.tf, p.doc_len,
  count(*) OVER (PARTITION BY p.term) AS df, s.n_docs, CAST(s.avgdl AS DOUBLE) AS avgdl
FROM post p, stats s"""
