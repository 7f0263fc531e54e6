"""DuckDB statements of the record-side queries, used as independent checks.

Records are reduced to the newest version per work id; the start date is
2015-01-01.  The date shape is the one the library parses.
"""

from topicfolio.functions.dates import DATE_SHAPE
from topicfolio.operators.catalog_sql import ROSTER_IDS_SQL

_CURRENT = """
cur AS (
  SELECT * FROM work_records
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1
)"""

_DATED = _CURRENT + f""",
texts AS (
  SELECT id AS work_id, publication_year,
         coalesce(nullif(publication_date, ''), nullif(from_publication_date, ''),
                  nullif(host_venue.published_date, '')) AS published_date
  FROM cur
),
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(coalesce(published_date, ''), '{DATE_SHAPE}') THEN
           try_strptime(
             regexp_extract(published_date, '{DATE_SHAPE}', 1) || '-' ||
             coalesce(nullif(regexp_extract(published_date, '{DATE_SHAPE}', 2), ''),
                      nullif(regexp_extract(published_date, '{DATE_SHAPE}', 4), ''), '01') || '-' ||
             coalesce(nullif(regexp_extract(published_date, '{DATE_SHAPE}', 3), ''),
                      nullif(regexp_extract(published_date, '{DATE_SHAPE}', 5), ''), '01'),
             '%Y-%m-%d')
         END AS parsed_date
  FROM texts
),
dated AS (
  SELECT work_id, published_date, parsed_date, publication_year,
         CAST(coalesce(year(parsed_date), publication_year) AS INTEGER) AS year,
         coalesce(CASE WHEN parsed_date IS NOT NULL THEN parsed_date >= TIMESTAMP '2015-01-01'
                       ELSE coalesce(year(parsed_date), publication_year) >= 2015 END, false) AS kept
  FROM parsed
)"""

_SLOTS = """
slots AS (
  SELECT id AS work_id, a.pos AS position, a.a AS authorship, a.a.author.id AS aid
  FROM (SELECT id, unnest(list_transform(authorships, lambda x, i: {'pos': i, 'a': x})) AS a FROM cur)
),
ids AS (SELECT openalex_id FROM (__ROSTER__)),
firsts AS (
  SELECT work_id, aid, min(position) AS position FROM slots WHERE aid IS NOT NULL GROUP BY 1, 2
)""".replace("__ROSTER__", ROSTER_IDS_SQL.strip())


def _with(body: str, ctes: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


RECORD_DATES_SQL = _with("SELECT work_id, published_date, year FROM dated", _DATED)
RECORDS_SINCE_SQL = _with("SELECT work_id, published_date, year FROM dated WHERE kept", _DATED)

BEST_INSTITUTIONS_SQL = _with("""
, insts AS (
  SELECT work_id, position, i.pos AS ipos, i.x AS inst
  FROM (SELECT work_id, position,
               unnest(list_transform(list_filter(authorship.institutions, lambda y: y IS NOT NULL),
                                     lambda x, j: {'pos': j, 'x': x})) AS i
        FROM slots)
),
chosen AS (
  SELECT work_id, position,
         arg_max(inst, [length(coalesce(inst.display_name, '')), -ipos]) AS inst
  FROM insts GROUP BY 1, 2
)
SELECT work_id, CAST(position AS INTEGER) AS position,
       coalesce(nullif(inst.ror, ''), nullif(inst.id, '')) AS institution_key,
       coalesce(nullif(inst.display_name, ''), nullif(inst.ror, ''), nullif(inst.id, '')) AS institution_name
FROM chosen
""", _CURRENT + "," + _SLOTS).replace("\n, insts", ",\ninsts")

ROSTER_WORKS_SQL = _with("""
SELECT i.openalex_id AS author_openalex_id, f.work_id, CAST(f.position AS INTEGER) AS position,
       s.authorship.raw_affiliation_string AS raw_affiliation
FROM ids i
JOIN firsts f ON f.aid = i.openalex_id
JOIN slots s ON s.work_id = f.work_id AND s.position = f.position
""", _CURRENT + "," + _SLOTS)

ROSTER_COVERAGE_SQL = _with("""
SELECT i.openalex_id, count(*) AS roster_rows,
       coalesce(max(w.works), 0) AS works
FROM ids i
LEFT JOIN (
  SELECT f.aid, count(DISTINCT f.work_id) AS works
  FROM firsts f JOIN dated d ON d.work_id = f.work_id AND d.kept GROUP BY 1
) w ON w.aid = i.openalex_id
GROUP BY 1
""", _DATED + "," + _SLOTS)

RECORD_QUARANTINE_SQL = _with("""
, listed AS (
  SELECT DISTINCT f.work_id FROM firsts f WHERE f.aid IN (SELECT openalex_id FROM ids)
),
usable AS (
  SELECT id AS work_id,
         coalesce(len(list_filter(concepts, lambda c: c.id IS NOT NULL AND c.id <> '' AND c.level IS NOT NULL)), 0) > 0
           AS has_concept
  FROM cur
)
SELECT d.work_id, 'no_date' AS reason FROM dated d WHERE d.parsed_date IS NULL AND d.publication_year IS NULL
UNION ALL
SELECT d.work_id, 'before_start' FROM dated d
WHERE NOT (d.parsed_date IS NULL AND d.publication_year IS NULL) AND NOT d.kept
UNION ALL
SELECT work_id, 'no_concepts' FROM usable WHERE NOT has_concept
UNION ALL
SELECT d.work_id, 'no_roster_author' FROM dated d WHERE d.work_id NOT IN (SELECT work_id FROM listed)
""", _DATED + "," + _SLOTS).replace("\n, listed", ",\nlisted")
