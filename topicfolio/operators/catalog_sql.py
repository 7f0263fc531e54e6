"""DuckDB statements of the roster, seed, taxonomy and curation queries, used as independent checks."""

# Python's str.isspace() set, as an RE2 character class.
_WS = (r"[\x{09}\x{0A}\x{0B}\x{0C}\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def _strip(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


ROSTER_IDS_SQL = f"""
SELECT {_strip('"OpenAlexID"')} AS openalex_id FROM roster
WHERE "OpenAlexID" IS NOT NULL AND {_strip('"OpenAlexID"')} NOT IN ('', 'nan')
"""

STAGED_AUTHORS_SQL = """
SELECT CAST("Name" AS VARCHAR) AS name, CAST("OpenAlexID" AS VARCHAR) AS openalex_id, '' AS affiliation FROM roster
"""

_CLEAN_OVERRIDES = f"""
clean AS (
  SELECT nullif({_strip('author_openalex_id')}, '') AS author_openalex_id,
         nullif({_strip('unit_id')}, '') AS unit_id,
         nullif({_strip('unit_name')}, '') AS unit_name, row_order
  FROM author_overrides
),
kept AS (SELECT * FROM clean WHERE author_openalex_id IS NOT NULL),
last AS (
  SELECT author_openalex_id, unit_id, unit_name, row_order FROM kept
  QUALIFY row_number() OVER (PARTITION BY author_openalex_id ORDER BY row_order DESC) = 1
)"""

OVERRIDE_TABLE_SQL = f"WITH {_CLEAN_OVERRIDES.strip()}\nSELECT * FROM last"

OVERRIDE_CONFLICTS_SQL = f"""WITH {_CLEAN_OVERRIDES.strip()},
per AS (
  SELECT author_openalex_id, count(*) AS rows,
         count(DISTINCT coalesce(unit_id, chr(0)) || chr(1) || coalesce(unit_name, chr(0))) AS variants
  FROM kept GROUP BY 1
)
SELECT p.author_openalex_id, p.rows, p.variants, l.unit_id, l.unit_name
FROM per p JOIN last l USING (author_openalex_id) WHERE p.variants >= 2
"""

TAXONOMY_SEED_SQL = """
SELECT id, label, level,
       coalesce(array_to_string(parents, ','), '') AS parents,
       coalesce(array_to_string(synonyms, '|'), '') AS synonyms,
       coalesce(array_to_string(include_keywords, '|'), '') AS include_keywords,
       coalesce(array_to_string(exclude_keywords, '|'), '') AS exclude_keywords
FROM taxonomy_nodes
"""

_LINKS = """
links AS (
  SELECT DISTINCT id, parent FROM (SELECT id, unnest(parents) AS parent FROM taxonomy_nodes) WHERE parent IS NOT NULL
)"""

TAXONOMY_DANGLING_PARENTS_SQL = f"""WITH {_LINKS.strip()}
SELECT id, parent FROM links WHERE parent NOT IN (SELECT id FROM taxonomy_nodes)
"""

TAXONOMY_ANCESTORS_SQL = f"""WITH RECURSIVE {_LINKS.strip()},
walk(id, ancestor, depth) AS (
  SELECT id, parent, 1 FROM links
  UNION
  SELECT w.id, l.parent, w.depth + 1 FROM walk w JOIN links l ON l.id = w.ancestor WHERE w.depth < 100
)
SELECT id, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""

TAXONOMY_COVERAGE_SQL = """
SELECT t.id, t.level, CAST(coalesce(c.works, 0) AS BIGINT) AS works, coalesce(c.works, 0) > 0 AS matched
FROM taxonomy_nodes t
LEFT JOIN (SELECT concept_id, count(DISTINCT work_id) AS works FROM authored_works GROUP BY 1) c
  ON c.concept_id = t.id
"""

CONCEPT_LABEL_VARIANTS_SQL = """
SELECT concept_id, count(DISTINCT concept_label_openalex) AS variants, max(concept_label_openalex) AS chosen
FROM authored_works GROUP BY 1 HAVING count(DISTINCT concept_label_openalex) >= 2
"""

AUTHOR_UNIT_MOVES_SQL = """
WITH per_year AS (
  SELECT author_openalex_id, year, unit_id_auto, count(DISTINCT work_id) AS n
  FROM authored_works WHERE year IS NOT NULL GROUP BY 1, 2, 3
),
main AS (
  SELECT author_openalex_id, year, unit_id_auto FROM per_year
  QUALIFY row_number() OVER (PARTITION BY author_openalex_id, year ORDER BY n DESC, unit_id_auto) = 1
),
stepped AS (
  SELECT *, lag(unit_id_auto) OVER (PARTITION BY author_openalex_id ORDER BY year) AS prev FROM main
)
SELECT author_openalex_id,
       arg_min(unit_id_auto, year) AS first_unit, min(year) AS first_year,
       arg_max(unit_id_auto, year) AS last_unit, max(year) AS last_year,
       count(DISTINCT unit_id_auto) AS units,
       count(*) FILTER (WHERE prev IS NOT NULL AND prev <> unit_id_auto) AS moves
FROM stepped GROUP BY 1
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> unit_id_auto) > 0
"""

# The library reports the smallest of a unit's names, which the statement states too.
UNIT_DIRECTORY_SQL = """
SELECT unit_id_auto, min(unit_name_auto) AS name, count(DISTINCT unit_name_auto) AS names,
       count(DISTINCT author_openalex_id) AS authors, count(DISTINCT work_id) AS works
FROM authored_works GROUP BY 1
"""
