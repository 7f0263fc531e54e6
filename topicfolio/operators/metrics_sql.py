"""Plain SQL of the simplest counts, as independent checks over tables registered under their names."""

GLOBALS_BY_PERIOD_SQL = """
SELECT period, concept_id, CAST(sum(global_works) AS BIGINT) AS global_works
FROM concept_year_totals GROUP BY 1, 2
"""
GLOBAL_CONCEPT_COUNTS_SQL = """
SELECT concept_id, year AS period, count(DISTINCT work_id) AS global_works
FROM authored_works GROUP BY 1, 2
"""
CONCEPTS_DIM_SQL = """
SELECT concept_id, max(concept_label_openalex) AS concept_label_openalex FROM authored_works GROUP BY 1
"""
