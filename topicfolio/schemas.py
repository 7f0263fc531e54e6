"""Declared schemas of every input and output table (no inference anywhere)."""

from pyspark.sql import types as T

INSTITUTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ror", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

AUTHORSHIP = T.StructType([
    T.StructField("author", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("raw_affiliation_string", T.StringType()),
    T.StructField("institutions", T.ArrayType(INSTITUTION)),
])

CONCEPT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
])

# One publication record version, as dumped by the harvester.
WORK_RECORD = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("publication_date", T.StringType()),
    T.StructField("from_publication_date", T.StringType()),
    T.StructField("publication_year", T.IntegerType()),
    T.StructField("host_venue", T.StructType([T.StructField("published_date", T.StringType())])),
    T.StructField("authorships", T.ArrayType(AUTHORSHIP)),
    T.StructField("concepts", T.ArrayType(CONCEPT)),
    T.StructField("updated_date", T.TimestampType()),
])

# The flat works table: one row per roster author x work x concept.
WORKS = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("published_date", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("author_openalex_id", T.StringType()),
    T.StructField("raw_affiliation", T.StringType()),
    T.StructField("unit_id_auto", T.StringType()),
    T.StructField("unit_name_auto", T.StringType()),
    T.StructField("institution_ror", T.StringType()),
    T.StructField("concept_id", T.StringType()),
    T.StructField("concept_level", T.IntegerType()),
    T.StructField("concept_label_openalex", T.StringType()),
])
WORKS_COLUMNS = [f.name for f in WORKS.fields]

# Topic x year totals, the denominators of global shares.
GLOBALS = T.StructType([
    T.StructField("concept_id", T.StringType()),
    T.StructField("period", T.IntegerType()),
    T.StructField("global_works", T.LongType()),
])

ROSTER_COLUMNS = [
    "Name", "Email", "Level", "RG1", "RG2", "RG3", "RG4", "Category", "Appointment",
    "OpenAlexID", "ORCID", "Display_name", "H_index", "I10_index", "Works_count", "Total_citations",
]
ROSTER = T.StructType([T.StructField(c, T.StringType()) for c in ROSTER_COLUMNS])

ALIAS_RULES = T.StructType([
    T.StructField("pattern", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("rule_order", T.LongType()),
])

OVERRIDES = T.StructType([
    T.StructField("author_openalex_id", T.StringType()),
    T.StructField("unit_id", T.StringType()),
    T.StructField("unit_name", T.StringType()),
    T.StructField("row_order", T.LongType()),
])

TAXONOMY_NODES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("parents", T.ArrayType(T.StringType())),
    T.StructField("synonyms", T.ArrayType(T.StringType())),
    T.StructField("include_keywords", T.ArrayType(T.StringType())),
    T.StructField("exclude_keywords", T.ArrayType(T.StringType())),
])

WORK_TEXTS = T.StructType([
    T.StructField("work_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("abstract", T.StringType()),
])

# The flat taxonomy seed: lists joined into text.
TAXONOMY_SEED = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("parents", T.StringType()),
    T.StructField("synonyms", T.StringType()),
    T.StructField("include_keywords", T.StringType()),
    T.StructField("exclude_keywords", T.StringType()),
])

TABLE_SCHEMAS = {
    "work_records": WORK_RECORD,
    "authored_works": WORKS,
    "concept_year_totals": GLOBALS,
    "roster": ROSTER,
    "unit_aliases": ALIAS_RULES,
    "author_overrides": OVERRIDES,
    "taxonomy_nodes": TAXONOMY_NODES,
    "work_texts": WORK_TEXTS,
}
