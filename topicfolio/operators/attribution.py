"""Unit attribution of roster authorships.

For each roster author on a current work, the author's first authorship in
list order is located, its deepest institution chosen (longest display
name), and the unit resolved by the first step that applies:

1. a hard override for the author;
2. the first alias rule, by rank, whose pattern is found in the haystack
   ``strip(raw affiliation + ' ' + chosen institution name)``;
3. the chosen institution's key;
4. the author's own bucket ``author:<id>``.

Everything but the regex search is built-in expressions over arrays and
structs.  Joins with the roster and the seeds carry no broadcast hints:
Spark broadcasts a side when its estimated or, under adaptive execution,
measured size is below the broadcast threshold, and falls back to a
sort-merge join (with skew splitting) beyond it.  Only the roster's bit filter,
whose size is bounded, is always broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicfolio.functions.pyregex import first_match
from topicfolio.functions.text import blank_to_null, ustrip
from topicfolio.operators.seeds import AliasRules, override_table
from topicfolio.schemas import INSTITUTION

# Words of 64 bits in the roster's filter at most: about 17 million bits.
FILTER_WORDS = 1 << 18


def best_institution(institutions: Column) -> Column:
    """The institution with the longest display name (NULL as 0 characters); the first wins ties."""
    present = F.filter(institutions, lambda x: x.isNotNull())
    start = F.struct(F.lit(-1).alias("len"), F.lit(None).cast(INSTITUTION).alias("inst"))

    def keep_longer(acc, x):
        n = F.length(F.coalesce(x["display_name"], F.lit("")))
        return F.when(n > acc["len"], F.struct(n.alias("len"), x.cast(INSTITUTION).alias("inst"))).otherwise(acc)

    return F.aggregate(present, start, keep_longer)["inst"]


def institution_key(inst: Column) -> Column:
    """ror, else id; '' counts as missing."""
    return F.coalesce(blank_to_null(inst["ror"]), blank_to_null(inst["id"]))


def institution_name(inst: Column) -> Column:
    """display_name if non-empty, else the key."""
    return F.coalesce(blank_to_null(inst["display_name"]), institution_key(inst))


def best_institutions(current: DataFrame) -> DataFrame:
    """One row per authorship with at least one institution: its position and chosen institution."""
    slots = current.select(F.col("id").alias("work_id"), F.posexplode("authorships").alias("pos", "a"))
    present = F.filter(F.col("a.institutions"), lambda x: x.isNotNull())
    chosen = slots.where(F.coalesce(F.size(present), F.lit(0)) > 0).withColumn(
        "inst", best_institution(F.col("a.institutions"))
    )
    return chosen.select(
        "work_id", (F.col("pos") + 1).cast("int").alias("position"),
        institution_key(F.col("inst")).alias("institution_key"),
        institution_name(F.col("inst")).alias("institution_name"),
    )


def author_slots(current: DataFrame, keep: list | None = None, only: str | None = None) -> DataFrame:
    """One row per (work, distinct author id) with the author's first authorship in list order.

    Adds ``work_id``, ``author_openalex_id``, ``position`` (1-based) and
    ``authorship``; NULL authors, NULL ids and NULL lists give no row.  The list is
    sorted by author and position inside the array, so an author's first
    authorship is the one whose neighbour before it has another author, and each
    output row carries only its own authorship, not the work's whole list.
    ``only`` names a column with a map; authors that aren't keys of it are left out.
    """
    keep = list(keep or [])
    slots = F.transform(
        F.col("authorships"),
        lambda a, i: F.struct(a["author"]["id"].alias("aid"), (i + 1).alias("position"), a.alias("authorship")),
    )
    slots = F.array_sort(F.filter(slots, lambda s: F.map_contains_key(only, s["aid"]) if only else s["aid"].isNotNull()))
    framed = current.select(F.col("id").alias("work_id"), *keep, slots.alias("_slots"))
    firsts = F.filter("_slots", lambda s, i: ~F.get("_slots", i - 1)["aid"].eqNullSafe(s["aid"]))
    return framed.select("work_id", *keep, F.explode(firsts).alias("_s")).select(
        "work_id", *keep, F.col("_s.aid").alias("author_openalex_id"),
        F.col("_s.position").cast("int").alias("position"), F.col("_s.authorship").alias("authorship"),
    )


def roster_pairs(current: DataFrame, id_counts: DataFrame, keep: list | None = None,
                 versions: DataFrame | None = None) -> DataFrame:
    """Distinct (roster author, work) pairs with the author's authorship and ``roster_rows``.

    ``id_counts`` has one row per distinct roster ID (``openalex_id``,
    ``roster_rows``), so the join key is unique on the roster side.  Only IDs of
    works and authors are joined with the roster, so a roster too large to
    broadcast doesn't move whole authorships and ``keep`` once for each author.
    ``versions``, if ``current`` was chosen from them, are read for these IDs, so
    that the choice is made once.
    """
    authors = F.array_distinct(F.transform("authorships", lambda a: a["author"]["id"]))
    listed = (current if versions is None else versions).select(F.col("id").alias("_listed_in"), F.explode(authors).alias("openalex_id"))
    rostered = listed.join(id_counts, "openalex_id").groupBy("_listed_in").agg(
        F.map_from_entries(F.collect_set(F.struct("openalex_id", "roster_rows"))).alias("_rostered")
    )
    found = current.join(rostered, F.col("id") == F.col("_listed_in"))
    slots = author_slots(found, [*(keep or []), "_rostered"], only="_rostered")
    return slots.select(
        "work_id", *(keep or []), "author_openalex_id", "position", "authorship",
        F.element_at("_rostered", F.col("author_openalex_id")).alias("roster_rows"),
    )


def maybe_rostered(slots: DataFrame, id_counts: DataFrame) -> DataFrame:
    """The rows of ``slots`` without most of those whose ``openalex_id`` isn't on the roster; none that is gets lost.

    Each roster ID sets the bit that its hash names.  Every task gets these bits, so a
    roster too large to broadcast needn't be met by the authorships of all other authors.
    """
    code = F.xxhash64("openalex_id")
    word, bit = F.pmod(code, F.lit(FILTER_WORDS)), F.shiftrightunsigned(code, 58).cast("int")
    ones = id_counts.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit"))
    bits = ones.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return slots.join(F.broadcast(bits), (word == F.col("_word")) & (F.getbit("_bits", bit) == 1), "left_semi")


def newest_roster_pairs(versions: DataFrame, id_counts: DataFrame, keep: list | None = None) -> DataFrame:
    """The pairs of :func:`roster_pairs` on the newest version of each work, chosen here from all ``versions``.

    Most authors of a work aren't on the roster, so authorships meet the roster
    first, and only those found are shuffled by work.  Of an authorship's
    institutions only the chosen one is kept.  The version is chosen from
    ``keep`` alone.  Both are dealt out before they are sorted: a sort of whole
    records in the tasks that read them would spill most of the input.
    """
    slots = versions.select(F.col("id").alias("work_id"), F.col("updated_date").alias("_version"),
                            F.posexplode("authorships").alias("_at", "_listed"))
    slots = maybe_rostered(slots.withColumn("openalex_id", F.col("_listed.author.id")), id_counts)
    chosen = F.array(best_institution(F.col("_listed.institutions"))).alias("institutions")
    authorship = F.struct(F.col("_listed.raw_affiliation_string"), chosen).alias("authorship")
    listed = slots.select("work_id", "_version", "_at", "openalex_id", authorship).join(id_counts, "openalex_id").repartition("work_id")
    newest_first = F.col("_version").desc()
    place = F.row_number().over(Window.partitionBy("work_id", "openalex_id").orderBy(newest_first, "_at"))
    firsts = listed.withColumn("_place", place).where("_place = 1")
    works = versions.select("id", F.col("updated_date").alias("_newest"), *(keep or [])).repartition("id")
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("_newest").desc()))
    works = works.withColumn("_rank", rank).where("_rank = 1")
    # An author's newest version is never newer than the work's.  As an equality this would be a key of the join and shuffle again.
    is_newest = F.coalesce(F.col("_version") >= F.col("_newest"), F.col("_newest").isNull())
    return firsts.join(works, (F.col("work_id") == F.col("id")) & is_newest).select(
        "work_id", *(keep or []), F.col("openalex_id").alias("author_openalex_id"),
        (F.col("_at") + 1).cast("int").alias("position"), "authorship", "roster_rows",
    )


def repeat_by(df: DataFrame, count_col: str = "roster_rows") -> DataFrame:
    """Repeat each row ``count_col`` times (roster rows that give the same ID)."""
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col(count_col).cast("int")))).drop(
        "_copy", count_col
    )


def roster_works(pairs: DataFrame) -> DataFrame:
    """Every roster row paired with each current work listing that author (pairs repeat with the roster)."""
    return repeat_by(
        pairs.select(
            "author_openalex_id", "work_id", "position",
            F.col("authorship.raw_affiliation_string").alias("raw_affiliation"), "roster_rows",
        )
    )


def with_candidate(pairs: DataFrame) -> DataFrame:
    """Adds the chosen institution's key (K) and name (N), and the alias haystack."""
    inst = best_institution(F.col("authorship.institutions"))
    raw = F.col("authorship.raw_affiliation_string")
    out = pairs.withColumn("raw_affiliation", raw).withColumn("_inst", inst)
    out = out.withColumn("inst_key", institution_key(F.col("_inst"))).withColumn(
        "inst_name", institution_name(F.col("_inst"))
    )
    hay = ustrip(F.concat(F.coalesce(raw, F.lit("")), F.lit(" "), F.coalesce(F.col("inst_name"), F.lit(""))))
    return out.withColumn("haystack", hay).drop("_inst")


def with_alias_match(pairs: DataFrame, rules: AliasRules) -> DataFrame:
    """Adds ``rule_order`` of the first valid rule by rank found in the haystack (NULL if none)."""
    matched = pairs.withColumn("rule_order", F.lit(None).cast("long"))
    for block in rules.blocks():  # later blocks only see the texts that no earlier rule matched
        open_text = F.when(F.col("rule_order").isNull(), F.col("haystack"))
        matched = matched.withColumn("rule_order", F.coalesce("rule_order", first_match(open_text, block)))
    return matched


def alias_matches(pairs: DataFrame, rules: AliasRules) -> DataFrame:
    matched = with_alias_match(with_candidate(pairs), rules)
    return matched.select("author_openalex_id", "work_id", "haystack", "rule_order")


def resolve(pairs: DataFrame, rules: AliasRules, overrides: DataFrame) -> DataFrame:
    """Adds unit_id_auto, unit_name_auto, institution_ror and the ``step`` that decided them."""
    matched = with_alias_match(with_candidate(pairs), rules)
    units = rules.units()
    ovr = override_table(overrides).select(
        "author_openalex_id", F.lit(True).alias("_overridden"),
        F.col("unit_id").alias("ovr_unit_id"), F.col("unit_name").alias("ovr_unit_name"),
    )
    joined = matched.join(units, "rule_order", "left").join(ovr, "author_openalex_id", "left")
    a = F.col("author_openalex_id")
    bucket_id = F.concat(F.lit("author:"), a)
    bucket_name = F.concat(F.lit("Author "), a)
    step = (
        F.when(F.col("_overridden").isNotNull(), 1)
        .when(F.col("rule_order").isNotNull(), 2)
        .when(F.col("inst_key").isNotNull(), 3)
        .otherwise(4)
    )
    k, n = F.col("inst_key"), F.col("inst_name")
    unit_id = (
        F.when(step == 1, F.coalesce("ovr_unit_id", bucket_id))
        .when(step == 2, F.coalesce("rule_unit_id", k, bucket_id))
        .when(step == 3, k)
        .otherwise(bucket_id)
    )
    unit_name = (
        F.when(step == 1, F.coalesce("ovr_unit_name", bucket_name))
        .when(step == 2, F.coalesce("rule_unit_name", n, bucket_name))
        .when(step == 3, n)
        .otherwise(bucket_name)
    )
    ror = F.when(step.isin(2, 3), k)
    return joined.select(
        *[c for c in pairs.columns],
        "raw_affiliation", "rule_order",
        unit_id.alias("unit_id_auto"), unit_name.alias("unit_name_auto"), ror.alias("institution_ror"),
        step.cast("int").alias("step"),
    )


RESOLVED_COLUMNS = [
    "author_openalex_id", "work_id", "raw_affiliation", "unit_id_auto", "unit_name_auto", "institution_ror", "step",
]


def attribution_summary(resolved: DataFrame) -> DataFrame:
    """Per (unit, step): attributed pairs and distinct authors."""
    return resolved.groupBy("unit_id_auto", "step").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("author_openalex_id").alias("authors")
    )


def alias_rule_usage(resolved: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Pairs each rule attributes (step 2); 0 for dead, shadowed or invalid rules."""
    used = resolved.where(F.col("step") == 2).groupBy("rule_order").agg(F.count(F.lit(1)).alias("pairs"))
    return rule_table.select("rule_order", "valid", "rank").join(used, "rule_order", "left").select(
        "rule_order", "valid", "rank", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs")
    )
