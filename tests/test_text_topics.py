"""Topics found in titles and abstracts agree with comparing every text with every keyword."""

from tests import brute
from tests.conftest import data_dir, norm, rows_of
from tests.test_keywords import matches, words
from topicfolio import schemas
from topicfolio.operators import marts
from topicfolio.operators.text_topics import keyword_parts, rarest_parts, text_topics
from topicfolio.plans import catalog_jobs, harvest_jobs
from topicfolio.sources.tables import read_table


def brute_topics(texts, nodes):
    for t in texts:
        parts = [words(x) for x in (t["title"], t["abstract"]) if x]
        for n in nodes:
            found = sorted({k for k in n["include_keywords"] or [] if k is not None and any(matches(k, p) for p in parts)})
            if found and not any(matches(k, p) for k in n["exclude_keywords"] or [] if k is not None for p in parts):
                yield t["work_id"], n["id"], tuple(found)


def test_stored_texts(spark, data_root):
    folder = data_dir(data_root, "sf0.001")
    got = text_topics(read_table(spark, folder, "work_texts"), read_table(spark, folder, "taxonomy_nodes"))
    want = set(brute_topics(brute.load(folder, "work_texts"), brute.load(folder, "taxonomy_nodes")))
    assert {(r.work_id, r.topic_id, tuple(r.keywords)) for r in got.collect()} == want and want


def test_phrases_and_prefixes(spark):
    # Topics and texts made up for the test.
    nodes = [("T1", "Cattle", 2, None, None, ["dairy herd health", "milk*", "new dairy herd*"], ["robot* arm"]),
             ("T2", "Fish", 3, None, None, ["salmon", "salmon", None, "the*"], ["net"]), ("T3", None, 2, None, None, ["*", ""], None)]
    texts = [("a", "The DAIRY-herd: health", None), ("b", "dairy herd", "health"), ("c", "Milking", "robots arm the dairy"),
             ("d", "new dairy herds herd health", ""), ("e", "Salmon (net)", None), ("f", None, "dairy dairy herd health salmon"),
             ("g", None, None), ("h", "health herd dairy", "robot and arm, milk")]
    nodes, table = spark.createDataFrame(nodes, schemas.TAXONOMY_NODES), spark.createDataFrame(texts, schemas.WORK_TEXTS)
    got = {(r.work_id, r.topic_id, tuple(r.keywords)) for r in text_topics(table, nodes).collect()}
    assert got == set(brute_topics([r.asDict() for r in table.collect()], [r.asDict() for r in nodes.collect()])) and len(got) == 8
    assert text_topics(table.where("false"), nodes).count() == 0 == text_topics(table, nodes.where("false")).count()


def test_keywords_meet_texts_by_their_rarest_word(spark):
    keywords = spark.createDataFrame([(1, "the blue whale", False, 3), (2, "the wha", True, 2)],
                                     "keyword long, key string, is_prefix boolean, n_words int")
    seen = spark.createDataFrame([("the", 900), ("blue", 40), ("whale", 7), ("whaling", 30)], "word string, works long")
    assert rows_of(rarest_parts(keyword_parts(keywords, seen))) == [(1, 2, "whale"), (2, 1, "whale"), (2, 1, "whaling")]


def test_refresh_uses_topics_instead_of_concepts(spark, data_root, tmp_path):
    folder, out = data_dir(data_root, "sf0.001"), str(tmp_path)
    result = catalog_jobs.curated_topic_refresh(spark, folder, out)
    works, totals = spark.read.parquet(f"{out}/works"), spark.read.parquet(f"{out}/concept_year_totals")
    nodes = {n["id"]: n for n in brute.load(folder, "taxonomy_nodes")}
    topics, since = {}, {k for k, r in brute.current_records(folder).items() if brute.kept_since(r)}
    for work, topic, _ in brute_topics(brute.load(folder, "work_texts"), nodes.values()):
        topics.setdefault(work, []).append(topic)
    want = [(r.work_id, r.author_openalex_id, r.raw_affiliation, r.unit_id_auto, r.institution_ror, t, nodes[t]["level"], nodes[t]["label"])
            for r in harvest_jobs.resolve_unit(spark, folder).collect() if r.work_id in since for t in topics.get(r.work_id, [])]
    got = works.select("work_id", "author_openalex_id", "raw_affiliation", "unit_id_auto", "institution_ror", "concept_id",
                       "concept_level", "concept_label_openalex")
    assert rows_of(got) == sorted((tuple(norm(x) for x in r) for r in want), key=repr) and want
    snap = marts.build_snapshot(works, totals, read_table(spark, folder, "taxonomy_nodes"), as_of="2025-12-31")
    assert rows_of(result) == rows_of(marts.latest_with_gaps(snap)) and result.count()
    assert {nodes[r.concept_id]["level"] for r in result.collect()} <= {2, 3}
