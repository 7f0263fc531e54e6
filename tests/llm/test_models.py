"""Trained operators: verdicts on held-out rows, and their behaviour on odd ones."""

import random
import re

import pytest

from topicfolio.llm import importance, licences, toxicity, url_filter

RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]


def test_urls(spark):
    urls = {
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/x?y#z": ("notexample.com", "/x", "com/", "allow"),
        "http://poker-casino.example.org/en/5": ("poker-casino.example.org", "/en/5", None, "block"),
        "http://village-library.example.org/en/5": ("village-library.example.org", "/en/5", None, "allow"),
        "http://shop.com?next=http://b.com/": ("shop.com", "", None, None), "no scheme.com/": ("", "", None, None), None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(u, "mine") for u in urls], "url string, host string")
    rows = url_filter.judged(pages, url_filter.train(url_filter.example_urls(spark)), RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        *parts, verdict = urls[r.row.url]
        assert [r.host, r.path, r.rule] == parts and r.verdict in ([verdict] if verdict else ["allow", "block"])


#: Made-up hosts whose words are in no list of the filter, so the model knows them by pieces and by their pages only.
NEW_WANTED = """
https://www.lighthouse-keepers.example/2020/11/storm-season https://oldmaps.example.org/sheets/north
https://beekeeping.example.net/forum/questions/17/winter-feeding https://astronomy-club.example/events/autumn
https://www.townhall.example.com/services/permits https://violinmaker.example/about https://grammar.example.org/chapter/3
https://birdwatch.example.net/photos/album-9 https://www.ferry.example/timetable https://compilers.example.org/docs/parsing.html
https://pottery.example.com/products/bowls https://climbing.example/trips/day-1 https://botany.example.edu/publications/2015/ferns
https://www.parliament.example/debates/2011 https://translation.example.org/essays/idioms https://vet.example.com/opening-hours
https://geology.example.net/courses/minerals https://harbour.example/contact https://www.opera.example/programme/spring
https://carpentry.example.org/de/12
"""
NEW_UNWANTED = """
https://bingo-party.example/bonus/deposit https://steroid-shop.example.net/buy/discount https://phish-bank.example/verify/login.php
https://hot-singles.example.org/live/free-girls https://quickcredit.example/apply/no-credit-check https://luxury-watch-copy.example/replica/sale
https://win-a-car.example.com/claim-your-prize/now https://baccarat.example/play-now https://valium-online.example.net/order/no-prescription
https://serialz.example.org/download/crack https://instafollow.example/buy-followers/cheap https://stripchat.example.com/videos/xxx
https://moneymaker.example/earn-fast https://sportsbet.example.net/live/free-bet https://account-locked.example/signin/confirm
https://bitcoins-x2.example/double-profit https://pharmacy-4u.example.com/cheap-online/pills https://sexting.example.org/fr/9
https://scratchcards.example/free-spins https://rankbooster.example.net/backlinks/order
"""


def test_urls_of_new_hosts(spark):
    rows = [(u, v) for v, urls in (("allow", NEW_WANTED), ("block", NEW_UNWANTED)) for u in urls.split()]
    known = [w for kinds in (url_filter.WANTED_SITES, url_filter.UNWANTED_SITES) for names, _ in kinds.values() for w in names.split()]
    assert not [u for u, _ in rows if set(re.split(r"[.-]", u.split("/")[2])) & set(known)]
    pages = spark.createDataFrame(rows, "url string, want string")
    got = url_filter.judged(pages, url_filter.train(url_filter.example_urls(spark)), []).select("row.url", "row.want", "verdict", "rule").collect()
    wrong = [(r.url, r.verdict) for r in got if r.verdict != r.want]
    print(wrong)
    assert all(r.rule is None for r in got)
    assert sum(v == "block" for _, v in wrong) <= 1 and len(wrong) <= 5, wrong


def test_odd_urls(spark):
    """No pages at all, repeated rows and a very long URL."""
    model = url_filter.train(url_filter.example_urls(spark))
    long_url = "http://a.com/" + "x" * 200_000
    pages = spark.createDataFrame([(long_url, 1), ("http://b.net/", 2), ("http://b.net/", 2)], "url string, verdict int")
    got = url_filter.judged(pages, model, RULES)
    assert sorted((r.rule or "", len(r.path)) for r in got.collect()) == [("", 1), ("", 1), ("com/", 200_001)]
    assert url_filter.judged(pages.where("false"), model, RULES).count() == 0


def test_licences(spark, odd_docs):
    texts = {1: ("A poem.\nReleased under the MIT License.\nThe end.", ["MIT"]), 2: ("She got her driving license in March.", []),
             3: ("This work is licensed under the GNU General Public License, version 3.\nAll rights reserved.", ["GPL", "all rights reserved"])}
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + k, t) for k, (t, _) in texts.items()], "doc_id long, text string"))
    rows = licences.licence_notices(docs, licences.templates(spark)).collect()
    assert len(rows) == docs.count()
    found = {r.doc_id: r.licences for r in rows}
    assert {k: found[1000 + k] for k in texts} == {k: want for k, (_, want) in texts.items()}
    assert all(r.licences == [] for r in rows if not r.doc_id or r.doc_id < 1000)


def test_licences_inside_longer_sentences(spark):
    """The names and notices are made up for the test."""
    texts = {
        "Copyright (c) 2015-2024 Jane Doe and the Example project contributors. All rights reserved.": ["all rights reserved"],
        "A tool that Ann wrote in spring, which is licensed under the MIT license, so that her friends can use it.": ["MIT"],
        "Use it under the MIT license or the Apache License 2.0, as you like.": ["Apache", "MIT"],
        "Text by Ann, all rights\nreserved worldwide.": ["all rights reserved"],
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.": ["MIT"],
        "You may convey a work based on the Program, or the modifications to produce it from the Program.": ["GPL"],
        "Licensed under the Mozilla Public License, version 2.0.": ["unknown"],
        "Under the terms of the agreement, both towns will share the cost of the new road.": [],
    }
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.licences for r in licences.licence_notices(docs, licences.templates(spark)).collect()}
    assert {text: found[k] for k, text in enumerate(texts)} == texts


def test_ordinary_lines_come_from_the_whole_table(spark):
    lines = [f"This is ordinary line number {k}." for k in range(50)]
    rows = [("Released under the MIT License.\n" * 3000,), ("\n".join(lines),)]
    for docs in (rows, rows[::-1]):
        found = [r.text for r in licences.sampled_lines(spark.createDataFrame(docs, "text string").coalesce(1), "text").collect()]
        assert len(found) == len({*found}) and len({*found} & {*lines}) > 40


def test_largest_values(spark):
    values = [random.Random(2).gauss(0, 5) for _ in range(3000)] + [7.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for wanted in (1, 17, 300, 3050):
        assert importance.lowest_selected(df, "v", wanted) == sorted(values, reverse=True)[wanted - 1]


def test_resampling_prefers_texts_like_the_target(spark, odd_docs):
    rng = random.Random(4)
    say = lambda words: " ".join(rng.choice(words) for _ in range(30))
    near, far = [f"n{k}" for k in range(40)], [f"f{k}" for k in range(40)]
    rows = [(k, say(near if k % 4 == 0 else far)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(say(near),) for _ in range(50)], "text string")
    chosen = [r.doc_id for r in importance.resampled(docs, target, 0.1).where("selected").collect()]
    assert len(chosen) == 40 and all(k % 4 == 0 for k in chosen)
    assert importance.resampled(odd_docs, target, 0.5).count() == odd_docs.count()
    assert importance.resampled(docs.where("false"), target, 0.5).count() == 0


@pytest.fixture(scope="module")
def toxic_model():
    """Made-up texts in which two invented words are the insults."""
    rng = random.Random(6)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(3, 9))) for _ in range(800)]
    texts, labels = [], []
    for k in range(400):
        text = [rng.choice(words) for _ in range(40)]
        if k % 4 == 0:
            text[rng.randrange(40)] = rng.choice(["grobzak", "fimpworg"])
        texts.append(" ".join(text))
        labels.append(int(k % 4 == 0))
    return toxicity.train(texts, labels), words


def test_insults_with_gaps_are_found(spark, odd_docs, toxic_model):
    model, words = toxic_model
    tests = {"You grobzak, go": 1, "what a gro-bzak!": 1, "GROBxZAK": 1, "f i m p w o r g": 1, " ".join(words[:60]): 0, "": 0, None: 0}
    docs = spark.createDataFrame([(t,) for t in tests], "text string")
    got = {r.row.text: r.score for r in toxicity.with_scores(docs, model).collect()}
    assert {t: int(s >= 0.5) for t, s in got.items()} == tests
    scored = toxicity.with_scores(odd_docs, model).collect()
    assert len(scored) == odd_docs.count() and all(0 <= r.score <= 1 for r in scored)


def test_training_without_toxic_texts():
    model = toxicity.train(["all is well", None], [0, 0])
    assert model.score([]) < 0.5
