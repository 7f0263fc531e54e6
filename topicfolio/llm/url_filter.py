"""Judge URLs by rules and, where no rule fits, by logistic regression on pieces of host and path.

Everything runs as DataFrame functions and Spark's own machine-learning
transformers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Lengths of the character pieces, and how many features they are hashed into.
PIECES = (3, 4, 5)
FEATURES = 1 << 16
#: The model blocks a page from this probability on.
LEAST_PROBABILITY = 0.7

#: By kind of site: words in the names of its hosts, and pages that such hosts have.
WANTED_SITES = {
    "press": ("news daily times herald tribune gazette journal review magazine weekly observer chronicle",
              "/2021/05/council-votes-on-budget /politics/article-4711 /culture/review-of-the-week"),
    "learning": ("university college school science physics history museum library archive institute research academy",
                 "/courses/introduction /publications/2019/paper.html /exhibitions/past"),
    "life": ("garden weather recipes kitchen travel nature river mountain forest village city parish",
             "/recipes/bean-soup /trips/day-3 /events/summer"),
    "care": ("health clinic hospital nursing dental council police court ministry embassy charity rescue",
             "/patients/visiting-hours /services/forms /contact"),
    "arts": ("music theatre gallery books poems stories letters essays film radio orchestra choir",
             "/chapter/12 /programme/autumn /authors/a-z"),
    "technology": ("software developer docs manual forum community network engineering energy solar railway tools",
                   "/docs/install.html /questions/1234/how-to-sort /release-notes"),
    "trade": ("bakery coffee farmers market repair craft paint furniture bicycle tailor printing stationery",
              "/about /products/chairs /opening-hours"),
    "people": ("family friends diary notes blog chess football running sailing knitting teacher student",
               "/2018/03/first-day /photos/album-2 /archive/page/4"),
}
UNWANTED_SITES = {
    "gambling": ("casino poker slots jackpot roulette betting bets gambling lotto blackjack wager spins",
                 "/bonus/free-spins /play-now /live-casino/deposit"),
    "medicines": ("pills viagra cialis pharma meds tablets steroids xanax tramadol slimming enhancement kamagra",
                  "/buy/no-prescription /order-now/discount /cheap-online"),
    "sex": ("porn porno sex xxx adult nude cams escort milf erotic fetish hentai",
            "/videos/hot-girls /live-cams/free /watch/amateur-xxx"),
    "money": ("payday loans cash forex bitcoin crypto doubler profit earn millionaire investment instant",
              "/apply/no-credit-check /earn-money-fast /double-your-money"),
    "lures": ("prize winner giveaway freegift reward voucher claim lucky survey sweepstakes iphone coupon",
              "/claim-your-prize /you-won/verify /free-gift/click-here"),
    "fraud": ("spoof login-verify secure-account update-billing wallet-connect signin-alert unlock password recovery suspended "
              "confirm-identity support-alert", "/verify/account/login.php /secure/update-billing /signin/confirm-password"),
    "copies": ("replica fake designer-bags warez keygen crack torrent cracked nulled serials pirated counterfeit",
               "/download/full-crack /free-keygen /replica-watches/sale"),
    "links": ("spam seo backlinks followers likes traffic link-farm buy-links clicks ranking autopost directory-submit",
              "/buy-followers /cheap-backlinks /boost-ranking/order"),
}
#: Pages that any host may have, and what can stand around a word in a host's name.
COMMON_PAGES = ("/", "/en/12.html", "/de/345", "/fr/9", "/es/78/", "/index.html")
HOSTS = ("www.{0}.example", "{0}-{1}.example.net", "{0}{1}.example.org", "my{0}.example.com", "{1}-{0}24.example", "{0}.example.com")


def example_urls(spark: SparkSession) -> DataFrame:
    """A small labelled table (url, blocked): every word in every form of host, with the next word of its kind.

    Every second URL has a page of the site's kind and the others a common one,
    so the model learns from both parts.
    """
    rows = []
    for blocked, kinds in ((0.0, WANTED_SITES), (1.0, UNWANTED_SITES)):
        for names, pages in kinds.values():
            names, pages = names.split(), pages.split()
            for k, name in enumerate(names):
                for j, form in enumerate(HOSTS):
                    page = (COMMON_PAGES, pages)[j % 2]
                    host = form.format(name, names[(k + j) % len(names)])
                    rows.append((f"https://{host}{page[(k + j // 2) % len(page)]}", blocked))
    return spark.createDataFrame(rows, "url string, blocked double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, PARTS, 1), CAPITALS, CAPITALS.lower())
    return host, F.regexp_extract(url, PARTS, 2)


def _with_pieces(df: DataFrame) -> DataFrame:
    """Add ``pieces``: the runs of characters of ``host`` and ``path``, marked with where they come from."""
    def runs(text: Column, mark: str, size: int) -> Column:
        def joined(letters: Column) -> Column:
            last = F.size(letters) - (size - 1)
            return F.when(last > 0, F.transform(
                F.sequence(F.lit(1), last), lambda k: F.concat(F.lit(mark), F.array_join(F.slice(letters, k, size), ""))))

        # The text is split once, as the one item of an array; a substring would be looked for from the text's start.
        return F.element_at(F.transform(F.array(F.split(text, "")), joined), 1)

    host, path = F.concat(F.lit("."), "host", F.lit(".")), F.concat("path", F.lit("/"))
    none = F.array().cast("array<string>")
    found = [F.coalesce(runs(text, mark, size), none) for text, mark in ((host, "h"), (path, "p")) for size in PIECES]
    return df.withColumn("pieces", F.concat(*found))


def train(urls: DataFrame) -> PipelineModel:
    """Fit the model on labelled URLs: ``url`` and ``blocked``, 0 or 1."""
    host, path = host_and_path(F.col("url"))
    rows = _with_pieces(urls.select(host.alias("host"), path.alias("path"), "blocked"))
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="pieces", outputCol="features")
    fitted = LogisticRegression(labelCol="blocked", regParam=0.01, maxIter=50).fit(hashing.transform(rows))
    return PipelineModel([hashing, fitted])


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the (verdict, pattern) rules that fits, as a struct; NULL if none does.

    A pattern is a host, a slash and the start of a path.  It fits the host and
    all of its subdomains.
    """
    def then(later: Column, rule: tuple[str, str]) -> Column:
        verdict, pattern = rule
        own, slash, rest = pattern.partition("/")
        fits = ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)
        return F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(pattern).alias("rule"))).otherwise(later)

    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return reduce(then, sorted(rules, key=lambda rule: (len(rule[1]), rule[1])), none)


def judged(pages: DataFrame, model: PipelineModel, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """The columns of ``pages`` in ``row`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block).

    A NULL URL and one without ``://`` have an empty host and path; the model
    judges them, too.  Repeated rows are judged alike.  Without rules the model
    judges every page.
    """
    host, path = host_and_path(F.col(url))
    df = pages.select(F.struct(*pages.columns).alias("row"), host.alias("host"), path.alias("path"))
    df = model.transform(_with_pieces(df))
    by_model = F.when(vector_to_array("probability")[1] >= LEAST_PROBABILITY, "block").otherwise("allow")
    df = df.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    return df.select("row", "host", "path", F.col("found.rule").alias("rule"),
                     F.coalesce("found.verdict", by_model).alias("verdict"))
