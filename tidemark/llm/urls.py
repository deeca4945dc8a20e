"""URL filter: rules by host and path, and a logistic regression over character n-grams for the rest."""

from __future__ import annotations

import json
import math
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
BUCKETS = 1 << 13

# A rule fits its host and all subdomains if the path starts with the rule's.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Examples to learn from, made up for this table: advertising, gambling, piracy, adult and
# scam addresses, then ordinary ones.
BLOCKED = """
ads.example/banner/1 adserver.example/click?id=2 ads-track.example/pixel track.example/click/9 tracker.example/beacon
click-track.example/r/5 popads.example/serve banner-ads.example/728x90 doubleads.example/ad/7 ad-sync.example/match
casino.example/play casino-win.example/bonus bigcasino.example/slots online-casino.example/spin/3 casino-bonus.example/free
win-cash.example/now free-spins.example/jackpot poker-win.example/table slots-jackpot.example/777 bet-now.example/odds
betting-tips.example/live lottery-win.example/claim winbig.example/prize claim-prize.example/winner
cheap-pills.example/buy viagra-store.example/order pharma-pills.example/discount loan-fast.example/apply
payday-loans.example/cash quick-loan.example/now replica-watches.example/sale crypto-double.example/invest
xxx-videos.example/watch adult-cams.example/live adult-zone.example/18 porn-tube.example/video/4 sexy-dates.example/join hot-singles.example/chat
free-movies-torrent.example/download warez.example/crack keygen-crack.example/serial torrent-hub.example/magnet
phish-login.example/verify account-verify.example/secure-login malware-download.example/setup.exe spam-offers.example/deal
""".split()
ALLOWED = """
news.example/politics/2024/05 www.dailypost.example/world/article/81 blog.gardening.example/roses/pruning
university.example/physics/lectures library.example/catalogue/1201 museum.example/exhibitions/spring
docs.software.example/manual/install wiki.history.example/en/rome recipes.example/soup/tomato
www.weather.example/forecast/monday city.example/services/parking hospital.example/departments/heart
school.example/en/timetable bookshop.example/novels/88 m.sports.example/football/results travel.example/fr/paris
music.example/de/konzerte blog.teacher.example/es/lecciones science.example/article/4411.html www.theatre.example/tickets
forum.bikes.example/t/brakes research.example/papers/2019 garden.example/en/7817 the-market.example/fruit
www.railway.example/stations/north farm.example/animals/sheep kitchen.example/bread/6632 letters.example/en/998
magazine.example/essay/long-reads www.architect.example/houses/4784 charity.example/about press.example/release/301
photo.example/albums/lakes harbour.example/ships/arrivals language.example/grammar/verbs theory.example/en/3265
m.thinker.example/de/5695.html other.example/es/2508 mountain.example/trails nation.example/fr/1184 www.history.example/en/9367
""".split()


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL. Both are empty for null and where there's no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        site, _, start = rule.partition("/")
        on_site = (host == site) | F.endswith(host, F.lit(f".{site}"))
        fits.append(F.when(on_site & F.startswith(path, F.lit(f"/{start}")), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def hashed_grams(host: Column, path: Column) -> Column:
    """Buckets of all character n-grams of host and path."""
    text = F.concat(F.lit("^"), host, F.lower(path), F.lit("$"))
    grams = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
                                  lambda i: F.pmod(F.xxhash64(F.substr(text, i, F.lit(n))), F.lit(BUCKETS)).cast("int"))
    return F.flatten(F.array(*[grams(n) for n in GRAMS]))


def train(spark: SparkSession, blocked: list[str] = BLOCKED, allowed: list[str] = ALLOWED,
          rounds: int = 300, rate: float = 12.0, shrink: float = 1e-4) -> list[float]:
    """Weights per bucket, the bias last, learnt from a small table of labelled addresses.

    Only the n-grams of this table come to the driver, where plain gradient descent takes a moment.
    """
    table = json.dumps([{"url": f"http://{u}", "block": y} for y, urls in ((1, blocked), (0, allowed)) for u in urls])
    rows = spark.range(1).select(F.inline(F.from_json(F.lit(table), "array<struct<url string, block int>>")))
    examples = []
    for row in rows.select(hashed_grams(*url_parts(F.col("url"))).alias("grams"), "block").collect():
        size = math.sqrt(len(row["grams"]))
        examples.append(({g: n / size for g, n in Counter(row["grams"]).items()}, row["block"]))
    weights = [0.0] * (BUCKETS + 1)
    for _ in range(rounds):
        slope: Counter = Counter()
        for grams, block in examples:
            z = weights[-1] + sum(weights[g] * v for g, v in grams.items())
            error = 1 / (1 + math.exp(-z)) - block
            slope[BUCKETS] += error
            for g, v in grams.items():
                slope[g] += error * v
        for g, s in slope.items():
            weights[g] -= rate * (s / len(examples) + shrink * weights[g])
    return weights


def block_score(host: Column, path: Column, weights: list[float]) -> Column:
    """The model's probability (0 to 1) that an address should be blocked."""
    grams = hashed_grams(host, path)
    table = F.from_json(F.lit(json.dumps(weights[:-1])), "array<double>")
    total = F.transform(F.array(grams), lambda g: F.aggregate(
        g, F.lit(0.0), lambda z, i: z + F.get(table, i)) / F.sqrt(F.size(g)))[0]
    return 1 / (1 + F.exp(-(total + weights[-1])))


def judge_urls(pages: DataFrame, weights: list[float], rules: dict[str, str] = RULES, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``score`` and ``verdict``, replacing columns of these names.

    The verdict is that of the longest rule that fits, else ``block`` from a score of 0.5 on. A page
    without an address is allowed.
    """
    host, path = url_parts(F.col(url_col))
    pages = pages.select("*", host.alias("_host"), path.alias("_path")).drop("host", "path", "rule", "score", "verdict") \
        .withColumnsRenamed({"_host": "host", "_path": "path"})
    pages = pages.withColumns({"rule": matching_rule(F.col("host"), F.col("path"), rules),
                               "score": block_score(F.col("host"), F.col("path"), weights)})
    by_model = F.when((F.col("host") != "") & (F.col("score") >= 0.5), "block").otherwise("allow")
    by_rule = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    return pages.withColumn("verdict", F.coalesce(by_rule, by_model))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether to crawl each page's address again."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, train(spark)).select("page_id", "host", "path", "rule", "verdict", "score")
