"""URL filtering: fixed rules first, then a logistic regression on hashed character n-grams of host and path."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bytewords import byte_values, mixed, text_slices
from rivulet.llm.logistic import fit_logistic, sigmoid

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BUCKETS = 1 << 13
_SIZES = (3, 4, 5)

#: Made-up URLs to learn from, unwanted ones first. Hosts use reserved example domains.
UNWANTED_URLS = """
http://cheap-pills.example.com/buy-now
http://pharma-discount.example.net/viagra-cheap
https://best-pills-online.example.org/order
http://www.meds-without-prescription.example.com/cialis
http://casino-win.example.com/jackpot
https://online-casino.example.net/free-spins
http://www.lucky-slots.example.org/bonus
http://poker-bonus-win.example.com/play
https://sports-betting-tips.example.net/odds
http://m.roulette-casino.example.org/en/win
http://xxx-videos.example.com/hot
http://adult-cams.example.net/live
https://sexy-singles.example.org/dating-tonight
http://free-porn.example.com/watch
http://fast-cash-loan.example.com/apply
https://payday-loans-now.example.net/instant
http://crypto-doubler.example.org/invest
http://get-rich-quick.example.com/earn-money
http://free-iphone-winner.example.net/claim-prize
http://account-verify-login.example.com/secure-update
https://replica-watches.example.org/sale
http://fake-designer-bags.example.com/cheap
http://crack-keygen.example.net/download-free
https://warez-torrent.example.org/full-version
http://weight-loss-miracle.example.com/slim-fast
http://buy-followers.example.net/instagram
http://seo-backlinks.example.org/cheap-links
http://blog.buy-essay-cheap.example.com/order-now
https://ad-server.example.com/banner
http://popup-ads.example.net/click
https://click-tracker.example.org/redirect
http://bets-and-odds.example.com/free-bet
http://adult-dating.example.net/chat
https://cheap-cigarettes.example.com/shop
http://win-big-casino.example.org/free
https://diet-pills.example.net/trial
""".split()
WANTED_URLS = """
https://www.example.com/en/1204
http://blog.example.net/fr/3301.html
https://news.example.org/2024/03/election-results
http://www.city-library.example.org/opening-hours
https://docs.example.com/guide/install
http://m.example.net/de/8123/
https://university.example.org/physics/lectures
http://recipes.example.com/soups/lentil
https://www.history-museum.example.net/en/visit
http://weather.example.org/es/forecast
https://blog.gardener.example.com/en/roses?utm_source=feed
http://open-data.example.org/datasets/rivers
https://forum.example.net/thread/48213#top
http://www.orchestra.example.com/concerts
https://wiki.example.org/Photosynthesis
http://school.example.net/timetable.html
https://www.thornton.example.com/en/40012
http://m.hendrik.example.org/en/77120?utm_source=feed
https://blog.thesaurus.example.com/fr/20817/
http://tinsmith.example.net/es/4821#top
https://www.anderson.example.net/de/66123.html
http://blog.northern.example.org/en/9182
https://journal.example.com/articles/climate-model
http://health-service.example.org/vaccination
https://travel.example.net/de/alps/huts
http://chess-club.example.com/results
https://engineering.example.org/blog/caching
http://garden-club.example.com/tools
https://city-council.example.net/meetings
http://river-trust.example.org/walking-routes
https://green-energy.example.com/research
http://book-reviews.example.net/novels
https://local-news.example.org/sports
http://bike-routes.example.com/maps
https://small-theatre.example.net/programme
http://science-fair.example.org/projects
https://mountain-guide.example.com/huts
http://family-history.example.net/archive
http://parliament.example.net/debates/2023
""".split()


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host with its subdomains, for paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and for text without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower()), path


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null where none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _ngrams(column: pa.Array):
    """Yield ``(owner, bucket, texts)`` for runs of rows: the hashed n-grams of each row's text."""
    for _, data, offsets in text_slices(column):
        values = byte_values(fold_case=True)[data]
        owners, buckets = [], []
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for size in _SIZES:
            count = max(0, len(data) - size + 1)
            rolled = np.full(count, size, np.uint64)
            for k in range(size):
                rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + values[k : k + count]
            inside = owner[:count] == owner[size - 1 :]
            owners.append(owner[:count][inside])
            buckets.append((mixed(rolled[inside]) % np.uint64(_BUCKETS)).astype(np.int64))
        yield np.concatenate(owners), np.concatenate(buckets), len(offsets) - 1


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance that each text (host, blank, path) is unwanted; an empty text has the lowest evidence, none."""
        parts = []
        for owner, bucket, count in _ngrams(texts):
            size = np.sqrt(np.maximum(1, np.bincount(owner, minlength=count)))
            parts.append(np.bincount(owner, self.weights[bucket], count) / size)
        return sigmoid(np.concatenate(parts) + self.bias) if parts else np.zeros(0)


def _model_text(host: Column, path: Column) -> Column:
    """What the model reads: the host between marks, so that its ends count, and the path without digits."""
    return F.concat(F.lit("<"), host, F.lit("> "), F.regexp_replace(path, "[0-9]+", "0"))


def train_url_model(labelled: DataFrame) -> UrlModel:
    """Learn from a small table (url, unwanted 0 or 1), which is collected. Rows with a null are left out."""
    host, path = url_parts(F.col("url"))
    rows = labelled.where("url is not null and unwanted is not null").select(_model_text(host, path).alias("t"), "unwanted").collect()
    features = np.zeros((len(rows), _BUCKETS), np.float32)
    first = 0
    for owner, bucket, count in _ngrams(pa.array([r.t for r in rows], pa.string())):
        np.add.at(features, (owner + first, bucket), 1)
        features[first : first + count] /= np.sqrt(np.maximum(1, features[first : first + count].sum(1, keepdims=True)))
        first += count
    weights, bias = fit_logistic(features, np.array([r.unwanted for r in rows], np.float64), penalty=1e-4, steps=1000)
    return UrlModel(weights, bias)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, url: str = "url", threshold: float = 0.5) -> DataFrame:
    """Add host, path, rule, verdict (allow or block) and score (the model's) to the rows of ``pages``.

    The longest fitting rule decides; without one, the model blocks from ``threshold``. A null url or one
    without ``://`` has an empty host and path and is allowed. Columns of these names are replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    host, path = url_parts(F.col(url))
    parts = pages.withColumns({"host": host, "path": path})
    judged = parts.withColumn("score", score(_model_text(F.col("host"), F.col("path"))))
    found = fitting_rule(F.col("host"), F.col("path"), rules)
    own = F.when((F.col("score") >= threshold) & (F.col("host") != ""), "block").otherwise("allow")
    return judged.withColumns({"rule": found["rule"], "verdict": F.coalesce(found["verdict"], own)})


def example_urls(spark: SparkSession) -> DataFrame:
    """The made-up URLs above as a labelled table.

    Each host also appears with a plain article path, so that such paths speak for neither side.
    """
    rows = []
    for unwanted, urls in ((1, UNWANTED_URLS), (0, WANTED_URLS)):
        for number, url in enumerate(urls):
            host = url.split("/")[2]
            rows += [(url, unwanted), *((f"http://{host}/{lang}/{number}", unwanted) for lang in ("en", "de", "fr", "es"))]
    return spark.createDataFrame(rows, "url string, unwanted int")
