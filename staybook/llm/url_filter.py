"""Filters URLs by rules, and by what their characters look like where no rule fits.

Two variable-order Markov models, of accepted and of rejected URLs, give the
probability of each character after the ones before it. Longer contexts are
smoothed by shorter ones. The mean log ratio of both models is compared with a
threshold calibrated on URLs that the models were not trained on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.llm.columns import bind

#: Longest run of characters counted, and the places that counts are hashed into.
ORDER = 4
PLACES = 1 << 16
SMOOTHING = 2.0

Rule = tuple[str, str, str]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for a null or a text without `://`."""
    part = lambda k: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does.

    A rule (verdict, host, path) fits its host and all subdomains, where the path
    starts with the rule's.
    """
    out = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        out = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(out)
    return out


def _runs(url: Column) -> Column:
    """Per character: the places of the runs of 1 to ORDER characters that end there, and the place of all characters."""
    letters = F.split(F.concat(F.lit("\n"), F.coalesce(F.regexp_extract(url, "://(.*)", 1), F.lit(""))), "")

    def places(rows: Column, k: Column) -> Column:
        ends = [F.slice(rows, F.greatest(k - n + 2, F.lit(1)), F.least(k + 1, F.lit(n))) for n in range(1, ORDER + 1)]
        hashed = [F.pmod(F.xxhash64(F.lit(n), x), F.lit(PLACES - 1)).cast("int") for n, x in enumerate(ends)]
        return F.array(*hashed, F.lit(PLACES - 1))

    return bind(letters, lambda rows: F.transform(rows, lambda _, k: places(rows, k)))


def train(urls: DataFrame) -> tuple[Column, Column]:
    """How often each place was met in accepted and in rejected URLs, as constant arrays.

    `urls` has the columns `url` and `accepted`. The driver gets one row for each
    place at most, however many URLs there are.
    """
    met = urls.select("accepted", F.explode(F.flatten(_runs(F.col("url")))).alias("place"))
    counts = met.groupBy("place").agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).collect()
    models = []
    for k in (1, 2):
        found = {row[0]: row[k] for row in counts}
        numbers = " ".join(str(found.get(place, 0)) for place in range(PLACES))
        models.append(F.split(F.lit(numbers), " ").cast("array<double>"))
    return models[0], models[1]


def log_ratio(url: Column, accepted: Column, rejected: Column) -> Column:
    """Mean log-likelihood per character under accepted URLs less that under rejected ones."""

    def probability(counts: Column, now: Column, before: Column) -> Column:
        """Of the last character, from the shortest context to the longest."""
        p = F.lit(1 / 256)
        for n in range(ORDER):
            context = F.get(counts, before[n - 1]) if n else F.get(counts, F.lit(PLACES - 1))
            p = (F.get(counts, now[n]) + SMOOTHING * p) / (context + SMOOTHING)
        return p

    def score(runs: Column) -> Column:
        def term(now: Column, k: Column) -> Column:
            before = F.get(runs, k)
            return F.ln(probability(accepted, now, before)) - F.ln(probability(rejected, now, before))

        terms = F.transform(F.slice(runs, 2, F.size(runs)), term)
        return F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(runs) - 1, F.lit(1))

    return bind(_runs(url), score)


def calibrate(scored: DataFrame) -> float:
    """The threshold that judges most URLs right, both kinds weighing the same.

    `scored` has the columns `score` and `accepted`. Scores are counted in steps
    of 0.01, so the table that is sorted does not grow with the URLs.
    """
    steps = scored.groupBy(F.round("score", 2).alias("score")).agg(
        F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")
    )
    rows = sorted(tuple(r) for r in steps.collect())
    accepted, rejected = (max(1, sum(r[k] for r in rows)) for k in (1, 2))
    best, right, threshold = 0.0, 0.0, rows[0][0] - 0.005 if rows else 0.0
    for score, a, r in rows:
        right += r / rejected - a / accepted
        if right > best:
            best, threshold = right, score + 0.005
    return threshold


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Judges every URL: columns `page_id`, `host`, `path`, `rule`, `verdict` and `score`.

    The longest fitting rule decides. URLs without one are judged by the models,
    which learn from all URLs that a rule decides; a quarter of those, chosen by
    a hash of the URL, calibrates the threshold. Where rules accept none or
    reject none there is nothing to learn, and all other URLs are allowed.
    """
    host, path = url_parts(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    known = rows.filter("match IS NOT NULL").select("url", (F.col("match.verdict") == "allow").alias("accepted"))
    held = F.pmod(F.crc32("url"), F.lit(4)) == 0
    models = train(known.filter(~held))
    threshold = calibrate(known.filter(held).select(log_ratio(F.col("url"), *models).alias("score"), "accepted"))
    judged = rows.withColumn("score", log_ratio(F.col("url"), *models))
    learned = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return judged.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", learned).alias("verdict"), "score")
