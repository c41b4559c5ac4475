"""Accept or reject URLs by rules and, where none fits, by two character models.

URLs that a rule allows or blocks train two Markov models over characters.
Their order varies with the evidence: a context's counts are mixed with those
of ever shorter contexts, by Witten-Bell smoothing.  A URL without a rule is
allowed if the mean difference of its log-probabilities reaches a threshold,
which is set on labelled URLs kept out of training.  Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.common import LOWER, UPPER, read_table, stored

# Domain and path that a URL must start with, and what becomes of it; the longest wins.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
         "net/es/": "block", "net/fr/": "block"}
ORDER = 4
START, END = "\x02", "\x03"
# Characters a URL may hold; the model spreads what is left over evenly on these.
SYMBOLS = 256


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and the path up to ``?`` or ``#``; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), UPPER, LOWER), F.regexp_extract(text, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose domain is the host or above it and whose path starts the URL's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, _, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start),
                           F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def grams(url: Column) -> Column:
    """Each character of the URL and its end, with the ORDER characters before it."""
    text = F.concat(F.lit(START * ORDER), F.translate(url, UPPER, LOWER), F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(text) - ORDER), lambda i: F.substr(text, i, F.lit(ORDER + 1)))


def gram_ratios(counted: DataFrame) -> DataFrame:
    """Log-probability under the accepted less the rejected model for every gram.

    ``counted(gram, yes, no)`` holds each gram's occurrences in either class,
    zeros included.
    """
    suffixes = F.transform(F.sequence(F.lit(0), F.lit(ORDER)), lambda k: F.struct(
        k.alias("k"), F.right("gram", k + 1).alias("suffix")))
    every = counted.select("gram", "yes", "no", F.explode(suffixes).alias("s")).select("gram", "yes", "no", "s.*")
    seen = stored(every.groupBy("suffix").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")), "suffixes")
    context = F.expr("left(suffix, length(suffix) - 1)")
    after = seen.groupBy(context.alias("context")).agg(*[
        f.alias(c + n) for c in ("yes", "no")
        for n, f in (("_all", F.sum(c)), ("_kinds", F.count_if(F.col(c) > 0)))])
    levels = seen.withColumn("context", context).join(after, "context").drop("context")
    steps = every.select("gram", "k", "suffix").join(levels, "suffix").groupBy("gram").agg(
        F.array_sort(F.collect_list(F.struct("k", *levels.columns[1:]))).alias("levels"))

    def log_p(c: str) -> Column:
        def deeper(p: Column, s: Column) -> Column:
            total = s[f"{c}_all"] + s[f"{c}_kinds"]
            return F.when(total > 0, (s[c] + s[f"{c}_kinds"] * p) / total).otherwise(p)
        return F.log(F.aggregate("levels", F.lit(1.0 / SYMBOLS), deeper))

    return steps.select("gram", (log_p("yes") - log_p("no")).alias("ratio"))


def threshold(scored: DataFrame) -> float:
    """The score that best splits ``scored(score, accepted)``, in steps of 0.01.

    It minimises the sum of both classes' error rates and lies midway between
    the scores that it parts; 0 if a class is missing.
    """
    steps = scored.groupBy(F.floor(F.col("score") * 100).alias("step")).agg(
        F.count_if("accepted").alias("yes"), F.count_if(~F.col("accepted")).alias("no"))
    run, whole = Window.orderBy("step"), Window.partitionBy()
    wrong = (F.sum("yes").over(run) - F.col("yes")) / F.sum("yes").over(whole) + (
        F.sum("no").over(whole) - F.sum("no").over(run) + F.col("no")) / F.sum("no").over(whole)
    below = F.coalesce(F.lag("step").over(run) + 1, F.col("step"))
    best = steps.select((F.col("step") + below).alias("twice"), wrong.alias("wrong")).where(
        "wrong is not null").orderBy("wrong", "twice").first()
    return best["twice"] / 200 if best else 0.0


def judged_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge every URL: page_id, host, path, rule (or null), verdict and the model's score.

    A null URL is treated as an empty one.  The score is null where a rule
    decides.  If the rules allow or block no URL at all, there is nothing to
    learn from and undecided URLs are allowed.
    """
    rules = RULES if rules is None else rules
    url = F.coalesce("url", F.lit(""))
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", url.alias("url"), F.xxhash64(url).alias("key"), host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    allowed = F.col("rule").isin([r for r, v in rules.items() if v == "allow"])
    ruled = parsed.withColumn("allowed", allowed)

    urls = ruled.groupBy("key").agg(F.first("url").alias("url"), F.first("allowed").alias("allowed"))
    # One labelled URL in four is kept out of training to set the threshold.
    urls = stored(urls.withColumn("held", F.col("allowed").isNull() | (F.pmod("key", F.lit(4)) == 0)), "urls")
    each = urls.select("key", "allowed", "held", F.explode(grams(F.col("url"))).alias("gram"))
    counted = stored(each.groupBy("gram").agg(F.count_if(~F.col("held") & F.col("allowed")).alias("yes"),
                                              F.count_if(~F.col("held") & ~F.col("allowed")).alias("no")), "grams")
    ratios = stored(gram_ratios(counted), "ratios")
    scored = stored(each.where("held").join(ratios, "gram").groupBy("key").agg(
        F.avg("ratio").alias("score"), F.first("allowed").alias("accepted")), "scores")
    least = threshold(scored.where("accepted is not null"))
    unruled = scored.where("accepted is null").select("key", "score")
    verdict = F.when(F.coalesce("allowed", F.col("score") >= least, F.lit(True)), "allow").otherwise("block")
    return ruled.join(unruled, "key", "left").select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


def page_url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Verdicts over the whole ``pages`` table."""
    return judged_urls(read_table(spark, location, "pages"))
