"""URL filter: rules first, character language models for the rest.

A rule allows or blocks a host with all its subdomains, below a path prefix;
of several that fit, the longest decides. URLs that rules decide also teach two
character models, one of accepted and one of rejected URLs. Each predicts the
next character from up to five characters before it; a context's own counts are
blended with the prediction of the next shorter context, the more so the rarer
the context is (smoothed variable-order Markov models). A URL without a rule is
judged by the difference of the two log-likelihoods per character, against a
threshold calibrated on the decided URLs.

The models are a table of all substrings of the URLs with their exact counts, so
they grow with the pages. A URL is a row of windows, one for each character with
the five before it; distinct windows are scored once, and the windows of each URL
are joined to their scores.

A null URL, or one without ``://``, has an empty host and path. The models read
the whole URL, a null one as empty. Copies of a URL count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoal.llm.tables import read_table
from shoal.session import stored_once

#: Verdict, host and path prefix.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
ORDER = 5
#: Weight of the shorter context, in occurrences.
BLEND = 4.0
ALPHABET = 128
#: The median margins are right to one rank in so many; exact ones would gather all margins in one task.
MEDIAN_ACCURACY = 100_000
KINDS = ("accepted", "rejected")
#: Marks before the first character of a URL and after its last.
START, END = "\x02", "\x03"


def host_of(url: Column) -> Column:
    """The text after ``://`` up to a slash, question mark or hash sign, A-Z in lower case; empty for a null URL."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """The text after the host up to a question mark or hash sign; empty for a null URL."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """A struct of the longest rule that fits (such as ``net/``) and its verdict, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, own_host, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(own_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def whole_url(url: Column) -> Column:
    """The URL as the models read it: the host in lower case, a null one empty."""
    parts = r"^((?s:.*?)://)[^/?#]*((?s:.*))$"
    known = F.concat(F.regexp_extract(url, parts, 1), host_of(url), F.regexp_extract(url, parts, 2))
    return F.coalesce(F.when(F.contains(url, F.lit("://")), known).otherwise(url), F.lit(""))


def windows(text: Column) -> Column:
    """Each character of a text, and its end mark, with the ORDER characters before it."""
    characters = F.split(F.concat(F.lit(START * ORDER), text, F.lit(END)), "")
    return F.transform(
        F.sequence(F.lit(0), F.size(characters) - ORDER - 1),
        lambda i: F.concat(*(F.get(characters, i + back) for back in range(ORDER + 1))),
    )


def score_windows(counted: DataFrame) -> DataFrame:
    """The log-likelihood of each window's last character as part of an accepted URL less that of a rejected one.

    ``counted`` holds distinct windows with their occurrences in URLs of both
    kinds. Going from no context to the longest, each step joins a substring to
    the same one without its first character. So many rows share a key as there are
    different characters, at most.
    """
    shorter = None
    for length in range(1, ORDER + 2):
        own = counted.groupBy(F.substring("window", -length, length).alias("part")).agg(*(F.sum(kind).alias(kind) for kind in KINDS))
        context = Window.partitionBy(F.substring("part", 1, length - 1))
        own = own.select("part", *KINDS, *(F.sum(kind).over(context).alias(f"{kind}_context") for kind in KINDS))
        if shorter is None:
            own = own.withColumns({f"{kind}_before": F.lit(1 / ALPHABET) for kind in KINDS})
        else:
            own = own.withColumn("ending", F.substring("part", 2, length - 1)).join(shorter, "ending")
        chances = ((F.col(kind) + BLEND * F.col(f"{kind}_before")) / (F.col(f"{kind}_context") + BLEND) for kind in KINDS)
        shorter = own.select(F.col("part").alias("ending"), *(chance.alias(f"{kind}_before") for kind, chance in zip(KINDS, chances)))
    return shorter.select(F.col("ending").alias("window"), (F.log("accepted_before") - F.log("rejected_before")).alias("score"))


def url_margins(urls: DataFrame) -> DataFrame:
    """The margin of each distinct URL: its log-likelihood per character as an accepted one less that as a rejected one.

    ``urls`` holds a unique ``key``, the ``url``, and how often it was accepted
    and rejected. Returns key, margin and these counts. Scores are sent to all tasks
    only while Spark finds them small; else windows and scores are shuffled, and
    common windows split by adaptive execution.
    """
    counted = urls.select(F.explode(windows(F.col("url"))).alias("window"), *KINDS).groupBy("window").agg(*(F.sum(k).alias(k) for k in KINDS))
    scores = stored_once(score_windows(stored_once(counted, "url-windows")), "url-scores")
    each = urls.select("key", *KINDS, F.explode(windows(F.col("url"))).alias("window")).join(scores, "window")
    return each.groupBy("key").agg(F.avg("score").alias("margin"), *(F.first(kind).alias(kind) for kind in KINDS))


def margin_threshold(margins: DataFrame) -> float:
    """Halfway between the median margins of distinct accepted and rejected URLs.

    With one kind only, every URL is judged like it; with none, all are accepted.
    """
    decided = margins.filter("accepted + rejected > 0").groupBy((F.col("accepted") > 0).alias("accepted"))
    typical = {r["accepted"]: r["median"] for r in decided.agg(F.percentile_approx("margin", 0.5, MEDIAN_ACCURACY).alias("median")).collect()}
    if len(typical) == 2:
        return (typical[True] + typical[False]) / 2
    return float("inf") if False in typical else float("-inf")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, into: str = "judged") -> DataFrame:
    """Judge pages by their ``url``.

    Adds one column, ``into``, a struct of host, path, rule (null without one),
    verdict (``allow`` or ``block``) and margin. All other columns stay as they are.
    """
    url = F.col("url")
    parts = pages.select(F.struct("*").alias("page"), host_of(url).alias("host"), path_of(url).alias("path"), whole_url(url).alias("url"))
    parts = parts.select("*", rule_for(F.col("host"), F.col("path"), rules).alias("found"), F.unhex(F.md5("url")).alias("key"))
    times = (F.count_if(F.col("found.verdict") == verdict).alias(kind) for verdict, kind in zip(("allow", "block"), KINDS))
    distinct = stored_once(parts.groupBy("key", "url").agg(*times), "urls")
    margins = stored_once(url_margins(distinct), "url-margins")
    scored = parts.join(margins.select("key", "margin"), "key", "left")
    own = F.when(F.col("margin") >= margin_threshold(margins), "allow").otherwise("block")
    judged = F.struct("host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "margin")
    return scored.select(*(F.col(f"page.`{name}`") for name in pages.columns if name != into), judged.alias(into))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Judge the URL of every page. Returns page_id, host, path, rule, verdict and margin."""
    return filter_urls(read_table(spark, source_dir, "pages", "page_id", "url")).select("page_id", "judged.*")
