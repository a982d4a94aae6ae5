"""URL filters: rules first, then boosted trees on lexical features.

A rule is a host and the beginning of a path, like ``example.net/en/``. It fits the host and all its
subdomains when the URL's path starts with the rule's path, and the longest fitting rule decides. All
other URLs are judged by trees trained from labelled URLs on what an address looks like: lengths,
depth, digits, hyphens, entropy, parameters, and how often its host's suffix was labelled bad.

A null URL or one without ``://`` has an empty host and path and is judged like any short address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import trees
from eventlens.llm.text import stored

FEATURES = ["length", "host_length", "depth", "labels", "digits", "host_digits", "hyphens", "entropy", "parameters", "suffix"]
TRAINING_URLS = 8000
BLOCK_FROM = 0.5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Labelled URLs a suffix needs before its own share outweighs the overall one.
SUFFIX_PRIOR = 20


def host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``rules`` gives each rule's verdict."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, slash, rest = rule.partition("/")
        fits = F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest), rule).otherwise(fits)
    return fits


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters in bits."""
    signs = F.filter(F.split(text, ""), lambda c: c != "")
    n = F.size(signs)
    return F.coalesce(F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda total, c: total - (F.size(F.filter(signs, lambda x: x == c)) / n)
                                  * F.log2(F.size(F.filter(signs, lambda x: x == c)) / n)), F.lit(0.0))


def lexical(urls: DataFrame, suffixes: dict[str, float], share: float) -> DataFrame:
    """``urls`` with the FEATURES of its ``url``; ``suffixes`` has the bad share by host suffix."""
    url, name, rest = F.coalesce("url", F.lit("")), host(F.col("url")), path(F.col("url"))

    def count(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    known = F.create_map(*[F.lit(x) for pair in suffixes.items() for x in pair]) if suffixes else F.create_map(F.lit(""), F.lit(share))
    values = [F.length(url), F.length(name), count(rest, "/"), count(name, r"\."), count(url, "[0-9]") / F.greatest(F.length(url), F.lit(1)),
              count(name, "[0-9]"), count(name, "-"), _entropy(name), count(url, "[?&][^=&#]+="), F.coalesce(F.try_element_at(known, suffix(name)), F.lit(share))]
    return urls.withColumns({f: v.cast("double") for f, v in zip(FEATURES, values, strict=True)})


def suffix(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame, limit: int = TRAINING_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``score`` of every page.

    ``labelled`` has ``url`` and ``label`` (1: bad); at most ``limit`` different ones, chosen by hash,
    are learned from. The most frequent 200 suffixes among them have a share of their own.
    """
    sample = stored(labelled.filter("url is not null and label is not null").groupBy("url").agg(F.max("label").cast("int").alias("label"))
                    .orderBy(F.xxhash64("url"), "url").limit(limit))
    share = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    counts = (sample.groupBy(suffix(host(F.col("url"))).alias("suffix")).agg(F.sum("label").alias("bad"), F.count("*").alias("n"))
              .orderBy(F.desc("n"), "suffix").limit(200).collect())
    suffixes = {r.suffix: (r.bad + SUFFIX_PRIOR * share) / (r.n + SUFFIX_PRIOR) for r in counts}
    rows = stored(lexical(sample, suffixes, share).withColumn("part", F.pmod(F.xxhash64("url", F.lit(1)), F.lit(10))))
    model = trees.fit(rows.filter("part < 7"), FEATURES, rows.filter("part >= 7"))
    scored = model.score(lexical(pages.select("page_id", "url"), suffixes, share))
    named = scored.select("page_id", "score", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = F.lit(None).cast("string")
    for name, decision in rules.items():
        verdict = F.when(F.col("rule") == name, decision).otherwise(verdict)
    return named.withColumn("rule", rule).select(
        "page_id", "host", "path", "rule", F.coalesce(verdict, F.when(F.col("score") >= BLOCK_FROM, "block").otherwise("allow")).alias("verdict"), "score")
