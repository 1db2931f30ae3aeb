"""Judge URLs by association rules mined from labelled URLs.

A URL becomes a small set of tokens (host, parent domain, top-level domain,
language folder, query keys and so on).  FP-growth finds the token sets that
labelled URLs share; the sets that lead to the label "block" often enough
become rules.  A rule is looked up by its rarest token, so a URL is compared
only with rules it can match.  Single tokens, and the words of host and path,
are also counted one by one: a site with enough blocked URLs is a rule however
many other sites there are.  Hand-written site rules come first.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.llm.jaccard_join import small_side
from pitchside.session import run_dir, ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BLOCK = "label=block"

#: Host and path patterns with their verdict; the longest that fits wins.
SITE_RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for NULL and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty as above."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(host: Column, path: Column, rules=SITE_RULES) -> Column:
    """The longest (host, path) pattern that fits, as text; NULL if none does.

    A pattern fits its host and every subdomain, where the path starts with
    the pattern's path.
    """
    fits = []
    for text, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, rest = text.partition("/")
        fits.append(F.when(((host == name) | host.endswith("." + name))
                           & path.startswith(slash + rest), F.lit(text)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def named_token(name: str, value: Column) -> Column:
    """``name=value``; the end of a very long value is replaced by its hash."""
    short = F.concat(F.substring(value, 1, 200), F.lit("#"), F.hex(F.xxhash64(value)))
    return F.concat(F.lit(f"{name}="), F.when(F.length(value) > 200, short).otherwise(value))


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL, 12 at most, whatever its length.

    They are: scheme, host, registered part of the host, top-level domain,
    first label, number of labels, hyphen in the host, first folder, file
    extension, depth of the path, first query key and presence of a fragment.
    """
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    query = F.regexp_extract(url, r"\?([^=&#]+)", 1)

    def token(name: str, value: Column) -> Column:
        return F.when(F.length(value) > 0, named_token(name, value))

    return F.array_distinct(F.array_compact(F.array(
        token("scheme", F.regexp_extract(url, r"(?s)^(.*?)://", 1)),
        token("host", host),
        token("domain", F.substring_index(host, ".", -3)),
        token("tld", F.element_at(labels, -1)),
        token("first", F.element_at(labels, 1)),
        token("labels", F.when(F.length(host) > 0, F.size(labels).cast("string"))),
        token("hyphen", F.when(host.contains("-"), F.lit("yes"))),
        token("folder", F.regexp_extract(path, r"^/([^/]*)/", 1)),
        token("extension", F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        token("depth", F.when(F.length(path) > 0,
                              F.least(F.size(F.split(path, "/")), F.lit(9)).cast("string"))),
        token("query", query),
        token("fragment", F.when(url.contains("#"), F.lit("yes"))),
    )))


def url_words(url: Column) -> Column:
    """The distinct words of host and path as tokens."""
    text = F.translate(F.concat_ws("/", url_host(url), url_path(url)), UPPER, LOWER)
    return F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))),
                       lambda word: named_token("word", word))


def all_tokens(url: Column) -> Column:
    """Tokens and words of a URL; none for NULL."""
    return F.coalesce(F.array_union(url_tokens(url), url_words(url)), F.array().cast("array<string>"))


def single_rules(labelled: DataFrame, min_count: int = 10, min_confidence: float = 0.6) -> DataFrame:
    """token, blocked (URLs with it and a block label) and confidence of every
    token that is a rule by itself.  Their number grows with the labelled URLs."""
    return (labelled.where("url IS NOT NULL AND blocked IS NOT NULL")
            .select(F.explode(all_tokens(F.col("url"))).alias("token"),
                    (F.col("blocked") == 1).cast("long").alias("block"))
            .groupBy("token").agg(F.sum("block").alias("blocked"), F.avg("block").alias("confidence"))
            .where((F.col("blocked") >= min_count) & (F.col("confidence") >= min_confidence)))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_count: int = 10,
               min_confidence: float = 0.6) -> list[tuple[frozenset[str], float]]:
    """Token sets that lead to a block label, with their confidence.

    ``labelled`` has columns url and blocked (0/1).  A rule needs
    ``min_support`` of the labelled URLs, and ``min_count`` of them, with all
    its tokens and the label, and ``min_confidence`` of the URLs with its tokens.  A rule is dropped if
    a part of its tokens is a rule with at least the same confidence.  A URL
    has 12 tokens at most, so there are at most 2**12 / min_support rules
    whatever the number of URLs, and in practice a few hundred.  No labelled
    rows give no rules.
    """
    items = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(
        F.when(F.col("blocked") == 1, F.array_append(url_tokens(F.col("url")), F.lit(BLOCK)))
        .otherwise(url_tokens(F.col("url"))).alias("items")).persist()
    n = items.count()
    if n == 0:
        return []
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_count / n)),
                     minConfidence=min_confidence).fit(items)
    found = (model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCK)))
             .select("antecedent", "confidence").collect())
    items.unpersist()
    rules: list[tuple[frozenset[str], float]] = []
    by_token: dict[str, list[tuple[frozenset[str], float]]] = defaultdict(list)
    for antecedent, confidence in sorted(found, key=lambda r: (len(r[0]), sorted(r[0]))):
        tokens = frozenset(antecedent)
        if not any(t <= tokens and c >= confidence for x in tokens for t, c in by_token[x]):
            rules.append((tokens, confidence))
            for x in tokens:
                by_token[x].append(rules[-1])
    return rules


def rule_index(rules: list[tuple[frozenset[str], float]]) -> dict[str, list]:
    """Rules by the token that the fewest rules share."""
    uses: dict[str, int] = defaultdict(int)
    for tokens, _ in rules:
        for x in tokens:
            uses[x] += 1
    index: dict[str, list] = defaultdict(list)
    for tokens, confidence in rules:
        key = min(tokens, key=lambda x: (uses[x], x))
        index[key].append((tokens, confidence, " & ".join(sorted(tokens))))
    return dict(index)


def judge_urls(pages: DataFrame, labelled: DataFrame, id_column: str = "page_id",
               min_support: float = 0.002, min_count: int = 10,
               min_confidence: float = 0.6, rules=SITE_RULES) -> DataFrame:
    """One verdict per URL: the site rule's, else the mined rules'.

    Returns the id, host, path, rule (site rule or NULL), verdict ("allow" or
    "block"), mined_rule (the matching rule with the highest confidence, NULL
    if none matches) and confidence.  NULL and malformed URLs have an empty
    host and path and are allowed.  Repeated rows are judged each.
    """
    spark, path = pages.sparkSession, run_dir(pages.sparkSession, "url-rules")
    ship_package(spark)

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    labelled = written(labelled.select("url", "blocked"), "labelled")
    singles = written(single_rules(labelled, min_count, min_confidence), "singles")
    # At most (tokens of a URL) / min_support single rules are frequent; the others are joined.
    frequent = F.col("blocked") >= min_support * labelled.where("url IS NOT NULL AND blocked IS NOT NULL").count()
    mined = dict(mine_rules(labelled, min_support, min_count, min_confidence))
    mined |= {frozenset([r.token]): r.confidence for r in singles.where(frequent).collect()}
    index = rule_index(list(mined.items()))
    rare = small_side(written(singles.where(~frequent), "rare"))
    hits = small_side(written(
        pages.select("url", F.explode(all_tokens(F.col("url"))).alias("token")).join(rare, "token")
        .groupBy("url").agg(F.max(F.struct("confidence", F.col("token").alias("mined_rule"))).alias("single")),
        "hits"))

    @F.pandas_udf("struct<mined_rule: string, confidence: double>")
    def best_rule(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for tokens in batches:
            out = []
            for have in map(set, tokens):
                hits = [(c, name) for x in have for need, c, name in index.get(x, ())
                        if need <= have]
                out.append(max(hits)[::-1] if hits else (None, None))
            yield pd.DataFrame(out, columns=["mined_rule", "confidence"])

    verdicts = dict(rules)
    url = F.col("url")
    judged = (pages.select(id_column, "url").join(hits, "url", "left")
              .select(id_column, url_host(url).alias("host"), url_path(url).alias("path"), "single",
                      all_tokens(url).alias("tokens"))
              .withColumn("rule", site_rule(F.col("host"), F.col("path"), rules))
              .withColumn("mined", best_rule("tokens"))
              .withColumn("mined", F.greatest("single", F.when(
                  F.col("mined.mined_rule").isNotNull(), F.struct("mined.confidence", "mined.mined_rule")))))
    own = F.lit(None).cast("string")
    for text, verdict in verdicts.items():
        own = F.when(F.col("rule") == text, F.lit(verdict)).otherwise(own)
    return judged.select(
        id_column, "host", "path", "rule",
        F.coalesce(own, F.when(F.col("mined.mined_rule").isNotNull(), F.lit("block")),
                   F.lit("allow")).alias("verdict"),
        "mined.mined_rule", "mined.confidence")
