"""URL filter: a rule list, and gradient-boosted trees for the URLs it leaves open.

A rule is a host and the beginning of a path, such as ``example.org/en/``. It
fits that host and its subdomains; of several the longest wins. URLs that a
rule decides are labelled examples. Trees learn from them how allowed and
blocked URLs are written (length, depth, digits, entropy, parameters and how
often each host ending was blocked) and judge the rest.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Labelled URLs the trees are fitted on, chosen by a hash of the URL.
TRAINING_URLS = 20_000
TREES = 12
DEPTH = 4
# Examples of each verdict assumed for every host ending, so a rare one says little.
PRIOR_EXAMPLES = 2

FEATURES = ("url_length", "host_length", "host_labels", "host_hyphens", "depth", "digit_ratio", "entropy",
            "parameters", "has_fragment", "suffix_blocked")

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Bits per character."""
    length = F.greatest(F.length(text), F.lit(1))
    return F.aggregate(
        F.array_distinct(F.split(text, "")), F.lit(0.0),
        lambda total, char: total + F.when(char != "", (lambda p: -p * F.log2(p))(
            (F.length(text) - F.length(F.replace(text, char, F.lit("")))) / length)).otherwise(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``, ``host`` and ``path``) and the numbers the trees see, but for ``suffix_blocked``."""
    url = F.coalesce(F.col("url"), F.lit(""))
    digits = F.length(url) - F.length(F.translate(url, "0123456789", ""))
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "host_labels": F.size(F.split("host", r"\.")).cast("double"),
        "host_hyphens": (F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit("")))).cast("double"),
        "depth": (F.length("path") - F.length(F.replace("path", F.lit("/"), F.lit("")))).cast("double"),
        "digit_ratio": digits / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.when(query == "", 0.0).otherwise(F.size(F.split(query, "&")).cast("double")),
        "has_fragment": F.contains(url, F.lit("#")).cast("double"),
        "suffix": F.substring_index("host", ".", -1),
    })


def filter_urls(pages: DataFrame, rules: Mapping[str, str], id_column: str = "page_id",
                url_column: str = "url") -> DataFrame:
    """Host, path, fitting ``rule`` and ``verdict`` (``allow`` or ``block``) of every URL.

    ``rules`` maps each rule to its verdict. ``block_score`` is the trees'
    probability that a URL without a rule is to be blocked; from one half on
    it is. A URL that is null or has no ``://`` has an empty host and path and
    is judged like any other. Repeated rows are judged alike, a null id stays
    null and other columns are ignored. If the rules decide no URL, or all
    alike, there is nothing to learn and the rest get that verdict, or
    ``allow``.
    """
    url = F.col(url_column).cast("string")
    parts = pages.select(F.col(id_column).alias("page_id"), url.alias("url"), host_of(url).alias("host"),
                         path_of(url).alias("path"))
    ruled = parts.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        verdicts = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(verdicts)
    judged = lexical_features(ruled.withColumn("rule_verdict", verdicts))

    # A bounded set of examples; it and everything derived from it may be broadcast.
    examples = judged.where("rule is not null").withColumn(
        "label", (F.col("rule_verdict") == BLOCK).cast("double")).orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS)
    examples = examples.select("label", "suffix", *FEATURES[:-1]).checkpoint()
    labels = [row["label"] for row in examples.select("label").distinct().collect()]
    if len(labels) < 2:
        other = BLOCK if labels == [1.0] else ALLOW
        return judged.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", F.lit(other))
                             .alias("verdict"), F.lit(float(other == BLOCK)).alias("block_score"))
    suffixes = F.broadcast(examples.groupBy("suffix").agg(
        ((F.sum("label") + PRIOR_EXAMPLES) / (F.count("label") + 2 * PRIOR_EXAMPLES)).alias("suffix_blocked")))

    def with_suffix(urls: DataFrame) -> DataFrame:
        return urls.join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"])

    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=11, featuresCol="features", labelCol="label")
    model = trees.fit(assembler.transform(with_suffix(examples)).select("label", "features"))
    scored = model.transform(assembler.transform(with_suffix(judged)))
    return scored.select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", F.when(F.col("prediction") == 1, BLOCK).otherwise(ALLOW)).alias("verdict"),
        _second(F.col("probability")).alias("block_score"))


def _second(vector: Column) -> Column:
    from pyspark.ml.functions import vector_to_array

    return F.get(vector_to_array(vector), F.lit(1))
