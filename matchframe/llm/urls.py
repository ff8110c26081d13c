"""URL filter: rules on host and path first, a trained classifier for all other URLs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.words import lower_ascii

# Rule (host, then the beginning of the path) and its verdict.
RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
# Words of the labelled URLs: hosts and paths that a corpus should go without, and ordinary ones.
UNWANTED_WORDS = """adult ads bet bets betting bingo bonus casino cheap clicks coupon crack escort farm forex free gamble
    hookup jackpot keygen loan loans lottery nude payday pharmacy pills poker popup porn prize replica roulette seo sex
    slots spam spins torrent track tracker viagra warez win winner xxx""".split()
ORDINARY_WORDS = """academy archive art atlas bakery bicycle biology books bridge castle chemistry choir church city clinic
    college council craft culture daily design dictionary engineer energy family farmers festival film forest forum
    garden gazette geography harbour health heritage herald history hospital institute island journal kitchen language
    law library linux market math medical moon mountain museum music nature news nurse observatory ocean orchestra
    parliament philosophy photo physics poetry post radio railway recipes research review river school science
    society software sport station stories street students teacher theatre times tower travel tribune university
    valley village weather wiki wood writers""".split()
SUBDOMAINS = ("", "www.", "", "m.", "blog.")
DOMAINS = (".com", ".org", ".net", ".example.com", ".de", ".example.org", ".info", ".fr", ".example.net", ".co.uk", ".es")
SECTIONS = ("", "/", "/en/{}", "/fr/{}.html", "/de/{}", "/es/{}/", "/{}", "/index.html", "/2021/{}", "/it/{}", "/page/{}",
            "/item?id={}", "/about")
URLS_PER_WORD = 8
GRAM = 3
FEATURES = 1 << 16
# The classifier is fitted on at most this many labelled URLs.
TRAINING_URLS = 20_000


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` or a parent domain and the start of ``path``, or null."""
    fits = [F.lit(None).cast("string")]
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        fits.insert(-1, F.when(F.concat(F.lit("."), "host").endswith(f".{name}")
                               & F.col("path").startswith(slash + start), rule))
    return F.coalesce(*fits)


def blocks(rule: Column, rules: dict[str, str]) -> Column:
    """Whether the verdict of a rule is ``block``; null without a rule."""
    return rule.isin([name for name, verdict in rules.items() if verdict == "block"])


def labelled_urls() -> list[tuple[str, int]]:
    """``url, blocked`` of a small table: every word stands in ``URLS_PER_WORD`` URLs, alone or with another one.

    Subdomains, top-level domains and language folders are dealt alike to both
    kinds, so none of them tells the kinds apart.
    """
    rows = []
    for blocked, names in ((1, UNWANTED_WORDS), (0, ORDINARY_WORDS)):
        for n in range(len(names) * URLS_PER_WORD):
            k, turn = n % len(names), n // len(names)
            other = names[(k + 7 * turn + 3) % len(names)]
            name = (names[k], f"{names[k]}-{other}", names[k] + other, f"{other}{n % 90}")[turn % 4]
            section = SECTIONS[n % len(SECTIONS)].format(n * 37 % 997)
            rows.append((f"https://{SUBDOMAINS[n % len(SUBDOMAINS)]}{name}{DOMAINS[n % len(DOMAINS)]}{section}", blocked))
    return rows


def _grams(kind: str) -> Column:
    """Runs of three characters of a column, marked with the column's name."""
    text = F.concat(F.lit("^"), kind, F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(text) - (GRAM - 1), F.lit(1)))
    return F.transform(places, lambda i: F.concat(F.lit(f"{kind} "), F.substring(text, i, F.lit(GRAM))))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_probability`` for every page (page_id, url).

    ``labelled`` (url, blocked as 0 or 1) trains a logistic regression on hashed
    character runs of host and path. The longest rule that fits decides; without
    one, the classifier does: ``block`` from a probability of one half on.
    Null URLs and those without ``://`` have an empty host and path and are
    judged by the classifier like any other. Without labelled URLs of both
    kinds there is no classifier: such URLs are allowed and have no probability,
    as have those that a rule decides.
    """
    parts = lambda rows, *kept: rows.select(*kept, host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    grams = F.concat(_grams("host"), _grams("path"))
    judged = parts(pages, "page_id", "url").withColumn("rule", matching_rule(rules)).drop("url")

    sample = (labelled.where("blocked is not null").orderBy(F.xxhash64("url"), "url").limit(TRAINING_URLS))
    sample = parts(sample, F.col("blocked").cast("double").alias("label")).withColumn("grams", grams).checkpoint()
    if sample.select("label").distinct().count() > 1:
        model = Pipeline(stages=[
            HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True),
            LogisticRegression(regParam=1e-3, maxIter=30, probabilityCol="both", predictionCol="guess"),
        ]).fit(sample)
        judged = model.transform(judged.withColumn("grams", grams)).withColumn(
            "block_probability", F.when(F.col("rule").isNull(), vector_to_array("both")[1]))
    else:
        judged = judged.withColumn("block_probability", F.lit(None).cast("double"))
    verdict = (F.when(blocks(F.col("rule"), rules), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("block_probability") >= 0.5, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_probability")
