"""Judging web addresses by rules, and by character language models where no rule fits.

Two variable-order Markov models learn the characters of addresses that the
rules allow and block.  Each order's probabilities are smoothed with those of
the next shorter context.  An address is blocked if its mean log-likelihood
difference per character lies below the cut that best separates the known ones.
All of it runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.sources.tables import read_table

#: Host and path of known addresses, and what to do with them and all below.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Characters are told apart as 32 symbols: a-z, digits, slash, dot, hyphen, others, and the border 0.
SYMBOLS = 32
#: Weight of the shorter context's probability against one count.
SMOOTHING = 4.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of an address; both empty where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, n), F.lit("")) for n in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the address's or above it and whose path starts the address's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def symbol_triples(text: Column) -> Column:
    """Each character with the two before it, as one number below ``SYMBOLS`` cubed."""
    shown = F.translate(F.regexp_replace(F.translate(text, _UPPER, _LOWER), r"[^a-z0-9/.\-]", "_"), "0123456789/.-", "[[[[[[[[[[\\]^")
    codes = F.transform(F.split(F.concat(F.lit("@@"), F.translate(shown, _LOWER, _UPPER), F.lit("@")), ""), lambda c: F.ascii(c) % SYMBOLS)
    count = F.greatest(F.size(codes) - 2, F.lit(0))
    pairs = F.zip_with(F.slice(codes, 1, count), F.slice(codes, 2, count), lambda a, b: a * SYMBOLS + b)
    return F.zip_with(pairs, F.slice(codes, 3, count), lambda ab, c: ab * SYMBOLS + c)


def _smoothed(count: str) -> Column:
    """Log-probability of a triple's last character: each context's counts lean on the shorter one's."""
    total = lambda *keys: F.sum(count).over(Window.partitionBy(*keys))
    chance = (total("c") + SMOOTHING / SYMBOLS) / (total(F.lit(0)) + SMOOTHING)
    chance = (total("b", "c") + SMOOTHING * chance) / (total("b") + SMOOTHING)
    return F.log((F.col(count) + SMOOTHING * chance) / (total("a", "b") + SMOOTHING))


def likelihood_ratios(known: DataFrame) -> DataFrame:
    """One row: for every triple, how much likelier allowed addresses are to continue that way than blocked ones.

    ``known`` has ``triples`` and ``verdict``.  The list always has ``SYMBOLS`` cubed entries.
    """
    seen = known.select("verdict", F.explode("triples").alias("triple")).groupBy("triple").agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    every = known.sparkSession.range(SYMBOLS**3).select(F.col("id").cast("int").alias("triple"))
    parts = every.join(seen, "triple", "left").select(
        "triple", F.coalesce("allowed", F.lit(0)).alias("allowed"), F.coalesce("blocked", F.lit(0)).alias("blocked"),
        F.expr(f"triple div {SYMBOLS**2}").alias("a"), F.expr(f"triple div {SYMBOLS} % {SYMBOLS}").alias("b"), (F.col("triple") % SYMBOLS).alias("c"),
    )
    ratios = parts.select("triple", (_smoothed("allowed") - _smoothed("blocked")).alias("ratio"))
    return ratios.agg(F.transform(F.sort_array(F.collect_list(F.struct("triple", "ratio"))), lambda r: r["ratio"]).alias("ratios"))


def scored_by(table: DataFrame, addresses: DataFrame) -> DataFrame:
    """``addresses`` with ``score``: the mean of their triples' ratios in ``table``; 0 without triples."""
    summed = F.aggregate("triples", F.lit(0.0), lambda total, t: total + F.get("ratios", t))
    return addresses.withColumn("ratios", table.scalar()).withColumn(
        "score", F.when(F.col("triples").isNull(), F.lit(0.0)).otherwise(summed / F.size("triples"))
    )


def best_cut(scored: DataFrame) -> float:
    """The score below which blocking makes the fewest mistakes on known addresses, both verdicts weighing the same."""
    bins = scored.groupBy(F.floor(F.col("score") * 200).alias("bin")).agg(
        F.count_if(F.col("verdict") == "allow").alias("allowed"), F.count_if(F.col("verdict") == "block").alias("blocked")
    )
    below, all_bins = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy(F.lit(0))
    wrong = F.sum("allowed").over(below) / F.greatest(F.sum("allowed").over(all_bins), F.lit(1)) - F.sum("blocked").over(below) / F.greatest(F.sum("blocked").over(all_bins), F.lit(1))
    best = bins.select("bin", wrong.alias("wrong")).orderBy("wrong", "bin").first()
    return (best["bin"] + 1) / 200 if best and best["wrong"] < 0 else float("-inf")


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, score`` of every row of ``pages``.

    ``verdict`` is ``allow`` or ``block``: that of the longest fitting rule, or
    else the models', learned from all addresses that a rule fits.  ``score`` is
    the mean log-likelihood difference per character of the whole address, query
    and fragment included.  Null and empty addresses are allowed with score 0,
    and so is every other one if the rules leave nothing to learn from.  Null
    addresses and those without ``://`` have an empty host and path.
    Repeated rows are judged each; an empty table gives no rows.
    """
    rules = RULES if rules is None else rules
    url = F.col(url_col).cast("string")
    host, path = host_and_path(url)
    triples = F.when(url != "", symbol_triples(url)).alias("triples")
    parted = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), triples).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    judged = parted.withColumn("verdict", ruled)
    table = likelihood_ratios(judged.where("rule is not null")).checkpoint()
    scored = scored_by(table, judged)
    cut = best_cut(scored.where("rule is not null").select("score", "verdict"))
    own = F.when((F.col("score") < cut) & F.col("triples").isNotNull(), "block").otherwise("allow")
    return scored.select("id", "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict on the address of every one of ``pages``."""
    return judge_urls(read_table(spark, root, "pages")).withColumnRenamed("id", "page_id")
