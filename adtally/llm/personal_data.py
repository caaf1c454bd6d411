"""Personal data in texts: rules for the common forms, boosted trees for the rest.

Four rules find e-mail addresses, network addresses, card and phone numbers;
what they find always counts.  Broader generators propose further spans, which
may overlap: numbers that a rule missed because others stand beside them,
addresses in words, identifiers.  Boosted trees learn from the format and
context of all proposals in the table which of them look like the spans that the
rules confirm, and a proposal is added if it is more likely than not one of
them.  All of it runs as DataFrame expressions; only counts per combination of
features reach the program that grows the trees.
"""

from __future__ import annotations

from collections.abc import Callable
from math import exp

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.sources.tables import read_table
from adtally.workspace import new_work_dir

KINDS = ("email", "ip", "card", "phone", "other")
#: Boosting rounds, the weight of a new tree, its depth, and the share of confirmed proposals that may score below the cut.
ROUNDS, STEP, DEPTH, MISSED = 20, 0.5, 2, 0.05

# A rule starts at the head of a run of its characters or where the last match ended, which finds
# the same as starting anywhere and keeps very long runs linear.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?[0-9])++"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Single numbers of card length, numbers in groups, identifiers, and mail addresses in words.  Each tries a bounded stretch
#: from any place at most, so that long runs stay linear.
_PROPOSALS = (
    r"(?<![A-Za-z0-9])(?:[0-9]{9,19}+|[0-9]{4}(?:[ -][0-9]{4}){2}[ -][0-9]{1,7}+)(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])[+]?[0-9]{1,4}(?: ?[(][0-9]{2,4}[)] ?|[ .-])[0-9]{2,4}[ .-][0-9]{2,5}(?:[ .-][0-9]{2,4}){0,2}(?![A-Za-z0-9])",
    r"(?<![A-Za-z0-9])[A-Z]{1,4}+[0-9][A-Za-z0-9]{6,30}+(?![A-Za-z0-9])",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++ ?(?:@|[(\[]at[)\]]) ?[A-Za-z0-9-]++(?: ?(?:[.]|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++",
)
_SPAN = "array<struct<start: bigint, end: bigint, found: string, before: string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums_before(numbers: Column, start: Column) -> Column:
    """The sum of ``start`` and all earlier numbers, for each of a short list."""
    none = F.struct(start.alias("at"), F.array().cast("array<bigint>").alias("sums"))
    add = lambda state, n: F.struct((state["at"] + n).alias("at"), F.concat(state["sums"], F.array(state["at"])).alias("sums"))
    return F.aggregate(numbers, none, add, lambda state: state["sums"])


def running_sums(numbers: Column) -> Column:
    """The sum of all earlier numbers, for each of a list that may be long but not empty.

    Appending copies a list, so sums are made in blocks of about the square root
    of its length and joined once.
    """
    zero = F.lit(0).cast("long")

    def in_blocks(numbers: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(numbers))).cast("int")
        blocks = F.transform(F.sequence(F.lit(1), F.size(numbers), width), lambda first: F.slice(numbers, first, width))

        def join(blocks: Column) -> Column:
            totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda total, n: total + n))
            return _let(_sums_before(totals, zero), lambda starts: F.flatten(F.transform(blocks, lambda b, n: _sums_before(b, starts[n]))))

        return _let(blocks, join)

    return _let(numbers, in_blocks)


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``, leftmost first and not overlapping, with their place in code points.

    Each match is marked in the text, which is then cut at the marks; the
    pattern must not match the two control characters that serve as marks.
    ``before`` is what stands in the 24 characters before a match.
    """
    cut = F.split(F.regexp_replace(F.translate(text, "\x01\x02", "\x03\x03"), pattern, "\x01$0\x02"), "\x01", -1)

    def place(parts: Column) -> Column:
        # Each part but the first holds a mark that the text does not.
        sizes = F.transform(parts, lambda part, n: F.length(part).cast("long") - F.when(n > 0, 1).otherwise(0))

        def span(starts: Column) -> Callable[[Column, Column], Column]:
            def make(part: Column, n: Column) -> Column:
                found, start = F.substring_index(part, "\x02", 1), starts[n + 1]
                before = F.right(F.substring_index(parts[n], "\x02", -1), F.lit(24))
                return F.struct(start.alias("start"), (start + F.length(found)).alias("end"), found.alias("found"), before.alias("before"))

            return make

        spans = _let(running_sums(sizes), lambda starts: F.transform(F.slice(parts, 2, F.size(parts)), span(starts)))
        return F.when(F.size(parts) > 1, spans).otherwise(F.array().cast(_SPAN))

    return _let(cut, place)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    values = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda n: F.ascii(F.substring(digits, -n, 1)) - 48 + F.when(n % 2 == 0, F.ascii(F.substring(digits, -n, 1)) - 48 - F.when(F.substring(digits, -n, 1) > "4", 9).otherwise(0)).otherwise(0),
    )
    return F.aggregate(values, F.lit(0), lambda total, n: total + n) % 10 == 0


def _rule_spans(text: Column) -> list[Column]:
    """The four rules' matches that hold."""
    count = lambda s: F.length(_digits(s["found"]))
    small = lambda s: F.forall(F.split(s["found"], r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
        F.split(s["found"], r"\."), lambda part: F.right(part, F.lit(3)).cast("int") <= 255
    )
    return [
        matches(text, _EMAIL),
        F.filter(matches(text, _IP), small),
        F.filter(matches(text, _CARD), lambda s: F.when(count(s).between(14, 19), passes_luhn(_digits(s["found"]))).otherwise(False)),
        F.filter(matches(text, _PHONE), lambda s: count(s).between(10, 15)),
    ]


def _of_kind(spans: Column, kind: int) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def propose(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, base, proposed`` of every row: what the rules find, and what else might be personal data."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    worth = text.rlike(r"[0-9@]|[(\[]at[)\]]")  # every rule and generator needs one of these
    none = F.array().cast(_SPAN)
    spans = {kind: F.when(worth, found).otherwise(none) for kind, found in zip(KINDS, _rule_spans(text))}
    wide = F.when(worth, F.concat(*(matches(text, pattern) for pattern in _PROPOSALS))).otherwise(none)
    found = documents.select(F.col(id_col).alias("id"), *(s.alias(k) for k, s in spans.items()), wide.alias("proposed"))
    base = F.concat(*(_of_kind(F.col(kind), n) for n, kind in enumerate(KINDS[:4])))
    return found.select("id", F.sort_array(base).alias("base"), "proposed")


def _checks_out(found: Column) -> Column:
    digits = _digits(found)
    return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)


#: Format and context of a proposal, each a small whole number.
FEATURES = {
    "digits": lambda found, before: F.least(F.length(_digits(found)), F.lit(20)),
    "letters": lambda found, before: F.least(F.length(F.regexp_replace(found, "[^A-Za-z]", "")), F.lit(12)),
    "groups": lambda found, before: F.least(F.size(F.split(found, "[^A-Za-z0-9]+")), F.lit(6)),
    "check_digit": lambda found, before: _checks_out(found).cast("int"),
    "plus": lambda found, before: F.startswith(found, F.lit("+")).cast("int"),
    "dots": lambda found, before: F.least(F.size(F.split(found, r"[.]|[(\[]dot")) - 1, F.lit(4)),
    "address": lambda found, before: found.rlike(r"@|[(\[]at[)\]]").cast("int"),
    "assigned": lambda found, before: before.rlike("[=:\"'] ?$").cast("int"),
    "contact": lambda found, before: F.lower(before).rlike("phone|tel|call|mail|contact|card|address|ssn|iban|passport|born").cast("int"),
}

#: A tree is a score, or a feature's number, a cut, and the trees up to the cut and above it.
Tree = float | tuple[int, int, "Tree", "Tree"]
#: A combination of features, how many confirmed proposals have it, and how many others.
Counted = tuple[tuple[int, ...], int, int]


def _grow(rows: list[tuple[tuple[int, ...], float, float]], depth: int) -> Tree:
    """A tree for rows of ``(features, slope, bend)`` of the loss; a leaf takes Newton's step."""
    slope, bend = sum(r[1] for r in rows), sum(r[2] for r in rows) + 1.0
    best = (slope**2 / bend + 1e-9, None)
    for feature in range(len(rows[0][0]) if depth else 0):
        by_value: dict[int, list[float]] = {}
        for values, own_slope, own_bend in rows:
            held = by_value.setdefault(values[feature], [0.0, 0.0])
            held[0] += own_slope
            held[1] += own_bend
        low = [0.0, 1.0]
        for value in sorted(by_value)[:-1]:
            low = [low[0] + by_value[value][0], low[1] + by_value[value][1]]
            gain = low[0] ** 2 / low[1] + (slope - low[0]) ** 2 / (bend - low[1] + 1.0)
            if gain > best[0]:
                best = (gain, (feature, value))
    if best[1] is None:
        return STEP * slope / bend
    feature, cut = best[1]
    sides = [r for r in rows if r[0][feature] <= cut], [r for r in rows if r[0][feature] > cut]
    return (feature, cut, *(_grow(side, depth - 1) for side in sides))


def tree_score(tree: Tree, values: tuple[int, ...]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if values[tree[0]] <= tree[1] else tree[3]
    return tree


def grow_trees(rows: list[Counted], rounds: int = ROUNDS, depth: int = DEPTH) -> tuple[list[Tree], float]:
    """Boosted trees for the log-odds that a proposal is confirmed, and the score from which to accept one.

    That is the score which all but a small share of the confirmed ones reach,
    but never less than even odds.
    """
    trees, scores = [], [0.0] * len(rows)
    for _ in range(rounds if rows else 0):
        chances = [1 / (1 + exp(-s)) for s in scores]
        trees.append(_grow([(values, yes * (1 - p) - no * p, (yes + no) * p * (1 - p)) for (values, yes, no), p in zip(rows, chances)], depth))
        scores = [s + tree_score(trees[-1], row[0]) for s, row in zip(scores, rows)]
    known = sorted((score, yes) for score, (_, yes, _) in zip(scores, rows) if yes)
    allowed = MISSED * sum(yes for _, yes in known)
    for score, yes in known:
        allowed -= yes
        if allowed < 0:
            return trees, max(score - 1e-9, 0.0)  # sums may differ in their last digits
    return trees, float("inf")


def _score(tree: Tree) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    return F.when(F.col(list(FEATURES)[tree[0]]) <= tree[1], _score(tree[2])).otherwise(_score(tree[3]))


def judged_proposals(proposed: DataFrame) -> DataFrame:
    """``row, start, end``, features and ``known`` of each proposal of ``proposed(row, base, proposed)``.

    A proposal is ``known`` if it shares a character with a span of the rules:
    with one that starts before it and ends in it or after it, or one that starts in it.
    """
    some = proposed.where(F.size("proposed") > 0)
    rules = some.select("row", F.explode("base").alias("s")).select("row", "s.start", "s.end", F.lit(True).alias("rule"), *(F.lit(0).alias(f) for f in FEATURES))
    wide = some.select("row", F.explode("proposed").alias("s")).select(
        "row", "s.start", "s.end", F.lit(False).alias("rule"), *(make(F.col("s.found"), F.col("s.before")).alias(f) for f, make in FEATURES.items())
    )
    earlier = Window.partitionBy("row").orderBy("start", F.desc("rule")).rowsBetween(Window.unboundedPreceding, 0)
    later = Window.partitionBy("row").orderBy(F.desc("start"), "rule").rowsBetween(Window.unboundedPreceding, 0)
    last = F.max(F.when(F.col("rule"), F.col("end"))).over(earlier)
    following = F.min(F.when(F.col("rule"), F.col("start"))).over(later)
    known = F.coalesce(last > F.col("start"), F.lit(False)) | F.coalesce(following < F.col("end"), F.lit(False))
    return rules.unionByName(wide).withColumn("known", known).where("not rule").drop("rule")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans`` of every row; ``spans`` lists ``start, kind, end`` in code points, end exclusive.

    ``kind`` is a position in ``KINDS``.  Null and empty texts have no spans.
    Rows keep their ids, also null or repeated ones; an empty table gives no
    rows and other columns are not read.  Texts are searched once, and what is
    found in them is kept in the checkpoint folder.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "personal_data")
    propose(documents, id_col, text_col).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/proposed")
    proposed = spark.read.parquet(f"{folder}/proposed")
    judged_proposals(proposed).write.parquet(f"{folder}/judged")
    judged = spark.read.parquet(f"{folder}/judged")
    counts = judged.groupBy(*FEATURES).agg(F.count_if("known").alias("yes"), F.count_if(~F.col("known")).alias("no")).collect()
    trees, least = grow_trees(sorted((tuple(row[: len(FEATURES)]), row["yes"], row["no"]) for row in counts))
    score = F.lit(0.0)
    for tree in trees:
        score = score + _score(tree)
    span = F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")
    added = judged.where(~F.col("known") & (score >= least)).groupBy("row").agg(F.collect_set(span).alias("added"))
    return proposed.join(added, "row", "left").select(
        "id", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "added"))).alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    found = find_personal_data(read_table(spark, root, "documents"))
    count = lambda n: F.size(F.filter("spans", lambda s: s["kind"] == n)).cast("long").alias(f"n_{KINDS[n]}")
    by_rule = F.filter("spans", lambda s: s["kind"] < len(KINDS) - 1)
    return found.select(
        F.col("id").alias("doc_id"), *map(count, range(4)), F.sha2(spans_text(by_rule).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"),
    )
