"""Quality rules learned as a decision list over text statistics, in Spark expressions only.

Every text is summed up in countable statistics.  From labelled documents,
sequential covering learns one rule after the other: a rule grows by the
threshold condition that makes it most precise on the documents that no
earlier rule rejects, is cut back where other labelled documents do not bear a
condition out, and joins the list if it is precise enough.  The result is an
ordered ``CASE WHEN`` that anyone can read.

Learning works on counts per combination of value ranges, so each step is one
small aggregation whose result has a row per statistic and range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import ensure_checkpoint_dir

WINDOW = 8
_SPACES = r"[\x20\x09-\x0D]+"

#: Statistics that rules may refer to, as SQL over the columns of :func:`with_counts`.
STATISTICS = {
    "n_words": "n_words",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more in ``words``."""

    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def twice(s: Column) -> Column:
            same = F.transform(
                s,
                lambda x, j: F.when((x["h"] == F.get(s, j + 1)["h"]) | ((j > 0) & (x["h"] == F.get(s, F.greatest(j - 1, F.lit(0)))["h"])), x["i"]),
            )
            return F.array_sort(F.filter(same, lambda i: i.isNotNull()))

        def length(at: Column) -> Column:
            steps = F.transform(at, lambda i, j: F.least(F.lit(window), F.coalesce(F.get(at, j + 1) - i, F.lit(window))))
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(_bound(_bound(ordered, twice), length))

    def runs_of(hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(hashes) - (window - 1))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(hashes, i, window)))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) <= window, 0).otherwise(_bound(_bound(hashes, runs_of), covered))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its counts; a NULL text counts as empty and same-named columns are replaced."""
    value = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(value, _SPACES), lambda w: w != "")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def left(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, pattern, "")).cast("long")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.size(F.array_distinct(w)).cast("long").alias("n_distinct_words"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    made = {
        "word_chars": left(_SPACES),
        "n_symbols": F.length(value) - left(r"[#*$%&|<>]+"),
        "n_exclamations": F.length(value) - left("!+"),
        "n_capitals": F.length(value) - left("[A-Z]+"),
        "n_dup_lines": _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }
    names = ["n_words", "n_distinct_words", "n_repeat_words"]
    kept = [c for c in docs.columns if c not in (text, *made, *names)]
    counted = docs.select(*kept, *[c.alias(name) for name, c in made.items()], _bound(words, counts).alias("_counts"))
    return counted.select(*kept, *made, *[F.col(f"_counts.{n}").alias(n) for n in names])


def base_failed() -> Column:
    """The fixed rule before all learned ones: under 20 words, or over 30 % of the words in repeated runs."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """``statistic >= threshold`` (``above``) or ``statistic < threshold``; ``cut`` is the threshold's place among the cuts."""

    statistic: str
    cut: int
    threshold: float
    above: bool

    def on_ranges(self) -> Column:
        at = F.element_at("ranges", list(STATISTICS).index(self.statistic) + 1)
        return at > self.cut if self.above else at <= self.cut

    def expression(self) -> Column:
        value = F.expr(STATISTICS[self.statistic])
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.above else '<'} {self.threshold:.4g}"


def _all(conditions: list[Column]) -> Column:
    out = F.lit(True)
    for c in conditions:
        out = out & c
    return out


def learn_rules(
    labelled: DataFrame, label: str, fold: Column, cuts: int = 24, precision: float = 0.97, longest: int = 3
) -> list[list[Condition]]:
    """Rules that reject documents labelled 0, each a list of conditions that all hold.

    ``labelled`` holds the counts and a 0/1 ``label``; rows whose ``fold``
    leaves remainder 0 by 3 prune, the others grow.  A rule is kept while the
    share of rejected rows that are labelled 0 is at least ``precision`` on
    both.  Equally good conditions are taken in the order of ``STATISTICS``.
    Without rows of both labels there are no rules.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    quantiles = [(i + 0.5) / cuts for i in range(cuts)]
    edges_row = labelled.agg(*[F.percentile_approx(F.expr(sql).cast("double"), quantiles, 2000).alias(n) for n, sql in STATISTICS.items()]).first()
    if edges_row is None or edges_row[0] is None:
        return []
    # Junk is rare, so the labelled 0 rows add cuts of their own.
    junk_row = labelled.where(F.col(label) == 0).agg(*[F.percentile_approx(F.expr(s).cast("double"), quantiles, 2000).alias(n) for n, s in STATISTICS.items()]).first()
    edges = {n: sorted({*edges_row[n], *(junk_row[n] or [])}) for n in STATISTICS}

    def range_of(name: str) -> Column:
        limits = F.array(*[F.lit(float(e)) for e in edges[name]])
        return F.size(F.filter(limits, lambda e: e <= F.expr(STATISTICS[name]).cast("double")))

    counts = (
        labelled.select(F.array(*[range_of(n) for n in STATISTICS]).alias("ranges"), (fold % 3 == 0).alias("prunes"), F.col(label).alias("good"))
        .groupBy("ranges", "prunes")
        .agg(F.sum(1 - F.col("good")).alias("bad"), F.sum("good").alias("good"))
        .checkpoint()
    )
    rules: list[list[Condition]] = []
    rest = counts
    while True:
        rule: list[Condition] = []
        covered = rest.where(~F.col("prunes"))
        best = (0.0, 0.0)
        while len(rule) < longest:
            table = covered.select(F.posexplode("ranges").alias("statistic", "at"), "bad", "good").groupBy("statistic", "at").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).collect()
            found = None
            for number, name in enumerate(STATISTICS):
                for cut, threshold in enumerate(edges[name]):
                    for above in (True, False):
                        hit = [r for r in table if r.statistic == number and (r["at"] > cut) == above]
                        bad, good = sum(r.bad for r in hit), sum(r.good for r in hit)
                        # The share is drawn towards one half, so that a handful of rows convinces nobody.
                        score = ((bad + 1) / (bad + good + 2), bad)
                        if bad and score[0] > best[0] + 1e-3:
                            best, found = score, Condition(name, cut, threshold, above)
            if found is None:
                break
            rule.append(found)
            covered = covered.where(found.on_ranges())
        if not rule:
            break
        sums = []
        for n in range(1, len(rule) + 1):
            hit = _all([c.on_ranges() for c in rule[:n]])
            for part, where in (("p", F.col("prunes")), ("g", ~F.col("prunes"))):
                sums += [F.coalesce(F.sum(F.when(hit & where, F.col(k))), F.lit(0)).alias(f"{k}_{part}{n}") for k in ("bad", "good")]
        tested = rest.agg(*sums).first()

        def worth(n: int, part: str, tested=tested) -> float:
            bad, good = tested[f"bad_{part}{n}"], tested[f"good_{part}{n}"]
            return (bad + 1) / (bad + good + 2) if part == "p" else bad / max(bad + good, 1)

        length = max(range(1, len(rule) + 1), key=lambda n: (round(worth(n, "p"), 3), -n))
        bad, good = tested[f"bad_p{length}"], tested[f"good_p{length}"]
        if bad < 3 or bad / (bad + good) < precision or worth(length, "g") < precision:
            break
        rules.append(rule[:length])
        rest = rest.where(~_all([c.on_ranges() for c in rule[:length]]))
    return rules


def decision_list(rules: list[list[Condition]]) -> Column:
    """The first rule that rejects a row, as readable text; NULL where none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(_all([c.expression() for c in rule]), F.lit(" and ".join(map(str, rule)))).otherwise(out)
    return out


def _learn(counted: DataFrame, labels: DataFrame, key: str, label: str) -> list[list[Condition]]:
    known = labels.where(F.col(label).isNotNull()).groupBy(key).agg((F.avg(label) >= 0.5).cast("int").alias("_label"))
    labelled = counted.where(~base_failed()).join(known, key)
    return learn_rules(labelled, "_label", F.crc32(F.col(key).cast("string")))


def judge_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """Replace ``text`` by its counts, ``base_failed``, ``rejected_by`` (the learned rule) and ``kept``.

    Labels that are NULL or have no document are left out; a document labelled
    more than once counts by its mean label.  Every row is judged, repeated
    rows included.  Without labels only the fixed rule rejects.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    counted = with_counts(docs, text).checkpoint()
    rules = _learn(counted, labels, key, label)
    judged = counted.withColumn("base_failed", base_failed()).withColumn("rejected_by", decision_list(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with all their columns."""
    ensure_checkpoint_dir(docs.sparkSession)
    # Counts meet the labels, so that no text is shuffled.
    rules = _learn(with_counts(docs.select(key, text), text).checkpoint(), labels, key, label)
    counted = with_counts(docs.select(F.struct("*").alias("_row"), F.col(text).alias("_text")), "_text")
    return counted.where(~base_failed() & decision_list(rules).isNull()).select("_row.*")
