"""Quality rules as weak supervision: each rule votes good, bad, or abstains, and none decides alone.

Expectation-maximisation estimates how each rule votes on good and on bad texts from the
vote patterns of the whole table, without labels. A text is kept when its posterior
probability of being good reaches one half. Everything runs as column expressions and
aggregates inside the JVM; the repeated-window measure works inside the row, so no word
is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm import common
from tagwatch.llm.common import SPACES

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Up to this many repeated windows are looked up one by one; more are found by sorting.
FEW_WINDOWS = 32

# The estimate ends when the share of good texts moves by less than this.
SETTLED = 1e-4

GOOD, ABSTAIN, BAD = 1, 0, -1


@dataclass(frozen=True)
class Rule:
    """Votes bad where ``bad`` holds, else good where ``good`` holds, else abstains (also on null)."""

    name: str
    bad: Column
    good: Column

    def vote(self) -> Column:
        return F.when(self.bad, BAD).when(self.good, GOOD).otherwise(ABSTAIN).alias(self.name)


def default_rules() -> list[Rule]:
    """Rules over the columns of ``measure``, as shares of the words, lines or characters of a text.

    Most are alarms: they vote bad on an extreme and otherwise abstain, because a text
    free of one fault may have another. One vouches for text that looks like prose.
    """
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    lines, never = F.greatest(F.col("n_lines"), F.lit(1)), F.lit(False)
    word_length, capitals, symbols = F.col("word_chars") / words, F.col("n_capitals") / chars, F.col("n_symbols")
    return [
        Rule("symbols", symbols / words > 0.1, never),
        Rule("exclamations", F.col("n_marks") / words > 0.2, never),
        Rule("capitals", capitals > 0.4, never),
        Rule("odd_words", ~word_length.between(2.5, 14), never),
        Rule("repeated_lines", F.col("n_dup_lines") / lines > 0.5, never),
        Rule("few_words", F.col("n_distinct_words") / words < 0.1, never),
        Rule("prose", never, word_length.between(3, 11) & (capitals < 0.15) & (symbols / chars < 0.02)),
    ]


def _covered(starts: Column) -> Column:
    """Words covered by 3-word windows at the ascending positions ``starts``."""
    reach = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
    return F.aggregate(reach, F.lit(0), lambda a, x: a + x)


def _same_as(pairs: Column, k: Column, x: Column) -> Column:
    return F.coalesce(F.get(pairs, k)["h"] == x["h"], F.lit(False))


def measure(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of every whole text, one row per input row; a null text counts as empty.

    Windows of three words are compared by 64-bit hash inside their row. The steps are
    separate projections so that each array is built once.
    """
    t = F.col("_t")
    return (
        docs.select(F.col(id_col), F.coalesce(F.col(text), F.lit("")).alias("_t"))
        .select(
            id_col, F.array_remove(F.split(t, SPACES + "+"), "").alias("_words"),
            F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
            (F.length(t) - F.regexp_count(t, F.lit(SPACES))).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count(t, F.lit("!")).cast("long").alias("n_marks"),
            F.regexp_count(t, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
        .select(
            "*", F.size("_words").cast("long").alias("n_words"),
            F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
                        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))).alias("_win"))
        .drop("_words", "_lines")
        .withColumn("_sorted", F.when(F.size(F.array_distinct("_win")) < F.size("_win"), F.sort_array("_win"))
                    .otherwise(F.array().cast("array<bigint>")))
        .withColumn("_twice", F.array_distinct(
            F.filter("_sorted", lambda h, i: (i > 0) & (h == F.get("_sorted", i - 1)))))
        .drop("_sorted")
        .withColumn("_pairs", F.when(F.size("_twice") > FEW_WINDOWS, F.sort_array(
            F.transform("_win", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn("_starts", F.when(F.size("_twice") == 0, F.array().cast("array<int>"))
                    .when(F.col("_pairs").isNull(), F.filter(
                        F.transform("_win", lambda h, i: F.when(F.array_contains("_twice", h), i).otherwise(-1)),
                        lambda i: i >= 0))
                    .otherwise(F.sort_array(F.transform(
                        F.filter("_pairs", lambda x, k: _same_as(F.col("_pairs"), k - 1, x)
                                 | _same_as(F.col("_pairs"), k + 1, x)), lambda x: x["i"]))))
        .withColumn("n_repeat_words", _covered(F.col("_starts")).cast("long"))
        .select(id_col, "n_words", "n_distinct_words", "n_repeat_words", "n_lines", "n_dup_lines",
                "word_chars", "n_symbols", "n_marks", "n_capitals"))


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


@dataclass(frozen=True)
class VoteModel:
    """Share of good texts, and per rule the chance of each vote on good and on bad texts."""

    good_share: float
    on_good: dict[str, dict[int, float]]
    on_bad: dict[str, dict[int, float]]

    def posterior(self) -> Column:
        """Probability that the row's text is good, given its votes."""
        def joint(share: float, votes: dict[str, dict[int, float]]) -> str:
            return " + ".join([f"ln({share!r}D)"] + [
                f"ln(CASE `{name}` WHEN {GOOD} THEN {c[GOOD]!r}D WHEN {BAD} THEN {c[BAD]!r}D ELSE {c[ABSTAIN]!r}D END)"
                for name, c in votes.items()])

        good, bad = joint(self.good_share, self.on_good), joint(1 - self.good_share, self.on_bad)
        return F.expr(f"1 / (1 + exp(({bad}) - ({good})))")


def fit_votes(votes: DataFrame, names: list[str], rounds: int = 20) -> VoteModel:
    """Estimate the rules' accuracies by expectation-maximisation over the distinct vote patterns.

    There are at most 3 ** rules patterns whatever the number of texts. Each round is one
    aggregate over them, of which three sums per rule come back; one added vote of each kind keeps every chance above zero.
    At the start a bad text sets off one alarm in five, a good text hardly any.
    """
    patterns = common.store(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    model = VoteModel(0.9, {r: {GOOD: 0.6, ABSTAIN: 0.395, BAD: 0.005} for r in names},
                      {r: {GOOD: 0.1, ABSTAIN: 0.7, BAD: 0.2} for r in names})
    votes_of = F.expr("explode(array({}))".format(", ".join(f"struct('{r}' AS rule, `{r}` AS vote)" for r in names)))
    for _ in range(rounds):
        sums = (patterns.select("n", model.posterior().alias("p"), votes_of.alias("v")).groupBy("v.rule", "v.vote")
                .agg(F.expr("sum(n * p) AS good"), F.expr("sum(n * (1 - p)) AS bad"))
                .collect())
        seen = {(r["rule"], r["vote"]): r for r in sums}
        total = {side: sum(r[side] for r in sums if r["rule"] == names[0]) for side in ("good", "bad")}

        def chances(side: str) -> dict[str, dict[int, float]]:
            return {r: {v: ((seen[r, v][side] if (r, v) in seen else 0.0) + 1) / (total[side] + 3)
                        for v in (GOOD, ABSTAIN, BAD)} for r in names}

        last, share = model.good_share, (total["good"] + 1) / (total["good"] + total["bad"] + 2)
        model = VoteModel(share, chances("good"), chances("bad"))
        if abs(share - last) < SETTLED:
            break
    return model


def judge(docs: DataFrame, id_col: str = "doc_id", text: str = "text", rules: list[Rule] | None = None) -> DataFrame:
    """Measure, vote and judge every row: counts, ``base_failed``, ``quality`` (posterior) and ``kept``.

    Texts that are too short or mostly repetition fail outright and take no part in the
    estimate. Null and empty texts fail so; repeated rows are judged row by row.
    """
    rules = rules or default_rules()
    names = [r.name for r in rules]
    counts = measure(docs, id_col, text).withColumn("base_failed", base_failed())
    judged = common.store(counts.select("*", *[r.vote() for r in rules]), "quality-votes")
    model = fit_votes(judged.where(~F.col("base_failed")), names)
    quality = model.posterior()
    return (judged.withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality verdict of every document, with its counts and the rules' votes."""
    out = judge(common.read(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, *[c for c in out.columns if c not in first])
