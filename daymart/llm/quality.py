"""Quality rules whose cutoffs come with a guarantee.

Each text is measured, and a rule rejects it when a measure reaches the rule's
cutoff for the text's stratum (its language, say). Cutoffs are not set by hand:
labelled documents decide. For every stratum and rule, candidate cutoffs are
tried from the strictest to the loosest. A cutoff is certified while the exact
binomial tail says that its true share of wrongly rejected good documents
exceeds the allowed one with at most the allowed probability. Trying them in a
fixed order and stopping at the first failure needs no correction for the
number of cutoffs; the allowed probability is divided by the number of strata
and rules, and the allowed share by the number of rules, so the guarantee holds
for all strata at once and for all rules together. Of the certified cutoffs, the one
that rejects the most bad documents net of good ones is used.

Everything is built-in column expressions. Texts are never shuffled: only
measures of labelled documents are, and the cutoffs (one row per stratum)
are joined to the documents as they are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACES, let, stored, words

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: Words in a window, when looking for repeated passages within a text.
WINDOW = 5

#: Cutoffs are tried in steps of 1/STEPS of a measure, up to 1.
STEPS = 200

#: Terms of a binomial tail that are summed one by one; what is left beyond
#: them is bounded from above by a geometric series.
TAIL_TERMS = 2000

#: The share measures that rules compare with their cutoffs.
RULES = ("symbol_share", "shout_share", "mark_share", "dup_line_share")

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def without(text: Column, characters: str) -> Column:
    """``text`` without any of the given characters."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def repeated_words(ws: Column) -> Column:
    """How many words lie in a window of :data:`WINDOW` words that occurs at
    least twice in the text."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        # Equal windows are neighbours once sorted.
        starts = let(ordered, lambda o: F.filter(o, lambda x, i: (
            (i > 0) & (F.get(o, i - 1)["h"] == x["h"])) | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))))
        in_order = F.array_sort(F.transform(starts, lambda x: x["i"]))
        return F.aggregate(
            in_order,
            F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
            lambda acc, p: F.struct((acc["n"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("n"), p.alias("last")),
            lambda acc: acc["n"],
        )

    def counted(w: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(w, i, WINDOW)))
        return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return F.when(F.size(ws) <= WINDOW, 0).otherwise(let(ws, counted)).cast("long")


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of :data:`MEASURES` and :data:`RULES` (a
    column of such a name is replaced). A NULL text measures like an empty one.

    ``word_chars`` counts code points in words; ``n_dup_lines`` counts lines
    with a word that equal an earlier line; ``n_repeat_words`` counts words in
    windows of five words that the text repeats."""
    body = F.coalesce(F.col(text), F.lit(""))
    spaces = F.octet_length(body) - F.octet_length(without(body, SPACES))
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    out = docs.withColumns({
        "__words": words(F.col(text)),
        "__lines": lines,
        "word_chars": (F.length(body) - spaces).cast("long"),
        "n_symbols": (F.octet_length(body) - F.octet_length(without(body, SYMBOLS))).cast("long"),
        "__marks": F.octet_length(body) - F.octet_length(without(body, "!?")),
        "__capitals": F.length(F.regexp_replace(body, r"[^\p{Lu}]+", "")),
    }).withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")),
        "__n_lines": F.size("__lines"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    })
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    out = out.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "shout_share": share("__capitals", "word_chars"),
        "mark_share": share("__marks", "word_chars"),
        "dup_line_share": share("n_dup_lines", "__n_lines"),
    })
    return out.drop("__words", "__lines", "__marks", "__capitals", "__n_lines")


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x >= 1 by Stirling's series at x + 8 (error below 1e-12)."""
    z = x + 8
    shift = sum((F.log(x + i) for i in range(8)), F.lit(0.0))
    return (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), for k below n * p; 1.0 from there on
    (such a k never certifies anything)."""
    k, n = k.cast("double"), n.cast("double")
    log_term = log_gamma(n + 1) - log_gamma(k + 1) - log_gamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p)
    odds = (1 - p) / p
    steps = F.when(k >= 1, F.sequence(F.lit(1), F.least(k, F.lit(float(TAIL_TERMS))).cast("int"))).otherwise(F.array().cast("array<int>"))
    summed = F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("total"), F.lit(1.0).alias("term")),
        lambda acc, i: let(acc["term"] * (k - i + 1) * odds / (n - k + i), lambda t: F.struct((acc["total"] + t).alias("total"), t.alias("term"))),
    )
    ratio = k * odds / (n - k + 1)
    left = F.when(k > TAIL_TERMS, let(summed, lambda s: s["total"] + s["term"] * ratio / (1 - ratio))).otherwise(summed["total"])
    return F.when(k >= n * p, 1.0).otherwise(F.least(F.lit(1.0), F.exp(log_term) * left))


def certified_cutoffs(holdout: DataFrame, max_false: float, risk: float) -> DataFrame:
    """One row per stratum with ``cutoffs``, a map from rule to cutoff.

    ``holdout`` has ``stratum``, ``good`` (boolean) and the rule measures. At
    most ``max_false`` of a stratum's good documents are rejected by all rules
    together, in all strata at once, except with probability ``risk``. A rule
    that no cutoff of can be certified in a stratum, which includes every
    stratum with few good documents, is left out and rejects nothing there."""
    bins = (
        holdout.select("stratum", "good", F.explode(F.create_map(*(x for r in RULES for x in (F.lit(r), F.col(r))))).alias("rule", "value"))
        .withColumn("bin", F.floor(F.least("value", F.lit(1.0)) * STEPS).cast("int"))
        .groupBy("stratum", "rule", "bin")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    bins = stored(bins, "quality-bins")
    strata = max(1, bins.where("good > 0").select("stratum").distinct().count())
    of = Window.partitionBy("stratum", "rule")
    down = of.orderBy(F.desc("bin"))
    tested = (
        bins.withColumns({"k": F.sum("good").over(down), "caught": F.sum("bad").over(down), "n": F.sum("good").over(of)})
        .where("bin > 0 AND n > 0 AND caught > 0")
        .where(binomial_tail(F.col("k"), F.col("n"), max_false / len(RULES)) <= risk / (strata * len(RULES)))
    )
    best = tested.where("caught > k").groupBy("stratum", "rule").agg(F.max_by(F.col("bin") / STEPS, F.struct(F.col("caught") - F.col("k"), "bin")).alias("cutoff"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))


def judged(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", stratum: str = "lang",
    quality: str = "quality", max_false: float = 0.02, risk: float = 0.05, min_words: int = 10, max_repeated: int = 20,
) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than ``min_words`` words or with
    more than ``max_repeated`` percent of them in repeated windows. Others are
    kept unless a certified cutoff of their stratum rejects them. ``labels``
    holds ``key`` and ``quality`` (1 good, 0 bad); rows with a NULL in either
    are ignored, and a document labelled more than once counts once per label.
    NULL strata form a stratum of their own. Without usable labels only the
    base rules apply."""
    marks = labels.where(F.col(key).isNotNull() & F.col(quality).isNotNull()).select(F.col(key).alias("key"), (F.col(quality) == 1).alias("good"))
    holdout = (
        measured(docs.select(F.col(key).alias("key"), F.col(stratum).cast("string").alias("stratum"), F.col(text).alias("text")))
        .select("key", "stratum", *RULES).join(marks, "key")
    )
    cutoffs = stored(certified_cutoffs(holdout, max_false, risk).select(F.col("stratum").alias("__stratum"), F.col("cutoffs").alias("__cutoffs")), "quality-cutoffs")
    out = measured(docs, text).join(cutoffs, F.col(stratum).cast("string").eqNullSafe(F.col("__stratum")), "left")
    # Bins are compared, not the shares, so that a document is judged exactly as the holdout was.
    reached = lambda rule: F.floor(F.least(F.col(rule), F.lit(1.0)) * STEPS) >= F.round(F.try_element_at("__cutoffs", F.lit(rule)) * STEPS)
    rejected = F.lit(False)
    for rule in RULES:
        rejected = rejected | F.coalesce(reached(rule), F.lit(False))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return out.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~rejected).drop("__stratum", "__cutoffs")
