"""Built-in-expression operators over the replay log.

``log``: (seq, log_file, line_no, ts, features, action, clicked, candidates).
``decisions``: a log (or a projection of it keeping seq, action and clicked)
plus ``chosen``, the policy's pick, and ``matched`` (chosen equals action).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import md5_prefix_int
from quarry.functions.ordering import running_totals
from quarry.session import checkpointed


def training_split(log: DataFrame, day_marker: str) -> tuple[DataFrame, DataFrame]:
    """(training, test) events: training rows come from log files whose name contains ``day_marker``."""
    is_train = F.col("log_file").contains(day_marker)
    return log.where(is_train), log.where(~is_train)


def arm_stats(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(article_id, n, clicks, mean): logged shows and clicks per article.

    Every catalogue article gets a row (n = 0, mean = 0 when never shown),
    and so does every shown article missing from the catalogue.
    """
    shown = log.groupBy(F.col("action").alias("article_id")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("clicked")).alias("clicks"))
    ids = catalogue.select("article_id")
    return (ids.join(shown, "article_id", "full")
            .select("article_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))
            .withColumn("mean", F.when(F.col("n") > 0, F.col("clicks") / F.col("n")).otherwise(F.lit(0.0))))


def ucb1_scores(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(article_id, n, clicks, mean, score) for every catalogue article.

    score = mean + sqrt(2 ln t / n) with t the shows of all catalogue
    articles; unseen articles score +infinity so that they rank first.
    """
    stats = arm_stats(log, catalogue).join(catalogue.select("article_id"), "article_id", "left_semi")
    # The table has one row per catalogue article, so this total is over a bounded table.
    t = F.sum("n").over(Window.partitionBy())
    return stats.withColumn("score", F.when(F.col("n") > 0, F.col("mean") + F.sqrt(2.0 * F.log(t) / F.col("n")))
                            .otherwise(F.lit(float("inf"))))


def candidate_positions(log: DataFrame) -> DataFrame:
    """(seq, pos, article_id): one row per candidate, pos 1-based."""
    return (log.select("seq", F.posexplode("candidates").alias("_p", "article_id"))
            .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "article_id"))


# Rows of a per-article table that may be sent to every task.
MAX_BROADCAST_ROWS = 1 << 20


def _per_article(table: DataFrame) -> DataFrame:
    """A per-article table to join candidates with: sent to every task up to ``MAX_BROADCAST_ROWS`` rows, shuffled beyond.

    One article may be a candidate of every event, so a shuffle of the candidates by article is worth avoiding.
    """
    table = checkpointed(table)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def candidate_scores(log: DataFrame, scores: DataFrame) -> DataFrame:
    """(seq, pos, article_id, score) for candidates that have a score."""
    return candidate_positions(log).join(_per_article(scores.select("article_id", "score")), "article_id", "inner") \
        .select("seq", "pos", "article_id", "score")


def unknown_candidates(log: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(seq, pos, article_id) for candidates missing from the catalogue."""
    return candidate_positions(log).join(_per_article(catalogue.select("article_id")), "article_id", "left_anti") \
        .select("seq", "pos", "article_id")


def exposure(log: DataFrame) -> DataFrame:
    """(article_id, offered, shown, expected, ratio, z): how often each candidate was shown against a uniform choice.

    Replay gives unbiased click rates only if the log chose uniformly among the candidates.  Events whose
    action is not a candidate are left out.  An article in k of an event's m positions is expected there k / m
    times; ``z`` is the distance from the expected number in standard deviations, null where none is possible.
    """
    usable = log.where(F.array_contains("candidates", F.col("action")))
    once = F.array_distinct("candidates")
    # Positions are counted only where a list holds an article twice, which keeps long lists cheap.
    each = F.when(F.size(once) == F.size("candidates"), F.transform(once, lambda a: F.struct(a.alias("id"), F.lit(1).alias("k")))) \
        .otherwise(F.transform(once, lambda a: F.struct(a.alias("id"), F.size(F.filter("candidates", lambda c: c == a)).alias("k"))))
    offers = usable.select("action", F.size("candidates").alias("_m"), F.explode(each).alias("_c")).select(
        F.col("_c.id").alias("article_id"), (F.col("_c.id") == F.col("action")).alias("_shown"), (F.col("_c.k") / F.col("_m")).alias("_p"))
    sums = offers.where(F.col("article_id").isNotNull()).groupBy("article_id").agg(
        F.count(F.lit(1)).alias("offered"), F.count_if("_shown").alias("shown"), F.sum("_p").alias("expected"),
        F.sum(F.col("_p") * (1 - F.col("_p"))).alias("_var"))
    return sums.select("article_id", "offered", "shown", "expected", (F.col("shown") / F.col("expected")).alias("ratio"),
                       F.when(F.col("_var") > 0, F.round((F.col("shown") - F.col("expected")) / F.sqrt("_var"), 6)).alias("z"))


def exposure_weights(log: DataFrame, ratios: DataFrame) -> DataFrame:
    """(seq, clicked, weight): one over the chance that each event's action was shown, for events whose candidates hold it.

    An article is shown in proportion to its ``ratio`` in ``ratios`` (article_id, ratio) and to the positions it holds.
    """
    ratio = F.coalesce("ratio", F.lit(0.0))
    offers = log.where(F.array_contains("candidates", F.col("action"))).select("seq", "clicked", "action", F.explode("candidates").alias("article_id"))
    return (offers.join(ratios.select("article_id", "ratio"), "article_id", "left").groupBy("seq", "clicked")
            .agg((F.sum(ratio) / F.sum(F.when(F.col("article_id") == F.col("action"), ratio))).alias("weight")))


def weighted_ctr(matches: DataFrame, key: str, lines: int) -> DataFrame:
    """Click rates of weighted matches (key, clicked, weight) out of ``lines`` events, with the plain rates beside them.

    ``weighted_ctr`` is the weighted mean of the clicks and ``std_error`` its standard error.  ``weight_check`` is near 1
    when the weights are right, since weights then sum to the number of events.
    """
    w, r = F.col("weight"), F.col("clicked").cast("int")
    v = F.col("_wr") / F.col("_w")
    # r is 0 or 1, so the squared distances from v come from sums that need no second pass.
    spread = F.greatest((1 - 2 * v) * F.col("_wwr") + v * v * F.col("_ww"), F.lit(0.0))
    sums = matches.groupBy(key).agg(F.count(F.lit(1)).alias("evaluations"), F.sum(r).alias("clicks"), F.sum(w).alias("_w"),
                                    F.sum(w * r).alias("_wr"), F.sum(w * w).alias("_ww"), F.sum(w * w * r).alias("_wwr"))
    return sums.select(key, F.lit(lines).cast("bigint").alias("lines"), "evaluations", "clicks", ctr(F.col("clicks"), F.col("evaluations")).alias("ctr"),
                       v.alias("weighted_ctr"), (F.sqrt(spread) / F.col("_w")).alias("std_error"), (F.col("_w") / lines).alias("weight_check"))


def log_skip(log: DataFrame, n: int) -> DataFrame:
    """Drop the first n events entirely and renumber the rest from 1."""
    return log.where(F.col("seq") > n).withColumn("seq", F.col("seq") - F.lit(n))


def random_choose(log: DataFrame, seed: int) -> DataFrame:
    """Add a uniformly random pick per event: position 1 + h("seed:seq") mod m.

    All m candidates count, known or not; an empty list gives no pick.
    """
    m = F.size("candidates")
    h = md5_prefix_int(F.concat_ws(":", F.lit(str(seed)), F.col("seq").cast("string")))
    pick = F.when(m > 0, F.element_at("candidates", (F.lit(1) + h % m).cast("int")))
    return with_matched(log.withColumn("chosen", pick))


def with_matched(decisions: DataFrame) -> DataFrame:
    return decisions.withColumn("matched", F.coalesce(F.col("chosen") == F.col("action"), F.lit(False)))


def illegal_choices(decisions: DataFrame) -> DataFrame:
    """(seq, chosen, candidates) where the pick is missing or not a candidate."""
    ok = F.coalesce(F.array_contains("candidates", F.col("chosen")), F.lit(False))
    return decisions.where(F.col("chosen").isNull() | ~ok).select("seq", "chosen", "candidates")


def replay_matches(decisions: DataFrame) -> DataFrame:
    """Events whose logged action equals the pick."""
    return decisions.where(F.col("chosen") == F.col("action"))


def ctr(clicks: Column, evaluations: Column) -> Column:
    return F.when(evaluations > 0, clicks / evaluations)


def replay_ctr(decisions: DataFrame, burn_in: int = 0) -> DataFrame:
    """(lines, evaluations, clicks, ctr) over events after the burn-in."""
    return (decisions.where(F.col("seq") > burn_in)
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("matched").alias("evaluations"),
                 F.count_if(F.col("matched") & F.col("clicked")).alias("clicks"))
            .withColumn("ctr", ctr(F.col("clicks"), F.col("evaluations"))))


def _block_counts(decisions: DataFrame, every: int) -> DataFrame:
    """Events, matches and clicked matches per block of ``every`` events.

    The summary has one row per block; it is checkpointed by its callers so
    that the running totals over it do not read the log a second time.
    """
    return (decisions.groupBy(F.floor((F.col("seq") - 1) / every).cast("bigint").alias("block"))
            .agg(F.count(F.lit(1)).alias("_n"), F.count_if("matched").alias("_e"),
                 F.count_if(F.col("matched") & F.col("clicked")).alias("_c")))


def ctr_curve(decisions: DataFrame, every: int = 100) -> DataFrame:
    """(lines, evaluations, clicks, ctr) cumulative at every multiple of ``every`` events.

    Events are summed per block of ``every``; a two-level running sum over
    the checkpointed block summary gives the curve, and a trailing partial
    block gives no row.
    """
    blocks = checkpointed(_block_counts(decisions, every))
    run = running_totals(blocks, [], "block", {"evaluations": F.col("_e"), "clicks": F.col("_c")})
    return (run.where(F.col("_n") == every)
            .select(((F.col("block") + 1) * every).cast("bigint").alias("lines"), "evaluations", "clicks",
                    ctr(F.col("clicks"), F.col("evaluations")).alias("ctr")))


def cumulative_counters(decisions: DataFrame, every: int) -> DataFrame:
    """(lines, evaluations, clicks, ctr) cumulative after every ``every`` events and after the last one.

    Unlike ``ctr_curve``, a trailing partial block gives a row, so the last
    row holds the counters of the whole log.
    """
    blocks = checkpointed(_block_counts(decisions, every))
    run = running_totals(blocks, [], "block", {"lines": F.col("_n"), "evaluations": F.col("_e"),
                                               "clicks": F.col("_c")})
    return run.select("lines", "evaluations", "clicks", ctr(F.col("clicks"), F.col("evaluations")).alias("ctr"))


def last_eligible(log_known: DataFrame) -> DataFrame:
    """The picks of the shipped UCB1 program, from a log whose ``known`` column lists known candidates.

    Its bound for an arm is never raised above the initial -1 comparison, so
    it takes the last known candidate, and after its first match (event e0,
    article a0) that arm's bound is NaN and never picked again.
    """
    last = F.try_element_at("known", F.lit(-1))
    with_last = log_known.withColumn("_last", last)
    first = with_last.where(F.col("_last") == F.col("action")).agg(
        F.min("seq").alias("e0"), F.min_by("action", "seq").alias("a0")).first()
    e0, a0 = first["e0"], first["a0"]
    if e0 is None:
        chosen = F.col("_last")
    else:
        after = F.try_element_at(F.filter("known", lambda c: c != F.lit(a0)), F.lit(-1))
        chosen = F.when(F.col("seq") <= F.lit(e0), F.col("_last")).otherwise(after)
    return with_matched(with_last.withColumn("chosen", chosen).drop("_last"))


def arm_history(matches: DataFrame) -> DataFrame:
    """(seq, article_id, n, mean, ucb): the state stored after each update.

    i is a match's zero-based index among all matches, n the matches of its
    article so far, mean their click share, ucb = mean + sqrt(2 ln(i) / n),
    null at i = 0.  Both running counts are block-wise, so a hot article
    does not collapse into one task.
    """
    base = matches.select("seq", F.col("action").alias("article_id"), "clicked")
    with_i = running_totals(base, [], "seq", {"_i": F.lit(1)})
    with_n = running_totals(with_i, ["article_id"], "seq", {"n": F.lit(1), "_c": F.col("clicked").cast("int")})
    mean = F.col("_c") / F.col("n")
    i = F.col("_i") - 1
    return with_n.select("seq", "article_id", "n", mean.alias("mean"),
                         F.when(i > 0, mean + F.sqrt(2.0 * F.log(i) / F.col("n"))).alias("ucb"))
