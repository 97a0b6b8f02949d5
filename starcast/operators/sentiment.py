"""Telling good reviews from bad ones by their words, learned from the reviews with stars.

A naive Bayes model: every word weighs by how much more often it occurs in good
than in bad examples. Word counts stay a distributed table. Where it is too
large to send to every task, only the words that make up much of all text are,
so that no common word gathers its uses in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.operators.joins import MAX_BROADCAST_ROWS
from starcast.session import materialize, materialize_counted

WORD = r"[\p{L}\p{Nd}]+"
COMMON_SHARE = 10_000
"""A word is common if it makes up more than one in so many of all words, so there are fewer common words than this."""
NEUTRAL = 1e-9


def word_weights(words: DataFrame) -> tuple[DataFrame, int, int]:
    """(word, uses, weight) of every word of an example, their number, and all uses of words.

    ``words`` has a row per use: word, good and bad (whether the review is such
    an example). With good and bad counts g and b, totals G and B and V distinct
    words, a word weighs ``ln((g+1)/(G+V)) - ln((b+1)/(B+V))``.
    """
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("uses"), F.count_if("good").alias("g"), F.count_if("bad").alias("b"))
    vocabulary = materialize(counted)
    known = F.col("g") + F.col("b") > 0
    total = vocabulary.agg(F.sum("uses").alias("uses"), F.count_if(known).alias("v"), F.sum("g").alias("g"), F.sum("b").alias("b")).first()
    v = total["v"]
    weight = F.log((F.col("g") + 1) / F.lit((total["g"] or 0) + v)) - F.log((F.col("b") + 1) / F.lit((total["b"] or 0) + v))
    return vocabulary.filter(known).select("word", "uses", weight.alias("weight")), v, total["uses"] or 0


def _weighed(uses: DataFrame, weights: DataFrame, n_words: int, n_uses: int, max_broadcast_rows: int) -> DataFrame:
    """``uses`` with the weight of each word that has one."""
    if n_words <= max_broadcast_rows:
        return uses.join(F.broadcast(weights.drop("uses")), "word")
    common = F.col("uses") * COMMON_SHARE > n_uses
    often = F.broadcast(weights.filter(common).drop("uses"))
    seldom = uses.join(often.select("word"), "word", "left_anti")
    return uses.join(often, "word").unionByName(seldom.join(weights.filter(~common).drop("uses"), "word"))


def review_sentiment(reviews: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Score and sentiment of every written review: review_id, app, stars, score, sentiment.

    Reviews with 4 or 5 stars are good examples, those with 1 or 2 bad ones.
    The score adds the weights of all words that occur in an example to the log
    odds of the examples; it is null while examples of either kind are missing.
    Words are runs of letters and digits in lower case. A review delivered
    again counts once, and one without text is left out.
    """
    once = reviews.filter(F.col("review").isNotNull()).dropDuplicates(["review_id"])
    good, bad = (F.coalesce(F.col("stars").isin(stars), F.lit(False)) for stars in ([4, 5], [1, 2]))
    words = F.regexp_extract_all(F.lower("review"), F.lit(WORD), F.lit(0))
    once, _ = materialize_counted(once.select("review_id", "app", "stars", good.alias("good"), bad.alias("bad"), words.alias("words")))
    weights, n_words, n_uses = word_weights(once.select("good", "bad", F.explode("words").alias("word")))
    examples = once.agg(F.count_if("good").alias("good"), F.count_if("bad").alias("bad")).first()

    uses = once.select("review_id", F.explode("words").alias("word")).groupBy("review_id", "word").agg(F.count(F.lit(1)).alias("n"))
    summed = _weighed(uses, weights, n_words, n_uses, max_broadcast_rows).groupBy("review_id").agg(F.sum(F.col("n") * F.col("weight")).alias("sum"))
    both = examples["good"] and examples["bad"]
    odds = F.log(F.lit(examples["good"]) / F.lit(examples["bad"])) if both else F.lit(None).cast("double")
    scored = once.join(summed, "review_id", "left").withColumn("score", odds + F.coalesce("sum", F.lit(0.0)))
    sentiment = F.when(F.abs("score") <= NEUTRAL, "neutral").when(F.col("score") > 0, "positive").when(F.col("score") < 0, "negative")
    return scored.select("review_id", "app", "stars", "score", sentiment.alias("sentiment"))
