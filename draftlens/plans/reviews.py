"""What the published reviews say: words that go with high grades and with later class value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions.grades import rename_franchise
from draftlens.functions.text import repair_apostrophe
from draftlens.operators.aggregates import correlation
from draftlens.plans.grades import league_teams

# Letters and combining marks, with single apostrophes between them.
WORD_PATTERN = r"[\p{L}\p{M}]+(?:'[\p{L}\p{M}]+)*"
# Squared correlations closer to 1 than this leave nothing to explain.
_EXPLAINED = 1e-12


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case."""
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))
    return F.array_distinct(F.transform(words, lambda w: F.lower(w)))


def valued_reviews(raw: DataFrame, classes: DataFrame) -> DataFrame:
    """Reviews with a numeric grade, each with the words of its text, its ``number``, and the ``value``
    that its class had per season and pick. Exact repeats count once."""
    reviews = raw.distinct().where(F.col("number").isNotNull() & ~F.isnan("number")).select(
        F.col("year").alias("yr"), rename_franchise(F.col("team")).alias("drafted_by"), "number",
        distinct_words(repair_apostrophe(F.col("text"))).alias("words"),
    )
    value = F.try_divide(F.try_divide("av", "n_year"), F.col("n_picks"))
    return reviews.join(classes.select("drafted_by", "yr", value.alias("value")), ["drafted_by", "yr"]).select(
        "words", "number", "value"
    )


def word_signals(reviews: DataFrame, teams: DataFrame) -> DataFrame:
    """Per word: the reviews that contain it, and how its presence correlates with the grade
    (``grade_r``), with the class's value (``value_r``), and with value given the grade (``extra_r``).

    Words in names of the league's teams only tell whose class it is and are left out. Grades and
    values are standardized first, so one sum per word gives each correlation. A correlation is null
    where it is undefined, as for a word in every review. ``reviews`` is read twice.
    """
    total = reviews.agg(
        F.count(F.lit(1)).alias("n"), correlation("number", "value").alias("r"),
        *[f(c).alias(f"{name}_{c}") for c in ("number", "value") for name, f in (("mean", F.avg), ("spread", F.stddev_pop))],
    ).first()

    def standardized(c: str) -> Column:
        return F.try_divide(F.col(c) - F.lit(total[f"mean_{c}"]), F.lit(total[f"spread_{c}"]))

    names = league_teams(teams).select(F.explode(distinct_words(F.col("name"))).alias("word")).distinct()
    words = (
        reviews.select(F.explode("words").alias("word"), standardized("number").alias("g"), standardized("value").alias("v"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("g").alias("g"), F.sum("v").alias("v"))
        .join(F.broadcast(names), "word", "left_anti")
    )
    count, n = F.col("n_reviews").cast("double"), F.lit(float(total["n"]))
    scale = F.when(count < n, F.sqrt(count * (n - count)))
    signals = words.select("word", "n_reviews", (F.col("g") / scale).alias("grade_r"), (F.col("v") / scale).alias("value_r"))
    between = F.lit(total["r"]).cast("double")
    left = [F.lit(1.0) - r * r for r in (F.col("grade_r"), between)]
    extra = (F.col("value_r") - F.col("grade_r") * between) / F.sqrt(left[0] * left[1])
    return signals.withColumn("extra_r", F.when((left[0] > _EXPLAINED) & (left[1] > _EXPLAINED), extra))
