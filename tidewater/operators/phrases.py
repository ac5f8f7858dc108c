"""Many phrases found in many texts at once.

Every run of words in a text that is as long as some phrase is looked up among the phrases
as a whole.  The work grows with the texts and with the number of different phrase lengths;
how many phrases share a common word makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.columns import letter_runs
from tidewater.session import stored


def word_runs(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """``id, words``: at every place of ``tokens``, as many words as each length says, joined by single spaces."""
    def of(n: int) -> Column:
        starts = F.when(F.size("tokens") >= n, F.sequence(F.lit(1), F.size("tokens") - (n - 1))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.array_join(F.slice("tokens", at, n), " "))

    return texts.select("id", F.explode(F.concat(*map(of, lengths))).alias("words"))


def find_phrases(texts: DataFrame, phrases: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """``phrase, id, matches``: in how many places of each text a phrase's words stand next to
    each other in order.  ``phrases`` has a column ``phrase`` of words joined by single
    spaces; words are runs of letters and digits, and case does not matter."""
    wanted = phrases.select("phrase").distinct().withColumn("tokens", letter_runs("phrase")).where("size(tokens) > 0")
    wanted = stored(wanted.select("phrase", F.array_join("tokens", " ").alias("words"), F.size("tokens").alias("length")), "phrases")
    lengths = sorted(r.length for r in wanted.select("length").distinct().collect())
    if not lengths:
        return texts.select(F.lit("").alias("phrase"), F.col(id_col).alias("id"), F.lit(0).cast("long").alias("matches")).where("false")
    tokens = texts.select(F.col(id_col).alias("id"), letter_runs(text_col).alias("tokens"))
    return (word_runs(tokens, lengths).join(wanted.drop("length").hint("shuffle_hash"), "words")
            # grouped also by the words, as the join has left the rows
            .groupBy("words", "phrase", "id").agg(F.count(F.lit(1)).alias("matches")).drop("words"))


def leading_phrases(texts: DataFrame, text_col: str = "text", longest: int = 5) -> DataFrame:
    """Each text's first word, first two words, and so on up to ``longest``, once."""
    lengths = F.sequence(F.lit(1), F.least(F.size("_t"), F.lit(longest)))
    return (texts.select(letter_runs(text_col).alias("_t")).where("size(_t) > 0").select("_t", F.explode(lengths).alias("_n"))
            .select(F.array_join(F.slice("_t", 1, F.col("_n")), " ").alias("phrase")).distinct())
