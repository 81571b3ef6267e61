"""Text report formatting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    format_string,
    lit,
    sort_array,
    struct,
    when,
)

from playweave.operators.splits import split_preview, split_sizes

# Fixed format strings for the four reports.
USER_LINE_TEMPLATE = "User %s has a total play count of %s and a mean play count of %s."
SCORE_LINE_TEMPLATE = "The model score for rank %s is %s"
RECOMMENDATION_LINE_TEMPLATE = "Artist %s: %s"
PREVIEW_ROW_TEMPLATE = "(%s, %s, %s)"


def user_report(user_totals: DataFrame) -> DataFrame:
    """Add a `line` with each user's total and mean play count."""
    line = format_string(USER_LINE_TEMPLATE, "user_id", "total_plays", "mean_plays")
    return user_totals.withColumn("line", line)


def score_report(scores: DataFrame, rank_col: str) -> DataFrame:
    """Add a `line` with each model's score to six decimals, or null if the score is missing."""
    score = col("score").cast("decimal(7, 6)").cast("string")
    line = format_string(SCORE_LINE_TEMPLATE, rank_col, score)
    return scores.withColumn("line", when(score.isNotNull(), line))


def recommendation_report(recs: DataFrame) -> DataFrame:
    """Add a `line` with each recommendation's position and name, or null if the name is missing."""
    line = format_string(RECOMMENDATION_LINE_TEMPLATE, "position", "artist_name")
    return recs.withColumn("line", when(col("artist_name").isNotNull(), line))


def split_report(split_plays: DataFrame, n: int = 3) -> DataFrame:
    """Return each split's `n_rows` and a `preview` of its first `n` rows: '[(1, 10, 4), ...]'."""
    text = format_string(
        PREVIEW_ROW_TEMPLATE, "user_id", "artist_id", "play_count"
    ).alias("text")
    sorted_texts = sort_array(collect_list(struct("position", text)))["text"]
    previews = (
        split_preview(split_plays, n).groupBy("split").agg(sorted_texts.alias("texts"))
    )
    preview = concat(lit("["), concat_ws(", ", "texts"), lit("]"))
    report = split_sizes(split_plays).join(previews, "split", "left")
    return report.select("split", "n_rows", preview.alias("preview"))
