"""Genre classification of files based on word counts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize, scratch_tables
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.text.words import word_counts


def classify_genres(corpus: DataFrame, hold_out_every: int = 5) -> DataFrame:
    """Return each file's `genre` label, if any, and a `predicted_genre` based on its word counts.

    Files whose id is divisible by `hold_out_every` are `held_out` from training for evaluation.
    The model is complement naive Bayes on log-scaled counts (Rennie et al., 2003), which is robust
    to one genre or file having far more text than the others. It is stored as a table with one row
    per training word, and files are scored by joining against it. Files with no in-vocabulary
    words fall back to the genre with the most training files.
    """
    files = corpus.groupBy("file_id").agg(F.min("genre").alias("genre"))
    with scratch_tables(corpus.sparkSession) as persist:
        files = persist(
            files.withColumn("held_out", F.col("file_id") % hold_out_every == 0)
        )
        counts = persist(
            word_counts(corpus, by=["file_id"]).withColumn("n", F.log1p("n"))
        )
        training = files.filter("genre IS NOT NULL AND NOT held_out").select(
            "file_id", "genre"
        )
        by_word_genre = lookup_join(counts, training, ["file_id"]).groupBy(
            "word", "genre"
        )
        predictions = _predict_genres(
            counts, persist(by_word_genre.agg(F.sum("n").alias("n"))), persist
        )

        genres_by_size = (
            training.groupBy("genre").count().orderBy(F.desc("count"), "genre")
        )
        predicted_genre = F.nvl(
            "predicted_genre", genres_by_size.limit(1).select("genre").scalar()
        )
        with_predictions = files.join(predictions, "file_id", "left")
        return materialize(
            with_predictions.withColumn("predicted_genre", predicted_genre)
        )


def _predict_genres(
    counts: DataFrame,
    training_counts: DataFrame,
    persist: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Predict the genre with the lowest complement likelihood for each file.

    Only genres that share at least one word with the file are considered.
    """
    model = training_counts.groupBy("word").agg(
        F.sum("n").alias("in_all"),
        F.collect_list(F.struct("genre", "n")).alias("in_genres"),
    )
    model = persist(model)
    smoothed_total = model.agg(F.sum(F.col("in_all") + 1)).first()[0] or 0.0
    normalizers = persist(
        training_counts.groupBy("genre").agg(
            F.log(smoothed_total - F.sum("n")).alias("per_word")
        )
    )

    matched = lookup_join(counts.withColumnRenamed("n", "weight"), model, ["word"])
    # Append a null-genre entry to accumulate the total weight of the file's in-vocabulary words.
    matched = matched.select(
        "file_id", "weight", "in_all", F.inline(F.array_append("in_genres", None))
    )
    log_count_ratio = F.log1p("in_all") - F.log1p(F.col("in_all") - F.col("n"))
    evidence = matched.groupBy("file_id", "genre").agg(
        F.sum(F.col("weight") * F.nvl(log_count_ratio, F.lit(1.0))).alias("evidence")
    )
    length = F.max(F.when(F.isnull("genre"), F.col("evidence"))).over(
        Window.partitionBy("file_id")
    )
    scored = evidence.withColumn("length", length).join(normalizers, "genre")
    sort_key = F.struct(
        -F.round(F.col("evidence") + F.col("length") * F.col("per_word"), 6), "genre"
    )
    return scored.groupBy("file_id").agg(
        F.min_by("genre", sort_key).alias("predicted_genre")
    )
