"""Maximal frequent phrase mining, with no limit on phrase length.

Short phrases are counted directly, after hash filters prune nearly all infrequent ones. Each
occurrence of the longest of these is then extended for as long as its phrase stays frequent. This
is an exponential search whose strides first grow and then shrink geometrically, so the number of
passes is logarithmic. A stride is keyed by a 128-bit hash of shorter strides' keys, and a phrase by
a hash of its strides' keys (the `name` column). A pass therefore costs the same at every length,
and text is built only for the output phrases.

Occurrences with the same key form a group and are extended together. When some extend further than
the rest, a *marker row* is added to the shorter group: a copy of one occurrence with a count of 0.
If a group ends up with a marker row, its phrase is a prefix of a longer frequent phrase.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.operators.common.lineage import materialize, scratch_tables
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.text.bigrams import FREQUENCY_THRESHOLD, tokenize_lines
from wordfall.operators.text.phrase_sieve import with_phrase_length_bounds

# Phrases of up to this many words are counted directly.
LONGEST_COUNTED = 6

# Maximum strides tried per pass, and the factor by which stride length grows with each level.
STRIDES_PER_PASS = 16

# Keys are broadcast if their measured size, including per-row overhead, is within this threshold.
BROADCAST_BYTES = 16 * 2**20
_BYTES_PER_ROW = 64

# A row of `places` is a phrase occurrence: `length` words from index `start`, preceded by `before`.
# `n` is the line's frequency, or 0 for a marker row. `level` sets the length of the next strides.
_PLACE = ("start", "before", "n", "name", "length", "level", "rising")


def maximal_phrases(
    texts: DataFrame, text: str = "line", more_than: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Find frequent phrases of two or more words that are not part of a longer frequent phrase.

    A phrase is frequent if it occurs more than `more_than` times, overlaps included. Returns
    (phrase, n_words, n).
    """
    normalized = tokenize_lines(texts, text).select(
        F.concat_ws(" ", "words").alias("text")
    )
    with scratch_tables(texts.sparkSession) as save_scratch:
        line_counts = save_scratch(
            normalized.groupBy("text").agg(F.count("*").alias("n"))
        )
        with_bounds = with_phrase_length_bounds(line_counts, more_than, LONGEST_COUNTED)
        counts = materialize(_frequent_short_phrases(with_bounds, more_than))
        if counts.filter(F.col("n_words") == LONGEST_COUNTED).isEmpty():
            return _maximal_short_phrases(counts)
        candidate_lines = with_bounds.filter(F.array_max("reach") == LONGEST_COUNTED)
        lines = materialize(
            candidate_lines.withColumn("line", F.monotonically_increasing_id())
        )

    initial_state = {
        "before": F.get("words", F.col("start") - 1),
        "name": _phrase(F.lit(LONGEST_COUNTED)),
        "length": F.lit(LONGEST_COUNTED),
        "level": F.lit(0),
        "rising": F.lit(True),
    }
    places = (
        _starts(lines, LONGEST_COUNTED)
        .withColumns(initial_state)
        .select("line", *_PLACE)
    )
    places = _semi_join_on_name(
        places, materialize(_find_candidate_groups(places, more_than))
    )
    long_phrases = _maximal_long_phrases(
        lines, _extend_phrases(lines, places, more_than), more_than
    )
    return _maximal_short_phrases(counts).unionByName(long_phrases)


def _starts(lines: DataFrame, min_length: int) -> DataFrame:
    """Return one row per `start` position whose length bound `most` is at least `min_length`."""
    starts = lines.select("*", F.posexplode("reach").alias("start", "most"))
    return starts.drop("reach").filter(F.col("most") >= min_length)


def _phrase(length: Column) -> Column:
    return F.array_join(F.slice("words", F.col("start") + 1, length), " ")


def _semi_join_on_name(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join `rows` to materialized, distinct `keys`, broadcasting them if small enough."""
    n_bytes = keys.agg(total(F.octet_length("name") + _BYTES_PER_ROW)).first()[0]
    if n_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(keys.select("name")), "name", "left_semi")
    return lookup_join(rows, keys.select("name"), ["name"], "left_semi")


def _frequent_short_phrases(lines: DataFrame, more_than: int) -> DataFrame:
    return (
        _starts(lines, 2)
        .withColumn(
            "length", F.explode(F.sequence(F.lit(2), F.col("most").cast("int")))
        )
        .groupBy(_phrase(F.col("length")).alias("phrase"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > more_than)
        .select(
            "phrase",
            F.size(F.split("phrase", " ")).cast("bigint").alias("n_words"),
            "n",
        )
    )


def _maximal_short_phrases(counts: DataFrame) -> DataFrame:
    subphrase_sql = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    subphrases = counts.selectExpr(
        f"explode(array({subphrase_sql})) AS phrase"
    ).distinct()
    return counts.filter(F.col("n_words") < LONGEST_COUNTED).join(
        subphrases, "phrase", "left_anti"
    )


def _extend_phrases(lines: DataFrame, places: DataFrame, more_than: int) -> DataFrame:
    """Extend occurrences until none can add a word, and return them with their marker rows."""
    # strides[level][i] is the key of that level's stride at word i, if the line is long enough.
    lines = lines.select("line", F.array("words").alias("strides"))
    finished = []
    while True:
        by_line = places.groupBy("line").agg(
            F.collect_list(F.struct(*_PLACE)).alias("places")
        )
        lines = materialize(
            lines.join(by_line, "line").withColumn("strides", _required_strides())
        )
        places = materialize(_run_extension_pass(lines, more_than))
        finished.append(places.filter("level < 0"))
        candidates = materialize(
            _find_candidate_groups(places.filter("level >= 0"), more_than)
        )
        if candidates.isEmpty():
            return reduce(DataFrame.unionByName, finished)
        lines = lines.drop("places")
        places = _semi_join_on_name(places, candidates)


def _find_candidate_groups(places: DataFrame, more_than: int) -> DataFrame:
    """Return the keys of frequent groups, excluding those always preceded by the same word.

    Such phrases can be extended to the left, so they are not maximal. This prunes all but the first
    start position of a duplicated passage, regardless of its length.
    """
    by_word = (
        places.filter("n > 0").groupBy("name", "before").agg(F.sum("n").alias("n"))
    )
    is_left_diverse = (F.count("*") > 1) | (F.count("before") == 0)
    groups = by_word.groupBy("name").agg(
        (is_left_diverse & (F.sum("n") > more_than)).alias("open")
    )
    return groups.filter("open").select("name")


def _stride_length(level: Column) -> Column:
    return F.pow(F.lit(STRIDES_PER_PASS), level).cast("bigint")


def _stride_keys_from(start: Column, level: Column) -> Column:
    """Return the keys of consecutive strides from `start`, up to the line end or per-pass limit."""
    keys = F.col("strides")[level]
    starts = F.sequence(
        start,
        start + (STRIDES_PER_PASS - 1) * _stride_length(level),
        _stride_length(level),
    )
    return F.array_compact(
        F.transform(starts, lambda idx: F.get(keys, idx.try_cast("int")))
    )


def _required_strides() -> Column:
    """Return a line's strides, adding the next level if any of its occurrences needs it."""
    max_level = F.size("strides") - 1
    n_starts = F.size(F.col("strides")[0]) - _stride_length(max_level + 1) + 1
    starts = F.slice(F.col("strides")[0], 1, F.greatest(n_starts, F.lit(0)).cast("int"))
    next_keys = F.transform(
        starts, lambda _, i: F.md5(F.array_join(_stride_keys_from(i, max_level), " "))
    )
    needs_level = F.array_max("places.level") > max_level
    return F.when(needs_level, F.array_append("strides", next_keys)).otherwise(
        F.col("strides")
    )


def _run_extension_pass(lines: DataFrame, more_than: int) -> DataFrame:
    """Run one pass, extending each occurrence while its phrase stays frequent within its group."""

    def add_lookahead(place: Column) -> Column:
        return place.withField(
            "ahead", _stride_keys_from(place["start"] + place["length"], place["level"])
        )

    def extend_key(n_strides: Column) -> Column:
        extended = F.md5(F.concat_ws(" ", "so_far", F.slice("ahead", 1, n_strides)))
        return F.when(n_strides > 0, extended).otherwise(F.col("so_far"))

    places = lines.select("line", F.inline(F.transform("places", add_lookahead)))
    places = places.withColumnRenamed("name", "so_far")
    keys = {
        "place": F.monotonically_increasing_id(),
        "outlook": extend_key(F.size("ahead")),
    }
    places = materialize(places.withColumns(keys))
    # Deduplicate occurrences with the same lookahead, as in a periodic line, to evaluate it once.
    merge_aggs = F.sum("n").alias("n"), F.min("place").alias("place")
    lookaheads = materialize(
        places.groupBy("outlook", "so_far", "ahead").agg(*merge_aggs)
    )
    candidates = lookaheads.select(
        "*", F.posexplode("ahead").alias("skipped", "stride")
    )
    candidates = candidates.withColumn("name", extend_key(F.col("skipped") + 1))
    groups = candidates.groupBy("name", "skipped").agg(*merge_aggs)
    frequent = materialize(groups.filter(F.col("n") > more_than))

    frequent_by_lookahead = _semi_join_on_name(candidates, frequent).groupBy("outlook")
    max_strides = frequent_by_lookahead.agg((F.max("skipped") + 1).alias("taken"))
    extensions = lookup_join(places, max_strides, ["outlook"], "left").fillna(
        0, ["taken"]
    )
    markers = places.join(frequent.selectExpr("place", "skipped AS taken"), "place")
    should_level_up = F.col("rising") & (F.col("taken") == STRIDES_PER_PASS)
    next_state = {
        "name": extend_key(F.col("taken")),
        "length": (
            F.col("length") + F.col("taken") * _stride_length(F.col("level"))
        ).cast("int"),
        "level": F.col("level") + F.when(should_level_up, 1).otherwise(-1),
        "rising": should_level_up,
    }
    combined = extensions.unionByName(markers.withColumn("n", F.lit(0)))
    return combined.withColumns(next_state).select("line", *_PLACE)


def _maximal_long_phrases(
    lines: DataFrame, places: DataFrame, more_than: int
) -> DataFrame:
    can_extend_left = F.col("before").isNotNull() & (F.col("n") > more_than)
    maximal = (
        places.groupBy("name", "length", "before")
        .agg(
            F.sum("n").alias("n"),
            F.bool_or(F.col("n") == 0).alias("grows_right"),
            F.min(F.struct("line", "start")).alias("first"),
        )
        .groupBy("name", "length")
        .agg(
            F.sum("n").alias("n"),
            F.bool_or(can_extend_left | F.col("grows_right")).alias("grows"),
            F.min("first").alias("first"),
        )
        .filter(~F.col("grows") & (F.col("n") > more_than))
    )
    joined = maximal.select("first.*", "length", "n").join(
        lines.select("line", "words"), "line"
    )
    n_words = F.col("length").cast("bigint").alias("n_words")
    return joined.select(_phrase(F.col("length")).alias("phrase"), n_words, "n")
