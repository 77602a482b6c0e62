"""Benchmark passages found in training documents through a positional index.

The index stores, for each term asked for, every place where it occurs in the
documents, with the words around it. A benchmark window is looked up by its two
terms that are rarest in the corpus: their lists are intersected at the distance
that the terms have in the window, and the few places left are compared word by
word. Only terms that are the rarest of some window are indexed, so common words
cost nothing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.tables import broadcast_if_small, read_texts, row_key, staged

WINDOW_WORDS = 13
# Closes every document in the index; its position is the number of words.
END = ""
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """ASCII letters and digits and all other characters from U+0080 on make up
    words; only A-Z are lower-cased. NULL has no words."""
    text = F.coalesce(text, F.lit(""))
    # lower() is much faster, but also changes letters outside ASCII.
    plain = F.octet_length(text) == F.length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _SEPARATORS), "")


def item_windows(items: DataFrame, id_col: str, text_col: str, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window) for all runs of ``size`` words; an item of fewer words,
    but not none, is one window."""
    split = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(size))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    return split.select("item_id", "words", starts.alias("start"), length.alias("length")).select(
        "item_id", F.slice("words", F.col("start"), F.col("length")).alias("window")
    ).distinct()


def term_counts(docs: DataFrame, terms: DataFrame, text_col: str) -> DataFrame:
    """How often each of ``terms`` occurs in all documents: (term, n); terms that
    never occur are missing."""
    found = docs.select(F.explode(words(F.col(text_col))).alias("term"))
    return found.join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("n"))


def with_rarest_terms(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the rarest term of each window and the next rarest, with their places
    in it. Windows with a term that occurs nowhere are left out. In a window of
    one word, both are that word."""
    places = windows.select("item_id", "window", F.posexplode("window").alias("at", "term"))
    ranked = places.join(broadcast_if_small(counts), "term", "left").groupBy("item_id", "window").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term"))).alias("terms")
    )
    second = F.coalesce(F.try_element_at("terms", F.lit(2)), F.col("terms")[0])
    return ranked.where(F.col("terms")[0]["n"] > 0).select(
        "item_id",
        "window",
        F.col("terms")[0]["term"].alias("term"),
        F.col("terms")[0]["at"].alias("at"),
        second["term"].alias("next_term"),
        (second["at"] - F.col("terms")[0]["at"]).alias("next_by"),
    )


def positional_index(docs: DataFrame, terms: DataFrame, id_col: str, text_col: str, reach: int = WINDOW_WORDS - 1) -> DataFrame:
    """Postings of ``terms``: (term, doc_id, position, around, first), where
    ``around`` holds the words up to ``reach`` places away and ``first`` is the
    position of its first. The term END tells each document's length."""
    split = docs.select(F.col(id_col).alias("doc_id"), words(F.col(text_col)).alias("words"))
    places = split.select("doc_id", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("position", "term"))
    first = F.greatest(F.col("position") - reach, F.lit(0))
    around = F.when(F.col("term") != END, F.slice("words", first + 1, F.col("position") - first + reach + 1))
    kept = terms.select("term").union(terms.sparkSession.createDataFrame([(END,)], "term string")).distinct()
    return places.join(broadcast_if_small(kept), "term", "left_semi").select(
        "term", "doc_id", "position", around.alias("around"), first.alias("first")
    )


def phrase_matches(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window: (doc_id, item_id, start, length)."""
    met = index.join(broadcast_if_small(windows), "term")
    here = F.col("position") - F.col("first")  # of the rarest term, in ``around``
    neighbour = F.try_element_at("around", here + F.col("next_by") + 1)
    begins = here - F.col("at")
    fits = (here + F.col("next_by") >= 0) & (begins >= 0)
    met = met.where(F.when(fits, neighbour == F.col("next_term")).otherwise(False))
    same = F.slice("around", F.greatest(begins, F.lit(0)) + 1, F.size("window")) == F.col("window")
    return met.where(same).select(
        "doc_id", "item_id", (F.col("position") - F.col("at")).alias("start"), F.size("window").alias("length")
    )


def proximity_matches(index: DataFrame, windows: DataFrame, slack: int = 3) -> DataFrame:
    """Places where a window's two rarest terms stand at most ``slack`` words
    nearer or farther than in the window, in the same order: (doc_id, item_id,
    position), with the position of the rarest. Finds passages with words put in
    or left out that phrase_matches misses."""
    met = index.join(broadcast_if_small(windows), "term")
    here = F.col("position") - F.col("first")
    low = F.when(F.col("next_by") > 0, F.greatest(here + 1, here + F.col("next_by") - slack)).otherwise(
        F.greatest(F.lit(0), here + F.col("next_by") - slack)
    )
    high = F.when(F.col("next_by") < 0, F.least(here - 1, here + F.col("next_by") + slack)).otherwise(
        here + F.col("next_by") + slack
    )
    near = F.slice("around", low + 1, F.greatest(high - low + 1, F.lit(0)))
    return met.where(F.array_contains(near, F.col("next_term"))).select("doc_id", "item_id", "position").distinct()


def contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    one_in: int = 20,
    slack: int | None = None,
) -> DataFrame:
    """Per row of ``docs``, repeated ones too: (doc_id, n_words, n_hit, items,
    contaminated). A word is hit if it lies inside an occurrence of a window;
    ``items`` are the ids, as sorted strings, of the items that the windows come
    from; a document is contaminated if at least one word in ``one_in`` is hit, and
    one at least. A NULL or empty text has no words and is clean, and so is
    everything if there are no items.

    With ``slack`` there is also ``near_items``: the items that have no window in the
    document, but one whose rarest terms :func:`proximity_matches` finds. They are for
    review and make no document contaminated."""
    docs = docs.select(row_key(id_col, text_col).alias("doc_id"), F.col(text_col).alias("text"))
    windows = staged(item_windows(items, item_id_col, item_text_col), "decontamination")
    vocabulary = windows.select(F.explode("window").alias("term")).distinct()
    counts = staged(term_counts(docs, broadcast_if_small(vocabulary), "text"), "decontamination")
    windows = staged(with_rarest_terms(windows, counts), "decontamination")
    index = staged(positional_index(docs, windows.select("term"), "doc_id", "text"), "decontamination")

    matches = staged(phrase_matches(index, windows), "decontamination")
    matched_items = matches.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    # Occurrences overlap: each adds the words behind the farthest end so far.
    spans = matches.groupBy("doc_id", "start").agg(F.max(F.col("start") + F.col("length")).alias("end"))
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = spans.select("doc_id", F.greatest(F.col("end") - reached, F.lit(0)).alias("added"))
    hits = hits.groupBy("doc_id").agg(F.sum("added").alias("n_hit")).join(matched_items, "doc_id")
    none = F.array().cast("array<string>")
    items_met, near_items = F.coalesce("items", none), []
    if slack is not None:
        near = proximity_matches(index, windows, slack).groupBy("doc_id")
        near = near.agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("near"))
        hits = hits.join(near, "doc_id", "full")
        near_items = [F.array_except(F.coalesce("near", none), items_met).alias("near_items")]

    lengths = index.where(F.col("term") == END).select("doc_id", F.col("position").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return lengths.join(hits, "doc_id", "left").select(
        F.col("doc_id.id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        items_met.alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
        *near_items,
    )


def contaminated_documents(spark: SparkSession, sf_dir: str, slack: int = 3) -> DataFrame:
    """How much of each row of ``documents`` repeats passages of ``benchmark``, and which
    other items it comes near to."""
    found = contamination(read_texts(spark, sf_dir, "documents"), read_texts(spark, sf_dir, "benchmark"), slack=slack)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
        "near_items",
    )
