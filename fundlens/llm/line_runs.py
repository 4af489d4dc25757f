"""Delete runs of lines that repeat earlier ones, across all documents.

The lines of all documents, as line ids, form one long sequence.  Lines that
occur once end every repeat, so only stretches of repeated lines take part.
Their suffixes are ranked by prefix doubling: ranks by the first k lines, and
those of the suffixes k lines on, give the ranks by the first 2k lines.  Equal
ranks are an interval of the suffix array with a common prefix of k lines.

A run is deleted where it holds at least ``min_words`` words and is not its
first occurrence.  Whether two runs are equal is read off the ranks of the two
overlapping halves, whose length is a power of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.session import materialize

MIN_WORDS = 50
#: Blank lines belong to the line before them, so joining the lines restores the text.
LINE_BREAK = r"\n(?=[^\n])"
#: White space that ends a line, whatever the line break, does not tell lines apart.
BLANK = " \t\n\r\v\f"
#: Ranges of line ids ranked side by side.
RANGE_BITS = 12


def _first_ranks(lines: DataFrame) -> DataFrame:
    """Each repeated line id with the number of repeated lines that sort before it."""
    counts = materialize(lines.groupBy("line").agg(F.count("*").alias("n")).where("n > 1"))
    counts = counts.withColumn("range", F.shiftright("line", 64 - RANGE_BITS))
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.select("range", before(Window.orderBy("range")).alias("start"))  # at most 2**RANGE_BITS rows
    within = before(Window.partitionBy("range").orderBy("line"))
    return counts.withColumn("within", within).join(starts, "range").select("line", (F.col("start") + F.col("within")).alias("rank"))


def _stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Positions inside stretches of repeated lines that hold enough words."""
    repeated = lines.join(_first_ranks(lines), "line").select("id", "pos", "at", "words", "rank")
    in_text = Window.partitionBy("id").orderBy("pos")
    found = repeated.withColumn("stretch", F.col("pos") - F.row_number().over(in_text))
    found = found.withColumn("before", F.sum("words").over(Window.partitionBy("id", "stretch").orderBy("pos")) - F.col("words"))
    found = found.withColumn("all", F.sum("words").over(Window.partitionBy("id", "stretch")))
    return found.where(F.col("all") >= min_words)


def _double(ranked: DataFrame, length: int) -> DataFrame:
    """Ranks by 2 * length lines from ranks by length lines."""
    in_stretch = Window.partitionBy("id", "stretch").orderBy("pos")
    paired = ranked.withColumn("next", F.coalesce(F.lead("rank", length).over(in_stretch), F.lit(-1)))
    smaller = Window.partitionBy("rank").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)
    pairs = paired.groupBy("rank", "next").agg(F.count("*").alias("n"))
    pairs = pairs.select("rank", "next", (F.col("rank") + F.coalesce(F.sum("n").over(smaller), F.lit(0))).alias("finer"))
    return paired.join(pairs, ["rank", "next"]).drop("rank", "next").withColumnRenamed("finer", "rank")


def repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Runs of lines that occurred before, in this or a document with a smaller id.

    Returns a row for each maximal run to delete: the id, ``first_line`` (from
    0), ``n_lines``, ``n_words``, and ``kept_id`` and ``kept_line``, where the
    first occurrence of its beginning stays; ``kept_ids`` lists every document
    in which a part of the run stays.  A run has ``min_words`` words or
    more, counted by spaces.  Blank lines and white space at the end of lines
    make no difference; those inside a run are part of it.  Null and empty texts have no lines.  Of rows
    repeated with the same id, one is considered.  The table may be empty, and
    other columns play no part.
    """
    row_id, text = F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")
    # "at" is the place among all lines, "pos" that among the lines that are not blank.
    split = F.transform(F.split(text, LINE_BREAK), lambda line, at: F.struct(at.alias("at"), F.rtrim(line, F.lit(BLANK)).alias("text")))
    words = lambda line: (F.length(F.trim(line)) - F.length(F.replace(F.trim(line), F.lit(" "), F.lit(""))) + 1).cast("long")
    hashed = lambda line: F.struct(line["at"].alias("at"), F.xxhash64(line["text"]).alias("line"), words(line["text"]).alias("words"))
    rows = documents.select(row_id, F.transform(F.filter(split, lambda line: line["text"] != ""), hashed).alias("lines"))
    # The lines of one whole row for each id, before any are counted.
    rows = rows.groupBy("id").agg(F.min("lines").alias("lines"))
    lines = materialize(rows.select("id", F.posexplode("lines").alias("pos", "of")).select("id", "pos", "of.*"))
    ranked = _stretches(lines, min_words)

    # The shortest runs with enough words that start at a line, and those that end at it.
    place = Window.partitionBy("id", "stretch")
    after = F.count("*").over(place.orderBy("before").rangeBetween(0, min_words - 1))
    upto = F.count("*").over(place.orderBy("end").rangeBetween(-(min_words - 1), 0))
    ranked = ranked.withColumn("end", F.col("before") + F.col("words")).withColumn("after", after).withColumn("upto", upto)
    ranked = materialize(ranked)
    starting = ranked.where(F.col("all") - F.col("before") >= min_words).select("id", "pos", F.col("after").alias("size"))
    ending = ranked.where(F.col("end") >= min_words).select("id", (F.col("pos") - F.col("upto") + 1).alias("pos"), F.col("upto").alias("size"))
    runs = starting.union(ending).distinct()
    longest = runs.agg(F.max("size")).first()[0] or 1

    length, by_length = 1, ranked.select("id", "pos", "at", F.lit(1).alias("length"), "rank")
    level = ranked.select("id", "pos", "at", "stretch", "rank")
    while 2 * length <= longest:
        level = materialize(_double(level, length))
        length *= 2
        by_length = by_length.union(level.select("id", "pos", "at", F.lit(length).alias("length"), "rank"))

    half = F.pow(F.lit(2), F.floor(F.log2("size"))).cast("int")
    runs = runs.withColumn("length", half).withColumn("second", F.col("pos") + F.col("size") - F.col("length"))
    second = by_length.select("id", F.col("pos").alias("second"), "length", F.col("rank").alias("tail"))
    named = materialize(runs.join(by_length, ["id", "pos", "length"]).join(second, ["id", "second", "length"]))
    name = ["size", "rank", "tail"]
    firsts = named.groupBy(name).agg(F.min(F.struct("id", "pos", "at")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    later = named.join(firsts, name).where(F.struct("id", "pos", "at") != F.col("kept"))

    step = F.explode(F.sequence(F.lit(0), F.col("size").cast("int") - 1))
    gone = later.select("id", "pos", "kept", step.alias("step")).select("id", (F.col("pos") + F.col("step")).alias("pos"), "kept", "step")
    gone = gone.groupBy("id", "pos").agg(F.min(F.struct("step", "kept")).alias("from")).join(ranked.select("id", "pos", "at", "words"), ["id", "pos"])
    gone = gone.withColumn("run", F.col("pos") - F.row_number().over(Window.partitionBy("id").orderBy("pos")))
    n_lines = (F.max("at") - F.min("at") + 1).cast("long")
    merged = gone.groupBy("id", "run").agg(
        F.min("at").cast("int").alias("first_line"),
        n_lines.alias("n_lines"),
        F.sum("words").alias("n_words"),
        F.min_by("from.kept", "pos").alias("kept"),
        F.array_sort(F.collect_set("from.kept.id")).alias("kept_ids"),
    )
    return merged.select(
        F.col("id").alias(id_column), "first_line", "n_lines", "n_words", F.col("kept.id").alias("kept_id"), F.col("kept.at").cast("int").alias("kept_line"), "kept_ids"
    )


def delete_repeated_runs(documents: DataFrame, min_words: int = MIN_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without the runs that ``repeated_runs`` finds.

    All columns stay.  Texts without such runs are unchanged, also when null or
    empty; documents of which nothing is left are dropped.
    """
    runs = repeated_runs(documents, min_words, id_column, text_column)
    cuts = runs.groupBy(F.col(id_column).alias("_cut_id")).agg(F.collect_list(F.struct("first_line", "n_lines")).alias("_cuts"))
    inside = lambda pos: F.exists("_cuts", lambda c: (pos >= c["first_line"]) & (pos < c["first_line"] + c["n_lines"]))
    left = F.array_join(F.filter(F.split(F.col(text_column), LINE_BREAK), lambda line, pos: ~inside(pos)), "\n")
    joined = documents.join(cuts, F.col(id_column) == F.col("_cut_id"), "left")
    joined = joined.withColumn(text_column, F.when(F.col("_cuts").isNull(), F.col(text_column)).otherwise(left))
    return joined.where(F.col("_cuts").isNull() | (F.trim(F.col(text_column), F.lit(BLANK)) != "")).select(*documents.columns)
