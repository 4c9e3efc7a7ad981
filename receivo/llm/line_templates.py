"""Dropping lines whose template recurs across documents.

Lines go down a tree of fixed depth: first by their number of words, then by their leading words,
with every word that holds a digit taken as variable.  In a leaf, the word that most lines share at a
position is part of the leaf's template; a line that agrees with enough of it is an instance of
the template, and any other line stands for itself.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivo.session import stored

LEADING_WORDS = 3
MIN_WORDS = 3
MIN_DOCUMENTS = 3
LONG_WORDS = 50              # a line of more words is no chance repeat: two documents suffice
AGREEMENT = 0.7
VARIABLE = "#"
WHITE_SPACE = r"[ \t\x0B\f\r]{2,}|[\t\x0B\f\r]"           # all but single spaces
WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"                # tried once per word, however long it is


def _lines(docs: DataFrame) -> DataFrame:
    """Each line of at least MIN_WORDS words: row, pos, masked line, leaf and id of the exact wording.

    Words are what white space separates.  A word with a digit is a variable mark, so "id 12" and "id
    a7-f" are worded alike.  Leaves and wordings of long lines have odd ids, others even ones.
    """
    lines = docs.select("row", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    # Most lines need neither pattern, and finding that out is much cheaper than applying them.
    spaced = reduce(or_, [F.contains("line", F.lit(white)) for white in ("  ", "\t", "\x0b", "\f", "\r")])
    line = F.when(spaced, F.regexp_replace("line", WHITE_SPACE, " ")).otherwise(F.col("line"))
    lines = lines.select("row", "pos", F.trim(line).alias("line"))
    words = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    lines = lines.filter(words >= MIN_WORDS).withColumn("n_words", words)
    masked = F.when(F.rlike("line", F.lit("[0-9]")), F.regexp_replace("line", WITH_DIGIT, VARIABLE))
    lines = lines.select("row", "pos", "n_words", F.coalesce(masked, "line").alias("masked"))
    is_long = (F.col("n_words") > LONG_WORDS).cast("long")

    def marked(hashed: Column) -> Column:
        return hashed.bitwiseAND(F.lit(-2)).bitwiseOR(is_long)

    return (lines.withColumn("leaf", marked(F.xxhash64("n_words", F.substring_index("masked", " ", LEADING_WORDS))))
            .withColumn("wording", marked(F.xxhash64("masked", F.lit(1)))).drop("n_words"))


def _least_documents(template: str) -> Column:
    """In how many documents a line of this leaf or wording must occur to be dropped."""
    return F.when(F.col(template).bitwiseAND(F.lit(1)) == 1, 2).otherwise(MIN_DOCUMENTS)


def _instances(lines: DataFrame, wordings: DataFrame) -> DataFrame:
    """Wordings that are instances of their leaf's template: leaf, wording."""
    # Stored first, so that its measured size decides whether the lines must be shuffled to it.
    mixed = stored(wordings.groupBy("leaf").agg(F.count("*").alias("n"), F.sum("lines").alias("lines"))
                   .filter((F.col("n") > 1) & (F.col("lines") >= _least_documents("leaf"))).select("leaf"), "line-leaves")
    texts = stored(lines.join(mixed, "leaf").groupBy("leaf", "wording")
                   .agg(F.count("*").alias("lines"), F.split(F.first("masked"), " ").alias("words")), "line-wordings")
    at_position = (texts.select("leaf", "lines", F.posexplode("words").alias("pos", "word"))
                   .groupBy("leaf", "pos", "word").agg(F.sum("lines").alias("lines"))
                   .groupBy("leaf", "pos").agg(F.max(F.struct("lines", "word")).alias("top"),
                                               F.sum("lines").alias("lines")))
    fixed = F.when(2 * F.col("top.lines") > F.col("lines"), F.col("top.word"))
    templates = at_position.groupBy("leaf").agg(
        F.sort_array(F.collect_list(F.struct("pos", fixed.alias("word")))).alias("template"))
    same = F.size(F.filter(F.zip_with("words", "template.word", lambda a, b: a == b),
                           lambda equal: F.coalesce(equal, F.lit(False))))
    return (texts.join(templates, "leaf")
            .filter(same - LEADING_WORDS >= AGREEMENT * (F.size("words") - LEADING_WORDS))
            .select("leaf", "wording"))


def drop_recurring_lines(docs: DataFrame, least_own: float = 0.0, whole: str | None = None) -> DataFrame:
    """Cut lines whose template occurs in MIN_DOCUMENTS documents or more, long lines from two on.

    The document with the smallest doc_id keeps its lines of the template, so nothing is lost
    from the corpus altogether, and a whole copy of every copied document stays.  A document that
    would keep less than `least_own` of its characters stays whole.  With `whole`, a new column of
    that name holds every text as it was.

    Returns every column of `docs` with the new text, and n_lines and n_dropped, which replace
    columns of these names.  Lines end at line feeds.  Lines under MIN_WORDS words always stay;
    null texts stay null, with no lines; repeated rows count as separate documents.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Rows are told apart by value, not by position, so that a repeated scan finds the same ones.
    source = docs.select(F.struct(*columns).alias("doc"))
    source = source.withColumn("text", F.col("doc.text")).withColumn("row", F.struct(
        F.col("doc.doc_id").alias("doc_id"), F.xxhash64("text").alias("text")))
    lines = _lines(source)
    places = stored(lines.select("row", "pos", "leaf", "wording"), "line-places")
    wordings = places.groupBy("leaf", "wording").agg(F.count("*").alias("lines"))
    instances = _instances(lines, wordings).withColumn("is_instance", F.lit(True))
    template = F.when(F.col("is_instance"), F.col("leaf")).otherwise(F.col("wording"))
    placed = stored(places.join(instances, ["leaf", "wording"], "left")
                    .select("row", "pos", template.alias("template")), "line-templates")
    recurring = (placed.groupBy("template", "row").agg(F.lit(1).alias("one"))
                 .groupBy("template").agg(F.count("*").alias("documents"), F.min("row").alias("first"))
                 .filter(F.col("documents") >= _least_documents("template")))
    dropped = (placed.join(recurring, "template").filter(F.col("row") != F.col("first"))
               .groupBy("row").agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    return _without(source.join(dropped, "row", "left"), columns, least_own, whole)


def _without(docs: DataFrame, columns: list[str], least_own: float, whole: str | None) -> DataFrame:
    """The documents without the lines listed in `dropped`, whose positions ascend."""
    lines = F.split("text", "\n")
    # Kept stretches lie between dropped lines; each is cut out once, however long the text is.
    starts = F.concat(F.array(F.lit(0)), F.transform("dropped", lambda pos: pos + 1))
    ends = F.concat("dropped", F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)))
    docs = docs.withColumn("cut", F.when(F.col("dropped").isNotNull(), F.array_join(kept, "\n")))
    if least_own:
        enough = F.length("cut") >= least_own * F.length("text")
        docs = docs.withColumn("cut", F.when(enough, F.col("cut"))).withColumn("dropped", F.when(enough, F.col("dropped")))
    text = F.coalesce("cut", "text")
    return docs.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in columns],
                       F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                       F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                       *([F.col("text").alias(whole)] if whole else []))
