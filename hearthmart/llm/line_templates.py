"""Removing lines that recur across documents, as they are or as a template, with DataFrame functions only.

Templates are found as a log parser's tree does: the path to a leaf is the number of tokens and the
leading ones, and below it tokens that few lines of the leaf have at their place are variable fields.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthmart.llm.storage import stored

#: Leading tokens on the path to a leaf.
DEPTH = 2
#: A template has at most one variable word for so many tokens; numbers don't count as words.
SHARE = 5
#: A token is a field's fixed text only if at least one in so many lines of its leaf has it, which bounds their number.
FIXED = 100
#: What a number is replaced with: any token with a digit in it.
NUMBER, DIGITS = "<*>", r"[^\s0-9]*[0-9]\S*"


def split_tokens(line: Column) -> Column:
    """The parts of ``line`` between white space; a regular expression is used only where one space isn't enough."""
    other = [line.contains(blank) for blank in ("  ", "\t", "\r", "\f", "\v")]
    return F.when(reduce(or_, other), F.split(line, r"\s+")).otherwise(F.split(line, " "))


def template_forms(lines: DataFrame, forms: DataFrame, documents: int) -> DataFrame:
    """``form`` and ``first`` of the lines whose template at least so many documents have, in as many forms.

    ``lines`` have a ``doc``, ``form``, ``leaf`` and hashed ``tokens``, and ``forms`` the ``leaf`` of each distinct line.
    Only lines of leaves with enough forms are looked at. Their tokens are counted by place, and each leaf
    gets one row that lists its fixed tokens. A line's template is its tokens with all others left open.
    """
    large = stored(forms.groupBy("leaf").agg(F.count("*").alias("size")).where(F.col("size") >= documents), "large-leaves")
    kept = stored(lines.join(large, "leaf").groupBy("form", "leaf", "size").agg(
        F.min("doc").alias("first"), F.first("tokens").alias("tokens")), "large-leaf-forms")
    counted = (kept.select("leaf", "size", F.posexplode("tokens").alias("place", "token"))
               .groupBy("leaf", "place", "token").agg(F.count("*").alias("n"), F.first("size").alias("size")))
    fixed = (counted.where((F.col("n") >= documents) & (F.col("n") * FIXED >= F.col("size")))
             .groupBy("leaf").agg(F.collect_set(F.struct("place", "token")).alias("fixed")))
    number = F.hash(F.lit(NUMBER))
    template = F.transform("tokens", lambda t, i: F.when(
        F.array_contains("fixed", F.struct(i.alias("place"), t.alias("token"))), t))
    words = F.size(F.filter("template", lambda t: t.isNull()))
    lines = (kept.join(fixed, "leaf").withColumn("template", template)
             .where((words * SHARE <= F.size("tokens")) & F.exists("template", lambda t: t.isNotNull() & (t != number)))
             .select("form", "first", F.xxhash64("leaf", F.transform("template", lambda t: F.coalesce(t, F.lit(0)))).alias("template")))
    lines = stored(lines, "line-templates")
    common = (lines.groupBy("template").agg(F.min("first").alias("start"), F.count_distinct("first").alias("documents"))
              .where(F.col("documents") >= documents))
    return lines.join(common, "template").select("form", F.col("start").alias("first"))


def drop_recurring_lines(docs: DataFrame, min_tokens: int = 4, documents: int = 20) -> DataFrame:
    """``docs`` without the lines that an earlier document has too; adds ``n_lines`` and ``n_dropped``.

    A line goes if an earlier document has the same one, outer white space aside. Lines of fewer than
    ``min_tokens`` tokens go only if at least so many ``documents`` have them. Lines that differ in a variable
    field, such as a name or number, go only if that many documents have their template, each with its own line:
    where few do, what differs may be what they say. The document with the smallest ``doc_id`` keeps its
    lines, so nothing is lost from the corpus as a whole; repetition inside one document is left alone.

    Null texts stay null. Rows that repeat a ``doc_id`` count as one document, and so do all rows without
    one, which come last. An empty table gives no rows; existing columns of the new names are replaced.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    # Texts are hashed before they are cut into lines, or each line would hash its whole text again.
    texts = docs.select(order.alias("doc"), F.xxhash64("text").alias("body"), "text")
    lines = (texts.select("doc", "body", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
             .withColumn("line", F.btrim("line", F.lit(" \t\r\f\v"))).where("line <> ''"))
    plain = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", DIGITS, NUMBER)).otherwise(F.col("line"))
    hashed = F.transform(split_tokens(plain), lambda t: F.hash(t))
    tokens = lines.select("doc", "body", "line_no", F.xxhash64("line").alias("form"), hashed.alias("tokens"))
    long = F.col("long")
    keyed = stored(tokens.select(
        "*", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, DEPTH)).alias("leaf"), (F.size("tokens") >= min_tokens).alias("long")),
        "line-tokens")

    forms = stored(keyed.groupBy("form").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.first("leaf").alias("leaf"),
                                             F.first("long").alias("long")), "line-forms")
    again = forms.where("first < last")
    short = (keyed.where(~long).join(again.where(~long).select("form"), "form", "left_semi").groupBy("form")
             .agg(F.min("doc").alias("first"), F.count_distinct("doc").alias("documents"))
             .where(F.col("documents") >= documents).select("form", "first"))
    recurring = (again.where(long).select("form", "first").unionByName(short)
                 .unionByName(template_forms(keyed.where(long), forms.where(long), documents))
                 .groupBy("form").agg(F.min("first").alias("first")))

    dropped = (keyed.select("doc", "body", "line_no", "form").join(recurring, "form").where("doc > first")
               .groupBy(F.col("doc").alias("_doc"), F.col("body").alias("_body"))
               .agg(F.collect_set("line_no").alias("_lines")))
    marked = docs.join(dropped, (order == F.col("_doc")) & (F.xxhash64("text") == F.col("_body")), "left")
    every = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.col("_lines"))
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("_every"), i)), "\n")
    return (marked.withColumn("_every", every)
            .withColumns({"text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(rest),
                          "n_lines": F.coalesce(F.size("_every"), F.lit(0)),
                          "n_dropped": F.coalesce(F.size("_lines"), F.lit(0))})
            .drop("_doc", "_body", "_lines", "_every"))
