"""Removal of boilerplate lines by a log-template tree, with built-in functions only.

Lines descend a tree of fixed depth: first by their number of tokens, then by their
LEADING_TOKENS first ones. Tokens with digits are variable fields from the start. In a
leaf that many documents reach, a position keeps the token that at least half of the
leaf's lines share there and is a variable field otherwise; this is the leaf's template.
Lines that agree with it are dropped if the template recurs in enough documents.

Lines also recur because whole documents were copied. Those keep their neighbours, while
boilerplate stands in ever new surroundings: on one side of it, no line accounts for half
of its places. Blank lines don't count as neighbours, and the ends of a text say nothing.
Lines found so are passed over when the others' neighbours are looked up again, until no
more are found. Boilerplate of several lines thus goes from its edges inwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.session import materialize

LEADING_TOKENS = 4
FIELD = "<*>"
TEXT_END = 0


def _masked(tokens: Column) -> Column:
    return F.transform(tokens, lambda t: F.when(t.rlike("[0-9]"), FIELD).otherwise(t))


def _leaf(line: Column) -> Column:
    """The tree leaf of a line as a hash: number of tokens and leading tokens. Null for blank lines."""
    count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit("")))
    lead = _masked(F.split(F.substring_index(line, " ", LEADING_TOKENS), " "))
    return F.when(line != "", F.xxhash64(count, lead))


def _clean(text: Column) -> Column:
    return F.transform(F.split(F.regexp_replace(text, r"[\t\r\f\x0B]", " "), "\n"), lambda x: F.trim(x))


def _moving_leaves(placed: DataFrame, min_places: int) -> DataFrame:
    """The leaves of ``placed`` (row, at, leaf, before, behind) that stand in ever new surroundings, as a stored table."""
    moving, known = materialize(placed.select("leaf").limit(0), "leaves"), 0
    while True:
        marked = placed.join(moving.withColumn("gone", F.lit(True)), "leaf", "left").withColumn("gone", F.col("gone").isNotNull())

        for side, step in (("before", 1), ("behind", -1)):
            # Past lines that are gone, the neighbour is that of the last of them.
            order = Window.partitionBy("row").orderBy(F.col("at") * step)
            hidden = F.coalesce((F.lag("at").over(order) == F.col("at") - step) & F.lag("gone").over(order), F.lit(False))
            marked = (marked.withColumn(side, F.when(~hidden, F.col(side)))
                      .withColumn(side, F.last(side, True).over(order.rowsBetween(Window.unboundedPreceding, 0))))
        sides = (marked.where(~F.col("gone") & ((F.col("before") != TEXT_END) | (F.col("behind") != TEXT_END)))
                 .select("leaf", F.posexplode(F.array("before", "behind")).alias("side", "near"))
                 .groupBy("leaf", "side", "near").count())
        met = F.when(F.col("near") != TEXT_END, F.col("count"))
        new = (sides.groupBy("leaf", "side").agg(F.sum("count").alias("places"), F.sum(met).alias("met"), F.max(met).alias("top"))
               .where((F.col("met") >= min_places) & (F.col("met") * 2 >= F.col("places")) & (F.col("top") * 2 < F.col("met"))))
        moving = materialize(moving.unionAll(new.select("leaf").distinct()), "leaves")
        if (now := moving.count()) == known:
            return moving
        known = now


def line_templates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_documents: int = 10,
                   agreement: float = 0.7) -> DataFrame:
    """Recurring templates and their places: id, at (0-based line number), template and documents (that hold it)."""
    texts = docs.select(F.col(id_col).alias("id"), _clean(F.col(text_col).cast("string")).alias("lines"))
    leaves = texts.select("id", F.monotonically_increasing_id().alias("row"),
                          F.filter(F.transform("lines", _leaf), lambda x: x.isNotNull()).alias("leaves"))
    near = lambda step: F.coalesce(F.get("leaves", F.col("at") + step), F.lit(TEXT_END))
    placed = (leaves.select("id", "row", "leaves", F.posexplode("leaves").alias("at", "leaf"))
              .select("id", "row", "at", "leaf", near(-1).alias("before"), near(1).alias("behind")))
    placed = materialize(placed, "lines")
    busy = (placed.select("leaf", "id").distinct().groupBy("leaf").count().where(F.col("count") >= min_documents).select("leaf"))
    busy = materialize(busy, "busy-leaves")
    moving = _moving_leaves(materialize(placed.join(busy, "leaf").drop("id"), "busy-lines"), min_documents)

    lines = texts.select("id", F.posexplode("lines").alias("at", "line")).withColumn("leaf", _leaf(F.col("line")))
    lines = materialize(lines.join(moving, "leaf").select("id", "at", "leaf", _masked(F.split("line", " ")).alias("tokens")), "leaf-lines")
    spots = lines.select("leaf", F.posexplode("tokens").alias("spot", "token")).groupBy("leaf", "spot", "token").count()
    fields = (spots.groupBy("leaf", "spot").agg(F.sum("count").alias("all"), F.max(F.struct("count", "token")).alias("top"))
              .select("leaf", "spot", F.when(F.col("top.count") * 2 >= F.col("all"), F.col("top.token")).otherwise(FIELD).alias("token")))
    templates = fields.groupBy("leaf").agg(F.transform(F.array_sort(F.collect_list(F.struct("spot", "token"))),
                                                       lambda x: x["token"]).alias("template"))
    same = F.size(F.filter(F.zip_with("tokens", "template", lambda a, b: a == b), lambda x: x))
    fixed = F.size(F.filter("template", lambda x: x != FIELD))
    # Stored, since Spark splits a busy leaf's lines only if the other side of the join isn't aggregated in the same stage.
    templates = materialize(templates.where(fixed * 2 >= F.size("template")), "templates")  # rows of numbers are no template
    agreeing = lines.join(templates, "leaf").where(same >= agreement * F.size("tokens")).select("leaf", "id", "at", "template")
    agreeing = materialize(agreeing, "template-lines")
    counted = (agreeing.select("leaf", "id").distinct().groupBy("leaf").agg(F.count("*").alias("documents"))
               .where(F.col("documents") >= min_documents))
    counted = materialize(counted, "template-documents")
    return agreeing.join(counted, "leaf").select("id", "at", F.concat_ws(" ", "template").alias("template"), "documents")


def drop_template_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, min_documents: int = 10,
                        agreement: float = 0.7) -> DataFrame:
    """The documents without their boilerplate lines, and ``dropped_lines``, how many each lost.

    Keeps all rows and columns; only the text changes, and only by whole lines. Blank lines
    stay. Null texts stay null. Rows that share an id count as one document and lose the
    same lines; rows with a null id lose none. A column named ``dropped_lines`` is replaced.
    """
    found = line_templates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, min_documents=min_documents, agreement=agreement)
    gone = found.groupBy("id").agg(F.collect_set("at").alias("places"))
    gone = gone.hint("merge").alias("gone")  # it grows with the documents, so it is never broadcast, whatever its size today
    text, places = F.col(f"docs.`{text_col}`"), F.col("gone.places")
    left = F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(places, i))
    kept = F.when(places.isNull(), text).otherwise(F.array_join(left, "\n")).alias(text_col)
    return (docs.alias("docs").join(gone, F.col(f"docs.`{id_col}`") == F.col("gone.id"), "left")
            .select(*[kept if c == text_col else F.col(f"docs.`{c}`") for c in docs.columns if c != "dropped_lines"],
                    F.when(places.isNull(), 0).otherwise(F.size(places)).alias("dropped_lines")))
