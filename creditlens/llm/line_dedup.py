"""Remove boilerplate: lines that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import BLANKS, free_name, read_table, scratch, text_or_empty


def _lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def boilerplate_lines(docs: DataFrame, host_col: str, id_col: str, text_col: str, max_share: float,
                      min_pages: int) -> tuple[DataFrame, DataFrame]:
    """The lines of each page as keys, and the keys that too large a share of a host's pages have."""
    keys = F.array_distinct(F.transform(F.filter(_lines(text_col), lambda x: F.btrim(x, F.lit(BLANKS)) != ""), _line_key))
    host = F.xxhash64(F.col(host_col).isNull(), F.col(host_col))
    pages = scratch(docs.select(host.alias("host"), F.col(id_col).alias("id"), keys.alias("keys")), "line-dedup-keys")
    lines = pages.select("host", "id", F.explode("keys").alias("line"))
    totals = pages.groupBy("host").agg(F.count("*").alias("pages"))
    common = lines.groupBy("host", "line").agg(F.count("*").alias("having")).filter(F.col("having") >= min_pages)
    common = common.join(totals, "host").filter(F.col("having") > F.col("pages") * max_share).select("host", "line")
    return lines, scratch(common, "line-dedup-common")


def drop_boilerplate(docs: DataFrame, host_col: str = "host", id_col: str = "page_id", text_col: str = "text",
                     max_share: float = 0.1, min_pages: int = 5) -> DataFrame:
    """The table with its boilerplate lines removed from the text; all columns and rows stay.

    A line goes if more than ``max_share`` of the host's pages have it, and at
    least ``min_pages``.  Lines are compared without the blanks around them, and
    a page counts once however often it has the line.  Blank lines stay.

    Pages without a host count as one site.  A null text stays null; a text
    whose every line is boilerplate becomes empty.  Rows with a repeated id lose
    the lines that any of them loses.  Only keys of lines are shuffled by host
    and line, each counted before the shuffle; texts are shuffled once, by id.
    """
    lines, common = boilerplate_lines(docs, host_col, id_col, text_col, max_share, min_pages)
    gone, key = free_name(docs, "_gone"), free_name(docs, "_page")
    losses = (lines.join(common, ["host", "line"], "left_semi").groupBy(F.col("id").alias(key))
              .agg(F.collect_set("line").alias(gone)))
    kept = F.array_join(F.filter(_lines(text_col), lambda x: ~F.array_contains(gone, _line_key(x))), "\n")
    text = F.when(F.col(gone).isNull() | F.col(text_col).isNull(), F.col(text_col)).otherwise(kept)
    return (docs.join(losses, docs[id_col] == losses[key], "left")
            .select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns]))


def page_lines(html: str) -> Column:
    """The text of a page with one line for each block element; scripts and styles are left out."""
    bare = F.regexp_replace(F.col(html), r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    lines = F.regexp_replace(bare, r"(?i)</?(p|div|li|ul|ol|nav|h[1-6]|tr|td|th|table|article|section|header|footer|br|title|body|head)\b[^>]*>", "\n")
    plain = F.regexp_replace(lines, r"<[^>]*>", "")
    return F.btrim(F.regexp_replace(plain, r"\s*\n\s*", "\n"), F.lit(BLANKS))


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Text of every web page, without the lines that over a tenth of its host's pages repeat."""
    host = F.lower(F.regexp_extract(F.col("url"), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = read_table(spark, root, "pages").select(
        "page_id", F.when(host != "", host).alias("host"), page_lines("html").alias("text"))
    pages = scratch(pages.withColumn("lines_before", F.size(_lines("text")).cast("long")), "page-text")
    after = F.when(F.col("text") == "", 0).otherwise(F.size(_lines("text"))).cast("long")
    return drop_boilerplate(pages).select("page_id", "host", "text", "lines_before", after.alias("lines_after"))
