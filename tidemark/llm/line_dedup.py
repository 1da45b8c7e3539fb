"""Removes lines that a site repeats on many of its pages, with DataFrame functions only.

A line is boilerplate on its site if the share of the site's pages that hold it is above a ratio. The
measure is relative to the site, so a site with few pages and one with millions are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import fresh_name, table


def drop_site_lines(pages: DataFrame, lines: str, site: str, ratio: float = 0.1, least_pages: int = 2) -> DataFrame:
    """``pages`` with the boilerplate removed from its column ``lines``, an array of strings.

    A line goes if over ``ratio`` of its site's pages and at least ``least_pages`` pages hold it; lines
    are compared without the spaces around them, and every repeat in a page goes too. Blank lines stay.
    Rows with a NULL site keep their lines, and NULL lines stay NULL. Pages of a site with the same lines count
    as one page, so a copied page keeps its text.

    At most (mean lines per page) / ``ratio`` lines of a site can pass the ratio, so each site's list
    is short whatever its size. Lines are counted by 64-bit hash before any text moves.
    """
    keys = F.transform(F.col(lines), lambda x: F.xxhash64(F.trim(x)))
    host, boiler = fresh_name(pages.columns, "_site"), fresh_name(pages.columns, "_boilerplate")
    seen = pages.select(F.col(site).alias(host), F.array_distinct(F.filter(keys, lambda k: k != F.xxhash64(F.lit("")))).alias("keys")) \
        .where(F.col(host).isNotNull()).distinct()
    totals = seen.groupBy(host).agg(F.count("*").alias("total")).where(F.col("total") >= least_pages)
    counts = seen.select(host, F.explode("keys").alias("key")).groupBy(host, "key").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= least_pages)
    common = counts.join(totals, host).where(F.col("n") > ratio * F.col("total")) \
        .groupBy(host).agg(F.collect_list("key").alias(boiler))
    kept = F.when(F.col(boiler).isNull(), F.col(lines)).otherwise(
        F.filter(F.col(lines), lambda x: ~F.array_contains(boiler, F.xxhash64(F.trim(x)))))
    return pages.join(common, F.col(site) == F.col(host), "left").withColumn(lines, kept).select(*pages.columns)


# Elements of HTML that begin and end a line. Others, such as <b> and <a>, stand inside one.
BLOCKS = ("address|article|aside|blockquote|body|br|caption|dd|details|dialog|div|dl|dt|fieldset|figcaption|figure|footer|form|"
          "h[1-6]|head|header|hr|html|legend|li|main|menu|nav|ol|option|p|pre|section|select|summary|table|tbody|td|textarea|tfoot|th|thead|title|tr|ul")
ENTITIES = {"&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&apos;": "'", "&nbsp;": " ", "&amp;": "&"}


def html_lines(html: Column) -> Column:
    """The visible text of a web page as lines, broken at line ends and block elements; NULL has none.

    Tags inside a line and comments go without a break, and the entities of ENTITIES are decoded.
    """
    def shown(line: Column) -> Column:
        plain = F.when(F.contains(line, F.lit("<")), F.regexp_replace(line, "<[^>]*>", "")).otherwise(line)
        decoded = plain
        for entity, character in ENTITIES.items():
            decoded = F.replace(decoded, F.lit(entity), F.lit(character))
        return F.trim(F.when(F.contains(plain, F.lit("&")), decoded).otherwise(plain))

    text = F.coalesce(html, F.lit(""))
    text = F.when(F.contains(text, F.lit("<!--")), F.regexp_replace(text, "(?s)<!--.*?-->", "")).otherwise(text)
    breaks = rf"(?is)<(?:script|style)\b.*?</(?:script|style)\s*>|</?(?:{BLOCKS})(?:[\s/][^>]*)?>|\n"
    return F.array_remove(F.transform(F.split(text, breaks), shown), "")


def clean_documents(docs: DataFrame, ratio: float = 0.1, least_pages: int = 2) -> DataFrame:
    """``docs`` without the lines that their ``source`` repeats; ``n_chars`` follows the text."""
    lines = fresh_name(docs.columns, "_lines")
    cut = drop_site_lines(docs.withColumn(lines, F.split("text", "\n")), lines, "source", ratio, least_pages)
    return cut.withColumn("text", F.array_join(lines, "\n")).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def clean_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its host repeats, and how many went."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), html_lines(F.col("html")).alias("lines")) \
        .withColumn("n_lines", F.size("lines").cast("long"))
    cut = drop_site_lines(pages, "lines", "host")
    return cut.select("page_id", "host", "n_lines", (F.col("n_lines") - F.size("lines")).alias("n_dropped"),
                      F.array_join("lines", "\n").alias("text"))
