"""Remove boilerplate lines repeated across a site's pages, such as menus, footers and notices.

Line frequency is computed per host, as the fraction of that host's pages containing the line. A
small site's footer is therefore removed even though it is rare in the corpus, while a sentence that
many sites quote once is kept.

Rows are deduplicated by ``doc_id`` and null ids are dropped (see ``deduplicate_by_id``). Texts are
never truncated, extra columns cause no name collisions, and empty input yields an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    btrim,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    lit,
    lower,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_parse_url,
    when,
    xxhash64,
)

from dimledger.functions.columns import quoted_col, struct_of
from dimledger.llm.corpus import join_by_id, deduplicate_by_id
from dimledger.operators.skew import Lookup
from dimledger.session import materialize


def extract_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def find_boilerplate(
    docs: DataFrame,
    host: str = "source",
    ratio: float = 0.01,
    min_pages: int = 5,
    copies_once: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and zero-based ``line_numbers`` for documents with boilerplate lines.

    Lines are split on line feeds, trimmed, and compared by 64-bit hash. A line counts at most once
    per page. Blank lines are never boilerplate. Pages with null or empty text count towards their
    host's total, and pages with a null host are grouped as a single host.

    Args:
        host: Name of the column that identifies a page's site; see ``extract_host``.
        ratio: A line is boilerplate if it appears on more than this fraction of its host's pages.
        min_pages: Minimum number of pages the line must also appear on. Prevents hosts with few
            pages from losing every line.
        copies_once: Count a host's pages with identical text as one page. Use this on input that is
            not yet deduplicated, or every copy of a heavily duplicated article loses all its lines.
    """
    return _find_boilerplate_lines(
        deduplicate_by_id(docs), host, ratio, min_pages, copies_once
    )


def remove_boilerplate(
    docs: DataFrame,
    host: str = "source",
    ratio: float = 0.01,
    min_pages: int = 5,
    copies_once: bool = False,
) -> DataFrame:
    """Remove the lines flagged by ``find_boilerplate``, keeping all documents and columns.

    Texts without boilerplate, including nulls, are unchanged. All-boilerplate texts become empty.
    """
    pages = deduplicate_by_id(docs)
    boilerplate = _find_boilerplate_lines(pages, host, ratio, min_pages, copies_once)
    joined = join_by_id(
        pages.select("doc_id", struct_of(docs.columns).alias("page")),
        boilerplate,
        "left",
    )
    has_boilerplate = col("line_numbers").isNotNull()
    joined = joined.withColumn(
        "lines", when(has_boilerplate, _split_lines(quoted_col("page", "text")))
    )
    content_indices = array_except(sequence(lit(0), size("lines") - 1), "line_numbers")
    content = array_join(transform(content_indices, lambda i: get("lines", i)), "\n")
    cleaned_text = when(has_boilerplate, content).otherwise(quoted_col("page", "text"))
    return joined.select(
        col("page").withField("text", cleaned_text).alias("page")
    ).select("page.*")


def _find_boilerplate_lines(
    pages: DataFrame, host: str, ratio: float, min_pages: int, copies_once: bool
) -> DataFrame:
    line_hashes = transform(
        _split_lines(col("text")), lambda x: xxhash64(btrim(x, lit(" \t\r")))
    )
    pages = pages.select("doc_id", "text", xxhash64(quoted_col(host)).alias("site"))
    lines = pages.select(
        "doc_id", "site", posexplode(line_hashes).alias("number", "line")
    )
    hashed_pages = pages.select(
        "site", xxhash64("text"), array_distinct(line_hashes).alias("lines")
    )
    if copies_once:
        hashed_pages = materialize(hashed_pages.distinct())
    frequent_lines = materialize(
        # With a plain explode, Spark would hash the lines a second time to filter out empty arrays.
        hashed_pages.select("site", explode_outer("lines").alias("line"))
        .where(col("line") != xxhash64(lit("")))
        .groupBy("site", "line")
        .agg(count("*").alias("pages"))
        .where(col("pages") >= min_pages)
    )
    host_totals = Lookup(
        hashed_pages.groupBy("site").agg(count("*").alias("total")), ["site"]
    )
    boilerplate = host_totals.join(frequent_lines, "inner").where(
        col("pages") / col("total") > ratio
    )
    return (
        Lookup(boilerplate.select("site", "line"), ["site", "line"])
        .join(lines, "left_semi")
        .groupBy("doc_id")
        .agg(sort_array(collect_list("number")).alias("line_numbers"))
    )


def _split_lines(text: Column) -> Column:
    return split(text.cast("string"), "\n")
