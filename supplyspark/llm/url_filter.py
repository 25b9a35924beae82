"""URL filtering: a list of blocked addresses and rules for whole sites.

A blocked Bloom filter of the listed canonical URLs lets pages that cannot be
on the list pass without a shuffle; possible hits meet the list in an exact
hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyspark.llm.bloom import DEFAULT_BLOCKS, look_up
from supplyspark.llm.text import lower_ascii


@dataclass(frozen=True)
class SiteRule:
    """Allows or blocks a host with its subdomains, for paths that begin with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def _after_scheme(url: Column) -> Column:
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))


def url_host(url: Column) -> Column:
    """Host (with port, if any) in lower case; empty without `://`, NULL for NULL."""
    return lower_ascii(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty without `://`, NULL for NULL."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def canonical_url(url: Column) -> Column:
    """What addresses of one page share: no scheme, `www.`, fragment or last slash; host in lower case."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)?", 1)
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""), query)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: list[SiteRule],
               blocks: int = DEFAULT_BLOCKS) -> DataFrame:
    """Verdict for every row of `pages` (page_id, url): page_id, host, path, rule, listed, verdict.

    `listed` has the blocked addresses in its column `url`; repeats and NULLs
    there change nothing.  The fitting rule with the longest name decides; equally long ones
    go by their order in `rules`.  Without a fitting rule a page is blocked if its canonical URL is
    listed, else allowed.  A URL that is NULL or has no `://` has an empty host
    and path, fits no rule and is never listed.  Repeated rows stay; other columns are ignored.
    """
    keys = listed.where(url_host(F.col("url")) != "").select(canonical_url(F.col("url")).alias("address")).distinct()
    parts = pages.select(
        "page_id",
        F.coalesce(url_host(F.col("url")), F.lit("")).alias("host"),
        F.coalesce(url_path(F.col("url")), F.lit("")).alias("path"),
        F.when(url_host(F.col("url")) != "", canonical_url(F.col("url"))).alias("address"))
    checked = look_up(parts, "address", keys.withColumn("found", F.lit(True)), blocks).withColumn(
        "listed", F.coalesce("found", F.lit(False)))
    rule, ruling = F.lit(None).cast("string"), F.when(F.col("listed"), "block").otherwise("allow")
    for r in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, ruling = F.when(fits, r.name).otherwise(rule), F.when(fits, r.verdict).otherwise(ruling)
    return checked.select("page_id", "host", "path", rule.alias("rule"), ruling.alias("verdict"), "listed")
