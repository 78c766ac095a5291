"""Allow and block decisions for web pages, by rules and by what their addresses lead to.

Rules decide for hosts and path prefixes. Pages that no rule fits take the decision of the pages they are equivalent to: those
that redirects and canonical links connect, over any number of steps. An allowed page among them outweighs blocked ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from lakeworks.llm.components import linked_groups
from lakeworks.llm.exact_dedup import LOWER, UPPER
from lakeworks.llm.storage import stored

# Query parameters that tell where a visitor came from, not which page is meant.
TRACKING = r"(?:utm_[^=&]*|gclid|fbclid|ref)"

_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"
_REST = r"(?s)^.*?://[^/?#]*[^?#]*\?([^#]*)"
# Every pattern below reads a page in one pass: where an end is missing, it takes all that follows.
_NOT_MARKUP = r"(?is)<!--(?:-?>|.*?(?:--!?>|\z))|<(script|style|template|textarea|title)\b.*?(?:</\1\b|\z)"
_TAG = r"(?i)<(?:link|meta|base)(?=[\s/])[^>]*+"
_ATTRIBUTE = r"""(?<![^\s/"'])([^\s/>"'=]++)\s*+=\s*+("[^"]*+|'[^']*+|[^\s"'>][^\s>]*+)"""
_REFRESH = r"""(?is)^[\s\d.]*+[;,\s]\s*+(?:url\s*+=\s*+)?["']?([^"']++)"""


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def attribute(tag: Column, name: str) -> Column:
    """The value of a tag's first attribute of that name, with its ampersands decoded; null if there is none."""
    names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(1)), F.lower)
    value = F.get(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(2)), F.array_position(names, name).cast("int") - 1)
    return F.regexp_replace(F.regexp_replace(value, "^[\"']", ""), "(?i)&(?:amp|#0*38|#x0*26);", "&")


def host(url: str | Column) -> Column:
    """The lower-cased part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST, 1), UPPER, LOWER)


def path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PATH, 1)


def without_dots(path: Column) -> Column:
    """A path in which ``.`` and ``..`` are followed, as browsers do before they ask for a page."""
    parts = F.split(path, "/")
    last = F.element_at(parts, -1)

    def follow(done: Column, part: Column) -> Column:
        # The first part is the empty one before the leading slash and always stays.
        return (F.when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                .when(part == ".", done).otherwise(F.concat(done, F.array(part))))

    followed = F.array_join(F.aggregate(F.slice(parts, 2, F.size(parts)), F.array(F.lit("")), follow), "/")
    folder = F.when(last.isin(".", ".."), F.concat(followed, F.lit("/"))).otherwise(followed)
    return F.when(path.rlike(r"/\.\.?(?:/|\z)"), folder).otherwise(path)


def address(url: str | Column) -> Column:
    """A URL without scheme, fragment, tracking parameters and dots in its path; null for a text that is no URL."""
    query = F.regexp_replace(F.regexp_extract(url, _REST, 1), rf"(?i)(?<=^|&){TRACKING}=[^&]*(?:&|$)", "")
    query = F.regexp_replace(query, "&$", "")
    whole = F.concat(host(url), F.when(path(url) == "", "/").otherwise(without_dots(path(url))),
                     F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))
    return F.when(host(url) != "", whole)


def absolute(link: Column, page_url: Column) -> Column:
    """The URL that a link on a page leads to; null where either is missing or the link stays on the page."""
    origin = F.regexp_extract(page_url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(path(page_url), r"(?s)^(.*/)", 1)

    def resolved(link: Column) -> Column:
        return (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
                .when(link.startswith("//"), F.concat(F.lit("http:"), link))
                .when(link.startswith("/"), F.concat(origin, link))
                .when(link.startswith("?"), F.concat(origin, path(page_url), link))
                .when(link != "", F.concat(origin, F.when(folder == "", "/").otherwise(folder), link)))

    return once(F.regexp_replace(F.trim(F.translate(link, "\t\r\n", "")), "#.*", ""), resolved)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The addresses that each page names as its canonical one or redirects to: ``page``, ``target``.

    Links are resolved against the page's ``base`` element, else its URL. Those in comments and scripts don't count. A tag ends
    at its first ``>``, in a quoted value too.
    """
    tags = F.regexp_extract_all(F.regexp_replace(html_col, _NOT_MARKUP, " "), F.lit(_TAG), F.lit(0))
    found = pages.select(F.col(url_col).alias("url"), tags.alias("tags")).where("size(tags) > 0 AND url IS NOT NULL")

    def values(tag_name: str, value) -> Column:
        return F.array_compact(F.transform(F.filter("tags", lambda t: F.lower(F.substring(t, 2, 4)) == tag_name), value))

    canonical = values("link", lambda t: F.when(
        F.array_contains(F.split(F.lower(attribute(t, "rel")), r"\s+"), "canonical"), attribute(t, "href")))
    refresh = values("meta", lambda t: F.when(
        F.lower(F.trim(attribute(t, "http-equiv"))) == "refresh", F.regexp_extract(attribute(t, "content"), _REFRESH, 1)))
    base = F.get(values("base", lambda t: attribute(t, "href")), F.lit(0))
    links = found.select("url", base.alias("base"), F.explode(F.concat(canonical, refresh)).alias("link"))
    start = F.coalesce(absolute(F.col("base"), F.col("url")), "url")
    target = once(once(start, lambda url: absolute(F.col("link"), url)), address)
    return links.select(address("url").alias("page"), target.alias("target")).where("page IS NOT NULL AND target IS NOT NULL")


def rules_of_hosts(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each distinct ``host``, the ``rules`` of it and its parent domains, the longest first.

    ``rules`` has ``host``, ``path`` and ``verdict``.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    one = F.struct((-F.length(F.concat(rules["host"], rules["path"]))).alias("order"), (-F.length(rules["host"])).alias("then"),
                   rules["verdict"], rules["path"], F.concat(rules["host"], rules["path"]).alias("rule"))
    domains = hosts.select("host", F.explode(parents).alias("domain"))
    return (domains.join(rules, domains["domain"] == rules["host"])
            .groupBy(domains["host"]).agg(F.array_sort(F.collect_list(one)).alias("rules")))


def judge_urls(pages: DataFrame, rules: DataFrame, links: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every page: ``allow`` or ``block``.

    ``rules`` has ``host``, ``path`` and ``verdict``; a rule fits its host and all subdomains where the path starts with the
    rule's, and the longest one wins. ``links`` has the addresses ``page`` and ``target``, as ``page_links`` gives them.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. Without a rule, a page is
    allowed if an equivalent page is allowed by a rule, else blocked if one is blocked, else allowed. A null or malformed URL has
    an empty host and path and no equivalents.
    """
    urls = pages.select(F.col(id_col).alias("id"), host(url_col).alias("host"), path(url_col).alias("path"),
                        address(url_col).alias("address"))
    by_host = rules_of_hosts(urls.select("host").distinct(), rules)
    fits = F.element_at(F.filter("rules", lambda r: F.col("path").startswith(r["path"])), 1)
    ruled = stored(urls.join(by_host, "host", "left").withColumn(
        "fit", F.when(F.exists("rules", lambda r: F.col("path").startswith(r["path"])), fits)).select(
        "id", "host", "path", "address", "fit.rule", F.col("fit.verdict").alias("ruled")), "ruled-urls")
    roots = linked_groups(links, "page", "target").withColumnRenamed("node", "address")
    # Rows without an address have no equivalents, and would all meet in one task of the joins.
    placed = (ruled.where("address IS NOT NULL").join(roots, "address", "left")
              .withColumn("group", F.coalesce("root", "address")))
    # The smallest verdict is allow, so it takes precedence.
    decided = placed.where("ruled IS NOT NULL").groupBy("group").agg(F.min("ruled").alias("passed_on"))
    judged = placed.join(decided, "group", "left").unionByName(ruled.where("address IS NULL"), allowMissingColumns=True)
    return judged.select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", "passed_on", F.lit("allow")).alias("verdict"))
