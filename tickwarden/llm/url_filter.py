"""URL filtering that follows redirects and canonical links, using only DataFrame operations.

Addresses connected in either direction by redirects or canonical links are aliases of the same page. A
block rule on one propagates to the others, unless an allow rule matches the alias itself. Crawls rarely
record common redirects, such as from `www.` to the bare host, so those are inferred by URL normalization.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwarden.operators.joins import null_safe_join
from tickwarden.operators.projection import union_by_name, with_columns_once
from tickwarden.workspace import IterationCheckpointer, materialize

URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Comments and scripts are matched only so that tags inside them are skipped.
HEAD_TAGS = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
CANONICAL_TAG = r"""(?is)^link(?=.*\srel\s*+=\s*+["']?canonical\b)"""
CANONICAL_TARGET = r"""(?i)\shref\s*+=\s*+["']?\s*+([^"'\s]*)"""
REFRESH_TAG = r"""(?is)^meta(?=.*\shttp-equiv\s*+=\s*+["']?refresh\b)"""
REFRESH_TARGET = r"""(?i)[;,]\s*+url\s*+=\s*+["']?([^"'\s]*)"""
# URL parts that sites commonly strip via redirects: host prefixes, index pages, trailing slashes, tracking parameters.
URL_NORMALIZATION_RULES = {
    r"^(?:www|m)\.(?=[^/]*\.)": "",
    r"(?<=[?&])(?:utm_[a-z]++|fbclid|gclid)=[^&]*+&?": "",
    r"[?&]\z": "",
    r"^([^?]*/)index\.html?(?=\?|\z)": "$1",
    r"^([^/]*+/[^?]+)/(?=\?|\z)": "$1",
}


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules as a DataFrame, from pairs such as `("block", "example.com/en/")`."""
    rows = [F.lit([action, *rule.partition("/")]) for action, rule in rules]
    rules_df = spark.range(0, 1, 1, 1).select(
        F.explode(F.array(*rows).cast("array<array<string>>")).alias("rule")
    )
    return rules_df.selectExpr(
        "rule[0] AS action", "rule[1] AS host", "rule[2] || rule[3] AS path"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each row of `pages` (`page_id`, `url`, `html`).

    A rule (`action`, `host`, `path`) matches URLs on its host or any subdomain by path prefix. The longest
    match takes precedence, and `allow` wins ties. Rules with a null field or an unknown action are ignored.
    Links come from canonical and meta refresh tags, and from the crawler's `redirects` (`url`, `target`).

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `alias_group` (the minimum address among the
    aliases) and `blocked_alias` (the address from which a block was inherited). There is one output row per
    input row, including duplicates. A URL that is null or lacks `://` has an empty host and path and no
    aliases, and is allowed. Null HTML has no links.
    """
    parsed_pages = materialize(
        pages.select(
            "page_id", "url", _extract_references(F.col("html")).alias("references")
        )
    )
    links = _resolve_references(
        parsed_pages.select("url", F.explode("references").alias("reference"))
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("url", "target"))
    links = materialize(links)

    # Include all link endpoints: an uncrawled address can still be blocked or connect other aliases.
    endpoints = links.selectExpr("explode(array(url, target)) AS url").distinct()
    urls = union_by_name(
        [parsed_pages.selectExpr("page_id", "url", "true AS is_page"), endpoints]
    )
    urls = urls.select(
        "page_id",
        "is_page",
        _host("url"),
        _path("url"),
        _address("url").alias("address"),
    )
    urls_with_rules = null_safe_join(
        urls,
        _find_best_matching_rules(urls.select("host", "path").distinct(), rules),
        ["host", "path"],
    )

    inferred_redirects = urls.select("address", _normalize_address(F.col("address")))
    groups = find_alias_groups(
        links.select(_address("url"), _address("target")).union(inferred_redirects)
    )
    urls_with_groups = null_safe_join(urls_with_rules, groups, ["address"]).withColumn(
        "alias_group", F.coalesce("alias_group", "address")
    )
    urls_with_groups = materialize(urls_with_groups)
    blocked_groups = (
        urls_with_groups.filter("action = 'block'")
        .groupBy("alias_group")
        .agg(F.min("address").alias("blocked_alias"))
    )
    return null_safe_join(
        urls_with_groups.filter("is_page"), blocked_groups, ["alias_group"]
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "alias_group",
        "if(action IS NULL, blocked_alias, NULL) AS blocked_alias",
    )


def find_alias_groups(edges: DataFrame) -> DataFrame:
    """Find the connected components of `edges`, a DataFrame with two address columns.

    Maps each `address` to `alias_group`, the minimum address in its component. The minimum itself gets no row.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so a chain converges in a logarithmic
    number of iterations. To limit skew, a high-degree node's neighbours are combined only in partial
    aggregates and in joins that Spark can split.
    """
    links = edges.toDF("one", "other").filter("one != other")
    links = links.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    ).distinct()
    checkpointer = IterationCheckpointer(edges.sparkSession, "aliases")
    while True:
        links = checkpointer.save(links)
        endpoints = links.selectExpr(
            "stack(2, node, true, parent, false) AS (node, is_child)"
        )
        node_flags = endpoints.groupBy("node").agg(
            F.expr("count(*) > 1 AND bool_or(is_child) AS is_inner")
        )
        if node_flags.filter("is_inner").isEmpty():
            return links.toDF("address", "alias_group")

        min_parents = links.groupBy(F.col("node").alias("parent")).agg(
            F.min("parent").alias("lowest")
        )
        links = null_safe_join(links, min_parents, ["parent"]).selectExpr(
            "node", "coalesce(lowest, parent) AS parent"
        )
        min_parents = links.groupBy("node").agg(F.min("parent").alias("lowest"))
        links_with_min = null_safe_join(links, min_parents, ["node"])
        links = links_with_min.selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        ).distinct()


def _find_best_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `action` for each `host` and `path` that matches at least one rule.

    Both steps are equi-joins, first on host suffixes and then on path prefixes of the lengths used by
    that domain's rules, so the cost per URL stays the same even with millions of rules.
    """
    rules = rules.filter(
        "action IN ('allow', 'block') AND host != '' AND path IS NOT NULL"
    )
    rules = rules.groupBy(
        _ascii_lower(F.col("host")).alias("domain"), F.col("path").alias("prefix")
    )
    rules = materialize(rules.agg(F.min("action").alias("action")))
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    suffixes = f"array_distinct(transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels)))"
    domain_matches = null_safe_join(
        host_paths.selectExpr("*", f"explode({suffixes}) AS domain"),
        prefix_lengths,
        ["domain"],
        "inner",
    )
    prefixes = "transform(filter(lengths, n -> n <= length(path)), n -> left(path, n))"
    candidates = domain_matches.selectExpr(
        "host", "path", "domain", f"explode({prefixes}) AS prefix"
    )
    matches = null_safe_join(
        candidates, rules, ["domain", "prefix"], "inner"
    ).withColumn("rule", F.concat("domain", "prefix"))
    best_matches = matches.groupBy("host", "path").agg(
        F.expr("min(struct(-length(rule), action, rule)) AS best")
    )
    return best_matches.select("host", "path", "best.rule", "best.action")


def _extract_references(html: Column) -> Column:
    """Extract the unresolved target URLs from a page's canonical and meta refresh tags."""

    def extract_target(tag: Column) -> Column:
        canonical = F.when(
            tag.rlike(CANONICAL_TAG), F.regexp_extract(tag, CANONICAL_TARGET, 1)
        )
        raw_target = canonical.when(
            tag.rlike(REFRESH_TAG), F.regexp_extract(tag, REFRESH_TARGET, 1)
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.filter(
        F.transform(F.regexp_extract_all(html, F.lit(HEAD_TAGS)), extract_target),
        lambda target: target != "",
    )


def _resolve_references(references: DataFrame) -> DataFrame:
    """Resolve each `reference` against its `url`, returning `url` and the absolute `target`."""
    reference = F.col("reference")
    base_path = _path("url")
    ref_path, query_and_fragment = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(base_path, r"(?s)^(.*)/", 1)
    path = F.when(ref_path == "", base_path).when(ref_path.startswith("/"), ref_path)
    path = F.regexp_replace(
        path.otherwise(F.concat(base_dir, F.lit("/"), ref_path)), r"(/\.\.?)\z", "$1/"
    )
    normalized_path = F.expr("""aggregate(
        split(substr(path, 2), '/'),
        CAST(array() AS array<string>),
        (kept, part) -> CASE part
            WHEN '.' THEN kept
            WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 0))
            ELSE array_append(kept, part) END,
        kept -> '/' || array_join(kept, '/'))""")
    same_host_url = F.concat(
        F.lit("http://"), _host("url"), normalized_path, query_and_fragment
    )
    target = (
        F.when(reference.rlike("^(?i)https?://"), reference)
        .when(reference.startswith("//"), F.concat(F.lit("http:"), reference))
        .when(~reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), same_host_url)
    )
    return with_columns_once(references, path=path).select(
        "url", target.alias("target")
    )


def _host(url_col: str) -> Column:
    return _ascii_lower(_url_part(url_col, 1)).alias("host")


def _path(url_col: str) -> Column:
    return _url_part(url_col, 2).alias("path")


def _address(url_col: str) -> Column:
    """Build the key that identifies a page from its host, path and query. Return null if there is no host."""
    path = F.coalesce(F.nullif(_path(url_col), F.lit("")), F.lit("/"))
    return F.concat(F.nullif(_host(url_col), F.lit("")), path, _url_part(url_col, 3))


def _normalize_address(address: Column) -> Column:
    for pattern, replacement in URL_NORMALIZATION_RULES.items():
        address = F.regexp_replace(address, pattern, replacement)
    return address


def _url_part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url_col, F.lit("")), URL_PARTS, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())
