"""Classify URLs as allowed or blocked using rules, falling back to the purity of their path template."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumavec.functions.binding import ColumnOrName, as_column
from lumavec.llm.url_templates import TemplateSettings, learn_templates, path_shape
from lumavec.operators.joins import join_many_to_one
from lumavec.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: ColumnOrName) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased (empty if absent)."""
    return F.translate(_extract_url_part(url, 1), _UPPER_CASE, _UPPER_CASE.lower())


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def contains_keyword(url: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Check whether any lowercase keyword matches a whole alphabetic token in the URL. Used as a weak label."""
    return F.arrays_overlap(F.split(F.lower(url), "[^a-z]+"), F.lit(list(keywords)))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | DataFrame,
    bad: Column | None = None,
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Return ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``(page_id, url)`` row.

    ``rules`` maps a host and path prefix, such as ``example.org/ads/``, to ``allow`` or ``block``. A rule
    matches its host and all subdomains. The longest matching rule wins, with ties broken by the
    longer host. A URL that matches no rule is blocked if its template is rejected.

    A mapping compiles to a single expression and suits up to hundreds of rules. Pass larger rule sets,
    of any size, as a ``(rule, verdict)`` DataFrame. Its null rules are ignored, and a rule listed with
    both verdicts resolves to ``block``.

    Templates are learned from the rule verdicts and, where no rule matches, from ``bad``: a nullable
    boolean expression over ``pages`` that may be noisy.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows are each counted and
    get the same verdict. Extra columns are ignored, and empty input produces empty output.
    """
    if not _has_known_verdicts(rules):
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    label = (F.lit(None) if bad is None else bad).cast("boolean")
    urls = pages.select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        label.alias("bad"),
    )
    urls = (
        _join_rules(urls, rules)
        if isinstance(rules, DataFrame)
        else urls.withColumn("ruling", _match_longest_rule(rules))
    )
    urls = urls.withColumn("shape", path_shape(F.col("path"), settings))
    urls = urls.withColumn("bad", F.coalesce(F.col("ruling.verdict") == BLOCK, "bad"))

    joined = join_many_to_one(
        urls,
        learn_templates(urls, settings),
        ["host", "shape"],
        "inner",
        salt=F.col("page_id"),
    )
    verdict = F.coalesce(
        "ruling.verdict", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(as_column(url), F.lit("")), _HOST_AND_PATH, group
    )


def _has_known_verdicts(rules: Mapping[str, str] | DataFrame) -> bool:
    if isinstance(rules, DataFrame):
        return rules.filter(
            F.isnull("verdict") | ~F.col("verdict").isin(ALLOW, BLOCK)
        ).isEmpty()
    return set(rules.values()) <= {ALLOW, BLOCK}


def _join_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching rule from a rules table as ``ruling``, using only equi-joins.

    Each path is truncated only to the prefix lengths found in the rules for its host's domains,
    which avoids comparing it with every rule of a domain, however many there are.
    """
    domain = F.lower(F.substring_index("rule", "/", 1))
    rule_struct = F.struct(
        F.length("rule").alias("length"),
        F.length(domain).alias("host_length"),
        "verdict",
        "rule",
    )
    grouped_rules = rules.dropna(subset="rule").groupBy(
        domain.alias("domain"), F.regexp_extract("rule", "(?s)/.*", 0).alias("prefix")
    )
    unique_rules = materialize(grouped_rules.agg(F.max(rule_struct).alias("ruling")))
    prefix_lengths = materialize(
        unique_rules.groupBy("domain").agg(
            F.collect_set(F.length("prefix")).alias("cuts")
        )
    )
    max_domain_depth = (
        prefix_lengths.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    url_key = ["host", "path"]
    domains = F.transform(
        F.sequence(F.lit(1), F.lit(max_domain_depth)),
        lambda depth: _host_suffix("host", depth),
    )
    url_domains = (
        urls.select(*url_key)
        .distinct()
        .select("*", F.explode(F.array_distinct(domains)).alias("domain"))
    )
    domain_matches = join_many_to_one(
        url_domains, prefix_lengths, ["domain"], "inner", salt=F.struct(*url_key)
    )
    candidates = domain_matches.select(
        *url_key, "domain", F.explode("cuts").alias("cut")
    ).filter(F.col("cut") <= F.length("path"))
    prefixes = candidates.select(
        *url_key, "domain", F.left("path", "cut").alias("prefix")
    )
    rule_matches = join_many_to_one(
        prefixes, unique_rules, ["domain", "prefix"], "inner", salt=F.struct(*url_key)
    )
    longest_matches = materialize(
        rule_matches.groupBy(*url_key).agg(F.max("ruling").alias("ruling"))
    )
    return join_many_to_one(
        urls, longest_matches, url_key, "left", salt=F.col("page_id")
    )


def _host_suffix(host: ColumnOrName, depth: Column) -> Column:
    return F.call_function("substring_index", as_column(host), F.lit("."), -depth)


def _match_longest_rule(rules: Mapping[str, str]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda r: (-len(r), -len(r.partition("/")[0]))):
        host, slash, path = rule.partition("/")
        is_match = F.concat(F.lit("."), "host").endswith(f".{host.lower()}") & F.col(
            "path"
        ).startswith(slash + path)
        match_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule string, verdict string>")
    )
