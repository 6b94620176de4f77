"""Allow or block URLs with pattern rules, using only DataFrame operations.

Each rule has a regular expression and literal tokens that any matching URL must contain. Rules are
indexed by their least frequent token among the URLs. Distinct URLs are joined to this inverted
index by token and only the candidate regexes are evaluated, so long rule lists cost little more
than short ones. Rules are DataFrames of any size with columns `RULE_COLUMNS`; union them to combine.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from ledgerloom.operators.joins import lookup_join, skew_join
from ledgerloom.storage.workspace import materialize

RULE_COLUMNS = ("kind", "rule", "verdict", "regex", "tokens")

# Block gambling, adult, pharma and link spam sites, ad and tracking hosts, login and shopping cart
# pages, and executables. Allow reference sites, whose URLs may contain any of these keywords.
BLOCKED_PATTERNS = """
    ^casino^ ^poker^ ^betting^ ^bets^ ^jackpot^ ^adult^ ^porn^ ^xxx^ ^escort^ ^pills^ ^viagra^
    ^spam^ ^link^farm^ ||ads^ ||adserver^ ||tracker^ /click?*^affiliate^ /wp-login.php^ /wp-admin/
    ^add-to-cart= .exe^ .apk^
""".split()
ALLOWED_PATTERNS = ["||wikipedia.org/wiki/", "||wiktionary.org/wiki/"]

_SUBDOMAIN_PATTERN = r"(?:[^/?#]*?\.)??"
_TOKEN_PATTERN = "[a-z0-9]+"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from `verdict, host, path` rows, skipping rows with nulls.

    A rule matches its host and all subdomains when the URL path starts with the rule's path.
    """
    name = concat(_ascii_lower(col("host")), "path")
    host_end = lit(r"(?![^/?#])")
    host = _escape_regex(_ascii_lower(col("host")))
    path = _escape_regex(col("path"))
    regex = concat(lit(rf"\A{_SUBDOMAIN_PATTERN}"), host, host_end, path)
    # The path is a prefix match, so it may end in the middle of a URL token.
    glob = concat(name, when(col("path") != "", "*").otherwise(""))
    return _build_rules(sites, "site", name, regex, glob)


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build pattern rules from `verdict, pattern` rows, skipping rows with nulls.

    Patterns are case-insensitive and may match anywhere after the scheme. `*` matches any text, and
    `^` matches the start, the end, or one character that is not an ASCII letter or digit. A leading
    `||` anchors the pattern to the start of the host or one of its labels.
    """
    is_anchored = col("pattern").startswith("||")
    body = regexp_replace("pattern", r"\A\|\|", "")
    with_separators = replace(
        _escape_regex(body), lit(r"\^"), lit(r"(?:[^a-z0-9]|\A|\z)")
    )
    # Wrap each segment between wildcards in an atomic group to prevent backtracking.
    segments = replace(with_separators, lit(r"\*"), lit(")(?>.*?"))
    prefix = when(is_anchored, _SUBDOMAIN_PATTERN).otherwise(".*?")
    regex = concat(lit(r"(?is)\A(?>"), prefix, segments, lit(")"))
    glob = concat(when(is_anchored, "").otherwise("*"), body, lit("*"))
    return _build_rules(patterns, "pattern", col("pattern"), regex, glob)


def build_standard_rules(spark: SparkSession) -> DataFrame:
    """Build the default pattern rules for filtering out low-quality training pages."""
    by_verdict = {"block": BLOCKED_PATTERNS, "allow": ALLOWED_PATTERNS}
    rows = [
        (verdict, pattern)
        for verdict, patterns in by_verdict.items()
        for pattern in patterns
    ]
    return build_pattern_rules(create_rule_table(spark, rows, "verdict", "pattern"))


def create_rule_table(
    spark: SparkSession, rows: list[tuple[str, ...]], *columns: str
) -> DataFrame:
    """Create a small DataFrame from literals, avoiding Python workers on the executors."""
    structs = (struct(*map(lit, row)) for row in rows)
    return (
        spark.range(1, numPartitions=1).select(inline(array(*structs))).toDF(*columns)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
) -> DataFrame:
    """Return each row's id, `host, path, verdict`, and the best matching `rule` and its `kind`.

    Site rules take precedence over patterns, then longer rules, then blocking rules. If no rule
    matches, the verdict is `default`. A URL that is null or lacks `://` has an empty host and path,
    so only unanchored patterns can match it. Each row is evaluated on its full URL, regardless of
    length, even if its id is null or duplicated. No other columns are read, and empty input returns
    no rows.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, suffix = (
        regexp_extract(url, "(?s)://([^/?#]*)([^?#]*)(.*)", n) for n in (1, 2, 3)
    )
    suffix = when(url.contains("://"), suffix).otherwise(concat(lit("#"), url))
    url_parts = pages.select(
        col(id_column).alias("id"), _ascii_lower(host), path, suffix
    )
    parsed = materialize(url_parts.toDF("id", "host", "path", "rest")).withColumn(
        "address", concat("host", "path", "rest")
    )

    # Add an empty token so every URL also joins to the rules that have no literal tokens.
    token_array = regexp_extract_all(
        _ascii_lower(col("address")), lit(_TOKEN_PATTERN), 0
    )
    url_tokens = materialize(parsed.select("address").distinct()).withColumn(
        "token", explode(array_union(token_array, array(lit(""))))
    )
    priority = expr(
        "struct(kind = 'site', length(rule), verdict = 'block', rule, verdict, kind)"
    )
    best_matches = (
        lookup_join(url_tokens, index_rules(rules, url_tokens), "token")
        .where(regexp_instr("address", col("regex")) > 0)
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
    )
    return skew_join(parsed, best_matches, "address", "left").select(
        col("id").alias(id_column),
        "host",
        "path",
        coalesce("best.verdict", lit(default)).alias("verdict"),
        "best.rule",
        "best.kind",
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per distinct rule, keyed by its least frequent `token` in `url_tokens`."""
    rule_tokens = rules.select(
        *RULE_COLUMNS[:-1], explode_outer("tokens").alias("token")
    )
    rule_tokens = rule_tokens.fillna({"token": ""})
    matched = lookup_join(
        url_tokens.select("token"), rule_tokens.select("token").distinct(), "token"
    )
    counts = matched.groupBy("token").agg(count("*").alias("n_urls"))
    rarest = expr(
        "min(struct(coalesce(n_urls, 0), -length(token), token)).token as token"
    )
    return (
        skew_join(rule_tokens, counts, "token", "left")
        .groupBy(*RULE_COLUMNS[:-1])
        .agg(rarest)
    )


def _build_rules(
    df: DataFrame, kind: str, name: Column, regex: Column, glob: Column
) -> DataFrame:
    """Build rules with tokens from `glob`, skipping words next to a `*` as they may be partial."""
    tokens = regexp_extract_all(
        _ascii_lower(glob), lit(f"(?<![a-z0-9*]){_TOKEN_PATTERN}+(?![*])"), 0
    )
    return (
        df.select(lit(kind), name, "verdict", regex, tokens)
        .toDF(*RULE_COLUMNS)
        .dropna()
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
