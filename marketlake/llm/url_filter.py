"""URL allowlist and blocklist filtering using a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments under each host. A URL is
classified in a single traversal, regardless of the number of rules, and without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.corpus import read_corpus, text_or_empty
from marketlake.session import MAX_BROADCAST_BYTES, get_size_limit

ALLOW, BLOCK = "allow", "block"

SITE_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)

URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT verdict, rule, split_part(rule, '/', 1) AS host, rule[strpos(rule, '/'):] AS path
    FROM (VALUES {", ".join(map(str, SITE_RULES))}) AS listed (verdict, rule)
), addresses AS (
    SELECT page_id, split_part(split_part(
        if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1) AS address
    FROM pages
), urls AS (
    SELECT page_id, if(contains(address, '/'), address[strpos(address, '/'):], '') AS path,
        translate(split_part(address, '/', 1),
            '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS host
    FROM addresses
)
SELECT page_id, urls.host, urls.path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Sentinel key for a host's path subtree and a path's rules. No label or segment contains a slash.
_PATH_RULES_KEY = "/"


def classify_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = ALLOW
) -> DataFrame:
    """Classify each row's `url` using rules such as `("block", "example.org/private/")`.

    A rule matches its host and all subdomains when the URL path starts with the rule's path prefix,
    which is optional and may end mid-segment. The longest rule wins. Ties go to block rules, then
    to the last rule in code point order. If no rule matches, the verdict is `default`. The rules
    must fit within the session's broadcast limit.

    Returns the input columns in the struct `row`, `host` (from the first `://` to `/`, `?` or `#`,
    with A-Z lowercased), `path` (up to `?` or `#`), the winning `rule` or null, and `verdict`.
    A URL that is null or lacks `://` has an empty host and path. URLs are never truncated,
    duplicate rows are preserved, and empty input returns no rows.
    """
    spark = pages.sparkSession
    trie = spark.sparkContext.broadcast(
        _build_trie(rules, get_size_limit(spark, MAX_BROADCAST_BYTES))
    )

    @F.udf("rule string, verdict string", useArrow=True)
    def find_longest_match(host: str, path: str) -> tuple[str | None, str]:
        _, verdict, rule = max(
            _match_rules(trie.value, host, path), default=(0, default, None)
        )
        return rule, verdict

    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return (
        pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
        .withColumn("match", find_longest_match("host", "path"))
        .select("row", "host", "path", "match.*")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching site rule for each page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).select(
        "row.page_id", "host", "path", "rule", "verdict"
    )


def _build_trie(rules: Iterable[tuple[str, str]], max_bytes: int) -> dict:
    root, total_bytes = {}, 0
    for verdict, rule in rules:
        host, slash, path = rule.partition("/")
        if verdict not in (ALLOW, BLOCK) or not host:
            raise ValueError(
                f"A rule needs a host and must allow or block: {verdict} {rule}"
            )
        if (total_bytes := total_bytes + len(rule.encode())) > max_bytes:
            raise ValueError(f"The rules are larger than {MAX_BROADCAST_BYTES} allows.")
        *segments, prefix = (slash + path).split("/")
        node = root
        for key in [
            *reversed(host.translate(_LOWER_CASE).split(".")),
            _PATH_RULES_KEY,
            *segments,
            _PATH_RULES_KEY,
        ]:
            node = node.setdefault(key, {})
        entry = (len(rule), verdict, rule)
        entries = node.setdefault(len(prefix), {})
        entries[prefix] = max(entry, entries.get(prefix, entry))
    return root


def _match_rules(
    host_node: dict, host: str, path: str
) -> Iterator[tuple[int, str, str]]:
    """Yield the length, verdict and text of every matching rule."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            return
        path_node = host_node.get(_PATH_RULES_KEY)
        for segment in segments:
            if path_node is None:
                break
            for length, entries in path_node.get(_PATH_RULES_KEY, {}).items():
                if segment[:length] in entries:
                    yield entries[segment[:length]]
            path_node = path_node.get(segment)
