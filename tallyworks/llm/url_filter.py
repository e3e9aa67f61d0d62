"""Allowing and blocking URLs by a few rules and a blocklist of any size, with built-in functions only.

A blocked Bloom filter of the listed canonical URLs clears nearly all pages where they lie. Only
its possible hits are shuffled, to an exact hash join that removes the false positives.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tallyworks.llm.bloom import BlockedBloom
from tallyworks.llm.rows import pack_row, unpack_row
from tallyworks.operators.joins import salted_join
from tallyworks.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that tell where a visitor came from and don't change the page.
_TRACKING_PARAMETER_PATTERN = r"\A(utm_\w+|gclid|fbclid|msclkid)(=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise ValueError(
                f"a rule needs the verdict {ALLOW} or {BLOCK} and a host in lower case: {self}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column | str) -> Column:
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column | str, number: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, number)


def canonical_url(url: Column | str) -> Column:
    """One spelling for all addresses of a page, or null without a host.

    It has no scheme, user, ``www.``, default port, closing dot or slash, fragment or tracking
    parameters, and the other parameters are sorted.
    """
    host = regexp_replace(url_host(url), r"\A(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = rtrim(url_path(url), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url: str = "url",
    most_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to every page.

    Both tables have their addresses in the column ``url``. The longest rule that fits a page decides,
    and of two equally long ones the blocking one. Without a rule a page is blocked if it is listed.

    An address that is null or has no ``://`` has an empty host and path, is never listed and is
    allowed. Repeated pages are each judged, and repeated entries count once. Other columns pass
    through, unless they have the name of an added one. ``most_filter_bytes`` bounds the only
    broadcast and never changes the result.
    """
    listed = materialize(
        blocklist.select(canonical_url(url).alias("canonical")).dropna().distinct()
    )
    parsed = pack_row(
        pages, host=url_host(url), path=url_path(url), canonical=canonical_url(url)
    )
    possible, cleared = BlockedBloom.of(
        listed, "canonical", most_bytes=most_filter_bytes
    ).split(parsed, "canonical")
    confirmed = salted_join(
        possible,
        listed.withColumn("listed", lit(True)).hint("shuffle_hash"),
        ["canonical"],
    )
    judged = confirmed.unionByName(cleared, allowMissingColumns=True).withColumn(
        "winner", _select_matching_rule(rules)
    )
    is_listed = isnotnull("listed")
    return unpack_row(
        judged,
        host=col("host"),
        path=col("path"),
        rule=col("winner.name"),
        verdict=coalesce("winner.verdict", when(is_listed, BLOCK).otherwise(ALLOW)),
        canonical_url=col("canonical"),
        listed=is_listed,
    )


def _select_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def where_it_fits(rule: UrlRule) -> Column:
        outcome = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), outcome)

    ranked = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    return coalesce(
        *map(where_it_fits, ranked),
        lit(None).cast("struct<name: string, verdict: string>"),
    )
