"""URL filter: pattern rules found by their rarest literal token.

A site rule is text that an address must contain from the start of its host on:
``example.org/es/`` fits that host, its subdomains and every path that starts so.
A general rule starts with ``*`` and describes a whole address: ``*`` stands for
any characters of the host, or after the first ``/`` of the path, and its words
are whole words, so ``*/*.js`` fits ``/lib/menu.js`` but neither ``/data.json`` nor a host
with ``js`` in its name.

Each rule is filed under the token that the fewest addresses hold.  An address
fetches the rules filed under its own tokens and only these run their regular
expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillflow.sources.tables import read_table

# Rules are settings that every task holds; a list beyond this is refused.
MAX_RULES = 200_000
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    pattern: str
    verdict: str


# Sections of sites that are reviewed by hand.
SITE_RULES = [
    Rule("org/", ALLOW),
    Rule("example.org/es/", BLOCK),
    Rule("example.org/en/1", BLOCK),
    Rule("com/fr/", ALLOW),
    Rule("com/de/", BLOCK),
]
# Addresses that seldom hold prose, on any site; they count where no site rule fits.
GENERAL_RULES = [
    *(Rule(f"*{word}*/*", BLOCK) for word in ("spam", "casino", "porn")),
    *(Rule(f"*/*{part}/*", BLOCK) for part in ("wp-admin", "cgi-bin", "login", "signup", "cart", "checkout", "search", "feed")),
    *(Rule(f"*/*.{ending}", BLOCK) for ending in ("css", "js", "jpg", "png", "gif", "zip", "exe")),
]


def tokens(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def literal_tokens(pattern: str) -> list[str]:
    """Tokens that stand whole in every address that fits."""
    if pattern.startswith("*"):
        return tokens(pattern)
    # More letters may follow the end of a site rule.
    return tokens(re.sub(r"[a-zA-Z0-9]+$", "", pattern))


def expression(pattern: str) -> re.Pattern:
    """Matches host and path together: a general rule as a whole, a site rule from the host or a parent domain on."""
    if not pattern.startswith("*"):
        return re.compile(rf"(?:[^/]*\.)?{re.escape(pattern)}", re.DOTALL)
    word = r"(?<![a-z0-9]){}(?![a-z0-9])".format
    host, _, path = pattern.partition("/")
    parts = [
        "".join(any_ if part == "*" else word(part) if part.isalnum() else re.escape(part) for part in re.findall(r"\*|[a-zA-Z0-9]+|[^*a-zA-Z0-9]+", text))
        for text, any_ in ((host, "[^/]*"), (path, ".*"))
    ]
    return re.compile("/".join(parts) + r"\Z", re.DOTALL | re.IGNORECASE)


class RuleIndex:
    """Rules by rarest token; a site rule without a whole token is tried on every address."""

    def __init__(self, rules: list[Rule], held: dict[str, int]):
        self.by_token: dict[str, list] = defaultdict(list)
        for rule in rules:
            rarest = min(literal_tokens(rule.pattern), key=lambda t: (held.get(t, 0), t), default="")
            self.by_token[rarest].append((rule, expression(rule.pattern).match))

    def find(self, address: str) -> Rule | None:
        """The longest rule that fits; of equally long ones the first by pattern and verdict."""
        fetched = (x for t in {"", *tokens(address)} for x in self.by_token.get(t, ()))
        fits = [rule for rule, match in fetched if match(address)]
        return min(fits, key=lambda r: (-len(r.pattern), r.pattern, r.verdict), default=None)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A to Z as lower case, and path without query; both empty where there is no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def judge(pages: DataFrame, site_rules: list[Rule], general_rules: list[Rule]) -> DataFrame:
    """``pages`` with host, path, ``rule``, ``general_rule`` and ``verdict`` for its column ``url``.

    ``rule`` is the longest site rule that fits.  Where none does, the longest
    general rule decides, and what no rule fits is allowed, addresses without
    a host among them.  Columns of these names are replaced.
    """
    if len(site_rules) + len(general_rules) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} rules")
    added = ("host", "path", "rule", "general_rule", "verdict")
    host, path = host_and_path(F.col("url").cast("string"))
    pages = pages.select(*(f"`{c}`" for c in pages.columns if c not in added), host.alias("host"), path.alias("path"))
    used = sorted({t for r in site_rules + general_rules for t in literal_tokens(r.pattern)})
    found = F.array_intersect(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.lit(used).cast("array<string>"))
    held = {r.token: r["count"] for r in pages.select(F.explode(found).alias("token")).groupBy("token").count().collect()}

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        site, general = RuleIndex(site_rules, held), RuleIndex(general_rules, held)
        for batch in batches:
            rows = []
            for h, p in zip(batch["host"], batch["path"], strict=True):
                address = h.as_py() + p.as_py()
                own, other = site.find(address), general.find(address if "/" in address else address + "/")
                decisive = own or other
                rows.append((own and own.pattern, other and other.pattern, decisive.verdict if decisive else ALLOW))
            columns = [pa.array(c, pa.string()) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.string())] * 3
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added[2:]])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema)
    return pages.mapInArrow(decide, f"{schema}, rule string, general_rule string, verdict string")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge(pages, SITE_RULES, GENERAL_RULES).drop("url")
