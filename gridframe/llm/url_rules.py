"""URL allow and block rules, with an inverted index so that only a few are evaluated per URL.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token
that is rarest in the input URLs. A URL's tokens are used to look up candidate rules, and only
their regular expressions are evaluated.

Rules are matched against a URL's *address*: its lowercased host and everything after the host.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    concat,
    explode,
    greatest,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
)

from gridframe.runtime import create_local_dataframe

VERDICTS = ("allow", "block")

_TOKEN = "[A-Za-z0-9]+"
# Regex for `||`: the start of the host, or of any of its labels.
_HOST_START = r"(?:[^/?#]*\.)?"
# Regex for `^`: the end of the URL, or any character that cannot be part of a name.
_SEPARATOR = r"(?:[^\w.%-]|\Z)"
# Index key for rules without a literal token. These rules are candidates for every URL.
_ANY_URL = ""
_MATCH_SCHEMA = "struct<is_site: boolean, length: int, verdict: string, name: string>"


@dataclass(frozen=True)
class Rule:
    """A `regex` to match from the start of an address, and `tokens` that all matches contain."""

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool = False

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(f"The verdict of {self.name} must be one of {VERDICTS}")

    @classmethod
    def site(cls, name: str, verdict: str) -> "Rule":
        """Parse a `host/path` rule, which matches the host and its subdomains by path prefix."""
        host, slash, path = name.partition("/")
        literal = host.lower() + slash + path
        regex = _HOST_START + re.escape(literal) + ("" if slash else r"(?:[/?#]|\Z)")
        return cls(
            name,
            verdict,
            regex,
            _whole_tokens(literal + "*" * len(slash)),
            is_site=True,
        )

    @classmethod
    def pattern(cls, name: str, verdict: str) -> "Rule":
        """Parse a case-sensitive Adblock-style pattern, which matches anywhere unless anchored.

        `*` matches any text and `^` a separator. A leading `||` anchors the pattern to the start
        of the host or of one of its labels, and a trailing `|` to the end of the URL.
        """
        body = name.removeprefix("||") if name.startswith("||") else f"*{name}"
        body = body.removesuffix("|") if name.endswith("|") else f"{body}*"
        first, *rest = (
            re.escape(part).replace(r"\^", _SEPARATOR) for part in body.split("*")
        )
        # The earliest match of each inner part suffices, so atomic groups prevent backtracking.
        inner = "".join(f"(?>.*?{part})" for part in rest[:-1])
        last = "".join(f".*{part}" for part in rest[-1:])
        start = _HOST_START if name.startswith("||") else ""
        return cls(
            name, verdict, rf"{start}{first}{inner}{last}\Z", _whole_tokens(body)
        )

    @property
    def rank(self) -> tuple[bool, int, str, str]:
        """The precedence key. The highest-ranked matching rule determines the verdict."""
        return self.is_site, len(self.name), self.verdict, self.name

    @cached_property
    def compiled(self) -> re.Pattern:
        """The regex, compiled lazily when the rule is first evaluated."""
        return re.compile(self.regex, re.DOTALL)


class RuleIndex:
    """An inverted index of rules by their rarest token, given the number of URLs per token."""

    def __init__(self, rules: Sequence[Rule], url_counts: Mapping[str, int]):
        self._by_token = defaultdict(list)
        for rule in rules:
            by_rarity = sorted(
                rule.tokens, key=lambda token: (url_counts.get(token, 0), -len(token))
            )
            self._by_token[by_rarity[0] if by_rarity else _ANY_URL].append(rule)

    def candidates(self, address: str) -> list[Rule]:
        """Return the rules that could match `address`, based on its tokens."""
        tokens = {_ANY_URL, *re.findall(_TOKEN, address)}
        return [rule for token in tokens for rule in self._by_token.get(token, ())]

    def best_rank(self, address: str) -> tuple | None:
        """Return the highest rank among matching rules, or None if no rule matches."""
        matches = (
            rule for rule in self.candidates(address) if rule.compiled.match(address)
        )
        return max((rule.rank for rule in matches), default=None)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    default: str = "allow",
    rules_per_index: int = 200_000,
) -> DataFrame:
    """Add `host`, `path`, the best matching `rule`, `is_site_rule` and `verdict` for each `url`.

    The host follows the first `://` up to a `/`, `?` or `#`, with ASCII letters lowercased. The
    path runs from there up to a `?` or `#`. Both are empty if the URL is null or has no `://`.

    Site rules take precedence over patterns, then longer rules over shorter, then block over
    allow. If no rule matches, `rule` is null and the verdict is `default`. Rules are sent to tasks
    in indexes of at most `rules_per_index` rules; the pages are not shuffled. Duplicate rows each
    receive a result, and existing columns with the same names are replaced.
    """
    host, path, rest = (
        coalesce(regexp_extract("url", r"(?s)://([^/?#]*)([^?#]*)(.*)", group), lit(""))
        for group in (1, 2, 3)
    )
    host = translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    address = concat(host, path, rest)
    best_match = lit(None).cast(_MATCH_SCHEMA)
    for batch in batched(rules, rules_per_index):
        index = RuleIndex(
            batch, _count_tokens(pages.select(address.alias("address")), batch)
        )
        best_match = greatest(best_match, _make_matcher(index)(address))
    result_struct = struct(
        host.alias("host"),
        path.alias("path"),
        best_match["name"].alias("rule"),
        coalesce(best_match["is_site"], lit(False)).alias("is_site_rule"),
        coalesce(best_match["verdict"], lit(default)).alias("verdict"),
    )
    base_df = pages.drop("host", "path", "rule", "is_site_rule", "verdict")
    return base_df.select("*", inline(array(result_struct)))


def _whole_tokens(pattern: str) -> tuple[str, ...]:
    """Return the tokens of `pattern` that are not adjacent to a wildcard."""
    runs = re.findall(rf"(?:{_TOKEN}|\*)+", pattern)
    return tuple(run for run in runs if "*" not in run)


def _count_tokens(addresses: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Count the addresses that contain each rule token."""
    token_rows = [
        (token,) for token in {token for rule in rules for token in rule.tokens}
    ]
    rule_tokens = broadcast(
        create_local_dataframe(addresses.sparkSession, token_rows, "token string")
    )
    tokens = array_distinct(regexp_extract_all("address", lit(_TOKEN), 0))
    matched = addresses.select(explode(tokens).alias("token")).join(
        rule_tokens, "token", "left_semi"
    )
    return dict(matched.groupBy("token").count().collect())


def _make_matcher(index: RuleIndex):
    @arrow_udf(_MATCH_SCHEMA)
    def find_best_match(addresses: pa.Array) -> pa.Array:
        fields = {
            "is_site": "bool",
            "length": "int32",
            "verdict": "string",
            "name": "string",
        }
        return pa.array(map(index.best_rank, addresses.to_pylist()), pa.struct(fields))

    return find_best_match
