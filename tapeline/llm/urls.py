"""Allow or block URLs using a broadcast trie of reversed host labels and path segments."""

import re
from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.tasks import apply_text_kernel, broadcast_model

ALLOW, BLOCK = "allow", "block"
# About 200,000 rules, which use roughly 150 MB in each Python worker.
MAX_RULE_BYTES = 4 * 2**20
_BLOCK_BYTES = 2**20
_HOST_AND_PATH_PATTERN = re.compile(r"://([^/?#]*)([^?#]*)")
_VERDICT_SCHEMA = pa.struct(
    dict.fromkeys(["host", "path", "rule", "verdict"], pa.string())
)
# Sentinel trie keys that cannot collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def _lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


class RuleTrie:
    """A trie of URL rules, keyed by reversed host labels and then by complete path segments.

    The text after a rule's last slash is stored at its node and prefix-matched against the URL's
    next segment. The trie is broadcast, so rule sets larger than ``max_bytes`` are rejected.
    """

    def __init__(
        self, rules: Iterable[UrlRule], max_bytes: int = MAX_RULE_BYTES
    ) -> None:
        self._root: dict = {}
        total_bytes = 0
        for verdict, host, path in rules:
            if verdict not in (ALLOW, BLOCK):
                raise ValueError(f"a rule must allow or block, not {verdict!r}")
            rule_name = _lower_ascii(host) + path
            total_bytes += len(rule_name.encode())
            if total_bytes > max_bytes:
                raise ValueError(f"the rules take more than {max_bytes} bytes")
            *segments, last_segment = path.split("/")
            node = self._root
            for key in [
                *reversed(_lower_ascii(host).split(".")),
                _PATHS,
                *segments,
                _ENDINGS,
            ]:
                node = node.setdefault(key, {})
            precedence = (len(rule_name), verdict == BLOCK, rule_name)
            node[last_segment] = max(precedence, node.get(last_segment, precedence))

    def longest_match(self, host: str, path: str) -> tuple[str, str] | None:
        """Return the name and verdict of the longest matching rule. Block rules win ties."""
        matches = []
        segments = path.split("/")
        host_node = self._root
        for label in reversed(host.split(".")):
            if (host_node := host_node.get(label)) is None:
                break
            path_node = host_node.get(_PATHS)
            for segment in segments:
                if path_node is None:
                    break
                prefix_rules = path_node.get(_ENDINGS, {})
                matches += [
                    rule
                    for prefix, rule in prefix_rules.items()
                    if segment.startswith(prefix)
                ]
                path_node = path_node.get(segment)
        if not matches:
            return None
        _, is_blocked, rule_name = max(matches)
        return rule_name, BLOCK if is_blocked else ALLOW

    def judge(self, url: str | None, default: str) -> tuple[str, str, str | None, str]:
        """Return a URL's host, path, matched rule and verdict."""
        match = _HOST_AND_PATH_PATTERN.search(url or "")
        host, path = (_lower_ascii(match[1]), match[2]) if match else ("", "")
        return host, path, *(self.longest_match(host, path) or (None, default))


def apply_url_rules(
    pages_df: DataFrame,
    rules: RuleTrie,
    default: str = ALLOW,
    output_col: str = "judgement",
) -> DataFrame:
    """Set ``output_col`` to the ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    The host follows the first ``://`` up to ``/``, ``?`` or ``#`` and has A-Z lower-cased. The path
    follows up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. The rule
    with the longest host and path applies, and block rules win ties. If no rule matches,
    ``rule`` is null and the verdict is ``default``. All rows and all other columns are preserved.
    Long URLs are not truncated, duplicate rows are preserved, and empty input gives empty output.
    """
    trie_broadcast = broadcast_model(pages_df.sparkSession, rules)

    def classify_urls(urls: pa.Array) -> pa.Array:
        return pa.array(
            [trie_broadcast.value.judge(url, default) for url in urls.to_pylist()],
            _VERDICT_SCHEMA,
        )

    schema = "host string, path string, rule string, verdict string"
    return pages_df.withColumn(
        output_col,
        apply_text_kernel(
            classify_urls, F.make_valid_utf8("url"), schema, _BLOCK_BYTES
        ),
    )
