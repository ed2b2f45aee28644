"""URL filtering with a bit-parallel wildcard automaton.

Every URL is brought into the canonical form ``.host/path``.  Host rules and
glob patterns become anchored patterns over that form, packed side by side
into the bits of a few 64-bit words.  One Shift-And step per character moves
all patterns at once, for all URLs of a batch at once.

In a pattern ``*`` stands for any run of characters; before the first slash
it stays within the host.

Nulls and ties: a null URL or one without ``://`` has an empty host and path
and is allowed; of several host rules the longest wins, then the first;
repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
#: (verdict, host, path): a host with all its subdomains, and how the path starts.
HOST_RULES = ((BLOCK, "net", "/"), (ALLOW, "example.net", "/en/"), (BLOCK, "example.com", "/de/"), (ALLOW, "org", "/fr/"))
#: Pages without running text, blocked where no host rule applies.
JUNK_PATTERNS = ("*/wp-admin/*", "*/cgi-bin/*", "*/login*", "*/cart/*", "*/checkout/*", "*/*.exe",
                 "*/*.zip", "*.ads.*/*", "*.tracker.*/*")


class WildcardAutomaton:
    """All patterns in one bit vector; bit ``j`` of a pattern means that its first ``j`` characters are read."""

    def __init__(self, patterns: Sequence[str]):
        chars: list[tuple[int, int]] = []
        loops: list[tuple[int, bool]] = []
        starts, ends, at = [], [], 0
        for pattern in patterns:
            starts.append(at)
            in_host = True
            for byte in pattern.encode():
                if byte == ord("*"):
                    loops.append((at, in_host))
                else:
                    at += 1
                    chars.append((at, byte))
                    in_host = in_host and byte != ord("/")
            ends.append(at)
            at += 1
        self.words = at // 64 + 1
        self.step = np.zeros((256, self.words), np.uint64)
        self.stay = np.zeros((256, self.words), np.uint64)
        for bit, byte in chars:
            self.step[byte, bit // 64] |= np.uint64(1 << bit % 64)
        for bit, in_host in loops:
            every = np.arange(256) != ord("/") if in_host else np.ones(256, bool)
            self.stay[every, bit // 64] |= np.uint64(1 << bit % 64)
        self.first = np.zeros(self.words, np.uint64)
        for bit in starts:
            self.first[bit // 64] |= np.uint64(1 << bit % 64)
        self.ends = np.array(ends, int)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """For every text, which patterns match it as a whole."""
        coded = [t.encode("utf-8", "surrogatepass") for t in texts]
        length = np.array([len(t) for t in coded], int)
        order = np.argsort(-length, kind="stable")
        start = (np.cumsum(length) - length)[order]
        data, length = np.frombuffer(b"".join(coded), np.uint8), length[order]
        state = np.tile(self.first, (len(coded), 1))
        for i in range(int(length.max(initial=0))):
            n = int(np.searchsorted(-length, -i, "left"))
            now, byte = state[:n], data[start[:n] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (moved & self.step[byte]) | (now & self.stay[byte])
        found = np.empty((len(coded), len(self.ends)), bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        return found


def judge_urls(pages: DataFrame, host_rules=HOST_RULES, junk: Sequence[str] = JUNK_PATTERNS) -> DataFrame:
    """Per page: host, path, the host rule that applies (or null) and the verdict."""
    longest_first = sorted(host_rules, key=lambda r: -len(r[1] + r[2]))
    automaton = WildcardAutomaton([f"*.{host}{path}*" for _, host, path in longest_first] + list(junk))
    names = np.array([host + path for _, host, path in longest_first] + [None], dtype=object)
    verdicts = np.array([verdict for verdict, _, _ in longest_first] + [None], dtype=object)

    @F.pandas_udf("rule string, verdict string")
    def judge(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in urls:
            found = automaton.matches(batch.tolist())
            ruled = np.column_stack([found[:, :len(longest_first)], np.ones(len(found), bool)])
            which = ruled.argmax(axis=1)
            other = np.where(found[:, len(longest_first):].any(axis=1), BLOCK, ALLOW)
            yield pd.DataFrame({"rule": names[which],
                                "verdict": np.where(which < len(longest_first), verdicts[which], other)})

    mark = F.coalesce(F.instr("url", "://"), F.lit(0))
    rest = F.when(mark > 0, F.col("url").substr(mark + 3, F.length("url"))).otherwise("")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    split = pages.select("page_id", F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), upper, lower).alias("host"),
                         F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1).alias("path"))
    return (split.withColumn("judged", judge(F.concat(F.lit("."), "host", "path")))
            .select("page_id", "host", "path", "judged.rule", "judged.verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every URL of the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
