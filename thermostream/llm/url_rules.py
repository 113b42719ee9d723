"""Allow and block rules for web addresses, all tested at once by a bit-parallel automaton."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Judges the addresses of a host and its subdomains whose path starts with ``path``.

    ``*`` in the host stands for any characters but a slash, in the path for any characters.
    """

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}*"


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


class GlobAutomaton:
    """Shift-And over many glob patterns: one bit per literal byte, packed into 64-bit words.

    A bit says that the pattern has matched up to its byte; each pattern also has a start bit.
    A star is a bit that stays set: before the first slash on any byte but a slash, later on any.
    """

    def __init__(self, globs: list[str]):
        literals: list[int | None] = []
        stays: list[int] = []  # per bit: 0 never, 1 on all bytes but a slash, 2 on all bytes
        accepting = []
        for glob in globs:
            literals.append(None)
            stays.append(0)
            kind = 1
            for byte in glob.encode():
                if byte == ord("*"):
                    stays[-1] = kind
                else:
                    kind = 2 if byte == ord("/") else kind
                    literals.append(byte)
                    stays.append(0)
            accepting.append(len(literals) - 1)
        words = -(-len(literals) // 64)

        def masks(rows: np.ndarray) -> np.ndarray:
            padded = np.zeros((*rows.shape[:-1], words * 64), dtype=bool)
            padded[..., : len(literals)] = rows
            return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)

        codes = np.array([-1 if byte is None else byte for byte in literals])
        kinds = np.array(stays)
        every = np.arange(256)[:, None]
        self.start = masks(codes == -1)
        self.advance = masks(codes == every)
        self.stay = masks((kinds == 2) | ((kinds == 1) & (every != ord("/"))))
        self.accepting = np.array(accepting)

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """For each text and pattern whether the pattern covers the whole text."""
        lengths = np.array([len(text) for text in texts])
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        begins = (np.cumsum(lengths) - lengths)[order]
        longest_first = lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        for place in range(longest_first[0] if len(texts) else 0):
            active = np.searchsorted(-longest_first, -place, side="left")
            now = state[:active]
            byte = data[begins[:active] + place]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (shifted & self.advance[byte]) | (now & self.stay[byte])
        bits = state[:, self.accepting // 64] >> (self.accepting % 64).astype(np.uint64) & np.uint64(1)
        out = np.empty((len(texts), len(self.accepting)), dtype=bool)
        out[order] = bits.astype(bool)
        return out


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, otherwise: str = "allow") -> DataFrame:
    """The longest rule that fits each address, and its verdict.

    Args:
        pages: has ``page_id`` and ``url``; other columns are ignored and not read.
        rules: names must differ; of rules of equal length the first one given wins.
        otherwise: the verdict where no rule fits.

    Returns ``page_id``, ``host`` (between the first ``://`` and the next ``/``, ``?``, ``#`` or the
    end, A-Z lower-cased), ``path`` (from there up to ``?``, ``#`` or the end), ``rule`` and
    ``verdict``.  Host and path are empty where the address is null or has no ``://``.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule.name))

    def judge(series: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton([rule.glob for rule in ranked])
        names = np.array([rule.name for rule in ranked] + [None], dtype=object)
        for hosts, paths in series:
            fits = automaton.matches([f".{host}{path}".encode() for host, path in zip(hosts, paths)])
            fits = np.concatenate([fits, np.ones((len(fits), 1), dtype=bool)], axis=1)
            yield pd.Series(names[fits.argmax(axis=1)], dtype=object)

    rest = F.expr("if(instr(url, '://') > 0, substring(url, instr(url, '://') + 3), '')")
    host = F.regexp_extract("rest", "^[^/?#]*", 0)
    parts = pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest")).select(
        "page_id",
        F.translate(host, UPPER, LOWER).alias("host"),
        F.regexp_extract(F.expr("substring(rest, length(regexp_extract(rest, '^[^/?#]*', 0)) + 1)"), "^[^?#]*", 0).alias("path"),
    )
    verdicts = F.create_map(*[F.lit(text) for rule in rules for text in (rule.name, rule.verdict)])
    return parts.withColumn("rule", F.pandas_udf(judge, "string")("host", "path")).withColumn(
        "verdict", F.coalesce(verdicts[F.col("rule")], F.lit(otherwise))
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each crawled page may be used, by the address rules."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"))
