"""Accept or reject web addresses by rules, and by how they read where no rule applies.

Two Markov models over characters, one of accepted and one of rejected
addresses, predict each character from up to three before it; shorter contexts
fill in where longer ones are rare. The difference of the two log-likelihoods,
divided by the length, is compared with a threshold.

What nothing speaks against is taken as accepted, so an address must not vouch for
itself: hosts fall into two halves, and each half is read with the model of
accepted addresses of the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A host with its subdomains, the start of a path, and whether such addresses are allowed."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


#: Words in host names that mark an address as an example of what to reject.
UNWANTED = ("casino", "bets", "pills", "ads-", "porn", "viagra", "payday", "warez")
#: At most this share of accepted examples may read like rejected ones, and of rejected examples like accepted ones.
MISSED = 0.02
#: Characters are told apart as letters, any digit, ``-``, ``.``, ``/``, the edge of a line, and all others. A table of all
#: runs of four has 2^20 places, however many addresses are counted.
SYMBOLS, RUN = 32, 4
EDGE = b"\n"
CODES = np.full(256, 31, np.uint8)
CODES[list(b"abcdefghijklmnopqrstuvwxyz-./" + EDGE)] = range(30)
CODES[list(b"0123456789")] = 30


def runs_of(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all runs of four symbols, which end at each character of a line and at its end, and how many each line has."""
    encoded = [line.lower().encode().replace(EDGE, b" ") for line in lines.to_pylist()]
    sizes = np.array([len(x) + 1 for x in encoded], np.int64)
    codes = CODES[np.frombuffer((EDGE * (RUN - 1)).join([b"", *encoded, b""]), np.uint8)].astype(np.int64)
    runs = sum(codes[i : len(codes) - RUN + 1 + i] * SYMBOLS ** (RUN - 1 - i) for i in range(RUN))
    # Lines are parted by three edges. Of the runs that end in these, only the first belongs to a line.
    places = np.cumsum(sizes + RUN - 2) - (sizes + RUN - 2)
    return runs[np.repeat(places - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())], sizes


def likelihoods(counts: np.ndarray) -> np.ndarray:
    """The logarithm of how likely the last symbol of each run is after the ones before it, by the counts of all runs.

    Longer contexts count the more, the fewer different followers they have.
    """
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for length in range(1, RUN + 1):
        found = counts.reshape(-1, SYMBOLS**length).sum(axis=0).reshape(-1, SYMBOLS)
        total, followers = found.sum(axis=1, keepdims=True), (found > 0).sum(axis=1, keepdims=True)
        shorter = np.tile(p.reshape(-1, SYMBOLS), (len(found) // max(1, p.size // SYMBOLS), 1))
        p = np.where(total > 0, (found + followers * shorter) / np.maximum(total + followers, 1), shorter)
    return np.log(p).ravel()


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run stands in a task's examples, by their half and kind."""
    counts = np.zeros((4, SYMBOLS**RUN), np.int64)
    for batch in batches:
        kind = batch["half"].to_numpy() * 2 + batch["allowed"].cast(pa.int32()).to_numpy()
        for k in range(4):
            runs, _ = runs_of(batch["line"].filter(pa.array(kind == k)))
            counts[k] += np.bincount(runs, minlength=SYMBOLS**RUN)
    kind, run = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(run), pa.array(counts[kind, run])], ["kind", "run", "count"])


def train(examples: DataFrame) -> np.ndarray | None:
    """For each half of the hosts, how much likelier each run is in accepted addresses of the other half than in rejected ones.

    ``examples`` has ``line``, ``half`` (0 or 1) and ``allowed``. Without examples of both kinds there is no model.
    """
    counted = examples.mapInArrow(_count_runs, "kind long, run long, count long").groupBy("kind", "run").agg(F.sum("count").alias("count"))
    # No more than 2^22 rows, since there are so many runs, halves and kinds.
    found = counted.toArrow()
    counts = np.zeros((4, SYMBOLS**RUN), np.int64)
    counts[found["kind"].to_numpy(), found["run"].to_numpy()] = found["count"].to_numpy()
    rejected, accepted = counts[0] + counts[2], counts[[3, 1]]
    if not rejected.any() or not accepted.any():
        return None
    # If one half has no accepted examples, those of the other serve for both.
    accepted = [own if own.any() else accepted.sum(axis=0) for own in accepted]
    return np.array([likelihoods(own) - likelihoods(rejected) for own in accepted], np.float32)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else the empty text."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else the empty text."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Iterable[Rule]) -> Column:
    """The longest rule whose host, or a subdomain of it, and start of path the address has, as name and ``allow``."""
    kind = "struct<name: string, allow: boolean>"
    found = [
        F.when(
            ((host == r.host) | F.endswith(host, F.lit(f".{r.host}"))) & F.startswith(path, F.lit(r.path)),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.allow).alias("allow")).cast(kind),
        )
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*found, F.lit(None).cast(kind))


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (or null), ``verdict`` (``allow`` or ``block``) and ``lean``.

    A rule decides where one applies; else the models do, by ``lean``: from 0 on the address is allowed. They learn
    from all addresses: rejected examples have an unwanted word in their host, accepted ones are all others that no rule
    blocks, since most of a crawl is ordinary. Null addresses and those without ``://`` have an empty host and path.
    Without examples of both kinds every other address is allowed. Other columns stay; those with these five names are
    replaced.
    """
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    rule = rule_for(F.col("host"), F.col("path"), tuple(rules))
    line, half = F.concat("host", "path"), F.pmod(F.xxhash64("host"), F.lit(2)).cast("int")
    unwanted = F.lit(False)
    for word in UNWANTED:
        unwanted |= F.contains(F.col("host"), F.lit(word))
    allowed = F.when(unwanted, False).when(F.coalesce(rule["allow"], F.lit(True)), True)
    examples = parts.where(line != "").select(line.alias("line"), half.alias("half"), allowed.alias("allowed"))
    examples = examples.where("allowed is not null").distinct()
    table = train(examples)
    model = None if table is None else pages.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("double")
    def likeness(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """The mean over a line's characters."""
        for lines, halves in batches:
            runs, sizes = runs_of(lines)
            gains = model.value[np.repeat(halves.to_numpy(), sizes), runs].astype(np.float64)
            yield pa.array(np.add.reduceat(gains, np.cumsum(sizes) - sizes) / sizes if len(sizes) else sizes.astype(float))

    lean = F.lit(0.0)
    if model:
        quantile = lambda kind, share: F.percentile_approx(F.when(F.col("allowed") == kind, F.col("lean")), share)
        leans = examples.withColumn("lean", likeness("line", "half")).agg(quantile(True, MISSED), quantile(False, 1 - MISSED)).first()
        # Between the kinds if they part, else as low as accepted ones need it.
        lean = likeness(line, half) - (sum(leans) / 2 if leans[0] > leans[1] else leans[0])
    judged = parts.withColumns({"lean": lean, "rule": rule})
    verdict = F.when(F.coalesce(F.col("rule.allow"), F.col("lean") >= 0), "allow").otherwise("block")
    return judged.withColumn("verdict", verdict).withColumn("rule", F.col("rule.name"))
