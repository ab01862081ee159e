"""URL filtering by domain rules and, where none fits, by two character models.

One model learns the URLs that the rules accept, the other those that they reject. Both
predict each character from up to five before it and mix all context lengths. The
difference of their log-likelihoods for each character decides, at the limit that parts
held-out URLs best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hashing import text_slices
from starloom.llm.staging import read_table, stage

CONTEXT = 5
# A context is a number with a digit for each character, the nearest lowest, above the
# digit of the character that follows: 0 for none, START before the text, else a byte's.
DIGIT_BITS = 9
START = 257
DIGITS = np.arange(1, 257)
DIGITS[ord("A"):ord("Z") + 1] = DIGITS[ord("a"):ord("z") + 1]
# URLs are scored in blocks of about this many bytes.
BLOCK_BYTES = 1 << 15
# Weight of the shorter context's prediction, in observations.
SMOOTHING = 2.0

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without `://`."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, ASCII_UPPER, ASCII_LOWER), path


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule, a host and the start of a path, that fits the URL; else null."""
    choice = None
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        choice = F.when(fits, rule) if choice is None else choice.when(fits, rule)
    return F.lit(None).cast("string") if choice is None else choice


def contexts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each context length from 0: every character's context, and the same with the character."""
    since = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    digits = DIGITS[data]
    context = np.zeros(len(data), np.int64)
    for length in range(CONTEXT + 1):
        if length:
            before = np.where(since >= length, np.roll(digits, length), START)
            context = context | before << length * DIGIT_BITS
        yield context, context | digits


def count_contexts(urls: DataFrame) -> DataFrame:
    """How often each context occurs in accepted and in rejected URLs, from all rows (url, accepted)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_slices(batch.column(0)):
                own = np.repeat(accepted[first:first + len(offsets) - 1], np.diff(offsets))
                found = np.concatenate([part for pair in contexts(data, offsets) for part in pair])
                distinct, place = np.unique(found, return_inverse=True)
                both = np.bincount(place, minlength=len(distinct))
                ours = np.bincount(place[np.tile(own, 2 * CONTEXT + 2).astype(bool)], minlength=len(distinct))
                yield pa.RecordBatch.from_pydict({"context": pa.array(distinct), "accepted": pa.array(ours),
                                                  "rejected": pa.array(both - ours)})

    return (urls.select("url", "accepted").mapInArrow(count, "context long, accepted long, rejected long")
            .groupBy("context").agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected")))


def with_url_scores(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add `ratio`, the log-likelihood of a url as accepted less that as rejected, for each character.

    URLs are scored in blocks, each with the counts of its own contexts only, so memory
    depends neither on the number of URLs nor on that of contexts.
    """
    names = urls.columns
    total = urls.agg(F.sum(F.octet_length("url"))).first()[0] or 0
    blocks = urls.withColumn("block", F.pmod(F.xxhash64(*names), F.lit(total // BLOCK_BYTES + 1)))

    def needed(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        own = [np.unique(part) for batch in block.to_batches() for _, data, offsets in text_slices(batch["url"])
               for pair in contexts(data, offsets) for part in pair]
        own = np.unique(np.concatenate([np.zeros(0, np.int64), *own]))
        return pa.table({"block": pa.array(np.full(len(own), key[0].as_py())), "context": pa.array(own)})

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["context"].to_numpy())
        # a last entry, which no context equals, has the counts of those not seen
        have = np.append(known["context"].to_numpy()[order], np.iinfo(np.int64).max)
        seen = np.array([np.append(known[c].to_numpy()[order], 0) for c in ("rejected", "accepted")], float)

        def look_up(wanted: np.ndarray) -> np.ndarray:
            place = np.searchsorted(have, wanted)
            return seen[:, np.where(have[place] == wanted, place, len(have) - 1)]

        ratios = [np.zeros(0)]
        for batch in block.to_batches():
            for _, data, offsets in text_slices(batch["url"]):
                chance = np.full((2, len(data)), 1 / 256)
                for context, following in contexts(data, offsets):
                    chance = (look_up(following) + SMOOTHING * chance) / (look_up(context) + SMOOTHING)
                gain = np.concatenate([[0], np.cumsum(np.log(chance[1]) - np.log(chance[0]))])
                ratios.append(np.diff(gain[offsets]) / np.maximum(np.diff(offsets), 1))
        return block.select(names).append_column("ratio", pa.array(np.concatenate(ratios)))

    known = (blocks.select("block", "url").groupBy("block").applyInArrow(needed, "block long, context long")
             .join(counts, "context"))
    return (blocks.groupBy("block").cogroup(known.groupBy("block"))
            .applyInArrow(score, urls.select(names).schema.add("ratio", "double")))


def best_limit(scored: DataFrame) -> float:
    """The ratio from which accepting makes the fewest errors on rows with `accepted`.

    Both kinds weigh the same. 0 if there is only one kind.
    """
    step = 0.01
    rows = (scored.groupBy(F.round(F.greatest(F.least("ratio", F.lit(10)), F.lit(-10)) / step).cast("int").alias("bin"))
            .agg(F.sum(F.col("accepted").cast("long")).alias("accepted"), F.count("*").alias("n"))
            .orderBy("bin").collect())  # at most 2,001 rows
    accepted = np.array([r.accepted for r in rows], float)
    rejected = np.array([r.n for r in rows], float) - accepted
    if not accepted.sum() or not rejected.sum():
        return 0.0
    below = np.concatenate([[0], np.cumsum(accepted)]) / accepted.sum()
    above = 1 - np.concatenate([[0], np.cumsum(rejected)]) / rejected.sum()
    errors = below + above
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    bins = [rows[0].bin - 1, *(r.bin for r in rows), rows[-1].bin + 1]
    # midway through the widest range of equally good limits
    return step * (bins[best[0]] + bins[best[-1] + 1]) / 2


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Allow or block every page by its url.

    `rules` maps hosts with the start of a path, like `example.com/en/`, to `allow` or
    `block`; a rule holds for subdomains, too, and the longest that fits decides. Other
    URLs are judged by the models, which learn from all URLs that a rule fits but a
    tenth, kept to set the limit. Without such URLs, or without a url, the verdict is
    `allow`. Returns page_id, host, path, rule, verdict and ratio for each row.
    """
    host, path = url_parts(F.col("url"))
    urls = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)))
    decided = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        decided = F.when(F.col("rule") == rule, verdict).otherwise(decided)
    urls = urls.withColumn("decided", decided)
    accepted = (F.col("decided") == "allow").alias("accepted")
    kept = F.pmod(F.xxhash64("url"), F.lit(10)) == 0
    counts = count_contexts(urls.where("decided is not null").where(~kept).select("url", accepted))
    scored = stage(with_url_scores(urls, counts), "scored-urls")
    limit = best_limit(scored.where("decided is not null").where(kept).select("ratio", accepted))
    judged = F.when((F.col("ratio") >= limit) | F.col("url").isNull(), "allow").otherwise("block")
    return scored.select(
        "page_id", "host", "path", "rule", F.coalesce("decided", judged).alias("verdict"), "ratio")


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on all pages' URLs under the crawl's domain rules."""
    return judge_urls(read_table(spark, folder, "pages"), {
        "net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"})
