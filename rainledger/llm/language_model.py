"""Text scores by context-tree weighting over bytes (Willems, Shtarkov and Tjalkens).

Each byte is coded as eight binary decisions. For every decision, each context of zero to
``DEPTH`` preceding bytes has a Krichevsky-Trofimov estimate from the training texts. The tree
weighs all depths: a context either predicts by itself or leaves it to the longer contexts below
it, in proportion to how well each would have coded the training texts.

The tree holds every string of the training texts and is never in one place. Texts are dealt into
blocks of some megabytes. Each block asks once for each distinct string in it. Strings that share
their nearest three bytes of context form a subtree, which one task weighs; only the top of the
tree, with contexts of up to two bytes, is weighed in one piece. The answers go back to the blocks,
where each text adds up its own. The word counts of the unigram baseline travel the same way.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainledger.llm import blocks
from rainledger.llm.tables import written

DEPTH = 5
# Deepest contexts of the tree's top. It has at most 2**24 strings, however long the texts.
TOP = 2
_BELOW = range(TOP + 1, DEPTH + 1)
# Bytes that UTF-8 never has: the end of a text, and what stands before its start.
_END, _BEFORE = 0xFF, 0xFE
# Bytes of text in a block, and strings weighed together, about.
_BLOCK_BYTES = 32_000_000
_BUCKET_STRINGS = 100_000
# Bytes of text that are coded at a time.
_PART_BYTES = 1 << 20
# Codes of a block that are held before equal ones are merged.
_MERGE_AT = 2_000_000
# Marks the code of a word; strings have 48 bits.
_WORD = np.uint64(1 << 63)


class Level(NamedTuple):
    """Decisions at one depth, sorted by key: chances of a 0 and a 1, and weight of this depth alone."""

    keys: np.ndarray
    zero: np.ndarray
    one: np.ndarray
    own: np.ndarray


def _strings(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte to code: its context, nearest byte first, followed by the byte; and its text."""
    data, bounds = blocks.flat_bytes(column, after=bytes([_END] + [_BEFORE] * DEPTH))
    data = np.concatenate([np.full(DEPTH, _BEFORE, np.uint8), blocks.lower_case(data)]).astype(np.uint64)
    codes = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        codes |= data[DEPTH - back:len(data) - back] << np.uint64(8 * (DEPTH + 1 - back))
    coded = data[DEPTH:] != _BEFORE
    return codes[coded], np.repeat(np.arange(len(column)), np.diff(bounds) - DEPTH)


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes of all lists, and the sums of their counts."""
    merged, at = np.unique(np.concatenate(codes), return_inverse=True)
    return merged, np.bincount(at, weights=np.concatenate(counts), minlength=len(merged)).astype(np.int64)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x of 1/2 or more, by Stirling's series from x + 6 on."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def _decisions(codes: np.ndarray, depth: int, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Key of the ``bit``-th decision of each string at a depth, and what was decided."""
    byte, one = codes & np.uint64(0xFF), np.uint64(1)
    context = codes >> np.uint64(8 * (DEPTH + 1 - depth))
    decided = (byte >> np.uint64(7 - bit)) & one
    return (context << np.uint64(8)) | (one << np.uint64(bit)) | (byte >> np.uint64(8 - bit)), decided


def fit_levels(codes: np.ndarray, counts: np.ndarray, depths: range,
               below: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[list[Level], tuple[np.ndarray, np.ndarray]]:
    """The weighted context tree of the counted strings, one level for each of ``depths``.

    ``below`` has, by key of the deepest level, the log probabilities of the subtrees under it. The
    same is returned for the level above the first.
    """
    levels: list[Level] = []
    for depth in reversed(depths):
        parts = [_decisions(codes, depth, bit) for bit in range(8)]
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        decided, weight = np.concatenate([d for _, d in parts]).astype(bool), np.tile(counts, 8).astype(float)
        ones = np.bincount(at, weights=weight * decided, minlength=len(keys))
        zeros = np.bincount(at, weights=weight * ~decided, minlength=len(keys))
        alone = _log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - np.log(np.pi) - _log_gamma(ones + zeros + 1)
        weighted, own = alone, np.ones(len(keys))
        if below is not None:
            split = np.bincount(np.searchsorted(keys, below[0]), weights=below[1], minlength=len(keys))
            weighted = np.logaddexp(alone, split) - np.log(2)
            own = np.exp(alone - np.log(2) - weighted)
        levels.append(Level(keys, (zeros + 0.5) / (ones + zeros + 1), (ones + 0.5) / (ones + zeros + 1), own))
        # A key has its farthest byte of context just before the decision.
        below = ((keys >> np.uint64(16)) << np.uint64(8)) | (keys & np.uint64(0xFF)), weighted
    return levels[::-1], below


def decision_chances(levels: list[Level], depths: range, codes: np.ndarray, longer: np.ndarray | None = None) -> np.ndarray:
    """Chance of each of the eight decisions of every string, by the contexts of ``depths``.

    ``longer`` has what still longer contexts predict. Where there is none (NaN), the longest context
    that the tree has predicts alone; where the tree has no context at all, the result is NaN.
    """
    chances = np.full((len(codes), 8), np.nan)
    for bit in range(8):
        chance, rest, last = np.zeros(len(codes)), np.ones(len(codes)), np.full(len(codes), np.nan)
        known = np.arange(len(codes))
        for depth, level in zip(depths, levels):
            keys, decided = _decisions(codes[known], depth, bit)
            at = np.searchsorted(level.keys, keys)
            found = np.append(level.keys, ~np.uint64(0))[at] == keys
            known, at, decided = known[found], at[found], decided[found]
            last[known] = np.where(decided == 1, level.one[at], level.zero[at])
            chance[known] += rest[known] * level.own[at] * last[known]
            rest[known] *= 1 - level.own[at]
        if longer is not None:
            last = np.where(np.isnan(longer[:, bit]), last, longer[:, bit])
        chances[:, bit] = chance + rest * last
    return chances


def _codes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all strings and of all words, each with the texts they stand in."""
    strings, owner = _strings(column)
    text = blocks.words_of(column, lower=True)
    words = blocks.fingerprints(text.data, text.starts, text.ends) | _WORD
    return strings, owner, words, np.repeat(np.arange(len(column)), np.diff(text.firsts))


def _questions(block: pa.Table) -> pa.Table:
    """Distinct strings and words of one block of texts, with their counts in its training texts."""
    codes, counts = [], []
    for part in blocks.blocks(block.to_batches(), size=_PART_BYTES):
        for training in (True, False):
            column = part.filter(pc.equal(part.column("training"), training)).column("text")
            if len(column):
                strings, _, words, _ = _codes(column)
                for found in (strings, words):
                    code, count = np.unique(found, return_counts=True)
                    codes.append(code)
                    counts.append(count * training)
        if sum(map(len, codes)) > _MERGE_AT:
            code, count = _merged(codes, counts)
            codes, counts = [code], [count]
    code, count = _merged(codes, counts)
    return pa.table({"block": np.full(len(code), block.column("block")[0].as_py()), "code": code.view(np.int64), "n": count})


def _subtrees(bucket: pa.Table) -> tuple[np.ndarray, list[Level], tuple[np.ndarray, np.ndarray]]:
    codes, counts = bucket.column("code").to_numpy().view(np.uint64), bucket.column("n").to_numpy()
    return codes, *fit_levels(codes[counts > 0], counts[counts > 0], _BELOW)


def _subtree_logs(bucket: pa.Table) -> pa.Table:
    """Log probabilities of the subtrees, by key of the level above them."""
    _, _, (keys, logs) = _subtrees(bucket)
    return pa.table({"key": keys.view(np.int64), "log": logs.astype(float)})


def _string_scores(top):
    def run(bucket: pa.Table) -> pa.Table:
        codes, levels, _ = _subtrees(bucket)
        longer = decision_chances(levels, _BELOW, codes)
        chances = decision_chances([Level(*level) for level in top.value], range(TOP + 1), codes, longer)
        scores = np.log10(np.where(np.isnan(chances), 0.5, chances)).sum(axis=1)
        return pa.table({"code": codes.view(np.int64), "value": scores})
    return run


def weigh_strings(strings: DataFrame) -> DataFrame:
    """log10 of the chance of each string's last byte after its context: code, value.

    ``strings`` has code, one row each, and n: its count in the training texts, which may be 0.
    """
    nearest = F.shiftright("code", 8 * (DEPTH - TOP))
    buckets = strings.withColumn("bucket", F.pmod(F.xxhash64(nearest), F.lit(strings.count() // _BUCKET_STRINGS + 1))).groupBy("bucket")
    below = buckets.applyInArrow(_subtree_logs, "key long, log double").groupBy("key").agg(F.sum("log").alias("log")).toPandas()
    far = (1 << 8 * (DEPTH + 1 - TOP)) - (1 << 8)
    short = (strings.where("n > 0").groupBy(F.col("code").bitwiseAND(F.lit(~far)).alias("code"))
             .agg(F.sum("n").alias("n")).toPandas())
    levels, _ = fit_levels(short["code"].to_numpy(np.int64).view(np.uint64), short["n"].to_numpy(np.int64), range(TOP + 1),
                           (below["key"].to_numpy(np.int64).view(np.uint64), below["log"].to_numpy(float)))
    top = strings.sparkSession.sparkContext.broadcast([tuple(level) for level in levels])
    return buckets.applyInArrow(_string_scores(top), "code long, value double")


def _add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Sums over the strings and words of each text of one block."""
    asked, values = answers.column("code").combine_chunks(), answers.column("value").to_numpy()
    found = []
    for part in blocks.blocks(texts.to_batches(), size=_PART_BYTES):
        strings, owner, words, of_word = _codes(part.column("text"))
        at = pc.index_in(pa.array(np.concatenate([strings, words]).view(np.int64)), value_set=asked).to_numpy()
        scores, counts = values[at[:len(strings)]], values[at[len(strings):]]

        def total(owners: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(owners, weights=weights, minlength=len(part))

        found.append(pa.table({
            "doc_id": part.column("doc_id"), "n_bytes": total(owner) - 1, "words": total(of_word),
            "known": total(of_word[counts > 0]), "logs": total(of_word, np.log10(counts + 1)).astype(float),
            "score": total(owner, scores).astype(float)}))
    return pa.concat_tables(found)


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of every whole text by a context tree and by a unigram baseline.

    ``docs`` has doc_id, text and training (boolean): whether to learn from the text. A-Z count as
    a-z. A null text is empty and scores its end alone. Repeated rows give repeated results, and an
    empty table none. Returns, for each row:

    * doc_id, n_bytes, score (the tree's log10 chance of the text and its end) and bits_per_byte.
      Without training texts every decision has a chance of one half.
    * n_tokens, n_known, train_tokens and base_score: words and one end, those seen in training, all
      N training tokens, and the sum of log10((c + 1) / (N + V + 1)) for tokens that occur c times
      among them, V being the number of distinct ones.
    """
    kind = dict(docs.dtypes)["doc_id"]
    size, ends = docs.agg(F.sum(F.octet_length("text") + 1), F.count_if("training")).first()
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit((size or 0) // _BLOCK_BYTES + 1)).alias("block")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce("training", F.lit(False)).alias("training"), block)
    asked = written(texts.groupBy("block").applyInArrow(_questions, "block long, code long, n long"), "questions")
    counts = written(asked.groupBy("code").agg(F.sum("n").alias("n")), "counts")
    words = counts.where("code < 0")
    answers = asked.select("block", "code").join(
        weigh_strings(counts.where("code >= 0")).unionByName(words.select("code", F.col("n").cast("double").alias("value"))), "code")
    sums = texts.drop("training").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _add_up, f"doc_id {kind}, n_bytes long, words long, known long, logs double, score double")
    trained, vocabulary = words.where("n > 0").agg(F.sum("n"), F.count("*")).first()
    trained, vocabulary = (trained or 0) + ends, vocabulary + (ends > 0)
    return sums.select(
        "doc_id", "n_bytes", "score", (-F.col("score") / float(np.log10(2)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
        (F.col("words") + 1).alias("n_tokens"), (F.col("known") + int(ends > 0)).alias("n_known"),
        F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 1)) - (F.col("words") + 1) * float(np.log10(trained + vocabulary + 1))).alias("base_score"))
