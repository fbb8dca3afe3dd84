"""Phrases whose words stand together more often than chance, counted with a full-text index per shard.

Texts are numbered word by word and gathered into shards.  A shard's index holds its words in
the order of what follows them (a Burrows-Wheeler transform), and once more in the order of what precedes them.
A phrase is then one interval in each order, and the words beside that interval are the words
next to the phrase: all phrases of one length grow by a word at once, to either side, with their counts.

Shards are written once and read for each length.  Their counts are summed by phrase; a phrase is only extended where
both phrases in it, one word shorter, can be frequent in the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

_END = b"\xff"  # stands for the end of a piece; no text holds this byte
_PIECES = bytes(_END[0] if byte in b".,;:!?\n\x0b\x0c\r" else byte for byte in range(256))
_ROWS = 1_000_000
_BUCKET_BITS = 32_768  # bits that Spark's bitmap functions keep in a row
_SALTS = 64


class Numbers(dict):
    """Numbers words in the order in which they turn up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def word_pieces(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with an end mark after each piece."""
    return (text.lower().translate(_PIECES) + _END).replace(_END, b" \xff ").split()


def context_order(words: np.ndarray, depth: int) -> np.ndarray:
    """Places of a circular text, in the order of the ``depth`` words that start there."""
    keys = words
    for step in range(1, depth):
        ranks = keys if step == 1 else np.unique(keys, return_inverse=True)[1]
        keys = words * (int(ranks.max(initial=0)) + 1) + np.roll(ranks, -1)
    return np.argsort(keys, kind="stable")


@dataclass
class Phrases:
    """Phrases of one length: their words, a row each, their counts, and where they start in both orders of places."""
    words: np.ndarray
    counts: np.ndarray
    starts: dict[str, np.ndarray]

    def where(self, keep: np.ndarray) -> Phrases:
        return Phrases(self.words[keep], self.counts[keep], {side: starts[keep] for side, starts in self.starts.items()})


class ShardIndex:
    """The words to the ``left`` and to the ``right`` of every place, in the order of the words on its other side."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.beside = {"left": left.astype(np.int64), "right": right.astype(np.int64)}
        self.size = len(left)
        self._places: dict[str, np.ndarray] = {}

    @classmethod
    def build(cls, words: np.ndarray, depth: int) -> ShardIndex:
        """Index a text in which 0 marks the ends of pieces, for phrases that grow from up to ``depth`` words."""
        back = words[::-1]
        return cls(np.roll(words, 1)[context_order(words, depth)], np.roll(back, 1)[context_order(back, depth)])

    def places(self, side: str) -> np.ndarray:
        """Sorted pairs of word and place: a search in them counts a word's occurrences before a place."""
        if side not in self._places:
            self._places[side] = np.sort(self.beside[side] * self.size + np.arange(self.size))
        return self._places[side]

    def single_words(self) -> Phrases:
        words, counts = np.unique(self.beside["left"], return_counts=True)
        starts = np.cumsum(counts) - counts
        return Phrases(words[:, None], counts, {side: starts for side in self.beside}).where(words > 0)

    def extend(self, phrases: Phrases, side: str, last: bool = False) -> Phrases:
        """All phrases with one word more on ``side``, with their counts; the ``last`` ones can't grow further."""
        if not len(phrases.counts):
            return Phrases(np.zeros((0, phrases.words.shape[1] + 1), np.int64), phrases.counts, phrases.starts)
        ends = np.cumsum(phrases.counts)
        owners = np.repeat(np.arange(len(ends)), phrases.counts)
        places = np.arange(ends[-1]) + np.repeat(phrases.starts[side] - ends + phrases.counts, phrases.counts)
        width = int(self.beside[side].max()) + 1
        pairs, counts = np.unique(owners * width + self.beside[side][places], return_counts=True)
        owners, beside = np.divmod(pairs, width)
        starts = {}
        if not last:
            # Here the new word stands first, so the phrase moves to where that word's occurrences lie.
            starts[side] = np.searchsorted(self.places(side), beside * self.size + phrases.starts[side][owners])
            # In the other order it stands last, so the old interval falls into parts by word.
            other = "right" if side == "left" else "left"
            before = np.cumsum(counts) - counts
            starts[other] = phrases.starts[other][owners] + before - before[np.searchsorted(owners, owners)]
        words = [beside[:, None], phrases.words[owners]]
        return Phrases(np.hstack(words if side == "left" else words[::-1]), counts, starts).where(beside > 0)


def _stored_words(words: np.ndarray) -> bytes:
    return pa.compress(words.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _loaded_words(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 4, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view("<i4").ravel()


_SHARD = "words array<string>, langs array<string>, counts array<long>, size long, before binary, after binary"


def build_shards(docs: DataFrame, depth: int, shard_words: int) -> DataFrame:
    """Index ``docs`` (``lang``, ``text`` as bytes) in shards of about ``shard_words`` words."""
    def shard(ids: dict[str, Numbers], texts: list[np.ndarray]) -> pa.RecordBatch:
        # Every language has numbers of its own, set one after the other from 1.
        starts, names, langs = {}, [], []
        for lang, numbers in ids.items():
            starts[lang] = len(names)
            names += [word.decode("utf-8", "replace") for word in list(numbers)[1:]]
            langs += [lang] * (len(numbers) - 1)
        words = np.concatenate([np.where(numbers > 0, numbers + starts[lang], 0) for lang, numbers in texts])
        index = ShardIndex.build(words, depth)
        counts = np.bincount(words, minlength=len(names) + 1)[1:]
        columns = [[names], [langs], [counts], [len(words)], [_stored_words(index.beside["left"])], [_stored_words(index.beside["right"])]]
        types = [pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(columns, types)],
                               ["words", "langs", "counts", "size", "before", "after"])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, held = {}, [], 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                numbers = ids.setdefault(lang, Numbers({_END: 0}))
                words = word_pieces(text.as_py())
                texts.append((lang, np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))))
                held += len(words)
                if held >= shard_words:
                    yield shard(ids, texts)
                    ids, texts, held = {}, [], 0
        if texts:
            yield shard(ids, texts)

    return docs.select("lang", "text").mapInArrow(shards, _SHARD)


def _word_hashes(words: list[str]) -> np.ndarray:
    """The same as Spark's ``xxhash64`` of each word."""
    return np.fromiter((xxhash.xxh64_intdigest(word, seed=42) for word in words), np.uint64, len(words))


def _rotated(hashes: np.ndarray, places: int) -> np.ndarray:
    return hashes << np.uint64(places) | hashes >> np.uint64(64 - places) if places else hashes


def frequent_bits(phrases: DataFrame, length: int, largest_bits: int) -> np.ndarray:
    """A bitmap of the hashes of phrases, at least 16 bits for each up to ``largest_bits`` altogether."""
    bits = _BUCKET_BITS
    known = phrases.count()
    while bits < min(16 * known, largest_bits):
        bits *= 2
    words = F.split("phrase", " ")
    hashed = [F.xxhash64(words[place]) for place in range(length)]
    mixed = hashed[0]
    for place, one in enumerate(hashed[1:], 1):
        mixed = mixed.bitwiseXOR(F.shiftleft(one, place).bitwiseOR(F.shiftrightunsigned(one, 64 - place)))
    slot = mixed.bitwiseAND(F.lit(bits - 1))
    rows = (phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", _BUCKET_BITS.bit_length() - 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("slot") % _BUCKET_BITS).alias("bits")).collect())
    bitmap = np.zeros((bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for row in rows:
        bitmap[row["bucket"]] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def phrase_counts(shards: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """Occurrences over all shards of the phrases of ``length`` words: ``lang``, ``phrase``, ``n``.

    ``frequent`` is the bitmap of phrases one word shorter; phrases that contain one not in it are left out.
    """
    known = shards.sparkSession.sparkContext.broadcast(frequent)

    def can_be_frequent(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
        bitmap = known.value
        mixed = np.bitwise_xor.reduce([_rotated(hashes[words[:, place]], place) for place in range(words.shape[1])])
        slots = mixed & np.uint64(len(bitmap) * 8 - 1)
        return bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1 > 0

    def shard_phrases(index: ShardIndex, hashes: np.ndarray) -> Phrases:
        phrases = index.single_words()
        for step in range(1, length):
            side, last = "right" if step % 2 else "left", step == length - 1
            if last:
                phrases = phrases.where(can_be_frequent(hashes, phrases.words))
            phrases = index.extend(phrases, side, last)
        return phrases.where(can_be_frequent(hashes, phrases.words[:, 1:] if side == "right" else phrases.words[:, :-1]))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names, langs = batch["words"][row].values, batch["langs"][row].values
                size = batch["size"][row].as_py()
                index = ShardIndex(*(_loaded_words(batch[side][row].as_py(), size) for side in ("before", "after")))
                phrases = shard_phrases(index, np.concatenate([np.zeros(1, np.uint64), _word_hashes(names.to_pylist())]))
                for start in range(0, len(phrases.counts), _ROWS):
                    words = phrases.words[start:start + _ROWS] - 1
                    texts = [names.take(pa.array(words[:, place])) for place in range(length)]
                    yield pa.record_batch([langs.take(pa.array(words[:, 0])), pc.binary_join_element_wise(*texts, " "),
                                           pa.array(phrases.counts[start:start + _ROWS])], ["lang", "phrase", "n"])

    rows = shards.select("words", "langs", "size", "before", "after").mapInArrow(counted, "lang string, phrase string, n long")
    # A phrase comes once from each shard, so there is little to add up before the exchange.
    return rows.repartition("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _cut_scores(candidates: DataFrame, known: DataFrame, longest: int) -> DataFrame:
    """``candidates`` with the lowest score of any cut in two: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``score``."""
    words = F.split("phrase", " ")
    cuts = F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut")
    cut = candidates.select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), cuts).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", 1, F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, longest), " ").alias("rest"))
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    wide = cut.selectExpr("*", "cast(a as decimal(15, 0)) as wide_a", "cast(l as decimal(15, 0)) * cast(r as decimal(15, 0)) as apart")
    scored = wide.withColumn("score", F.expr("wide_a * wide_a * 1000000bd div apart"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("lowest")
    return scored.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def _first_of_each(rows: DataFrame, group: str, order: list[Column], top: int) -> DataFrame:
    """The first ``top`` rows of each group with their ``rank``; a large group is thinned in parts first."""
    part = F.pmod(F.xxhash64("phrase"), F.lit(_SALTS))
    thinned = rows.withColumn("rank", F.row_number().over(Window.partitionBy(group, part).orderBy(*order))).where(F.col("rank") <= top)
    return thinned.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000,
                 shard_words: int = 2_000_000, largest_bits: int = 1 << 28) -> DataFrame:
    """Each language's best phrases of 2 to ``longest`` words: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are lower-cased (A-Z) and phrases don't reach over ``.,;:!?`` and line breaks.  A phrase counts ``a``
    times, ``least`` at least; its score compares that with the counts ``l`` and ``r`` of its two parts, cut where this
    is lowest: a million times a * a / (l * r), rounded down.  A phrase is dropped if a longer one that contains it has
    ``covered`` percent of its count or more.  ``n`` is the number of words of the language.

    Null texts are empty, and a null language is ``und``.  Every text is read whole and all counts are exact.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    shards = stored(build_shards(texts, longest - 1, shard_words), "phrase_shards")
    words = shards.select(F.explode(F.arrays_zip("words", "langs", "counts")).alias("w")).select("w.*")
    counts = stored(words.groupBy(F.col("langs").alias("lang"), F.col("words").alias("phrase")).agg(F.sum("counts").alias("n")), "phrase_words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    levels = [counts.where(F.col("n") >= least)]
    for length in range(2, longest + 1):
        frequent = frequent_bits(levels[-1], length - 1, largest_bits)
        levels.append(stored(phrase_counts(shards, length, frequent).where(F.col("n") >= least), f"phrases_{length}"))
    known, candidates = levels[0], levels[1]
    for level in levels[1:]:
        known = known.unionByName(level)
    for level in levels[2:]:
        candidates = candidates.unionByName(level)
    longer = candidates.where(F.size(F.split("phrase", " ")) > 2)
    inside = F.explode(F.array(F.regexp_extract("phrase", "^[^ ]+ (.*)$", 1), F.regexp_extract("phrase", "^(.*) [^ ]+$", 1)))
    within = longer.select("lang", inside.alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = candidates.join(within, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("n")))
    scored = _cut_scores(kept.drop("longer"), known, longest)
    best = _first_of_each(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
