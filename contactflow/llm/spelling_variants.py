"""Grouping words with their likely correct spelling, found among near words.

Two words are near if they differ by one inserted, deleted or replaced character.  Each
word chooses two disjoint rare bigrams, its pivots, of which one edit can spoil only one.
Pivots are looked up in an index of the rarest bigrams, the gram prefix, of all words:
whichever word of a near pair has the rarer prefix, a pivot of it that the edit spared is
in the other's.  The edit lies on one side of that pivot, in one half of that side, so the
pivot's position from the other end and all other text are equal.  They are looked up
together, and pairs found this way are verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.sources.scratch import Scratch

#: Letters of a word: basic Latin and Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bigrams whose counts every task knows; rarer ones count as equally rare.
KNOWN_GRAMS = 20_000

#: Bigrams in a prefix: with three, two of them never overlap.
PREFIX_GRAMS = 3

#: Parts of the text beside a pivot, one of which holds the edit.  More parts make more keys,
#: but fewer words agree on one by chance.
SIDE_PARTS = 3

#: Marks around a word, so that the shortest word has three bigrams as well.
_OPEN, _CLOSE = "\u0002\u0002", "\u0003\u0003"


def word_runs(docs: DataFrame, min_length: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters in the whole ``text`` of ``docs``.

    Only A-Z are lower-cased.  Shorter runs are left out; a null text has none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"({LETTERS}{{{min_length},}}+)"), 1)
    words = docs.select("doc_id", F.explode(runs).alias("word"))
    # Lower-casing plain ASCII is much faster than translating letter by letter.
    is_ascii = F.length("word") == F.octet_length("word")
    return words.withColumn("word", F.when(is_ascii, F.lower("word")).otherwise(F.translate("word", _UPPER, _UPPER.lower())))


def count_words(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Distinct values of ``word`` with their count ``n``, without short and rare ones."""
    long_enough = words.where(F.length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def disjoint_pivots(grams: list[tuple[int, int]], wanted: int = 2) -> list[int]:
    """Positions of ``wanted`` bigrams that do not overlap, with the least total count.

    ``grams`` are positions and counts, ascending by position.  The best choice among the
    first grams either leaves the last of them out or adds it to a choice that ends before.
    """
    best: list[list[tuple[int, tuple[int, ...]] | None]] = [[(0, ())] + [None] * wanted]
    last = -2
    for position, count in grams:
        row = best[-1].copy()
        free = best[-1] if last + 2 <= position else best[-2]  # only the last one can overlap
        for size in range(1, wanted + 1):
            fewer = free[size - 1]
            if fewer is not None and (row[size] is None or fewer[0] + count < row[size][0]):
                row[size] = (fewer[0] + count, (*fewer[1], position))
        best.append(row)
        last = position
    return list(best[-1][wanted][1])


def _gram_positions(words: DataFrame, counts: dict[str, int]) -> DataFrame:
    """``marked`` words with the positions of their ``prefix`` and their two ``pivots``."""

    ranks_of = {gram: (count, gram) for gram, count in counts.items()}

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes, pivots = [], []
            for word in batch["marked"].to_pylist():
                grams = [word[i : i + 2] for i in range(len(word) - 1)]
                ranks = [ranks_of.get(gram) or (0, gram) for gram in grams]
                last = sorted(ranks)[PREFIX_GRAMS - 1]
                prefix = [i for i, rank in enumerate(ranks) if rank <= last]  # repeats of the last one, too
                prefixes.append(prefix)
                pivots.append(disjoint_pivots([(i, ranks[i][0]) for i in prefix]))
            kind = pa.list_(pa.int32())
            yield pa.record_batch({"marked": batch["marked"], "prefix": pa.array(prefixes, kind), "pivots": pa.array(pivots, kind)})

    return words.mapInArrow(choose, "marked string, prefix array<int>, pivots array<int>")


def _spared(position: Column, length: Column) -> tuple[list[Column], list[Column]]:
    """Hashes of the text one edit can leave, if it spares the bigram at ``position``.

    First for edits behind the bigram, then for those before it.  Position and ``length``
    are those in the indexed word; the text may be either word's.
    """
    text = F.col("marked")

    def keys(side: int, place: Column, start: Column, size: Column) -> list[Column]:
        bounds = [start + F.floor(size * part / SIDE_PARTS).cast("int") for part in range(SIDE_PARTS + 1)]
        return [
            F.xxhash64(F.lit(side), F.lit(part), place, length, F.left(text, bounds[part]), F.right(text, length - bounds[part + 1]))
            for part in range(SIDE_PARTS)
        ]

    return keys(0, position, position + 2, length - position - 2), keys(1, length - position, F.lit(0), position)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct values of ``word`` that are one edit apart, each once."""
    scratch = Scratch(words.sparkSession, "spelling")
    marked = words.select(F.concat(F.lit(_OPEN), "word", F.lit(_CLOSE)).alias("marked")).where("marked IS NOT NULL").distinct()
    marked = scratch.store(marked)
    positions = F.sequence(F.lit(1), F.length("marked") - 1)
    grams = marked.select(F.explode(F.transform(positions, lambda i: F.substring("marked", i, F.lit(2)))).alias("gram"))
    common = grams.groupBy("gram").count().orderBy(F.desc("count"), "gram").limit(KNOWN_GRAMS)
    chosen = scratch.store(_gram_positions(marked, {row["gram"]: row["count"] for row in common.collect()}))

    position, length = F.col("position"), F.col("length")
    behind, before = _spared(position, length)
    index = chosen.select("marked", F.length("marked").alias("length"), F.explode("prefix").alias("position"))
    index = index.select(F.col("marked").alias("other"), F.explode(F.array(*behind, *before)).alias("spared"))

    # An edit before the second pivot spares it and all that follows; any other edit lies
    # behind the first pivot and spares it and all before.
    own = F.length("marked")
    pivots = chosen.select("marked", "pivots", F.explode(F.array(own - 1, own, own + 1)).alias("length"))
    first = pivots.withColumn("position", F.col("pivots")[0]).select("marked", F.explode(F.array(*behind)).alias("spared"))
    second = pivots.withColumn("position", F.col("pivots")[1] + length - own)
    second = second.select("marked", F.explode(F.array(*before)).alias("spared"))

    # The index is many times its table's size on disk, so it must not be broadcast.
    found = first.union(second).join(index.hint("merge"), "spared")
    found = found.where((F.col("marked") != F.col("other")) & (F.levenshtein("marked", "other", 1) == 1))
    pairs = found.select(F.least("marked", "other").alias("a"), F.greatest("marked", "other").alias("b")).distinct()

    def plain(name: str) -> Column:
        return F.substring(name, F.lit(len(_OPEN) + 1), F.length(name) - len(_OPEN + _CLOSE)).alias(name)

    return pairs.select(plain("a"), plain("b"))


def group_spellings(counted: DataFrame, min_ratio: int = 10) -> DataFrame:
    """Lead every word to the spelling it probably stands for.

    ``counted`` has distinct ``word`` values and their counts ``n``; rows without either
    are left out.  A word's ``form`` is its near word with the largest count (the first in
    code-point order on ties) if that is at least ``min_ratio`` times its own, else null.
    ``root`` is where the forms lead in the end, the word itself if it has none.  Returns
    ``word``, ``form``, ``root``, ``n``, ``n_near`` (near words) and ``form_n``.
    """
    scratch = Scratch(counted.sparkSession, "spelling-groups")
    counted = scratch.store(counted.select("word", "n").where("word IS NOT NULL AND n IS NOT NULL"))
    pairs = scratch.store(near_words(counted))
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    near = both.join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    form_n = -F.col("best.rank")
    led = F.coalesce(form_n >= min_ratio * F.col("n"), F.lit(False))
    words = scratch.store(
        counted.join(best, "word", "left").select(
            "word",
            F.when(led, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(led, form_n).alias("form_n"),
        )
    )
    # Counts grow tenfold with every step, so chains are short; each turn halves them.
    steps = scratch.store(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.store(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        done = moved.where("next IS NOT NULL").isEmpty()
        steps = moved.drop("next")
        if done:
            break
    return words.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
