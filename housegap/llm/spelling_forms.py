"""Groups spelling variants: each rare word is led to the frequent word one letter away.

Words one edit apart agree on their first or on their second half, so they are dealt
into blocks by their halves. In a block, one bitset per (position, letter) marks the
words with that letter there. A word is looked up by reading it once: four bitsets
hold the words that match so far without an error, with a replaced letter, with an
extra letter (their positions run one ahead) and with a missing letter (one behind).
Each step treats all words of the block at the same time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from housegap.llm.common import stored
from housegap.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form is at least so many times as frequent.
MIN_RATIO = 5
#: Rows that a block holds about. Halves that more words share are dealt into several blocks.
BLOCK_ROWS = 4_096
#: Different words a task counts before it passes their counts on.
COUNTED_WORDS = 200_000


def _counter(min_letters: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": pd.Series(list(counts), dtype=object), "n": list(counts.values())})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs = re.compile(f"[{LETTERS}]{{{min_letters},}}")
        counts: Counter = Counter()
        for pdf in batches:
            for text in pdf["text"].dropna():
                counts.update(runs.findall(text.encode().lower().decode()))  # bytes only lower A-Z
                if len(counts) >= COUNTED_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return count


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """How often (n) each word of at least ``min_letters`` letters occurs in all texts."""
    ship_package(docs.sparkSession)
    return (docs.select("text").mapInPandas(_counter(min_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def near_words(words: list[str], starts: list[int]) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of places in ``words`` where word j, one of the set starts[i], is one edit from word i."""
    holds: dict[tuple[int, str], int] = defaultdict(int)
    sized: dict[int, int] = defaultdict(int)
    for i, word in enumerate(words):
        bit = 1 << i
        sized[len(word)] |= bit
        for place in enumerate(word):
            holds[place] |= bit
    find = holds.get
    for i, word in enumerate(words):
        exact, replaced, longer, shorter = starts[i], 0, 0, 0
        for at, letter in enumerate(word):
            here = find((at, letter), 0)
            replaced = replaced & here | exact
            longer = (longer | exact) & find((at + 1, letter), 0)
            shorter = shorter & find((at - 1, letter), 0) | exact
            exact &= here
            if not (exact or replaced or longer or shorter):
                break
        size = len(word)
        near = (replaced & ~exact & sized.get(size, 0) | (longer | exact) & sized.get(size + 1, 0)
                | shorter & sized.get(size - 1, 0))
        while near:
            last = near.bit_length() - 1
            yield i, last
            near ^= 1 << last


def _meets_here(a: str, b: str, least: int, side: int) -> bool:
    """Whether a pair belongs to the halves of ``side`` in words of ``least`` letters, so that it counts once."""
    half = least // 2
    return min(len(a), len(b)) == least and (a[:half] == b[:half]) == (side == 0)


def _near_in_block(block: pd.DataFrame) -> pd.DataFrame:
    words, counts = block["word"].tolist(), block["n"].tolist()
    groups = list(zip(block["half"], block["low"], block["high"]))
    members: dict[tuple, int] = defaultdict(int)
    for i, (group, part) in enumerate(zip(groups, block["part"])):
        members[group, part] |= 1 << i
    # In a block of two parts, each word only meets the other part.
    starts = [members.get((group, group[1] + group[2] - part), 0) for group, part in zip(groups, block["part"])]
    found: dict[str, list] = {}
    sides, leasts = block["side"].tolist(), block["least"].tolist()
    for i, j in near_words(words, starts):
        if _meets_here(words[i], words[j], leasts[i], sides[i]):
            best = (-counts[j], words[j])
            have = found.setdefault(words[i], [0, best])
            have[0] += 1
            have[1] = min(have[1], best)
    rows = [(w, n, -best[0], best[1]) for w, (n, best) in found.items()]
    return pd.DataFrame(rows, columns=["word", "n_near", "form_n", "form"], dtype=object)


def near_counts(vocabulary: DataFrame, min_letters: int = MIN_LETTERS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each word with near words: how many (n_near), and the most frequent one (form, form_n).

    Of equally frequent ones the first in code-point order stands.
    """
    size = F.length("word")
    halves = []
    for least in (size, size - 1):  # as the shorter word of a pair, and as the longer one
        head = F.floor(least / 2).cast("int")
        halves += [F.struct(least.alias("least"), F.lit(0).alias("side"), F.substr("word", F.lit(1), head).alias("text")),
                   F.struct(least.alias("least"), F.lit(1).alias("side"), F.right("word", least - head).alias("text"))]
    filed = (vocabulary.select("word", "n", F.explode(F.array(*halves)).alias("h")).filter(F.col("h.least") >= min_letters)
             .select("word", "n", "h.least", "h.side", F.xxhash64("h.least", "h.side", "h.text").alias("half")))
    crowded = (filed.groupBy("half").count().filter(F.col("count") > 2 * block_rows)
               .select("half", F.ceil(F.col("count") / block_rows).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    dealt = (filed.join(crowded, "half", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))
    blocks = vocabulary.count() * 4 // block_rows + 1
    return (dealt.withColumn("block", F.pmod(F.xxhash64("half", "low", "high"), F.lit(blocks)))
            .groupBy("block").applyInPandas(_near_in_block, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
            .select("word", "n_near", (-F.col("best.col1")).alias("form_n"), "best.form"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word (word, form) reaches. Counts grow by a factor on the way, so it is short."""
    known = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(known.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                F.col("next").isNotNull().alias("moved")), "spelling-roots")
        known = step.select("word", "root")
        if step.filter("moved").isEmpty():
            return known


def spelling_forms(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                   min_ratio: int = MIN_RATIO) -> DataFrame:
    """One row (word, form, root, n, n_near, form_n) per frequent word of the column ``text``.

    Words are maximal runs of Latin letters with A-Z in lower case; n is how often
    one occurs in all texts, repeated rows included. n_near counts the words that
    differ by one inserted, deleted or replaced letter. The most frequent of them
    (of equals the first in code-point order) is the word's form if it occurs at
    least ``min_ratio`` times as often, else form is null. root follows the forms to
    their end and is the word itself where there is none. Null and empty texts hold
    no words, an empty table gives no rows, and a word may be of any length. Other
    columns of ``docs`` aren't read.
    """
    vocabulary = stored(word_counts(docs, min_letters).filter(F.col("n") >= min_count), "spelling-words")
    near = stored(near_counts(vocabulary, min_letters), "spelling-near")
    is_form = F.col("form_n") >= min_ratio * F.col("n")
    rows = (vocabulary.join(near, "word", "left")
            .withColumns({"n_near": F.coalesce("n_near", F.lit(0)), "form": F.when(is_form, F.col("form")),
                          "form_n": F.when(is_form, F.col("form_n"))}))
    return (rows.join(_roots(rows.filter("form IS NOT NULL")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
