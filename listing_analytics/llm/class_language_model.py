"""How likely a text is, by a language model over classes of words.

A word is drawn from its class, and a class follows the class before it, so a
small table of class pairs says which kinds of words follow each other.

1. All words of the training texts are counted.  The most frequent ones get
   classes; the others, and words never seen, share a class of their own.
2. Exchange clustering assigns the classes: each word in turn moves to where the
   training texts become likeliest.  Spark counts which words stand next to each other, and each task
   moves a block of words, against the classes that the others had before.
3. Texts are scored where they are, against the frequent words.  Rare words go
   through a join with the table of all counts, so no word is left out however
   many there are.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StructField, StructType

from listing_analytics.llm.corpus import cut_lineage, documents, find_package, text_groups, whole_text

#: Words with a class, at most: those met most often, twice at least.
VOCABULARY = 100_000
CLASSES = 128
ROUNDS = 4
#: About so many words are moved in one task.
BLOCK = 5_000
#: Words move together if they hold no more than this share of all tokens, and so many at most.
SHARE = 0.0001
TOGETHER = 64
#: Added to the count of each word, seen or not.
PRIOR = 0.1
#: Class pairs count as if so many more had been seen in the classes' usual shares.
PAIR_PRIOR = 5.0
#: Longer words go by a checksum of this length, which bounds the tables.
KEY_BYTES = 32
#: Different words that a worker counts before it passes their counts on.
WORDS_AT_A_TIME = 200_000
#: Tokens whose pairs it counts before it passes those on.
TOKENS_AT_A_TIME = 1_000_000

#: The end of a text counts as a token; no word is empty.
END = b""


def key(word: bytes) -> bytes:
    return word if len(word) <= KEY_BYTES else hashlib.blake2b(word, digest_size=KEY_BYTES).digest()


def words_of(text: bytes) -> list[bytes]:
    """What white space (ASCII) separates, with A to Z in lower case."""
    return text.lower().split()


class WordNumbers(dict):
    """Numbers of the frequent words; every other word has the one after them."""

    def __init__(self, words: list[bytes]) -> None:
        super().__init__(zip(words, range(len(words))))
        self.rare = len(words)

    def __missing__(self, word: bytes) -> int:
        return self.get(key(word), self.rare) if len(word) > KEY_BYTES else self.rare

    def __reduce__(self):
        return WordNumbers, (list(self),)


def numbered(texts: list[bytes], numbers: WordNumbers) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of each text, their numbers one text after another with an end after each, and where texts start."""
    words = [words_of(text) for text in texts]
    sizes = np.array([len(w) + 1 for w in words])
    ends = np.cumsum(sizes)
    flat = np.full(int(ends[-1]), numbers.rare + 1, dtype=np.int64)
    for end, size, of_text in zip(ends.tolist(), sizes.tolist(), words):
        flat[end - size : end - 1] = np.fromiter(map(numbers.__getitem__, of_text), np.int64, size - 1)
    return words, flat, ends - sizes


def texts_in(batches):
    """The texts of the one column of ``batches``, in groups of bounded size."""
    for batch in batches:
        yield from text_groups(batch.column(0).cast(pa.binary()))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` (its key) and ``n`` over the one text column of ``texts``, ends of texts included."""

    def count(batches):
        found: Counter[bytes] = Counter()

        def counted():
            out = pa.RecordBatch.from_arrays(
                [pa.array(map(key, found), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )
            found.clear()
            return out

        for group in texts_in(batches):
            for text in group:
                found.update(words_of(text))
            found[END] += len(group)
            if len(found) > WORDS_AT_A_TIME:
                yield counted()
        yield counted()

    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def count_neighbours(texts: DataFrame, numbers: WordNumbers) -> DataFrame:
    """How often tokens stand next to each other, in blocks of words: packed ``word``, ``place`` and ``n``.

    With w numbers for tokens, ``place`` is the number of a token that follows the word,
    w more for one before it, and 2w for the word itself, repeated.  An end stands
    before each text.
    """
    width = numbers.rare + 2

    def count(batches):
        pairs: list[np.ndarray] = []

        def counted():
            found, times = np.unique(np.concatenate(pairs), return_counts=True)
            pairs.clear()
            return pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], names=["pair", "n"])

        for group in texts_in(batches):
            _, flat, _ = numbered(group, numbers)
            pairs.append(np.concatenate([flat[-1:], flat[:-1]]) * width + flat)
            if sum(map(len, pairs)) > TOKENS_AT_A_TIME:
                yield counted()
        if pairs:
            yield counted()

    counted = texts.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    first, second = F.expr(f"cast(pair div {width} as int)"), F.expr(f"cast(pair % {width} as int)")
    side = lambda word, place: F.struct(word.alias("word"), place.alias("place"))
    sides = F.when(first == second, F.array(side(first, F.lit(2 * width)))).otherwise(
        F.array(side(first, second), side(second, first + width))
    )
    blocks = max(1, -(-numbers.rare // BLOCK))
    placed = counted.select(F.explode(sides).alias("side"), "n").select("side.*", "n")

    def pack(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([column.to_numpy().tobytes()], pa.binary()) for column in batch.columns], names=["word", "place", "n"]
            )

    return placed.repartitionById(blocks, F.col("word") % blocks).mapInArrow(pack, "word binary, place binary, n binary")


def unpacked(batches):
    """Words, places and counts of a block, some at a time."""
    for batch in batches:
        for word, place, n in zip(*batch.columns):
            yield np.frombuffer(word.as_py(), np.int32), np.frombuffer(place.as_py(), np.int32), np.frombuffer(n.as_py(), np.int64)


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def move_words(
    classes: np.ndarray, after: np.ndarray, before: np.ndarray, itself: np.ndarray, times: np.ndarray,
    table: np.ndarray, sizes: np.ndarray, free: int,
) -> np.ndarray:
    """Moves words in turn to the class, of the first ``free``, that makes the texts likeliest.

    ``after`` and ``before`` count the classes next to each word, ``itself`` its own
    repeats; ``table`` counts pairs of classes and ``sizes`` the tokens of each.
    Frequent words move one by one, and rarer ones a few together: as many as hold
    no more than ``SHARE`` of all tokens, which hardly changes where each should go.
    """
    table, sizes, classes = table.astype(float), sizes.astype(float), classes.copy()
    turns = np.cumsum(times) // max(1, int(SHARE * sizes.sum()))
    starts = np.flatnonzero(np.diff(turns, prepend=-1))
    starts = np.unique(np.concatenate([starts, np.arange(0, len(classes), TOGETHER)]))

    def put(rows: slice, sign: int) -> None:
        to = classes[rows]
        np.add.at(table, to, sign * after[rows])
        np.add.at(table.T, to, sign * before[rows])
        np.add.at(table, (to, to), sign * itself[rows])
        np.add.at(sizes, to, sign * times[rows])
        # Words moved since the neighbours were counted can leave a place below zero.
        np.maximum(table, 0, out=table)

    for start, end in zip(starts, [*starts[1:], len(classes)]):
        rows = slice(start, end)
        put(rows, -1)
        logs = xlogx(table)
        gain = -2 * (xlogx(sizes[:free] + times[rows, None]) - xlogx(sizes[:free]))
        for counts, lines, line_logs in ((after[rows], table.T, logs.T), (before[rows], table, logs)):
            word, at = np.nonzero(counts)
            if len(word):
                # Many words have the same count next to the same class.
                kinds, kind = np.unique(counts[word, at] * len(table) + at, return_inverse=True)
                at, n = (kinds % len(table)).astype(int), kinds // len(table)
                gains = xlogx(lines[at, :free] + n[:, None]) - line_logs[at, :free]
                first = np.flatnonzero(np.diff(word, prepend=-1))
                gain[word[first]] += np.add.reduceat(gains[kind], first, axis=0)
        # A class next to itself: all three counts meet in one place of the table.
        a, b, own = after[rows, :free], before[rows, :free], itself[rows, None]
        word, at = np.nonzero((a > 0) & (b > 0) | (own > 0))
        held, a, b, own = np.diagonal(table)[at], a[word, at], b[word, at], own[word, 0]
        gain[word, at] += xlogx(held + a + b + own) - xlogx(held + a) - xlogx(held + b) + xlogx(held)
        classes[rows] = gain.argmax(axis=1)
        put(rows, 1)
    return classes


def exchange(neighbours: DataFrame, times: np.ndarray, classes: int, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each token number, and how often each class follows another.

    The last two numbers, rare words and ends, keep a class each of their own.
    """
    words, total = len(times) - 2, classes + 2
    class_of = np.concatenate([np.arange(words) % classes, [classes, classes + 1]])

    def places() -> np.ndarray:
        """For each ``place``, where the class that stands there is counted."""
        return np.concatenate([class_of, class_of + total, [2 * total]])

    def class_table() -> np.ndarray:
        of_word, of_place = class_of, places()

        def add(batches):
            sums = np.zeros(total * total)
            for word, place, n in unpacked(batches):
                first, second = of_word[word], of_place[place]
                second = np.where(second == 2 * total, first, second)
                after = second < total
                sums += np.bincount(first[after] * total + second[after], n[after], len(sums))
            filled = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(sums[filled].astype(np.int64))], names=["pair", "n"])

        table = np.zeros(total * total, dtype=np.int64)
        for row in neighbours.mapInArrow(add, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).collect():
            table[row["pair"]] = row["n"]
        return table.reshape(total, total)

    for _ in range(rounds):
        table, sizes, of_word, of_place = class_table(), np.bincount(class_of, times, total), class_of, places()

        def move(batches):
            row_of = np.full(words + 2, -1)
            counts = np.zeros((0, 2 * total + 1))
            for word, place, n in unpacked(batches):
                new = np.unique(word[row_of[word] < 0])
                row_of[new] = np.arange(len(counts), len(counts) + len(new))
                counts = np.concatenate([counts, np.zeros((len(new), counts.shape[1]))])
                # Rows of a batch can meet in one place.
                np.add.at(counts, (row_of[word], of_place[place]), n)
            numbers = np.flatnonzero(row_of[:words] >= 0)
            counts = counts[row_of[numbers]]
            moved = move_words(
                of_word[numbers], counts[:, :total], counts[:, total:-1], counts[:, -1], times[numbers], table, sizes, classes
            )
            yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(moved)], names=["word", "class"])

        class_of = class_of.copy()
        for row in neighbours.mapInArrow(move, "word bigint, class bigint").collect():
            class_of[row["word"]] = row["class"]
    return class_of, class_table()


def frequent_words(counts: DataFrame, limit: int) -> list[tuple[bytes, int]]:
    """The words met most often, twice at least, and their counts: all down to the lowest
    count that keeps to ``limit``.  Only they reach the driver."""
    repeated = counts.where((F.col("word") != F.lit(END)) & (F.col("n") > 1))
    least = None
    for n, words in repeated.groupBy("n").count().orderBy(F.desc("n")).limit(limit).collect():
        limit -= words
        if limit < 0:
            break
        least = n
    found = repeated.where(F.col("n") >= least).collect() if least else []
    return sorted(((bytes(row["word"]), row["n"]) for row in found), key=lambda word: (-word[1], word[0]))


@dataclass
class ClassModel:
    """All that scoring needs besides the counts of rare words.  Its size follows the vocabulary's bound."""

    numbers: WordNumbers
    tokens: int
    distinct: int
    rare_tokens: int
    rare_distinct: int
    times: np.ndarray
    class_of: np.ndarray
    table: np.ndarray

    def unigram_logs(self) -> np.ndarray:
        """log10 share of each numbered token among all; 0 for rare words."""
        logs = np.log10((self.times + PRIOR) / (self.tokens + PRIOR * (self.distinct + 1)))
        logs[self.numbers.rare] = 0
        return logs

    def emission_logs(self) -> np.ndarray:
        """log10 probability of each numbered token in its class; 0 for rare words."""
        sizes = np.bincount(self.class_of, self.times, len(self.table))
        logs = np.log10(np.maximum(self.times, 1) / np.maximum(sizes[self.class_of], 1))
        logs[self.numbers.rare] = 0
        return logs

    def transition_logs(self) -> np.ndarray:
        """log10 probability of each class (column) after each other (row)."""
        shares = (self.table.sum(axis=0) + PRIOR) / (self.table.sum() + PRIOR * len(self.table))
        return np.log10((self.table + PAIR_PRIOR * shares) / (self.table.sum(axis=1, keepdims=True) + PAIR_PRIOR))


def learn(texts: DataFrame, vocabulary: int = VOCABULARY, classes: int = CLASSES, rounds: int = ROUNDS) -> tuple[ClassModel, DataFrame]:
    """The model of the one text column of ``texts``, and the counts of all its words."""
    find_package(texts.sparkSession)
    counts = cut_lineage(count_words(texts))
    ends = F.col("word") == F.lit(END)
    tokens, distinct, end_count = counts.agg(F.sum("n"), F.count("*"), F.sum(F.when(ends, F.col("n")))).first()
    top = frequent_words(counts, vocabulary)
    numbers = WordNumbers([word for word, _ in top])
    known = np.array([n for _, n in top], dtype=np.int64)
    rare_tokens = (tokens or 0) - int(known.sum()) - (end_count or 0)
    rare_distinct = distinct - len(top) - (1 if end_count else 0)
    times = np.concatenate([known, [rare_tokens, end_count or 0]])
    class_of, table = exchange(cut_lineage(count_neighbours(texts, numbers)), times, classes, rounds)
    return ClassModel(numbers, tokens or 0, distinct, rare_tokens, rare_distinct, times, class_of, table), counts


RARE = ArrayType(StructType([StructField("word", BinaryType()), StructField("times", LongType())]))
RARE_ARROW = pa.list_(pa.struct([("word", pa.binary()), ("times", pa.int64())]))
PARTS = StructType(
    [
        StructField("n_tokens", LongType()), StructField("n_known", LongType()), StructField("base_score", DoubleType()),
        StructField("score", DoubleType()), StructField("rare", RARE),
    ]
)


def score(docs: DataFrame, model: ClassModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without ``text``, with its number of tokens, those known from training, and log10
    probabilities of the text: ``base_score`` by words alone and ``score`` by classes.

    A missing text is an empty one: its end is its only token.
    """
    spark = docs.sparkSession
    find_package(spark)
    shared = spark.sparkContext.broadcast((model.numbers, model.class_of))
    unigrams, emissions, transitions = model.unigram_logs(), model.emission_logs(), model.transition_logs()
    known = (model.times > 0).astype(np.int64)
    known[model.numbers.rare] = 0

    @F.arrow_udf(PARTS)
    def parts(texts: pa.Array) -> pa.Array:
        numbers, class_of = shared.value
        sums: list[list[np.ndarray]] = [[], [], [], []]
        rare = [pa.array([], RARE_ARROW)]
        for group in text_groups(texts.cast(pa.binary())):
            words, flat, starts = numbered(group, numbers)
            classes = class_of[flat]
            follows = transitions[np.concatenate([classes[-1:], classes[:-1]]), classes]
            for out, values in zip(sums, (np.ones_like(flat), known[flat], unigrams[flat], follows + emissions[flat])):
                out.append(np.add.reduceat(values, starts))
            is_rare = flat == numbers.rare
            found = [
                Counter(of_text[i] for i in np.flatnonzero(is_rare[start : start + len(of_text)]).tolist())
                for start, of_text in zip(starts.tolist(), words)
            ]
            items = pa.StructArray.from_arrays(
                [
                    pa.array([key(word) for of_text in found for word in of_text], pa.binary()),
                    pa.array([n for of_text in found for n in of_text.values()], pa.int64()),
                ],
                names=["word", "times"],
            )
            rare.append(pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), items))
        columns = [pa.array(np.concatenate(s) if s else []) for s in sums]
        columns = [c.cast(kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]
        return pa.StructArray.from_arrays([*columns, pa.concat_arrays(rare)], names=PARTS.names)

    results = PARTS.names[:4]
    others = [c for c in docs.columns if c != text]
    found = cut_lineage(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row"), parts(whole_text(text)).alias("parts")).select(
            F.monotonically_increasing_id().alias("place"), "row", "parts.*"
        )
    )

    def log_share(total: int, distinct: int) -> Column:
        return F.col("times") * F.log10((F.col("n") + PRIOR) / F.lit(total + PRIOR * (distinct + 1)))

    rare = found.select("place", F.explode("rare").alias("r")).select("place", "r.*")
    looked_up = rare.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    of_rare = looked_up.select(
        "place", F.lit(None).cast(found.schema["row"].dataType).alias("row"), F.lit(0).alias("n_tokens"),
        F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("n_known"),
        log_share(model.tokens, model.distinct).alias("base_score"),
        log_share(model.rare_tokens, model.rare_distinct).alias("score"),
    )
    together = found.select("place", "row", *results).union(of_rare).groupBy("place")
    summed = together.agg(F.first("row", ignorenulls=True).alias("row"), *[F.sum(c).alias(c) for c in results])
    return summed.select("row.*", *results)


def held_out() -> Column:
    """Whether a document is not learned from: a tenth of all, by checksum of the id, and those without one."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document by a model of those that are not held out."""
    docs = documents(spark, tables_dir)
    model, counts = learn(docs.where(~held_out()).select(whole_text().alias("text")))
    scored = score(docs.select("doc_id", held_out().alias("held_out"), "text"), model, counts)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
