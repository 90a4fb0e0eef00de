"""Probability of texts under a unigram model of subword pieces, over all segmentations.

A word can be cut into the pieces of a vocabulary in many ways; its probability is the sum
over all of them, found by a recursion over the word's bytes. A piece's weight comes from
the order of the vocabulary's own scores and from how often the vocabulary's own cuts of
the training texts' distinct words use it. The training texts' words are pieces too, by
their own counts, less a discount that leaves room for the words spelled in others.

As most words occur again and again, each distinct word is worked on once. A text's
score is the sum over its words: frequent words are few and go to every task, the others
are looked up by a join.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll import session

# Words that make up at least this part of all tokens go to every task: at most as many as its inverse.
FREQUENT_PART = 1 / 500_000
# Distinct words that a task counts before it hands them on.
COUNTED_WORDS = 200_000
CHUNK_WORDS = 100_000
# The end of a text, among its words: none can hold a line end.
END = b"\n"


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, number: int) -> bytes:
    """A piece as it stands in texts; a space stands for the start of a word."""
    piece = model.id_to_piece(number)
    return bytes([int(piece[3:-1], 16)]) if model.is_byte(number) else piece.replace("▁", " ").encode()


def piece_weights(model: sentencepiece.SentencePieceProcessor, uses: dict[int, int]) -> dict[bytes, float]:
    """Weights of a vocabulary's pieces by their ``uses``, and as if each had been used once more on average.

    That share falls with the rank of the vocabulary's scores. Every single byte is a piece,
    so all texts can be cut.
    """
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i))]
    counts = Counter()
    for number in plain:
        counts[_piece_bytes(model, number)] += uses.get(number, 0)
    plain.sort(key=lambda i: (model.is_byte(i), -model.get_score(i)))
    ranked = dict.fromkeys([_piece_bytes(model, i) for i in plain] + [bytes([value]) for value in range(256)])
    shares = {piece: 1 / (10 + rank) for rank, piece in enumerate(ranked) if b" " not in piece[1:]}
    scale = len(shares) / sum(shares.values())
    total = sum(counts[piece] for piece in shares) + len(shares)
    return {piece: (counts[piece] + share * scale) / total for piece, share in shares.items()}


class Lattice:
    """All segmentations of words into weighted pieces."""

    def __init__(self, weights: dict[bytes, float]):
        self.logs = {piece: math.log(weight) for piece, weight in weights.items()}
        self.longest = max(map(len, weights))

    def log10(self, word: bytes) -> float:
        """Log probability of a word, summed over its segmentations."""
        get, longest, sums = self.logs.get, self.longest, [0.0]
        for end in range(1, len(word) + 1):
            last = []
            for start in range(max(0, end - longest), end):
                log = get(word[start:end])
                if log is not None:
                    last.append(sums[start] + log)
            most = max(last)
            sums.append(most + math.log(sum([math.exp(log - most) for log in last])) if len(last) > 1 else most)
        return sums[-1] / math.log(10)


def text_words(text: bytes | None) -> list[bytes]:
    """Words with ASCII letters lower-cased, then the end of the text."""
    return [*(text or b"").lower().split(), END]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learnt, others = Counter(), Counter()

    def counted() -> pa.RecordBatch:
        words = learnt.keys() | others.keys()
        counts = [
            pa.array(words, pa.binary()),
            pa.array([learnt[word] + others[word] for word in words], pa.int64()),
            pa.array([learnt[word] for word in words], pa.int64()),
        ]
        learnt.clear()
        others.clear()
        return pa.RecordBatch.from_arrays(counts, ["word", "seen", "count"])

    for batch in batches:
        for text, trains in zip(batch["text"].to_pylist(), batch["trains"].to_pylist(), strict=True):
            (learnt if trains else others).update(text_words(text))
            if len(learnt) + len(others) >= COUNTED_WORDS:
                yield counted()
    if learnt or others:
        yield counted()


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of the texts occurs, in all (``seen``) and where ``trains`` is true (``count``)."""
    counts = docs.mapInArrow(_count_words, "word binary, seen long, count long")
    return counts.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))


def count_pieces(words: DataFrame, model: sentencepiece.SentencePieceProcessor) -> dict[int, int]:
    """How often the vocabulary's own cuts of the distinct words with a ``count`` use each piece."""
    serialized = model.serialized_model_proto()

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, uses = sentencepiece.SentencePieceProcessor(model_proto=serialized), Counter()
        for batch in batches:
            for pieces in model.encode(batch["word"].to_pylist(), num_threads=1):
                uses.update(pieces)
        yield pa.RecordBatch.from_arrays([pa.array(uses.keys(), pa.int64()), pa.array(uses.values(), pa.int64())], ["piece", "uses"])

    pieces = words.where("count > 0").select(F.col("word").cast("string").alias("word")).mapInArrow(used, "piece long, uses long")
    return {row.piece: row.uses for row in pieces.groupBy("piece").agg(F.sum("uses").alias("uses")).collect()}


def word_log10(spelled: float, count: int, discount: float, tokens: int, spelled_part: float) -> float:
    """Log probability of a word that is either one piece, by its count, or spelled in others."""
    if count == 0:
        return math.log10(spelled_part) + spelled
    return math.log10((count - discount) / tokens + spelled_part * 10**spelled)


def _score_words(weights: dict[bytes, float], *model):
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(weights)
        for batch in batches:
            words = zip(batch["word"].to_pylist(), batch["count"].to_pylist(), strict=True)
            scores = [word_log10(lattice.log10(b" " + word), count, *model) for word, count in words]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return scored


SUMS = (
    "doc_id long, text_hash long, n_tokens long, known long, base double, score double, "
    "others array<struct<word: binary, times: long>>"
)


def _sum_words(frequent: dict[bytes, tuple[int, float, float]]):
    """Each text's sums over frequent words, and a list of its other words.

    The list begins with an entry that is no word, as it holds a space.
    """

    def batch_of(rows: list[tuple], ends: list[int], words: list[bytes], times: list[int]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 4 + [pa.float64()] * 2
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        entries = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries))
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_tokens", "known", "base", "score", "others"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, ends, others, counts = [], [0], [], []
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("doc_id", "text_hash", "text")]
            for doc_id, text_hash, text in zip(*columns, strict=True):
                words = text_words(text)
                known, base, score = 0, 0.0, 0.0
                others.append(b" %d" % text_hash)
                counts.append(0)
                for word, times in Counter(words).items():
                    if word in frequent:
                        count, word_base, word_score = frequent[word]
                        known += times if count else 0
                        base += times * word_base
                        score += times * word_score
                    else:
                        others.append(word)
                        counts.append(times)
                rows.append((doc_id, text_hash, len(words), known, base, score))
                ends.append(len(others))
                if len(others) >= CHUNK_WORDS:
                    yield batch_of(rows, ends, others, counts)
                    rows, ends, others, counts = [], [0], [], []
        if rows:
            yield batch_of(rows, ends, others, counts)

    return summed


def score_texts(docs: DataFrame, vocabulary: str, trains: Column) -> DataFrame:
    """Log probability of every text, learnt from the rows of ``docs`` for which ``trains`` is true.

    ``vocabulary`` is a ``sentencepiece`` file that the Spark driver can read. Texts are
    lower-cased (A to Z) and cut into words at spaces and the ASCII control characters from
    tab to carriage return; the end of a text counts as one more token. Null and empty texts
    have that token only.

    Returns a row for each row of ``docs``, repeated ones and those without a ``doc_id`` too:
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in the training texts),
    ``train_tokens`` (the number of all their tokens), ``base_score`` (log10 probability
    under counts of whole words with one added to each) and ``score`` (the same under the
    subword model). Other columns are ignored. Without training texts, the vocabulary's own
    weights are used. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.col("text").cast("binary").alias("text"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
    )
    area = session.new_work_area(spark, "words")
    count_words(texts.select("text", "trains")).write.parquet(f"{area}/counts")
    counts = spark.read.parquet(f"{area}/counts")
    all_tokens, tokens, distinct, once, twice = counts.agg(
        *[F.coalesce(F.sum(name), F.lit(0)) for name in ("seen", "count")],
        *[F.count_if(F.expr(condition)) for condition in ("count > 0", "count = 1", "count = 2")],
    ).first()
    # Absolute discounting: the share of words seen once tells how likely new ones are.
    discount = (once + 1) / (once + 2 * twice + 2)
    spelled_part = discount * distinct / tokens if tokens else 1.0
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    weights = piece_weights(model, count_pieces(counts, model))
    scorer = _score_words(weights, discount, tokens, spelled_part)
    counts.mapInArrow(scorer, "word binary, seen long, count long, score double").write.parquet(f"{area}/scores")
    scored = spark.read.parquet(f"{area}/scores").withColumn(
        "base", F.log10((F.col("count") + 1) / F.lit(float(tokens + distinct + 1)))
    )
    is_frequent = F.col("seen") >= F.lit(all_tokens * FREQUENT_PART)
    frequent = {bytes(row.word): (row["count"], row.base, row.score) for row in scored.where(is_frequent).collect()}
    sums = texts.select("doc_id", "text_hash", "text").mapInArrow(_sum_words(frequent), SUMS)
    first = F.col("place") == 0
    words = sums.select("*", F.posexplode("others").alias("place", "other")).select(
        "doc_id",
        "text_hash",
        "other.*",
        *[F.when(first, F.col(name)).alias(name) for name in ("n_tokens", "known", "base", "score")],
    )
    looked_up = words.join(
        scored.where(~is_frequent).select("word", "count", F.col("base").alias("word_base"), F.col("score").alias("word_score")),
        "word",
        "left",
    )
    sums = looked_up.groupBy("doc_id", "text_hash").agg(
        F.count("n_tokens").alias("copies"),
        F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("count") > 0, F.col("times")), F.lit(0))).alias("known"),
        F.sum(F.coalesce("base", F.col("times") * F.col("word_base"))).alias("base"),
        F.sum(F.coalesce("score", F.col("times") * F.col("word_score"))).alias("score"),
    )
    # Rows that repeat a doc_id and text were summed together.
    return sums.select(
        "doc_id",
        "n_tokens",
        F.expr("known div copies").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")
