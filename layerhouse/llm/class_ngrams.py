"""Scores of texts by a class-based bigram model.

Every word belongs to one class. A word follows another one with the probability
that its class follows that word's class, times its own share of its class. What
is left for words that were never seen is, after each class, the share of words
that occur only once in the training texts.

Classes come from exchange clustering. Each word is described by how often it
follows each of the most frequent words (its contexts), counted over all training
texts. A round moves all words at once to the class whose members follow the same
classes most alike, which raises the likelihood of the training texts; then the
contexts take the new classes of their words. The contexts of one word form one
row, so a round is a single pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerhouse.llm.texts import slices
from layerhouse.session import stored

CLASSES = 64
#: Words that serve as contexts; a task holds them in memory.
CONTEXTS = 2**14
ROUNDS = 6
#: Words that a task scores without looking them up in the table of words.
HELD = 2**18
#: Weight of a class's overall frequency against its frequency after another class.
PRIOR = 20.0
#: Stands for the end of a text, and so for what precedes the next one's first word.
END = ""


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(the lower-case words of all texts, each text followed by END, the number
    of the text that each belongs to). Only A-Z are lower-cased, and only ASCII
    white space separates words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string()))
    # A blank at either side leaves an empty part there; those become none.
    words, row = parts.flatten(), pc.list_parent_indices(parts).to_numpy()
    real = pc.not_equal(words, "")
    words, row = words.filter(real), row[real.to_numpy(zero_copy_only=False)]
    ends = np.searchsorted(row, np.arange(len(texts)), side="right")
    order = np.insert(np.arange(len(words)), ends, len(words))
    return pa.concat_arrays([words, pa.array([END], words.type)]).take(pa.array(order)), np.insert(row, ends, np.arange(len(texts)))


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        found = pc.value_counts(tokens(batch["text"])[0])
        found = found.filter(pc.greater(found.field("counts"), 1))
        yield pa.RecordBatch.from_arrays([found.field("values").cast(pa.string()), found.field("counts")], ["word", "n"])


def _places(words: pa.Array, contexts: pa.Array) -> np.ndarray:
    """Each word's number among ``contexts``, their length for all others."""
    return pc.fill_null(pc.index_in(words, value_set=contexts), len(contexts)).to_numpy()


def _before(places: np.ndarray) -> np.ndarray:
    """The context of each token: the one before it. A batch starts after an END,
    which is context 0."""
    return np.append(0, places[:-1])


def _counted(contexts: pa.Array):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, _ = tokens(batch["text"])
            before = _before(_places(words, contexts))
            table = pa.table({"word": words, "context": before.astype(np.int32)}).group_by(["word", "context"]).aggregate([([], "count_all")])
            for part in table.rename_columns(["word", "context", "n"]).to_batches():
                yield pa.RecordBatch.from_arrays([part["word"].cast(pa.string()), part["context"], part["n"]], ["word", "context", "n"])

    return run


@dataclass
class Classes:
    """The state of the exchange; a word's class follows from it."""

    #: Class of each context, and at the end that of all words that are no context.
    of_context: np.ndarray
    #: log P(class of the context | class of the word), a row for each of the former.
    fit: np.ndarray

    def of(self, words: pa.RecordBatch) -> np.ndarray:
        """The class of each word: the one that its contexts fit best."""
        return (follows(words, self.of_context, len(self.fit)) @ self.fit).argmax(axis=1)


def follows(words: pa.RecordBatch, of_context: np.ndarray, kinds: int) -> np.ndarray:
    """How often each word (row) follows each of the ``kinds`` classes of contexts."""
    uses = words["uses"]
    word = pc.list_parent_indices(uses).to_numpy()
    uses = uses.flatten()
    cell = word * kinds + of_context[uses.field("context").to_numpy()]
    return np.bincount(cell, uses.field("n").to_numpy(), minlength=len(words) * kinds).reshape(-1, kinds)


def _cells(state: Classes, of_context: np.ndarray):
    """How often words of each class follow each class of contexts, in all and
    by words that occur once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, k = state.fit.shape
        seen, once = np.zeros((kinds, k)), np.zeros((kinds, k))
        for batch in slices(batches, 4096):
            member = (state.of(batch)[:, None] == np.arange(k)).astype(float)
            uses = follows(batch, of_context, kinds)
            seen += uses.T @ member
            once += (uses * (uses.sum(axis=1) == 1)[:, None]).T @ member
        context, cls = np.nonzero(seen)
        columns = context.astype(np.int32), cls.astype(np.int32), seen[context, cls].astype(np.int64), once[context, cls].astype(np.int64)
        yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["context", "class", "n", "once"])

    return run


def _labelled(state: Classes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4096):
            yield pa.RecordBatch.from_arrays([batch["word"], batch["place"], batch["n"], pa.array(state.of(batch).astype(np.int32))], ["word", "place", "n", "class"])

    return run


@dataclass
class Model:
    """A trained model. Only ``words`` grows with the texts; it stays in Spark."""

    #: (word, place, n, class): each word of the training texts, its number among the contexts or null.
    words: DataFrame
    of_context: np.ndarray
    #: log10 of P(class | class of the context) / size of the class, a row for
    #: each of the latter; the last column is P(a word never seen | ...).
    follow: np.ndarray
    n_tokens: int
    n_words: int


def trained(docs: DataFrame, classes: int = CLASSES, contexts: int = CONTEXTS, rounds: int = ROUNDS) -> Model:
    """The model of the texts of ``docs``, null ones being empty.

    ``classes`` and ``contexts`` bound what the driver and a task hold. Without
    texts the model knows no word and expects only unseen ones.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    often = texts.mapInArrow(_repeated, "word string, n long").where(F.col("word") != END).groupBy("word").agg(F.sum("n").alias("n"))
    known = [END, *(r.word for r in often.orderBy(F.desc("n"), "word").limit(contexts - 1).collect())]
    places = F.broadcast(spark.createDataFrame(list(enumerate(known)), "place int, word string"))
    pairs = texts.mapInArrow(_counted(pa.array(known, pa.large_string())), "word string, context int, n long")
    # Counted by pair first, as a frequent word follows many others.
    words = (
        pairs.groupBy("word", "context").agg(F.sum("n").alias("n"))
        .groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("context", "n")).alias("uses"))
        .join(places, "word", "left")
    )
    words = stored(words.select("word", "place", "n", "uses"), "word_contexts")
    k = min(classes, len(known))

    def counted(state: Classes, of_context: np.ndarray) -> np.ndarray:
        cells = words.mapInArrow(_cells(state, of_context), "context int, class int, n long, once long")
        both = np.zeros((2, k + 1, k))
        for context, cls, *n in cells.groupBy("context", "class").agg(F.sum("n"), F.sum("once")).collect():
            both[:, context, cls] = n
        return both

    def fit(seen: np.ndarray) -> np.ndarray:
        share = (seen.sum(axis=1, keepdims=True) + 1) / (seen.sum() + len(seen))
        return np.log((seen + share) / (seen.sum(axis=0) + 1))

    # At first each of the most frequent words is a class of its own.
    of_context = np.minimum(np.arange(len(known) + 1), k)
    seen = np.zeros((k + 1, k))
    for cls, context, n in words.where(F.col("place") < k).select("place", F.inline("uses")).collect():
        seen[of_context[context], cls] += n
    state = Classes(of_context, fit(seen))
    for _ in range(rounds):
        of_context = np.full(len(known) + 1, k)
        for r in words.where("place is not null").mapInArrow(_labelled(state), WORDS).select("place", "class").collect():
            of_context[r["place"]] = r["class"]
        seen, once = counted(state, of_context)
        before, state = state, Classes(of_context, fit(seen))
    labelled = stored(words.mapInArrow(_labelled(before), WORDS), "word_classes")

    whole = seen.sum()
    rest = seen.sum(axis=1, keepdims=True) + PRIOR
    unseen = (once.sum(axis=1, keepdims=True) + PRIOR * (once.sum() + 1) / (whole + 2)) / rest
    size = seen.sum(axis=0)
    follow = (1 - unseen) * (seen + PRIOR * size / max(whole, 1)) / rest / np.maximum(size, 1)
    with np.errstate(divide="ignore"):
        follow = np.log10(np.hstack([follow, unseen]))
    return Model(labelled, state.of_context, follow, int(whole), labelled.count())


WORDS = "word string, place int, n long, class int"
PARTS = "key long, doc_id long, word string, context int, n_tokens long, n_known long, base_score double, score double"


def _scored(held: pa.Table, model_of_context: np.ndarray, follow: np.ndarray, whole: int):
    """A row for each text with the scores of its frequent words, and one for
    every other word."""
    words = held["word"].combine_chunks().cast(pa.large_string())
    place = pc.fill_null(held["place"], len(model_of_context) - 1).to_numpy()
    as_context = np.append(model_of_context[place], model_of_context[-1])
    count, cls = held["n"].to_numpy(), held["class"].to_numpy()
    base = np.log10((count + 1) / whole)
    own = np.log10(count)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = int(as_context[pc.index_in(pa.scalar(END, words.type), value_set=words).as_py() or 0]) if len(words) else 0
        for batch in slices(batches):
            found, row = tokens(batch["text"])
            at = _places(found, words)
            context = np.append(first, as_context[at[:-1]])
            often = at < len(words)
            i, r, texts = at[often], row[often], batch.num_rows
            sums = lambda values: np.bincount(r, values, minlength=texts).astype(float)
            scores = [pa.array(sums(base[i])), pa.array(sums(own[i] + follow[context[often], cls[i]]))]
            n = [pa.array(np.bincount(row, minlength=texts)), pa.array(np.bincount(r, minlength=texts))]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["doc_id"], pa.nulls(texts, pa.string()), pa.nulls(texts, pa.int32()), *n, *scores], NAMES)
            rare = pa.array(~often)
            key, word, count_ = batch["key"].take(pa.array(row[~often])), found.filter(rare).cast(pa.string()), int((~often).sum())
            nothing = [pa.nulls(count_, t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
            yield pa.RecordBatch.from_arrays([key, pa.nulls(count_, pa.int64()), word, pa.array(context[~often].astype(np.int32)), *nothing], NAMES)

    return run


NAMES = [part.split()[0] for part in PARTS.split(", ")]


def scored(docs: DataFrame, model: Model, held: int = HELD) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score, perplexity) of each text.

    ``score`` is the model's log10 probability of the text, ``base_score`` that by
    the words' frequencies alone, with one added to each. Null texts are empty and
    consist of their end. Repeated and null ids keep their rows.

    The ``held`` most frequent words are scored where they stand. Each other one
    travels to its entry in the table of words; ``held`` changes no result.
    """
    spark = docs.sparkSession
    top = model.words.orderBy(F.desc("n"), "word").limit(held).toArrow()
    whole = model.n_tokens + model.n_words + 1
    keyed = docs.select(F.monotonically_increasing_id().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = keyed.mapInArrow(_scored(top, model.of_context, model.follow, whole), PARTS)
    # Rows of texts get a word that no text holds, so that they spread over all tasks.
    parts = parts.withColumn("word", F.coalesce("word", F.concat(F.lit("\n"), F.col("key").cast("string"))))
    unseen = model.follow.shape[1] - 1
    table = [(h, c, float(x)) for h, row in enumerate(model.follow) for c, x in enumerate(row)]
    follow = F.broadcast(spark.createDataFrame(table, "context int, class int, follow double"))
    n = F.coalesce("n", F.lit(0))
    met = (
        parts.join(model.words.select("word", "n", "class"), "word", "left")
        .withColumn("class", F.coalesce("class", F.lit(unseen)))
        .join(follow, ["context", "class"], "left")
    )
    rare = F.col("context").isNotNull()
    sums = met.groupBy("key").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("n_known", (rare & (n > 0)).cast("long"))).alias("n_known"),
        F.sum(F.when(rare, F.log10((n + 1) / whole)).otherwise(F.col("base_score"))).alias("base_score"),
        F.sum(F.when(rare, F.col("follow") + F.log10(F.greatest(n, F.lit(1)))).otherwise(F.col("score"))).alias("score"),
    )
    return sums.drop("key").withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
