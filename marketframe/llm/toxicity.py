"""Toxicity scores from a learned lexicon, matched with spelling errors and judged by context.

The lexicon holds words, and beginnings of words, that stand in toxic documents and hardly in others. It is stored in a
trie. Running the Levenshtein automaton of every term over the trie at once gives one automaton; its states are built
when a text first reaches them. Most words leave it after two or three letters.

A match counts by how toxic the training documents with such a match are, and less where the words around it show that the
term is quoted or reported. How much less is learned too, for each of four kinds of context.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.quality import held_out, training_rows
from marketframe.llm.storage import stored
from marketframe.session import ensure_importable
from marketframe.sources.tables import read_table

MAX_TRAINING_ROWS = 20_000
MIN_DOCUMENTS = 5
STEM_LENGTHS = (4, 5, 6, 7)
NEAR_COPY = 0.8
MEMO_WORDS = 200_000
WINDOW = 6
# Contexts of a match: used outright, near a reporting verb, between quotation marks, or both. Each starts as if CONTEXT_ROWS
# documents had shown this share of abuse, relative to outright use.
CONTEXTS = (1.0, 0.8, 0.25, 0.2)
CONTEXT_ROWS = 10
USEFUL_WEIGHT = 0.7
SYMBOLS = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»“”„‘’‚…–—¡¿"
QUOTES = frozenset("\"«»“”„")
REPORTING = frozenset("said says wrote called quote quoted reported dit écrit sagte schrieb dijo escribió".split())


class FuzzyLexicon:
    """Finds the lexicon term that a word spells, with few errors.

    ``terms`` are whole words, or beginnings of words when they end in ``*``. A whole word may differ from a term of 5
    letters or more in one letter (inserted, left out or changed), from 9 letters on in two; a beginning must be exact.
    """

    def __init__(self, terms: list[str]):
        self.terms, self.next, self.ends, self.opens, self.room = terms, [{}], {}, {}, [0]
        for k, term in enumerate(terms):
            word, at = term.rstrip("*"), 0
            room = 0 if term.endswith("*") else (len(word) >= 5) + (len(word) >= 9)
            self.room[0] = max(self.room[0], room)
            for c in word:
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.room.append(0)
                at = self.next[at][c]
                self.room[at] = max(self.room[at], room)
            (self.opens if term.endswith("*") else self.ends)[at] = (k, room)
        self.letters = frozenset(c for node in self.next for c in node)
        self.ids: dict[frozenset, int] = {}
        self.states: list[tuple[dict[int, int], tuple | None, tuple | None]] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The automaton's state for trie nodes and the fewest errors each was reached with."""
        todo = list(reached.items())
        while todo:  # letters left out of the word
            node, errors = todo.pop()
            for child in self.next[node].values():
                if errors < self.room[child] and reached.get(child, 9) > errors + 1:
                    reached[child] = errors + 1
                    todo.append((child, errors + 1))
        key = frozenset(reached.items())
        if key not in self.ids:
            self.ids[key] = len(self.states)
            whole = min(((e, self.ends[n][0]) for n, e in reached.items() if n in self.ends and e <= self.ends[n][1]), default=None)
            begun = min(((self.opens[n][0], 0) for n, e in reached.items() if n in self.opens and e == 0), default=None)
            self.states.append((reached, whole, begun))
            self.steps.append({})
        return self.ids[key]

    def _step(self, state: int, c: str) -> int:
        """The state after letter ``c``, or -1 when no term can follow."""
        reached: dict[int, int] = {}
        for node, errors in self.states[state][0].items():
            for letter, child in self.next[node].items():
                e = errors + (letter != c)
                if e <= (self.room[child] if e else 9) and reached.get(child, 9) > e:
                    reached[child] = e
            if errors < self.room[node] and reached.get(node, 9) > errors + 1:  # a letter too many
                reached[node] = errors + 1
        return self._state(reached) if reached else -1

    def find(self, word: str) -> tuple[int, int] | None:
        """(term number, errors) of the closest term, or None."""
        state, begun = self.start, None
        for c in word:
            c = c if c in self.letters else ""
            step = self.steps[state].get(c)
            if step is None:
                step = self.steps[state][c] = self._step(state, c)
            if step < 0:
                return begun
            state = step
            begun = self.states[state][2] or begun
        whole = self.states[state][1]
        return (whole[1], whole[0]) if whole and (whole[0] == 0 or not begun) else begun


def _context(words: list[str], at: int) -> int:
    """The number of the context, in ``CONTEXTS``, that the words around one give it."""
    near = words[max(0, at - WINDOW):at + WINDOW + 1]
    own = min(at, WINDOW)
    opened = any(w[0] in QUOTES for w in near[:own + 1])
    closed = any(w.rstrip(".,;:!?")[-1:] in QUOTES for w in near[own:])
    return 2 * (opened and closed) + any(w.strip(SYMBOLS) in REPORTING for w in near)


class Matcher:
    """Matches of whole texts, with a bounded memory of the words already looked up."""

    def __init__(self, terms: list[str]):
        self.lexicon, self.memo = FuzzyLexicon(terms), {}

    def matches(self, text: str | None) -> dict[tuple[int, int], int]:
        """Each (term, errors) of the text, and the most outright context it stands in."""
        words = (text or "").lower().split()
        memo, found = self.memo, {}
        for word in set(words):
            if word in memo:
                hit = memo[word]
            else:
                if len(memo) >= MEMO_WORDS:
                    memo.clear()
                hit = memo[word] = self.lexicon.find(word.strip(SYMBOLS))
            if hit:
                found[word] = hit
        out: dict[tuple[int, int], int] = {}
        if found:
            for at, word in enumerate(words):
                if word in found:
                    out[found[word]] = min(out.get(found[word], len(CONTEXTS)), _context(words, at))
        return out


def without_near_copies(labelled: DataFrame) -> DataFrame:
    """``labelled`` (order, text, label) less each row that shares ``NEAR_COPY`` of all distinct words with a row of its
    label that stays. Rows are compared where the lowest hashes of their words agree; the first in order stays."""
    words = F.array_distinct(F.split(F.lower("text"), r"\s+"))
    seeds = range(3)
    rows = labelled.groupBy("label", "text").agg(F.min("order").alias("order")).withColumn("words", words)
    for seed in seeds:
        lowest = F.array_min(F.transform("words", lambda w: F.xxhash64(w, F.lit(seed))))
        rows = rows.withColumn(f"lowest{seed}", F.coalesce(lowest, F.lit(0)))
    rows = stored(rows, "toxicity-texts")
    keys = ["label", *[f"lowest{seed}" for seed in seeds]]
    firsts = rows.groupBy(keys).agg(F.min(F.struct("order", "text", "words")).alias("first"))
    shared = F.size(F.array_intersect("words", "first.words")) / F.size(F.array_union("words", "first.words"))
    is_first = (F.col("order") == F.col("first.order")) & F.col("text").eqNullSafe(F.col("first.text"))
    return rows.join(firsts, keys).where(is_first | (shared < NEAR_COPY)).select("order", "text", "label")


def beginnings(words: Column, length: int) -> Column:
    """The first ``length`` letters of each longer word of an array, marked with ``*``; each beginning once."""
    longer = F.filter(words, lambda w: F.length(w) > length)
    return F.array_distinct(F.transform(longer, lambda w: F.concat(F.substring(w, 1, length), F.lit("*"))))


def learn_terms(labelled: DataFrame) -> list[str]:
    """Words and beginnings of words that stand in at least ``MIN_DOCUMENTS`` different toxic texts, nine times in ten
    in toxic ones. Copies of a text are no more evidence than the text. The training rows are bounded, and so are the terms."""
    text = F.regexp_replace(F.lower("text"), r"[^\p{L}\s]+", "")
    words = F.array_distinct(F.split(text, r"\s+"))
    stems = [beginnings(words, length) for length in STEM_LENGTHS]
    labelled = without_near_copies(labelled)
    terms = (labelled.select("label", F.explode_outer(F.concat(F.filter(words, lambda w: F.length(w) >= 3), *stems)).alias("term"))
             .groupBy("term").agg(F.sum("label").alias("toxic"), F.count("*").alias("n"))
             .where((F.col("toxic") >= MIN_DOCUMENTS) & (F.col("toxic") >= 0.9 * F.col("n"))))
    return [r[0] for r in terms.orderBy(F.desc("toxic"), "term").select("term").collect()]


class Weights(NamedTuple):
    """How toxic a text with each (term, errors) is, and what share of that each context leaves."""

    terms: dict[tuple[int, int], float]
    contexts: list[float]


def weigh_matches(labelled: DataFrame, terms: list[str]) -> Weights:
    """Weights from the training texts. A kind of match that no text shows counts half."""
    ensure_importable(labelled.sparkSession)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            rows = [(label, *hit, context) for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist())
                    for hit, context in matcher.matches(text).items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("label", "term", "errors", "context"), r)) for r in rows],
                                             pa.schema([(c, pa.int64()) for c in ("label", "term", "errors", "context")]))

    counts = (labelled.select("text", F.col("label").cast("long").alias("label")).mapInArrow(found, "label long, term long, errors long, context long")
              .groupBy("term", "errors", "context").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect())
    outright: dict[tuple[int, int], list[int]] = {}
    used_outright = {(r.term, r.errors) for r in counts if r.context == 0}
    for row in counts:  # a term is weighed by its outright uses, or by all where it has none
        if row.context == 0 or (row.term, row.errors) not in used_outright:
            sums = outright.setdefault((row.term, row.errors), [0, 0])
            sums[0] += row.toxic
            sums[1] += row.n
    weights = {hit: (toxic + 1) / (n + 2) for hit, (toxic, n) in outright.items()}
    useful = [r for r in counts if weights[r.term, r.errors] >= USEFUL_WEIGHT]
    shares = []
    for context, start in enumerate(CONTEXTS):
        toxic, n = (sum(r[c] for r in useful if r.context == context) for c in ("toxic", "n"))
        shares.append((toxic + start * CONTEXT_ROWS) / (n + CONTEXT_ROWS))
    return Weights(weights, [min(1.0, share / shares[0]) for share in shares])


def score(docs: DataFrame, terms: list[str], weights: Weights) -> DataFrame:
    """``docs`` without their texts, with ``score``: the chance that at least one match is abuse."""
    ensure_importable(docs.sparkSession)
    useful = {hit: w for hit, w in weights.terms.items() if w >= USEFUL_WEIGHT}
    ignored = set(weights.terms) - set(useful)
    schema = docs.drop("text", "score").schema.add("score", "double")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            scores = []
            for text in batch.column("text"):
                clean = quoted = 1.0
                for hit, context in matcher.matches(text.as_py()).items():
                    if hit not in ignored:
                        left = 1 - useful.get(hit, 0.5) * weights.contexts[context]
                        clean, quoted = (clean, min(quoted, left)) if context > 1 else (clean * left, quoted)
                scores.append(1 - clean * quoted)  # many quotations weigh no more than one
            kept = [c for c in batch.schema.names if c not in ("text", "score")]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(scores, pa.float64())], names=kept + ["score"])

    return docs.mapInArrow(rate, schema)


def toxicity_scores(spark: SparkSession, sf_dir: str, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Score every document's whole text for toxicity.

    Lexicon and weights are fitted on at most ``max_training_rows`` labelled rows, none of them from the held-out
    quarter. Returns one row per document: doc_id, held_out, score (0 to 1, higher is more toxic) and predicted (1 from
    0.3 on). Null and empty texts score 0, and so does everything when no labels are given.
    """
    docs = read_table(spark, sf_dir, "documents")
    held = held_out(F.col("doc_id"), 4, 2)
    labelled = stored(training_rows(docs, read_table(spark, sf_dir, "labels"), "toxic", held, max_training_rows), "toxicity-training")
    terms = learn_terms(labelled)
    scored = score(docs.select("doc_id", "text"), terms, weigh_matches(labelled, terms))
    return scored.select("doc_id", held.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
