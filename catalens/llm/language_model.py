"""Score texts with a hierarchical Pitman-Yor language model.

Each preceding word is a restaurant, words are its dishes, and all of these
restaurants share one parent that serves the whole vocabulary. Preceding words
too rare to tell much share a restaurant with others of the same ending; the
larger the corpus, the more words have their own. Customers
of a context restaurant (the counts) sit at tables, and every table sends one
customer to the parent. How many tables a dish has is sampled by Gibbs: all
customers of one dish in one restaurant are seated anew given everyone else.
Predictive probabilities are averaged over the sampled seatings.

Words meet their statistics in blocks of documents: the distinct words of a
block are joined with the model, so shuffled rows grow with vocabularies and
not with running text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalens.llm.words import split_words
from catalens.session import materialize, staged

#: Restaurants that rare preceding words share by their last letters; number 0 is the start of a text.
SHARED = 48
#: A preceding word has its own restaurant if it stands at least sqrt(bytes of text / OWN_BYTES) times. A word takes
#: two bytes or more with its blank, so at most sqrt(bytes * OWN_BYTES) / 2 words do: 15 million for 100 TB.
OWN_BYTES = 8
#: The end of a text as a word; no word holds a blank.
END = " "
#: Bytes of text that are scored together.
BLOCK_BYTES = 28_000_000
#: Bytes of text that are split, tokens that are sorted and words that are hashed at once; all take many times their own memory.
SPLIT_BYTES, SORTED_TOKENS, HASHED_WORDS = 4_000_000, 500_000, 50_000
#: Up to so many customers, table numbers are drawn from their exact distribution.
EXACT = 100


def _hashes(words: pa.Array) -> np.ndarray:
    found = np.empty(len(words), np.int64)
    for first in range(0, len(words), HASHED_WORDS):
        some = words.slice(first, HASHED_WORDS).to_numpy(zero_copy_only=False).astype(object)
        found[first : first + HASHED_WORDS] = pd.util.hash_array(some, categorize=False).view(np.int64)
    return found


def frequent_words(texts: DataFrame, total_bytes: int) -> np.ndarray:
    """Sorted hashes of the words that have a restaurant of their own."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, _ = split_words(batch["text"])
            n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(words.dictionary)), pa.array(n.astype(np.int64))], ["word", "n"])

    least = math.isqrt(total_bytes // OWN_BYTES) + 1
    found = texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.sort(found.select("word").toPandas()["word"].to_numpy(np.int64))


def _split(texts: pa.Array, order: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(vocabulary, word of each token, first token of each text) for the texts in this order, split a few at a time.

    Each text is followed by its end, numbered after the last word.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(lengths[order]) // SPLIT_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)]
    parts, ends = zip(*(split_words(texts.take(pa.array(order[first:past]))) for first, past in zip(bounds, bounds[1:])))
    words = pa.chunked_array(parts).unify_dictionaries()
    del parts
    vocabulary = words.chunk(0).dictionary
    codes, starts, at = np.empty(len(words) + len(texts), np.int32), [np.zeros(1, np.int64)], 0
    for chunk, own in zip(words.chunks, ends):
        past = at + len(chunk) + len(own) - 1
        codes[at:past] = np.insert(chunk.indices.to_numpy(), own[1:], len(vocabulary))
        starts.append(at + own[1:] + np.arange(1, len(own)))
        at = past
    return vocabulary, codes, np.concatenate(starts)


def _tokens(texts: pa.Array, frequent: np.ndarray, order: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(vocabulary, word of each token, context that each word is to the next, first token of each text), texts ended by END."""
    vocabulary, codes, starts = _split(texts, np.arange(len(texts)) if order is None else order)
    endings = pc.utf8_slice_codeunits(vocabulary, start=-2).dictionary_encode()
    restaurants = (1 + _hashes(endings.dictionary).view(np.uint64) % np.uint64(SHARED - 1)).astype(np.int32)[endings.indices.to_numpy()]
    if len(frequent):
        hashes = _hashes(vocabulary)
        at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
        restaurants = np.where(frequent[at] == hashes, SHARED + at, restaurants)
    restaurants = np.append(restaurants, 0).astype(np.int32)
    return pa.concat_arrays([vocabulary, pa.array([END], vocabulary.type)]), codes, restaurants, starts


def _pairs(codes: np.ndarray, restaurants: np.ndarray, size: int, first: int, past: int) -> np.ndarray:
    """Word * size + context of the tokens from ``first`` to before ``past``."""
    before = restaurants[codes[max(first - 1, 0) : past - 1]]
    pairs = codes[first:past].astype(np.int64) * size
    pairs[len(pairs) - len(before) :] += before
    return pairs


def _pairs_in_parts(codes: np.ndarray, restaurants: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for first in range(0, len(codes), SORTED_TOKENS):
        yield _pairs(codes, restaurants, size, first, min(first + SORTED_TOKENS, len(codes)))


def _distinct_pairs(codes: np.ndarray, restaurants: np.ndarray, size: int) -> np.ndarray:
    """All pairs of the tokens once, sorted."""

    def once(values: np.ndarray) -> np.ndarray:
        values.sort()
        return values[np.append(True, values[1:] != values[:-1])] if len(values) else values

    return once(np.concatenate([np.zeros(0, np.int64), *map(once, _pairs_in_parts(codes, restaurants, size))]))


def _lists(table_rows: np.ndarray, rows: int, values: np.ndarray) -> pa.Array:
    """``values`` as one list for each row, from the sorted row numbers of the values."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(table_rows, np.arange(rows + 1)).astype(np.int32)), pa.array(values))


def count_words(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """word, total, and its contexts with their counts, over all texts (column ``text``)."""
    contexts = SHARED + len(frequent)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vocabulary, codes, before, _ = _tokens(batch["text"], frequent)
            pairs = _distinct_pairs(codes, before, contexts)
            n = np.zeros(len(pairs), np.int64)
            for part in _pairs_in_parts(codes, before, contexts):
                some, times = np.unique(part, return_counts=True)
                n[np.searchsorted(pairs, some)] += times
            used, rows = np.unique(pairs // contexts, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [vocabulary.take(pa.array(used)), _lists(rows, len(used), (pairs % contexts).astype(np.int32)), _lists(rows, len(used), n.astype(np.int32))],
                ["word", "context", "n"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := _whole(batches)) is None:
            return
        words = table["word"].combine_chunks().dictionary_encode()
        lists = table["context"].combine_chunks()
        word = np.repeat(words.indices.to_numpy().astype(np.int64), pc.list_value_length(lists).to_numpy())
        pairs, at = np.unique(word * contexts + lists.flatten().to_numpy(), return_inverse=True)
        n = np.bincount(at, weights=table["n"].combine_chunks().flatten().to_numpy()).astype(np.int64)
        rows, size = pairs // contexts, len(words.dictionary)
        yield from pa.table({
            "word": words.dictionary, "total": pa.array(np.bincount(rows, weights=n, minlength=size).astype(np.int64)),
            "context": _lists(rows, size, (pairs % contexts).astype(np.int32)), "n": _lists(rows, size, n),
        }).to_batches(max_chunksize=20_000)

    parts = texts.mapInArrow(counted, "word string, context array<int>, n array<int>").repartition("word").sortWithinPartitions("word")
    return parts.mapInArrow(merged, "word string, total long, context array<int>, n array<long>")


def _log_stirling(discount: float) -> np.ndarray:
    """Logarithms of the generalised Stirling numbers: ways to seat c customers at t tables."""
    table = np.full((EXACT + 1, EXACT + 1), -np.inf)
    table[1, 1] = 0.0
    for c in range(1, EXACT):
        t = np.arange(1, c + 2)
        table[c + 1, 1 : c + 2] = np.logaddexp(table[c, t - 1], np.log(np.maximum(c - t * discount, 1e-300)) + table[c, t])
    return table


@dataclass
class Seating:
    """What all restaurants share: discounts, strength, and totals of customers and tables."""

    frequent: np.ndarray
    vocabulary: int
    discount: float
    parent_discount: float
    customers: np.ndarray
    tables: np.ndarray
    parent_tables: float
    strength: float = 1.0
    own_mass: np.ndarray = field(default_factory=lambda: np.zeros(0))
    parent_mass: float = 0.0
    stirling: dict = field(default_factory=dict)

    def new_table(self) -> np.ndarray:
        """For each context, the weight of a new table."""
        return self.strength + self.discount * self.tables

    def unseen(self) -> float:
        """The parent's probability of a word it has not served."""
        return (self.strength + self.parent_discount * self.parent_tables) / (self.strength + self.tables.sum()) / (self.vocabulary + 1)

    def back_off(self) -> np.ndarray:
        """For each context, the probability that it leaves to the parent."""
        return 1 - self.own_mass

    def seat(self, counts: np.ndarray, weight: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
        """Draw how many tables ``counts`` customers of one dish take, given a new table's weight for that dish."""
        if discount not in self.stirling:
            self.stirling[discount] = _log_stirling(discount)
        table = self.stirling[discount]
        # With many customers the number of further tables tends to a Poisson law.
        tables = np.minimum(1 + random.poisson(np.minimum(weight / discount, 1e9) * (counts > EXACT)), counts)
        order = np.argsort(counts, kind="stable")
        bounds = np.searchsorted(counts[order], np.arange(2, EXACT + 2))
        for c, first, past in zip(range(2, EXACT + 1), bounds[:-1], bounds[1:]):
            if first < past:
                at = order[first:past]
                fit = table[c, 1 : c + 1] + np.arange(1, c + 1) * np.log(weight[at])[:, None]
                chance = np.exp(fit - fit.max(1, keepdims=True)).cumsum(1)
                tables[at] = 1 + (chance < random.random(len(at))[:, None] * chance[:, -1:]).sum(1)
        return tables

    def sample(self, counts: np.ndarray, contexts: np.ndarray, word: np.ndarray, words: int, seed: int, burn_in: int = 2, samples: int = 4):
        """Gibbs sweeps over all dishes; yields (tables of each pair, parent customers, parent tables, parent probability)."""
        random = np.random.default_rng(seed)
        tables = np.ones(len(counts), np.int64)
        parent = np.full(words, self.unseen())
        base = (self.strength + self.parent_discount * self.parent_tables) / (self.vocabulary + 1)
        weight = self.new_table()[contexts]
        for sweep in range(burn_in + samples):
            served = np.bincount(word, weights=tables, minlength=words).astype(np.int64)
            heads = self.seat(served, np.full(words, base), self.parent_discount, random)
            parent = (served - self.parent_discount * heads + base) / (self.strength + self.tables.sum())
            if sweep >= burn_in:
                yield tables, served, heads, parent
            tables = self.seat(counts, weight * parent[word], self.discount, random)


def _discount(once: int, twice: int) -> float:
    """The usual estimate of a discount from how many dishes were ordered once and twice."""
    return min(0.95, max(0.05, once / max(1, once + 2 * twice)))


def _whole(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """The partition's rows; partitions hold a bounded share of the vocabulary."""
    held = list(batches)
    return pa.Table.from_batches(held).combine_chunks() if sum(map(len, held)) else None


def _seats(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    lists = table["context"].combine_chunks()
    word = np.repeat(np.arange(len(table)), pc.list_value_length(lists).to_numpy())
    seed = int(pd.util.hash_array(table["word"].slice(0, 1).to_numpy().astype(object))[0] & np.uint64(0xFFFFFFFF))
    return table["n"].combine_chunks().flatten().to_numpy(), lists.flatten().to_numpy().astype(np.int64), word, seed


def _bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def train(texts: DataFrame) -> tuple[DataFrame, Seating]:
    """Seat every word of the texts; returns the words' averaged statistics and the shared totals.

    The totals (a few numbers for each context) start from one table per dish
    and are drawn once more before the final sweeps.
    """
    frequent = frequent_words(texts, _bytes(texts))
    with staged(count_words(texts, frequent), "word-counts") as words:
        return _seated(words, frequent)


def _seated(words: DataFrame, frequent: np.ndarray) -> tuple[DataFrame, Seating]:
    size = SHARED + len(frequent)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((4, size), np.int64)
        for batch in batches:
            contexts, n = batch["context"].flatten().to_numpy(), batch["n"].flatten().to_numpy()
            found += [np.bincount(contexts, weights=w, minlength=size).astype(np.int64) for w in (n, n > 0, n == 1, n == 2)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), *map(pa.array, found)], ["context", "customers", "dishes", "once", "twice"])

    names = ["customers", "dishes", "once", "twice"]
    per_context = words.select("context", "n").mapInArrow(summed, "context long, customers long, dishes long, once long, twice long").groupBy(
        "context").agg(*(F.sum(name).alias(name) for name in names)).toPandas().set_index("context").reindex(range(size), fill_value=0)
    served = words.agg(F.count(F.lit(1)), F.count_if(F.size("n") == 1), F.count_if(F.size("n") == 2)).first()
    customers, tables = per_context["customers"].to_numpy(float), per_context["dishes"].to_numpy(float)
    seating = Seating(frequent, served[0], _discount(per_context["once"].sum(), per_context["twice"].sum()),
                      _discount(served[1], served[2]), customers, tables, served[0])

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := _whole(batches)) is not None:
            counts, contexts, word, seed = _seats(table)
            for seated, _, heads, _ in seating.sample(counts, contexts, word, len(table), seed, samples=1):
                n = np.append(np.bincount(contexts, weights=seated, minlength=size), heads.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(n)], ["context", "value"])

    drawn = _summed(words.mapInArrow(totals, "context long, value double"), size + 1)
    final = Seating(frequent, seating.vocabulary, seating.discount, seating.parent_discount, customers, drawn[:size], drawn[size])

    def averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (table := _whole(batches)) is None:
            return
        counts, contexts, word, seed = _seats(table)
        own, parent, samples = np.zeros(len(counts)), np.zeros(len(table)), 0
        for seated, _, _, probability in final.sample(counts, contexts, word, len(table), seed + 1):
            own += (counts - final.discount * seated) / (final.strength + final.customers[contexts])
            parent += probability
            samples += 1
        lists = table["context"].combine_chunks()
        yield from pa.table({
            "word": table["word"], "total": table["total"], "parent": pa.array((parent / samples).astype(np.float32)), "context": lists,
            "own": pa.ListArray.from_arrays(lists.offsets, pa.array((own / samples).astype(np.float32))),
        }).to_batches(max_chunksize=20_000)

    model = materialize(words.mapInArrow(averaged, "word string, total long, parent float, context array<int>, own array<float>"), "word-model")

    def masses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size + 1)
        for batch in batches:
            found[:size] += np.bincount(batch["context"].flatten(), weights=batch["own"].flatten(), minlength=size)
            found[size] += np.sum(batch["parent"].to_numpy(), dtype=float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(found)], ["context", "value"])

    # What the averaged seatings give to known words; the rest of a context's probability is the parent's.
    given = _summed(model.select("parent", "context", "own").mapInArrow(masses, "context long, value double"), size + 1)
    final.own_mass, final.parent_mass = given[:size], given[size]
    return model, final


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """The sum of ``value`` for each context from 0 to ``size`` - 1."""
    sums = parts.groupBy("context").agg(F.sum("value").alias("value")).toPandas()
    return sums.set_index("context")["value"].reindex(range(size), fill_value=0.0).to_numpy(float)


def score(docs: DataFrame, model: DataFrame, seating: Seating, total_bytes: int) -> DataFrame:
    """Log10 probability of every text of ``docs`` (doc_id, held_out, text) under the model, and under add-0.1 unigrams.

    A block asks for each of its words by place in its vocabulary, with the
    contexts that it meets there, and gets their probabilities in that order.
    """
    blocks = max(1, -(-total_bytes // BLOCK_BYTES))
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))
    trained, vocabulary = int(seating.customers.sum()), seating.vocabulary
    unseen, frequent = seating.unseen(), seating.frequent
    back_off = seating.back_off() / (seating.parent_mass + unseen)
    size = len(back_off)

    def in_order(rows: pa.Table) -> np.ndarray:
        return pc.sort_indices(rows, sort_keys=[("doc_id", "ascending"), ("text", "ascending")]).to_numpy().astype(np.int64)

    def asked(rows: pa.Table) -> pa.Table:
        names, codes, restaurants, _ = _tokens(rows["text"].combine_chunks(), frequent, in_order(rows))
        pairs = _distinct_pairs(codes, restaurants, size)
        return pa.table({"block": pa.array(np.full(len(names), rows["block"][0].as_py(), np.int32)), "place": pa.array(np.arange(len(names), dtype=np.int32)),
                         "word": names, "met": _lists(pairs // size, len(names), (pairs % size).astype(np.int32))})

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            batch = batch.take(pa.array(np.argsort(batch["block"].to_numpy(), kind="stable")))
            rows, lengths = np.arange(len(batch)), pc.list_value_length(batch["met"]).to_numpy()
            keys = np.repeat(rows, pc.list_value_length(batch["context"]).to_numpy()) * size + batch["context"].flatten().to_numpy()
            wanted = np.repeat(rows, lengths) * size + batch["met"].flatten().to_numpy()
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            own = np.where(keys[at] == wanted, batch["own"].flatten().to_numpy()[at], np.float32(0))
            block, first = np.unique(batch["block"].to_numpy(), return_index=True)
            bounds = np.append(first, len(batch))
            listed = lambda values, offsets: pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block), *(listed(batch[name], bounds) for name in ("place", "total", "parent")), listed(pa.array(own), np.append(0, np.cumsum(lengths))[bounds])],
                ["block", "place", "total", "parent", "own"])

    def scored(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = in_order(rows)
        names, codes, restaurants, starts = _tokens(rows["text"].combine_chunks(), frequent, order)
        rows = rows.drop_columns("text").take(pa.array(order))
        pairs = _distinct_pairs(codes, restaurants, size)
        word = pairs // size
        total, parent, own = np.zeros(len(names)), np.full(len(names), unseen), np.zeros(len(pairs))
        if len(known):
            place, totals, parents, owns = (known[name].combine_chunks().flatten().to_numpy() for name in ("place", "total", "parent", "own"))
            total[place], parent[place] = totals, parents
            first = np.searchsorted(word, np.arange(len(names) + 1))
            lengths = first[place + 1] - first[place]
            own[np.repeat(first[place] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(owns))] = owns
        chance = back_off[pairs % size]
        chance *= parent[word]
        chance += own
        np.log10(chance, out=chance)
        del own, word
        plain = np.log10((total + 0.1) / (trained + 0.1 * (vocabulary + 1)))
        n_known, base, model_score = np.zeros(len(rows), np.int64), np.zeros(len(rows)), np.zeros(len(rows))
        # Whole texts at a time: a sum over a text does not depend on where the parts end.
        part = np.searchsorted(starts, np.arange(0, len(codes), SORTED_TOKENS))
        bounds = np.unique(np.append(part, len(rows)))
        for first, past in zip(bounds, bounds[1:]):
            at, heads = slice(starts[first], starts[past]), starts[first:past] - starts[first]
            some, place_of = np.unique(_pairs(codes, restaurants, size, at.start, at.stop), return_inverse=True)
            model_score[first:past] = np.add.reduceat(chance[np.searchsorted(pairs, some)][place_of], heads)
            base[first:past] = np.add.reduceat(plain[codes[at]], heads)
            n_known[first:past] = np.add.reduceat((total > 0)[codes[at]], heads, dtype=np.int64)
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": pa.array(np.diff(starts)), "n_known": pa.array(n_known),
            "train_tokens": pa.array(np.full(len(rows), trained)), "base_score": pa.array(base), "score": pa.array(model_score),
        })

    found = dealt.groupBy("block").applyInArrow(asked, "block int, place int, word string, met array<int>").join(model, "word").drop("word")
    known = found.mapInArrow(answered, "block int, place array<int>, total array<long>, parent array<float>, own array<float>")
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of the documents, chosen by a checksum of their ids, and score all of them.

    A text's tokens are its words (A-Z lower-cased) and one end. Returns
    doc_id, held_out, n_tokens, n_known (tokens met in training), train_tokens,
    base_score (unigrams with 0.1 added to each count) and score, both log10.
    A null or empty text is its end alone. Without training texts every word
    is unseen and all have the same probability. Only doc_id and text are read.
    """
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held, F.lit(False)).alias("held_out"), F.coalesce("text", F.lit("")).alias("text"))
    model, seating = train(rows.where("not held_out").select("text"))
    return score(rows, model, seating, _bytes(rows))
