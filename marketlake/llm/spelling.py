"""Spelling variants: words one edit apart, found through words written in a reduced alphabet.

Letters are hashed to a few symbols, so the one-edit neighbourhood of a reduced word is small.  Words that are
neighbours stay neighbours when reduced, so a join of neighbourhoods with the reduced vocabulary loses none;
what it finds by accident is dropped when the original words are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from marketlake.llm.storage import forget, saved

#: A reduced word is hashed to the sum of its symbols times powers of this odd number, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column, least: int = 1) -> Column:
    """The runs of Latin letters in ``text`` with at least ``least`` of them, A to Z in lower case; none for null."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}"), F.lit(0))
    return F.coalesce(runs, F.array().cast("array<string>"))


def reduced_keys(words: pa.Array, symbols: int) -> pa.Array:
    """For each word the hash of its reduced form, then the hashes of that form's neighbours.

    Of two neighbours only one lists the other: the longer one, or the one with the greater symbol.  Together
    the lists hold the whole neighbourhood of every word.
    """
    lengths = np.asarray(pc.utf8_length(words)).astype(np.int64)
    letters = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(letters)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    # This order of remainders spreads common letters evenly.
    symbol = (letters * np.uint64(9) % np.uint64(11) % np.uint64(symbols) + np.uint64(1)).astype(np.uint64)
    power = np.concatenate([np.ones(1, np.uint64), np.full(lengths.max(initial=0), BASE, np.uint64)]).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbol * power[at])])
    ends = np.cumsum(lengths)
    own = sums[ends] - sums[ends - lengths]
    before = sums[:-1] - sums[ends - lengths][word]
    after = own[word] - before - symbol * power[at]
    # Equal symbols in a row give the same word whichever of them goes.
    first = (at == 0) | (symbol != np.roll(symbol, 1))
    of, keys = [np.arange(len(words)), word[first]], [own, (before + after * np.uint64(pow(BASE, -1, 1 << 64)))[first]]
    for less in range(1, symbols):
        greater = symbol > less
        of.append(word[greater])
        keys.append((own[word] - np.uint64(less) * power[at])[greater])
    of, keys = np.concatenate(of), np.concatenate(keys)
    offsets = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(words)))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[np.argsort(of, kind="stable")].view(np.int64)))


def near_words(vocabulary: DataFrame, symbols: int = 4) -> DataFrame:
    """Pairs ``a``, ``b`` with counts ``a_n``, ``b_n`` of different words of ``vocabulary`` (``word``, ``n``) that one edit turns into each other.

    An edit inserts, deletes or replaces a code point.  Each pair comes once, in either order.
    """
    keys = arrow_udf(lambda words: reduced_keys(words, symbols), "array<long>")
    keyed = saved(vocabulary.select("word", "n", keys("word").alias("keys")))
    lists = keyed.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.get("keys", 0).alias("own"), F.explode("keys").alias("key"))
    reduced = keyed.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.get("keys", 0).alias("key"))
    apart = (F.col("own") != F.col("key")) | (F.col("a") < F.col("b"))
    return lists.join(reduced, "key").where(apart & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for each row of ``forms`` (``word``, ``form``): where following forms ends.  Forms must not form a ring."""
    roots, moved = saved(forms.select("word", F.col("form").alias("root"))), 1
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        moved = further.where("moved").count()
        forget(roots)
        roots = further.drop("moved")
    return roots


def spelling_groups(words: DataFrame, least_length: int = 7, least_count: int = 2, ratio: float = 10, symbols: int = 4) -> DataFrame:
    """Every frequent word with its likely right ``form`` and the ``root`` to which forms lead.

    ``words`` has one row per occurrence in its column ``word``; other columns are not read, and null words don't
    count.  Words need ``least_length`` code points and ``least_count`` occurrences ``n``.  The form of a word is the
    most frequent word one edit away (ties: the first in code point order), if it is ``ratio`` times as frequent;
    ``form_n`` is its count and ``n_near`` the number of words one edit away.  ``root`` is the word itself where it
    has no form.  An empty table gives an empty table.  With a vocabulary of many millions, more ``symbols`` make
    larger neighbourhoods and fewer accidental pairs.
    """
    vocabulary = saved(
        words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)
    )

    def seen_from(word: str, near: str, near_n: str) -> Column:
        return F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))

    both = near_words(vocabulary, symbols).select(F.explode(F.array(seen_from("a", "b", "b_n"), seen_from("b", "a", "a_n"))).alias("p"))
    best = both.select("p.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near")).alias("best")
    )
    trusted = F.col("best.near_n") >= F.lit(ratio) * F.col("n")
    formed = saved(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(trusted, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(trusted, F.col("best.near_n")).alias("form_n"),
        )
    )
    roots = last_forms(formed.where(F.col("form").isNotNull()))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
