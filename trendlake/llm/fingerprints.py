"""Fingerprints of texts that stay alike after few edits: order MinHash.

A text is read as k-mers, each of two consecutive pieces (words, long ones cut). A k-mer that
occurs again gets the number of the occurrence, so that repeats count. An entry of the fingerprint
takes the two k-mers with the smallest hashes, puts them in the order in which the text has them,
and hashes that tuple. Two texts agree in an entry if they share these k-mers in this order, so both
changed words and moved passages lower their likeness.

The entries' hash functions are rotations of one hash: for the entry ``b`` of ``n``, the smallest
k-mers are the first ones from ``b / n`` of the hash range on. So each text is hashed and sorted
once, however many entries there are. Everything is a Spark expression over one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of up to eight characters that are not white space.
PIECE = r"\S{1,8}"
#: Entries are a power of two, so that a hash's first bits say where it lies.
ENTRY_BITS = 6
#: A k-mer is one number: its hash, then its place in the text, counted from one.
HASH_BITS, PLACE_BITS = 35, 28


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _hash(*parts: Column) -> Column:
    return F.xxhash64(*parts).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def _hash_of(kmer: Column) -> Column:
    return F.shiftright(kmer, PLACE_BITS)


def _place_of(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _kmers(pieces: Column) -> Column:
    """Each piece with the one before it; the first piece stands alone."""
    pair = lambda piece, i: _hash(piece, F.get(pieces, i - 1))
    return F.transform(pieces, lambda piece, i: F.shiftleft(pair(piece, i), PLACE_BITS) + i + 1)


def _numbered(kmers: Column) -> Column:
    """Sorted k-mers, in which later occurrences of one have a hash of their own.

    Equal ones stand together, so the number of those before is found in steps of halving length.
    """

    def same(i: Column, back: Column, kmer: Column) -> Column:
        return F.get(kmers, i - back).bitwiseXOR(kmer) < F.lit(1 << PLACE_BITS)

    def occurrence(kmer: Column, i: Column) -> Column:
        steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(PLACE_BITS))))
        return F.aggregate(steps, F.lit(0), lambda found, step: F.when(same(i, found + step, kmer), found + step).otherwise(found))

    def number(kmer: Column, i: Column) -> Column:
        again = F.shiftleft(_hash(_hash_of(kmer), occurrence(kmer, i)), PLACE_BITS) + _place_of(kmer)
        return F.when(same(i, F.lit(1), kmer), again).otherwise(kmer)

    return F.transform(kmers, number)


def _pair(a: Column, b: Column) -> Column:
    """The hash of two k-mers in the order of the text."""
    return F.when(_place_of(a) < _place_of(b), F.hash(_hash_of(a), _hash_of(b))).otherwise(F.hash(_hash_of(b), _hash_of(a)))


def _entries(kmers: Column) -> Column:
    """The fingerprint of sorted, numbered k-mers: 32 bits an entry."""
    part = lambda kmer: F.shiftright(kmer, HASH_BITS + PLACE_BITS - ENTRY_BITS)
    # Of each part of the hash range, only the first two k-mers can be in a tuple.
    in_front = lambda kmer, i: F.coalesce(F.get(kmers, i - 2).bitwiseXOR(kmer) >= F.lit(1 << (HASH_BITS + PLACE_BITS - ENTRY_BITS)), F.lit(True))
    begins = F.array(*(F.lit(b << (HASH_BITS + PLACE_BITS - ENTRY_BITS)) for b in range(1 << ENTRY_BITS)))

    def tuples(first: Column) -> Column:
        # Sorted among the k-mers, the parts' begins show how many k-mers lie before each part.
        mixed = F.sort_array(F.concat(first, begins))
        marked = F.transform(mixed, lambda x, i: F.when(_place_of(x) == 0, i - part(x).cast("int")))
        two = F.slice(first, 1, 2)
        ring = F.concat(first, two, two)  # a text's only k-mer makes a pair with itself
        return let(ring, lambda ring: F.transform(F.filter(marked, lambda at: at.isNotNull()), lambda at: _pair(ring[at], ring[at + 1])))

    return let(F.filter(kmers, in_front), tuples)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of 64 integers; empty if the text has no words, as a null text has none."""
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PIECE), 0)
    numbered = let(pieces, lambda p: let(F.sort_array(_kmers(p)), lambda k: F.sort_array(_numbered(k))))
    return let(numbered, lambda k: F.when(F.size(k) > 0, _entries(k)).otherwise(F.array().cast("array<int>")))


def likeness(a: Column, b: Column) -> Column:
    """The share of entries that two fingerprints agree in, from 0 to 1; texts without words are alike."""
    agree = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0)).otherwise(agree / F.lit(1 << ENTRY_BITS))


def as_text(entries: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight an entry."""
    return F.array_join(F.transform(entries, lambda x: F.lpad(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def fingerprint_documents(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text in the column ``name``.

    Equal texts get equal fingerprints; white space counts only as a separator. Every row is kept.
    """
    return docs.withColumn(name, fingerprint(F.col(text_col)))
