"""Document fingerprints from the terms of a middle band of frequency.

Terms that nearly every text holds say little, and rare ones change with every
edit.  The terms in between form the lexicon; a text's fingerprint hashes its
sorted, distinct lexicon terms once for each of several random parts of the
lexicon, so texts that differ in a few terms still share most hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in which the lexicon is looked up.  A term outside of the lexicon passes if
#: its bit is taken: one in a hundred does with a lexicon of 10,000 terms.
SLOTS = 1 << 20
PARTS = 64
_NO_TERMS = 42  # xxhash64 of an empty array


def term_hashes(text: Column) -> Column:
    """Hashes of a text's distinct lower-cased words; null has none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon_terms(docs: DataFrame, lowest: float = 0.004, highest: float = 0.1) -> DataFrame:
    """``term``, the hash of each term in ``lowest`` to ``highest`` of all texts, and its ``count``."""
    n_docs = docs.count()
    return (docs.select(F.explode(term_hashes(F.col("text"))).alias("term")).groupBy("term").count()
            .where(F.col("count").between(lowest * n_docs, highest * n_docs)))


def choose_lexicon(docs: DataFrame, lowest: float = 0.004, highest: float = 0.1) -> list[int]:
    """The lexicon of :func:`lexicon_terms` as a bitmap of ``SLOTS`` bits, 32 in each number."""
    bitmap = [0] * (SLOTS // 32)
    slots = lexicon_terms(docs, lowest, highest).select(F.pmod("term", F.lit(SLOTS)).alias("slot")).distinct()
    for (slot,) in slots.collect():  # at most SLOTS rows
        bitmap[slot // 32] |= 1 << slot % 32
    return bitmap


def add_fingerprints(docs: DataFrame, lexicon: list[int], columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint (``PARTS`` hashes) of each text column.

    ``columns`` maps text columns to the names of their fingerprints, which
    replace columns of that name.  A part of the lexicon without terms in the
    text gives 0.  A text with no lexicon terms is hashed with all its terms;
    without words all parts are 0.
    """
    bits = F.expr(f"array({', '.join(f'{x}L' for x in lexicon)})")

    def known(term: Column) -> Column:
        slot = F.pmod(term, F.lit(SLOTS)).cast("int")
        return F.getbit(F.element_at(bits, F.shiftright(slot, 5) + 1), slot % 32) == 1

    def fingerprint(terms: Column) -> Column:
        part = lambda k: F.xxhash64(F.filter(terms, lambda t: F.pmod(F.shiftright(t, 20), F.lit(PARTS)) == k))
        return F.transform(F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), part), lambda h: F.when(
            h == _NO_TERMS, F.lit(0).cast("long")).otherwise(h.bitwiseAND(F.lit(0xFFFFFFFF))))

    def chosen(terms: Column) -> Column:
        some = F.filter(terms, known)
        return F.sort_array(F.when(F.size(some) > 0, some).otherwise(terms))

    # As a lambda's argument each step is worked out once.
    once = lambda value, step: F.element_at(F.transform(F.array(value), step), 1)
    for text, name in columns.items():
        docs = docs.withColumn(name, once(once(term_hashes(F.col(text)), chosen), fingerprint))
    return docs


def as_text(fingerprint: str) -> Column:
    """A fingerprint as hexadecimal digits, eight for each part."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among the parts in which either text has terms;
    1 for two texts without words."""
    pairs = F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))
    used = F.size(F.filter(pairs, lambda p: (p["a"] != 0) | (p["b"] != 0)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != 0)))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)
