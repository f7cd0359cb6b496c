"""Document fingerprints: Merkle trees over paragraphs and sections.

Sections are divided by blank lines, paragraphs by line breaks. A paragraph's hash covers its
text, a section's the hashes of its paragraphs, and the root's the hashes of its sections. Equal
roots mean equal texts; where roots differ, only differing branches need a look.
All of this is made of Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word with the white space behind it, up to the end of its line.
WORD = r"\S++[^\S\n]*+\n?+"
#: A piece of a text, by which likeness is graded, has about so many words.
PIECE_WORDS = 4


def paragraphs(text: Column) -> Column:
    """Paragraph hashes of each section. Null text is empty: one section with one empty paragraph."""
    sections = F.split(F.coalesce(text, F.lit("")), "\n\n", -1)
    return F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), lambda p: F.sha2(p, 256)))


def pieces_of(text: Column) -> Column:
    """Runs of words that end with a line, or after a word whose hash says so: behind an edit, the same pieces follow as before."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    ended = F.transform(words, lambda w: F.when(F.pmod(F.hash(F.rtrim(w)), F.lit(PIECE_WORDS)) == 0, F.concat(w, F.lit("\n"))).otherwise(w))
    return F.filter(F.split(F.array_join(ended, ""), "\n", -1), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """``root`` (lower-case hex), ``sections`` (a hash each) and ``pieces`` (distinct hashes of a few words each)."""
    sections = F.transform(paragraphs(text), lambda s: F.sha2(F.concat_ws(",", s), 256))
    pieces = F.array_distinct(F.transform(pieces_of(text), lambda p: F.hash(p)))
    return F.struct(F.sha2(F.concat_ws(",", sections), 256).alias("root"), sections.alias("sections"), pieces.alias("pieces"))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of pieces that two fingerprints have in common (0 to 1)."""
    total = F.size(a["pieces"]) + F.size(b["pieces"])
    shared = F.size(F.array_intersect(a["pieces"], b["pieces"]))
    return F.when(a["root"] == b["root"], 1.0).when(total == 0, 0.0).otherwise(2.0 * shared / total)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where text ``b`` differs from ``a``: ``section`` and ``paragraph`` (both from 0), section by section.

    Sections are compared by hash first; paragraphs only in sections that differ. A place that
    only one of the texts has counts as changed.
    """
    x, y = paragraphs(a), paragraphs(b)
    places = lambda m, n: F.sequence(F.lit(0), F.greatest(F.size(m), F.size(n)) - 1)
    at = lambda tree, i: F.coalesce(F.get(tree, i), F.array())
    inside = lambda i: F.transform(
        F.filter(places(at(x, i), at(y, i)), lambda j: ~F.get(at(x, i), j).eqNullSafe(F.get(at(y, i), j))),
        lambda j: F.struct(i.alias("section"), j.alias("paragraph")))
    differing = F.filter(places(x, y), lambda i: ~F.get(x, i).eqNullSafe(F.get(y, i)))
    return F.flatten(F.transform(differing, inside))
