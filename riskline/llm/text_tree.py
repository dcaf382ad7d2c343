"""Document fingerprints as Merkle trees of sections, paragraphs and phrases.

Blank lines part a text into sections and line breaks part these into paragraphs,
losing nothing. A paragraph's hash covers its exact text, a section's the hashes
of its paragraphs, and the root's those of its sections. So equal roots mean equal
texts, and where two texts differ, the hashes lead down to the changed paragraphs.
Below the paragraphs lie phrases. They end where a word's own hash says so, so that
an edit leaves other phrases as they are, and short codes of them tell how much two
texts have in common.

A fingerprint writes this as ``root:section;section``, a section as
``hash=paragraph,paragraph`` and a paragraph as its hash and codes, parted by spaces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One word in so many ends a phrase.
PHRASE_WORDS = 4
#: Characters of a section's or paragraph's hash, and of a phrase's code.
HASH, CODE = 12, 4


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _node(hashed: Column, shown: Column) -> Column:
    return F.struct(F.sha2(hashed.cast("binary"), 256).alias("hash"), shown.alias("shown"))


def _joined_hashes(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda node: node["hash"]), "")


def _shown(nodes: Column, mark: str, between: str) -> Column:
    """Nodes written one after another, each as the start of its hash and what lies below it."""
    return F.array_join(F.transform(nodes, lambda node: F.concat(F.left(node["hash"], F.lit(HASH)), F.lit(mark), node["shown"])), between)


def _codes(paragraph: Column) -> Column:
    """The codes of a paragraph's phrases."""
    ends = F.transform(F.split(paragraph, " "), lambda word: F.when(F.pmod(F.xxhash64(word), F.lit(PHRASE_WORDS)) == 0, F.concat(word, F.lit("\n"))).otherwise(word))
    phrases = F.filter(F.split(F.array_join(ends, " "), "\n ?"), lambda phrase: phrase != "")
    return F.array_join(F.transform(phrases, lambda phrase: F.base64(F.unhex(F.lpad(F.hex(F.xxhash64(phrase)), 6, "0")))), " ")


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a whole text; null counts as the empty text."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def section(one: Column) -> Column:
        return _with(F.transform(F.split(one, "\n"), lambda paragraph: _node(paragraph, _codes(paragraph))), lambda below: _node(_joined_hashes(below), _shown(below, " ", ",")))

    return _with(F.transform(F.split(text, "\n\n"), section),
                 lambda below: F.concat(F.sha2(_joined_hashes(below).cast("binary"), 256), F.lit(":"), _shown(below, "=", ";")))


def likeness(left: Column | str, right: Column | str) -> Column:
    """How much the texts of two fingerprints have in common, from 0 to 1.

    Equal texts give 1. Otherwise it is the number of different phrases in both texts,
    twice, over those of either text added up. Null fingerprints give null.
    """
    left, right = (F.col(x) if isinstance(x, str) else x for x in (left, right))
    codes = [F.array_distinct(F.filter(F.split(x, "[:;=, ]"), lambda code: F.length(code) == CODE)) for x in (left, right)]
    shared = _with(F.struct(codes[0].alias("a"), codes[1].alias("b")),
                   lambda both: 2.0 * F.size(F.array_intersect(both["a"], both["b"])) / F.greatest(F.size(both["a"]) + F.size(both["b"]), F.lit(1)))
    return F.when(left == right, F.lit(1.0)).otherwise(shared)


def changed_paragraphs(old: Column | str, new: Column | str) -> Column:
    """Where the second fingerprint's text holds paragraphs that the first one's lacks.

    Gives an array of (section, paragraph), both from 0. Sections with an equal one in
    the old text are passed over whole; moved paragraphs count as unchanged.
    """
    old, new = (F.col(x) if isinstance(x, str) else x for x in (old, new))
    nodes = F.split(F.substring_index(old, ":", -1), "[;,=]")
    known = F.transform(nodes, lambda node: F.left(node, F.lit(HASH)))

    def changed(kept: Column) -> Column:
        def section(one: Column, at: Column) -> Column:
            places = F.transform(F.split(F.substring_index(one, "=", -1), ","),
                                 lambda paragraph, place: F.when(~F.array_contains(kept, F.left(paragraph, F.lit(HASH))), F.struct(at.alias("section"), place.alias("paragraph"))))
            return F.when(F.array_contains(kept, F.left(one, F.lit(HASH))), F.filter(places, lambda place: F.lit(False))).otherwise(F.filter(places, lambda place: place.isNotNull()))

        return F.flatten(F.transform(F.split(F.substring_index(new, ":", -1), ";"), section))

    return _with(known, changed)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited version, and tell how like it is to that and to another text.

    Takes doc_id, text, edited and next (texts); returns doc_id, n_chars,
    edited_sha256, both fingerprints, near_edited and near_next, a row for each row.
    Null texts count as empty.
    """
    texts = docs.select("doc_id", *(F.coalesce(name, F.lit("")).alias(name) for name in ("text", "edited", "next")))
    marked = texts.select("doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                          fingerprint("text").alias("fingerprint"), fingerprint("edited").alias("edited_fingerprint"), fingerprint("next").alias("next_fingerprint"))
    return marked.select(*marked.columns[:-1], likeness("fingerprint", "edited_fingerprint").alias("near_edited"), likeness("fingerprint", "next_fingerprint").alias("near_next"))
