"""Finding licences in texts by ordered signature rules.

A text is reduced to its lower-case words.  A rule (label, keyword, words,
confidence) is tried only where its keyword occurs, and its signature matches
whole words in a row.  Rules come most specific first.  A detection lying
inside another is dropped, and of two on the same words the earlier rule's
stays, so "GNU Lesser General Public License" is not also a plain GPL.  Base
phrases (``BASE``) are always kept.

The scan is one pass of DataFrame operations; only the small rows of
detections are shuffled.

Defined cases: a null or empty text has no words and no licences.  Rows
repeating a document id are scanned and returned one by one.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.llm.license_signatures import NAMES_IN_CONTEXT, SENTENCES, SHORT_NAMES

# Phrases whose every occurrence is reported, with their labels and keywords.
BASE = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "rights reserved", "all rights reserved"),
]
# Licences: label, keyword, names as signatures over words.
LICENSES = [
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-3.0", "gnu", r"gnu general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "gnu", r"gnu general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl", "gnu", r"gnu (?:general public license|gpl)"),
    ("apache-2.0", "apache", r"apache (?:software )?license(?: version| v)? ?2(?: 0)?"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl", "eclipse", r"eclipse public license(?:(?: version| v)? ?[12](?: 0)?)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|simplified bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|new bsd|modified bsd)(?: license)?"),
    ("bsd", "bsd", r"bsd license"),
    ("mit", "mit licen", r"mit licen[sc]e"),
    ("isc", "isc licen", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib licen[sc]e"),
    ("boost-1.0", "boost", r"boost software license(?:(?: version| v)? ?1(?: 0)?)?"),
    ("artistic", "artistic", r"artistic license(?: ?2(?: 0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    *[(f"cc-{'-'.join(terms)}", "cc by", f"cc {' '.join(terms)}(?: [1-4] [05])?")
      for terms in (("by", "nc", "sa"), ("by", "nc", "nd"), ("by", "nc"), ("by", "sa"), ("by", "nd"), ("by",))],
    ("cc-by-nc-sa", "creative commons", "creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", "creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", "creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by", "creative commons", "creative commons attribution(?: [1-4] [05])?"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("public-domain", "public domain", "(?:in|into|to) the public domain"),
]
# How a text grants a licence before naming it; the bare name comes last and is the least certain.
GRANTS = [
    (r"spdx licen[sc]e identifier ", 1.0),
    (r"(?:is |are )?(?:dual )?licen[sc]ed (?:to you )?under (?:the )?(?:terms of (?:the )?)?", 0.95),
    (r"(?:is |are )?(?:re)?(?:released|distributed|published|available) under (?:the )?(?:terms of (?:the )?)?", 0.9),
    (r"subject to (?:the )?(?:terms of (?:the )?)?", 0.8),
    ("", 0.6),
]
_NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE = "place int, label string, keyword string, words string, confidence double, base boolean"


def rules() -> list[tuple]:
    """All rules in order: licence texts, names in context, granted licences, bare names, then the base phrases."""
    made = [(label, keyword, words, 0.95, False) for label, keyword, words in SENTENCES]
    made += [(*named, False) for named in NAMES_IN_CONTEXT]
    made += [(label, keyword, f"{grant}(?:{words})", confidence, False)
             for (grant, confidence), (label, keyword, words) in product(GRANTS, LICENSES + SHORT_NAMES)]
    made += [(label, keyword, words, 0.5, True) for label, keyword, words in BASE]
    return [(place, *rule) for place, rule in enumerate(made)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _words(text: Column) -> Column:
    """The words of a text with a space around each.  Lower-casing turns no other sign into a word's end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORDS, " ")), F.lit(" "))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, base, labels, score) for each row of ``docs`` (doc_id, text, ...).

    ``base`` is the array of (label, first word, words) of all base phrases;
    ``labels`` are those of the base phrases and of the detections kept, sorted
    and distinct; ``score`` is the confidence of the surest detection, else 0.
    """
    spark: SparkSession = docs.sparkSession
    table = spark.createDataFrame(rules(), _RULE)
    keywords = sorted({r[2] for r in rules()})
    texts = docs.select("doc_id", _words(F.col("text")).alias("said"), F.monotonically_increasing_id().alias("row"))
    gated = texts.select(
        "doc_id", "row", F.when(F.length("said") > 2, _spaces(F.col("said")) - 1).otherwise(0).cast("long").alias("n_words"),
        "said", F.array_compact(F.array(*[F.when(F.contains("said", F.lit(f" {k}")), F.lit(k)) for k in keywords])).alias("found"))
    tried = (gated.select("doc_id", "row", "n_words", F.when(F.size("found") > 0, F.col("said")).alias("said"),
                          F.explode_outer("found").alias("cue"))
             .join(F.broadcast(table), F.col("cue") == F.col("keyword"), "left"))
    # Cut before each match: the pieces after the first start with one.
    pieces = F.split(F.concat(F.lit("^"), "said"), F.concat(F.lit("(?= (?:"), "words", F.lit(") )")))
    measured = F.transform(pieces, lambda piece: F.struct(
        _spaces(piece).alias("spaces"),
        (_spaces(F.regexp_substr(piece, F.concat(F.lit("^ (?:"), F.col("words"), F.lit(")(?= |$)"))))).alias("length")))
    slim = (tried.select("doc_id", "row", "n_words", "place", "label", "confidence", "base",
                         F.posexplode_outer(measured).alias("i", "piece"))
            .select("doc_id", "row", "n_words", "place", "label", "confidence", "base", "i", "piece.spaces", "piece.length")
            .repartition("row"))
    before = Window.partitionBy("row", "place").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    spots = slim.withColumn("start", F.sum("spaces").over(before)).withColumn("stop", F.col("start") + F.col("length"))
    wider = (Window.partitionBy("row").orderBy(F.col("start").asc_nulls_first(), F.desc("stop"), "place")
             .rowsBetween(Window.unboundedPreceding, -1))
    # A signature with an optional first word also matches without it; the cut then leaves the first match a torso.
    hit = (F.col("i") > 0) & F.col("length").isNotNull()
    judged = spots.withColumn("kept", hit & (F.col("base") | ~F.coalesce(
        F.max(F.when(hit & ~F.col("base"), F.col("stop"))).over(wider) >= F.col("stop"), F.lit(False))))
    spot = F.struct("label", F.col("start").cast("long").alias("start"), F.col("length").cast("long").alias("length"))
    return (judged.groupBy("row", "doc_id", "n_words").agg(
        F.sort_array(F.collect_list(F.when(F.col("kept") & F.col("base"), spot))).alias("base"),
        F.sort_array(F.collect_set(F.when(F.col("kept"), F.col("label")))).alias("labels"),
        F.coalesce(F.max(F.when(F.col("kept"), F.col("confidence"))), F.lit(0.0)).alias("score")).drop("row"))
