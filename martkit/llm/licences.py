"""Licence notices found by ordered signature rules.

A rule is a regular expression over a document's words (lower case, one space
between them), anchored at the rule's keyword. The keyword gates it: only
words that are some rule's keyword are looked at, with a short stretch of the
words that follow, and only that keyword's rules are tried there. Where
several rules fit at one place, the highest priority wins, then the longest
match; a detection inside a longer one that began earlier is suppressed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martkit.llm.text import literal_table, words

#: Words from a keyword on that the library's own rules may look at.
REACH = 16
VERSION = r"(?: (?:version|v))?(?: v?{0})"
LATER = r"(?: or(?: at your option)?(?: any)? later(?: version)?)"


def _rule(label: str, pattern: str, priority: int, confidence: float, phrase: bool = False) -> dict:
    """A rule; its keyword is the first word of the pattern, which is literal
    and ends at a space or at a group."""
    return {"keyword": re.split(r"[ (]", pattern)[0], "label": label, "pattern": f"^(?:{pattern})(?= |$)",
            "priority": priority, "confidence": confidence, "phrase": phrase}


def signature_rules(phrases: dict[str, str]) -> list[dict]:
    """All rules: the given plain `phrases` (phrase to label) and the library's
    own signatures, spelled out per licence family, version and wording."""
    rules = [_rule(label, phrase, 1, 0.9, True) for phrase, label in phrases.items()]
    gnu = {"gpl": "general public license", "lgpl": "(?:lesser|library) general public license",
           "agpl": "affero general public license", "fdl": "free documentation license"}
    for label, name in gnu.items():
        rules += [_rule(label, f"gnu {name}", 2, 0.9), _rule(label, f"{label}", 1, 0.5)]
        for major, minor in (("1", None), ("1", "1"), ("1", "2"), ("1", "3"), ("2", None), ("2", "1"), ("3", None)):
            number = f"{major} {minor}" if minor else f"{major}(?: 0)?"
            tag = f"{label}-{major}.{minor or 0}"
            for start, sure in ((f"gnu {name}", 1.0), (label, 0.8), (f"{label}v{major}", 0.8)):
                version = VERSION.format(number) if not start.endswith(f"v{major}") else f" {minor}" if minor else "(?: 0)?"
                rules += [_rule(f"{tag}-only", f"{start}{version}", 3, sure),
                          _rule(f"{tag}-or-later", f"{start}{version}{LATER}", 4, sure)]
    for parts in ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd"):
        tag = "cc-" + parts.replace(" ", "-")
        names = {"by": "attribution", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s", "nc": "non ?commercial"}
        long = "creative commons " + " ".join(names[p] for p in parts.split())
        for start in (f"cc {parts}", long):
            rules.append(_rule(tag, start, 2 + len(parts), 0.9))
            rules += [_rule(f"{tag}-{v}", f"{start}(?: (?:version|v))? {v.replace('.', ' ')}", 12 + len(parts), 1.0)
                      for v in ("1.0", "2.0", "2.5", "3.0", "4.0")]
    for version in ("1.0", "1.1", "2.0"):
        number = version.replace(".", " ")
        for tag, start in (("apache", "apache(?: software)? license"), ("mpl", "mozilla public license"),
                           ("epl", "eclipse public license"), ("cddl", "common development and distribution license"),
                           ("artistic", "artistic license")):
            keyword, _, rest = start.partition("(")
            start = f"{keyword} (?:software )?license" if rest else start
            rules += [_rule(tag, start, 2, 0.9), _rule(f"{tag}-{version}", f"{start}{VERSION.format(number)}", 3, 1.0)]
    for clauses, word in (("0", "zero"), ("2", "two"), ("3", "three"), ("4", "four")):
        rules += [_rule(f"bsd-{clauses}-clause", f"{start} clause bsd(?: license)?", 3, 1.0) for start in (clauses, word)]
        rules.append(_rule(f"bsd-{clauses}-clause", f"bsd {clauses} clause(?: license)?", 3, 1.0))
    rules += [
        _rule("mit", "mit license", 2, 1.0), _rule("mit", "mit licence", 2, 1.0),
        _rule("mit", "permission is hereby granted free of charge to any person obtaining a copy", 2, 0.9),
        _rule("isc", "permission to use copy modify and or distribute this software for any purpose", 2, 0.9),
        _rule("bsd", "bsd license", 2, 0.9), _rule("bsd", "bsd style license", 2, 0.8),
        _rule("bsd", "redistribution and use in source and binary forms", 2, 0.8),
        _rule("isc", "isc license", 2, 1.0), _rule("zlib", "zlib license", 2, 1.0),
        _rule("unlicense", "unlicense", 1, 0.7), _rule("cc0-1.0", "cc0(?: 1 0)?", 2, 0.9),
        _rule("boost-1.0", "boost software license", 2, 1.0), _rule("wtfpl", "wtfpl", 1, 0.8),
        _rule("public-domain", "dedicated to the public domain", 2, 0.8),
        _rule("public-domain", "released into the public domain", 2, 0.8),
        _rule("all-rights-reserved", "rights reserved", 1, 0.6),
    ]
    return list({(r["pattern"], r["label"], r["phrase"]): r for r in rules}.values())


def _match(pattern: Column) -> Column:
    """The words at a keyword that `pattern` fits, or an empty string."""
    return F.call_function("regexp_extract", F.array_join("_at.near", " "), pattern, F.lit(0))


def scan_licences(docs: DataFrame, phrases: dict[str, str], id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: `id_col`, `n_words`, the places of `phrases`
    (`n_base`, `first_word`, `last_word`, `base_labels`), all `labels` and the
    `score` of the surest detection kept (0 without one).

    Phrases are matched on whole consecutive words anywhere in the text, and
    suppression never removes them. Null and empty texts have no words and no
    labels. Repeated rows each give a row; other columns are not read.
    """
    spark = docs.sparkSession
    rules = signature_rules(phrases)
    reach = max([REACH, *(len(phrase.split(" ")) for phrase in phrases)])
    keywords = sorted({r["keyword"] for r in rules})
    table = literal_table(spark, rules, "keyword string, label string, pattern string, priority int, "
                                        "confidence double, phrase boolean")
    by_keyword = table.groupBy("keyword").agg(
        F.collect_list(F.struct("label", "pattern", "priority", "confidence", "phrase")).alias("rules"))
    split = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"),
                        words(F.col(text_col)).alias("_words"))
    places = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(keywords), i)), lambda i: i.isNotNull())
    near = F.transform(places, lambda i: F.struct(
        i.alias("start"), F.slice("_words", i + 1, F.lit(reach)).alias("near")))
    counted = split.select("_row", "_id", F.size("_words").cast("long").alias("n_words"),
                           F.explode_outer(near).alias("_at"))
    tried = counted.join(F.broadcast(by_keyword), F.col("_at.near")[0] == F.col("keyword"), "left").select(
        "_row", "_id", "n_words", F.col("_at.start").alias("start"),
        F.filter(F.transform("rules", lambda r: F.struct(
            r["priority"].alias("priority"),
            _match(r["pattern"]).alias("match"),
            r["label"].alias("label"), r["confidence"].alias("confidence"), r["phrase"].alias("phrase"))),
            lambda m: m["match"] != "").alias("found"))
    best = F.array_max(F.transform("found", lambda m: F.struct(
        m["priority"], F.size(F.split(m["match"], " ")).alias("length"), m["label"], m["confidence"])))
    found = tried.select(
        "_row", "_id", "n_words", "start", best.alias("best"),
        F.array_distinct(F.transform(F.filter("found", lambda m: m["phrase"]), lambda m: m["label"])).alias("base"),
        F.size(F.filter("found", lambda m: m["phrase"])).alias("places"))
    earlier = (Window.partitionBy("_row").orderBy("start")
               .rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("best.length")
    kept = found.withColumn("kept", F.coalesce(F.max(end).over(earlier) < end, F.lit(True))
                            & F.col("best").isNotNull())
    at_phrase = F.when(F.col("places") > 0, F.col("start")).cast("long")
    merged = kept.groupBy("_row").agg(
        F.first("_id").alias(id_col), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(F.greatest("places", F.lit(0))), F.lit(0)).cast("long").alias("n_base"),
        F.min(at_phrase).alias("first_word"), F.max(at_phrase).alias("last_word"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("base")))).alias("_base"),
        F.collect_set(F.when(F.col("kept"), F.col("best.label"))).alias("_own"),
        F.coalesce(F.max(F.when(F.col("kept"), F.col("best.confidence"))), F.lit(0.0)).alias("score"))
    return merged.select(
        id_col, "n_words", "n_base", "first_word", "last_word", F.array_join("_base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("_base", "_own")), ",").alias("labels"), "score")
