"""License notices in texts: ordered signature rules over words, gated by keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that separate words; A-Z are lower-cased before.
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that always count, with their label.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Licenses: label, the beginning of a word that every notice of it has, and its name as a pattern over lower-case words.
LICENSES = [
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)?(?: v)? ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl-3", "agpl", r"agpl ?v? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl", "lgpl", r"lgpl(?: ?v? ?\d(?: \d)?)?"),
    ("gpl-2", "general", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-3", "general", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl ?v? ?2(?: 0)?"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl ?v? ?3(?: 0)?"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license(?: version)?(?: 1 \d)?"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("x11", "x11", r"x11"),
    ("isc", "isc", r"isc"),
    ("bsd-2", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("bsd-2", "freebsd", r"freebsd"),
    ("bsd-3", "bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "0bsd", r"0bsd"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mpl", r"mpl ?v? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("edl-1", "eclipse", r"eclipse distribution license(?: version| v)? ?1(?: 0)?"),
    ("cddl-1", "cddl", r"cddl(?: 1 \d)?"),
    ("cddl-1", "distribution", r"common development and distribution license(?: version)?(?: 1 \d)?"),
    ("cpl-1", "common", r"common public license(?: version)?(?: 1 0)?"),
    ("eupl", "eupl", r"eupl(?: v?1 \d)?"),
    ("eupl", "union", r"european union public licen[cs]e(?: version| v)?(?: ?1 \d)?"),
    ("boost-1", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib"),
    ("libpng", "libpng", r"libpng"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-1", "artistic", r"artistic license(?: version)? 1(?: 0)?"),
    ("artistic-2", "artistic", r"artistic license(?: version)? 2(?: 0)?"),
    ("perl", "perl", r"same terms as perl(?: itself)?"),
    ("python-2", "python", r"python software foundation license(?: version)?(?: 2)?"),
    ("python-2", "psf", r"psf license(?: version)?(?: 2)?"),
    ("php-3", "php", r"php license(?: version)?(?: 3 01?)?"),
    ("ruby", "ruby", r"ruby"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("sil-ofl", "font", r"(?:sil )?open font license(?: version)?(?: 1 \d)?"),
    ("osl-3", "open", r"open software license(?: version| v)? ?3(?: 0)?"),
    ("afl-3", "academic", r"academic free license(?: version| v)? ?3(?: 0)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)?"),
    ("cecill", "cecill", r"cecill(?: b| c)?(?: \d \d)?"),
    ("bsl-1.1", "business", r"business source license(?: version)?(?: 1 1)?"),
    ("sspl-1", "server", r"server side public license(?: version)?(?: 1)?"),
    ("elastic-2", "elastic", r"elastic license(?: version| v)?(?: ?2(?: 0)?)?"),
    ("odbl", "database", r"open (?:data commons open )?database license(?: version| v)?(?: ?1 0)?"),
    ("odc-by", "attribution", r"open data commons attribution license(?: version| v)?(?: ?1 0)?"),
    ("pddl", "dedication", r"public domain dedication and license"),
    ("ogl-3", "government", r"open government licen[cs]e(?: version| v)?(?: ?\d(?: 0)?)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc0", "zero", r"(?:creative commons|cc) zero(?: 1 0)?"),
    ("cc-by-nc-nd", "noncommercial", r"creative commons attribution noncommercial noderiv(?:s|atives)"),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution noncommercial sharealike"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike"),
    ("cc-by-nd", "commons", r"creative commons attribution noderiv(?:s|atives)"),
    ("cc-by", "commons", r"creative commons attribution(?! noncommercial| sharealike| noderiv)"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-nc", "cc", r"cc by nc(?! nd| sa)"),
    ("cc-by", "cc", r"cc by(?! nc| nd| sa)"),
]
#: Ways to refer to a license, surest first, with the confidence of each and words of which every match has one.
FORMS = [
    (r"spdx license identifier {}(?: or later| only)?", 1.0, ("spdx",)),
    (r"(?:licen[cs]ed|released|distributed|published|available|provided|covered|reused?)(?: \S+)? under"
     r"(?: the)?(?: terms (?:and conditions )?of)?(?: the)? {}(?: licen[cs]e)?", 0.95, ("under",)),
    (r"(?:under|see|read)(?: the)? {}(?: licen[cs]e)?", 0.8, ("under", "see", "read")),
    (r"{} licen[cs]e", 0.7, ("license", "licence")),
]
#: Notices that don't name their license: label, keyword, pattern, confidence.
TEXTS = [
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy", 0.9),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose", 0.9),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 0.9),
    ("public-domain", "domain", r"(?:released|dedicated|placed) (?:in)?to the public domain", 0.8),
    ("unlicense", "domain", r"free and unencumbered software released into the public domain", 0.9),
    ("proprietary", "rights", r"copyright(?: \S+){0,8} all rights reserved", 0.6),
]
#: A text without any of these words matches no rule.
GATE = sorted({word for *_, words in FORMS for word in words} | {key for _, key, *_ in TEXTS}
              | {phrase.split()[0] for phrase in BASE})


def rules() -> list[tuple[int, str, str, str, float, bool]]:
    """All rules in order of priority: rank, keyword, pattern, label, confidence, and whether it is a base phrase."""
    found = [(phrase.split()[2 if "mit" in phrase else 0], phrase, label, 0.9, True) for phrase, label in BASE.items()]
    found += [(key, pattern, label, sure, False) for label, key, pattern, sure in TEXTS]
    found += [(key, form.format(f"(?:{name})"), label, sure, False)
              for form, sure, _ in FORMS for label, key, name in LICENSES]
    return [(i, key, f"(?<= ){pattern}(?= )", label, sure, base)
            for i, (key, pattern, label, sure, base) in enumerate(found)]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """First word and end of every match of a rule in `` word word word ``."""
    gaps = F.transform(F.split(words, rule["pattern"], -1), _spaces)
    sizes = F.transform(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), _spaces)
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,end:int>>").alias("found"))

    def step(state: Column, both: Column) -> Column:
        first = state["at"] + both["gaps"]
        end = first + both["sizes"]
        return F.struct(end.alias("at"), F.when(both["sizes"].isNotNull(), F.concat(state["found"], F.array(
            F.struct(first.alias("first"), (end + 1).alias("end"))))).otherwise(state["found"]).alias("found"))

    return F.aggregate(F.arrays_zip(gaps.alias("gaps"), sizes.alias("sizes")), start, step, lambda s: s["found"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License notices per document, one row per row of ``docs``.

    Columns: doc_id, n_words, n_base, first_word, last_word (places of the base
    phrases, counted in words from 0), base_labels, labels (distinct, sorted,
    comma-joined), score (confidence of the surest notice, else 0) and notices
    (first word, end, label, rule).  A rule runs only where a word begins with its keyword.
    A notice inside another of higher priority, or inside a longer one of the
    same rule, is dropped; base phrases always count.  Null and empty texts
    have no words and no notices.
    """
    words = F.regexp_replace(F.translate(F.coalesce(F.col(text_col), F.lit("")), UPPER, LOWER), BREAKS, " ")
    words = F.concat(F.lit(" "), F.trim(words), F.lit(" "))
    table = F.array(*(F.struct(F.lit(rank).alias("rank"), F.lit(f" {key}").alias("key"), F.lit(pattern).alias("pattern"),
                               F.lit(label).alias("label"), F.lit(sure).alias("sure"), F.lit(base).alias("base"))
                      for rank, key, pattern, label, sure, base in rules()))
    gate = F.lit(False)
    for word in GATE:
        gate = gate | F.contains(F.col("words"), F.lit(f" {word} "))

    def detect(rule: Column) -> Column:
        return F.transform(_places(F.col("words"), rule), lambda p: F.struct(
            p["first"].alias("first"), p["end"].alias("end"), rule["rank"].alias("rank"), rule["label"].alias("label"),
            rule["sure"].alias("sure"), rule["base"].alias("base")))

    found = F.flatten(F.transform(F.filter(table, lambda r: F.contains(F.col("words"), r["key"])), detect))
    kind = "array<struct<first:int,end:int,rank:int,label:string,sure:double,base:boolean>>"
    docs = (docs.select(F.col(id_col).alias("doc_id"), words.alias("words"))
            .withColumn("n_words", F.when(F.col("words") == "  ", 0).otherwise(_spaces(F.col("words")) - 1).cast("long"))
            .withColumn("found", F.when(gate, found).otherwise(F.array()).cast(kind)))

    def outer(d: Column, e: Column) -> Column:
        longer = (e["rank"] == d["rank"]) & (e["end"] - e["first"] > d["end"] - d["first"])
        return (e["first"] <= d["first"]) & (e["end"] >= d["end"]) & ((e["rank"] < d["rank"]) | longer)

    base = F.filter("found", lambda d: d["base"])
    kept = F.filter("found", lambda d: d["base"] | ~F.exists("found", lambda e: outer(d, e)))

    def joined(notices: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda d: d["label"]))), ",")

    return docs.withColumns({"at_base": base, "notices": kept}).select(
        "doc_id", "n_words", F.size("at_base").cast("long").alias("n_base"),
        F.array_min(F.transform("at_base", lambda d: d["first"])).cast("long").alias("first_word"),
        F.array_max(F.transform("at_base", lambda d: d["first"])).cast("long").alias("last_word"),
        joined("at_base").alias("base_labels"), joined("notices").alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda d: d["sure"])), F.lit(0.0)).alias("score"),
        F.transform("notices", lambda d: F.struct(d["first"].alias("first"), d["end"].alias("end"),
                                                  d["label"].alias("label"), d["rank"].alias("rule"))).alias("notices"))
