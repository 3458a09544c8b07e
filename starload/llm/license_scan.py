"""License notices found by the Dice coefficient over word pairs.

A notice may stand on its own line, inside a sentence or wrapped over lines, so
each template is compared with stretches of the whole text's words that begin and
end with one of its word pairs.  A stretch matches when the share of common pairs,
2 * common / (pairs of both), reaches the threshold t.  That takes t / (2 - t) of the
template's pairs within (2 - t) / t times its length, so most places are dismissed
before any stretch is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.text import table

THRESHOLD = 0.8

GNU_LICENSES = {
    "GPL-1.0": ("General", "1"), "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "AGPL-3.0": ("Affero General", "3"),
    "LGPL-2.0": ("Library General", "2"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices that authors put into texts and files, by SPDX-style name.  Words in brackets tell the license from
# its relatives: a stretch of text matches only if it has all their word pairs.
TEMPLATES = {
    "all-rights-reserved": "All rights reserved.",
    "MIT": "Released under the [MIT License].",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to [deal in the Software] without restriction",
    "ISC-text": "Permission to [use, copy, modify, and/or distribute this software] for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "CC0-1.0": "Released under [CC0 1.0].",
}
for _version in ("1.0", "1.1", "2.0"):
    TEMPLATES[f"Apache-{_version}"] = f"Licensed under the [Apache License, Version {_version}]."
TEMPLATES["Apache-2.0-text"] = "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance with the License."
for _name, (_kind, _version) in GNU_LICENSES.items():
    TEMPLATES[_name] = f"This work is licensed under the [GNU {_kind} Public License, version {_version}]."
    TEMPLATES[f"{_name}-text"] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the [GNU {_kind} Public License] as published "
        f"by the Free Software Foundation, [either version {_version} of] the License, or (at your option) any later version.")
for _name, _title in CREATIVE_COMMONS.items():
    for _version in ("3.0", "4.0"):
        TEMPLATES[f"CC-{_name}-{_version}"] = f"Licensed under [CC {_name} {_version}]."
        TEMPLATES[f"CC-{_name}-{_version}-text"] = f"This work is licensed under a [Creative Commons {_title} {_version}] International License."


def _words(text: Column) -> Column:
    """Lower-case words; "version 2", "v. 2" and "v2" all read "2"."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.split(F.trim(F.regexp_replace(plain, r"\bv(?:ersion)? ?(?=[0-9])", "")), " ")


def _pairs(words: Column) -> Column:
    """Pairs of neighbouring words; none for fewer than two words."""
    n = F.size(words) - 1
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat(a, F.lit(" "), b))


def _best_from(first: Column) -> Column:
    """The most similar stretch that begins with entry ``first`` of ``places`` and has all marked pairs; a repeated pair of the template counts once."""
    start = F.get("places", first)["at"]

    def until(place: Column, k: Column) -> Column:
        pairs = F.array_distinct(F.transform(F.slice("places", first + 1, k + 1), lambda p: F.struct(p["pair"], p["marked"])))
        common = F.size(pairs)
        named = F.size(F.filter(pairs, lambda p: p["marked"])) == F.col("marks")
        dice = F.when(named, 2 * common / (place["at"] - start + common - k + F.col("size"))).otherwise(0.0)
        return F.struct(dice.alias("dice"), (-place["at"]).alias("before"), common.alias("common"), start.alias("start"))

    return F.array_max(F.transform(F.slice("places", first + 1, F.col("most")), until))


def _apart(found: Column) -> Column:
    """Matches in text order without overlaps: of two that overlap, the one with more common pairs stays, then the more similar one."""
    def add(kept: Column, match: Column) -> Column:
        last = F.get(kept, F.size(kept) - 1)
        better = F.struct(match["common"], match["dice"]) > F.struct(last["common"], last["dice"])
        return (F.when((F.size(kept) == 0) | (last["end"] < match["start"]), F.array_append(kept, match))
                .when(better, F.array_append(F.slice(kept, F.lit(1), F.size(kept) - 1), match)).otherwise(kept))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id, license, n_matches, dice``: each license with a notice anywhere in a document.

    A template is a notice; a match must have all words that it has in brackets.
    ``n_matches`` counts the places, ``dice`` is the best match.  Documents without
    a match, null texts and texts of fewer than two words have no row.  Rows that
    repeat a document add up.
    """
    spark, slack = docs.sparkSession, (2 - threshold) / threshold
    known = spark.createDataFrame(sorted((templates or TEMPLATES).items()), "license string, notice string")
    marked = F.transform(F.regexp_extract_all("notice", F.lit(r"\[([^\]]*)\]"), 1), lambda part: _pairs(_words(part)))
    known = known.select(
        "license", F.array_distinct(_pairs(_words(F.col("notice")))).alias("pairs"), F.array_distinct(F.flatten(marked)).alias("marked")).select(
        "license", "marked", F.size("marked").alias("marks"), F.size("pairs").alias("size"), F.ceil(F.size("pairs") / slack - 1e-9).cast("int").alias("need"),
        F.floor(F.size("pairs") * slack + 1e-9).cast("int").alias("most"), F.posexplode("pairs").alias("pair", "words"))
    known = known.withColumn("marked", F.array_contains("marked", F.col("words")))

    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), _words(F.col("text")).alias("words")).where(F.size("words") > 1)
    places = rows.select("doc_id", "row", F.posexplode(_pairs(F.col("words"))).alias("at", "words")).join(F.broadcast(known), "words")
    places = places.groupBy("doc_id", "row", "license", "marks", "size", "need", "most").agg(
        F.sort_array(F.collect_list(F.struct("at", "pair", "marked"))).alias("places")).where(F.size("places") >= F.col("need"))
    close = F.filter(F.sequence(F.lit(0), F.size("places") - F.col("need")),
                     lambda i: F.get("places", i + F.col("need") - 1)["at"] - F.get("places", i)["at"] < F.col("most"))
    found = places.select("doc_id", "row", "license", F.explode(F.transform(close, _best_from)).alias("best")).where(F.col("best.dice") >= threshold)
    found = found.groupBy("doc_id", "row").agg(F.sort_array(F.collect_list(F.struct(
        "best.start", "license", (-F.col("best.before")).alias("end"), "best.common", "best.dice"))).alias("found"))
    return found.select("doc_id", F.explode(_apart(F.col("found"))).alias("match")).groupBy("doc_id", F.col("match.license").alias("license")).agg(
        F.count(F.lit(1)).alias("n_matches"), F.max("match.dice").alias("dice"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all ``documents``."""
    return scan_licenses(table(spark, folder, "documents"))
