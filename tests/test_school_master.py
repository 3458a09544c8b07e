"""School records against hand-made sources and a plain Python version."""

from __future__ import annotations

from collections import Counter, defaultdict

from starload.functions.text import normalize_name_text
from starload.plans import athletics as A
from starload.plans.school_master import master_records, school_master


def test_values_come_from_the_newest_list_that_agrees(spark):
    named = spark.createDataFrame(
        [(1, "Élan College"), (1, "ÉLAN College"), (1, "ÉLAN College"), (2, "b"), (2, "a"), (2, "Shared"), (3, "shared "), (4, None), (4, " ")], "school_id long, school_name string")
    lists = spark.createDataFrame([
        (0, "new.csv", None, "élan  college[a]", "East", "Public"), (0, "new.csv", None, "Élan College", "West", "public "),
        (0, "old.csv", None, "Élan College", " EAST", None), (1, "pages", None, "Élan College", "North", "Private"),
        (0, "new.csv", None, "Shared", "South", "Public"), (2, "2005", 3, "x", " ", "Public"), (2, "2004", 3, "x", "South", "Private"), (0, "new.csv", None, None, "X", "Y"),
    ], "age int, source string, school_id long, school_name string, school_conference string, school_type string")
    assert {tuple(r) for r in master_records(named, lists).collect()} == {
        (1, "ÉLAN College", "east", "old.csv", "public", "new.csv"), (2, "Shared", None, None, None, None),
        (3, "shared ", "south", "2004", "public", "2005"), (4, None, None, None, None, None)}


def test_equals_plain_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"

    def norm(text):
        return normalize_name_text(text.replace("’", "'")) or None if text is not None else None

    archive = A.read_source(spark, folder, "directory_archive").collect()
    mentions = defaultdict(Counter)
    for table in ("team_scores", "score_deliveries"):
        for r in A.read_source(spark, folder, table).select("school_id", "school_name").collect():
            mentions[r["school_id"]][r["school_name"]] += 1
    for r in archive:
        mentions[r["school_id"]][r["common_name"]] += 1
    owners = defaultdict(set)
    for school, names in mentions.items():
        for name in names:
            owners[norm(name)].add(school)

    found = defaultdict(set)
    listed = [((0, r["file_name"]), r["common_name"], r["primary_conference"], r["control"]) for r in A.read_source(spark, folder, "directory_rows").collect()]
    listed += [((-1, "pages"), r["school_name"], r["school_conference"], r["school_type"]) for r in A.directory_from_pages(spark, folder).collect()]
    rows = [(place, next(iter(owners[norm(name)])), *values) for place, name, *values in listed if norm(name) and len(owners[norm(name)]) == 1]
    rows += [((-2, str(r["year"])), r["school_id"], r["primary_conference"], r["control"]) for r in archive]
    for place, school, *values in rows:
        for kind, value in enumerate(values):
            found[school, kind, place].add(norm(value))
    expected = {}
    for school, names in mentions.items():
        named = [(-n, name) for name, n in names.items() if norm(name)]
        record = [min(named)[1] if named else None]
        for kind in (0, 1):
            agreed = [(place, next(iter(values - {None}))) for (s, k, place), values in found.items() if (s, k) == (school, kind) and len(values - {None}) == 1]
            (_, source), value = max(agreed, default=((None, None), None))
            record += [value, source]
        expected[school] = tuple(record)
    got = school_master(spark, folder).collect()
    assert {r["school_id"]: tuple(r)[1:] for r in got} == expected and len(got) == len(expected)
