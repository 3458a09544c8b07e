"""The clean star against hand-made rows and a plain Python version, its loads, and the analyses that build on it."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starload.functions.text import normalize_name_text
from starload.operators import checks
from starload.plans import athletics as A
from starload.plans import clean_star, deliveries, school_versions
from starload.sources.load_store import LoadStore


def wide(spark, rows, extra=""):
    """Score lines from ``(school_id, school_name, label, {year: (athletes, score)}, *extra)``; other years are null."""
    years = [v for y in A.YEARS for v in (f"athletes_{y} int", f"score_{y} int")]
    made = [(i, n, label, *(v for y in A.YEARS for v in m.get(y, (None, None))), *more) for i, n, label, m, *more in rows]
    return spark.createDataFrame(made, ", ".join(["school_id long, school_name string, sport_name string", *years]) + extra)


@pytest.fixture(scope="module")
def directory(spark):
    return spark.createDataFrame([("Élan College[a]", "East", None), ("élan  college", "West", "Public"), ("Other", "North", "Private"), (None, "X", "Y")], "school_name string, school_conference string, school_type string")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("Golf", "n"), ("Golf ", "N"), ("Rowing", "Y"), ("Rowing", "N"), ("Football", "Y"), ("Field Hockey", None)], "sport string, contact_sport string")


def loaded(rows) -> dict:
    return {(r["school_id"], r["gender"], r["sport"], r["year"]): (r["num_athletes"], r["academic_score"]) for r in rows.collect()}


def test_survivors_and_quarantine(spark, directory, lookup):
    lines = wide(spark, [
        (1, "ÉLAN College ", "Men’s  Golf", {2004: (5, 900), 2005: (-1, 1001)}),
        (1, "Nowhere", "men's golf", {2004: (7, 900), 2005: (3, None)}),  # another name of the school is listed
        (1, None, "Football", {2004: (1, -1)}),
        (1, None, "Field Hockey", {}),
        (2, "Unlisted", "Women's Golf", {2004: (5, 900)}),
        (2, "Unlisted", "Men's", {}), (1, "Other", None, {}), (1, "Other", "Mixed Golf", {2004: (2, 1000)}),
    ])
    found = clean_star.clean_scores(lines, directory, lookup)
    rows = loaded(found.rows)
    assert len(rows) == 4 * len(A.YEARS) == found.rows.count()
    assert {k: v for k, v in rows.items() if v != (None, None)} == {(1, "M", "golf", 2004): (7, 900), (1, "M", "golf", 2005): (3, None), (1, None, "golf", 2004): (2, 1000), (1, "M", "football", 2004): (1, None)}
    assert {(r["sport"], r["contact_sport"]) for r in found.rows.collect()} == {("golf", "N"), ("football", "Y"), ("field hockey", None)}
    assert found.rows.select("school_conference", "school_type").distinct().collect() == [("North", "Private")]
    assert {(r["school_id"], r["sport_name"], tuple(r["reasons"])) for r in found.quarantine.collect()} == {
        (2, "Women's Golf", ("school_not_listed",)), (2, "Men's", ("sport_unknown", "school_not_listed")), (1, None, ("sport_unknown",))}


def test_last_delivery_wins_even_with_nulls(spark, directory, lookup):
    lines = wide(spark, [(1, "Other", "Golf", {2004: (5, 900), 2005: (5, 900)}, 1, "b"), (1, "Other", "GOLF", {2004: (5, None)}, 2, "a")], ", line int, file string")
    assert loaded(clean_star.clean_scores(lines, directory, lookup, ["line", "file"]).rows)[1, "M", "golf", 2005] == (None, None)
    assert loaded(clean_star.clean_scores(lines, directory, lookup, ["file", "line"]).rows)[1, "M", "golf", 2005] == (5, 900)


def test_loads_add_only_what_is_missing(spark, directory, lookup, tmp_path, monkeypatch):
    store = LoadStore(spark, str(tmp_path), clean_star.STORED)
    first = clean_star.clean_scores(wide(spark, [(1, "Other", "Golf", {2004: (5, 900)})]), directory, lookup)
    more = clean_star.clean_scores(wide(spark, [(1, "Élan College", "Golf", {2004: (9, 999)}), (1, "Élan College", "Women's Rowing", {2004: (1, 800)})]), directory, lookup)
    assert clean_star.append_clean(store, first) == 1
    before = sorted(map(str, clean_star.stored_rows(store).collect()))

    write = LoadStore.append
    def cut_short(self, tables):  # the load stops after its dimensions
        return write(self, {name: rows for name, rows in tables.items() if name != clean_star.FACT} | {clean_star.FACT: spark.range(1).select(F.raise_error(F.lit("stopped")))})
    monkeypatch.setattr(LoadStore, "append", cut_short)
    with pytest.raises(Exception, match="stopped"):
        clean_star.append_clean(store, more)
    assert sorted(map(str, clean_star.stored_rows(store).collect())) == before and store.log().agg(F.max("load_number")).first()[0] == 1
    monkeypatch.undo()

    assert clean_star.append_clean(store, more) == 2 and clean_star.append_clean(store, more) == 3
    rows = clean_star.stored_rows(store)
    assert loaded(rows)[1, "M", "golf", 2004] == (5, 900)
    assert {r["load_number"]: r["count"] for r in rows.groupBy("load_number").count().collect()} == {1: 11, 2: 11}
    assert {r["table_name"]: r["inserted"] for r in store.log().where("load_number = 3").collect()} == dict.fromkeys(clean_star.STORED, 0)
    assert {r["school_name"] for r in rows.collect()} == {"Other"}  # the stored member stays as it is


def test_lines_of_stored_teams_are_left_out_before_they_move(spark, directory, lookup, tmp_path, monkeypatch):
    """Made-up deliveries: repeated lines, a team without gender, and a stored school that is now listed elsewhere."""
    stores = [LoadStore(spark, f"{tmp_path}/{name}", clean_star.STORED) for name in ("all", "new")]
    first = clean_star.clean_scores(wide(spark, [(1, "Other", "Golf", {2004: (5, 900)}), (1, "Other", "Mixed Golf", {})]), directory, lookup)
    sent = wide(spark, [
        (1, "Élan College", "Golf", {2004: (9, 999)}, 1), (1, "Élan College", "Mixed Golf", {2004: (9, 999)}, 2), (1, None, "Golf", {}, 3),
        (1, None, "Women's Rowing", {2004: (1, 800)}, 4), (1, None, "Women's Rowing", {2005: (2, None)}, 5), (1, None, "Women's Rowing", {2005: (2, None)}, 5),
        (2, "Unlisted", "Golf", {}, 6), (None, "Other", "Golf", {}, 7)], ", line int")
    moved, real = [], clean_star.gather_keys
    monkeypatch.setattr(clean_star, "gather_keys", lambda lines, keys: moved.append(lines.count()) or real(lines, keys))
    for store, skip in zip(stores, (False, True), strict=True):
        clean_star.append_clean(store, first)
        for _ in range(2):
            known = clean_star.complete_teams(store) if skip else None
            clean_star.append_clean(store, clean_star.clean_scores(sent, directory, lookup, ["line"], known))
    assert moved == [6, 6, 3, 0]
    for name in clean_star.STORED:
        whole, less = (sorted(map(str, store.read(name).collect())) for store in stores)
        assert whole == less and whole
    assert stores[1].read("location_dim").count() == 2
    assert sorted(map(str, stores[0].log().collect())) == sorted(map(str, stores[1].log().collect()))


def test_teams_that_lack_a_year_are_loaded_again(spark, directory, lookup, tmp_path, monkeypatch):
    store, lines = LoadStore(spark, str(tmp_path), clean_star.STORED), wide(spark, [(1, "Other", "Golf", {2004: (5, 900), 2014: (6, 910)})])
    with monkeypatch.context() as earlier:
        earlier.setattr(A, "YEARS", A.YEARS[:-1])
        clean_star.append_clean(store, clean_star.clean_scores(lines, directory, lookup))
        assert clean_star.complete_teams(store).count() == 1
    assert clean_star.complete_teams(store).isEmpty()
    clean_star.append_clean(store, clean_star.clean_scores(lines, directory, lookup, known=clean_star.complete_teams(store)))
    assert loaded(clean_star.stored_rows(store))[1, "M", "golf", 2014] == (6, 910)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def clean_rows(spark, folder):
    return clean_star.clean_star_load(spark, folder).cache()


def test_load_equals_plain_python(spark, folder, clean_rows):
    def norm(text):
        return None if text is None else normalize_name_text(text.replace("’", "'"))

    lines = A.read_source(spark, folder, "team_scores").collect()
    sports = {norm(r["sport"]) for r in A.contact_lookup(spark, folder).collect()}
    listed = {norm(r["school_name"]) for r in A.directory_from_pages(spark, folder).collect()} - {None}
    schools = {r["school_id"] for r in lines if norm(r["school_name"]) in listed}
    best = defaultdict(list)
    for line in lines:
        label = norm(line["sport_name"])
        if label is None or line["school_id"] not in schools:
            continue
        head, _, tail = label.partition(" ")
        gender, sport = (None if tail else "M", label) if label in sports else ({"men's": "M", "women's": "F"}.get(head), tail)
        for year in A.YEARS if sport in sports else ():
            score, athletes = line[f"score_{year}"], line[f"athletes_{year}"]
            score = score if score is not None and 0 <= score <= 1000 else -1
            best[line["school_id"], gender, sport, year].append((score, -1 if athletes is None or athletes < 0 else athletes))
    expected = {key: tuple(None if v < 0 else v for v in reversed(max(values))) for key, values in best.items()}
    assert loaded(clean_rows) == expected and clean_rows.count() == len(expected)


def test_three_loads_keep_what_the_first_has_stored(spark, folder, clean_rows):
    rows = clean_star.star_append_load(spark, folder).cache()
    assert loaded(rows.where("load_number = 1")) == loaded(clean_rows)
    assert {r[0] for r in rows.select("load_number").distinct().collect()} == {1, 2}
    assert checks.key_violation_summary(rows.withColumn("gender", F.coalesce("gender", F.lit("-"))), [*clean_star.TEAM, "year"]).first()["violating_rows"] == 0


def test_matched_comparison(spark, folder, clean_rows):
    groups = defaultdict(lambda: defaultdict(list))
    for r in clean_rows.collect():
        if r["academic_score"] is not None and r["gender"] and r["contact_sport"]:
            groups[r["school_id"], r["gender"], r["year"]][r["contact_sport"]].append(r["academic_score"])
    schools = defaultdict(list)
    for (school, *_), g in groups.items():
        if len(g) == 2:
            schools[school].append(statistics.mean(g["Y"]) - statistics.mean(g["N"]))
    means = [statistics.mean(d) for d in schools.values()]
    got = clean_star.matched_contact_comparison(spark, folder).first()
    assert got["schools"] == len(schools) and got["matches"] == sum(map(len, schools.values()))
    assert got["mean_difference"] == pytest.approx(statistics.mean(means)) and got["standard_error"] == pytest.approx(statistics.stdev(means) / len(means) ** 0.5)
    one = next(iter(schools))
    shifted = clean_rows.withColumn("academic_score", F.col("academic_score") + F.when(F.col("school_id") == one, 50).otherwise(0))
    assert clean_star.matched_difference(shifted).first()["mean_difference"] == pytest.approx(got["mean_difference"])
    assert tuple(clean_star.matched_difference(clean_rows.limit(0)).first()) == (0, 0, None, None)


@pytest.fixture(scope="module")
def archive(spark):
    """School 1 changes to B, skips a disputed year, and returns to A; school 2 never changes."""
    lists = [(1, 2004, " A ", "public"), (1, 2005, "a", "Public"), (1, 2006, "B", "Public"), (1, 2007, "A", "Public"), (1, 2007, "C", "Public"),
             (1, 2008, "b", "Public"), (1, 2010, "A", "Public"), (1, 2011, None, "Public"), (1, 2012, "A", " "), (2, 2009, "Z", "Private"), (2, 2009, "Z", "Private")]
    return spark.createDataFrame(lists, "school_id long, year int, primary_conference string, control string")


def test_versions_of_a_school_that_returns(archive):
    found = {(r["school_id"], r["school_conference"], r["valid_from"], r["valid_to"]) for r in school_versions.school_versions(archive).collect()}
    assert found == {(1, "a", 2004, 2005), (1, "b", 2006, 2009), (1, "a", 2010, None), (2, "z", 2009, None)}


def test_scores_around_two_changes(spark, archive):
    scores = wide(spark, [(1, "x", "y", {2004: (1, 900), 2005: (1, 1001), 2006: (1, 800), 2009: (1, 700)}), (1, "x", "y", {2004: (1, 800), 2009: (1, 720)})])
    found = {tuple(r) for r in school_versions.scores_around_changes(archive, scores).collect()}
    assert found == {(1, 2006, "a", "b", 850.0, 740.0, -110.0), (1, 2010, "b", "a", 740.0, None, None)}


def test_version_star_dates_every_score(spark, folder, clean_rows):
    rows = school_versions.school_version_star(spark, folder)
    versions = [r.asDict() for r in school_versions.school_versions(A.read_source(spark, folder, "directory_archive")).collect()]
    expected = {key for key in loaded(clean_rows) for v in versions if v["school_id"] == key[0] and v["valid_from"] <= key[3] <= (v["valid_to"] or 9999)}
    assert set(loaded(rows)) == expected and rows.count() == len(expected)
    assert rows.where("year < valid_from or year > valid_to").count() == 0


def test_flag_sensitivity_equals_the_comparison_with_changed_flags(spark):
    rng, flags = random.Random(4), {"rugby": "Y", "judo": "Y", "golf": "N", "chess": None, "rowing": "N", "unscored": "Y"}
    made = [(school, gender, sport, flag, year, None if sport == "unscored" or rng.random() < 0.1 else rng.randrange(700, 1000))
            for school in range(6) for gender in ("M", "F", None) for year in (2004, 2005) for sport, flag in flags.items() if rng.random() < 0.5]
    rows = spark.createDataFrame(made, "school_id long, gender string, sport string, contact_sport string, year int, academic_score int")
    out = {r["sport"]: r for r in clean_star.flag_sensitivity(rows).collect()}
    assert {sport: r["contact_sport"] for sport, r in out.items()} == flags
    for sport in flags:
        for case, flag in (("if_contact", "Y"), ("if_not", "N")):
            changed = rows.withColumn("contact_sport", F.when(F.col("sport") == sport, flag).otherwise(F.col("contact_sport")))
            wanted = clean_star.matched_difference(changed).first()
            assert out[sport][f"matches_{case}"] == wanted["matches"]
            assert out[sport][f"difference_{case}"] == pytest.approx(wanted["mean_difference"])
    alone = clean_star.flag_sensitivity(rows.where("sport = 'rugby'")).first()
    assert (alone["difference_if_contact"], alone["matches_if_contact"], alone["matches_if_not"]) == (None, 0, 0)


@pytest.fixture
def resent(spark, tmp_path):
    """Tables with a team that is delivered ten times, with one change; all rows are made up for the test."""
    def lines(rows, schema):
        return spark.createDataFrame([(1, "A", "x", "Men's Golf", "I", *[v for y in A.YEARS for v in (5, score if y == 2004 else 900)], *sent) for score, *sent in rows], schema)

    main = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in A.TEAM_SCORES_SCHEMA)
    lines([(900,)], main).write.parquet(f"{tmp_path}/team_scores.parquet")
    sent = lines([(950 if k > 4 else 900, f"f{k}", 1, f"2020-01-1{k}") for k in range(10)], main + ", file_name string, line_number int, day string")
    sent.withColumn("received_at", F.to_timestamp("day")).drop("day").write.parquet(f"{tmp_path}/score_deliveries.parquet")
    return str(tmp_path)


def test_history_leaves_out_repeated_lines_before_years_become_rows(spark, resent, monkeypatch):
    seen, real = [], deliveries.line_scores
    monkeypatch.setattr(deliveries, "line_scores", lambda lines: seen.append(lines.count()) or real(lines))
    rows = deliveries.team_year_score_history(spark, resent).where("year = 2004").orderBy("is_current").collect()
    assert [(r["academic_score"], r["source_file"], r["is_current"]) for r in rows] == [(900, None, False), (950, "f5", True)]
    assert seen == [2]


def test_ignored_corrections_broadcast_no_rows_per_year(spark, resent):
    found = deliveries.ignored_score_corrections(spark, resent)
    assert {(r["file_name"], r["year"], r["academic_score"]) for r in found.collect()} == {(f"f{k}", 2004, 950) for k in range(5, 10)}
    plan = deliveries.ignored_score_corrections(spark, resent)._jdf.queryExecution().sparkPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    for k, line in enumerate(plan):
        if "BroadcastHashJoin" in line and "BuildRight" in line:
            side = max(j for j in range(k + 1, len(plan)) if depth[j] == depth[k] + 3 and min(depth[k + 1 : j + 1]) > depth[k])
            inside = [plan[j] for j in range(side, len(plan)) if min(depth[side : j + 1]) >= depth[side]]
            assert not any("Generate" in below for below in inside)
