"""Dimensional modelling: members, surrogate keys, enrichment joins and the fact table.

Dimension members are the distinct natural keys found in the data.  Each gets a
hash-derived surrogate key (:func:`starload.functions.keys.surrogate_key`), so the
keys need no global numbering, no single-partition window and no key pool, and
they stay the same when the input is reordered, repartitioned or grows.

The fact table swaps natural keys for surrogate keys with inner joins against
the dimensions, exactly as the warehouse defines them: rows without a matching
member vanish, and a member with several dimension rows fans out.  Dimensions are
small next to the fact table, so they are broadcast when a row count proves them
small; otherwise the joins shuffle on the natural key and adaptive execution
splits partitions of hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import surrogate_key
from starload.session import broadcast_if_small


def distinct_members(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of one or more columns; null counts as a value."""
    return df.select(*cols).distinct()


def with_surrogate_key(df: DataFrame, dimension: str, natural_key: Sequence[str], key_name: str) -> DataFrame:
    """Prefix ``df`` with the stable surrogate key of each row's natural key."""
    return df.select(surrogate_key(dimension, *natural_key).alias(key_name), *[F.col(f"`{c}`") for c in df.columns])


def enrich(dim: DataFrame, attrs: DataFrame, on: Sequence[str], null_safe: bool) -> DataFrame:
    """Inner join of dimension members to an attribute table that is not deduplicated.

    Unmatched members vanish and a member with k attribute rows gives k rows.  With
    ``null_safe`` a null key matches a null key; otherwise a null never matches.
    The result has the member columns followed by the attribute columns.
    """
    renamed = attrs.select(
        *[F.col(f"`{c}`").alias(f"__attr_{c}") if c in on else F.col(f"`{c}`") for c in attrs.columns]
    )
    cond = None
    for k in on:
        term = dim[k].eqNullSafe(renamed[f"__attr_{k}"]) if null_safe else dim[k] == renamed[f"__attr_{k}"]
        cond = term if cond is None else cond & term
    joined = dim.join(renamed, cond, "inner")
    return joined.select(dim["*"], *[renamed[c] for c in renamed.columns if not c.startswith("__attr_")])


def date_dim(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One keyed row per distinct year: ``date_key, year``."""
    members = distinct_members(years, [year_col])
    return with_surrogate_key(members, "date_dim", [year_col], "date_key")


def location_dim(directory: DataFrame, cols: Sequence[str] = ("school_name", "school_conference", "school_type")) -> DataFrame:
    """One keyed row per distinct directory triple, schools without scores included."""
    members = distinct_members(directory, list(cols))
    return with_surrogate_key(members, "location_dim", list(cols), "location_key")


def school_dim(names: DataFrame, directory: DataFrame, name_col: str = "school_name") -> DataFrame:
    """Scored school names with keys, then enriched with every directory row of the same exact name.

    A null name matches a null directory name, as the load's merge does.
    """
    members = with_surrogate_key(distinct_members(names, [name_col]), "school_dim", [name_col], "school_key")
    return enrich(members, directory, [name_col], null_safe=True)


def sport_dim(pairs: DataFrame, lookup: DataFrame, gender_col: str = "gender", sport_col: str = "sport") -> DataFrame:
    """Gender and sport pairs with keys, then enriched with the lookup flag by exact sport name.

    A null sport never matches, and a sport listed k times gives k rows with one key.
    Columns: ``sport_key, sport, gender`` and the lookup's other columns.
    """
    members = distinct_members(pairs, [gender_col, sport_col])
    keyed = with_surrogate_key(members, "sport_dim", [gender_col, sport_col], "sport_key")
    enriched = enrich(keyed, lookup, [sport_col], null_safe=False)
    rest = [c for c in enriched.columns if c not in ("sport_key", sport_col, gender_col)]
    return enriched.select("sport_key", sport_col, gender_col, *rest)


@dataclass
class Star:
    """The four dimensions and the fact rows of one load.

    ``fact_rows`` carries the surrogate keys together with the natural attributes
    of the dimension rows each fact row joined; :meth:`fact` is the stored form.
    ``location_dim`` still holds the school name, which the stored form drops.
    """

    date_dim: DataFrame
    location_dim: DataFrame
    school_dim: DataFrame
    sport_dim: DataFrame
    fact_rows: DataFrame

    def fact(self) -> DataFrame:
        return self.fact_rows.select("date_key", "location_key", "sport_key", "school_key", "academic_score", "num_athletes")

    def stored_location_dim(self) -> DataFrame:
        return self.location_dim.withColumn("school_name", F.lit(None).cast("string"))

    def tables(self) -> dict[str, DataFrame]:
        """The five tables as stored, dimensions first."""
        return {
            "date_dim": self.date_dim,
            "location_dim": self.stored_location_dim(),
            "school_dim": self.school_dim,
            "sport_dim": self.sport_dim,
            "academic_score_snapshot_fact": self.fact(),
        }

    def natural_fact(self) -> DataFrame:
        """Fact rows with the natural attributes instead of the keys."""
        return self.fact_rows.select(
            "year", "school_name", "location_conference", "location_type", "school_conference", "school_type",
            "gender", "sport", "contact_sport", "num_athletes", "academic_score",
        )


def build_fact(
    long: DataFrame,
    dates: DataFrame,
    locations: DataFrame,
    schools: DataFrame,
    sports: DataFrame,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join every long score row to its year, location, school and sport rows (inner, plain equality).

    The location and school rows of one name are paired on the dimension side
    first, so the fact side is joined once per dimension kind.  Each dimension side
    is broadcast when its row count is small, so the long rows are not shuffled;
    the whole join chain then runs in one pipelined stage.  ``carry`` names further
    columns of ``long`` to keep.
    """
    loc = locations.select(
        "location_key",
        F.col("school_name").alias("_loc_name"),
        F.col("school_conference").alias("location_conference"),
        F.col("school_type").alias("location_type"),
    )
    sch = schools.select("school_key", F.col("school_name").alias("_sch_name"), "school_conference", "school_type")
    per_name = broadcast_if_small(sch.join(loc, sch["_sch_name"] == loc["_loc_name"], "inner").drop("_loc_name"))
    spo = broadcast_if_small(
        sports.select("sport_key", F.col("sport").alias("_sport"), F.col("gender").alias("_gender"), "contact_sport")
    )
    dts = broadcast_if_small(dates.select("date_key", F.col("year").alias("_year")))
    fact = (
        long.join(dts, long["year"] == dts["_year"], "inner")
        .join(spo, (long["gender"] == spo["_gender"]) & (long["sport"] == spo["_sport"]), "inner")
        .join(per_name, long["school_name"] == per_name["_sch_name"], "inner")
    )
    return fact.select(
        "date_key", "location_key", "sport_key", "school_key",
        long["year"], long["school_name"], "location_conference", "location_type", "school_conference", "school_type",
        long["gender"], long["sport"], "contact_sport", long["num_athletes"], long["academic_score"],
        *[long[c] for c in carry],
    )
