"""The dimensions document: players, clubs and positions in one JSON object.

A service delivers ``{"elements": [...], "teams": [...], "element_types":
[...]}`` per league.  Documents are read as whole files
(``spark.read.text(..., wholetext=True)``) or taken from a table, parsed
with ``from_json`` against explicit schemas, and each array is expanded
with ``inline`` into its own table.  A document missing a section fails
the read: a partial set of dimensions would silently drop players later.

A table of fetched documents, with failed and older ones among them, goes
through ``parse_dimension_documents`` and ``newest_dimensions`` instead: each
pool's tables come from its newest good document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

POOL = ("league_id", "season")

PLAYER = StructType([
    StructField("id", LongType()), StructField("web_name", StringType()),
    StructField("first_name", StringType()), StructField("second_name", StringType()),
    StructField("element_type", LongType()), StructField("team", LongType()),
    StructField("team_code", LongType()), StructField("now_cost", IntegerType()),
    StructField("chance_of_playing_next_round", IntegerType()),
    StructField("status", StringType()), StructField("selected_by_percent", StringType()),
    StructField("league_id", LongType()), StructField("season", StringType()),
    StructField("updated_at", TimestampType()),
])
TEAM = StructType([
    StructField("id", LongType()), StructField("code", LongType()),
    StructField("name", StringType()), StructField("short_name", StringType()),
    StructField("strength", IntegerType()), StructField("strength_overall_home", IntegerType()),
    StructField("strength_overall_away", IntegerType()), StructField("league_id", LongType()),
    StructField("season", StringType()),
])
POSITION = StructType([
    StructField("id", LongType()), StructField("singular_name", StringType()),
    StructField("singular_name_short", StringType()), StructField("plural_name", StringType()),
    StructField("squad_select", IntegerType()), StructField("squad_min_play", IntegerType()),
    StructField("squad_max_play", IntegerType()),
])
SECTIONS = {"players": ("elements", PLAYER), "teams": ("teams", TEAM),
            "positions": ("element_types", POSITION)}
DOCUMENT = StructType([StructField(key, ArrayType(schema)) for key, schema in SECTIONS.values()])


def read_dimension_files(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Dimension tables from the JSON documents under ``path`` (one per file)."""
    return read_dimensions(spark.read.text(path, wholetext=True), "value")


def read_dimensions(docs: DataFrame, body_col: str = "body",
                    check: bool = True) -> dict[str, DataFrame]:
    """``{"players", "teams", "positions"}`` tables from a table of documents.

    Positions are shared by every league, so repeated position rows across
    documents collapse to one.  With ``check``, a document without all three
    sections raises ``ValueError`` (one small aggregate over the documents).
    """
    parsed = docs.select(F.from_json(F.col(body_col), DOCUMENT).alias("d"))
    if check:
        missing = parsed.where(F.col("d").isNull() | F.exists(
            F.array(*[F.col(f"d.{key}").isNull() for key, _ in SECTIONS.values()]),
            lambda x: x)).count()
        if missing:
            raise ValueError(f"{missing} dimension document(s) are missing a section")
    out = {name: parsed.select(F.inline(F.col(f"d.{key}"))) for name, (key, _) in SECTIONS.items()}
    out["positions"] = out["positions"].dropDuplicates()
    return out


def parse_dimension_documents(docs: DataFrame) -> DataFrame:
    """One row per fetched document: its pool, fetched_at, ``reason`` (NULL for a good
    one: status 200 and an object with all three arrays) and the arrays."""
    parsed = docs.withColumn("d", F.from_json("body", DOCUMENT))
    missing = F.lit(False)
    for key, _ in SECTIONS.values():
        missing = missing | F.col(f"d.{key}").isNull()
    reason = (F.when(F.col("status") != 200, "status").when(F.col("body").isNull(), "null_body")
              .when(missing, "invalid_json"))
    return parsed.select("doc_id", *POOL, "fetched_at", reason.alias("reason"),
                         *[F.col(f"d.{key}").alias(name) for name, (key, _) in SECTIONS.items()])


def newest_dimensions(parsed: DataFrame) -> DataFrame:
    """Each pool's newest good document (ties: larger doc_id)."""
    newest = Window.partitionBy(*POOL).orderBy(F.desc("fetched_at"), F.desc("doc_id"))
    return (parsed.where("reason IS NULL").withColumn("_rn", F.row_number().over(newest))
            .where("_rn = 1").drop("_rn"))


def dimension_table(newest: DataFrame, name: str) -> DataFrame:
    """The typed rows of one section ("players", "teams" or "positions") with their pool.
    Where an array repeats an id, its last item counts."""
    fields = [f.name for f in SECTIONS[name][1] if f.name not in (*POOL, "updated_at")]
    last = Window.partitionBy(*POOL, "id").orderBy(F.desc("_at"))
    return (newest.select(*POOL, "fetched_at", F.posexplode(name).alias("_at", "_item"))
            .select(*POOL, "fetched_at", "_at", *[f"_item.{f}" for f in fields])
            .withColumn("_rn", F.row_number().over(last)).where("_rn = 1 AND id IS NOT NULL")
            .drop("_rn", "_at"))
