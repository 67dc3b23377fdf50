"""Streaming jobs for citations and law records, structured like those in ``deliveries``."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    lit,
    pmod,
    struct,
)

from clearshelf.functions.keys import law_key
from clearshelf.operators.citations import normalize_citations
from clearshelf.operators.joins import tiled_join
from clearshelf.sources.tables import Folders, Tables
from clearshelf.streaming.landing import Backfill
from clearshelf.streaming.sinks import MatchedTable, UpdatedTable

MATCH_WINDOW = timedelta(days=7)


def maintain_blocked_laws(citations: DataFrame, output_dir: str) -> UpdatedTable:
    """Maintain each law's total and blocking citation counts and the time it was first blocked.

    Citations are deduplicated by ``citation_id``.
    """
    law_stats = (
        normalize_citations(citations)
        .select("citation_id", "law_key", "blocks", "recorded_at")
        .dropDuplicates(["citation_id"])
        .groupBy("law_key")
        .agg(
            expr("count(*) AS citations"),
            expr("count_if(blocks) AS blocking"),
            expr("bool_or(blocks) AS blocked"),
            expr("min(CASE WHEN blocks THEN recorded_at END) AS first_blocked_at"),
        )
    )
    return UpdatedTable(law_stats, output_dir, ["law_key"])


def maintain_law_matches(
    citations: DataFrame,
    law_docs: DataFrame,
    output_dir: str,
    window: timedelta = MATCH_WINDOW,
) -> MatchedTable:
    """Join each citation to every record of its law received within ``window`` before or after it.

    Each match is written exactly once, by the micro-batch in which the later of its two rows arrives.
    """
    reach = window // timedelta(microseconds=1)
    citation_rows = normalize_citations(citations).select(
        "citation_id", "law_key", "recorded_at"
    )
    law_rows = law_docs.select(
        "line_id", law_key().alias("law_key"), "license", "recorded_at"
    )
    rows = citation_rows.unionByName(law_rows, allowMissingColumns=True).where(
        "recorded_at IS NOT NULL"
    )
    events = rows.selectExpr(
        "* EXCEPT (recorded_at)", "unix_micros(recorded_at) AS micros"
    )
    return MatchedTable(
        events,
        output_dir,
        reach,
        _drop_seen_citations,
        partial(_new_matches, reach=reach),
    )


def stream_citation_coherence(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count, per law, of obligatory citations of closed themes."""
    backfill = Backfill(Tables(spark, data_dir), output_dir)
    return backfill.run(
        maintain_blocked_laws(backfill.stream("citations"), backfill.output_dir)
    )


def stream_citation_law_match(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Join incoming citations to records of the same law received within ``MATCH_WINDOW``."""
    backfill = Backfill(Tables(spark, data_dir), output_dir)
    streams = backfill.stream("citations"), backfill.stream("law_docs")
    return backfill.run(maintain_law_matches(*streams, backfill.output_dir))


def _drop_seen_citations(batch: DataFrame, earlier: DataFrame) -> DataFrame:
    citations = batch.where("citation_id IS NOT NULL").join(
        earlier.select("citation_id"), "citation_id", "left_anti"
    )
    return citations.distinct().unionByName(batch.where("line_id IS NOT NULL"))


def _new_matches(new: DataFrame, earlier: DataFrame, reach: int) -> DataFrame:
    """Join on the law key and a time bucket two windows wide, using a tiled join to split hot keys across tasks."""

    def build_join_key(offset: int, citation_is_new: Column) -> Column:
        time = col("micros") + offset
        return struct(
            "law_key",
            (time - pmod(time, lit(2 * reach))).alias("slot"),
            citation_is_new.alias("new"),
        )

    events = new.withColumn("is_new", lit(True)).unionByName(
        earlier.withColumn("is_new", lit(False))
    )
    citation_rows = events.where("citation_id IS NOT NULL").select(
        "citation_id",
        "law_key",
        build_join_key(0, col("is_new")).alias("place"),
        expr("micros AS cited"),
    )
    # All law records join to new citations, but only new law records join to earlier citations.
    citation_flags = explode(array_distinct(array(lit(True), ~col("is_new"))))
    join_keys = explode(
        array(build_join_key(-reach, col("meets")), build_join_key(reach, col("meets")))
    ).alias("place")
    law_rows = events.where("line_id IS NOT NULL").withColumn("meets", citation_flags)
    return (
        tiled_join(
            citation_rows,
            law_rows.select("line_id", join_keys, "license", "micros"),
            "place",
        )
        .where(expr("abs(cited - micros)") <= reach)
        .selectExpr(
            "citation_id",
            "line_id",
            "law_key",
            "license",
            "timestamp_micros(cited) AS cited_at",
            "timestamp_micros(micros) AS received_at",
        )
    )
