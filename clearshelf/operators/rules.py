"""Table-driven extraction rules: validation and selection by document type."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    expr,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    when,
)

from clearshelf.functions.text import to_integer
from clearshelf.functions.xpath import Selection, is_valid_selection
from clearshelf.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

# The rule group that populates the metadata cache, and its draft replacement.
CACHE_GROUP = 1
DRAFT_GROUP = 3

# Rules are embedded in the query plan, so a job that exceeds this limit raises an error.
MAX_RULES = 5_000
MAX_KEY_LENGTH = 64

_DTD_ID_PATTERN = r" *+(?:[+-]?[0-9]{1,9}|NULL) *+"
_BINDING_PATTERN = r" *+\{ *+([^{},]+?) *, *+([^{},]+?) *\} *+"


@dataclass(frozen=True)
class Rule:
    """A loaded extraction rule. ``selection`` is None if its XPath is invalid."""

    rule_id: int
    group: int
    key: str
    mode: int
    dtd_ids: tuple[int, ...]
    selection: Selection | None

    def covers(self) -> Column:
        """Return a predicate that is true when the rule applies to the row's ``dtd_id``."""
        return expr(f"dtd_id IN ({', '.join(map(str, self.dtd_ids))})")


def validate_rules(xpath_rules: DataFrame, dtds: DataFrame) -> DataFrame:
    """Parse raw rules into typed columns and add the first applicable rejection ``reason``, if any.

    A rule is ``skipped`` if a required field is null, ``invalid`` if a field fails to parse,
    ``bad_dtds`` if its DTD list contains a NULL, repeated or unknown id, and ``duplicate`` if an earlier
    well-formed rule with the same group and DTD list has the same key or XPath. The list defaults to DTD 1.
    """
    normalized = xpath_rules.selectExpr(
        "*",
        "coalesce(nullif(nullif(trim(dtds), ''), '{}'), '{1}') AS dtd_list",
        "nullif(nullif(trim(xpath_ns), ''), '{}') AS binding_list",
        "jkey_group IS NULL OR jkey IS NULL OR transducer IS NULL OR xpath_str IS NULL AS incomplete",
    )
    prefixes, uris = (
        regexp_extract_all("binding_list", lit(_BINDING_PATTERN), idx) for idx in (1, 2)
    )
    parsed = normalized.withColumns(
        {
            "jkey_group": to_integer("jkey_group"),
            "transducer": to_integer("transducer"),
            "dtd_ids": expr(
                "try_cast(split(btrim(dtd_list, '{}'), ',') AS array<bigint>)"
            ),
            "bindings": arrays_zip(prefixes, uris).cast(
                "array<struct<prefix: string, uri: string>>"
            ),
        }
    )
    is_invalid = (
        expr("jkey_group IS NULL OR transducer IS NULL")
        | (length("jkey") > MAX_KEY_LENGTH)
        | ~col("dtd_list").rlike(_brace_list_pattern(_DTD_ID_PATTERN))
        | ~col("binding_list").rlike(_brace_list_pattern(_BINDING_PATTERN))
    )
    known_dtd_ids = dtds.agg(collect_set("dtd_id")).scalar()
    error = (
        when(col("incomplete"), "skipped")
        .when(is_invalid, "invalid")
        .when(
            size(array_intersect("dtd_ids", known_dtd_ids)) < size("dtd_ids"),
            "bad_dtds",
        )
    )
    first_line_ids = [
        F.min("line_id").over(
            Window.partitionBy("fault", "jkey_group", "dtd_ids", column)
        )
        for column in ("jkey", "xpath_str")
    ]
    reason = coalesce(
        "fault", when(least(*first_line_ids) < col("line_id"), "duplicate")
    )
    return parsed.withColumn("fault", error).select(
        *xpath_rules.columns, "dtd_ids", "bindings", reason.alias("reason")
    )


def collect_rules(valid_rules: DataFrame) -> list[Rule]:
    """Collect rules to the driver in load order, for use in building column expressions."""
    rows = valid_rules.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"a job can apply at most {MAX_RULES} extraction rules")
    rules = []
    for row in sorted(rows, key=lambda row: row.line_id):
        selection = Selection(row.xpath_str, dict(map(tuple, row.bindings or [])))
        valid_selection = (
            selection
            if is_valid_selection(valid_rules.sparkSession, selection)
            else None
        )
        if not valid_selection:
            log.warning(
                "rule %s selects nothing, because its path %r is invalid",
                row.line_id,
                row.xpath_str,
            )
        rules.append(
            Rule(
                row.line_id,
                row.jkey_group,
                row.jkey,
                row.transducer,
                tuple(row.dtd_ids),
                valid_selection,
            )
        )
    return rules


def match_rules_to_documents(
    docs: DataFrame, valid_rules: DataFrame, group: int
) -> DataFrame:
    """Join documents to the group's rules on ``dtd_id``. ``wins`` flags the latest rule per DTD and key."""
    latest_rule_id = F.max("rule_id").over(Window.partitionBy("dtd_id", "jkey"))
    rules_by_dtd = (
        valid_rules.where(col("jkey_group") == group)
        .selectExpr(
            "line_id AS rule_id", "explode(dtd_ids) AS dtd_id", "jkey", "transducer"
        )
        .withColumn("wins", col("rule_id") == latest_rule_id)
    )
    pairs = docs.join(broadcast_if_small(rules_by_dtd), "dtd_id")
    return pairs.select("doc_id", "rule_id", "dtd_id", "jkey", "transducer", "wins")


def _brace_list_pattern(item_pattern: str) -> str:
    return rf"\A\{{{item_pattern}(?:,{item_pattern})*+\}}\z"
