"""Parallel JDBC reads by a string key, which Spark's own ``partitionColumn`` does not accept.

The database must order the key by code point, or rows will shift between ranges. Use
``compare_collations`` to see how a case-insensitive collation would affect a plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from keyslice.plans import Plan, Slots


@dataclass(frozen=True)
class Dialect:
    """A database's quoting rules for identifiers and string literals. Defaults to standard SQL."""

    name_quote: str = '"'
    text_prefix: str = ""
    escapes_backslash: bool = False

    def name(self, identifier: str) -> str:
        """Quote a column name."""
        quote = self.name_quote
        return quote + identifier.replace(quote, quote * 2) + quote

    def text(self, value: str) -> str:
        """Quote a string literal."""
        if self.escapes_backslash:
            value = value.replace("\\", "\\\\")
        return self.text_prefix + "'" + value.replace("'", "''") + "'"


# The JDBC subprotocols whose quoting differs from standard SQL.
DIALECTS = {
    "mariadb": Dialect(name_quote="`", escapes_backslash=True),
    "mysql": Dialect(name_quote="`", escapes_backslash=True),
    "sqlserver": Dialect(text_prefix="N"),
}


def build_slice_predicates(
    key: str, plan: Plan, where: str | None = None, dialect: Dialect = Dialect()
) -> list[str]:
    """Return one SQL predicate per partition, each including the ``where`` filter."""
    column = dialect.name(key)
    predicates = []
    for partition_id in range(plan.count):
        if isinstance(plan, Slots):
            comparisons = {"=": plan.key_value(partition_id)}
        else:
            comparisons = dict(zip((">=", "<"), plan.bounds(partition_id)))
        terms = [
            f"{column} {op} {dialect.text(v)}"
            for op, v in comparisons.items()
            if v is not None
        ]
        terms = terms or [f"{column} IS NOT NULL"]
        predicates.append(" AND ".join([*terms, f"({where})"] if where else terms))
    return predicates


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    plan: Plan,
    *,
    where: str | None = None,
    properties: Mapping[str, str] | None = None,
    dialect: Dialect | None = None,
) -> DataFrame:
    """Read a database table with one query and task per partition, and add ``partition_id``.

    Args:
        where: A filter in the database's SQL dialect.
        dialect: The quoting rules. Inferred from the URL by default.
    """
    dialect = dialect or DIALECTS.get(url.split(":")[1], Dialect())
    predicates = build_slice_predicates(key, plan, where, dialect) or ["1 = 0"]
    df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(properties or {})
    )
    return df.withColumn("partition_id", spark_partition_id())
