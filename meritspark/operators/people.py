"""Which records of different tables belong to one person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_key, employee_id_key, valid_email, valid_employee_id
from ..session import stage
from .components import component_roots


def person_records(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Group the rows of several tables by person. Each table comes with its key column.

    Two records belong together if they share a valid employee id or email, directly or through
    others. `person` is the smallest `source:record_key` of the group; `records`, `employee_ids`
    and `emails` count what it holds, so more than one id calls for a check. A table without one
    of the columns links by the other alone; null and invalid values link nothing.

    Every record is linked with the first one that has its id or email, not with all of them, so
    a value that very many records share costs one link for each.
    """
    def records(source: str, rows: DataFrame, key: str) -> DataFrame:
        def checked(column, valid, normalised):
            value = F.when(valid(column), normalised(column)) if column in rows.columns else F.lit(None)
            return value.cast("string")

        return rows.select(
            F.lit(source).alias("source"), F.col(key).cast("string").alias("record_key"),
            checked("employee_id", valid_employee_id, employee_id_key).alias("id"),
            checked("email", valid_email, email_key).alias("email"))

    everything = reduce(DataFrame.unionByName, [records(name, *table) for name, table in tables.items()])
    nodes = stage(everything.withColumn("node", F.monotonically_increasing_id()), "person-records")
    values = nodes.select("node", F.explode(F.create_map(
        F.lit("id"), F.col("id"), F.lit("email"), F.col("email"))).alias("kind", "value")).where(F.col("value").isNotNull())
    firsts = stage(values.groupBy("kind", "value").agg(F.min("node").alias("first")), "person-values")
    roots = component_roots(values.join(firsts, ["kind", "value"]).select(
        F.col("node").alias("a"), F.col("first").alias("b")))

    grouped = stage(nodes.join(roots, "node", "left").select(
        "source", "record_key", F.coalesce("root", "node").alias("group")), "person-groups")
    people = grouped.groupBy("group").agg(
        F.min(F.concat_ws(":", "source", "record_key")).alias("person"), F.count(F.lit(1)).alias("records"))
    # All records with a value are in one group, so each value counts for that of its first record.
    held = (firsts.join(roots, F.col("first") == F.col("node"), "left")
            .groupBy(F.coalesce("root", "first").alias("group"))
            .agg(F.count_if(F.col("kind") == "id").alias("employee_ids"),
                 F.count_if(F.col("kind") == "email").alias("emails")))
    summary = stage(people.join(held, "group", "left").select(
        "group", "person", "records", F.coalesce("employee_ids", F.lit(0)).alias("employee_ids"),
        F.coalesce("emails", F.lit(0)).alias("emails")), "people")
    return grouped.join(summary, "group").drop("group")
