"""Look up partitions and their locations in the session catalog.

SQL returns only one partition location per statement, and lists partition names only for a whole
table. This module therefore queries the catalog through the JVM, as Spark's own scans do.
"""

import json
from urllib.parse import unquote

from pyspark.sql import SparkSession


def list_partitions(
    spark: SparkSession, table: str, predicate: str | None = None
) -> list[tuple[dict[str, str | None], str]]:
    """Return each partition's raw catalog values, keyed by lowercase column name, and its location.

    A ``predicate`` on the partition columns is pushed down to the catalog.
    """
    jvm = spark._jvm
    state = spark._jsparkSession.sessionState()
    table_id = state.sqlParser().parseTableIdentifier(table)
    if predicate is None:
        partitions = state.catalog().listPartitions(
            table_id, getattr(jvm, "scala.Option").empty()
        )
    else:
        plan = spark.table(table).where(predicate)._jdf.queryExecution().optimizedPlan()
        filters = jvm.PythonUtils.toSeq([plan.condition()])
        partitions = state.catalog().listPartitionsByFilter(table_id, filters)
    mapper = getattr(jvm, "com.fasterxml.jackson.databind.ObjectMapper")()
    mapper.registerModule(
        getattr(jvm, "com.fasterxml.jackson.module.scala.DefaultScalaModule")()
    )
    return [
        (
            {column.lower(): value for column, value in partition["spec"].items()},
            unquote(partition["storage"]["locationUri"]).rstrip("/"),
        )
        for partition in json.loads(mapper.writeValueAsString(partitions))
    ]
