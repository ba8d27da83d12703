"""Database reads and table reloads over JDBC.

``read_sql`` pulls a query in parallel ranges of a numeric or date column.
Spark's range split covers every row once: the first range also takes rows
whose column is NULL.  Credentials travel as options (``user``,
``password``), never through files.

``reload_table`` replaces a table's whole content in one transaction: the
rows are written in parallel into a staging table, then a single statement
batch on one connection empties the target and copies the staging rows by
column name, committing once; the staging table is dropped after.  The
column check runs before any rows are written.  If anything fails the
transaction is rolled back and the target keeps its previous rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_sql(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
             lower_bound=None, upper_bound=None, num_partitions: int = 1,
             **options) -> DataFrame:
    """Run ``query`` on the database and return its rows, split on ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).options(**options)
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions)).load())


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def reload_table(spark: SparkSession, df: DataFrame, url: str, table: str,
                 staging_table: str | None = None, **options) -> None:
    """Replace ``table``'s content with ``df`` atomically; columns match by name."""
    staging = staging_table or f"{table}_staging"
    # Loading a JDBC relation reads only its schema, so the check costs no data transfer.
    target_cols = [c for c in spark.read.format("jdbc").option("url", url)
                   .option("dbtable", table).options(**options).load().columns]
    if sorted(c.lower() for c in target_cols) != sorted(c.lower() for c in df.columns):
        raise ValueError(f"columns of {table} {target_cols} differ from the rows' {df.columns}")
    df.write.format("jdbc").option("url", url).option("dbtable", staging) \
        .options(**options).mode("overwrite").save()
    by_name = {c.lower(): c for c in df.columns}
    cols = ", ".join(_quote(c) for c in target_cols)
    src = ", ".join(_quote(by_name[c.lower()]) for c in target_cols)
    jvm = spark.sparkContext._jvm
    if "driver" in options:
        jvm.java.lang.Class.forName(options["driver"])
    props = jvm.java.util.Properties()
    for k, v in options.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            stmt.executeUpdate(f"DELETE FROM {table}")
            stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {src} FROM {staging}")
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        # The staging table was made by this call; the target no longer needs it.
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    finally:
        conn.close()
