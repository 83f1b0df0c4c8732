"""Index analytics: duplicate and overlapping indexes, unused indexes, database last use.

Inputs: ``index_columns`` with ``instance_name, database_name, table_name, index_name,
key_ordinal, column_name, is_included, has_filter`` (one row per index column, key
ordinal 0 for included columns); ``indexes`` with ``instance_name, database_name,
table_name, index_name, index_type`` (0 heap, 1 clustered, 2 nonclustered, 5 clustered
columnstore, ...); ``index_usage`` with ``instance_name, database_name, table_name,
index_name, user_seeks, user_scans, user_lookups, user_updates, last_user_seek,
last_user_scan, last_user_lookup, last_user_update``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name

TABLE_KEY = ["instance_name", "database_name", "table_name"]


def index_shapes(index_columns: DataFrame) -> DataFrame:
    """One row per index: ordered key columns, sorted included columns, filtered flag."""
    cols = index_columns.withColumn("instance_name", fold_name("instance_name"))
    return cols.groupBy(*TABLE_KEY, "index_name").agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(~F.col("is_included"), F.struct("key_ordinal", F.lower("column_name").alias("c"))))),
            lambda s: s["c"],
        ).alias("keys"),
        F.array_sort(F.collect_set(F.when(F.col("is_included"), F.lower("column_name")))).alias("includes"),
        F.bool_or("has_filter").alias("has_filter"),
    )


def duplicate_indexes(index_columns: DataFrame) -> DataFrame:
    """Indexes of one table with the same ordered keys, included columns and filter flag.

    A grouping on the whole shape, so only real duplicates meet; each index lists the
    others of its group.
    """
    shapes = index_shapes(index_columns)
    groups = shapes.groupBy(*TABLE_KEY, "keys", "includes", "has_filter").agg(
        F.array_sort(F.collect_list("index_name")).alias("names")
    ).filter(F.size("names") > 1)
    return groups.select(*TABLE_KEY, F.explode("names").alias("index_name"), "names", "keys").select(
        *TABLE_KEY, "index_name",
        F.array_remove("names", F.col("index_name")).alias("duplicate_of"),
        F.array_join("keys", ", ").alias("key_columns"),
    )


def overlapping_indexes(index_columns: DataFrame) -> DataFrame:
    """Pairs where one index's key list is a proper leading part of another's on the same table.

    Each index's key prefixes (at most its key count) are joined to the full key lists of the
    table's indexes: an equi join, so indexes are never paired with every other index.
    """
    shapes = index_shapes(index_columns).filter(F.size("keys") > 0)
    prefixes = shapes.filter(F.size("keys") > 1).select(
        *TABLE_KEY, F.col("index_name").alias("wider_index"), F.col("keys").alias("wider_keys"),
        F.explode(F.transform(F.sequence(F.lit(1), F.size("keys") - 1), lambda n: F.slice("keys", 1, n))).alias("prefix"),
    )
    narrow = shapes.select(*TABLE_KEY, F.col("index_name").alias("narrow_index"), F.col("keys").alias("prefix"))
    return narrow.join(prefixes, TABLE_KEY + ["prefix"]).select(
        *TABLE_KEY, "narrow_index", "wider_index", F.array_join("prefix", ", ").alias("shared_keys"),
        F.array_join("wider_keys", ", ").alias("wider_keys"),
    )


def unused_indexes(indexes: DataFrame, usage: DataFrame, uptime: DataFrame, min_uptime_days: float = 7.0) -> DataFrame:
    """Indexes with no seeks, scans or lookups since the last start, less heaps and clustered columnstores.

    ``uptime``: ``instance_name, uptime_days``. Instances that have run for less than
    ``min_uptime_days``, or whose uptime is unknown, are left out: their counters say little yet.
    An index without a usage row is not reported.
    """
    long_up = uptime.filter(F.col("uptime_days") >= min_uptime_days).select(fold_name("instance_name").alias("instance_name"))
    key = TABLE_KEY + ["index_name"]
    idx = indexes.withColumn("instance_name", fold_name("instance_name")).filter(~F.col("index_type").isin(0, 5))
    use = usage.withColumn("instance_name", fold_name("instance_name"))
    return idx.join(long_up, "instance_name", "left_semi").join(use, key).filter(
        (F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")) == 0
    ).select(*key, "index_type", "user_updates")


def database_last_used(index_usage: DataFrame, databases: DataFrame) -> DataFrame:
    """Per user database: latest seek, scan or lookup as last read, latest update as last write."""
    use = index_usage.withColumn("instance_name", fold_name("instance_name")).groupBy("instance_name", "database_name").agg(
        F.greatest(F.max("last_user_seek"), F.max("last_user_scan"), F.max("last_user_lookup")).alias("last_read"),
        F.max("last_user_update").alias("last_write"),
    )
    dbs = databases.filter(F.col("database_id") > 4).select(fold_name("instance_name").alias("instance_name"), "database_name").distinct()
    return dbs.join(use, ["instance_name", "database_name"], "left")


INDEX_KEY = TABLE_KEY + ["index_name"]


def index_profile(
    indexes: DataFrame,
    index_columns: DataFrame,
    partitions: DataFrame,
    usage: DataFrame,
    stats: DataFrame,
    disabled_only: bool = False,
) -> DataFrame:
    """Per index: key and included columns, size, rows, reads, updates, last use and statistics age;
    plus one row per statistics object that backs no index.

    ``indexes``: ``instance_name, database_name, schema_name, table_name, index_name, index_type_desc,
    is_disabled, filter_definition, fill_factor, data_compression_desc``; ``index_columns`` as
    above; ``partitions``: ``instance_name, database_name, table_name, index_name, rows,
    used_page_count`` per partition; ``usage`` as above (``avg_fragmentation_in_percent``
    optional); ``stats``: ``instance_name, database_name, table_name, stats_name, column_name,
    stats_column_id, rows_sampled, modification_counter, steps, last_updated, rows``.  Every input
    is aggregated to one row per index (or statistics object) before the joins.
    """
    def folded(df: DataFrame) -> DataFrame:
        return df.withColumn("instance_name", fold_name("instance_name"))

    ix = folded(indexes)
    if disabled_only:
        ix = ix.filter(F.col("is_disabled"))
    cols = folded(index_columns).groupBy(*INDEX_KEY).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(
            F.when(~F.col("is_included"), F.struct("key_ordinal", "column_name")))), lambda c: c["column_name"]), ", "
        ).alias("key_columns"),
        F.array_join(F.array_sort(F.collect_list(F.when(F.col("is_included"), F.col("column_name")))), ", ").alias("include_columns"),
    )
    sizes = folded(partitions).groupBy(*INDEX_KEY).agg(
        F.sum("rows").alias("index_rows"), (F.sum("used_page_count") * 8).alias("size_kb")
    )
    frag = F.col("avg_fragmentation_in_percent") if "avg_fragmentation_in_percent" in usage.columns else F.lit(None).cast("double")
    used = folded(usage).groupBy(*INDEX_KEY).agg(
        F.sum(F.coalesce("user_seeks", F.lit(0)) + F.coalesce("user_scans", F.lit(0)) + F.coalesce("user_lookups", F.lit(0)))
        .alias("index_reads"),
        F.sum(F.coalesce("user_lookups", F.lit(0))).alias("index_lookups"),
        F.sum(F.coalesce("user_updates", F.lit(0))).alias("index_updates"),
        F.max(F.greatest("last_user_seek", "last_user_scan", "last_user_lookup")).alias("most_recently_used"),
        F.max(frag).alias("fragmentation_percent"),
    )
    st = folded(stats).groupBy(*TABLE_KEY, F.col("stats_name").alias("index_name")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("stats_column_id", "column_name"))),
                                 lambda c: c["column_name"]), ", ").alias("stats_columns"),
        F.max("rows_sampled").alias("stats_sample_rows"),
        F.max("modification_counter").alias("stats_row_mods"),
        F.max("steps").alias("histogram_steps"),
        F.max("last_updated").alias("stats_last_updated"),
        F.max("rows").alias("stats_rows"),
    )
    profile = (
        ix.join(cols, INDEX_KEY, "left").join(sizes, INDEX_KEY, "left").join(used, INDEX_KEY, "left")
        .join(st, INDEX_KEY, "left")
        .select(
            *INDEX_KEY, "schema_name", F.col("index_type_desc").alias("index_type"), "is_disabled",
            F.coalesce("key_columns", "stats_columns").alias("key_columns"),
            F.coalesce("include_columns", F.lit("")).alias("include_columns"),
            F.coalesce("filter_definition", F.lit("")).alias("filter_definition"), "fill_factor",
            F.col("data_compression_desc").alias("data_compression"),
            F.coalesce("index_reads", F.lit(0)).alias("index_reads"), F.coalesce("index_lookups", F.lit(0)).alias("index_lookups"),
            F.coalesce("index_updates", F.lit(0)).alias("index_updates"), "size_kb", "index_rows", "most_recently_used",
            "stats_sample_rows", "stats_row_mods", "histogram_steps", "stats_last_updated", "stats_rows",
            "fragmentation_percent",
        )
    )
    if disabled_only:
        return profile
    stats_only = st.join(folded(indexes).select(*INDEX_KEY), INDEX_KEY, "left_anti").select(
        *INDEX_KEY, F.lit(None).cast("string").alias("schema_name"), F.lit("STATISTICS").alias("index_type"),
        F.lit(None).cast("boolean").alias("is_disabled"), F.col("stats_columns").alias("key_columns"),
        F.lit("").alias("include_columns"), F.lit("").alias("filter_definition"),
        F.lit(None).cast(profile.schema["fill_factor"].dataType).alias("fill_factor"),
        F.lit(None).cast("string").alias("data_compression"), F.lit(0).cast("long").alias("index_reads"),
        F.lit(0).cast("long").alias("index_lookups"), F.lit(0).cast("long").alias("index_updates"),
        F.lit(None).cast("long").alias("size_kb"), F.lit(None).cast("long").alias("index_rows"),
        F.lit(None).cast(profile.schema["most_recently_used"].dataType).alias("most_recently_used"),
        "stats_sample_rows", "stats_row_mods", "histogram_steps", "stats_last_updated", "stats_rows",
        F.lit(None).cast("double").alias("fragmentation_percent"),
    )
    return profile.unionByName(stats_only, allowMissingColumns=False)
