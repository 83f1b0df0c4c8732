"""Whether databases can move from one instance to another.

Inputs: ``pairs`` with ``source_instance, destination_instance, database_name``; ``instances``
with ``instance_name, version_major, version_string, edition, product_level,
filestream_level`` (running value of the filestream access setting); ``databases`` with
``instance_name, database_name, status, is_accessible, has_filestream``; ``features`` with
``instance_name, database_name, feature_name`` (edition features the database persists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions import fold_name
from fleetpulse.functions.versions import version_parts

# Weight of each edition (first word of the edition name); a lower weight lacks features.
EDITION_WEIGHTS = {"Enterprise": 10, "Developer": 10, "Evaluation": 10, "Standard": 5, "Express": 1}
# Build from which every edition has the programmability features.
ALL_EDITION_FEATURES_BUILD = [13, 0, 4001, 0]


def _weight(edition: F.Column) -> F.Column:
    first = F.split(F.coalesce(edition, F.lit("")), " ").getItem(0)
    w = F.lit(None).cast("int")
    for name, value in EDITION_WEIGHTS.items():
        w = F.when(first == name, F.lit(value)).otherwise(w)
    return w


def migration_readiness(pairs: DataFrame, instances: DataFrame, databases: DataFrame, features: DataFrame) -> DataFrame:
    """One row per database to move with the features in use, whether it can move and why.

    Pairs that cannot move at all (a source before version 10, or a source newer than the
    destination) give their databases a row that says so.  Offline, inaccessible databases are
    skipped.  A filestream database needs the same filestream level on both sides; from build
    13.0.4001 only change capture going to Express blocks; before it, any persisted edition
    feature going to a lower edition blocks.
    """
    i = instances.select(
        fold_name("instance_name").alias("_inst"), "version_major", "version_string", "edition", "product_level",
        "filestream_level",
    )
    src = i.select(*[F.col(c).alias(f"src_{c}") for c in i.columns])
    dst = i.select(*[F.col(c).alias(f"dst_{c}") for c in i.columns])
    p = pairs.select(
        fold_name("source_instance").alias("source_instance"), fold_name("destination_instance").alias("destination_instance"),
        "database_name",
    )
    dbs = databases.select(
        fold_name("instance_name").alias("source_instance"), "database_name", "status", "is_accessible", "has_filestream"
    )
    feats = features.groupBy(fold_name("instance_name").alias("source_instance"), "database_name").agg(
        F.array_join(F.array_sort(F.collect_set("feature_name")), ",").alias("features_in_use")
    )
    rows = (
        p.join(src, F.col("source_instance") == F.col("src__inst"))
        .join(dst, F.col("destination_instance") == F.col("dst__inst"))
        .join(dbs, ["source_instance", "database_name"], "left")
        .join(feats, ["source_instance", "database_name"], "left")
        .filter(~F.coalesce(F.col("status").contains("Offline"), F.lit(False)) | F.coalesce("is_accessible", F.lit(False)))
        .withColumn("features_in_use", F.coalesce("features_in_use", F.lit("")))
    )
    sv, dv = F.col("src_version_major"), F.col("dst_version_major")
    every_feature = version_parts("dst_version_string") >= F.array(*[F.lit(n) for n in ALL_EDITION_FEATURES_BUILD])
    express = _weight(F.col("dst_edition")) == 1
    lower_edition = _weight(F.col("dst_edition")) < _weight(F.col("src_edition"))
    fs_mismatch = F.coalesce("has_filestream", F.lit(False)) & ~F.col("src_filestream_level").eqNullSafe(F.col("dst_filestream_level"))
    # The first obstacle that applies; null if there is none.
    reason = (
        F.when(sv > dv, "older_destination")
        .when(sv < 10, "unsupported_source")
        .when(fs_mismatch, "filestream_level_differs")
        .when(every_feature & express & F.array_contains(F.split("features_in_use", ","), "ChangeCapture"), "edition_lacks_change_capture")
        .when(~every_feature & F.coalesce(lower_edition, F.lit(False)) & (F.col("features_in_use") != ""), "edition_lacks_features")
    )

    def version(side: str) -> F.Column:
        return F.concat(F.col(f"{side}_edition"), F.lit(" "), F.col(f"{side}_product_level"), F.lit(" ("),
                        F.col(f"{side}_version_string"), F.lit(")"))

    return rows.select(
        "source_instance", "destination_instance", version("src").alias("source_version"),
        version("dst").alias("destination_version"), "database_name", "features_in_use",
        reason.isNull().alias("is_migratable"), reason.alias("reason"),
    )
