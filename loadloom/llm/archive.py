"""A content-addressed store for WARC records that deduplicates identical payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.llm.warc import warc_field
from loadloom.operators.groups import join_group_stats
from loadloom.sources.store import StoredTable
from loadloom.sources.workspace import materialize, eager_shuffle_cleanup

# Approximate maximum number of headers per salt bucket when joining headers back to their payloads.
_HEADERS_PER_SALT = 100


class ContentArchive:
    """A folder with two tables: ``payloads``, keyed by SHA-256, and the verbatim ``headers`` of all records.

    Joining them reconstructs every record byte for byte. Payloads are written before the headers that reference
    them, so the archive stays consistent if a write is interrupted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.payloads = StoredTable(spark, f"{folder}/payloads", compression="zstd")
        self.headers = StoredTable(spark, f"{folder}/headers", compression="zstd")

    def add(self, records_df: DataFrame, label: str = "") -> None:
        """Append the output of :func:`~loadloom.llm.warc.read_warc`. Passing a ``label`` makes the write idempotent.

        Content hashes are computed from the bytes, never taken from a header, so an incorrect digest cannot displace
        another payload. Payloads already in the archive are skipped, while duplicate records each keep their header.
        A null payload is stored as empty, each record's ``problem`` is preserved, and empty input is allowed.
        """
        records_df = records_df.withColumn("payload", F.coalesce("payload", F.lit(b"")))
        hashed_df = records_df.withColumn("address", _content_hash(F.col("payload")))
        payloads_df = hashed_df.select("address", "payload").dropDuplicates(["address"])
        with eager_shuffle_cleanup(self.spark):
            self.payloads.add(
                self.payloads.without_stored(payloads_df, ["address"]), label
            )
            self.headers.add(
                hashed_df.select("file", "position", "header", "problem", "address"),
                label,
            )

    def records(self) -> DataFrame:
        """Return the records as they were added. Reading fails if a payload is missing or does not match its hash."""
        return self._with_payloads(self.headers.read())

    def captures(self) -> DataFrame:
        """Like :meth:`records`, but resolve each revisit record to the payload it references, or null if not found."""
        headers_df = self.headers.read()
        is_revisit = warc_field("WARC-Type").eqNullSafe("revisit")
        originals_df = headers_df.where(~is_revisit)
        targets_df = originals_df.groupBy(
            warc_field("WARC-Record-ID").alias("target")
        ).agg(F.max("address").alias("address"))
        revisits_df = (
            headers_df.where(is_revisit)
            .drop("address")
            .withColumn("target", warc_field("WARC-Refers-To"))
        )
        resolved_df = _salted_left_join(revisits_df, targets_df, "target").drop(
            "target"
        )
        return self._with_payloads(
            materialize(originals_df.unionByName(resolved_df), "captures")
        )

    def _with_payloads(self, headers_df: DataFrame) -> DataFrame:
        joined_df = _salted_left_join(headers_df, self.payloads.read(), "address")
        integrity_error = F.raise_error(
            F.concat(F.lit("Missing or damaged payload "), F.lower(F.hex("address")))
        )
        payload = F.when(
            _content_hash(F.col("payload")).eqNullSafe(F.col("address")),
            F.col("payload"),
        ).otherwise(integrity_error)
        return joined_df.select(
            "file", "position", "header", payload.alias("payload"), "problem"
        )


def _content_hash(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _salted_left_join(
    headers_df: DataFrame, lookup_df: DataFrame, join_key: str
) -> DataFrame:
    """Left join with salting to spread skewed keys across tasks. Lookup rows are replicated only for those keys."""
    salt_counts_df = headers_df.groupBy(join_key).agg(
        F.ceil(F.count("*") / _HEADERS_PER_SALT).alias("copies")
    )
    hot_keys_df = materialize(salt_counts_df.where(F.col("copies") > 1), "frequent")
    n_salts = F.coalesce("copies", F.lit(1))
    row_hash = F.xxhash64("file", "position")
    salted_df = join_group_stats(
        headers_df, hot_keys_df, row_hash, [join_key], "left"
    ).withColumn("copy", F.pmod(row_hash, n_salts))
    replicas_df = lookup_df.join(hot_keys_df, join_key).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), n_salts - 1))
    )
    salted_lookup_df = lookup_df.withColumn("copy", F.lit(0)).unionByName(
        replicas_df.drop("copies")
    )
    return salted_df.join(salted_lookup_df, [join_key, "copy"], "left").drop(
        "copies", "copy"
    )
