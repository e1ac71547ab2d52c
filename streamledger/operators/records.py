"""Record-level operators: identity de-duplication, decoding and rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamledger.functions.codec import decode_int
from streamledger.sources.wire import IDENTITY

# Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = ["null_value", "bad_value", "bad_key"]


def dedup_identities(log: DataFrame) -> DataFrame:
    """One row per (topic, part_id, log_offset); repeated copies collapse.

    Re-delivered copies of an identity are byte-identical (rows that differ are
    conflicts, reported by the wire validation job), so a plain ``distinct``
    collapses them.  Unlike keeping the first row per identity, it runs as a
    hash aggregation even with binary columns, and it is partial: copies
    collapse on each task before the shuffle.
    """
    return log.distinct()


def brief(payload: str) -> Column:
    """Stands for a payload where only equality counts: itself if short, else its SHA-256.

    Digests have 32 bytes and payloads kept as they are have fewer, so the two never meet.
    """
    return (F.when(F.octet_length(payload) < 32, F.col(payload))
            .when(F.col(payload).isNotNull(), F.unhex(F.sha2(F.col(payload), 256))).alias(payload))


def known_size(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A table with up to ``most_rows`` rows as a local one, whose size Spark knows before it plans.

    Spark then broadcasts it where it is below the broadcast limit and never shuffles the
    log for it.  A larger table comes back unchanged.
    """
    rows = df.limit(most_rows + 1).toArrow()
    return df if rows.num_rows > most_rows else df.sparkSession.createDataFrame(rows, df.schema)


def reject_reason(raw_key: Column, raw_value: Column, msg_key: Column,
                  msg_value: Column) -> Column:
    """Why a record cannot be decoded into an integer pair, or null if it can."""
    return (F.when(raw_value.isNull(), F.lit("null_value"))
            .when(msg_value.isNull(), F.lit("bad_value"))
            .when(raw_key.isNotNull() & msg_key.isNull(), F.lit("bad_key")))


def decode_records(log: DataFrame) -> DataFrame:
    """Add msg_key, msg_value (INT) and reason (null when the record is accepted).

    A null key stays null and is no reason to reject; a null or undecodable value,
    or an undecodable non-null key, rejects the record.
    """
    decoded = (log.withColumn("msg_key", decode_int("raw_key"))
               .withColumn("msg_value", decode_int("raw_value")))
    return decoded.withColumn("reason", reject_reason(
        F.col("raw_key"), F.col("raw_value"), F.col("msg_key"), F.col("msg_value")))


def accepted_records(decoded: DataFrame) -> DataFrame:
    """Records that decoded into an integer pair."""
    return decoded.filter(F.col("reason").isNull())


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that did not decode, with their reason and raw bytes."""
    return decoded.filter(F.col("reason").isNotNull())


def is_poison(msg_key: Column | str = "msg_key") -> Column:
    """A negative key marks a poison record; null and zero keys are not poison."""
    col = F.col(msg_key) if isinstance(msg_key, str) else msg_key
    return F.coalesce(col < 0, F.lit(False))


def rekey_constant(decoded: DataFrame, state_key: Column | None = None) -> DataFrame:
    """Nest each record under a state key (1 by default) with a (msg_key, msg_value) payload."""
    key = F.lit(1) if state_key is None else state_key
    return decoded.select(key.alias("state_key"),
                          F.struct("msg_key", "msg_value").alias("payload"))


def decodable(log: DataFrame, *extra: str) -> DataFrame:
    """Identities once, with only the columns decoding needs (plus ``extra``).

    Projecting before the de-duplication lets Parquet skip the other columns.
    """
    return dedup_identities(log.select(*IDENTITY, *extra, "raw_key", "raw_value"))


def route_malformed(log: DataFrame) -> DataFrame:
    """The reject table: every identity that cannot be decoded, with its reason."""
    decoded = decode_records(decodable(log))
    return rejected_records(decoded).select(*IDENTITY, "raw_key", "raw_value", "reason")


def decode_summary(log: DataFrame) -> DataFrame:
    """Per topic: records, accepted, null keys, poison and rejects by reason."""
    decoded = decode_records(decodable(log))
    ok = F.col("reason").isNull()
    return decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ok).alias("accepted"),
        F.count_if(ok & F.col("msg_key").isNull()).alias("null_keys"),
        F.count_if(ok & is_poison()).alias("poison"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
    )


def sentinel_matches(log: DataFrame, consumers: DataFrame) -> DataFrame:
    """Accepted records whose value equals a consumer group's configured sentinel."""
    sentinels = (consumers.filter(F.col("sentinel").isNotNull())
                 .select("group_id", "topic", "sentinel").distinct())
    accepted = accepted_records(decode_records(decodable(log)))
    return (accepted.join(sentinels, (accepted.topic == sentinels.topic)
                          & (accepted.msg_value == sentinels.sentinel))
            .select("group_id", accepted.topic, "part_id", "log_offset", "msg_value"))
