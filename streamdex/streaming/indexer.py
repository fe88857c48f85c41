"""The index loader: stream of messages -> routed, upserted document tables.

Per micro-batch (``foreachBatch``):

1. print the batch id, its partition count and its first rows;
2. decode and route the batch's distinct messages;
3. drop messages that an earlier batch has handled
   (:mod:`streamdex.streaming.seen_offsets`);
4. record the new messages as handled and write the rejects with their reason;
5. write the batch's document delta: per (index_name, doc_id) the number of new
   accepted messages and the winning one with its write order;
6. optionally, write the postings of the documents whose content the batch
   changed, with a tombstone per changed document;
7. optionally, write how the batch changed the statistics behind relevance scores:
   plus the terms of the changed documents, minus those of the versions they
   replace;
8. optionally, send those documents to an HTTP index endpoint and keep its
   responses; a document that cannot be delivered fails the batch, which a
   restart then sends again;
9. every ``compact_every`` batches, write a compacted snapshot;
10. write an audit row.

The document table is merge-on-read: the current documents are the last
snapshot plus the later deltas, aggregated by key (versions add up, the
greatest write order wins). Both are associative, so per-batch work is
proportional to the batch, not to the table, and compaction bounds the reads.
Documents are kept in buckets by a hash of their key: a batch looks up earlier
versions in the buckets it touches, and a compaction writes only the buckets
that changed since the one before.

Every output goes to ``.../batch_id=N`` and is computed only from batches
``<= N``, so a batch replayed after a failure rewrites identical files: no
document is added twice and no version is raised. Results do not depend on how
messages fall into batches or on file order.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamdex.operators.documents import DEFAULT_ORDER, DOC_KEY
from streamdex.operators.messages import MESSAGE_KEY, decode_payloads, distinct_messages
from streamdex.operators.partitioning import spread_for_cpu
from streamdex.operators.postings import analyze_fields, term_postings
from streamdex.operators.routing import with_outcome
from streamdex.streaming.batches import batch_dir, completed_batches, list_children, read_batches, write_batch
from streamdex.streaming.http import RESULT_SCHEMA, HttpPush, push_documents
from streamdex.streaming.seen_offsets import SeenOffsets

FIELDS = ("cusip", "isin", "security_type", "value", "currency")
ORDER = ("_o_timestamp", "_o_partition", "_o_offset")
POSTING_COLUMNS = ("index_name", "field", "term", "doc_id", "tf", "dl")

WINNER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("cusip", T.StringType()),
        T.StructField("isin", T.StringType()),
        T.StructField("security_type", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("currency", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("_o_timestamp", T.TimestampType()),
        T.StructField("_o_partition", T.IntegerType()),
        T.StructField("_o_offset", T.LongType()),
    ]
)
STATE_SCHEMA = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("w", WINNER),
    ]
)
POSTINGS_SCHEMA = T.StructType(
    [
        T.StructField("index_name", T.StringType()),
        T.StructField("doc_id", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("term", T.StringType()),
        T.StructField("tf", T.LongType()),
        T.StructField("dl", T.IntegerType()),
        T.StructField("_rank", T.StructType([T.StructField(c, WINNER[c].dataType) for c in ORDER])),
    ]
)
# A row per term counts its documents; a row without a term counts the documents that have the field, and their terms.
STATISTICS_KEY = ("index_name", "field", "term")
STATISTICS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STATISTICS_KEY]
                                 + [T.StructField(c, T.LongType()) for c in ("documents", "tokens")])


def _order_of(w: str = "w"):
    return F.struct(*[F.col(f"{w}.{c}") for c in ORDER])


@dataclass
class IndexerConfig:
    root: str
    routes: Mapping[str, str] | DataFrame | None = None
    order: Sequence[str] = DEFAULT_ORDER
    initial_docs: DataFrame | None = None
    keep_postings: bool = False
    keep_statistics: bool = False
    print_rows: int = 20
    compact_every: int = 10
    buckets: int = 32
    after_documents_written: Callable[[int], None] | None = None
    push: HttpPush | None = None


class Indexer:
    """``foreachBatch`` function that maintains the document tables under ``root``."""

    def __init__(self, spark: SparkSession, config: IndexerConfig):
        self.spark = spark
        self.cfg = config
        root = config.root.rstrip("/")
        self.delta_root = f"{root}/documents/deltas"
        self.snapshot_root = f"{root}/documents/snapshots"
        self.postings_delta_root = f"{root}/postings/deltas"
        self.postings_snapshot_root = f"{root}/postings/snapshots"
        self.statistics_delta_root = f"{root}/statistics/deltas"
        self.statistics_snapshot_root = f"{root}/statistics/snapshots"
        self.initial_statistics_path = f"{root}/initial/statistics"
        self.rejects_root = f"{root}/rejects"
        self.audit_root = f"{root}/audit"
        self.responses_root = f"{root}/responses"
        self.initial_docs_path = f"{root}/initial/documents"
        self.initial_postings_path = f"{root}/initial/postings"
        self._snapshots: dict[int, dict[int, str]] = {}
        self.seen = SeenOffsets(spark, f"{root}/seen")
        self.routes = config.routes
        if config.initial_docs is not None:
            self._write_initial(config.initial_docs)

    # initial state -------------------------------------------------------
    def _write_initial(self, docs: DataFrame) -> None:
        w = F.struct(
            F.col("id"), *[F.col(c) for c in FIELDS], F.col("source"),
            F.lit(None).cast("timestamp").alias("_o_timestamp"),
            F.lit(None).cast("int").alias("_o_partition"),
            F.lit(None).cast("long").alias("_o_offset"),
        )
        init = docs.select(*DOC_KEY, F.col("version").cast("long").alias("n"), w.alias("w"))
        self._write_state(init, self.initial_docs_path, 0)
        if self.cfg.keep_postings:
            saved = self.spark.read.parquet(batch_dir(self.spark, self.initial_docs_path, 0))
            write_batch(self._postings_of(saved), self.initial_postings_path, 0)
        if self.cfg.keep_statistics:
            saved = self.spark.read.parquet(batch_dir(self.spark, self.initial_docs_path, 0))
            write_batch(self._statistics_of(saved), self.initial_statistics_path, 0)

    def _statistics_of(self, state: DataFrame, replaced: DataFrame | None = None) -> DataFrame:
        """Counts of documents in state layout, less those of the versions in ``replaced``."""
        versions = state.select(*DOC_KEY, "w", F.lit(1).alias("sign"))
        if replaced is not None:
            versions = versions.unionByName(replaced.select(*DOC_KEY, "w", F.lit(-1).alias("sign")))
        flat = versions.select(*DOC_KEY, "sign", "w.id", *[f"w.{c}" for c in FIELDS])
        held = analyze_fields(flat, key=("index_name", "sign")).where(F.size("terms") > 0)
        entry = lambda term, tokens: F.struct(term.alias("term"), tokens.cast("long").alias("tokens"))
        counted = F.concat(F.transform(F.array_distinct("terms"), lambda t: entry(t, F.lit(0))),
                           F.array(entry(F.lit(None).cast("string"), F.size("terms"))))
        rows = held.select("index_name", "field", "sign", F.inline(counted))
        changes = rows.groupBy(*STATISTICS_KEY).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
        return changes.where("documents != 0 OR tokens != 0")

    def _postings_of(self, state: DataFrame) -> DataFrame:
        """Postings of documents in state layout, plus one tombstone row per document."""
        flat = state.select(*DOC_KEY, "w.id", *[f"w.{c}" for c in FIELDS], _order_of().alias("_rank"))
        post = term_postings(analyze_fields(flat)).join(flat.select(*DOC_KEY, "_rank"), list(DOC_KEY))
        tomb = flat.select(*DOC_KEY, F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("term"),
                           F.lit(None).cast("long").alias("tf"), F.lit(None).cast("int").alias("dl"), "_rank")
        return post.select(*DOC_KEY, "field", "term", "tf", F.col("dl").cast("int"), "_rank").unionByName(tomb)

    # documents in buckets -------------------------------------------------
    def _write_state(self, state: DataFrame, root: str, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64(*DOC_KEY), F.lit(self.cfg.buckets))
        write_batch(state.withColumn("bucket", bucket).repartition("bucket"), root, batch_id, ("bucket",))

    def _buckets(self, root: str, batch_id: int) -> dict[int, str]:
        """The folder of each bucket that a batch wrote."""
        folder = batch_dir(self.spark, root, batch_id)
        names = [n for n in list_children(self.spark, folder) if n.startswith("bucket=")]
        return {int(name.split("=")[1]): f"{folder}/{name}" for name in names}

    def _documents_upto(self, upto: int, compacting: bool) -> tuple[dict[int, str], list[dict[int, str]]]:
        """The latest snapshot of each bucket, and the buckets of every later delta."""
        latest = self._buckets(self.initial_docs_path, 0) if self.cfg.initial_docs is not None else {}
        snapshots = [b for b in completed_batches(self.spark, self.snapshot_root) if b <= (upto - 1 if compacting else upto)]
        for snapshot in snapshots:
            if snapshot not in self._snapshots:
                self._snapshots[snapshot] = self._buckets(self.snapshot_root, snapshot)
            latest |= self._snapshots[snapshot]
        later = [b for b in completed_batches(self.spark, self.delta_root) if (snapshots or [-1])[-1] < b <= upto]
        return latest, [self._buckets(self.delta_root, b) for b in later]

    # state reads ---------------------------------------------------------
    def _base(self, root: str, initial: str, schema, upto: int) -> tuple[DataFrame, int]:
        """The latest snapshot with id <= ``upto`` (or the initial state)."""
        snaps = [b for b in completed_batches(self.spark, root) if b <= upto]
        if snaps:
            return self.spark.read.schema(schema).parquet(batch_dir(self.spark, root, snaps[-1])), snaps[-1]
        if self.cfg.initial_docs is not None:
            return self.spark.read.schema(schema).parquet(batch_dir(self.spark, initial, 0)), -1
        return self.spark.createDataFrame([], schema), -1

    def _deltas(self, root: str, schema, after: int, upto: int) -> DataFrame | None:
        ids = [b for b in completed_batches(self.spark, root) if after < b <= upto]
        if not ids:
            return None
        return self.spark.read.schema(schema).parquet(*[batch_dir(self.spark, root, b) for b in ids])

    def state_as_of(self, upto: int, compacting: bool = False, buckets: Collection[int] | None = None) -> DataFrame:
        """Documents after batch ``upto`` in state layout (key, n, w), all or those in some ``buckets``.

        When compacting at ``upto`` the base is a snapshot taken before it, so a
        replayed compaction never reads the folder it is about to replace.
        """
        latest, later = self._documents_upto(upto, compacting)
        folders = [path for held in (latest, *later) for bucket, path in held.items() if buckets is None or bucket in buckets]
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        rows = self.spark.read.schema(STATE_SCHEMA).parquet(*folders)
        return rows.groupBy(*DOC_KEY).agg(F.sum("n").alias("n"), F.max_by("w", _order_of()).alias("w"))

    def postings_as_of(self, upto: int, compacting: bool = False) -> DataFrame:
        """Postings after batch ``upto``: per document, those of its latest version."""
        base, snap = self._base(self.postings_snapshot_root, self.initial_postings_path, POSTINGS_SCHEMA,
                                upto - 1 if compacting else upto)
        deltas = self._deltas(self.postings_delta_root, POSTINGS_SCHEMA, snap, upto)
        rows = base if deltas is None else base.unionByName(deltas)
        if deltas is None:
            return rows
        latest = rows.where(F.col("term").isNull()).groupBy(*DOC_KEY).agg(F.max("_rank").alias("_latest"))
        keep = rows.join(latest, list(DOC_KEY)).where(F.col("_rank").eqNullSafe(F.col("_latest")))
        return keep.drop("_latest")

    def statistics_as_of(self, upto: int, compacting: bool = False) -> DataFrame:
        """Term and field counts after batch ``upto``."""
        base, snap = self._base(self.statistics_snapshot_root, self.initial_statistics_path, STATISTICS_SCHEMA,
                                upto - 1 if compacting else upto)
        deltas = self._deltas(self.statistics_delta_root, STATISTICS_SCHEMA, snap, upto)
        if deltas is None:
            return base
        summed = base.unionByName(deltas).groupBy(*STATISTICS_KEY).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        return summed.where("documents > 0")

    # batch ---------------------------------------------------------------
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        num_partitions = batch.rdd.getNumPartitions()
        # A batch of one large file would else be read again and again by one task. Dealt by their key, messages
        # need no other shuffle to find repeated ones.
        batch = spread_for_cpu(batch, *MESSAGE_KEY).persist()
        try:
            self._process(batch, int(batch_id), num_partitions)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int, num_partitions: int) -> None:
        print(f"batch {batch_id}: {num_partitions} partitions")
        if self.cfg.print_rows:
            batch.show(self.cfg.print_rows, truncate=False)
        decoded = decode_payloads(distinct_messages(batch))
        outcomes = (
            with_outcome(decoded, self.routes)
            .withColumn("doc_id", F.col("id"))
        ).persist()
        try:
            counts = outcomes.agg(
                F.count(F.lit(1)).alias("messages"),
                F.count_if(F.col("outcome") == "indexed").alias("accepted"),
            ).first()
            new = self.seen.new_messages(outcomes, batch_id).persist()
            try:
                self.seen.write(new, batch_id)
                rejects = new.where(F.col("outcome") != "indexed").select(
                    *MESSAGE_KEY, "source", F.col("outcome").alias("reason")
                )
                write_batch(rejects, self.rejects_root, batch_id)
                self._write_delta(new.where(F.col("outcome") == "indexed"), batch_id)
            finally:
                new.unpersist()
            if self.cfg.after_documents_written:
                self.cfg.after_documents_written(batch_id)
            audit = self.spark.createDataFrame(
                [(batch.count(), counts["messages"], counts["accepted"], num_partitions)],
                "rows long, messages long, accepted long, num_partitions int",
            )
            write_batch(audit, self.audit_root, batch_id)
        finally:
            outcomes.unpersist()

    def _write_delta(self, accepted: DataFrame, batch_id: int) -> None:
        winner = F.struct(
            F.col("id"), *[F.col(c) for c in FIELDS], F.col("source"),
            F.col("timestamp").alias("_o_timestamp"), F.col("partition").alias("_o_partition"),
            F.col("offset").alias("_o_offset"),
        )
        order = F.struct(*[F.col(c) for c in self.cfg.order])
        delta = accepted.groupBy(*DOC_KEY).agg(F.count(F.lit(1)).alias("n"), F.max_by(winner, order).alias("w"))
        self._write_state(delta, self.delta_root, batch_id)
        if self.cfg.keep_postings:
            write_batch(self._postings_of(self._changed(batch_id)), self.postings_delta_root, batch_id)
        if self.cfg.keep_statistics:
            changed = self._changed(batch_id)
            replaced = self.state_as_of(batch_id - 1, buckets=self._buckets(self.delta_root, batch_id)).join(changed.select(*DOC_KEY), list(DOC_KEY), "left_semi")
            write_batch(self._statistics_of(changed, replaced), self.statistics_delta_root, batch_id)
        if self.cfg.push:
            self._push(batch_id)
        if self.cfg.compact_every and batch_id > 0 and batch_id % self.cfg.compact_every == 0:
            changed = {bucket for delta in self._documents_upto(batch_id, True)[1] for bucket in delta}
            self._write_state(self.state_as_of(batch_id, compacting=True, buckets=changed), self.snapshot_root, batch_id)
            if self.cfg.keep_postings:
                write_batch(self.postings_as_of(batch_id, compacting=True), self.postings_snapshot_root, batch_id)
            if self.cfg.keep_statistics:
                write_batch(self.statistics_as_of(batch_id, compacting=True), self.statistics_snapshot_root, batch_id)

    def _changed(self, batch_id: int) -> DataFrame:
        """Documents, in state layout, whose winning message came with this batch."""
        delta = self.spark.read.schema(STATE_SCHEMA).parquet(batch_dir(self.spark, self.delta_root, batch_id))
        prior = self.state_as_of(batch_id - 1, buckets=self._buckets(self.delta_root, batch_id)).join(delta.select(*DOC_KEY), list(DOC_KEY), "left_semi")
        return delta.alias("d").join(prior.alias("p"), list(DOC_KEY), "left").where(
            F.col("p.w").isNull() | (_order_of("d.w") > _order_of("p.w"))
        ).select(*DOC_KEY, F.col("d.n").alias("n"), F.col("d.w").alias("w"))

    def _push(self, batch_id: int) -> None:
        """Send the changed documents once, as the responses are written; fail on any that was refused."""
        docs = self._changed(batch_id).select(*DOC_KEY, F.col("w.source").alias("source"))
        sent = push_documents(docs, self.cfg.push.base_url, transport=self.cfg.push.transport)
        path = write_batch(sent, self.responses_root, batch_id)
        refused = self.spark.read.parquet(path).where(~F.col("status").between(200, 299))
        first = refused.select("uri", "status", "body").first()
        if first is not None:
            raise RuntimeError(f"batch {batch_id}: {refused.count()} documents not delivered, "
                               f"such as {first['uri']}: {first['status']} {first['body']}")

    # results -------------------------------------------------------------
    def _last(self) -> int:
        ids = completed_batches(self.spark, self.delta_root)
        return ids[-1] if ids else -1

    def documents(self) -> DataFrame:
        """The document table after the last completed batch."""
        state = self.state_as_of(self._last())
        return state.select(*DOC_KEY, F.col("n").cast("long").alias("version"),
                            *[F.col(f"w.{c}").alias(c) for c in FIELDS], F.col("w.source").alias("source"))

    def postings(self) -> DataFrame:
        """Postings of the document table after the last completed batch."""
        return self.postings_as_of(self._last()).where(F.col("term").isNotNull()).select(*POSTING_COLUMNS)

    def statistics(self) -> DataFrame:
        """Per index, field and term: the documents with the term and, for the whole field, its documents and terms."""
        counts = self.statistics_as_of(self._last())
        fields = counts.where("term IS NULL").select("index_name", "field", F.col("documents").alias("field_documents"), F.col("tokens").alias("field_terms"))
        return counts.where("term IS NOT NULL").join(F.broadcast(fields), ["index_name", "field"]).select(
            *STATISTICS_KEY, F.col("documents").alias("term_documents"), "field_documents", "field_terms")

    def rejects(self) -> DataFrame:
        """Rejected messages with their reason, each message once."""
        rej = read_batches(self.spark, self.rejects_root)
        if rej is None:
            return self.spark.createDataFrame([], "topic string, partition int, offset long, source string, reason string")
        return rej.dropDuplicates(list(MESSAGE_KEY)).select(*MESSAGE_KEY, "source", "reason")

    def responses(self) -> DataFrame:
        """The endpoint's responses, with the batch that sent each document."""
        sent = read_batches(self.spark, self.responses_root)
        if sent is None:
            return self.spark.createDataFrame([], f"{RESULT_SCHEMA}, batch_id int")
        return sent

    def audit(self) -> DataFrame:
        a = read_batches(self.spark, self.audit_root)
        if a is None:
            return self.spark.createDataFrame(
                [], "batch_id long, rows long, messages long, accepted long, num_partitions int"
            )
        return a.select(F.col("batch_id").cast("long"), "rows", "messages", "accepted", "num_partitions")
