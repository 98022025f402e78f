"""Jobs and reports over the transfer feed, each a function of ``(spark, root)``.

``root`` is a folder holding the feed tables as ``<name>.parquet``. The SQL constants beside the
jobs state the same results in plain SQL over those tables; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.identity import plain_identity
from graphloom.functions.ids import element_id
from graphloom.functions.properties import default_from_attributes, dropped_micros, normalize_timestamp
from graphloom.operators.identity import lookup_split_hot, resolve_existing
from graphloom.operators.subgraph import typed_vertices
from graphloom.operators.validate import gate_batches, route_gated
from graphloom.plans import transfer as T
from graphloom.plans.documents import read_documents, subgraph_documents
from graphloom.sources.feeds import BATCH_COLUMNS, blank, owned_records, read_table, with_batch_context
from graphloom.session import job_dir, stored
from graphloom.sources.sinks import GraphStore, dump_subgraphs

PARTY_FIELDS = ["FirstName", "LastName", "StreetAddress", "City", "State", "Country", "PhoneNumber", "Email"]


def text_ok(prefix_cols: list[str]) -> str:
    return " AND ".join(f"coalesce({c}, '') <> ''" for c in prefix_cols)


def _sql_identity(fields: dict[str, str]) -> str:
    parts = " || ".join(f"'{k}:' || coalesce({fields[k]}, 'null') || ';'" for k in sorted(fields))
    return f"sha1({parts})"


def sql_slots(source: str, where: str = "TRUE") -> str:
    rows = []
    for side, p in T.SIDES.items():
        person = {"FirstName": f"{p}FirstName", "LastName": f"{p}LastName"}
        ident = {"PhoneNumber": f"{p}PhoneNumber", "Email": f"{p}Email"}
        loc = {f: f"{p}{f}" for f in ("StreetAddress", "City", "State", "Country")}
        for slot, label, fields in ((f"{side}_name", "person", person), (f"{side}_id", "identifier", ident),
                                    (f"{side}_location", "location", loc)):
            rows.append(f"SELECT record_id, batch_id, graph_name, arrived_at, '{slot}' AS slot, '{label}' AS label, "
                        f"{_sql_identity(fields)} AS identity FROM {source} WHERE {where}")
    return "\nUNION ALL\n".join(rows)


# Shared SQL: each record in its earliest batch, its verdict, and its six shared slots.
TRANSFER_SQL_PRELUDE = f"""
WITH owned AS (
  SELECT t.*, b.graph_name, b.transition_name, b.arrived_at, b.attributes
  FROM transfers t LEFT JOIN batches b ON t.batch_id = b.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.record_id ORDER BY b.arrived_at NULLS LAST, t.batch_id) = 1
),
judged AS (
  SELECT *, (coalesce(graph_name, '') <> '' AND coalesce(transition_name, '') = 'transfer'
             AND {text_ok(T.MAPPED_TEXT)} AND AmountSent IS NOT NULL) AS ok
  FROM owned
),
slots AS (
{sql_slots('judged', 'ok')}
),
uses AS (SELECT DISTINCT record_id, batch_id, graph_name, arrived_at, label, identity FROM slots),
firsts AS (
  SELECT graph_name, identity, label, record_id AS first_record_id, batch_id
  FROM uses
  QUALIFY row_number() OVER (PARTITION BY graph_name, identity ORDER BY arrived_at, batch_id, record_id) = 1
),
idx AS (SELECT graph_name, identity, min(vertex_id) AS stored_id FROM identity_index GROUP BY graph_name, identity)
"""


# --------------------------------------------------------------------------------------------
# Loads


def transfer_graph_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every transfer record into the graph its batch names; one status row per record."""
    return T.summary_in(spark, T.load_store(spark, root)).select(*T.SUMMARY)


TRANSFER_GRAPH_LOAD_SQL = TRANSFER_SQL_PRELUDE + """,
newc AS (SELECT first_record_id AS record_id, count(*) AS n FROM firsts LEFT JOIN idx USING (graph_name, identity)
         WHERE stored_id IS NULL GROUP BY 1),
shared AS (SELECT record_id, count(*) AS n FROM uses GROUP BY 1)
SELECT j.record_id, j.batch_id, j.graph_name,
       CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
       CAST(CASE WHEN ok THEN coalesce(newc.n, 0) + 4 ELSE 0 END AS INT) AS new_vertices,
       CAST(CASE WHEN ok THEN shared.n - coalesce(newc.n, 0) ELSE 0 END AS INT) AS reused_vertices,
       CAST(CASE WHEN ok THEN 17 ELSE 0 END AS INT) AS edges
FROM judged j LEFT JOIN newc USING (record_id) LEFT JOIN shared USING (record_id)
"""

# A feed that arrives as a stream comes to the same.
TRANSFER_STREAM_INGEST_SQL = "WITH load AS (" + TRANSFER_GRAPH_LOAD_SQL + ") SELECT record_id, status, new_vertices, reused_vertices, edges FROM load"


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per owning batch: records, rejected, new vertices and edges, as the load's writing tasks counted them."""
    return T.metrics_in(spark, T.load_store(spark, root))


INGEST_METRICS_SQL = "WITH load AS (" + TRANSFER_GRAPH_LOAD_SQL + """)
SELECT batch_id, count(*) AS records, count(*) FILTER (WHERE status = 'rejected') AS rejected,
       CAST(sum(new_vertices) AS BIGINT) AS new_vertices, CAST(sum(edges) AS BIGINT) AS edges
FROM load GROUP BY batch_id
"""


def ingest_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted record and distinct shared vertex: identity, label, created, vertex id."""
    return T.load_store(spark, root).read(spark, "receipts", fmt="json").select("record_id", "identity", "label", "created", "vertex_id")


def identity_index_update(spark: SparkSession, root: str) -> DataFrame:
    """The identity index entries the load appended: one per newly created shared vertex."""
    store = T.load_store(spark, root)
    made = store.read(spark, "receipts", fmt="json").where("created").select("vertex_id", "label", F.col("record_id").alias("first_record_id"))
    return store.read(spark, "identity_index").join(made, "vertex_id").select("graph_name", "identity", "label", "first_record_id", "batch_id", "vertex_id")


IDENTITY_INDEX_UPDATE_SQL = TRANSFER_SQL_PRELUDE + """
SELECT f.graph_name, f.identity, f.label, f.first_record_id, f.batch_id
FROM firsts f LEFT JOIN idx USING (graph_name, identity) WHERE idx.stored_id IS NULL
"""


def record_split_counts(spark: SparkSession, root: str) -> DataFrame:
    """Accepted and rejected records per graph of the owning batch."""
    sub = T.transfer_subgraphs(T.transfer_records(spark, root))
    return sub.groupBy("graph_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("_accepted").alias("accepted"),
        F.count_if(~F.col("_accepted")).alias("rejected"))


RECORD_SPLIT_COUNTS_SQL = TRANSFER_SQL_PRELUDE + """
SELECT graph_name, count(*) AS records, count(*) FILTER (WHERE ok) AS accepted, count(*) FILTER (WHERE NOT ok) AS rejected
FROM judged GROUP BY graph_name
"""


def _slots_with_stored_ids(spark: SparkSession, root: str, slots: list[str]) -> DataFrame:
    """The accepted records' vertices in ``slots`` with ``stored_id``, null for those not stored. Ids are looked
    up once per identity; identities that many records use are then split off."""
    keys = ["graph_name", "identity"]
    accepted = T.transfer_subgraphs(T.transfer_records(spark, root)).where("_accepted")
    rows = (T.shared_slot_rows(accepted, ["record_id", "graph_name"]).where(F.col("slot").isin(*slots))
            .select("record_id", "slot", "label", *keys))
    rows = stored(rows, "shared_slots")
    known = resolve_existing(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("uses")), read_table(spark, root, "identity_index"))
    return lookup_split_hot(rows, stored(known, "known_identities"), keys, "uses")


def resolve_existing_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted record and shared slot: its identity and the stored id, if any."""
    return (_slots_with_stored_ids(spark, root, list(T.SHARED_SLOTS))
            .select("record_id", "slot", "label", "identity", F.col("stored_id").alias("existing_vertex_id")))


RESOLVE_EXISTING_VERTICES_SQL = TRANSFER_SQL_PRELUDE + """
SELECT s.record_id, s.slot, s.label, s.identity, idx.stored_id AS existing_vertex_id
FROM slots s LEFT JOIN idx USING (graph_name, identity)
"""


def endpoint_resolution(spark: SparkSession, root: str) -> DataFrame:
    """The person end of each ``names`` edge, resolved to its stored vertex when it exists."""
    return (_slots_with_stored_ids(spark, root, ["sender_name", "receiver_name"])
            .select("record_id", F.regexp_replace("slot", "_name$", "").alias("side"),
                    F.col("identity").alias("person_identity"), "stored_id",
                    F.col("stored_id").isNotNull().alias("resolved")))


ENDPOINT_RESOLUTION_SQL = TRANSFER_SQL_PRELUDE + """
SELECT s.record_id, replace(s.slot, '_name', '') AS side, s.identity AS person_identity, idx.stored_id,
       idx.stored_id IS NOT NULL AS resolved
FROM slots s LEFT JOIN idx USING (graph_name, identity) WHERE s.label = 'person'
"""


def route_by_graph(spark: SparkSession, root: str) -> DataFrame:
    """Load each accepted record's vertices and edges into its own graph's partitions, where equal vertices of two
    graphs stay apart. Per graph and label: records in that graph and distinct vertices.

    The store is new and holds each shared vertex once, so its rows are counted as they stand."""
    store = GraphStore(job_dir(spark, "route_by_graph"))
    T.load_transfers(spark, T.transfer_records(spark, root), None, store)
    records = T.summary_in(spark, store).where("status = 'loaded'").groupBy("graph_name").agg(F.count(F.lit(1)).alias("records"))
    vertices = (store.read(spark, "vertices").where(F.col("label").isin(*T.SHARED_SCHEMAS))
                .groupBy("graph_name", "label").agg(F.count(F.lit(1)).alias("vertices")))
    return vertices.join(records, "graph_name").select("graph_name", "label", "records", "vertices")


ROUTE_BY_GRAPH_SQL = TRANSFER_SQL_PRELUDE + """
SELECT graph_name, label, count(DISTINCT record_id) AS records, count(DISTINCT identity) AS vertices
FROM uses GROUP BY graph_name, label
"""


def transfer_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    """Load the records as an increment to the stored graph: only vertices that are not stored are inserted,
    all edges are appended, new identities join the index and rejects are kept. Per shared vertex of the
    accepted records: whether it was stored, how many records use it, and which record first does."""
    store = GraphStore(job_dir(spark, "transfer_merge"))
    merged = T.load_transfers(spark, T.transfer_records(spark, root), read_table(spark, root, "identity_index"), store,
                              stored_vertices=read_table(spark, root, "graph_vertices"))
    return merged.identities.select("graph_name", "label", "identity", F.col("stored_id").isNotNull().alias("stored"),
                               "records", "first_record_id")


TRANSFER_INCREMENTAL_MERGE_SQL = TRANSFER_SQL_PRELUDE + """,
counts AS (SELECT graph_name, identity, count(DISTINCT record_id) AS records FROM uses GROUP BY ALL)
SELECT f.graph_name, f.label, f.identity, idx.stored_id IS NOT NULL AS stored, c.records, f.first_record_id
FROM firsts f JOIN counts c USING (graph_name, identity) LEFT JOIN idx USING (graph_name, identity)
"""


def transfer_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write rejected records with every reason, in their source schema, so they can be replayed once fixed."""
    records = T.transfer_records(spark, root)
    folder = f"{job_dir(spark, 'transfer_rejects')}/rejects"
    T.rejects_of(T.transfer_subgraphs(records), [c for c in records.columns if c not in BATCH_COLUMNS]).write.parquet(folder)
    return spark.read.parquet(folder).select("record_id", "batch_id", "reasons", "SenderFirstName", "AmountSent")


def _sql_reasons() -> str:
    items = ["CASE WHEN coalesce(transition_name, '') <> 'transfer' THEN 'no_mapping' END",
             "CASE WHEN coalesce(graph_name, '') = '' THEN 'no_graph' END"]
    items += [f"CASE WHEN coalesce({c}, '') = '' THEN 'missing:{c}' END" for c in T.MAPPED_TEXT]
    items.append("CASE WHEN AmountSent IS NULL THEN 'missing:AmountSent' END")
    return "list_filter([" + ", ".join(items) + "], lambda x: x IS NOT NULL)"


TRANSFER_REJECTS_SQL = TRANSFER_SQL_PRELUDE + f"""
SELECT record_id, batch_id, {_sql_reasons()} AS reasons, SenderFirstName, AmountSent
FROM judged WHERE NOT ok
"""


# --------------------------------------------------------------------------------------------
# Dry runs and gates


def transfer_subgraph_dump(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: every good record's subgraph as one JSON document; no identity lookup, no writes
    to a graph. Returns one summary row per document, read from what was written."""
    sub = T.transfer_subgraphs(T.any_copy_transfers(spark, root), with_batches=False)
    folder = f"{job_dir(spark, 'transfer_subgraph_dump')}/documents"
    dump_subgraphs(subgraph_documents(sub, T.TRANSFER), folder)

    def person(side: str) -> Column:
        return F.filter("newVertices", lambda v: v["slot"] == f"{side}_name")[0]["identity"].alias(f"{side}_person_identity")

    return read_documents(spark, folder).select(
        "record_id", F.size("newVertices").alias("new_vertices"), F.size("edges").alias("edges"), person("sender"), person("receiver"))


TRANSFER_SUBGRAPH_DUMP_SQL = f"""
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT record_id, 10 AS new_vertices, 17 AS edges,
       {_sql_identity({"FirstName": "SenderFirstName", "LastName": "SenderLastName"})} AS sender_person_identity,
       {_sql_identity({"FirstName": "ReceiverFirstName", "LastName": "ReceiverLastName"})} AS receiver_person_identity
FROM one WHERE {text_ok(T.MAPPED_TEXT)} AND AmountSent IS NOT NULL
"""


def batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Fail-batch mode: a batch passes only if none of its rows has a fatal mapping error and it
    names a graph. The verdict is reached before anything is written; then the rows of passing batches go
    to the job folder's ``passed`` table and failed batches go whole to ``failed``."""
    rows = read_table(spark, root, "transfers")
    sub = T.transfer_subgraphs(rows, with_batches=False)
    fatal = sub.select("batch_id", (~F.col("_accepted")).alias("fatal"))
    folder = job_dir(spark, "batch_gate")
    gate_batches(fatal, read_table(spark, root, "batches")).write.parquet(f"{folder}/gate")
    gate = spark.read.parquet(f"{folder}/gate")
    for name, part in zip(("passed", "failed"), route_gated(rows, gate)):
        part.write.parquet(f"{folder}/{name}/transfers.parquet")
    return gate


BATCH_GATE_SQL = f"""
SELECT t.batch_id, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({text_ok(T.MAPPED_TEXT)} AND AmountSent IS NOT NULL)) AS fatal_rows,
       (count(*) FILTER (WHERE NOT ({text_ok(T.MAPPED_TEXT)} AND AmountSent IS NOT NULL)) = 0
        AND coalesce(any_value(b.graph_name), '') <> '') AS passed
FROM transfers t LEFT JOIN batches b ON t.batch_id = b.batch_id
GROUP BY t.batch_id
"""


def distinct_party_estimate(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per graph and day of sending: an estimate of distinct sender persons (HyperLogLog++,
    relative standard deviation ``rsd``) and the exact record count."""
    accepted = T.transfer_subgraphs(T.transfer_records(spark, root)).where("_accepted")
    return (accepted.select("graph_name", F.date_from_unix_date(F.floor(F.unix_micros("SentAt") / 86_400_000_000).cast("int")).alias("day"),
                              F.col("sender_name")[0]["identity"].alias("sender"))
            .groupBy("graph_name", "day")
            .agg(F.approx_count_distinct("sender", rsd).alias("senders"), F.count(F.lit(1)).alias("records")))


DISTINCT_PARTY_ESTIMATE_SQL = TRANSFER_SQL_PRELUDE + """
SELECT graph_name, CAST(timezone('UTC', SentAt) AS DATE) AS day,
       count(DISTINCT SenderFirstName || chr(1) || SenderLastName) AS senders, count(*) AS records
FROM judged WHERE ok GROUP BY ALL
"""


def stale_identity_report(spark: SparkSession, root: str) -> DataFrame:
    """Index entries whose stored vertex is gone, and how many accepted records reuse each one."""
    index = read_table(spark, root, "identity_index")
    vertices = read_table(spark, root, "graph_vertices").select("vertex_id")
    stale = index.join(vertices, "vertex_id", "left_anti").select("identity", "vertex_id", "graph_name").distinct()
    records = T.transfer_records(spark, root)
    uses = T.shared_uses(T.transfer_subgraphs(records).where("_accepted"), ["record_id", "graph_name"])
    per_identity = uses.groupBy("graph_name", "identity").agg(F.count(F.lit(1)).alias("affected_records"))
    return (stale.join(per_identity, ["graph_name", "identity"], "left")
            .select("identity", "vertex_id", "graph_name", F.coalesce("affected_records", F.lit(0)).alias("affected_records")))


STALE_IDENTITY_REPORT_SQL = TRANSFER_SQL_PRELUDE + """,
stale AS (SELECT DISTINCT identity, vertex_id, graph_name FROM identity_index i
          WHERE NOT EXISTS (SELECT 1 FROM graph_vertices v WHERE v.vertex_id = i.vertex_id))
SELECT s.identity, s.vertex_id, s.graph_name, count(DISTINCT u.record_id) AS affected_records
FROM stale s LEFT JOIN uses u ON u.graph_name = s.graph_name AND u.identity = s.identity
GROUP BY ALL
"""


# --------------------------------------------------------------------------------------------
# Per-record operators on the transfer mapping


def party_person_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Flat person vertices of both parties, sharing one label; a slot missing a name gives none."""
    sub = T.transfer_subgraphs(T.any_copy_transfers(spark, root), with_batches=False)
    parts = [typed_vertices(sub, slot, ["record_id"]).select("record_id", F.lit(slot).alias("slot"), "FirstName", "LastName", "identity")
             for slot in ("sender_name", "receiver_name")]
    return parts[0].unionByName(parts[1])


PARTY_PERSON_VERTICES_SQL = f"""
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT record_id, 'sender_name' AS slot, SenderFirstName AS FirstName, SenderLastName AS LastName,
       {_sql_identity({"FirstName": "SenderFirstName", "LastName": "SenderLastName"})} AS identity
FROM one WHERE {text_ok(["SenderFirstName", "SenderLastName"])}
UNION ALL
SELECT record_id, 'receiver_name', ReceiverFirstName, ReceiverLastName,
       {_sql_identity({"FirstName": "ReceiverFirstName", "LastName": "ReceiverLastName"})}
FROM one WHERE {text_ok(["ReceiverFirstName", "ReceiverLastName"])}
"""


def content_hash_plain(spark: SparkSession, root: str) -> DataFrame:
    """The plain identity of each party's location, exactly as stored indexes hold it."""
    recs = T.any_copy_transfers(spark, root)
    sides = []
    for side, p in T.SIDES.items():
        fields = {f: F.col(f"{p}{f}") for f in ("StreetAddress", "City", "State", "Country")}
        sides.append(recs.select("record_id", F.lit(side).alias("side"), plain_identity(fields).alias("identity")))
    return sides[0].unionByName(sides[1])


CONTENT_HASH_PLAIN_SQL = f"""
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT record_id, 'sender' AS side, {_sql_identity({f: 'Sender' + f for f in ('StreetAddress', 'City', 'State', 'Country')})} AS identity FROM one
UNION ALL
SELECT record_id, 'receiver', {_sql_identity({f: 'Receiver' + f for f in ('StreetAddress', 'City', 'State', 'Country')})} FROM one
"""


def anchor_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Property-less anchors, one per record and slot, never merged."""
    recs = T.any_copy_transfers(spark, root).select("record_id")
    slots = F.array(*[F.struct(F.lit(s).alias("slot"), F.lit(label).alias("label")) for s, label in (
        ("ingest_entity", "IngestEntity"), ("sys_entity_sender", "SystemEntity"), ("sys_entity_receiver", "SystemEntity"))])
    return (recs.select("record_id", F.inline(slots))
            .withColumn("anchor_id", element_id(F.lit("transfer"), F.col("record_id"), F.col("slot"))))


def transfer_element_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every field violation of every mapped transfer vertex: element, field, code, source value."""
    sub = T.transfer_subgraphs(T.any_copy_transfers(spark, root), with_batches=False)
    return (sub.select("record_id", F.inline("_field_errors"))
            .select("record_id", "element", "field", "code", "value"))


TRANSFER_ELEMENT_VALIDATION_SQL = "WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)\n" + "\nUNION ALL\n".join(
    [f"SELECT record_id, '{side}_{kind}' AS element, '{f}' AS field, 'missing' AS code, {p}{f} AS value FROM one WHERE coalesce({p}{f}, '') = ''"
     for side, p in T.SIDES.items()
     for kind, fs in (("name", ("FirstName", "LastName")), ("id", ("PhoneNumber", "Email")),
                      ("location", ("StreetAddress", "City", "State", "Country")))
     for f in fs]
    + ["SELECT record_id, 'transaction', 'SenderLocalCurrency', 'missing', SenderLocalCurrency FROM one WHERE coalesce(SenderLocalCurrency, '') = ''",
       "SELECT record_id, 'transaction', 'AmountSent', 'missing', CAST(AmountSent AS VARCHAR) FROM one WHERE AmountSent IS NULL"])


def transaction_always_create(spark: SparkSession, root: str) -> DataFrame:
    """Transactions are never merged: equal content still gives one vertex per record."""
    sub = T.transfer_subgraphs(T.any_copy_transfers(spark, root), with_batches=False)
    tx = typed_vertices(sub, "transaction", ["record_id"], only_valid=False)
    tx = tx.where(F.col("AmountSent").isNotNull() & F.col("SenderLocalCurrency").isNotNull())
    return (tx.groupBy(F.col("SenderLocalCurrency").alias("currency"), F.col("AmountSent").alias("amount"),
                       F.col("SenderService").alias("service"))
            .agg(F.count_distinct("record_id").alias("records"), F.count(F.lit(1)).alias("vertices")))


TRANSACTION_ALWAYS_CREATE_SQL = """
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT SenderLocalCurrency AS currency, AmountSent AS amount,
       CASE WHEN coalesce(SenderService, '') = '' THEN 'FakeMoneyService' ELSE SenderService END AS service,
       count(DISTINCT record_id) AS records, count(*) AS vertices
FROM one WHERE AmountSent IS NOT NULL AND coalesce(SenderLocalCurrency, '') <> ''
GROUP BY ALL
"""


def transaction_schema_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Unmapped or missing transaction fields take their target schema's defaults."""
    from graphloom.mapping import Mapping, Prop, VertexSlot, target_field, target_schema
    from graphloom.operators.subgraph import build_subgraphs

    schema = target_schema(*T.TRANSACTION.fields, target_field("Channel", default="unknown"))
    mapping = Mapping("transaction_defaults", vertices=(VertexSlot(
        "transaction", "transaction", schema=schema, always_create=True,
        props=(Prop("SenderLocalCurrency", "SenderLocalCurrency"), Prop("AmountSent", "AmountSent"),
               Prop("SenderService", "SenderService"))),))
    recs = T.any_copy_transfers(spark, root)
    sub = build_subgraphs(recs, mapping, keep=["record_id", "SenderService"])
    tx = F.col("transaction")[0]["props"]
    return sub.select("record_id", tx["SenderService"].alias("service"), tx["Channel"].alias("channel"),
                      blank(F.col("SenderService")).alias("defaulted"))


TRANSACTION_SCHEMA_DEFAULTS_SQL = """
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT record_id, CASE WHEN coalesce(SenderService, '') = '' THEN 'FakeMoneyService' ELSE SenderService END AS service,
       'unknown' AS channel, coalesce(SenderService, '') = '' AS defaulted
FROM one
"""


def timestamp_millis_cut(spark: SparkSession, root: str) -> DataFrame:
    """Sending times cut to whole milliseconds, with the microseconds removed."""
    recs = T.any_copy_transfers(spark, root)
    return recs.select("record_id", normalize_timestamp(F.col("SentAt")).alias("sent_at"),
                       dropped_micros(F.col("SentAt")).alias("dropped_micros"))


TIMESTAMP_MILLIS_CUT_SQL = """
WITH one AS (SELECT * FROM transfers QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
SELECT record_id, date_trunc('millisecond', SentAt) AS sent_at, CAST(epoch_us(SentAt) % 1000 AS INT) AS dropped_micros FROM one
"""


def tenant_default_from_attributes(spark: SparkSession, root: str) -> DataFrame:
    """A property default taken from the batch's attributes rather than the record."""
    recs = owned_records(read_table(spark, root, "transfers").select("record_id", "batch_id"),
                         read_table(spark, root, "batches"))
    return recs.select("record_id", "batch_id",
                       default_from_attributes(F.col("attributes"), "tenant", "default").alias("tenant"),
                       F.try_element_at("attributes", F.lit("ingest.channel")).alias("channel"))


TENANT_DEFAULT_FROM_ATTRIBUTES_SQL = """
WITH owned AS (
  SELECT t.record_id, t.batch_id, b.attributes FROM transfers t LEFT JOIN batches b ON t.batch_id = b.batch_id
  QUALIFY row_number() OVER (PARTITION BY t.record_id ORDER BY b.arrived_at NULLS LAST, t.batch_id) = 1)
SELECT record_id, batch_id,
       CASE WHEN coalesce(attributes['tenant'], '') = '' THEN 'default' ELSE attributes['tenant'] END AS tenant,
       attributes['ingest.channel'] AS channel
FROM owned
"""


def batch_context(spark: SparkSession, root: str) -> DataFrame:
    """Each (record, batch) with the batch's attributes and the record's position in it."""
    return with_batch_context(read_table(spark, root, "transfers"), read_table(spark, root, "batches"))


BATCH_CONTEXT_SQL = """
WITH pairs AS (SELECT DISTINCT record_id, batch_id FROM transfers)
SELECT p.record_id, p.batch_id, b.graph_name, b.transition_name, b.attributes,
       CAST(row_number() OVER (PARTITION BY p.batch_id ORDER BY p.record_id) - 1 AS INT) AS position
FROM pairs p LEFT JOIN batches b ON p.batch_id = b.batch_id
"""


DEFAULT_COMPUTED = {
    "corridor": "concat_ws('->', SenderCountry, ReceiverCountry)",
    "amount_band": "CASE WHEN AmountSent IS NULL THEN NULL WHEN AmountSent < 100 THEN 'small' "
                   "WHEN AmountSent < 10000 THEN 'medium' ELSE 'large' END",
    "channel": "try_element_at(attributes, 'ingest.channel')",
    "source_file": "try_element_at(attributes, 'filename')",
}


def computed_property(spark: SparkSession, root: str, expressions: dict[str, str] | None = None) -> DataFrame:
    """Properties derived from user expressions (Spark SQL) over the record and its batch
    attributes, evaluated as ordinary columns."""
    from graphloom.functions.properties import computed_property as expr

    recs = T.transfer_records(spark, root, BATCH_COLUMNS)
    exprs = expressions or DEFAULT_COMPUTED
    return recs.select("record_id", "batch_id", *[expr(e).alias(name) for name, e in exprs.items()])


def custom_writer_hook(spark: SparkSession, root: str, writer=None) -> DataFrame:
    """Hand each accepted record's subgraph to writer code, keep every response, and add the vertices of
    those with a result to the identity index."""
    from graphloom.operators.writer_hook import acknowledge_writer, index_feed, write_with

    store = GraphStore(job_dir(spark, "custom_writer"))
    sub = T.transfer_subgraphs(T.transfer_records(spark, root))
    docs = subgraph_documents(sub, T.TRANSFER, ("record_id", "graph_name", "batch_id"))
    write_with(docs, writer or acknowledge_writer).write.parquet(f"{store.root}/responses")
    responses = spark.read.parquet(f"{store.root}/responses")
    store.update_identity_index(index_feed(responses))
    store.commit(spark)
    return responses


__all__ = [n for n in dir() if not n.startswith("_")]
