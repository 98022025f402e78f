"""Money-transfer records into a payments graph.

Per record, for each party (sender, receiver): a ``person``, an ``identifier`` (phone, email) and a
``location``, all shared across records by content identity, and a ``SystemEntity`` anchor. Plus an
always-created ``transaction`` and an ``IngestEntity`` that is ``added`` to the other nine vertices:
10 vertices and 17 edges per accepted record.

A record belongs to its earliest batch (arrival, then batch id). It is rejected as a whole when its
batch names no graph or another mapping, when a mapped text field is null or empty, or when the
amount is null.

Plan shape: one shuffle on ``record_id`` to pick each record's owning batch; the mapping itself is a
narrow projection; shared vertices meet in one aggregation on ``(graph_name, identity)`` that is
combined map-side, so hot parties cost one partial row per task; the identity index joins on that
same key after being reduced to one row per key.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from graphloom.functions.identity import plain_identity
from graphloom.functions.ids import run_instant
from graphloom.mapping import EdgeRule, Mapping, Prop, VertexSlot, target_field, target_schema
from graphloom.operators.identity import assign_dense_ids, lookup_split_hot, resolve_existing
from graphloom.operators.subgraph import build_subgraphs, reasons_of, vertices_of
from graphloom.session import job_dir, stored
from graphloom.sources.feeds import BATCH_COLUMNS, LOAD_COLUMNS, batch_reasons, distinct_records, owned_records_in_place, read_table
from graphloom.sources.sinks import GraphStore, counts_of, with_counts

PERSON = target_schema(target_field("FirstName"), target_field("LastName"))
IDENTIFIER = target_schema(target_field("PhoneNumber"), target_field("Email"))
LOCATION = target_schema(target_field("StreetAddress"), target_field("City"), target_field("State"), target_field("Country"))
TRANSACTION = target_schema(
    target_field("SenderLocalCurrency"),
    target_field("AmountSent", DoubleType()),
    target_field("SenderService", StringType(), default="FakeMoneyService"),
)

SIDES = {"sender": "Sender", "receiver": "Receiver"}
SHARED_SLOTS = {  # slot -> label, in slot order
    "sender_name": "person", "sender_id": "identifier", "sender_location": "location",
    "receiver_name": "person", "receiver_id": "identifier", "receiver_location": "location",
}
SHARED_SCHEMAS = {"person": PERSON, "identifier": IDENTIFIER, "location": LOCATION}
PER_RECORD_SLOTS = ["sys_entity_sender", "sys_entity_receiver", "transaction", "ingest_entity"]
# Source fields whose absence rejects a record, in source-column order.
MAPPED_TEXT = [f"{p}{f}" for p in ("Sender", "Receiver")
               for f in ("FirstName", "LastName", "StreetAddress", "City", "State", "Country", "PhoneNumber", "Email")]
MAPPED_TEXT.append("SenderLocalCurrency")


def _party(side: str) -> list[VertexSlot]:
    p = SIDES[side]
    return [
        VertexSlot(f"{side}_name", "person", schema=PERSON,
                   props=(Prop("FirstName", f"{p}FirstName"), Prop("LastName", f"{p}LastName"))),
        VertexSlot(f"{side}_id", "identifier", schema=IDENTIFIER,
                   props=(Prop("PhoneNumber", f"{p}PhoneNumber"), Prop("Email", f"{p}Email"))),
        VertexSlot(f"{side}_location", "location", schema=LOCATION,
                   props=tuple(Prop(f, f"{p}{f}") for f in ("StreetAddress", "City", "State", "Country"))),
        VertexSlot(f"sys_entity_{side}", "SystemEntity", always_create=True),
    ]


def _party_edges(side: str) -> list[EdgeRule]:
    return [EdgeRule("names", f"{side}_name", f"sys_entity_{side}"),
            EdgeRule("identifies", f"{side}_id", f"sys_entity_{side}"),
            EdgeRule("locates", f"{side}_location", f"sys_entity_{side}")]


TRANSFER = Mapping(
    name="transfer",
    description="Money transfers: parties with names, identifiers and locations, and the transaction.",
    vertices=(
        *_party("sender"), *_party("receiver"),
        VertexSlot("transaction", "transaction", schema=TRANSACTION, always_create=True,
                   props=(Prop("SenderLocalCurrency", "SenderLocalCurrency"), Prop("AmountSent", "AmountSent"),
                          Prop("SenderService", "SenderService", default="FakeMoneyService"))),
        VertexSlot("ingest_entity", "IngestEntity", always_create=True),
    ),
    edges=(
        *_party_edges("sender"), *_party_edges("receiver"),
        EdgeRule("sent", "sys_entity_sender", "transaction"),
        EdgeRule("received", "transaction", "sys_entity_receiver"),
        *[EdgeRule("added", "ingest_entity", s) for s in (
            "sender_name", "sender_id", "sender_location", "sys_entity_sender",
            "receiver_name", "receiver_id", "receiver_location", "sys_entity_receiver", "transaction")],
    ),
)

RECORD_ORDER = ["arrived_at", "batch_id", "record_id"]


def record_order() -> Column:
    """First-wins order among accepted records: batch arrival, then batch id, then record id."""
    return F.struct(*[F.col(c) for c in RECORD_ORDER])


# --------------------------------------------------------------------------------------------
# Building blocks


def transfer_records(spark: SparkSession, root: str, context: list[str] = LOAD_COLUMNS) -> DataFrame:
    """Each transfer record once, in its earliest batch, with that batch's ``context``."""
    return owned_records_in_place(read_table(spark, root, "transfers"), read_table(spark, root, "batches"), context=context)


def any_copy_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Each transfer record once; batches are not consulted."""
    return distinct_records(read_table(spark, root, "transfers"))


def transfer_subgraphs(records: DataFrame, with_batches: bool = True, mode: str = "plain") -> DataFrame:
    """Apply :data:`TRANSFER` to every record; one narrow projection."""
    reasons = batch_reasons("transfer") if with_batches else None
    return build_subgraphs(records, TRANSFER, keep=records.columns, reasons=reasons, mode=mode)


def shared_slot_rows(sub: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (record, shared slot) of valid vertices: slot, label, identity, properties."""
    vs = vertices_of(sub, TRANSFER, keep)
    return vs.where(F.col("slot").isin(*SHARED_SLOTS))


def _shared_structs() -> list[tuple[Column, Column]]:
    """(valid, vertex struct) of each shared slot, in slot order, by plain column access. Properties stay typed, in
    one struct per label."""
    parts = []
    for slot, label in SHARED_SLOTS.items():
        e = F.col(slot)[0]
        typed = [(e["props"] if other == label else F.lit(None)).cast(nullable(schema)).alias(other) for other, schema in SHARED_SCHEMAS.items()]
        parts.append((e["present"] & e["valid"], F.struct(e["identity"].alias("identity"), F.lit(label).alias("label"), *typed)))
    return parts


def _identified(slot: str, schema: StructType) -> Column:
    """A shared slot with its identity, which is made from all its properties. Hashes hardly compress, so making them
    again is cheaper than keeping them."""
    e = F.col(slot)[0]
    identity = plain_identity({name: e["props"][name] for name in schema.names})
    return F.when(F.col(slot).isNotNull(), F.array(F.struct(e["present"].alias("present"), e["valid"].alias("valid"), e["props"].alias("props"), identity.alias("identity"))))


def nullable(schema: StructType) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in schema.fields])


def shared_uses(sub: DataFrame, keep: list[str]) -> DataFrame:
    """One row per record and distinct shared vertex: equal vertices of one record merge. The
    merge happens inside the row, so it costs no shuffle."""
    return sub.select(*keep, F.inline(first_per_identity(_shared_structs())))


def first_per_identity(parts: list[tuple[Column, Column]]) -> Column:
    """The valid vertices, keeping the first of each identity in slot order."""
    kept = []
    for k, (ok, v) in enumerate(parts):
        earlier = [pv["identity"] == v["identity"] for pok, pv in parts[:k]]
        seen = F.lit(False)
        for (pok, _), same in zip(parts[:k], earlier):
            seen = seen | (pok & same)
        one = F.array(v)
        kept.append(F.when(ok & ~seen, one).otherwise(F.slice(one, 1, 0)))
    return F.concat(*kept)


def _distinct_shared_in_record() -> Column:
    ids = [F.col(s)[0]["identity"] for s in SHARED_SLOTS]
    return F.size(F.array_distinct(F.array(*ids))).cast("int")


@dataclass
class TransferPlan:
    """What one transfer load found out and wrote."""

    identities: DataFrame   # per (graph_name, identity): label, first record and its order, uses, stored_id
    summary: DataFrame      # per record: status, new_vertices, reused_vertices, edges
    next_id: int            # first free vertex id after the load


def reject_reasons() -> Column:
    """Batch reasons first, then each missing mapped field once, in source-column order."""
    batch = F.filter(F.col("_failures"), lambda r: r.isin("no_mapping", "no_graph"))
    return F.concat(batch, F.array_distinct(reasons_of()))


def rejects_of(sub: DataFrame, source_columns: list[str]) -> DataFrame:
    """Rejected records in their source schema plus reasons."""
    return sub.where(~F.col("_accepted")).select(*source_columns, reject_reasons().alias("reasons"))


# --------------------------------------------------------------------------------------------
# The load job

SUMMARY = ["record_id", "batch_id", "graph_name", "status", "new_vertices", "reused_vertices", "edges"]
#: An edge's id is that of its record's IngestEntity, which no other record has, times this, plus its rule.
EDGES_PER_RECORD = 32


def load_transfers(spark: SparkSession, records: DataFrame, index: DataFrame | None, store: GraphStore,
                   run_at: _dt.datetime | str | None = None, stored_vertices: DataFrame | None = None,
                   next_id: int | None = None, first_id: int | None = None, rejects: str = "rejects",
                   also: dict[str, DataFrame] | None = None) -> TransferPlan:
    """Load transfer records into ``store``: typed vertex tables per label, edges, new identity index entries,
    rejects, receipts and a summary with its counts per batch. A rerun replaces the load and adds nothing.

    New vertex ids continue after the largest id of the index (and of ``stored_vertices``), or from
    ``next_id`` when the caller keeps that mark; shared vertices are numbered in (graph, identity) order, the
    others by record id. The ids of a record's six shared vertices are brought back to one row per record, in
    which all its edges are then built.

    A load that goes on from others gives ``first_id``, the first id that they could assign: it then also writes the
    ``first_uses`` of vertices created since. Tables in ``also`` are committed together with the load."""
    store = replace(store, attempt=uuid.uuid4().hex)
    at = F.lit(run_instant(run_at)).cast("timestamp")
    source = [c for c in records.columns if c not in BATCH_COLUMNS]
    rejected = F.when(~F.col("_accepted"), F.struct(*source, reject_reasons().alias("reasons"))).alias("rejected")
    ok, slots = F.col("_accepted"), [*SHARED_SLOTS, "transaction"]
    kept = [F.when(ok, F.array(F.struct(*[F.col(s)[0][part].alias(part) for part in ("present", "valid", "props")]))).alias(s) for s in slots]
    # Every write below reads this; what no write needs, such as candidate edges, is never built.
    sub = stored(transfer_subgraphs(records).select("record_id", "batch_id", "graph_name", "arrived_at", "_accepted", *kept, rejected), "transfer_rows")
    sub = sub.withColumns({s: _identified(s, SHARED_SCHEMAS[label]) for s, label in SHARED_SLOTS.items()})
    identities = stored(identities_of(sub, index), "identities")

    if next_id is None:
        tables = [t for t in (index, stored_vertices) if t is not None]
        next_id = max([t.agg(F.max("vertex_id")).first()[0] or 0 for t in tables], default=0) + 1
    made = assign_dense_ids(identities.where("stored_id is null"), ["graph_name", "identity"], "vertex_id", next_id)
    next_id += made.count()
    ids = (made.withColumn("created", F.lit(True))
           .unionByName(identities.where("stored_id is not null").withColumn("vertex_id", F.col("stored_id")).withColumn("created", F.lit(False))))

    # Six ids per record, each looked up once, then one row per record.
    earlier = [F.col(s)[0]["identity"] for s in SHARED_SLOTS]
    uses = F.array(*[F.struct(F.lit(k).cast("byte").alias("slot"), F.unhex(e).alias("identity"), (e.isin(*earlier[:k]) if k else F.lit(False)).alias("again"))
                     for k, e in enumerate(earlier)])
    found = stored(lookup_split_hot(sub.where("_accepted").select("record_id", "batch_id", "graph_name", F.inline(uses)),
                                    ids.select("graph_name", F.unhex("identity").alias("identity"), "label", "vertex_id", "created", "first_record_id", "records"),
                                    ["graph_name", "identity"], "records"), "shared_ids")
    linked = found.groupBy("record_id", "batch_id", "graph_name").agg(*[F.max(F.when(F.col("slot") == k, F.col("vertex_id"))).alias(s) for k, s in enumerate(SHARED_SLOTS)])
    linked = assign_dense_ids(linked, ["record_id"], "number", 0)
    own = [(F.lit(next_id) + F.col("number") * len(PER_RECORD_SLOTS) + k).cast("long").alias(s) for k, s in enumerate(PER_RECORD_SLOTS)]
    linked = linked.select("record_id", "batch_id", "graph_name", *SHARED_SLOTS, *own)

    store.write_vertices(_new_shared(ids, at).unionByName(_new_per_record(linked, sub, at), allowMissingColumns=True))
    edges = F.array(*[F.struct((F.col("ingest_entity") * EDGES_PER_RECORD + k).alias("edge_id"), F.col(e.src).alias("src_id"), F.col(e.dst).alias("dst_id"),
                               F.lit(e.label).alias("label")) for k, e in enumerate(TRANSFER.edges)])
    store.write_edges(linked.select("record_id", "batch_id", "graph_name", F.inline(edges)).withColumn("properties", F.create_map().cast("map<string,string>")))
    store.update_identity_index(ids.where("created").select("identity", "vertex_id", "graph_name", "batch_id"))
    store.write_table(sub.where("not _accepted").select("rejected.*"), rejects)
    first = F.col("created") & (F.col("first_record_id") == F.col("record_id"))
    store.write_table(found.where("not again").select("record_id", F.lower(F.hex("identity")).alias("identity"), "label", first.alias("created"), "vertex_id", "graph_name", "batch_id"), "receipts", fmt="json")
    next_id += linked.count() * len(PER_RECORD_SLOTS)
    counted = summary_of(sub, identities).withColumns({"rejected": (F.col("status") == "rejected").cast("long"), "new_vertices": F.col("new_vertices").cast("long"), "edges": F.col("edges").cast("long")})
    store.write_table(with_counts(counted, "batch_id", COUNTS), "summary")
    store.write_table(spark.createDataFrame([(next_id,)], "next_id long"), "id_marks")
    if first_id is not None:
        created = identities.where((F.col("stored_id") >= first_id) | F.col("stored_id").isNull())
        store.write_table(created.select("graph_name", "identity", "arrived_at", "batch_id", F.col("first_record_id").alias("record_id")), "first_uses")
    for name, table in (also or {}).items():
        store.write_table(table, name)
    store.commit(spark)
    return TransferPlan(identities, summary_in(spark, store).where(F.col("epoch") == store.epoch).select(*SUMMARY), next_id)


#: What the tasks that write the summary count per batch.
COUNTS = ["rejected", "new_vertices", "edges"]


def summary_in(spark: SparkSession, store: GraphStore) -> DataFrame:
    """One row per record that the store's loads took in."""
    rows = store.read(spark, "summary").where("counted is null")
    return rows.withColumns({c: F.col(c).cast("int") for c in ("new_vertices", "edges")}).select(*SUMMARY, "epoch")


def metrics_in(spark: SparkSession, store: GraphStore, by: str = "batch_id") -> DataFrame:
    """Records, rejected, new_vertices and edges per batch (or per ``epoch``), as counted while writing."""
    return counts_of(store.read(spark, "summary"), by, COUNTS)


def _new_shared(ids: DataFrame, at: Column) -> DataFrame:
    return ids.where("created").select("vertex_id", "label", "graph_name", "identity", F.lit(None).cast("long").alias("record_id"), F.lit(None).cast("string").alias("slot"),
                                       F.lit(0).alias("pos"), "batch_id", at.alias("created_at"), *SHARED_SCHEMAS)


def _new_per_record(linked: DataFrame, sub: DataFrame, at: Column) -> DataFrame:
    """The vertices that every record has for itself; only the transaction has properties."""
    props = sub.where("_accepted").select("record_id", F.col("transaction")[0]["props"].alias("_transaction"))
    rows = linked.join(props, "record_id")
    labels = {s.slot: s.label for s in TRANSFER.vertices}
    kind = nullable(TRANSACTION)
    each = F.array(*[F.struct(F.col(s).alias("vertex_id"), F.lit(labels[s]).alias("label"), F.lit(s).alias("slot"),
                              (F.col("_transaction") if s == "transaction" else F.lit(None)).cast(kind).alias("_props")) for s in PER_RECORD_SLOTS])
    return rows.select("record_id", "batch_id", "graph_name", F.inline(each)).select(
        "vertex_id", "label", "graph_name", F.lit(None).cast("string").alias("identity"), "record_id", "slot", F.lit(0).alias("pos"), "batch_id", at.alias("created_at"),
        F.col("_props").alias("transaction"))


def identities_of(sub: DataFrame, index: DataFrame | None) -> DataFrame:
    """Per (graph, identity) of the accepted records: label, typed properties, first record and its batch, number of
    records using it, and the stored id when the index has it."""
    uses = shared_uses(sub.where("_accepted"), ["record_id", "batch_id", "graph_name", "arrived_at"])
    # Hashes travel as bytes, and the order that decides the first use is also its payload.
    firsts = (uses.groupBy("graph_name", F.unhex("identity").alias("identity"))
              .agg(F.min(F.struct(*RECORD_ORDER, "label", *SHARED_SCHEMAS)).alias("_first"), F.count(F.lit(1)).alias("records")))
    firsts = firsts.select("graph_name", F.lower(F.hex("identity")).alias("identity"), "_first.*", "records")
    return resolve_existing(firsts.withColumnRenamed("record_id", "first_record_id"), index)


def summary_of(sub: DataFrame, identities: DataFrame) -> DataFrame:
    """Per record: status, vertices it created, shared vertices it reused, edges."""
    new_by_record = (identities.where("stored_id is null")
                     .groupBy(F.col("first_record_id").alias("record_id")).agg(F.count(F.lit(1)).alias("_new")))
    ok, new = F.col("_accepted"), F.coalesce("_new", F.lit(0))
    return (sub.select("record_id", "batch_id", "graph_name", "_accepted", _distinct_shared_in_record().alias("_shared"))
            .join(new_by_record, "record_id", "left")
            .select("record_id", "batch_id", "graph_name", F.when(ok, F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
                    F.when(ok, new + len(PER_RECORD_SLOTS)).otherwise(0).cast("int").alias("new_vertices"),
                    F.when(ok, F.col("_shared") - new).otherwise(0).cast("int").alias("reused_vertices"),
                    F.when(ok, len(TRANSFER.edges)).otherwise(0).cast("int").alias("edges")))


def load_store(spark: SparkSession, root: str, run_at: str = "2026-03-01T00:00:00+00:00", job: str = "transfer_load") -> GraphStore:
    """Load the transfer feed under ``root``, as it is now, into a new store."""
    store = GraphStore(job_dir(spark, job))
    load_transfers(spark, transfer_records(spark, root), read_table(spark, root, "identity_index"), store, run_at=run_at)
    return store
