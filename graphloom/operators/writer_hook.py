"""Replace the graph write with user code that receives each record's subgraph.

``write_with`` runs the writer once per Arrow batch inside the executors (``mapInPandas``): a setup
hook runs once per task, and the writer returns one response per subgraph. Responses that carry a
``result`` feed the identity index; the others mark their record as an error. Writers must be
idempotent, since a task can be retried.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "record_id long, graph_name string, batch_id long, ok boolean, response string, result string"


def acknowledge_writer(doc: dict) -> dict:
    """A writer that accepts every subgraph and answers with a vertex id for each identity it received."""
    identities = {v["identity"] for v in doc.get("newVertices", []) if v.get("identity")}
    return {"status": "stored", "result": json.dumps({i: int(i[:15], 16) for i in sorted(identities)})}


def write_with(documents: DataFrame, writer: Callable[[dict], dict], setup: Callable[[], None] | None = None) -> DataFrame:
    """Hand every subgraph document to ``writer``; keep every response.

    ``documents`` needs ``record_id``, ``graph_name``, ``batch_id`` and the document columns."""
    doc_cols = [c for c in documents.columns if c not in ("record_id", "graph_name", "batch_id")]
    framed = documents.select("record_id", "graph_name", "batch_id", F.to_json(F.struct(*doc_cols)).alias("_doc"))

    def run(batches: Iterator) -> Iterator:
        import pandas as pd

        if setup is not None:
            setup()
        for pdf in batches:
            out = []
            for rid, graph, batch, doc in zip(pdf["record_id"], pdf["graph_name"], pdf["batch_id"], pdf["_doc"]):
                try:
                    resp = writer(json.loads(doc)) or {}
                except Exception as exc:  # the writer's own failure is a response, not a job failure
                    resp = {"error": str(exc)}
                result = resp.get("result")
                out.append((rid, graph, batch, result is not None, json.dumps(resp, sort_keys=True), result))
            yield pd.DataFrame(out, columns=["record_id", "graph_name", "batch_id", "ok", "response", "result"])

    return framed.mapInPandas(run, RESPONSE_SCHEMA)


def index_feed(responses: DataFrame) -> DataFrame:
    """Identity index entries from the responses with a result, a JSON object of vertex ids by identity.
    Where writers gave an identity several ids, the smallest is kept."""
    named = responses.where("ok").select(
        "graph_name", "batch_id", F.explode(F.from_json("result", "map<string,long>")).alias("identity", "vertex_id"))
    return (named.groupBy("graph_name", "identity")
            .agg(F.min(F.struct("vertex_id", "batch_id")).alias("first")).select("graph_name", "identity", "first.*"))
