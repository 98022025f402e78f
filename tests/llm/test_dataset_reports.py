"""Mixing, the manifest and the filter audit against plain Python, on small rows made up for the tests."""

import hashlib
import random
import re
import zlib
from itertools import permutations

import pytest

from graphloom.llm import filter_audit, manifest, mixing

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, weight string, place long, size long, part string, mask int"


def _rows():
    draw = random.Random(5)
    rows = []
    for i in range(150):
        text = " ".join(draw.choice(("One", "two", "three", "four", "five #5", "six\n", "é")) + str(draw.randrange(12)) for _ in range(draw.choice((3, 60, 90))))
        rows.append((i, text, draw.choice(("en", None)), "a" if i % 3 else draw.choice(("b", "é", "z", "", None)), len(text)))
    rows += [(200 + i, rows[7][1], "en", "a", None) for i in range(9)]  # copies
    rows += [(300, "w " * 9000, None, "b", 18000), (301, None, "en", "alone", None), (302, "", "en", None, 0), rows[7], rows[7], (None, rows[7][1], "en", "b", 1), (None, "no id", None, None, None)]
    return rows


ROWS = _rows()


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns have names that the operators use themselves.
    return spark.createDataFrame([(*r, "x", "x", -1, -1, "x", -1) for r in ROWS], SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_source():
    found = {}
    for r in ROWS:
        found.setdefault(r[3], []).append(r)
    return {s: found[s] for s in sorted(found, key=lambda s: (s is None, (s or "").encode()))}


def test_mix_meets_its_targets_to_a_packet(docs, no_docs):
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = {s: sum(size(r[1]) for r in rows) for s, rows in _by_source().items()}
    weights = {s: k % 3 + 1 for k, s in enumerate(sizes)}
    targets, left, open_sources = {}, sum(sizes.values()), set(sizes)
    while full := {s for s in open_sources if left * weights[s] / sum(weights[x] for x in open_sources) > 3 * sizes[s]}:
        targets |= {s: 3 * sizes[s] for s in full}
        left, open_sources = left - sum(3 * sizes[s] for s in full), open_sources - full
    targets |= {s: left * weights[s] / sum(weights[x] for x in open_sources) for s in open_sources}
    assert 1 < len(open_sources) < len(sizes)

    mix = lambda: mixing.mix_sources(docs, mixing.repeating_weights(docs), quantum=20).collect()
    rows = mix()
    assert sorted(((r.doc_id, r.source, r["size"]) for r in rows), key=str) == sorted(((r[0], r[3], size(r[1])) for r in ROWS), key=str)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source]) and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 20 * len(sizes) for s in sizes)
    assert sum(sizes.values()) - 20 <= sum(taken.values()) <= sum(sizes.values())
    assert sorted(map(str, rows)) == sorted(map(str, mix()))
    assert mixing.mix_sources(no_docs, mixing.repeating_weights(no_docs)).count() == 0
    assert [r.taken for r in mixing.mix_sources(docs.where("doc_id = 301"), mixing.repeating_weights(docs)).collect()] == [0]


def test_documents_come_in_shares_of_the_weights_at_any_time(docs):
    two = docs.where("source in ('a', 'z')")
    rows = sorted(mixing.mix_sources(two, mixing.repeating_weights(two)).collect(), key=lambda r: r.first_finish)
    seen, largest = {"a": 0, "z": 0}, max(r["size"] for r in rows)
    for r in rows:
        seen[r.source] += r["size"]
        assert abs(seen["a"] - seen["z"] / 2) <= largest
        if seen[r.source] == r.source_size:
            break
    assert min(seen.values()) > 100


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, source, lang, n_chars, text):
    return _h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(leaves, arity):
    """The root, and per leaf the slot and the siblings on each level."""
    nodes, proofs, at = list(leaves), [[] for _ in leaves], list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // arity * arity :][:arity]
            proofs[i].append((place % arity, [x for k, x in enumerate(run) if k != place % arity]))
        nodes, at = [_h(*nodes[k : k + arity]) for k in range(0, len(nodes), arity)], [place // arity for place in at]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_a_tree_built_in_memory(docs, no_docs, arity):
    want, tops = {}, []
    sources = sorted(_by_source().items(), key=lambda x: (x[0] is not None, (x[0] or "").encode()))
    for source, rows in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, _leaf(r[0], r[3], r[2], r[4], r[1])) for r in rows))
        subroot, proofs = _tree([x[2] for x in leaves], arity)
        tops.append((subroot, [x[2] for x in leaves], proofs))
    root, above = _tree([t[0] for t in tops], arity)
    want = sorted((leaf, subroot, root, str(proof + more)) for (subroot, leaves, proofs), more in zip(tops, above) for leaf, proof in zip(leaves, proofs))
    built = manifest.build_manifest(docs.select("doc_id", "source", manifest.leaf_digest().alias("leaf")), arity)
    got = built.withColumn("folded", manifest.folded(built.leaf, built.proof)).collect()
    assert sorted((r.leaf, r.subroot, r.root, str([(p.slot, p.others) for p in r.proof])) for r in got) == want
    assert {r.folded for r in got} == {root}
    assert manifest.build_manifest(no_docs.selectExpr("doc_id", "source", "text leaf"), arity).count() == 0


def test_changed_rows_are_found(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = manifest.verified_documents(spark, str(tmp_path)).collect()
    changed = {_leaf(*(r[k] for k in (0, 3, 2, 4, 1))) for r in ROWS if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0 and "\n" in (r[1] or "")}
    assert len(rows) == len(ROWS) and len(changed) > 20
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == r.root) for r in rows)


def _audit(rows, labels, order):
    """Apply the filters one after the other, as the definition says."""
    fails, first = {}, {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for k, (doc_id, text, *_) in enumerate(rows):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(w) < 50, 100 * len(set(w)) < 65 * len(w), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)), doc_id is not None and first[text] < doc_id)
        fails[k] = {f for f, failed in zip("ABCDE", checks) if failed}
    out = {}
    for part in {r[3] or "" for r in rows}:
        here = {k for k, r in enumerate(rows) if (r[3] or "") == part}
        left = set(here)
        for step, f in enumerate(order, 1):
            gone = {k for k in left if f in fails[k]}
            left -= gone
            out[part, step] = (len(left), len(gone), sum(f in fails[k] for k in here) - len(gone), sum(fails[k] == {f} for k in here),
                               sum(labels.get(rows[k][0], (0, 0))[0] for k in gone), sum(labels.get(rows[k][0], (0, 0))[1] for k in gone))
    return out


def test_audit_equals_filters_applied_in_every_order(spark, docs, no_docs):
    labels = {i: (int(i % 2 == 0), int(i % 5 == 0)) for i in range(100)} | {200: (1, 1)}
    table = spark.createDataFrame([(i, *x) for i, x in labels.items()] + [(3, None, None), (None, 1, 1), (8, 1, 0)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(*filter_audit.failure_counts(docs, table)).collect()
    got = {(r.part, r.filter_order, r.step): r for r in rows}
    want = {(part, "".join(o), step): x for o in permutations("ABCDE") for (part, step), x in _audit(ROWS, labels, o).items()}
    assert len(rows) == len(got) and {k: (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost) for k, r in got.items()} == want
    total = {}
    for (part, order, step), x in want.items():
        total[part, order[step - 1]] = total.get((part, order[step - 1]), 0) + x[1]
    assert all(r.shapley == total[part, order[step - 1]] for (part, order, step), r in got.items())
    assert filter_audit.audit_filters(*filter_audit.failure_counts(no_docs, table)).count() == 0
