"""The manifest against a plain Merkle tree built in memory."""

import hashlib

from pyspark.sql import functions as F

from faultline.llm import jobs
from faultline.llm.merkle import Tree, digest, folded, manifest
from faultline.llm.staging import Staging


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(*fields):
    return "".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)


def climb(nodes, fanout):
    """The top of a tree and, for every leaf, its siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            start = i - i % fanout
            proofs[leaf] += nodes[start:i] + nodes[i + 1 : start + fanout]
            at[leaf] = i // fanout
        nodes = [h(*nodes[i : i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def plain_manifest(rows, fanout):
    """``{(id, leaf): (subroot, root, siblings)}`` of rows ``(group, id, leaf)``."""
    groups = {}
    for group, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(group, []).append((key, leaf))
    tops = {group: climb([leaf for _, leaf in members], fanout) for group, members in groups.items()}
    root, above = climb([top for top, _ in tops.values()], fanout)
    out = []
    for (group, members), rest in zip(groups.items(), above):
        top, proofs = tops[group]
        out += [(key, leaf, top, root, h(*proof, *rest)) for (key, leaf), proof in zip(members, proofs)]
    return sorted(out, key=str)


def test_manifest_equals_a_plain_tree(spark):
    rows = [("big", i, h(str(i))) for i in range(100)] + [(None, 3, h("n")), ("é", 7, h("e")), ("one", None, h("x"))]
    rows += [("ties", 5, h(c)) for c in "aab"] + [(f"g{i}", i, h(f"g{i}")) for i in range(12)]
    table = spark.createDataFrame([(*row, "kept") for row in rows], "group string, order long, digest string, text string").repartition(5)
    for tree in (Tree(3, 2), Tree(2, 3), Tree(16, 2)):
        found = manifest(table, Staging(spark, "t"), tree)
        siblings = F.array_join(F.transform("proof", lambda run: F.concat(run["before"], run["after"])), "")
        found = found.withColumn("whole", F.sha2(siblings, 256)).withColumn("up", folded(F.col("digest"), F.col("proof"))).collect()
        assert sorted([(r.order, r.digest, r.subroot, r.root, r.whole) for r in found], key=str) == plain_manifest(rows, tree.fanout)
        assert all(r.up == r.root and r.text == "kept" for r in found)


def test_digest_tells_null_from_text(spark):
    row = spark.sql("select 12 as a, cast(null as string) as b, '-' as c, 'é' as d, '' as e").select(digest("a", "b", "c", "d", "e")).first()
    assert row[0] == h("2:12", "-", "1:-", "2:é", "0:")


def test_tampered_documents_are_found(spark, scratch):
    docs = [(i, "TEXT ÀB" if i % 3 else "text", "xx", None if i % 4 else "s", 7) for i in range(40)] + [(40, None, None, None, None)]
    docs += [(41, "A" * 300_000, "xx", "s", 300_000)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in jobs.dataset_manifest(spark, scratch).collect()}
    leaves = [(s, i, h(encoded(i, s, lang, n, text))) for i, text, lang, s, n in docs]
    assert sorted([(r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found.values()], key=str) == plain_manifest(leaves, 16)
    import zlib

    for i, text, *_ in docs:
        changed = zlib.crc32(str(i).encode()) % 5 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert found[i].verified is (not changed)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "group string, order long, digest string")
    assert manifest(empty, Staging(spark, "t")).collect() == []
